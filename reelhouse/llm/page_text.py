"""Extract the main text of web pages by deducing the template of each host.

Pages of one host share a template. Its tokens, elements and fixed texts alike, occur on the
host's pages in the same numbers. So tokens are grouped by their occurrence vectors, the number
of times that each page holds them; a vector is known by its length and a sum of hashes, which
Spark adds up wherever the pages lie. A text with the vector of an element around it belongs to
that element's class, and so to the template, if the element also has slots: texts that differ
from page to page. What is left after taking out the template are the slots.

Slots whose elements say that they are menus, headers, footers, sidebars, notices, adverts, forms
or comments are left out. What an ``article`` or ``main`` element holds is never template, however
often a host repeats it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelhouse.llm.url_filter import host_of
from reelhouse.session import materialize

#: A host's template shows on at least so many pages.
LEAST_PAGES = 3
#: Comments, whole tags (with ``>`` allowed in quotes), and what else starts like a tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
LEFT_OUT = RAW | frozenset("head nav footer aside form menu button select option datalist dialog noscript template svg math canvas object audio video search".split())
CONTENT = frozenset(("article", "main"))
#: Open elements that end where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}}
#: Words in names of classes, ids and roles that tell what an element is for.
PURPOSES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs footer sidebar "
    "aside complementary contentinfo notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe signup login search form comment comments "
    "disqus replies share sharing social related recommended widget pagination pager toolbar hidden".split()
)


@lru_cache(maxsize=50_000)
def purpose(name: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's label, whether its text is left out, and whether it is a header."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}".split()
    parts = [re.findall(r"[A-Z]?[a-z]+|[A-Z]+", n) for n in names]
    # Names such as "no-sidebar" tell what is missing.
    words = {w.lower() for p in parts if p and p[0].lower() not in ("no", "has", "with", "without") for w in p}
    unseen = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    label = ".".join([name, *re.sub(r"\d+", "0", found.get("class", "")).split()])
    whole_page = name in ("html", "body", "main")
    return label, name in LEFT_OUT or unseen or not whole_page and bool(words & PURPOSES), name == "header" or not whole_page and "header" in words


class Page:
    """The text blocks of a page: path of elements, text, and whether a content element holds it."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, str, bool]] = []
        #: By path: how many elements have it; the page itself is the one without a path.
        self.elements = Counter([""])
        #: Open elements: name, path of block elements, left out, within content.
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
        self.text: list[str] = []
        at = 0
        while m := MARKUP.search(html, at):
            self._add(html[at : m.start()])
            at = m.end()
            end, name, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], "")
            if not name:
                continue
            name = name.lower()
            if name == "br":
                self._add(" ")
            elif end:
                self._close(name)
            else:
                self._begin(name, attributes)
                if name in RAW:
                    ending = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
                    at = ending.start() if ending else len(html)
        self._add(html[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if not self.open[-1][2]:
            self.text.append(text)

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if text:
            self.blocks.append((self.open[-1][1], text, self.open[-1][3]))

    def _cut(self, place: int) -> None:
        if any(e[0] in BLOCKS for e in self.open[place:]):
            self._end_block()
        del self.open[place:]

    def _begin(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._end_block()
            for place in range(len(self.open) - 1, 0, -1):
                inner = self.open[place][0]
                if inner == "p" or name in ENDED_BY.get(inner, ()):
                    self._cut(place)
                elif inner in BLOCKS and not (inner == "div" and name in ENDED_BY):
                    break
        if name not in VOID:
            _, path, left_out, content = self.open[-1]
            label, boilerplate, header = purpose(name, attributes)
            path = f"{path}/{label}" if name in BLOCKS else path
            self.elements[path] += name in BLOCKS
            # An article's own header holds its headline.
            self.open.append((name, path, left_out or boilerplate or header and not content, content or name in CONTENT))

    def _close(self, name: str) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == name:
                self._cut(place)
                return
            if name not in BLOCKS and self.open[place][0] in BLOCKS:
                return
        if name in BLOCKS:
            self._end_block()


    def tokens(self) -> list[dict]:
        """Elements and texts outside content elements, each with its number on the page (``uses``).

        Texts come with their ``places`` among the blocks, elements with a hash of all texts in them.
        """
        texts: dict[tuple[str, int], list[int]] = {}
        whole: Counter[str] = Counter()
        for i, (path, text, content) in enumerate(self.blocks):
            if not content:
                hashed = xxh3_64_intdigest(text) >> 1
                texts.setdefault((path, hashed), []).append(i)
                parts = path.split("/")
                whole.update({"/".join(parts[:n]): hashed for n in range(1, len(parts) + 1)})
        found = [{"path": p, "uses": self.elements[p], "inside": h % (1 << 63)} for p, h in whole.items()]
        return found + [{"path": p, "text": t, "uses": len(places), "places": places} for (p, t), places in texts.items()]


TOKENS = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("uses", pa.int32()), ("inside", pa.int64()), ("places", pa.list_(pa.int32()))]))


def template_texts(tokens: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``text`` of the texts in their host's template, from the tokens of each page (``host``, ``row``)."""
    classes = tokens.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(row, uses))").alias("vector"), (F.min("inside") < F.max("inside")).alias("has_slots")
    )
    classes = materialize(classes.where(F.col("pages") >= LEAST_PAGES), "token-classes")
    elements = classes.where("text IS NULL AND has_slots").select("host", F.col("path").alias("around"), "pages", "vector")
    parts = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    texts = classes.where("text IS NOT NULL").withColumn("around", F.explode(around))
    return texts.join(elements, ["host", "around", "pages", "vector"], "left_semi").select("host", "path", "text").distinct()


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, one line per block.

    Returns one row per row of ``pages``: the id, the url, ``text`` (empty if none) and ``n_chars``.
    References are decoded, and white space within a block becomes one space. A NULL page is an
    empty one. Pages without a host have no template. Repeated rows stay, other columns are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [Page(html.as_py() or "") for html in batch["html"]]
            rows = pa.array(range((part << 40) + at, (part << 40) + at + len(found)), pa.int64())
            texts = pa.array([[text for _, text, _ in page.blocks] for page in found], pa.list_(pa.string()))
            tokens = pa.array([page.tokens() for page in found], TOKENS)
            yield pa.record_batch([batch["id"], batch["url"], batch["host"], rows, texts, tokens], names=["id", "url", "host", "row", "texts", "tokens"])
            at += len(found)

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    shape = f"id {kinds['id']}, url {kinds['url']}, host string, row long, texts array<string>, tokens array<struct<path:string,text:long,uses:int,inside:long,places:array<int>>>"
    parsed = materialize(source.mapInArrow(parse, shape), "parsed-pages", "zstd")
    tokens = parsed.where("host != ''").select("host", "row", F.explode("tokens").alias("token")).select("host", "row", "token.*")
    fixed = materialize(template_texts(tokens), "template-texts")
    taken = tokens.where("text IS NOT NULL").join(fixed, ["host", "path", "text"]).groupBy("row").agg(F.flatten(F.collect_list("places")).alias("places"))
    # Stored, so that Spark sees when only few pages have such texts.
    taken = materialize(taken, "template-places")
    slots = F.when(F.col("places").isNull(), F.col("texts")).otherwise(F.filter("texts", lambda _, i: ~F.array_contains("places", i)))
    text = F.array_join(slots, "\n")
    return parsed.join(taken, "row", "left").select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"), F.length(text).cast("long").alias("n_chars"))
