"""Page text, periodic runs and importance sampling on small made-up rows, odd ones among them."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

from reelhouse.llm.importance import importance_sample
from reelhouse.llm.page_text import Page, extract_text
from reelhouse.llm.periodic_runs import collapse_runs

PAGES = "page_id long, url string, html string, host string, row long, places string"
TEXTS = "doc_id long, text string, id string, score string, runs long"


def page_rows(spark, pages):
    # Made-up pages, with columns whose names clash with those used inside.
    return spark.createDataFrame([(i, u, h, "h", 1, "p") for i, u, h in pages], PAGES).repartition(3)


def text_rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], TEXTS).repartition(3)


def plain_page(story, extra=""):
    """A made-up page without telling names: only repetition shows its template."""
    menu = "<ul><li><a href=/>Start</a><li><a href=/all>All stories</a></ul>"
    return f"<html><body><div class=a1>{menu}</div><div class=b2><h2>{story}</h2><p>It is about {story}.{extra}</div><div class=c3>Write to us</div></body></html>"


def test_template_is_deduced_from_pages_of_one_host(spark):
    stories = ["rain", "wind", "snow", "rain"]
    pages = [(i, f"http://plain.example.org/{i}", plain_page(s)) for i, s in enumerate(stories)]
    alone = [(10, "http://alone.example.org/", plain_page("fog")), (11, "no host", plain_page("fog")), (12, None, plain_page("fog"))]
    copies = [(20 + i, "http://copies.example.org/", plain_page("hail")) for i in range(4)]
    found = {r.page_id: r.text for r in extract_text(page_rows(spark, pages + alone + copies)).collect()}
    for i, story in enumerate(stories):
        assert found[i] == f"{story}\nIt is about {story}."
    # Nothing tells template from story where there is no other page, or only the same one.
    for i, story in ((10, "fog"), (11, "fog"), (12, "fog"), *((20 + i, "hail") for i in range(4))):
        assert found[i] == f"Start\nAll stories\n{story}\nIt is about {story}.\nWrite to us"


def test_articles_stay_whole_and_named_parts_go(spark):
    page = (
        "<html><head><title>t</title></head><body class='no-sidebar'><nav>menu</nav><header>site</header><div class='cookie-notice'>ok?</div>"
        "<article><header><h1>Head &amp; line</h1></header><p>one<b> two\n<p title='a>b'>three&nbsp;4 &lt; 5<script>'</p>'</script>"
        "<div class=ad>buy</div><ul><li>x<li>y</ul><section id=comments><p>me too</section><form>mail</form></article><footer>end</footer>"
    )
    wanted = "Head & line\none two\nthree 4 < 5\nx\ny"
    rows = [(i, "http://a.example.org/", page) for i in (1, 2, 3, 3, None)] + [(4, "http://a.example.org/", None), (5, None, ""), (6, "x", "<p"), (7, "x", "plain " * 50_000)]
    found = extract_text(page_rows(spark, rows)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    for row in found:
        text = {4: "", 5: "", 6: "", 7: ("plain " * 50_000).strip()}.get(row.page_id, wanted)
        assert (row.text, row.n_chars) == (text, len(text))
    assert not extract_text(page_rows(spark, rows[:1]).where("page_id < 0")).collect()


def test_odd_markup():
    blocks = lambda html: [text for _, text, _ in Page(html).blocks]
    assert blocks("<table><tr><td>a<td>b<tr><td>c</table>d") == ["a", "b", "c", "d"]
    assert blocks("a</p>b</b>c<!-- x") == ["a", "bc"]
    assert blocks("<div><p class='open>x</div>y") == ["x", "y"]
    assert blocks("<SCRIPT>a</SCRIPT><style>b") == []


def brute_runs(words, least=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, repeats * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force(spark):
    pick = random.Random(8)
    texts = [None, "", " \t", "a", "a " * 6, "a " * 5, "x y " * 10_000, "Ö  ö\x0bö " * 4]
    for case in range(120):
        words = []
        for _ in range(pick.randint(1, 6)):
            words += pick.choices("ab" if case % 2 else "abcdef", k=pick.randint(1, 9)) * pick.randint(1, 7)
        texts.append(" ".join(words[: len(words) - pick.randint(0, 3)]))
    rows = [*enumerate(texts), (None, texts[9]), (4, texts[4])]
    found = collapse_runs(text_rows(spark, rows)).collect()
    wanted = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {at for s, n, p in runs for at in range(s + p, s + n)}
        wanted.append((i, runs, " ".join(w for at, w in enumerate(words) if at not in gone)))
    assert sorted(str((r.doc_id, [tuple(run) for run in r.runs], r.collapsed)) for r in found) == sorted(map(str, wanted))
    assert not collapse_runs(text_rows(spark, rows[:1]).where("doc_id < 0")).collect()


def test_importance_sample_matches_brute_force(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeÉß0", k=3)) for _ in range(300)]
    rows = [(i, " ".join(pick.choices(words[: 100 + 200 * (i % 2)], k=pick.choice([5, 19, 20, 60])))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "?!"), (403, "A-b\x00C " * 30), (404, "w " * 40_000), (None, "n " * 30)]
    target = [(i, " ".join(pick.choices(words[:100], k=50))) for i in range(20)] + [(99, None)]
    for longest in (1, 2):

        def features(text):
            lower = "".join(c.lower() if c.isascii() else c for c in text or "")
            found = "".join(c if c.isalnum() or not c.isascii() else " " for c in lower).split(" ")
            found = [w for w in found if w]
            return len(found), [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

        bucket = lambda f: crc32(f.encode()) % 10_000
        source, wanted = (Counter(bucket(f) for _, t in table for f in features(t)[1]) for table in (rows, target))
        s, t = source.total(), wanted.total()
        gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
        scored = []
        for i, text in rows:
            count, own = features(text)
            weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
            chance = (int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            scored.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None, count])
        best = sorted((r for r in scored if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
        for place, row in enumerate(best[: len(best) // 10], 1):
            row[4] = place
        found = importance_sample(text_rows(spark, rows), text_rows(spark, target), longest=longest).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str(tuple(r[:5])) for r in scored)
    none = text_rows(spark, rows[:1]).where("doc_id < 0")
    assert not importance_sample(none, none).collect()
    assert [r["rank"] for r in importance_sample(text_rows(spark, rows[:4]), none).collect()] == [None] * 4
