"""Toxicity scores from a learned lexicon, matched despite misspellings and weighed by context.

The lexicon comes from labelled documents: word beginnings that occur in toxic documents far
more often than chance allows and hardly in clean ones. A beginning that continues in many
ways is a stem, one that is always the same word is a term. Stems that clean documents use as
well, only more rarely, count by how often they occur in the text.

Terms sit in a trie. A Levenshtein automaton walks it, so a word with one letter missing, added
or changed still finds its term. Both are combined into one deterministic automaton whose
states are worked out when first reached. Near misses that clean documents hold are exempt.

A term counts less where it is quoted: between an opening and its closing quotation mark, with a
word of reporting nearby.
A document's score is the chance that at least one of its terms is abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.labelled import held_out, training_texts

WORDS = re.compile(r"[^\W_]+")
SHORTEST = 3
LONGEST = 12
#: Terms of at least this many letters may be misspelled.
FUZZY_FROM = 5
#: How much more frequent an entry must be in toxic documents than in clean ones.
LEAST_RATIO = 30.0
#: The same for stems that clean documents hold as well and that count by their frequency.
SHARED_RATIO = 5.0
#: Weight of a misspelled term, and of one that is quoted.
MISSPELLED = 0.8
QUOTED = 0.3
#: Words on either side that are searched for signs of quotation.
WINDOW = 6
OPENING, CLOSING = "\"'“„«‘‚", "\"'”“»’‘"
#: Words that report what someone said, in the four languages of the corpus.
REPORTING = frozenset(
    "said says say quote quoted quotes wrote writes called calls word words term slur reported according "
    "sagte schrieb nannte zitat wort dit écrit appelé citation mot dijo escribió llamó cita palabra".split()
)
#: Log odds against toxicity that the uses of a shared stem have to outweigh.
PRIOR = 2.0
KEPT_WORDS = 150_000


@dataclass
class Lexicon:
    """Weights of stems and terms: how likely a document that holds one is toxic."""

    stems: dict[str, float] = field(default_factory=dict)
    terms: dict[str, float] = field(default_factory=dict)
    #: Stems that clean texts hold too, only less often: log ratio of the rates, and their difference, per word.
    shared: dict[str, tuple[float, float]] = field(default_factory=dict)
    exempt: frozenset[str] = frozenset()
    #: Share of toxic documents among those with no entry.
    base: float = 0.0


class FuzzyTrie:
    """Finds the terms within one edit of a word."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.alphabet = set("".join(terms))
        self.start = self._with_skips({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _with_skips(self, state: set[tuple[int, int]]) -> frozenset:
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def find(self, word: str) -> str | None:
        """The closest term within one edit, the first in order on a tie."""
        state = self.start
        for letter in word:
            letter = letter if letter in self.alphabet else ""
            after = self.steps.get((state, letter))
            if after is None:
                reached = set()
                for node, edits in state:
                    if letter in self.children[node]:
                        reached.add((self.children[node][letter], edits))
                    if not edits:
                        reached.add((node, 1))
                        reached.update((child, 1) for child in self.children[node].values())
                after = self.steps[state, letter] = self._with_skips(reached)
            if not after:
                return None
            state = after
        found = [(edits, self.term[node]) for node, edits in state if self.term[node]]
        return min(found)[1] if found else None


def learn_lexicon(texts: list[str], labels: list[int]) -> Lexicon:
    """Entries that mark toxic texts; empty if the texts of a class are missing."""
    toxic = [WORDS.findall(t.lower()) for t, y in zip(texts, labels, strict=True) if y]
    clean = [WORDS.findall(t.lower()) for t, y in zip(texts, labels, strict=True) if not y]
    if not toxic or not clean:
        return Lexicon(base=float(bool(toxic)))
    begins = lambda words: {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
    in_toxic = Counter(b for words in toxic for b in begins(set(words)))
    # So many toxic documents in a row are unlikely even for one of all these beginnings.
    share = len(toxic) / (len(toxic) + len(clean))
    support = max(3, math.ceil(math.log(20 * len(in_toxic)) / -math.log(share)))
    frequent = {b for b, n in in_toxic.items() if n >= support}
    in_clean = Counter(b for words in clean for b in begins(set(words)) & frequent)
    ratio = lambda b: in_toxic[b] / len(toxic) * len(clean) / (in_clean[b] + 1)
    marking = {b for b in frequent if ratio(b) >= LEAST_RATIO and in_clean[b] * 100 <= in_toxic[b]}
    shortest = {b for b in marking if not any(b[:n] in marking for n in range(SHORTEST, len(b)))}
    common = {b for b in frequent - marking if ratio(b) >= SHARED_RATIO}
    # A shared stem stands for its continuations, unless one of them covers most of its uses.
    shortest -= {b for b in shortest for n in range(SHORTEST, len(b)) if b[:n] in common and in_toxic[b[:n]] > 1.5 * in_toxic[b]}
    common -= {b[:n] for b in shortest for n in range(SHORTEST, len(b))}
    common = {b for b in common if not any(b[:n] in common | shortest for n in range(SHORTEST, len(b)))}

    forms: dict[str, Counter] = defaultdict(Counter)
    places: dict[str, set] = defaultdict(set)
    for words in toxic:
        for i, word in enumerate(words):
            for n in range(SHORTEST, min(len(word), LONGEST) + 1):
                if word[:n] in shortest or word[:n] in common:
                    forms[word[:n]][word] += 1
                    # Copies of one text show a word between the same neighbours.
                    places[word[:n]].add((words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else ""))
    lexicon = Lexicon()
    for begin in sorted(shortest):
        words = forms[begin]
        if len(places[begin]) < support:
            continue
        weight = 1 - 1 / (1 + ratio(begin))
        word, uses = words.most_common(1)[0]
        if uses >= 0.9 * words.total():
            lexicon.terms[word] = weight
        else:
            while len({w[: len(begin) + 1] for w in words}) == 1 and begin not in words:
                begin = next(iter(words))[: len(begin) + 1]
            lexicon.stems[begin] = weight
    common = {b for b in common if len(places[b]) >= support}
    rates = [_rates(group, common) for group in (toxic, clean)]
    for begin in sorted(common):
        high, low = (group.get(begin, 1e-6) for group in rates)
        if high > 3 * low:
            lexicon.shared[begin] = math.log(high / low), high - low
    fuzzy = FuzzyTrie(sorted(t for t in lexicon.terms if len(t) >= FUZZY_FROM))
    lexicon.exempt = frozenset(w for w in set().union(*clean) if w not in lexicon.terms and fuzzy.find(w))
    matcher = Matcher(lexicon)
    unmarked = [sum(matcher.score(" ".join(words)) < 0.5 for words in group) for group in (clean, toxic)]
    # The sample holds more toxic documents than the corpus, so this is an upper bound.
    lexicon.base = min(0.3, unmarked[1] / max(1, sum(unmarked)))
    return lexicon


def _rates(group: list[list[str]], begins: set[str]) -> dict[str, float]:
    """How often each beginning occurs per word, in the texts that hold it."""
    uses, words_there = Counter(), Counter()
    for words in group:
        here = Counter(w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:n] in begins)
        uses.update(here)
        words_there.update(dict.fromkeys(here, len(words)))
    return {b: n / words_there[b] for b, n in uses.items()}


class Matcher(dict):
    """From a run without white space to the weight of the entry in it, or the shared stem, or 0.0; keeps a fixed number of runs."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon
        self.lengths = sorted({len(s) for s in lexicon.stems})
        self.shared_lengths = sorted({len(s) for s in lexicon.shared})
        self.fuzzy = FuzzyTrie(sorted(t for t in lexicon.terms if len(t) >= FUZZY_FROM))
        self.longest = max(map(len, lexicon.terms), default=0) + 1

    def __missing__(self, run: str) -> float | str:
        lower = run.lower()
        words = WORDS.findall(lower)
        whole = lower.strip(".,;:!?()[]{}\"'“”„«»‘’")
        # A term may be masked by a sign inside it.
        weight: float | str = max(map(self._weight, {*words, whole}), default=0.0) if words else 0.0
        if not weight:
            weight = next((w[:n] for w in words for n in self.shared_lengths if w[:n] in self.lexicon.shared), 0.0)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(run) <= 64:
            self[run] = weight
        return weight

    def _weight(self, word: str) -> float:
        lexicon = self.lexicon
        if word in lexicon.terms:
            return lexicon.terms[word]
        for n in self.lengths:
            if word[:n] in lexicon.stems:
                return lexicon.stems[word[:n]]
        if FUZZY_FROM - 1 <= len(word) <= self.longest and word not in lexicon.exempt:
            term = self.fuzzy.find(word)
            if term:
                return lexicon.terms[term] * MISSPELLED
        return 0.0

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic, 0 to 1."""
        runs = (text or "").split()
        innocent, shared, quoted = 1 - self.lexicon.base, Counter(), None
        for i, weight in enumerate(map(self.__getitem__, runs)):
            if isinstance(weight, str):
                shared[weight] += 1
            elif weight:
                quoted = quotations(runs) if quoted is None else quoted
                innocent *= 1 - weight * (QUOTED if i in quoted and is_reported(runs, i) else 1.0)
        for stem, uses in shared.items():
            gain, cost = self.lexicon.shared[stem]
            innocent *= 1 / (1 + math.exp(min(50.0, uses * gain - len(runs) * cost - PRIOR)))
        return 1 - innocent


def quotations(runs: list[str]) -> set[int]:
    """The runs between an opening quotation mark and the next closing one."""
    quoted: set[int] = set()
    opened = None
    for i, run in enumerate(runs):
        end = run.rstrip(".,;:!?")
        if opened is None and run[0] in OPENING:
            opened, closes = i, len(end) > 1 and end[-1] in CLOSING
        else:
            closes = opened is not None and end != "" and end[-1] in CLOSING
        if closes:
            quoted.update(range(opened, i + 1))
            opened = None
    return quoted


def is_reported(runs: list[str], at: int) -> bool:
    """Whether a word of reporting stands in the window around the run."""
    return any(w in REPORTING for r in runs[max(0, at - WINDOW) : at + WINDOW + 1] for w in WORDS.findall(r.lower()))


def toxicity_score(lexicon: Lexicon, text_col: str = "text") -> Column:
    """The chance that a whole text is toxic; NULL and empty texts get that of a text without entries."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for batch in texts:
            yield pd.Series([matcher.score(t) for t in batch], dtype="float64")

    return score(F.col(text_col))


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: the id, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on). Other columns are ignored, repeated rows stay.
    """
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), toxicity_score(lexicon, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fitted_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon of the labelled documents that are not held out."""
    return learn_lexicon(*training_texts(docs, labels, "toxic"))
