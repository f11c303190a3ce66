"""Find passages that repeat themselves, such as a phrase pasted many times in a row, and collapse them.

A run is a stretch of words with period q: words q apart are identical. To find all runs that
hold their period several times, every possible period p is tried on a grid of places. The
grid of p is about as wide as the shortest stretch wanted, so its size falls with p and all
grids together have about n log n places. Where a few words from i on agree with those from
i + p on, the longest common extensions to both sides give the whole run.

An extension is looked up in constant time. Only suffixes that start at places of a difference
cover are sorted: of any two places some common step, at most six words ahead, leads to two
such places. So a few words are compared, and the rest is a range minimum over the common
prefixes of neighbours in the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import text_blocks

#: Every difference modulo SPAN is one between two members of COVER.
SPAN, COVER = 7, np.array([0, 1, 3])
#: By the places' remainders: words up to the next two places of the cover.
AHEAD = np.array([[next(k for k in range(SPAN) if {(a + k) % SPAN, (b + k) % SPAN} <= {*COVER.tolist()}) for b in range(SPAN)] for a in range(SPAN)])
#: By remainder: the number of a cover place within its span.
WITHIN = np.array([0, 1, 0, 2, 0, 0, 0])

#: Words compared at a place before it counts as promising.
AGREEING = 4


class CommonExtensions:
    """How many words follow alike from two places of one sequence on."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(SPAN, -1, words.dtype)])
        places = (np.arange(-(-len(words) // SPAN))[:, None] * SPAN + COVER).ravel()
        places = places[places < len(words)]
        ranks = self._sorted_ranks(places)
        self.rank, order = ranks[-1], np.argsort(ranks[-1][:-1])
        self.least = [self._shared_prefixes(places, ranks, order)]
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(order):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _sorted_ranks(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the cover's suffixes by their first 7, 14, 28... words, until all differ; a -1 behind them stands for the end."""
        keys, ranks = [self.words[places + k] for k in range(SPAN)], []
        while True:
            order = np.lexsort(keys[::-1])
            new = np.zeros(len(order), bool)
            for key in keys:
                new[1:] |= key[order[1:]] != key[order[:-1]]
            rank = np.full(len(order) + 1, -1, np.int32)
            rank[order] = np.cumsum(new)
            ranks.append(rank)
            if new[1:].all():
                return ranks
            step = len(COVER) << (len(ranks) - 1)
            keys = [rank[:-1], rank[np.minimum(np.arange(len(order)) + step, len(order))]]

    def _shared_prefixes(self, places: np.ndarray, ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """For each suffix in sorted order, the words that it shares with the one before."""
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            same = ranks[level][np.minimum(a, len(order))] == ranks[level][np.minimum(b, len(order))]
            shared[1:][same] += SPAN << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        a, b = places[order[:-1]] + shared[1:], places[order[1:]] + shared[1:]
        same = np.ones(len(a), bool)
        for _ in range(SPAN):
            same &= self.words[a] == self.words[b]
            shared[1:] += same
            a, b = a + same, b + same
        return shared

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common extension of each a and b, which must differ."""
        found, ahead, left = np.zeros(len(a), np.int64), AHEAD[a % SPAN, b % SPAN], np.arange(len(a))
        for k in range(SPAN):
            left = left[self.words[a[left] + k] == self.words[b[left] + k]]
            found[left] = k + 1
            there = left[ahead[left] == k]
            found[there] = k + self._from_cover(a[there] + k, b[there] + k)
            left = left[ahead[left] != k]
        return found

    def _from_cover(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ranks = [self.rank[at // SPAN * len(COVER) + WITHIN[at % SPAN]] for at in (a, b)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level, found = np.frexp(high - low)[1] - 1, np.zeros(len(a), np.int64)
        for i in np.unique(level):
            at = level == i
            found[at] = np.minimum(self.least[i][low[at]], self.least[i][high[at] - (1 << i)])
        return found


def grid_places(words: np.ndarray, text: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of which every run of the texts holds at least one."""
    starts, periods, padded = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.append(words, [-1] * AGREEING)
    for period in range(1, int(np.bincount(text).max(initial=0)) // least_repeats + 1):
        # So many places in a row agree with those one period on.
        stretch = max(least_length, least_repeats * period) - period
        agreeing = min(AGREEING, (stretch + 1) // 2)
        at = np.arange(0, len(words) - period, stretch - agreeing + 1)
        for k in range(agreeing):
            at = at[padded[at + k] == padded[at + period + k]]
        starts.append(at)
        periods.append(np.full(len(at), period))
    at, period = np.concatenate(starts), np.concatenate(periods)
    inside = text[at] == text[at + period]
    return at[inside], period[inside]


def find_runs(words: np.ndarray, text: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> np.ndarray:
    """All runs in some texts: rows of start, length and smallest period, in this order.

    ``words`` numbers the words of all texts one after another, ``text`` names the text of each,
    from 0 upwards. A run holds its period ``least_repeats`` (2 or more) times and ``least_length``
    words, and no word beside it continues it.
    """
    at, period = grid_places(words, text, least_length, least_repeats)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Only texts with such places are searched, each behind a number of its own.
    searched = np.flatnonzero(np.isin(text, text[at]))
    border = np.flatnonzero(np.diff(text[searched], prepend=-1))
    joined = np.insert(words[searched], border, words.max() + 1 + np.arange(len(border)))
    place = np.insert(searched, border, -1)
    at = np.flatnonzero(place >= 0)[np.searchsorted(searched, at)]
    after = CommonExtensions(joined)(at, at + period)
    last = len(joined) - 1
    before = CommonExtensions(joined[::-1])(last - at, last - at - period) - 1
    runs = np.stack([place[at - before], before + after + period, period], axis=1)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(least_length, least_repeats * period)], axis=0)
    # A multiple of the period gives the same stretch again.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs


def collapse_runs(
    docs: DataFrame, least_length: int = 6, least_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The runs of every whole text, and the text with each run cut down to its first period.

    Words are runs without ASCII white space. Returns one row per row of ``docs``: the id, ``runs``
    (``start`` in words from 0, ``length``, ``period``; by start, then period) and ``collapsed``, the
    remaining words joined by one space. A NULL text is an empty one. Repeated rows stay, other
    columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                yield pa.record_batch([batch["id"].slice(at, len(texts)), *_searched(texts, least_length, least_repeats)], names=["id", "runs", "collapsed"])
                at += len(texts)

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(search, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")


def _searched(texts: pa.StringArray, least_length: int, least_repeats: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text; all are searched as one sequence."""
    split = pc.ascii_split_whitespace(texts)
    words, row = split.flatten(), np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    real = pc.binary_length(words).to_numpy() > 0
    words, row = words.filter(pa.array(real)), row[real]
    firsts = np.searchsorted(row, np.arange(len(texts)))
    runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), row, least_length, least_repeats)
    begin = runs[:, 0]
    owner = row[begin]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, begin + runs[:, 2], 1)
    np.add.at(covered, begin + runs[:, 1], -1)
    kept = covered[:-1].cumsum() == 0
    offsets = lambda rows: pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
    texts_left = pa.ListArray.from_arrays(offsets(row[kept]), words.filter(pa.array(kept)))
    spans = pa.StructArray.from_arrays([pa.array(c) for c in (begin - firsts[owner], runs[:, 1], runs[:, 2])], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(offsets(owner), spans), pc.binary_join(texts_left, " ")
