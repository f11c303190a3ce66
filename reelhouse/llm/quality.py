"""Quality scores from random-indexing word vectors and a small network.

Every token has a fixed sparse random vector. A token's word vector is the sum of the random
vectors of its neighbours in the training texts, plus its own. A document is the mean of its
tokens' word vectors. A network with one hidden layer turns it into a probability, and a
temperature fitted on texts that the network has not seen calibrates it.

Frequent tokens have an id of their own. Any other token is known by its shape (letter case,
digits, signs, what it ends with) and a hash of its letters, and one that repeats the token
before it has an id of its own too. So new words, which every corpus is full of, still count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.labelled import held_out, training_texts

FREQUENT = 2000
SIZE = 48
HIDDEN = 32
#: Ids per shape for tokens that are not frequent.
BUCKETS = 32
SHAPES = 6 * 5
AGAIN = FREQUENT + SHAPES * BUCKETS
TOKENS = AGAIN + 1
#: Neighbours on either side.
REACH = 2
KEPT_TOKENS = 150_000


def shape(token: str) -> int:
    """One of SHAPES kinds of tokens, by letters and by last sign."""
    core = token.rstrip(".,;:!?")
    if core.isalpha():
        kind = 0 if core.islower() else 1 if core.istitle() else 2 if core.isupper() else 3
    else:
        kind = 4 if any(map(str.isalnum, core)) else 5
    last = token[-1]
    ending = 0 if last.isalnum() else 1 if last in ".," else 2 if token[-2:] in ("!!", "??") else 3 if last in ";:!?" else 4
    return kind * 5 + ending


class TokenIds(dict):
    """From a token to its id; keeps a fixed number of tokens besides the frequent ones."""

    def __init__(self, frequent: list[str]):
        super().__init__()
        self.frequent = {t: i for i, t in enumerate(frequent)}

    def __missing__(self, token: str) -> int:
        found = self.frequent.get(token)
        if found is None:
            found = FREQUENT + shape(token) * BUCKETS + crc32(token.encode("utf-8", "surrogatepass")) % BUCKETS
        if len(self) >= KEPT_TOKENS:
            self.clear()
        if len(token) <= 64:
            self[token] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        tokens = (text or "").split()
        ids = np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        ids[1:][ids[1:] == ids[:-1]] = AGAIN
        return ids


@dataclass
class QualityModel:
    frequent: list[str]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits(self.layers, (features - self.centre) / self.scale) / self.temperature))


def pooled(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mean word vector and the logarithm of the length; zeros for a text without tokens."""
    if not len(ids):
        return np.zeros(SIZE + 1)
    mean = vectors[ids].mean(axis=0) if len(ids) < TOKENS else np.bincount(ids, minlength=TOKENS) @ vectors / len(ids)
    return np.append(mean, np.log(len(ids)) / 10)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """A unit vector for each token id, from random indexing over the texts."""
    random = np.random.default_rng(7)
    own = random.choice([-1.0, 0.0, 1.0], size=(TOKENS, SIZE), p=[0.1, 0.8, 0.1])
    near = np.zeros((TOKENS, SIZE))
    stream = np.concatenate([np.append(t, -1) for t in texts])
    for step in range(1, REACH + 1):
        a, b = stream[:-step], stream[step:]
        inside = (a >= 0) & (b >= 0)
        a, b = a[inside], b[inside]
        for i in range(SIZE):
            near[:, i] += np.bincount(a, weights=own[b, i], minlength=TOKENS) + np.bincount(b, weights=own[a, i], minlength=TOKENS)
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    return unit(unit(own) + unit(near))


def _logits(layers: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    first, first_bias, second, second_bias = layers
    return np.tanh(x @ first + first_bias) @ second + second_bias[0]


def _train(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3) -> list[np.ndarray]:
    """Two layers fitted by Adam on the logistic loss, both classes weighing the same."""
    random = np.random.default_rng(11)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(x), min(len(x), 512))
        hidden = np.tanh(x[rows] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3][0]))) - y[rows]) * weight[rows] / len(rows)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        slopes = [x[rows].T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2], np.array([error.sum()])]
        for p, m, s, g in zip(layers, mean, square, slopes, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return layers


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit on texts with labels 0 and 1; with no texts every score is one half."""
    counts = Counter(t for text in texts for t in set(text.split()))
    frequent = [t for t, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:FREQUENT] if n > 1]
    ids = list(map(TokenIds(frequent).of, texts))
    vectors = word_vectors(ids or [np.zeros(0, dtype=np.int64)])
    if not texts:
        still = [np.zeros((SIZE + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(frequent, vectors, np.zeros(SIZE + 1), np.ones(SIZE + 1), still, 1.0)
    x, y = np.stack([pooled(vectors, i) for i in ids]), np.array(labels, dtype=np.float64)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    kept_back = np.array([crc32(t.encode("utf-8", "surrogatepass")) % 5 == 0 for t in texts])
    if kept_back.all() or not kept_back.any():
        kept_back = np.zeros(len(texts), dtype=bool)
    layers = _train(x[~kept_back], y[~kept_back])
    temperature = 1.0
    if kept_back.any():
        logits, truth = _logits(layers, x[kept_back]), y[kept_back]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
        temperature = min(np.geomspace(0.5, 8, 60), key=loss)
    return QualityModel(frequent, vectors, centre, scale, layers, float(temperature))


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Score of each whole text of ``docs``, higher for better texts; a NULL or empty text is scored as one without tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = TokenIds(shared.value.frequent)
        for batch in texts:
            features = [pooled(shared.value.vectors, ids.of(t)) for t in batch]
            yield pd.Series(shared.value.probabilities(np.stack(features)) if features else [], dtype="float64")

    return score(F.col(text_col))


def quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Score every whole text.

    Returns one row per row of ``docs``: the id, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on). Other columns are ignored, repeated rows stay.
    """
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), quality_score(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fitted_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of the labelled documents that are not held out."""
    return fit(*training_texts(docs, labels, "quality"))
