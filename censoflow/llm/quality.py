"""A quality classifier: histogram gradient-boosted trees over text statistics.

The trees are complete and of one depth, so the whole model is three arrays
(split feature, split value, leaf value), which numpy walks for all documents
of a batch at once.  Trees are fitted on a bounded number of labelled rows;
every document is described and scored from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import giving_back
from censoflow.llm.words import text_bytes, word_hashes

TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 1.0

_bytes = np.arange(256)
#: Kinds of bytes whose share of the text is a feature.
_KINDS = np.stack(
    [
        (_bytes >= 97) & (_bytes <= 122),
        (_bytes >= 65) & (_bytes <= 90),
        (_bytes >= 48) & (_bytes <= 57),
        np.isin(_bytes, list(b".,;:'\"()-")),
        np.isin(_bytes, list(b"!?")),
        np.isin(_bytes, list(b"|<>[]{}=/\\_")),
        np.isin(_bytes, list(b"#$%&*@^~+`")),
        _bytes >= 128,
        _bytes == 10,
    ],
    1,
).astype(float)


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row for each text: its length, the shares of kinds of bytes, and
    how long, varied and repeated its words are."""
    out = []
    for _, data, offsets in text_bytes(texts):
        words, starts, stops, first = word_hashes(data, offsets, lower=True)
        lengths = stops - starts
        for i in range(len(offsets) - 1):
            counts = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
            size, own, length = max(1, counts.sum()), words[first[i] : first[i + 1]], lengths[first[i] : first[i + 1]]
            n = max(1, len(own))
            often = np.unique(own, return_counts=True)[1] if len(own) else np.zeros(1)
            spread = (length.mean(), length.std(), (length == 1).mean()) if len(own) else (0, 0, 0)
            out.append([np.log1p(size), np.log1p(len(own)), *(counts @ _KINDS / size), *spread, len(often) / n, often.max() / n, (own[1:] == own[:-1]).sum() / n])
    return np.array(out, np.float32).reshape(len(texts), -1)


def statistics(text: Column) -> Column:
    """The features of a text as an array; null and empty texts have some too."""

    @giving_back
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(_statistics(texts)), pa.list_(pa.float32()))

    return F.arrow_udf(describe, "array<float>")(text)


@dataclass
class Trees:
    """Boosted trees of one depth; node i of a tree has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray  # trees x inner nodes; a higher value goes right
    leaf: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def score(self, features: Column) -> Column:
        """Probability of label 1 for an array of features."""
        trees = self

        def score(rows: pa.Array) -> pa.Array:
            return pa.array(trees.probability(np.array(rows.flatten()).reshape(len(rows), -1)) if len(rows) else [], pa.float64())

        return F.arrow_udf(score, "double")(features)


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to 0/1 labels.  Without rows every score is 0.5."""
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = np.log(share / (1 - share)), 2**DEPTH - 1
    if not len(y) or share in (1 / (len(y) + 2), 1 - 1 / (len(y) + 2)):
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    width = x.shape[1]
    total, trees = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        feature, split, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(2) for v in (slope, curve))
            gain = lambda a, b: a * a / (b + SMOOTHING)
            better = (gain(g, h) + gain(g[..., -1:] - g, h[..., -1:] - h) - gain(g[..., -1:], h[..., -1:]))[..., :-1].reshape(n, -1)
            best = better.argmax(1)
            use = better[np.arange(n), best] > 1e-6
            feature[first : first + n] = np.where(use, best // (BINS - 1), 0)
            split[first : first + n] = np.where(use, cuts[best // (BINS - 1), best % (BINS - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > split[node])
        at = node - inner
        leaf = -RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + SMOOTHING)
        total += leaf[at]
        trees.append((feature, split, leaf))
    return Trees(base, *(np.stack(v) for v in zip(*trees)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text") -> Trees:
    """Fit on the texts whose id has a ``label`` of 0 or 1 in ``labels``.  Of
    more than ``rows`` such ids, those with the smallest hash are taken."""
    key = F.col(id_column)
    ids = labels.where("label IN (0, 1)").select(id_column, "label").join(docs.select(id_column), id_column).orderBy(F.xxhash64(key), key, "label").limit(rows)
    texts = docs.select(id_column, text_column).join(F.broadcast(ids), id_column)
    found = sorted(tuple(r) for r in texts.select(id_column, "label", statistics(F.col(text_column))).collect())
    return fit(np.array([r[2] for r in found], np.float32), np.array([r[1] for r in found], float))
