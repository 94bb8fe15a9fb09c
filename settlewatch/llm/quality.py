"""Quality scores of documents: gradient-boosted trees over histograms of text statistics.

``fit_quality`` learns from at most ``MAX_LABELS`` labelled documents, so the
fit takes the same memory on any corpus; ``quality_score`` scores every text.
Trees are kept as arrays of equal depth, and a batch of documents goes down all
trees together.

Defined cases: null and empty texts get the score of a text without words;
labels without a document, a null label or a null id are ignored; without
labelled documents every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.llm.common import learning_sample, text_udf

#: Bound on the labelled documents that a model learns from.
MAX_LABELS = 20_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "call": b"!?", "symbol": b"#$%&*+/<=>@\\^_`{|}~", "quote": b"\"'()[]-", "line": b"\n", "high": bytes(range(128, 256)),
}
_MEMBER = np.array([[b in members for b in range(256)] for members in _CLASSES.values()], np.float64)
FEATURES = ("bytes", "words", "word_length", "distinct", "repeated_next", "longest_word", "repeated_lines", "short_words", *_CLASSES)


def text_statistics(text: str | None) -> list[float]:
    """One number for each of ``FEATURES``, over the whole text."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(FEATURES)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return [
        np.log1p(len(raw)), np.log1p(len(words)), lengths.mean(), len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, float(lengths.max()),
        1 - len(set(lines)) / len(lines), (lengths <= 3).sum() / n, *(_MEMBER @ counts / len(raw)),
    ]


def statistics_column(text: Column) -> Column:
    return text_udf("array<double>", lambda: lambda texts: pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64())))(text)


@dataclass
class Trees:
    """Complete binary trees as arrays: node i has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right if above
    value: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        node, tree, row = np.zeros((len(x), trees), np.int64), np.arange(trees)[None, :], np.arange(len(x))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.value[tree, node - inner].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boosted trees for the labels ``y``; splits are found on histograms of gradients, level by level."""
    inner, n_features = 2**depth - 1, x.shape[1] if x.ndim == 2 else len(FEATURES)
    if not len(y):
        return Trees(0.0, np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, inner + 1)))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for j in range(n_features)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    cell = binned + np.arange(n_features) * bins
    rate_1 = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_1 / (1 - rate_1)))
    margin = np.full(len(y), base)
    features, thresholds, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            at, width = 2**level - 1, 2**level
            index = (cell + ((node - at) * n_features * bins)[:, None]).ravel()
            g, h = (np.bincount(index, np.repeat(v, n_features), width * n_features * bins).reshape(width, n_features, bins).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < least / 4) | (all_h - h < least / 4)] = -1
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, b in enumerate(best):
                j, cut = divmod(int(b), bins)
                if gain[k, j, cut] > 1e-6 and cut < len(edges[j]):
                    features[t, at + k], thresholds[t, at + k] = j, edges[j][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        values[t] = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        margin += values[t][leaf]
    return Trees(base, features, thresholds, values)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> Trees:
    """Learn ``labels`` (doc_id, quality) from the texts of ``docs``, leaving out the held-out quarter."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = F.broadcast(learning_sample(known, "doc_id", max_labels))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(statistics_column(F.col("text")).alias("x"), "quality").toPandas()
    return fit_trees(np.array(rows["x"].tolist(), np.float64).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(np.float64))


def quality_score(text: Column, model: Trees) -> Column:
    """Score between 0 and 1 of the whole text; higher means that a good label is likelier."""

    def make():
        return lambda texts: pa.array(model.predict(np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))))

    return text_udf("double", make)(text)
