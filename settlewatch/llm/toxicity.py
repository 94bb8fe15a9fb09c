"""Toxicity categories predicted by a chain of linear models.

Each category has a logistic model over the words of a text and their
beginnings (for inflected forms). Models stand in a fixed order, and each also
sees the probabilities of the categories before it. In training those come
from models that have not seen the document (out-of-fold), as they will for new texts.

Categories are the 0/1 columns that the labels have. Where they have a single
one, such as ``toxic``, the texts marked by it are first parted into ``kinds`` by
the terms that they share; the kinds are the earlier links of the chain, and the
label itself is the last.

The fit takes at most ``MAX_LABELS`` labelled documents, on any corpus, and every
term that is telling among them. Defined cases: null and empty texts have no terms
and score like a text without any; rows with a null label are ignored; without
labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm.common import learning_sample, text_udf
from settlewatch.llm.language import lower_words

MAX_LABELS = 20_000
#: Terms that are less telling than this are common by chance among millions of terms.
LEAST_RATIO = 15.0
FOLDS = 4
STEMS = (4, 5, 6, 7, 8)  # bytes of a word's beginning


def text_terms(text: str | None) -> set[bytes]:
    """The distinct words of a text and, marked by ``*``, the beginnings of longer words."""
    words = set(lower_words(text or ""))
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEMS))


@dataclass
class LinearModel:
    weights: np.ndarray  # of the terms, then of the earlier categories' probabilities
    bias: float

    def predict(self, row: np.ndarray, term: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """row, term: the terms of each row, as pairs; earlier: rows x earlier categories."""
        n = len(self.weights) - earlier.shape[1]
        margin = np.bincount(row, self.weights[term], len(earlier)) + earlier @ self.weights[n:] + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_linear(row: np.ndarray, term: np.ndarray, earlier: np.ndarray, y: np.ndarray, terms: int, steps: int = 300, rate: float = 0.1, ridge: float = 1e-4) -> LinearModel:
    """Logistic regression by full-batch Adam with steps that shrink to nothing."""
    model = LinearModel(np.zeros(terms + earlier.shape[1]), 0.0)
    mean, square = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for t in range(1, steps + 1):
        off = (model.predict(row, term, earlier) - y) / max(1, len(y))
        slope = np.concatenate([np.bincount(term, off[row], terms), off @ earlier, [off.sum()]])
        slope[:-1] += ridge * model.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.9 * square + 0.1 * slope**2
        move = rate * (1 - t / (steps + 1)) * mean / (np.sqrt(square * (1 - 0.9**t)) + 1e-8)
        model.weights -= move[:-1]
        model.bias -= move[-1]
    return model


@dataclass
class ToxicityChain:
    categories: list[str]
    terms: dict[bytes, int]
    models: list[LinearModel]

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each category for each text."""
        stems = [{t[:-1] for t in self.terms if t.endswith(b"*") and len(t) == n + 1} for n in STEMS]
        found = []
        for text in texts:
            words = set(lower_words(text or ""))
            hits = words & self.terms.keys()
            for n, known in zip(STEMS, stems, strict=True):
                if known and {w[:n] for w in words} & known:
                    hits |= {w[:n] + b"*" for w in words if len(w) > n and w[:n] in known}
            found.append([self.terms[h] for h in hits])
        row, term = np.repeat(np.arange(len(texts)), [len(x) for x in found]), np.array([t for x in found for t in x], np.int64)
        out = np.zeros((len(texts), 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(row, term, out)])
        return out


def fit_chain(row: np.ndarray, term: np.ndarray, labels: np.ndarray, terms: int, folds: int = FOLDS) -> list[LinearModel]:
    """A model for each column of ``labels``, trained with out-of-fold probabilities of the columns before it."""
    n, models = len(labels), []
    fold, earlier = np.arange(n) % folds, np.zeros((n, 0))
    for k in range(labels.shape[1]):
        y, unseen = labels[:, k], np.zeros(n)
        for f in range(folds):
            seen = fold != f
            place = np.cumsum(seen) - 1
            own = seen[row]
            part = fit_linear(place[row[own]], term[own], earlier[seen], y[seen], terms)
            unseen[~seen] = part.predict(row, term, earlier)[~seen]
        models.append(fit_linear(row, term, earlier, y, terms))
        earlier = np.column_stack([earlier, unseen])
    return models


def _terms(text: Column, wanted: set[bytes] | None = None) -> Column:
    """The terms of a text, or those of them that are wanted, as strings of one character per byte."""

    def make():
        terms = lambda text: text_terms(text) if wanted is None else text_terms(text) & wanted
        return lambda texts: pa.array([[x.decode("latin-1") for x in terms(t.as_py())] for t in texts], pa.list_(pa.string()))

    return text_udf("array<string>", make)(text)


def part_into_kinds(row: np.ndarray, term: np.ndarray, marked: np.ndarray, terms: int, kinds: int, rounds: int = 20) -> np.ndarray:
    """0/1 column for each kind of marked texts, largest kind first: k-means on the directions of their terms.

    A marked text without terms is of no kind, and neither are texts that aren't marked.
    """
    n = len(marked)
    own = marked[row] > 0
    row, term = row[own], term[own]
    held = np.bincount(row, minlength=n)
    some = held > 0
    share = 1 / np.sqrt(held[row])
    closeness = lambda centre: np.bincount(row, centre[term] * share, n)
    centres, nearest = np.zeros((0, terms)), np.where(some, 0.0, np.inf)
    while some.any() and len(centres) < kinds:
        # Start from texts that are unlike all before: the first has the most terms.
        first = int(np.argmax(held)) if not len(centres) else int(np.argmin(nearest))
        centre = np.bincount(term[row == first], minlength=terms) / np.sqrt(held[first])
        centres = np.vstack([centres, centre])
        nearest = np.where(some, np.maximum(nearest, closeness(centre)), np.inf)
    kind = np.full(n, -1)
    for _ in range(rounds if len(centres) else 0):
        now = np.where(some, np.argmax([closeness(c) for c in centres], 0), -1)
        if (now == kind).all():
            break
        kind = now
        sums = np.array([np.bincount(term, share * (kind[row] == k), terms) for k in range(len(centres))])
        centres = sums / np.maximum(1e-12, np.linalg.norm(sums, axis=1, keepdims=True))
    sizes = [-(kind == k).sum() for k in range(kinds)]
    return np.column_stack([kind == k for k in np.argsort(sizes, kind="stable")]).astype(np.float64)


def _telling(k: Column, n: Column, share: float) -> Column:
    """How much more often a term stands in marked texts (k of n) than by chance, as a log-likelihood ratio."""
    rate = F.lit(min(0.99, max(0.01, share)))
    part = lambda seen, by_chance: F.when(seen > 0, seen * F.log(seen / (n * by_chance))).otherwise(0.0)
    return F.when(k > n * rate, 2 * (part(k, rate) + part(n - k, 1 - rate))).otherwise(0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",), kinds: int = 3, max_labels: int = MAX_LABELS) -> ToxicityChain:
    """Learn ``labels`` (doc_id and 0/1 ``categories``) from the texts of ``docs``, leaving out the held-out quarter.

    With several categories the chain has them in the given order, else ``kind_1`` to ``kind_<kinds>`` and the one category.
    """
    marks = [f"mark_{i}" for i in range(len(categories))]
    known = labels.select("doc_id", *[F.col(c).alias(m) for c, m in zip(categories, marks, strict=True)]).dropna()
    known = known.groupBy("doc_id").agg(*[F.max(m).alias(m) for m in marks])
    sample = F.broadcast(learning_sample(known, "doc_id", max_labels))
    read = docs.select("doc_id", "text").join(sample, "doc_id")
    total = read.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in marks]).first()
    names = [*(f"kind_{k + 1}" for k in range(kinds if len(categories) == 1 else 0)), *categories]
    if not total["n"]:
        return ToxicityChain(names, {}, [LinearModel(np.zeros(k), -500.0) for k in range(len(names))])
    each = read.select(*marks, F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"), *[F.sum(m).alias(m) for m in marks]).filter("n >= 3")
    ratio = F.array_max(F.array(*[_telling(F.col(m), F.col("n"), total[m] / total["n"]) for m in marks]))
    chosen = each.filter(ratio >= LEAST_RATIO).select("term").orderBy("term").toPandas()["term"]
    terms = {t.encode("latin-1"): i for i, t in enumerate(chosen)}
    rows = read.select("doc_id", *marks, _terms(F.col("text"), set(terms)).alias("terms")).orderBy("doc_id").toPandas()
    pairs = [(i, terms[t.encode("latin-1")]) for i, held in enumerate(rows["terms"]) for t in held]
    row, term = np.array(pairs, np.int64).reshape(-1, 2).T
    y = rows[marks].to_numpy(np.float64)
    if len(categories) == 1:
        y = np.column_stack([part_into_kinds(row, term, y[:, 0], len(terms), kinds), y])
    return ToxicityChain(names, terms, fit_chain(row, term, y, len(terms)))


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """Struct with the probability of each category for the whole text."""
    shared = SparkSession.active().sparkContext.broadcast(chain)

    def make():
        def work(texts: pa.Array) -> pa.Array:
            found = shared.value.predict(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(found.shape[1])], shared.value.categories)

        return work

    return text_udf(f"struct<{','.join(f'{c}:double' for c in chain.categories)}>", make)(text)
