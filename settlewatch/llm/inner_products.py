"""Exact search for the highest inner products, longest vectors first.

Vectors are sorted by length and cut into slabs. The slab of the longest ones
gives every query a first bar: the score of its k-th best so far. The other slabs
follow in steps, each of ``GROWTH`` times as many slabs as there were before. A
query visits only those whose longest vector could pass its bar (Cauchy-Schwarz),
and each step raises the bars for the next. Inside a slab, vectors are rotated along the principal axes
of all vectors, so that the first coordinates carry most of a product; the
rest of a product cannot exceed the product of the rests' lengths, and only
vectors that can still pass the bar are multiplied in full.

Defined cases: vectors that are null, or hold null or non-finite components, take
no part, nor do rows without an id; ties go to the smaller id; vectors of other
than the most common length are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.ranking import range_buckets
from settlewatch.llm.common import cut

#: Vectors of a slab; a task holds one slab at a time.
SLAB = 16_384
#: Queries that share one copy of a slab.
QUERIES = 16_384
#: How much larger each step's number of slabs is; a larger table takes few more steps.
GROWTH = 4
#: Rotated coordinates that are multiplied before the first bound.
HEAD = 16


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products, cut off at the range of a long."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2**53:
        return (vectors @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(v, query, strict=True)) for v in vectors]
    return np.array([min(2**63 - 1, max(-(2**63), x)) for x in exact], np.int64)


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes of all vectors as columns, from the sums of their products (size x size numbers)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            total += (x / max(1.0, np.abs(x).max(initial=0))).T @ x
        yield pa.record_batch({"cell": np.arange(size * size), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[cells["cell"]] = cells["value"]
    total = np.nan_to_num(total.reshape(size, size))
    return np.linalg.eigh(total + total.T)[1][:, ::-1]


class _Slab:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
        order = np.lexsort([ids, -np.linalg.norm(vectors, axis=1)])
        self.ids, self.vectors, self.axes = ids[order], vectors[order], axes
        turned = self.vectors @ axes
        self.head, self.rest = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)
        self.length = np.linalg.norm(self.vectors, axis=1)

    def best(self, query_id: int, query: np.ndarray, bar: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for the query that reach the bar."""
        turned, size = query @ self.axes, np.linalg.norm(query)
        slack = 1e-9 * size * self.length[0] + 1e-6
        end = len(self.ids)
        if bar is not None:
            end = int(np.searchsorted(-self.length * size, -(bar - slack), "right")) if bar > 0 else end
            most = self.head[:end] @ turned[:HEAD] + self.rest[:end] * np.linalg.norm(turned[HEAD:])
            found = np.flatnonzero(most >= bar - slack)
        else:
            found = np.arange(end)
        found = found[self.ids[found] != query_id]
        scores = _products(self.vectors[found], query)
        order = np.lexsort([self.ids[found], -scores])[:k]
        return self.ids[found][order], scores[order]


def _search(rows: DataFrame, axes: np.ndarray, size: int, k: int) -> DataFrame:
    """query_id, vec_id, score from ``rows`` (slab, part, query, id, vector, bar), which hold vectors and the queries that visit them."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, vectors, slab = None, [], [], None
        for batch in batches:
            asks, names = (batch[c].to_numpy(zero_copy_only=False) for c in ("query", "id"))
            at = list(zip(batch["slab"].to_pylist(), batch["part"].to_pylist(), strict=True))
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            bars, out = batch["bar"].to_pylist(), []
            for i in range(len(at)):  # a slab's vectors come before its queries
                if at[i] != number:
                    number, ids, vectors, slab = at[i], [], [], None
                if not asks[i]:
                    ids.append(names[i])
                    vectors.append(values[i])
                elif ids:
                    slab = slab or _Slab(np.array(ids), np.array(vectors), axes)
                    found, scores = slab.best(names[i], values[i], bars[i], k)
                    out.append((np.full(len(found), names[i]), found, scores))
            if out:
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return rows.repartition("slab", "part").sortWithinPartitions("slab", "part", "query").mapInArrow(visit, "query_id long, vec_id long, score long")


def _slabs_in_reach(longest: np.ndarray):
    """How many slabs, from the first, hold a vector whose product with one of ``length`` could pass ``bar``."""

    @F.arrow_udf("int")
    def reach(bars: pa.Array, lengths: pa.Array) -> pa.Array:
        bar = bars.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
        length = lengths.to_numpy(zero_copy_only=False)
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(bar <= 1, 0.0, (bar - 1) / (length * (1 + 1e-9)))
        return pa.array(np.searchsorted(-longest, -least * (1 - 1e-12), "right").astype(np.int32))

    return reach


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank; Spark applies the limit before it shuffles."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, slab: int = SLAB) -> DataFrame:
    """query_id, rank, vec_id, score: the k highest products of each query with all other rows.

    ``vectors``: vec_id and vector (array of whole numbers as double); ``is_query``: which rows ask.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").alias("id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")).filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    if sizes is None or not sizes["size"]:
        return spark.createDataFrame([], schema)
    size, n = sizes["size"], sizes["count"]
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sized = usable.filter(F.size("vector") == size).withColumn("length", norm)
    cutted = range_buckets(sized, [], [F.desc("length"), F.col("id")], -(-n // slab))
    axes = _axes(cutted, size)
    # The length of each slab's longest vector, in descending order: a number for every SLAB vectors.
    slabs = cutted.groupBy("_range").agg(F.max("length").alias("m")).orderBy("_range").toPandas()
    longest = np.zeros(slabs["_range"].max() + 1)
    longest[slabs["_range"]] = slabs["m"]
    longest = np.maximum.accumulate(longest[::-1])[::-1]  # a number without vectors keeps the order
    asking = cutted.filter(F.coalesce("asks", F.lit(False)))
    # Queries are dealt to parts, each with its own copy of a slab, so that many queries need not pass one task.
    parts = -(-asking.count() // QUERIES)
    held = cutted.select(F.col("_range").alias("slab"), F.explode(F.sequence(F.lit(0), F.lit(max(0, parts - 1)))).alias("part"), F.lit(False).alias("query"), "id", "vector", F.lit(None).cast("long").alias("bar"))
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).cast("int").alias("part")
    start = held.filter("slab = 0").union(asking.select(F.lit(0), part, F.lit(True), "id", "vector", F.lit(None).cast("long")))
    best = cut(_ranked(_search(start, axes, size, k), k))
    reach, begin = _slabs_in_reach(longest), 1
    while begin < len(longest):
        end = min(len(longest), begin * GROWTH)
        bars = best.groupBy("query_id").agg(F.min("score").alias("bar"), F.count("*").alias("n")).select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("bar")).alias("bar"))
        reached = asking.join(bars, "id", "left").withColumn("reach", F.least(reach("bar", "length"), F.lit(end))).filter(F.col("reach") > begin)
        visits = reached.select(F.explode(F.sequence(F.lit(begin), F.col("reach") - 1)).alias("slab"), part, F.lit(True).alias("query"), "id", "vector", "bar")
        found = _search(held.filter(F.col("slab").between(begin, end - 1)).union(visits), axes, size, k)
        best = cut(_ranked(best.drop("rank").union(found), k))
        begin = end
    return best
