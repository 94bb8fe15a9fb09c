"""Ordered-sequence helpers that never put a whole key into one task.

Several features look back a bounded number of rows along a sequence: the five
previous trades of a security, the previous trade in date order, the last 96
prices for an exponential average. A plain window partitioned by security
sends all trades of a hot security to one task (a single security may carry a
large share of all trades), and a window over the global date order sends
everything to one task.

``trailing_values`` splits each sequence into buckets (trade days) and works in
two levels:

1. inside each (sequence, bucket): a bounded ROWS frame collects the previous
   values that lie in the same bucket, and the last ``n`` values of the bucket
   are kept (at most ``n`` rows per bucket leave this step);
2. on the small table of one row per (sequence, bucket): a ROWS frame over the
   ``n`` previous buckets collects the values carried in from earlier buckets
   (every bucket holds at least one row, so ``n`` buckets always suffice), and a
   running sum gives the number of rows before the bucket;

then the carry is joined back on (sequence, bucket). The row-level exchange is
on (sequence, bucket), so a hot security is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n) + F.lit(1), F.lit(1)), n)


def trailing_values(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    values: Sequence[str],
    n: int,
    prev_col: str = "_prev",
    pos_col: str = "_pos",
) -> DataFrame:
    """Attach the ``n`` preceding rows' values and the 1-based sequence position.

    A sequence is the set of rows sharing ``keys`` (all rows when ``keys`` is
    empty), ordered by ``bucket`` then ``order``, all ascending. ``keys`` and
    ``bucket`` must be non-NULL and the order must be total within a sequence.

    ``prev_col`` is an array of structs with the ``values`` fields, oldest first,
    holding up to ``n`` rows immediately before the row (the row itself
    excluded). ``pos_col`` is the row's position in its sequence.
    """
    keys = list(keys)
    part = keys + [bucket]
    fields = [df.schema[v] for v in values]
    item = F.struct(*[F.col(v) for v in values])
    item_type = T.StructType([T.StructField(f.name, f.dataType) for f in fields])

    w_in = Window.partitionBy(*part).orderBy(*order)
    rows = df.withColumn("_in_prev", F.collect_list(item).over(w_in.rowsBetween(-n, -1))).withColumn(
        "_in_pos", F.row_number().over(w_in)
    )
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = _over_buckets(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*part, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"))
    carry = bucket_carry(df, keys, bucket, order, values, n).join(before, on=part)

    empty = F.array().cast(T.ArrayType(item_type))
    return (
        rows.join(carry, on=part, how="left")
        .withColumn(prev_col, _last_n(F.concat(F.coalesce(F.col("_carry"), empty), F.col("_in_prev")), n))
        .withColumn(pos_col, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_in_pos"))
        .drop("_in_prev", "_in_pos", "_carry", "_before")
    )


def _over_buckets(keys: Sequence[str], bucket: str) -> WindowSpec:
    return (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket)


def bucket_carry(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    values: Sequence[str],
    n: int,
) -> DataFrame:
    """One row per (sequence, bucket): ``_carry``, the last ``n`` rows before the bucket.

    ``_carry`` is an array of structs of ``values``, oldest first. Only the last
    ``n`` rows that a task has of a bucket are shuffled: Spark applies the limit on
    the row number before the exchange, too, if nothing else needs the window.
    """
    keys = list(keys)
    part = keys + [bucket]
    item = F.struct(*[F.col(v) for v in values])
    w_desc = Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order])
    ranked = df.select(*dict.fromkeys([*part, *order, *values])).withColumn("_rd", F.row_number().over(w_desc))
    tails = (
        ranked.filter(F.col("_rd") <= n)
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("_rd")).alias("_p"), item.alias("_v")))).alias("_tail"))
        .select(*part, F.transform("_tail", lambda x: x["_v"]).alias("_tail"))
    )
    before = _over_buckets(keys, bucket).rowsBetween(-n, -1)
    return tails.select(*part, _last_n(F.flatten(F.collect_list("_tail").over(before)), n).alias("_carry"))


def with_rows_before(ranged: DataFrame, key: str, order: Sequence[str], n: int) -> DataFrame:
    """Repeat, in each range, the ``n`` rows that precede it in the sequence that goes on there.

    ``ranged`` comes from ``range_buckets`` over (``key``, ``order``): contiguous
    pieces of that order, so at most one sequence enters a range from the ones
    before. The repeated rows have ``_copy`` true. Frames of up to ``n`` rows over
    (``_range``, ``key``) then give every other row what a frame over its whole
    sequence would, wherever the ranges are cut.
    """
    ends = ranged.groupBy("_range").agg(F.min(F.struct(key)).alias("first"), F.max(F.struct(key)).alias("last"))
    # One or two keys per range: bounded by the number of ranges.
    cut = (
        ends.select("_range", F.explode(F.array_distinct(F.array("first", "last"))).alias("k"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("pieces"))
        .filter(F.col("pieces") > 1)
        .select(F.col(f"k.{key}").alias("_cut"))
    )
    values = [c for c in ranged.columns if c not in (key, "_range")]
    across = ranged.join(F.broadcast(cut), F.col(key).eqNullSafe(F.col("_cut")), "left_semi")
    copies = (
        bucket_carry(across, [key], "_range", order, values, n)
        .select(key, "_range", F.explode("_carry").alias("row"))
        .select(key, "_range", "row.*", F.lit(True).alias("_copy"))
    )
    return ranged.withColumn("_copy", F.lit(False)).unionByName(copies)
