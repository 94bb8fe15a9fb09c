"""Exact positions and running totals in a global sort order without a single-partition window.

``ordered_position`` numbers rows 1, 2, … in ascending order within groups,
the way ``row_number() over (partition by g order by v)`` does, but spreads
the work: rows are range-partitioned on (g, v), numbered inside each range,
and each range adds the row counts of the earlier ranges of the same group
(a table of one row per range and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.session import shared_dir


def ordered_position(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    out: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order`` within ``groups``.

    ``order`` must be total within a group (ties give an arbitrary but
    consistent numbering). ``ranges`` defaults to the shuffle partition count.
    """
    groups = list(groups)
    ranged = range_buckets(df, groups, order, ranges)
    w = Window.partitionBy("_range", *groups).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w))
    counts = local.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_n"))
    wg = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("_range")
    offsets = counts.select(
        "_range", *groups, F.coalesce(F.sum("_n").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return (
        local.join(F.broadcast(offsets), on=["_range", *groups], how="left")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_off")
    )


def range_buckets(df: DataFrame, groups: Sequence[str], order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """Add ``_range``: the index of the contiguous piece of the (groups, order) sort order holding the row.

    The range bounds come from a sample of the input, so two evaluations of
    the same plan could cut differently; the assignment is therefore
    checkpointed to the shared folder and every later branch reads the same
    pieces (which also survives the loss of an executor).
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in groups], *order).withColumn("_range", F.spark_partition_id())
    return ranged.checkpoint(eager=True)



def running_sum(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: sum of ``value`` over the rows strictly before each row in ``order`` within ``groups``.

    Like ``sum(value) over (partition by groups order by ... rows between
    unbounded preceding and 1 preceding)``, computed per range of the sort
    order plus the totals of earlier ranges.
    """
    groups = list(groups)
    ranged = range_buckets(df, groups, order, ranges)
    w = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = local.groupBy("_range", *groups).agg(F.sum(value).alias("_t"))
    wg = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("_range")
    offsets = totals.select(
        F.col("_range").alias("_of_range"), *[F.col(g).alias(f"_of_{i}") for i, g in enumerate(groups)],
        F.coalesce(F.sum("_t").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # A NULL group is a group like any other, so its keys must match too.
    same = F.col("_range") == F.col("_of_range")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_of_{i}"))
    return (
        local.join(F.broadcast(offsets), on=same, how="left")
        .withColumn(out, F.col("_off") + F.col("_local"))
        .drop("_range", "_local", "_off", "_of_range", *[f"_of_{i}" for i in range(len(groups))])
    )


def last_non_null_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` strictly before each row in the global ``order``."""
    ranged = range_buckets(df, [], order, ranges)
    w = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    ends = (
        ranged.filter(F.col(value).isNotNull())
        .groupBy("_range")
        .agg(F.max_by(F.col(value), F.struct(*order)).alias("_end"))
    )
    wr = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # A range without non-NULL values still needs the carry of the ranges before it.
    all_ranges = ranged.select("_range").distinct()
    carry = (
        all_ranges.join(ends, "_range", "left")
        .select("_range", F.last("_end", ignorenulls=True).over(wr).alias("_carry"))
    )
    return (
        local.join(F.broadcast(carry), on="_range", how="left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_range", "_local", "_carry")
    )
