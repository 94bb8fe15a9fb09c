"""Score rows of several scoring runs applied to trades in the order of their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import risk_label

SCORE_COLUMNS = ["suspension_probability", "suspension_predicted", "model_version", "predicted_at"]


def score_history(rows: DataFrame, *others: str) -> DataFrame:
    """Per trade its ``first`` score row and the ``stored`` one after all rows apply in ``predicted_at`` order.

    A row with a NULL probability changes nothing, nor does one with the
    probability already stored. So what stays is the last row whose probability
    differs from the non-NULL one before it; ``stored`` is NULL for a trade without
    any non-NULL probability. ``others`` names further columns to keep.
    """
    columns = F.struct(*SCORE_COLUMNS, *others)
    in_order = Window.partitionBy("trade_reference").orderBy("predicted_at", *others)
    before = F.last("suspension_probability", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = F.col("_before").isNull() | (F.col("_before") != F.col("suspension_probability"))
    change_time = F.when(F.col("suspension_probability").isNotNull() & changes, F.col("predicted_at"))
    return (
        rows.withColumn("_before", before)
        .groupBy("trade_reference")
        .agg(F.min_by(columns, "predicted_at").alias("first"), F.max_by(columns, change_time).alias("stored"))
    )


def rescore_fact(fact: DataFrame, stored: DataFrame, run_ts: Column) -> DataFrame:
    """Put later scores into fact rows; only the prediction columns and ``_updated_at`` of changed rows differ.

    ``stored`` has one row per trade (``trade_reference``, struct ``stored``) from
    ``score_history``. A fact row changes when that score came after its own.
    """
    score = F.col("stored")
    changed = score.isNotNull() & (
        F.col("predicted_at").isNull() | (score["predicted_at"] > F.col("predicted_at"))
    )
    new = {c: score[c] for c in stored.schema["stored"].dataType.names if c in fact.columns}
    new |= {"risk_label": risk_label(score["suspension_predicted"]), "_updated_at": run_ts}
    joined = fact.join(stored.select("trade_reference", "stored"), on="trade_reference", how="left")
    return joined.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in fact.columns])
