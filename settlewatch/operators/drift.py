"""How far the inputs of the model have moved since training.

For each model feature and month, the mean and spread over the trades that were
scored are compared with those over the training rows. A feature that drifts by
a large part of its training deviation is a reason to look at the scores, or to
train again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.columns import month_text


def _statistics(features: Sequence[str]) -> list:
    """One struct (feature, missing, mean, std) per feature, from one pass over the rows."""
    x = {f: F.col(f).cast("double") for f in features}
    return [
        F.struct(
            F.lit(f).alias("feature"), (F.count(F.lit(1)) - F.count(x[f])).alias("missing"), F.avg(x[f]).alias("mean"), F.stddev_pop(x[f]).alias("std")
        )
        for f in features
    ]


def feature_drift(scored: DataFrame, train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature and month of ``scored`` (one row per trade, with ``day``) against the rows of ``train``.

    ``shift`` is the distance of the means in training deviations (1 for a feature
    that is constant in training). Trades without a valid date belong to no month.
    """
    monthly = (
        scored.filter(F.col("day").isNotNull())
        .groupBy(month_text("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("trades"), F.array(*_statistics(features)).alias("s"))
        .select("month", "trades", F.inline("s"))
    )
    base = train.agg(F.array(*_statistics(features)).alias("s")).select(F.inline("s"))
    base = base.select("feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std"))
    unit = F.when(F.col("train_std") == 0, F.lit(1.0)).otherwise(F.col("train_std"))
    # A row per feature.
    return monthly.join(F.broadcast(base), "feature").select(
        "feature", "month", "trades", "missing", "mean", "std", "train_mean", "train_std", ((F.col("mean") - F.col("train_mean")) / unit).alias("shift")
    )
