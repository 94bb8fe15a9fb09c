"""What raised or lowered the score of a trade, for a linear model.

The log-odds of a logistic regression are its intercept plus one product for
each feature: its coefficient times the scaled value. These products say how much
each feature contributed, and add up to the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.operators import ml


def score_contributions(rows: DataFrame, preparation: ml.Preparation, coefficients: list[float], intercept: float) -> DataFrame:
    """One row per trade and model feature, the greatest contribution first.

    ``rows`` hold the features before scaling; ``coefficients`` are in the order of
    ``preparation.features``. A NULL feature has the input 0 and contributes nothing.
    """
    rows = ml.one_hot(rows, preparation.categories)
    parts = []
    for feature, weight in zip(preparation.features, coefficients, strict=True):
        value = F.col(feature).cast("double")
        scaled = F.coalesce(preparation.scaled(feature), F.lit(0.0))
        contribution = scaled * F.lit(float(weight))
        # Structs sort by their first field, then by the next.
        parts.append(F.struct((-contribution).alias("least"), F.lit(feature).alias("feature"), value.alias("value"), scaled.alias("model_input"), contribution.alias("contribution")))
    ordered = rows.select("trade_reference", F.sort_array(F.array(*parts)).alias("parts"))
    log_odds = F.aggregate("parts", F.lit(float(intercept)), lambda total, p: total + p["contribution"])
    each = ordered.withColumn("probability", 1 / (1 + F.exp(-log_odds))).select("trade_reference", "probability", F.posexplode("parts").alias("place", "p"))
    return each.select(
        "trade_reference", "p.feature", "p.value", "p.model_input", "p.contribution", (F.col("place") + 1).cast("int").alias("rank"),
        F.lit(float(intercept)).alias("base_value"), "probability",
    )
