"""Published warehouse views: flagged trades of the last 30 days, participant and security daily risk.

They read stored fact rows, with their features, and dimensions, joined on their keys.
A filter on the trade date prunes partitions. Spark broadcasts a dimension when its
runtime size is under the broadcast threshold (adaptive execution) and otherwise
shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.columns import rounded_mean


def _participants(dim_participant: DataFrame, side: str) -> DataFrame:
    return dim_participant.select(F.col("participant_key").alias(f"{side}_key"), F.col("participant_id").alias(f"{side}_id"))


def high_risk_trades(fact: DataFrame, dim_participant: DataFrame, dim_security: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Flagged trades dated from ``as_of - days`` on, with both participants and the security's type and segment.

    A trade without a trader is left out; one without a counterparty stays.
    """
    lo = F.date_sub(F.lit(as_of).cast("date"), days)
    rows = fact.filter((F.col("suspension_predicted") == 1) & (F.col("trade_date") >= lo)).drop("trader_id", "counterparty_id", "security_id")
    sec = dim_security.select("security_key", "security_id", "instrument_type", "market_segment")
    return (
        rows.join(_participants(dim_participant, "trader"), "trader_key")
        .join(_participants(dim_participant, "counterparty"), "counterparty_key", "left")
        .join(sec, "security_key")
        .select(
            "trade_date",
            "trade_reference",
            "trader_id",
            "counterparty_id",
            "security_id",
            "instrument_type",
            "market_segment",
            "settlement_type",
            "trade_status",
            "settlement_amount",
            "is_suspension",
            "suspension_probability",
            "risk_label",
            "model_version",
        )
    )


def participant_daily_risk(fact: DataFrame, dim_participant: DataFrame) -> DataFrame:
    """Per participant and day: trades, flagged, actual failures, mean score (4 places), actual rate."""
    daily = fact.groupBy("trader_key", "trade_date").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(F.col("suspension_predicted") == 1).alias("flagged_trades"),
        F.count_if(F.col("is_suspension") == 1).alias("actual_suspensions"),
        rounded_mean("suspension_probability", 4).alias("avg_risk_score"),
        F.count("is_suspension").alias("_settled"),
    )
    return daily.join(_participants(dim_participant, "trader"), "trader_key").select(
        "trader_id", "trade_date", "total_trades", "flagged_trades", "actual_suspensions", "avg_risk_score",
        F.try_divide(F.col("actual_suspensions").cast("double"), F.col("_settled")).alias("actual_suspension_rate"),
    )


def security_daily_heatmap(fact: DataFrame, dim_security: DataFrame) -> DataFrame:
    """Per security and day: counts, mean score (4 places), mean RSI and liquidity (2 places)."""
    daily = fact.groupBy("security_key", "trade_date").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(F.col("suspension_predicted") == 1).alias("flagged_trades"),
        F.count_if(F.col("is_suspension") == 1).alias("actual_suspensions"),
        rounded_mean("suspension_probability", 4).alias("avg_risk_score"),
        rounded_mean("rsi_5", 2, scale=8, digits=20).alias("avg_rsi_5"),
        rounded_mean("liquidite_volume_5j", 2, scale=8, digits=20).alias("avg_liquidity_5d"),
    )
    sec = dim_security.select("security_key", "security_id", "instrument_type", "market_segment")
    return daily.join(sec, on="security_key").select(
        "security_id", "instrument_type", "market_segment", "trade_date", "total_trades", "flagged_trades",
        "actual_suspensions", "avg_risk_score", "avg_rsi_5", "avg_liquidity_5d",
    )
