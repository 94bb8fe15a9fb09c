"""Whether the participants' failure rates used in training hold outcomes that were not known in time.

The rate of a trade counts the earlier trades of its participant as they are
today. Some of them had no outcome yet when the trade arrived. Here each day of a
participant and side is a list of changes in time: a version of a trade adds to
its day when it arrives, and is taken off when the next version does. A trade asks
each of the days before it for the sum of all changes so far, and for the sum in
the end. So no trade meets the others one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import BUY_SIDE, HISTORY_FAILURE_STATUSES, SELL_SIDE, parse_day
from settlewatch.operators.features import HISTORY_DAYS

DAY = ["trader_id", "settlement_type", "day"]


def _changes(versions: DataFrame) -> DataFrame:
    """``trades`` and ``failures`` that each version adds to its day, and takes off again when the next one arrives."""
    failed = F.coalesce(F.col("trade_status").isin(*HISTORY_FAILURE_STATUSES), F.lit(False)).cast("int")
    change = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("trades"), (failed * sign).alias("failures"))
    both = F.array(change(F.col("received_at"), 1), change(F.col("replaced_at"), -1))
    return versions.select(*DAY, F.inline(both)).filter(F.col("at").isNotNull())


def _rate(trades: str, failures: str) -> Column:
    return F.coalesce(F.try_divide(F.col(failures).cast("double"), F.col(trades)), F.lit(0.0))


def history_rates(trades: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Per buy or sell trade: history trades and failure rate as used in training, and as known when the trade first arrived."""
    versions = trades.dropDuplicates(["trade_reference", "received_at"]).select(
        "trade_reference", "received_at", "trader_id", "settlement_type", "trade_status", parse_day("trade_date").alias("day")
    )
    of_trade = Window.partitionBy("trade_reference").orderBy("received_at")
    versions = versions.withColumn("replaced_at", F.lead("received_at").over(of_trade)).withColumn("first_at", F.min("received_at").over(of_trade))
    counted = versions.filter(F.col("trader_id").isNotNull() & F.col("day").isNotNull() & F.col("settlement_type").isin(BUY_SIDE, SELL_SIDE))

    asked = counted.filter(F.col("replaced_at").isNull()).select(
        "trader_id", "settlement_type", F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1))).alias("day"), F.col("first_at").alias("at"), "trade_reference"
    )
    rows = _changes(counted).unionByName(asked, allowMissingColumns=True)
    # What arrives at the same moment was not known before.
    until_then = Window.partitionBy(*DAY).orderBy("at", F.col("trade_reference").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_the_end = Window.partitionBy(*DAY)
    sums = {f"{name}_{c}": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in ("trades", "failures") for name, w in (("known", until_then), ("trained", in_the_end))}
    per_trade = (
        rows.withColumns(sums)
        .filter(F.col("trade_reference").isNotNull())
        .groupBy("trade_reference")
        .agg(F.first("at").alias("first_received_at"), *[F.sum(c).alias(c) for c in sums])
    )
    return per_trade.select(
        "trade_reference", "first_received_at", "trained_trades", _rate("trained_trades", "trained_failures").alias("trained_rate"),
        "known_trades", _rate("known_trades", "known_failures").alias("known_rate"),
    )
