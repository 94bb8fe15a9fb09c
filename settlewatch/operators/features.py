"""Trade features for the suspension model.

Each function takes the current trade versions (``latest_trades``: one row per
``trade_reference`` with a parsed ``day``) and returns them with feature
columns added. Row order never matters: every ordered feature states its order
and breaks ties by ``trade_reference``.

Exchange plan (checked with ``explain``):

* participant features (daily activity, buyer and seller 5-day history) are
  pre-aggregated to one row per (participant, day) before any window, so a hot
  participant costs one small row per day; the result is joined back on
  (participant, day);
* security sequences (5-row liquidity, RSI, MACD) share one range-partitioned
  pass over (security, day, reference), cut anywhere; the global date order
  (price and quantity change) is cut the same way;
* per-security and overall scalars (exchange frequency, fill mean) are small
  aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import (
    BUY_SIDE,
    FAR_FUTURE_DAY,
    HISTORY_FAILURE_STATUSES,
    SELL_SIDE,
    after_cutoff,
    day_of_week,
    safe_ratio,
)
from settlewatch.functions.ema import macd_rows
from settlewatch.functions.ranking import last_non_null_before, range_buckets
from settlewatch.functions.sequences import trailing_values, with_rows_before
from settlewatch.session import stored

HISTORY_DAYS = 5
LIQUIDITY_ROWS = 5
RSI_WINDOW = 5
# Prices before a cut that the MACD averages need: the weight of older ones,
# at most (1 - 2/(5+1))**96 < 2e-17, is below double precision.
EMA_ROWS = 96
RSI_EPSILON = 1e-10

# Features in the order the model receives them.
MODEL_FEATURES = [
    "settlement_amount",
    "trade_price",
    "trade_quantity",
    "market_volume",
    "cutoff_depasse",
    "buyer_historical_suspens",
    "vendeur_historique_suspens",
    "daily_activity",
    "global_exchange_frequency",
    "ratio_instruction_vs_market",
    "liquidite_volume_5j",
    "rsi_5",
    "macd_diff",
    "taux_changement_prix",
    "taux_changement_volume",
    "log_tradeprice",
    "ratio_volume_prix",
    "day_of_week",
]


# Columns of the current trade versions that the features are made from.
INPUT_COLUMNS = [
    "trade_reference",
    "trade_date",
    "day",
    "trade_time",
    "trade_status",
    "trader_id",
    "security_id",
    "settlement_type",
    "settlement_amount",
    "trade_price",
    "trade_quantity",
    "market_volume",
]


def _sequence_day(day: str = "day") -> Column:
    """Day used to order sequences; NULL days sort last."""
    return F.coalesce(F.col(day), F.lit(FAR_FUTURE_DAY).cast("date"))


def with_cutoff_flag(t: DataFrame) -> DataFrame:
    """``cutoff_depasse``: 1 when submitted after 15:00 (seconds ignored), NULL time gives NULL."""
    return t.withColumn("cutoff_depasse", after_cutoff("trade_time"))


def participant_day_counts(t: DataFrame, statuses=HISTORY_FAILURE_STATUSES) -> DataFrame:
    """One row per (trader_id, day): trades that day, and rows and failures of each side."""
    side = F.col("settlement_type")
    failed = F.col("trade_status").isin(*statuses)
    return (
        t.filter(F.col("trader_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("trader_id", "day")
        .agg(
            F.count(F.lit(1)).alias("daily_activity"),
            F.count_if(side == BUY_SIDE).alias("_buy_rows"),
            F.count_if((side == BUY_SIDE) & failed).alias("_buy_failed"),
            F.count_if(side == SELL_SIDE).alias("_sell_rows"),
            F.count_if((side == SELL_SIDE) & failed).alias("_sell_failed"),
        )
    )


def participant_day_table(t: DataFrame, days: int = HISTORY_DAYS, statuses=HISTORY_FAILURE_STATUSES) -> DataFrame:
    """One row per (trader_id, day): trades that day and the 5-day side histories."""
    return participant_day_rates(participant_day_counts(t, statuses), days)


def participant_day_rates(daily: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """The side histories of each row of ``participant_day_counts``.

    History of day d = rows of the same trader and side dated d-days … d-1
    (calendar days; the day itself never counts). Rate = rows with a history
    failure status / rows, 0.0 for an empty history.
    """
    w = Window.partitionBy("trader_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)

    def rate(failed_col: str, rows_col: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(failed_col).over(w).cast("double"), F.sum(rows_col).over(w)), F.lit(0.0))

    return daily.select(
        "trader_id",
        "day",
        F.col("daily_activity").cast("int").alias("daily_activity"),
        rate("_buy_failed", "_buy_rows").alias("_buy_rate"),
        rate("_sell_failed", "_sell_rows").alias("_sell_rate"),
    )


def with_participant_features(t: DataFrame, days: int = HISTORY_DAYS, statuses=HISTORY_FAILURE_STATUSES) -> DataFrame:
    """``daily_activity``, ``buyer_historical_suspens``, ``vendeur_historique_suspens``.

    Rows with a NULL trader or day get 0 and 0.0; the buyer rate is set on
    XRVP rows only and the seller rate on XDVP rows only (0.0 elsewhere).
    """
    return join_participant_days(t, participant_day_table(t, days, statuses))


def join_participant_days(t: DataFrame, table: DataFrame) -> DataFrame:
    """``t`` with the participant features that ``table`` (from ``participant_day_rates``) has for its day."""
    side = F.col("settlement_type")
    return (
        t.join(table, on=["trader_id", "day"], how="left")
        .withColumn("daily_activity", F.coalesce(F.col("daily_activity"), F.lit(0)).cast("int"))
        .withColumn(
            "buyer_historical_suspens",
            F.when(side == BUY_SIDE, F.coalesce(F.col("_buy_rate"), F.lit(0.0))).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "vendeur_historique_suspens",
            F.when(side == SELL_SIDE, F.coalesce(F.col("_sell_rate"), F.lit(0.0))).otherwise(F.lit(0.0)),
        )
        .drop("_buy_rate", "_sell_rate")
    )


def security_activity(t: DataFrame) -> DataFrame:
    """Per security: distinct trade days and their share of all distinct trade days.

    Uses the whole table, later days included.
    """
    dated = t.filter(F.col("day").isNotNull()).select("security_id", "day")
    total_days = dated.select("day").distinct().agg(F.count(F.lit(1))).scalar()
    return (
        dated.distinct()
        .groupBy("security_id")
        .agg(F.count(F.lit(1)).alias("active_days"))
        .withColumn("global_exchange_frequency", F.col("active_days") / total_days)
    )


def with_exchange_frequency(t: DataFrame) -> DataFrame:
    freq = security_activity(t).select("security_id", "global_exchange_frequency")
    return t.join(freq, on="security_id", how="left")


def with_market_ratio(t: DataFrame) -> DataFrame:
    """``ratio_instruction_vs_market`` = amount / market volume; NULL when the volume is NULL or 0."""
    return t.withColumn("ratio_instruction_vs_market", safe_ratio("settlement_amount", "market_volume"))


def with_price_transforms(t: DataFrame) -> DataFrame:
    """``log_tradeprice`` = ln(1 + price); ``ratio_volume_prix`` = quantity / price, 0 when not finite."""
    return t.withColumn("log_tradeprice", F.log1p("trade_price")).withColumn(
        "ratio_volume_prix", F.coalesce(safe_ratio("trade_quantity", "trade_price"), F.lit(0.0))
    )


def with_day_of_week(t: DataFrame) -> DataFrame:
    return t.withColumn("day_of_week", day_of_week("day"))


SEQUENCE = ["_seq_day", "trade_reference"]


def _in_range():
    return Window.partitionBy("_range", "security_id").orderBy(*SEQUENCE)


def security_sequences(t: DataFrame, ranges: int | None = None) -> DataFrame:
    """Trades in the order of their security, day (NULL last) and reference, cut into contiguous ranges.

    Only the columns of the sequence features are kept. A busy security spreads
    over many ranges, also within one day; the features repeat the few rows before
    each cut (``with_rows_before``), so results do not depend on ``ranges``.
    """
    narrow = t.select(
        "trade_reference", "security_id", "settlement_type", "settlement_amount", "trade_price", _sequence_day().alias("_seq_day")
    )
    return range_buckets(narrow, ["security_id"], [F.col(c) for c in SEQUENCE], ranges)


def liquidity_rolling(seq: DataFrame) -> DataFrame:
    """``_rolling_5``: mean settlement amount of up to 5 preceding trades of the security, NULL on its first."""
    rows = with_rows_before(seq.drop("settlement_type", "trade_price"), "security_id", SEQUENCE, LIQUIDITY_ROWS)
    preceding = _in_range().rowsBetween(-LIQUIDITY_ROWS, -1)
    return rows.withColumn("_rolling_5", F.avg("settlement_amount").over(preceding)).filter(~F.col("_copy"))


def macd_table(seq: DataFrame) -> DataFrame:
    """``(trade_reference, macd_diff)`` of the price series of each security; 0 on rows without a price.

    Rows without a price leave the averages as they are. The averages run over
    sorted rows in Arrow batches (``settlewatch.functions.ema``).
    """
    prices = seq.filter(F.col("trade_price").isNotNull()).drop("settlement_type", "settlement_amount")
    rows = with_rows_before(prices, "security_id", SEQUENCE, EMA_ROWS)
    ordered = rows.withColumn("_n", F.row_number().over(_in_range())).sortWithinPartitions("_range", "security_id", *SEQUENCE)
    macd = ordered.select("trade_reference", "trade_price", "_n", "_copy").mapInPandas(
        macd_rows, "trade_reference string, macd_diff double"
    )
    unpriced = seq.filter(F.col("trade_price").isNull())
    return macd.unionByName(unpriced.select("trade_reference", F.lit(0.0).alias("macd_diff")))


def rsi_table(seq: DataFrame) -> DataFrame:
    """``(trade_reference, rsi_5)`` over the buy-side (XRVP) prices of each security; NULL on other rows.

    delta = price - previous price of the series; gain/loss = its positive/negative
    part (NULL where the delta is). Their means over the current and 4 previous
    rows feed ``100 - 100 / (1 + gain / (loss + 1e-10))``.
    """
    buy = F.coalesce(F.col("settlement_type") == BUY_SIDE, F.lit(False))
    rows = with_rows_before(seq.filter(buy).drop("settlement_type", "settlement_amount"), "security_id", SEQUENCE, RSI_WINDOW)
    delta = F.col("_delta")
    recent = _in_range().rowsBetween(-(RSI_WINDOW - 1), 0)
    gain = F.avg(F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))).over(recent)
    loss = F.avg(F.when(delta.isNotNull(), F.greatest(-delta, F.lit(0.0)))).over(recent)
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / (loss + F.lit(RSI_EPSILON)))
    scored = (
        rows.withColumn("_delta", F.col("trade_price") - F.lag("trade_price").over(_in_range()))
        .withColumn("rsi_5", rsi)
        .filter(~F.col("_copy"))
        .select("trade_reference", "rsi_5")
    )
    return scored.unionByName(seq.filter(~buy).select("trade_reference", F.lit(None).cast("double").alias("rsi_5")))


def with_liquidity_fill(t: DataFrame) -> DataFrame:
    """Fill ``_rolling_5`` into ``liquidite_volume_5j`` and add ``moyenne_volume_5j``.

    A NULL rolling value (first row of a security) takes the last non-NULL
    rolling value earlier in the (security, day, reference) order, which lies
    in an earlier security; before any, the mean of all non-NULL rolling values.
    ``moyenne_volume_5j`` is that mean on every row.

    The carry is computed on one row per security (its last rolling value),
    as a range-partitioned prefix over the security list.
    """
    mean_rolling = t.agg(F.avg("_rolling_5")).scalar()
    last_per_security = t.groupBy("security_id").agg(
        F.max_by("_rolling_5", F.struct(F.col("_seq_day"), F.col("trade_reference"))).alias("_last_rolling")
    )
    return fill_liquidity(t, mean_rolling, last_per_security)


def fill_liquidity(t: DataFrame, mean_rolling: Column, last_per_security: DataFrame) -> DataFrame:
    """``with_liquidity_fill`` from the mean of all rolling values and each security's ``_last_rolling``."""
    carry = last_non_null_before(last_per_security, [F.col("security_id")], "_last_rolling", "_carried").select(
        "security_id", F.col("_carried").alias("_carry")
    )
    return (
        t.join(carry, on="security_id", how="left")
        .withColumn("liquidite_volume_5j", F.coalesce(F.col("_rolling_5"), F.col("_carry"), mean_rolling))
        .withColumn("moyenne_volume_5j", mean_rolling)
        .drop("_carry")
    )


def liquidity_table(seq: DataFrame) -> DataFrame:
    """``(trade_reference, liquidite_volume_5j, moyenne_volume_5j)``.

    The rolling means are checkpointed to the shared folder, since the fill reads
    them three times (mean, last value per security, rows).
    """
    rolling = liquidity_rolling(seq).select("trade_reference", "security_id", "_seq_day", "_rolling_5").checkpoint(eager=True)
    return with_liquidity_fill(rolling).select("trade_reference", "liquidite_volume_5j", "moyenne_volume_5j")


def prior_row_changes(t: DataFrame) -> DataFrame:
    """``taux_changement_prix`` / ``taux_changement_volume`` vs the previous trade in global (day, reference) order.

    current / previous - 1; 0 on the first row, where the previous value is 0,
    and on rows with a NULL day. The global order is range-partitioned into
    contiguous pieces; the previous row of a piece's first trade comes from
    the small one-row-per-piece table.
    """
    t = t.select("trade_reference", "day", "trade_price", "trade_quantity")
    dated = t.filter(F.col("day").isNotNull())
    undated = t.filter(F.col("day").isNull())
    # Contiguous ranges of the global order are the buckets, so a large day is split too.
    ranged = range_buckets(dated, [], [F.col("day"), F.col("trade_reference")])
    seq = trailing_values(ranged, [], "_range", ["day", "trade_reference"], ["trade_price", "trade_quantity"], 1).drop("_range")
    prev = F.get(F.col("_prev"), 0)

    def change(cur: str, field: str) -> Column:
        return F.coalesce(F.try_divide(F.col(cur).cast("double"), prev[field].cast("double")) - F.lit(1.0), F.lit(0.0))

    changed = (
        seq.withColumn("taux_changement_prix", change("trade_price", "trade_price"))
        .withColumn("taux_changement_volume", change("trade_quantity", "trade_quantity"))
        .drop("_prev", "_pos")
    )
    changes = ["trade_reference", "taux_changement_prix", "taux_changement_volume"]
    return changed.select(changes).unionByName(
        undated.select("trade_reference", *[F.lit(0.0).alias(c) for c in changes[1:]])
    )


def engineer_features(t: DataFrame) -> DataFrame:
    """All model features on the current trade versions (OPEN trades included, as history).

    The input is written once, with all of its columns: callers select the ones they
    need (``INPUT_COLUMNS`` at least) first. Row-wise features are plain columns; each ordered or
    grouped feature family reads the columns it needs from there into a narrow
    (trade_reference, features) frame, which is joined back on the unique trade key.
    """
    t = stored(t, "current-trades")
    key = "trade_reference"
    seq = security_sequences(t)
    families = [
        with_participant_features(t).select(key, "daily_activity", "buyer_historical_suspens", "vendeur_historique_suspens"),
        liquidity_table(seq),
        macd_table(seq),
        rsi_table(seq).filter(F.col("rsi_5").isNotNull()),  # the join gives the others their NULL
        prior_row_changes(t),
    ]
    out = t
    for fam in families:
        out = out.join(fam, on=key, how="left")
    # Row-wise features come last, so that the joins do not shuffle them.
    return with_day_of_week(with_price_transforms(with_market_ratio(with_cutoff_flag(with_exchange_frequency(out)))))
