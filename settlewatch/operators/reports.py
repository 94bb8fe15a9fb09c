"""Risk reporting of the operations dashboard.

Every page reads the current score of each scored trade (``score_view``), or
that score joined to the trade's current version (``dashboard_dataset``). All
aggregations are single hash aggregates with map-side partial aggregation; top-k
pages use ``orderBy(...).limit(k)`` (a bounded top-k per task) and membership
lists of proven size (k rows) are broadcast.

``start``/``end`` bound the trade day inclusively; ``None`` means no bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import (
    FAILURE_STATUSES,
    SETTLED_STATUS,
    after_cutoff,
    day_name,
    exact_mean,
    is_suspension,
    month_text,
    outcome,
    risk_label,
    round_half_up,
    threshold_decision,
)
from settlewatch.functions.ranking import ordered_position
from settlewatch.session import new_run_dir
from settlewatch.sources.tables import EXACT_CSV, in_day_range

def _flagged() -> Column:
    return F.col("suspension_predicted") == 1


def _is_actual() -> Column:
    return F.col("trade_status").isin(*FAILURE_STATUSES)


def _is_settled() -> Column:
    return F.col("trade_status").isin(*FAILURE_STATUSES, SETTLED_STATUS)


def _dated(sv: DataFrame, start=None, end=None) -> DataFrame:
    return in_day_range(sv.filter(F.col("day").isNotNull()), start, end)


def daily_trend(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Per day: total, flagged, actual failures, settled, predicted and actual rates."""
    return (
        _dated(sv, start, end)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_flagged()).alias("flagged"),
            F.count_if(_is_actual()).alias("actual"),
            F.count_if(_is_settled()).alias("settled"),
        )
        .withColumn("predicted_rate", F.col("flagged") / F.col("total"))
        .withColumn("actual_rate", F.try_divide(F.col("actual").cast("double"), F.col("settled")))
    )


def overview_kpis(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Headline cards: trades, flagged, rates and distinct flagged participants."""
    return (
        _dated(sv, start, end)
        .agg(
            F.count(F.lit(1)).alias("total_trades"),
            F.count_if(_flagged()).alias("flagged"),
            F.count_if(_is_actual()).alias("actual"),
            F.count_if(_is_settled()).alias("settled"),
            F.count_distinct(F.when(_flagged(), F.col("trader_id"))).alias("high_risk_participants"),
        )
        .select(
            "total_trades",
            "flagged",
            F.try_divide(F.col("flagged").cast("double"), F.col("total_trades")).alias("predicted_rate"),
            "actual",
            "settled",
            F.try_divide(F.col("actual").cast("double"), F.col("settled")).alias("actual_rate"),
            "high_risk_participants",
        )
    )


def outcome_breakdown(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Scored trades per outcome bucket, most frequent first."""
    return (
        _dated(sv, start, end)
        .groupBy(outcome(is_suspension("trade_status")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("trades"))
        .orderBy(F.col("trades").desc(), "outcome")
    )


def participant_league(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Participants with counts, mean score and rates, dense-ranked by predicted rate (highest first)."""
    league = (
        in_day_range(sv, start, end)
        .filter(F.col("trader_id").isNotNull())
        .groupBy("trader_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_flagged()).alias("flagged"),
            F.count_if(_is_actual()).alias("confirmed"),
            F.count_if(_is_settled()).alias("settled"),
            F.avg("suspension_probability").alias("mean_score"),
        )
        .withColumn("predicted_rate", F.col("flagged") / F.col("total"))
        .withColumn("actual_rate", F.try_divide(F.col("confirmed").cast("double"), F.col("settled")))
    )
    rates = ordered_position(league.select("predicted_rate").distinct(), [], [F.col("predicted_rate").desc()], "risk_rank")
    return (
        league.join(rates, on="predicted_rate", how="left")
        .withColumn("risk_rank", F.col("risk_rank").cast("int"))
        .select("trader_id", "total", "flagged", "confirmed", "settled", "mean_score", "predicted_rate", "actual_rate", "risk_rank")
    )


def participant_daily_trend(sv: DataFrame, participant: str, start=None, end=None) -> DataFrame:
    """One participant's daily total, flagged and flagged rate."""
    return (
        _dated(sv, start, end)
        .filter(F.col("trader_id") == participant)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(_flagged()).alias("flagged"))
        .withColumn("rate", F.col("flagged") / F.col("total"))
    )


def _ranked_top(df: DataFrame, k: int, order) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank (the window runs over k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_participants_flagged(sv: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k participants with most flagged trades (ties by id)."""
    counts = (
        in_day_range(sv, start, end)
        .filter(_flagged() & F.col("trader_id").isNotNull())
        .groupBy("trader_id")
        .agg(F.count(F.lit(1)).alias("flagged"))
    )
    return _ranked_top(counts, k, [F.col("flagged").desc(), F.col("trader_id").asc()]).select("rank", "trader_id", "flagged")


def security_risk_summary(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Per security: total, flagged, actual failures, mean score, predicted rate."""
    return (
        in_day_range(sv, start, end)
        .groupBy("security_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(_flagged()).alias("flagged"),
            F.count_if(_is_actual()).alias("actual"),
            F.avg("suspension_probability").alias("mean_score"),
        )
        .withColumn("predicted_rate", F.col("flagged") / F.col("total"))
    )


def top_flagged_securities(sv: DataFrame, k: int = 15, start=None, end=None) -> DataFrame:
    summary = security_risk_summary(sv, start, end)
    return _ranked_top(summary, k, [F.col("flagged").desc(), F.col("security_id").asc()]).select(
        "rank", "security_id", "total", "flagged", "mean_score", "predicted_rate"
    )


def security_month_heatmap(sv: DataFrame, year: int = 2025, k: int = 20) -> DataFrame:
    """Mean score per month of ``year`` for the k most flagged securities, one column per month."""
    top = (
        security_risk_summary(sv)
        .orderBy(F.col("flagged").desc(), F.col("security_id").asc())
        .limit(k)
        .select("security_id")
    )
    months = list(range(1, 13))
    scores = (
        sv.filter(F.year("day") == year)
        .join(F.broadcast(top), on="security_id", how="left_semi")
        .withColumn("_month", F.month("day"))
        .groupBy("security_id")
        .pivot("_month", months)
        .agg(F.avg("suspension_probability"))
    )
    out = top.join(scores, on="security_id", how="left")
    return out.select("security_id", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in months])


def kpi_alert_levels(sv: DataFrame) -> DataFrame:
    """Per day: predicted rate, flagged participants and mean score with their alert levels."""
    daily = (
        sv.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            (F.count_if(_flagged()) / F.count(F.lit(1))).alias("predicted_rate"),
            F.count_distinct(F.when(_flagged(), F.col("trader_id"))).alias("high_risk_participants"),
            F.avg("suspension_probability").alias("avg_score"),
        )
    )
    rate = F.col("predicted_rate")
    return daily.select(
        "day",
        "predicted_rate",
        F.when(rate > 0.10, "red").when(rate > 0.05, "amber").otherwise("green").alias("rate_alert"),
        "high_risk_participants",
        F.when(F.col("high_risk_participants") > 5, "red").otherwise("green").alias("participants_alert"),
        "avg_score",
        F.when(F.col("avg_score") > 0.5, "red").when(F.col("avg_score").isNotNull(), "green").alias("score_alert"),
    )


def risk_gauge(sv: DataFrame, start=None, end=None) -> DataFrame:
    """Mean score as a percentage (1 decimal) and its gauge band."""
    pct = _dated(sv, start, end).agg(
        F.round(exact_mean("suspension_probability") * 100, 1).cast("double").alias("mean_score_pct")
    )
    v = F.col("mean_score_pct")
    band = (
        F.when(v < 25, "low").when(v < 50, "moderate").when(v < 75, "elevated").when(v.isNotNull(), "high")
    )
    return pct.select("mean_score_pct", band.alias("band"))


def score_histogram(sv: DataFrame, start=None, end=None, bins: int = 20) -> DataFrame:
    """Scores in ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin; empty bins count 0."""
    scored = in_day_range(sv, start, end).filter(F.col("suspension_probability").isNotNull())
    counts = scored.groupBy(
        F.least(F.floor(F.col("suspension_probability") * bins), F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("trades"))
    spark = sv.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", (F.col("bin") * (1.0 / bins)).alias("bin_start"), F.coalesce(F.col("trades"), F.lit(0)).alias("trades")
    )


def scored_date_range(predictions: DataFrame) -> DataFrame:
    """First and last scored trade day and the number of distinct scored days."""
    days = predictions.select(F.try_to_date("trade_date", "yyyy-MM-dd").alias("d")).filter(F.col("d").isNotNull())
    return days.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"), F.count_distinct("d").alias("scored_days"))


def unique_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with exact duplicate rows (a file loaded twice) counted once."""
    return predictions.dropDuplicates(["trade_reference", "predicted_at"])


def scoring_run_summary(predictions: DataFrame) -> DataFrame:
    """Per scoring-run file: model versions, rows, scored, flagged, flagged share, time span."""
    return (
        unique_predictions(predictions)
        .groupBy("source_file")
        .agg(
            F.array_join(F.array_sort(F.collect_set("model_version")), ",").alias("model_versions"),
            F.count(F.lit(1)).alias("rows"),
            F.count("suspension_probability").alias("scored"),
            F.count_if(_flagged()).alias("flagged"),
            F.min("predicted_at").alias("first_predicted_at"),
            F.max("predicted_at").alias("last_predicted_at"),
        )
        .select(
            "source_file",
            "model_versions",
            "rows",
            "scored",
            "flagged",
            (F.col("flagged") / F.col("rows")).alias("flagged_share"),
            "first_predicted_at",
            "last_predicted_at",
        )
    )


def threshold_decisions(sv: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Decision at ``threshold`` on the unrounded score, 4-place score and risk label."""
    predicted = threshold_decision("suspension_probability", threshold)
    return sv.select(
        "trade_reference",
        round_half_up("suspension_probability", 4).alias("probability_4"),
        predicted.alias("predicted"),
        risk_label(predicted).alias("risk_label"),
    )


def approx_score_quantiles(sv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: scored count and approximate p50, p90, p99 (rank error about 1/accuracy)."""
    q = F.percentile_approx("suspension_probability", [0.5, 0.9, 0.99], accuracy)
    return (
        sv.filter(F.col("suspension_probability").isNotNull() & F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("scored"), q.alias("_q"))
        .select("day", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_high_risk_participants(sv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flagged participants per day, plus an all-days row with NULL day."""
    flagged = sv.filter(_flagged() & F.col("trader_id").isNotNull())
    per_day = (
        flagged.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("trader_id", rsd).alias("participants_est"))
    )
    overall = flagged.agg(F.approx_count_distinct("trader_id", rsd).alias("participants_est")).select(
        F.lit(None).cast("date").alias("day"), "participants_est"
    )
    return per_day.unionByName(overall)


FILTER_COLUMNS = ("instrument_type", "market_segment", "trader_id", "security_id")


def filter_option_lists(lt: DataFrame, columns=FILTER_COLUMNS) -> DataFrame:
    """Sorted distinct non-NULL values of each dashboard filter column, with their position."""
    pairs = lt.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.filter", "p.value")
    options = pairs.filter(F.col("value").isNotNull()).distinct()
    return ordered_position(options, ["filter"], [F.col("value").asc()], "position")


def dashboard_dataset(sv: DataFrame, lt: DataFrame) -> DataFrame:
    """Current score of each scored trade with trade attributes, outcome and calendar columns."""
    attrs = lt.select("trade_reference", "instrument_type", "market_segment", "trade_time")
    return sv.join(attrs, on="trade_reference", how="left").select(
        "trade_reference",
        "trade_date",
        "day",
        month_text("day").alias("month"),
        day_name("day").alias("day_name"),
        "trader_id",
        "security_id",
        "trade_status",
        "instrument_type",
        "market_segment",
        "trade_time",
        "suspension_probability",
        "suspension_predicted",
        is_suspension("trade_status").alias("is_suspension"),
        risk_label("suspension_predicted").alias("risk_label"),
    )


def drill_through_filter(
    rows: DataFrame,
    start=None,
    end=None,
    instrument_type=None,
    market_segment=None,
    trader_id=None,
    security_id=None,
    high_risk_only: bool = False,
) -> DataFrame:
    """Optional equality filters of the drill-through page (``None`` = all)."""
    out = in_day_range(rows, start, end)
    for name, value in (
        ("instrument_type", instrument_type),
        ("market_segment", market_segment),
        ("trader_id", trader_id),
        ("security_id", security_id),
    ):
        if value is not None:
            out = out.filter(F.col(name) == value)
    if high_risk_only:
        out = out.filter(_flagged())
    return out


def drill_through_kpis(rows: DataFrame) -> DataFrame:
    """Rows, mean score, confirmed failures, confirmed share of settled, after-cutoff count."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("suspension_probability").alias("mean_score"),
        F.count_if(F.col("is_suspension") == 1).alias("confirmed"),
        F.coalesce(
            F.try_divide(F.count_if(F.col("is_suspension") == 1).cast("double"), F.count("is_suspension")), F.lit(0.0)
        ).alias("confirmed_share"),
        F.count_if(after_cutoff("trade_time") == 1).alias("after_cutoff"),
    )


# Display names of the exported detail columns.
EXPORT_DISPLAY_NAMES = {
    "trade_reference": "Trade Reference",
    "day": "Trade Date",
    "trader_id": "Participant",
    "counterparty_id": "Counterparty",
    "security_id": "Security",
    "trade_status": "Status",
    "suspension_probability": "Risk Score",
    "suspension_predicted": "Predicted Suspension",
    "risk_label": "Risk Level",
    "is_suspension": "Actual Suspension",
    "settlement_amount": "Settlement Amount",
    "trade_price": "Trade Price",
    "trade_quantity": "Quantity",
    "settlement_type": "Settlement Type",
}

DETAIL_COLUMNS = list(EXPORT_DISPLAY_NAMES)


def high_risk_detail(rows: DataFrame, sv: DataFrame, lt: DataFrame) -> DataFrame:
    """Filtered detail rows with amounts from the trade, highest score first (NULL last), then reference."""
    extra_score = sv.select("trade_reference", "counterparty_id")
    extra_trade = lt.select("trade_reference", "settlement_amount", "trade_price", "trade_quantity", "settlement_type")
    return (
        rows.join(extra_score, on="trade_reference", how="left")
        .join(extra_trade, on="trade_reference", how="left")
        .select(*DETAIL_COLUMNS)
        .orderBy(F.col("suspension_probability").desc_nulls_last(), F.col("trade_reference").asc())
    )


def export_detail_csv(detail: DataFrame, out_dir: str, start, end) -> str:
    """Write the sorted detail as one CSV file with display names; returns its path, which carries the date range.

    Tasks write the ranges of the sort order as parts; the finished files are then
    joined under one header, as a stream of bytes. Fails if the file exists.
    """
    spark = detail.sparkSession
    parts = new_run_dir(spark, "export-parts")
    detail.write.options(**EXACT_CSV | {"header": False}).csv(parts)

    hadoop, settings = spark._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(f"{out_dir.rstrip('/')}/high_risk_detail_{start}_{end}.csv")
    source = hadoop.fs.Path(parts).getFileSystem(settings)
    names = sorted(f.getPath().getName() for f in source.listStatus(hadoop.fs.Path(parts)))
    out = path.getFileSystem(settings).create(path, False)
    try:
        out.write(bytearray((",".join(EXPORT_DISPLAY_NAMES[c] for c in detail.columns) + "\n").encode()))
        for name in names:
            if name.startswith("part-"):
                part = source.open(hadoop.fs.Path(f"{parts}/{name}"))
                hadoop.io.IOUtils.copyBytes(part, out, settings, False)
                part.close()
    finally:
        out.close()
    return path.toString()


def feature_signals(sv: DataFrame, feats: DataFrame, columns) -> DataFrame:
    """Mean of each feature for flagged rows and for all rows, one row per feature."""
    joined = sv.select("trade_reference", "suspension_predicted").join(feats, on="trade_reference", how="inner")
    aggs = []
    for c in columns:
        aggs.append(F.avg(F.when(_flagged(), F.col(c))).alias(f"f__{c}"))
        aggs.append(F.avg(c).alias(f"o__{c}"))
    wide = joined.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"f__{c}").alias("flagged_avg"), F.col(f"o__{c}").alias("overall_avg")) for c in columns])
    )
    return wide.select(stacked.alias("s")).select("s.feature", "s.flagged_avg", "s.overall_avg")


def liquidity_vs_risk(sv: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Per security: mean liquidity feature, mean score and flagged count."""
    return (
        sv.join(liquidity.select("trade_reference", "liquidite_volume_5j"), on="trade_reference", how="inner")
        .groupBy("security_id")
        .agg(
            F.avg("liquidite_volume_5j").alias("mean_liquidity"),
            F.avg("suspension_probability").alias("mean_score"),
            F.count_if(_flagged()).alias("flagged"),
        )
    )


def buyer_seller_risk_top(sv: DataFrame, history: DataFrame, k: int = 15) -> DataFrame:
    """Mean buyer and seller history rates of the k participants with most flagged trades."""
    per = (
        sv.join(history, on="trade_reference", how="inner")
        .filter(F.col("trader_id").isNotNull())
        .groupBy("trader_id")
        .agg(
            F.avg("buyer_historical_suspens").alias("avg_buyer_history"),
            F.avg("vendeur_historique_suspens").alias("avg_seller_history"),
            F.count_if(_flagged()).alias("flagged"),
        )
    )
    return per.orderBy(F.col("flagged").desc(), F.col("trader_id").asc()).limit(k)
