"""Dashboard and label jobs: each reads the tables under ``base_dir`` and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.functions.columns import (
    date_key,
    day_name,
    day_of_week,
    fail_status,
    is_failure,
    is_suspension,
    month_text,
    outcome,
    surrogate_key,
)
from settlewatch.operators import features as fe
from settlewatch.operators import reports as rp
from settlewatch.sources.tables import latest_trades, read_predictions, read_trades, score_view


def _sv(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_view(read_predictions(spark, base_dir))


def _lt(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_trades(read_trades(spark, base_dir))


def daily_trend(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Predicted versus actual suspension rate per day."""
    return rp.daily_trend(_sv(spark, base_dir), start, end)


def overview_kpis(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Headline KPI cards of the daily risk overview."""
    return rp.overview_kpis(_sv(spark, base_dir), start, end)


def outcome_breakdown(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Scored trades per outcome bucket."""
    return rp.outcome_breakdown(_sv(spark, base_dir), start, end)


def participant_league(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Participants ranked by predicted suspension rate."""
    return rp.participant_league(_sv(spark, base_dir), start, end)


def participant_daily_trend(spark: SparkSession, base_dir: str, participant: str = "BPH001", start=None, end=None) -> DataFrame:
    """Daily flagged counts and rate of one participant."""
    return rp.participant_daily_trend(_sv(spark, base_dir), participant, start, end)


def top_participants_flagged(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Ten participants with the most flagged trades."""
    return rp.top_participants_flagged(_sv(spark, base_dir), 10, start, end)


def security_risk_summary(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per-security counts, mean score and predicted rate."""
    return rp.security_risk_summary(_sv(spark, base_dir), start, end)


def top_flagged_securities(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Fifteen securities with the most flagged trades."""
    return rp.top_flagged_securities(_sv(spark, base_dir), 15, start, end)


def security_month_heatmap(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Monthly mean score of the twenty most flagged securities."""
    return rp.security_month_heatmap(_sv(spark, base_dir), year)


def kpi_alert_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert levels of each day's KPIs."""
    return rp.kpi_alert_levels(_sv(spark, base_dir))


def risk_gauge(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Mean risk score as a percentage with its gauge band."""
    return rp.risk_gauge(_sv(spark, base_dir), start, end)


def score_histogram(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Current scores in twenty equal bins."""
    return rp.score_histogram(_sv(spark, base_dir), start, end)


def scored_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last scored trade day."""
    return rp.scored_date_range(read_predictions(spark, base_dir))


def scoring_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and flagged share of each scoring-run file."""
    return rp.scoring_run_summary(read_predictions(spark, base_dir))


def threshold_decision(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Decision, rounded score and label of every current score at a threshold."""
    return rp.threshold_decisions(_sv(spark, base_dir), threshold)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily score percentiles."""
    return rp.approx_score_quantiles(_sv(spark, base_dir))


def approx_high_risk_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct flagged participants per day and overall."""
    return rp.approx_high_risk_participants(_sv(spark, base_dir))


def filter_option_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct values of the dashboard filters."""
    return rp.filter_option_lists(_lt(spark, base_dir))


def dashboard_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched scored-trade set read by every dashboard page."""
    return rp.dashboard_dataset(_sv(spark, base_dir), _lt(spark, base_dir))


def drill_through_kpis(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """KPI cards of the drill-through page under optional filters."""
    rows = rp.drill_through_filter(rp.dashboard_dataset(_sv(spark, base_dir), _lt(spark, base_dir)), **filters)
    return rp.drill_through_kpis(rows)


def high_risk_detail(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Filtered detail rows sorted by risk score."""
    sv, lt = _sv(spark, base_dir), _lt(spark, base_dir)
    rows = rp.drill_through_filter(rp.dashboard_dataset(sv, lt), **filters)
    return rp.high_risk_detail(rows, sv, lt)


def feature_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of seven feature signals for flagged versus all scored trades."""
    cols = [
        "buyer_historical_suspens",
        "vendeur_historique_suspens",
        "ratio_instruction_vs_market",
        "rsi_5",
        "macd_diff",
        "taux_changement_prix",
        "taux_changement_volume",
    ]
    feats = fe.engineer_features(_lt(spark, base_dir).select(fe.INPUT_COLUMNS)).select("trade_reference", *cols)
    return rp.feature_signals(_sv(spark, base_dir), feats, cols)


def liquidity_vs_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per security: mean liquidity against mean score and flagged count."""
    liq = fe.liquidity_table(fe.security_sequences(_lt(spark, base_dir)))
    return rp.liquidity_vs_risk(_sv(spark, base_dir), liq)


def buyer_seller_risk_top15(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean buyer and seller history rates of the 15 most flagged participants."""
    hist = fe.with_participant_features(_lt(spark, base_dir)).select(
        "trade_reference", "buyer_historical_suspens", "vendeur_historique_suspens"
    )
    return rp.buyer_seller_risk_top(_sv(spark, base_dir), hist, 15)


def fail_status_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary training label per trade."""
    return _lt(spark, base_dir).select("trade_reference", fail_status("trade_status").alias("fail_status"))


def overall_suspension_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trades labelled as suspended."""
    return _lt(spark, base_dir).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(is_failure("trade_status")).alias("suspended")
    ).withColumn("suspension_rate", F.try_divide(F.col("suspended").cast("double"), F.col("trades")))


def is_suspension_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-valued reporting outcome per trade."""
    flag = is_suspension("trade_status")
    return _lt(spark, base_dir).select("trade_reference", flag.alias("is_suspension"), outcome(flag).alias("outcome"))


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes of each trade's date."""
    return _lt(spark, base_dir).select(
        "trade_reference",
        "day",
        month_text("day").alias("month"),
        day_name("day").alias("day_name"),
        day_of_week("day").alias("day_of_week"),
        date_key("day").alias("date_key"),
    )


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup-free warehouse keys of each trade's participants, security and date."""
    return _lt(spark, base_dir).select(
        "trade_reference",
        surrogate_key("trader_id").alias("trader_key"),
        surrogate_key("counterparty_id").alias("counterparty_key"),
        surrogate_key("security_id").alias("security_key"),
        date_key("day").alias("date_key"),
    )


def high_risk_detail_export(spark: SparkSession, base_dir: str, out_dir: str | None = None, start=None, end=None, **filters) -> DataFrame:
    """Write the filtered detail, sorted by risk score, as one CSV named by the date range; return the rows."""
    from settlewatch.session import new_run_dir

    sv, lt = _sv(spark, base_dir), _lt(spark, base_dir)
    rows = rp.drill_through_filter(rp.dashboard_dataset(sv, lt), start=start, end=end, **filters)
    detail = rp.high_risk_detail(rows, sv, lt)
    if start is None or end is None:
        bounds = rows.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        start = start or bounds["lo"]
        end = end or bounds["hi"]
    rp.export_detail_csv(detail, out_dir or new_run_dir(spark, "export"), start, end)
    return detail
