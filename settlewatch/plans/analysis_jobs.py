"""Analysis jobs: score quality and settlement follow-up over the tables under ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewatch.operators import score_analysis, settlement
from settlewatch.operators.warehouse import dim_date
from settlewatch.sources.tables import latest_trades, read_market_holidays, read_predictions, read_security_master, read_trades, score_view

DEFAULT_AS_OF = "2025-12-31"


def _lt(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_trades(read_trades(spark, base_dir))


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a score of 0.7 means 70 % failures, per model version and score bin."""
    return score_analysis.score_calibration(score_analysis.judged_scores(read_predictions(spark, base_dir), _lt(spark, base_dir)))


def threshold_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures caught against false alarms at each score threshold, per model version."""
    return score_analysis.threshold_tradeoff(score_analysis.judged_scores(read_predictions(spark, base_dir), _lt(spark, base_dir)))


def champion_challenger_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model versions two by two on the trades that both scored."""
    return score_analysis.version_pairs(read_predictions(spark, base_dir), _lt(spark, base_dir))


def early_warning_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many failures were flagged before their settlement date, and how long before."""
    return score_analysis.early_warnings(read_predictions(spark, base_dir), _lt(spark, base_dir))


def participant_counterparty_pairs(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Failure rate of every trader and counterparty pair, overall and recent."""
    return settlement.counterparty_pairs(_lt(spark, base_dir), as_of)


def trading_day_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures on trading days against closure days, month by month."""
    return settlement.trading_day_failures(_lt(spark, base_dir), dim_date(spark, read_market_holidays(spark, base_dir)))


def overdue_settlements(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trades still unsettled after their due date, per participant and currency."""
    return settlement.overdue_settlements(_lt(spark, base_dir), as_of)


def settlement_failure_chains(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Participants who hold each other up with unsettled trades in one security."""
    return settlement.failure_chains(_lt(spark, base_dir), as_of)


def trade_amendment_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed each time a trade was re-sent."""
    return settlement.amendments(read_trades(spark, base_dir))


def reconcile_settlement_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals whose two legs disagree."""
    return settlement.disagreeing_legs(_lt(spark, base_dir))


def sector_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate by sector and size tier as they were on each trade's day."""
    return settlement.sector_failure_rates(_lt(spark, base_dir), read_security_master(spark, base_dir))


def settlement_outlook(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pending trades that are expected to fail, by coming due date and participant."""
    return settlement.settlement_outlook(_lt(spark, base_dir), score_view(read_predictions(spark, base_dir)), as_of)


def suspension_duration(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How long suspensions last, per failure status."""
    return settlement.suspension_duration(_lt(spark, base_dir), as_of)
