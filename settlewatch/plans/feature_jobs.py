"""Feature jobs: each reads the trade table under ``base_dir`` and returns one feature per trade.

They all start from the current trade versions (OPEN trades included, since
they are history for other trades) and return one row per ``trade_reference``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewatch.operators import features as fe
from settlewatch.sources.tables import latest_trades, read_trades


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_trades(read_trades(spark, base_dir))


def cutoff_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades submitted after the 15:00 cutoff."""
    return fe.with_cutoff_flag(_trades(spark, base_dir)).select("trade_reference", "cutoff_depasse")


def buyer_history_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer's failure rate over the five calendar days before the trade day."""
    t = fe.with_participant_features(_trades(spark, base_dir))
    return t.select("trade_reference", "buyer_historical_suspens")


def seller_history_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller's failure rate over the five calendar days before the trade day."""
    t = fe.with_participant_features(_trades(spark, base_dir))
    return t.select("trade_reference", "vendeur_historique_suspens")


def trader_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades by the same participant on the same day."""
    t = fe.with_participant_features(_trades(spark, base_dir))
    return t.select("trade_reference", "daily_activity")


def security_exchange_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of all trade days on which each security traded."""
    return fe.security_activity(_trades(spark, base_dir))


def instruction_market_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement amount relative to the security's market volume that day."""
    return fe.with_market_ratio(_trades(spark, base_dir)).select("trade_reference", "ratio_instruction_vs_market")


def security_liquidity_5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean amount of the five preceding trades of the security, with carry-forward and mean fill."""
    return fe.liquidity_table(fe.security_sequences(_trades(spark, base_dir)))


def security_rsi_5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-period RSI of buy-side prices per security."""
    return fe.rsi_table(fe.security_sequences(_trades(spark, base_dir)))


def security_macd_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fast MACD histogram (3/5/2) of trade prices per security."""
    return fe.macd_table(fe.security_sequences(_trades(spark, base_dir)))


def prior_row_change_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and quantity change versus the previous trade in global date order."""
    return fe.prior_row_changes(_trades(spark, base_dir))


def price_log_and_quantity_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log price, quantity-to-price ratio and weekday of each trade."""
    t = fe.with_day_of_week(fe.with_price_transforms(_trades(spark, base_dir)))
    return t.select("trade_reference", "log_tradeprice", "ratio_volume_prix", "day_of_week")


def trade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model feature of every current trade version."""
    t = fe.engineer_features(_trades(spark, base_dir).select(fe.INPUT_COLUMNS))
    return t.select("trade_reference", "trade_date", "day", "trade_status", *fe.MODEL_FEATURES)
