"""Declared schemas, readers and the two row views every job starts from.

* ``latest_trades``: a trade instruction can be delivered several times (exact
  re-deliveries, or an OPEN version re-sent later with its final status). The
  current state of a trade is its version with the greatest ``received_at``.
* ``score_view``: a trade can be scored by several runs. Its current score is
  the run with the greatest ``predicted_at`` among runs with a non-NULL
  probability, else its latest run.

Both are one hash exchange on ``trade_reference`` followed by a ``row_number``
filter; Spark adds a partial group limit before the exchange, so repeated
versions are cut map-side. ``trade_reference`` is close to unique, so the
exchange has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewatch.functions.columns import parse_day

#: Options for writing and reading CSV files that keep the spaces at the edges of texts.
EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_reference", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("trade_currency", T.StringType()),
        T.StructField("trade_status", T.StringType()),
        T.StructField("trader_id", T.StringType()),
        T.StructField("counterparty_id", T.StringType()),
        T.StructField("security_id", T.StringType()),
        T.StructField("alt_security_id", T.StringType()),
        T.StructField("instrument_type", T.StringType()),
        T.StructField("market_segment", T.StringType()),
        T.StructField("settlement_type", T.StringType()),
        T.StructField("settlement_cycle", T.StringType()),
        T.StructField("settlement_date", T.StringType()),
        T.StructField("settled_date", T.StringType()),
        T.StructField("exchange_reference", T.StringType()),
        T.StructField("matched_trade_ref", T.StringType()),
        T.StructField("settlement_amount", T.DoubleType()),
        T.StructField("trade_price", T.DoubleType()),
        T.StructField("trade_quantity", T.LongType()),
        T.StructField("market_volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("trade_reference", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("trader_id", T.StringType()),
        T.StructField("counterparty_id", T.StringType()),
        T.StructField("security_id", T.StringType()),
        T.StructField("trade_status", T.StringType()),
        T.StructField("suspension_probability", T.DoubleType()),
        T.StructField("suspension_predicted", T.IntegerType()),
        T.StructField("risk_label", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("predicted_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SECURITY_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("security_id", T.StringType()),
        T.StructField("issuer_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("market_cap_tier", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MARKET_HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("partial_day", T.BooleanType()),
    ]
)

SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "security_master": SECURITY_MASTER_SCHEMA,
    "market_holidays": MARKET_HOLIDAYS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trades")


def read_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions")


def read_security_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "security_master")


def read_market_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_holidays")


def latest_version(df: DataFrame, key: str, *order_desc) -> DataFrame:
    """Keep one row per key: the first in the given descending order.

    Pass Columns already ordered (``F.col(x).desc()``). Rows tied on the whole
    order must be identical copies for the result to be deterministic.
    """
    w = Window.partitionBy(key).orderBy(*order_desc)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_trades(trades: DataFrame) -> DataFrame:
    """Current version of every trade, with its parsed trade ``day`` (NULL for bad text)."""
    return latest_version(trades, "trade_reference", F.col("received_at").desc()).withColumn(
        "day", parse_day("trade_date")
    )


def score_view(predictions: DataFrame) -> DataFrame:
    """Current score of every scored trade, with its parsed trade ``day``."""
    return latest_version(
        predictions,
        "trade_reference",
        F.col("suspension_probability").isNull().asc(),
        F.col("predicted_at").desc(),
    ).withColumn("day", parse_day("trade_date"))


def in_day_range(df: DataFrame, start=None, end=None, day_col: str = "day") -> DataFrame:
    """Inclusive day filter; a missing bound means no bound. NULL days never pass a bound."""
    out = df
    if start is not None:
        out = out.filter(F.col(day_col) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col(day_col) <= F.lit(end).cast("date"))
    return out
