"""Raw trade files as the depository delivers them: CSV under its own header names.

A delivery is a file or a folder of files that share one header. Columns are
found by name, so their order and further columns do not matter; Spark checks
that all files of a delivery have the same header and fails if one differs.
Fields may hold commas, doubled quotes and line breaks, so a file is read by one
task and a delivery in parallel by its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewatch.functions.columns import parse_day
from settlewatch.sources.tables import EXACT_CSV

#: Header name of each column that is kept.
CSV_COLUMNS = {
    "trade_reference": "TRADEREFERENCE",
    "trade_date": "TRADEDATE",
    "trade_time": "TRADETIME",
    "trade_status": "TRADESTATUS",
    "trader_id": "TRADERBPID",
    "counterparty_id": "CTRTRADERBPID",
    "security_id": "SECURITYID",
    "exchange_reference": "EXCHANGEREFERENCE",
    "settlement_type": "SETTLEMENTTYPE",
    "settlement_amount": "SETTLEMENTAMOUNT",
    "trade_price": "TRADEPRICE",
    "trade_quantity": "TRADEQUANTITY",
    "market_volume": "volume_globale",
}
NUMBERS = {"settlement_amount": "double", "trade_price": "double", "trade_quantity": "bigint", "market_volume": "double"}

#: Quotes inside a quoted field are doubled; a backslash is a character like any other.
QUOTED_CSV = EXACT_CSV | {"quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n"}


def read_trade_csv(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per record of a delivery.

    An empty field is NULL, and so are a trade date that is not ``yyyy-MM-dd`` and a
    number that cannot be read; the row stays. All other text is unchanged. Lines may
    end in CR LF; only then a CR at the end of a record's last field is not part of it.
    Raises ValueError naming the wanted columns that the header lacks.
    """
    header = spark.read.options(**QUOTED_CSV).csv(path).columns
    first_line = spark.read.text(path, lineSep="\n").head()
    ends_in_cr = first_line is not None and first_line[0].endswith("\r")
    named = {name.removesuffix("\r") if ends_in_cr else name: name for name in header}
    missing = sorted(set(CSV_COLUMNS.values()) - set(named))
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    rows = spark.read.schema(as_text).options(**QUOTED_CSV, enforceSchema=False).csv(path)

    def typed(column: str, name: str):
        field = F.col(f"`{named[name]}`")
        if ends_in_cr and named[name] == header[-1]:
            field = F.regexp_replace(field, "\\r$", "")
        text = F.when(field != "", field)
        if column == "trade_date":
            return parse_day(text)
        return text.try_cast(NUMBERS[column]) if column in NUMBERS else text

    return rows.select(*[typed(column, name).alias(column) for column, name in CSV_COLUMNS.items()])


def import_trade_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Store a delivery as a table under ``out_dir``, with a report of its rows and first and last trade date."""
    read_trade_csv(spark, path).write.parquet(f"{out_dir}/trades")
    trades = spark.read.parquet(f"{out_dir}/trades")
    report = trades.agg(F.count(F.lit(1)).alias("rows"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
    report.write.parquet(f"{out_dir}/report")
    return trades
