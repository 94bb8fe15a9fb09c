"""Features of a trade batch that was delivered without some of its columns.

A saved model expects all of its features. ``RAW_COLUMNS`` says which columns of
the trade table each one is made from; a feature whose columns are not all there
is 0 on every row, and the others are as if nothing were absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.columns import BUY_SIDE, parse_day
from settlewatch.operators.features import MODEL_FEATURES, engineer_features
from settlewatch.sources.tables import TRADES_SCHEMA

HISTORY = {"trader_id", "trade_date", "settlement_type", "trade_status"}
#: The columns of the trade table that each feature needs.
RAW_COLUMNS = {
    "settlement_amount": {"settlement_amount"},
    "trade_price": {"trade_price"},
    "trade_quantity": {"trade_quantity"},
    "market_volume": {"market_volume"},
    "buyer_historical_suspens": HISTORY,
    "vendeur_historique_suspens": HISTORY,
    "daily_activity": {"trader_id", "trade_date"},
    "global_exchange_frequency": {"security_id", "trade_date"},
    "ratio_instruction_vs_market": {"settlement_amount", "market_volume"},
    "liquidite_volume_5j": {"security_id", "trade_date", "settlement_amount"},
    "rsi_5": {"security_id", "trade_date", "settlement_type", "trade_price"},
    "macd_diff": {"security_id", "trade_date", "trade_price"},
    "taux_changement_prix": {"trade_date", "trade_price"},
    "taux_changement_volume": {"trade_date", "trade_quantity"},
    "log_tradeprice": {"trade_price"},
    "ratio_volume_prix": {"trade_quantity", "trade_price"},
    "settlement_type_XRVP": {"settlement_type"},
    "cutoff_depasse": {"trade_time"},
    "day_of_week": {"trade_date"},
}


def with_model_features(t: DataFrame) -> DataFrame:
    """Every feature of the model before scaling, ``settlement_type_XRVP`` (1 for exactly XRVP, else 0) included."""
    bought = F.coalesce((F.col("settlement_type") == BUY_SIDE).cast("int"), F.lit(0))
    return engineer_features(t).withColumn("settlement_type_XRVP", bought)


def align_batch_features(batch: DataFrame) -> DataFrame:
    """``trade_reference`` and all model features of ``batch`` (one row per trade, columns named as in the trade table).

    Columns that the trade table does not have are dropped.
    """
    have = set(batch.columns)
    filled = batch.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in TRADES_SCHEMA.fields]
    ).withColumn("day", parse_day("trade_date"))
    featured = with_model_features(filled)
    types = dict(featured.dtypes)
    return featured.select(
        "trade_reference",
        *[F.col(f) if needed <= have else F.lit(0).cast(types[f]).alias(f) for f, needed in RAW_COLUMNS.items()],
    )


assert set(MODEL_FEATURES) <= set(RAW_COLUMNS)
