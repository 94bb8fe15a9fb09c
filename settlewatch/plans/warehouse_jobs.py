"""Warehouse and staging jobs: each reads the tables under ``base_dir``.

Jobs that write tables put them in a fresh folder under the session's shared
folder unless a warehouse folder is passed, so every run is self-contained
and a second run of the same job gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewatch.functions.columns import OPEN_STATUS, is_suspension, parse_day, require_columns, risk_label
from settlewatch.operators import features as fe
from settlewatch.operators import views
from settlewatch.operators import warehouse as wh
from settlewatch.operators.scores import SCORE_COLUMNS, rescore_fact, score_history
from settlewatch.session import new_run_dir, stored
from settlewatch.sources.tables import (
    PREDICTIONS_SCHEMA,
    latest_trades,
    latest_version,
    read_market_holidays,
    read_predictions,
    read_security_master,
    read_trades,
    score_view,
)

DEFAULT_RUN_DATE = "2025-06-16"
DEFAULT_AS_OF = "2025-12-31"
BACKFILL_CHUNK_DAYS = 92


def _inputs(spark: SparkSession, base_dir: str):
    return (
        latest_trades(read_trades(spark, base_dir)),
        score_view(read_predictions(spark, base_dir)),
        read_security_master(spark, base_dir),
    )


# ---------------------------------------------------------------- staging


def stage_trades(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trade rows into the typed staging rows and the quarantine.

    Staging: the latest version of each trade (identical re-deliveries count
    once) when its trade date parses; a trade whose latest version does not
    parse is left out even if an older version parses. Quarantine: every raw
    row whose trade date does not parse, with the raw text and a reason.
    """
    current = latest_trades(trades)
    staged = current.filter(F.col("day").isNotNull()).select(
        "trade_reference",
        F.col("day").alias("trade_day"),
        "trade_time",
        "trade_status",
        "trader_id",
        "counterparty_id",
        "security_id",
        "settlement_type",
        parse_day("settlement_date").alias("settlement_day"),
        parse_day("settled_date").alias("settled_day"),
        "settlement_amount",
        "trade_price",
        "trade_quantity",
        "market_volume",
        "received_at",
        F.col("trade_time").isNull().alias("cutoff_time_missing"),
    )
    quarantine = trades.filter(parse_day("trade_date").isNull()).select(
        "trade_reference", "trade_date", "received_at", F.lit("unparseable trade_date").alias("reason")
    )
    return staged, quarantine


def load_staging_trades(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage raw trades with a declared schema, quarantine bad dates, report counts, write the staging table."""
    out = out_dir or new_run_dir(spark, "staging")
    staged, quarantine = stage_trades(read_trades(spark, base_dir))
    staged.write.mode("overwrite").parquet(f"{out}/stg_transactions")
    quarantine.write.mode("overwrite").parquet(f"{out}/stg_transactions_quarantine")
    table = spark.read.parquet(f"{out}/stg_transactions")
    table.agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_day").alias("first_day"), F.max("trade_day").alias("last_day")
    ).write.mode("overwrite").parquet(f"{out}/stg_transactions_report")
    return table


def stage_predictions(predictions: DataFrame) -> DataFrame:
    """Current score per trade with its lineage and the number of distinct scoring runs."""
    ranked = predictions.withColumn("_runs", F.dense_rank().over(Window.partitionBy("trade_reference").orderBy("predicted_at")))
    counted = ranked.withColumn("scored_runs", F.max("_runs").over(Window.partitionBy("trade_reference"))).drop("_runs")
    current = latest_version(counted, "trade_reference", F.col("suspension_probability").isNull().asc(), F.col("predicted_at").desc())
    return current.select(*[f.name for f in PREDICTIONS_SCHEMA.fields], F.col("scored_runs").cast("bigint"))


def load_staging_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage scoring-run rows (declared schema, source file kept), one current score per trade."""
    out = out_dir or new_run_dir(spark, "staging")
    stage_predictions(read_predictions(spark, base_dir)).write.mode("overwrite").parquet(f"{out}/stg_predictions")
    return spark.read.parquet(f"{out}/stg_predictions")


REQUIRED_UPLOAD_COLUMNS = (
    "trade_reference",
    "trade_date",
    "trader_id",
    "trade_status",
    "suspension_probability",
    "suspension_predicted",
)
OPTIONAL_UPLOAD_COLUMNS = ("counterparty_id", "security_id", "risk_label", "model_version", "predicted_at", "source_file")


def validate_upload(df: DataFrame) -> DataFrame:
    """Accept an uploaded predictions frame only with the six required columns.

    Raises ValueError naming the missing ones in ascending order; otherwise
    returns every row with the required and the available optional columns.
    """
    require_columns(df, REQUIRED_UPLOAD_COLUMNS)
    order = ["trade_reference", "trade_date", "trader_id", "counterparty_id", "security_id", "trade_status",
             "suspension_probability", "suspension_predicted", "risk_label", "model_version", "predicted_at", "source_file"]
    return df.select([c for c in order if c in df.columns])


def validate_uploaded_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the predictions file as an upload."""
    return validate_upload(spark.read.parquet(f"{base_dir.rstrip('/')}/predictions.parquet"))


# ---------------------------------------------------------------- dimensions


def dim_date_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension 2020-2030 with trading days from the holiday feed."""
    return wh.dim_date(spark, read_market_holidays(spark, base_dir))


def dim_participant_load(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Participant dimension after loading every valid trade day."""
    w = wh.Warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse"))
    lt = latest_trades(read_trades(spark, base_dir))
    src = wh.participant_source(wh.dated_trades(lt))
    w.write_dim("dim_participant", wh.merge_participants(w.read_dim("dim_participant"), src, F.current_timestamp()))
    return w.read_dim("dim_participant").select("participant_key", "participant_id", "first_trade_date", "last_trade_date")


def dim_security_load(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Security dimension after loading every valid trade day, enriched from the reference feed."""
    w = wh.Warehouse(spark, warehouse_dir or new_run_dir(spark, "warehouse"))
    lt, _, master = _inputs(spark, base_dir)
    src = wh.security_source(wh.dated_trades(lt))
    w.write_dim("dim_security", wh.merge_securities(w.read_dim("dim_security"), src, master, F.current_timestamp()))
    return w.read_dim("dim_security").select(
        "security_key", "security_id", "alt_security_id", "instrument_type", "market_segment", "sector",
        "market_cap_tier", "first_seen_date", "last_seen_date",
    )


def participant_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last trade date of every participant on either side, with side counts."""
    lt = latest_trades(read_trades(spark, base_dir))
    return wh.participant_source(wh.dated_trades(lt)).select(
        "participant_id", "first_trade_date", "last_trade_date",
        F.col("as_trader").cast("bigint"), F.col("as_counterparty").cast("bigint"),
    )


# ---------------------------------------------------------------- loads

FACT_DAY_COLUMNS = [
    "trade_reference", "trade_date", "trader_key", "counterparty_key", "security_key", "trade_status",
    "settlement_date", "settled_date", "settlement_amount", "is_suspension", "suspension_probability",
    "suspension_predicted", "model_version",
]


def daily_load(spark: SparkSession, base_dir: str, run_date: str, warehouse_dir: str, run_ts: Column | None = None) -> wh.Warehouse:
    """The daily warehouse load of one run date: dimensions, fact partition, daily aggregate.

    Only trades with a version dated ``run_date`` can have their current
    version on that day, so versions and scores are first reduced to those
    trades (a semi-join) before the per-trade deduplication.
    """
    w = wh.Warehouse(spark, warehouse_dir)
    trades = read_trades(spark, base_dir)
    day_refs = trades.filter(parse_day("trade_date") == F.lit(run_date).cast("date")).select("trade_reference").distinct()
    versions = trades.join(day_refs, on="trade_reference", how="left_semi")
    sv = score_view(read_predictions(spark, base_dir).join(day_refs, on="trade_reference", how="left_semi"))
    w.load_days(latest_trades(versions), sv, read_security_master(spark, base_dir), [run_date], run_ts, left=wh.days_left(versions))
    return w


def daily_warehouse_load(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE, warehouse_dir: str | None = None) -> DataFrame:
    """Run the daily load for ``run_date`` and return that day's fact rows."""
    w = daily_load(spark, base_dir, run_date, warehouse_dir or new_run_dir(spark, "warehouse"))
    return w.read_fact([run_date]).select(*FACT_DAY_COLUMNS)


def fact_transactions_load(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE, warehouse_dir: str | None = None) -> DataFrame:
    """Merge one day of staged trades with their scores into the fact table; return that partition."""
    w = daily_load(spark, base_dir, run_date, warehouse_dir or new_run_dir(spark, "warehouse"))
    return w.read_fact([run_date]).select(
        "trade_reference", "trade_date", "date_key", "trade_status", "is_suspension", "suspension_probability",
        "suspension_predicted", "risk_label", "model_version", "predicted_at",
    )


def backfill(spark: SparkSession, base_dir: str, warehouse_dir: str, chunk_days: int = BACKFILL_CHUNK_DAYS) -> wh.Warehouse:
    """Load every valid trade day in ascending order, ``chunk_days`` days per load, resuming after a stop.

    Days already recorded as completed are skipped, so a restart continues
    with the first unfinished chunk; reloading a chunk gives the same rows.
    Rows whose trade date does not parse are counted in ``_rejected``.
    """
    w = wh.Warehouse(spark, warehouse_dir)
    trades = read_trades(spark, base_dir)
    # The distinct trade days are a calendar-sized list.
    named = {r[0] for r in trades.select(parse_day("trade_date")).distinct().collect()} - {None}
    pending = sorted(named - set(w.completed_days()))
    if pending:
        lt, sv, master = _inputs(spark, base_dir)
        source = w.stage_source(lt.filter(F.col("day").isin(pending)), sv)
        days = sorted(r[0] for r in source.select("day").distinct().collect())
        left = stored(wh.days_left(trades), "left-days")
        for i in range(0, len(days), chunk_days):
            chunk = days[i : i + chunk_days]
            w.load_batch(source, master, chunk, left=left)
            w.record_completed(chunk)
        lt.filter(F.col("day").isNull()).agg(F.count(F.lit(1)).alias("rejected_rows")).write.mode("overwrite").parquet(
            w.path("_rejected")
        )
    return w


def full_load(spark: SparkSession, base_dir: str, warehouse_dir: str, features: bool = True) -> wh.Warehouse:
    """Load all trade days at once, with the model features of every trade, which take all of them to compute.

    Days that the warehouse holds are replaced, and those without trades removed.
    """
    w = wh.Warehouse(spark, warehouse_dir)
    lt, sv, master = _inputs(spark, base_dir)
    source = stored(wh.load_source(wh.dated_trades(lt), sv, fe.engineer_features(lt.select(fe.INPUT_COLUMNS)) if features else None), "full-source")
    ts = F.current_timestamp()
    days = sorted({r[0] for r in source.select("day").distinct().collect()} | set(w.fact.days()))
    w.load_dimensions(source, master, ts)
    w.fact.replace(source.withColumn("_loaded_at", ts).withColumn("_updated_at", ts), days)
    w.refresh_aggregate(days, ts)
    return w


FULL_FACT_COLUMNS = [
    "trade_reference", "trade_date", "transaction_key", "date_key", "trader_key", "counterparty_key", "security_key", "trade_time", "trade_currency",
    "trade_status", "settlement_type", "settlement_cycle", "settlement_date", "settled_date", "exchange_reference", "matched_trade_ref",
    "settlement_amount", "trade_price", "trade_quantity", "market_volume", "is_suspension", "cutoff_depasse", "buyer_historical_suspens",
    "vendeur_historique_suspens", "daily_activity", "global_exchange_frequency", "ratio_instruction_vs_market", "liquidite_volume_5j", "rsi_5",
    "macd_diff", "taux_changement_prix", "taux_changement_volume", "log_tradeprice", "ratio_volume_prix", "day_of_week", *wh.PREDICTION_COLUMNS,
]


def full_fact_table(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The complete fact table after a full load: keys, raw columns, label, features, current score and its file."""
    w = full_load(spark, base_dir, warehouse_dir or new_run_dir(spark, "warehouse"))
    return w.read_fact().select(*FULL_FACT_COLUMNS)


def warehouse_backfill(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Backfill the warehouse with every trade day and return the full fact table."""
    w = backfill(spark, base_dir, warehouse_dir or new_run_dir(spark, "warehouse"))
    return w.read_fact().select(
        "trade_reference", "trade_date", "trader_key", "counterparty_key", "security_key", "trade_status",
        "is_suspension", "suspension_probability", "suspension_predicted",
    )


def daily_suspension_aggregate(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Daily suspension-rate aggregate of the fact table.

    With a warehouse, its pending days are loaded first; without one, all facts
    are loaded at once.
    """
    w = backfill(spark, base_dir, warehouse_dir) if warehouse_dir else full_load(spark, base_dir, new_run_dir(spark, "warehouse"), features=False)
    return w.read_aggregate().select(*wh.AGG_COLUMNS)


# ---------------------------------------------------------------- views


def high_risk_trades_view(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Flagged trades of the last 30 days before ``as_of`` with attributes from the dimensions.

    Reads the warehouse if there is one, else what a full load would put there.
    """
    if warehouse_dir:
        w = wh.Warehouse(spark, warehouse_dir)
        return views.high_risk_trades(w.read_fact(), w.read_dim("dim_participant"), w.read_dim("dim_security"), as_of)
    lt, sv, master = _inputs(spark, base_dir)
    fact = wh.fact_rows_in_memory(lt, sv)
    return views.high_risk_trades(fact, wh.participant_dimension_in_memory(lt), wh.security_dimension_in_memory(lt, master), as_of)


def participant_daily_risk_view(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per participant and day risk summary of the fact rows."""
    if warehouse_dir:
        w = wh.Warehouse(spark, warehouse_dir)
        return views.participant_daily_risk(w.read_fact(), w.read_dim("dim_participant"))
    lt, sv, _ = _inputs(spark, base_dir)
    return views.participant_daily_risk(wh.fact_rows_in_memory(lt, sv), wh.participant_dimension_in_memory(lt))


def security_daily_heatmap_view(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per security and day counts, mean score, RSI and liquidity."""
    if warehouse_dir:
        w = wh.Warehouse(spark, warehouse_dir)
        return views.security_daily_heatmap(w.read_fact(), w.read_dim("dim_security"))
    lt, sv, master = _inputs(spark, base_dir)
    lt = stored(lt, "current-trades")
    seq = fe.security_sequences(lt)
    feats = fe.rsi_table(seq).join(fe.liquidity_table(seq), on="trade_reference", how="left").select("trade_reference", "rsi_5", "liquidite_volume_5j")
    fact = wh.fact_rows_in_memory(lt, sv).drop("rsi_5", "liquidite_volume_5j").join(feats, on="trade_reference", how="left")
    return views.security_daily_heatmap(fact, wh.security_dimension_in_memory(lt, master))


# ---------------------------------------------------------------- trade history


def open_trade_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades first delivered OPEN and later re-sent with another status, with their new label."""
    t = read_trades(spark, base_dir)
    per = t.groupBy("trade_reference").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("resolved_at"),
        F.min_by("trade_status", "received_at").alias("_first_status"),
        F.max_by("trade_status", "received_at").alias("final_status"),
    )
    first_open = F.coalesce(F.col("_first_status") == OPEN_STATUS, F.lit(False))
    final_other = ~F.coalesce(F.col("final_status") == OPEN_STATUS, F.lit(False))
    return per.filter(first_open & final_other).select(
        "trade_reference", "first_received_at", "resolved_at", "final_status",
        is_suspension("final_status").alias("is_suspension"),
    )


def incremental_refresh_days(spark: SparkSession, base_dir: str, since: str = "2025-07-01 00:00:00") -> DataFrame:
    """Trade days with trade or score rows that arrived after ``since``."""
    ts = F.lit(since).cast("timestamp")
    trades = read_trades(spark, base_dir).filter(F.col("received_at") > ts).select(
        parse_day("trade_date").alias("trade_day"), F.lit(1).alias("t"), F.lit(0).alias("p")
    )
    preds = read_predictions(spark, base_dir).filter(F.col("predicted_at") > ts).select(
        parse_day("trade_date").alias("trade_day"), F.lit(0).alias("t"), F.lit(1).alias("p")
    )
    return (
        trades.unionByName(preds)
        .filter(F.col("trade_day").isNotNull())
        .groupBy("trade_day")
        .agg(F.sum("t").cast("bigint").alias("new_trade_rows"), F.sum("p").cast("bigint").alias("new_score_rows"))
    )


def rescore_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact scores after applying every later scoring run to fact rows loaded with each trade's first run."""
    lt = latest_trades(read_trades(spark, base_dir))
    history = score_history(read_predictions(spark, base_dir), "source_file")
    loaded_at = F.lit("1970-01-01").cast("timestamp")
    first = history.select("trade_reference", "first.*").withColumn("risk_label", risk_label("suspension_predicted"))
    fact = wh.fact_rows_in_memory(lt, first, loaded_at)
    return rescore_fact(fact, history, F.current_timestamp()).select(
        "trade_reference", *SCORE_COLUMNS, (F.col("_updated_at") > loaded_at).alias("updated")
    )
