"""Structured Streaming jobs over trade files landing in a folder.

* ``start_trades_ingest``: typed stream (declared schema); every micro-batch is
  appended to a version log and its unparseable rows to a quarantine. The
  staging table is the latest valid version of each trade in the log
  (``staged_trades``), so re-deliveries count once, whenever they arrive.
* ``start_daily_kpi``: every batch compares its trades with their latest
  versions so far and writes what each day gains and loses. The daily KPIs are
  the sums of these differences (``daily_kpis``).

No row is too late: nothing expires, and files may land in any order.

Exactly once: the checkpoint records which files belong to each batch, and every
batch writes its own ``batch_id=N`` folder with overwrite and reads only folders
of earlier batches, so a batch replayed after a failure writes the same rows again
instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlewatch.functions.columns import FAILURE_STATUSES, OPEN_STATUS, SETTLED_STATUS, parse_day
from settlewatch.sources.tables import TRADES_SCHEMA, latest_version

# Batches between two snapshots of all trades' latest versions.
SNAPSHOT_BATCHES = 20
VERSION_SCHEMA = "trade_reference string, version struct<received_at: timestamp, trade_day: date, trade_status: string>"


def trade_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Trade rows as they land, read with the declared schema (oldest files first)."""
    return (
        spark.readStream.schema(TRADES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _late(max_days: int | None, day_col: str = "trade_day"):
    """Rows received more than ``max_days`` after their trade day (never, when ``max_days`` is None)."""
    if max_days is None:
        return F.lit(False)
    return F.coalesce(F.datediff(F.to_date("received_at"), F.col(day_col)) > max_days, F.lit(False))


def start_trades_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    max_late_days: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; it processes the files present and stops (available-now trigger).

    ``max_late_days`` sends rows received more than that many days after their
    trade day to the quarantine; by default every parseable row is accepted.
    """
    rows = (
        trade_stream(spark, landing_dir, max_files_per_trigger)
        .withColumn("trade_day", parse_day("trade_date"))
        .withColumn("_late", _late(max_late_days))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good = F.col("trade_day").isNotNull() & ~F.col("_late")
        batch.filter(good).drop("_late").write.mode("overwrite").parquet(f"{out_dir}/versions/batch_id={batch_id}")
        bad = batch.filter(~good).select(
            *TRADES_SCHEMA.fieldNames(),
            F.when(F.col("trade_day").isNull(), "unparseable trade_date")
            .otherwise(f"received more than {max_late_days} days after the trade day")
            .alias("reason"),
        )
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    return (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def staged_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staging table of the ingest stream: latest accepted version of each trade."""
    versions = spark.read.parquet(f"{out_dir}/versions").drop("batch_id")
    return latest_version(versions, "trade_reference", F.col("received_at").desc()).select(
        "trade_reference", "trade_day", "trade_status", "trader_id", "security_id", "settlement_type",
        "settlement_amount", "received_at",
    )


def _latest_versions(rows: DataFrame) -> DataFrame:
    """Greatest version of each trade: by time received, then by day and status, so order never matters."""
    return rows.groupBy("trade_reference").agg(F.max("version").alias("version"))


def _versions_before(spark: SparkSession, out_dir: str, batch_id: int, snapshot_end: int) -> DataFrame:
    """Versions known before a batch: the snapshot of the batches before ``snapshot_end`` and the changes since."""
    known = spark.createDataFrame([], VERSION_SCHEMA)
    if batch_id > snapshot_end:
        changes = spark.read.parquet(f"{out_dir}/changes")
        recent = changes.filter((F.col("batch_id") >= snapshot_end) & (F.col("batch_id") < batch_id))
        known = known.unionByName(recent.select("trade_reference", "version"))
    if snapshot_end:
        known = known.unionByName(spark.read.parquet(f"{out_dir}/snapshots/before={snapshot_end}"))
    return known


def _day_counts(version: str, sign: int) -> Column:
    """What one trade version adds to (or takes from) its day."""
    status = F.coalesce(F.col(f"{version}.trade_status"), F.lit(""))
    failed = status.isin(*FAILURE_STATUSES)
    return F.struct(
        F.col(f"{version}.trade_day").alias("trade_day"),
        F.lit(sign).alias("total"),
        (failed.cast("int") * sign).alias("actual"),
        ((failed | (status == SETTLED_STATUS)).cast("int") * sign).alias("settled"),
        ((status == OPEN_STATUS).cast("int") * sign).alias("open"),
    )


def start_daily_kpi(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the daily KPI stream (available-now trigger); differences by day land in ``out_dir/kpi_deltas``."""
    rows = trade_stream(spark, landing_dir, max_files_per_trigger).select(
        "trade_reference",
        F.struct("received_at", parse_day("trade_date").alias("trade_day"), "trade_status").alias("version"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        snapshot_end = batch_id // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
        if batch_id and batch_id == snapshot_end:
            known = _versions_before(session, out_dir, batch_id, batch_id - SNAPSHOT_BATCHES)
            _latest_versions(known).write.mode("overwrite").parquet(f"{out_dir}/snapshots/before={batch_id}")
        new = _latest_versions(batch).alias("new")
        old = _versions_before(session, out_dir, batch_id, snapshot_end).alias("old")
        same_trade = F.col("new.trade_reference").eqNullSafe(F.col("old.trade_reference"))
        # A trade may have several earlier versions; only the greatest still counts.
        changed = (
            new.join(old, same_trade, "left")
            .groupBy("new.trade_reference")
            .agg(F.first("new.version").alias("version"), F.max("old.version").alias("replaced"))
            .filter(F.col("replaced").isNull() | (F.col("version") > F.col("replaced")))
        )
        path = f"{out_dir}/changes/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(path)
        moves = session.read.parquet(path).select(
            F.explode(F.array(_day_counts("version", 1), _day_counts("replaced", -1))).alias("d")
        )
        per_day = (
            moves.select("d.*")
            .filter(F.col("trade_day").isNotNull())
            .groupBy("trade_day")
            .agg(*[F.sum(c).alias(c) for c in ("total", "actual", "settled", "open")])
        )
        per_day.write.mode("overwrite").parquet(f"{out_dir}/kpi_deltas/batch_id={batch_id}")

    return (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def daily_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily KPIs: the summed deltas of every batch; days left without trades are dropped."""
    d = spark.read.parquet(f"{out_dir}/kpi_deltas").drop("batch_id")
    return (
        d.groupBy("trade_day")
        .agg(
            F.sum("total").alias("total_trades"),
            F.sum("actual").alias("actual_suspensions"),
            F.sum("settled").alias("settled_trades"),
            F.sum("open").alias("open_trades"),
        )
        .filter(F.col("total_trades") > 0)
        .select(
            "trade_day",
            F.col("total_trades").cast("bigint"),
            F.col("actual_suspensions").cast("bigint"),
            F.col("settled_trades").cast("bigint"),
            F.col("open_trades").cast("bigint"),
            F.try_divide(F.col("actual_suspensions").cast("double"), F.col("settled_trades")).alias("actual_suspension_rate"),
        )
    )
