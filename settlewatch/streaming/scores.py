"""Structured Streaming upsert of scoring-run rows into the fact table's prediction columns.

Score rows land as files. Each micro-batch is matched to the known trades and
appended to a log with the time it was applied; rows of unknown trades are kept
apart and counted. The fact scores are the log applied in ``predicted_at`` order
(``stream_scores``): a row changes its trade only when its probability is
non-NULL and differs from the one before, so an equal re-score keeps the earlier
run and its ``_updated_at``. Files may land in any order and at any delay.

Every batch overwrites its own ``batch_id=N`` folder, so a replayed batch
does not apply twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlewatch.operators.scores import SCORE_COLUMNS, score_history
from settlewatch.sources.tables import PREDICTIONS_SCHEMA


def score_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(PREDICTIONS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def start_score_upsert(
    spark: SparkSession,
    landing_dir: str,
    fact_keys: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the score upsert stream (available-now trigger) against the known trade keys."""
    keys = fact_keys.select("trade_reference").distinct().withColumn("known", F.lit(True))
    rows = (
        score_stream(spark, landing_dir, max_files_per_trigger)
        .select("trade_reference", *SCORE_COLUMNS)
        .join(keys, on="trade_reference", how="left")
        .fillna(False, ["known"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_updated_at", F.current_timestamp()).write.mode("overwrite").parquet(
            f"{out_dir}/scores/batch_id={batch_id}"
        )

    return (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_scores(spark: SparkSession, fact_keys: DataFrame, out_dir: str) -> DataFrame:
    """Prediction columns of every fact trade after the stream, NULL when never scored."""
    applied = spark.read.parquet(f"{out_dir}/scores").filter("known")
    scores = score_history(applied, "_updated_at").select("trade_reference", "stored.*")
    return fact_keys.select("trade_reference").join(scores, on="trade_reference", how="left")


def unknown_score_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the stream that named no known trade."""
    return spark.read.parquet(f"{out_dir}/scores").filter("NOT known").agg(F.count(F.lit(1)).alias("unknown_rows"))
