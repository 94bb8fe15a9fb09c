"""A backfill stopped after its first chunk and restarted gives the table of one uninterrupted run."""

import os

from pyspark.sql import functions as F

from settlewatch.plans import warehouse_jobs as wj


def _fact(w):
    return sorted(
        (r["trade_reference"], r["trade_date"], r["suspension_probability"], r["trade_status"])
        for r in w.read_fact().collect()
    )


def test_backfill_resumes_after_a_stop(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    whole = wj.backfill(spark, base, str(tmp_path / "whole"), chunk_days=120)

    stopped = wj.wh.Warehouse(spark, str(tmp_path / "stopped"))
    lt, sv, master = wj._inputs(spark, base)
    source = stopped.stage_source(lt, sv)
    days = sorted(r[0] for r in source.select("day").distinct().collect())
    stopped.load_batch(source, master, days[:120])
    stopped.record_completed(days[:120])
    resumed = wj.backfill(spark, base, str(tmp_path / "stopped"), chunk_days=120)

    assert _fact(resumed) == _fact(whole)
    assert resumed.completed_days() == days
    agg_whole = sorted(tuple(r) for r in whole.read_aggregate().select(*wj.wh.AGG_COLUMNS).collect())
    agg_resumed = sorted(tuple(r) for r in resumed.read_aggregate().select(*wj.wh.AGG_COLUMNS).collect())
    assert agg_resumed == agg_whole
    rejected = spark.read.parquet(resumed.path("_rejected")).first()["rejected_rows"]
    assert rejected == lt.filter(F.col("day").isNull()).count()
