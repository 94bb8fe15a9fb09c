"""Streams over files that land in any order, are re-sent late, or are applied twice."""

import datetime as dt

from settlewatch.sources.tables import PREDICTIONS_SCHEMA
from settlewatch.streaming import scores, trades
from tests.test_units import trades_frame

# Made-up deliveries: the second file is older than the first, and "a" settles 90 days after it was first sent.
DELIVERIES = [
    [{"trade_reference": "a", "trade_status": "OPEN", "received_at": dt.datetime(2025, 3, 1)},
     {"trade_reference": "b", "received_at": dt.datetime(2025, 3, 1)}],
    [{"trade_reference": "old", "trade_date": "2025-01-02", "received_at": dt.datetime(2025, 1, 2)},
     {"trade_reference": "b", "trade_status": "OPEN", "received_at": dt.datetime(2025, 1, 10)},
     {"trade_reference": "bad", "trade_date": "soon", "received_at": dt.datetime(2025, 1, 2)}],
    [{"trade_reference": "a", "trade_status": "FLAR", "received_at": dt.datetime(2025, 5, 30)},
     {"trade_reference": "b", "received_at": dt.datetime(2025, 3, 1)}],
]


def _land(spark, landing, i):
    trades_frame(spark, DELIVERIES[i]).coalesce(1).write.parquet(f"{landing}/{i}")


def test_ingest_keeps_rows_at_any_delay(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    for i in range(len(DELIVERIES)):
        _land(spark, landing, i)
        trades.start_trades_ingest(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    staged = {r["trade_reference"]: r["trade_status"] for r in trades.staged_trades(spark, out).collect()}
    assert staged == {"a": "FLAR", "b": "OK", "old": "OK"}
    assert [r["trade_reference"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad"]


def test_daily_kpis_count_each_trade_once_under_its_latest_status(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trades, "SNAPSHOT_BATCHES", 2)
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    for i in range(len(DELIVERIES)):
        _land(spark, landing, i)
        trades.start_daily_kpi(spark, f"{landing}/*", out, checkpoint).awaitTermination()
    days = {str(r["trade_day"]): tuple(r)[1:5] for r in trades.daily_kpis(spark, out).collect()}
    assert days == {"2025-01-10": (2, 1, 2, 0), "2025-01-02": (1, 0, 1, 0)}


def test_scores_apply_in_the_order_of_their_runs(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    keys = spark.createDataFrame([("a",), ("b",)], "trade_reference string")
    files = [[("a", 0.4, "v2", 2), ("x", 0.9, "v2", 2)], [("a", 0.4, "v1", 1)], [("a", None, "v3", 3)]]
    for i, rows in enumerate(files):
        full = [
            {"trade_reference": ref, "suspension_probability": p, "model_version": v, "predicted_at": dt.datetime(2025, 1, d)}
            for ref, p, v, d in rows
        ]
        spark.createDataFrame(full, PREDICTIONS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
        scores.start_score_upsert(spark, f"{landing}/*", keys, out, checkpoint).awaitTermination()
    got = {r["trade_reference"]: (r["suspension_probability"], r["model_version"]) for r in scores.stream_scores(spark, keys, out).collect()}
    assert got == {"a": (0.4, "v1"), "b": (None, None)}
    assert scores.unknown_score_rows(spark, out).first()[0] == 1
