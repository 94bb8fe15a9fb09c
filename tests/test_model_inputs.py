"""Features of incomplete batches, their drift, and tests of the model on later months."""

import os

import pytest
from pyspark.sql import functions as F
from settlewatch.operators.batches import RAW_COLUMNS, align_batch_features
from settlewatch.operators.drift import feature_drift
from settlewatch.plans import ml_jobs
from settlewatch.sources.tables import latest_trades, read_trades


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def whole(spark, base):
    batch = latest_trades(read_trades(spark, base)).drop("day")
    return {r["trade_reference"]: r for r in align_batch_features(batch).collect()}


@pytest.mark.parametrize("absent", [["market_volume"], ["trade_price", "trade_time", "alt_security_id"], ["settlement_type"]])
def test_only_features_of_absent_columns_are_zero(spark, base, whole, absent):
    batch = latest_trades(read_trades(spark, base)).drop("day", *absent).withColumn("unknown", F.lit(1))
    got = align_batch_features(batch)
    assert got.columns == ["trade_reference", *RAW_COLUMNS]
    lost = {f for f, needed in RAW_COLUMNS.items() if needed & set(absent)}
    rows = got.collect()
    assert len(rows) == len(whole)
    for r in rows:
        for f in RAW_COLUMNS:
            assert r[f] == (0 if f in lost else pytest.approx(whole[r["trade_reference"]][f]))


def test_drift_in_training_deviations(spark):
    rows = spark.createDataFrame(
        [("2025-01-05", 1.0, 5), ("2025-01-09", 3.0, 5), ("2025-02-01", None, 5), ("2025-02-03", 9.0, 6), (None, 50.0, 0)], "day string, x double, c int"
    ).withColumn("day", F.col("day").cast("date"))
    got = {(r["feature"], r["month"]): tuple(r)[2:] for r in feature_drift(rows, rows.filter("day < '2025-02-01'"), ["x", "c"]).collect()}
    assert got == {
        ("x", "2025-01"): (2, 0, 2.0, 1.0, 2.0, 1.0, 0.0), ("x", "2025-02"): (2, 1, 9.0, 0.0, 2.0, 1.0, 7.0),
        ("c", "2025-01"): (2, 0, 5.0, 0.0, 5.0, 0.0, 0.0), ("c", "2025-02"): (2, 0, 5.5, 0.5, 5.0, 0.0, 0.5),
    }


def test_backtest_rows(spark, base, tmp_path):
    trades = read_trades(spark, base).filter("trade_date < '2025-05-01'")
    trades.write.parquet(str(tmp_path / "trades.parquet"))
    got = {r["test_month"]: r for r in ml_jobs.walk_forward_backtest(spark, str(tmp_path), "decision_tree").collect()}
    lt = latest_trades(trades).filter("day is not null and coalesce(trade_status, '') <> 'OPEN'")
    counts = {r[0]: r[1:] for r in lt.groupBy(F.date_format("day", "yyyy-MM")).agg(F.count("*"), F.count_if(F.col("trade_status").isin("FLAR", "RFSL", "SFSL", "PLAR"))).collect()}
    months = sorted(counts)
    assert sorted(got) == months[1:]
    for i, m in enumerate(months[1:], 1):
        r = got[m]
        assert (r["train_rows"], r["test_rows"], r["test_positives"]) == (sum(counts[x][0] for x in months[:i]), *counts[m])
        assert all(0 <= r[c] <= 1 for c in ("f1", "recall", "precision", "auc"))
