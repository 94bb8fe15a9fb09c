"""Trades that arrive late, change or move to another day, in any order of loads."""

import datetime as dt
import os

import pytest
from settlewatch.plans import warehouse_jobs as wj
from settlewatch.sources.tables import SCHEMAS, read_predictions, read_security_master, read_trades

D = dt.date
TABLES = ("trades", "predictions", "security_master", "market_holidays")


def deliver(spark, path, versions, scores=()):
    """Tables with made-up trade versions (reference, date, day of arrival, status) and scores (reference, day, probability)."""
    trades = [
        {"trade_reference": r, "trade_date": d, "received_at": dt.datetime(2025, 3, at), "trade_status": s, "trader_id": "P1", "security_id": "S1", "settlement_amount": 1.0}
        for r, d, at, s in versions
    ]
    predictions = [
        {"trade_reference": r, "trade_date": "2025-01-02", "predicted_at": dt.datetime(2025, 3, at), "suspension_probability": p, "suspension_predicted": int(p >= 0.5), "source_file": f"run{at}"}
        for r, at, p in scores
    ]
    for name, rows in (("trades", trades), ("predictions", predictions), ("security_master", []), ("market_holidays", [])):
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def stored_trades(w):
    return sorted((r["trade_reference"], r["trade_date"], r["trade_status"]) for r in w.read_fact().collect())


@pytest.mark.parametrize("order", [["2025-01-02", "2025-01-03"], ["2025-01-03", "2025-01-02"], ["2025-01-03"]])
def test_a_moved_trade_is_stored_once(spark, tmp_path, order):
    where = str(tmp_path / "wh")
    first = [("a", "2025-01-02", 1, "OPEN"), ("b", "2025-01-02", 1, "OK"), ("c", "2025-01-03", 1, "OK"), ("d", "2025-01-02", 1, "OK")]
    base = deliver(spark, tmp_path / "one", first)
    for day in ("2025-01-02", "2025-01-03"):
        w = wj.daily_load(spark, base, day, where)
    base = deliver(spark, tmp_path / "two", [*first, ("a", "2025-01-03", 2, "OK"), ("d", "N/A", 2, "OK")])
    for day in order:
        w = wj.daily_load(spark, base, day, where)
    got = stored_trades(w)
    assert got[:3] == [("a", D(2025, 1, 3), "OK"), ("b", D(2025, 1, 2), "OK"), ("c", D(2025, 1, 3), "OK")]
    # The trade whose date became unreadable goes when its day is loaded.
    assert got[3:] == ([] if "2025-01-02" in order else [("d", D(2025, 1, 2), "OK")])
    totals = {r["agg_date"]: r["total_trades"] for r in w.read_aggregate().collect()}
    assert totals == {D(2025, 1, 2): len(got) - 2, D(2025, 1, 3): 2}


def test_days_without_trades(spark, tmp_path):
    where = str(tmp_path / "wh")
    base = deliver(spark, tmp_path / "one", [("a", "2025-01-02", 1, "OK")])
    assert wj.daily_warehouse_load(spark, base, "2025-01-05", where).collect() == []
    w = wj.daily_load(spark, base, "2025-01-02", where)
    assert w.aggregate.days() == w.fact.days() == [D(2025, 1, 2)]
    base = deliver(spark, tmp_path / "two", [("a", "2025-01-02", 1, "OK"), ("a", "2025-01-06", 2, "OK")])
    w = wj.daily_load(spark, base, "2025-01-06", where)
    assert w.aggregate.days() == w.fact.days() == [D(2025, 1, 6)]


def test_empty_tables(spark, tmp_path):
    base = deliver(spark, tmp_path / "none", [])
    for job in (wj.daily_warehouse_load, wj.fact_transactions_load, wj.warehouse_backfill, wj.daily_suspension_aggregate, wj.full_fact_table, wj.high_risk_trades_view):
        assert job(spark, base).collect() == []


def test_refresh_lists_what_changed(spark, tmp_path):
    old = [("same", "2025-01-02", 1, "OK"), ("open", "2025-01-02", 1, "OPEN"), ("moved", "2025-01-02", 1, "OK"), ("gone", "2025-01-03", 1, "OK"), ("scored", "2025-01-06", 1, None)]
    base = deliver(spark, tmp_path / "one", old, [("same", 1, 0.5), ("scored", 1, 0.2)])
    w = wj.full_load(spark, base, str(tmp_path / "wh"))
    untouched = w.fact._current()[1]
    new = [("same", "2025-01-02", 6, "OK"), ("open", "2025-01-02", 6, "RFSL"), ("moved", "2025-01-07", 6, "OK"), ("gone", "2025-02-30", 6, "OK"), ("new", "2025-01-02", 6, "OK"), ("new", "2025-01-02", 6, "OK")]
    base = deliver(spark, tmp_path / "two", old + new, [("same", 1, 0.5), ("same", 7, 0.5), ("scored", 1, 0.2), ("scored", 7, 0.9)])
    refresh = lambda: w.refresh_changes(read_trades(spark, base), read_predictions(spark, base), read_security_master(spark, base), "2025-03-05 00:00:00")
    assert sorted(map(tuple, refresh().collect())) == [
        ("gone", "delete", D(2025, 1, 3), None, "OK", None, None, None),
        ("moved", "move", D(2025, 1, 2), D(2025, 1, 7), "OK", "OK", None, None),
        ("new", "insert", None, D(2025, 1, 2), None, "OK", None, None),
        ("open", "update", D(2025, 1, 2), D(2025, 1, 2), "OPEN", "RFSL", None, None),
        ("scored", "update", D(2025, 1, 6), D(2025, 1, 6), None, None, 0.2, 0.9),
    ]
    now = w.fact._current()[1]
    assert sorted(now) == [D(2025, 1, 2), D(2025, 1, 6), D(2025, 1, 7)] and not set(now.values()) & set(untouched.values())
    assert refresh().collect() == [] and w.fact._current()[1] == now
