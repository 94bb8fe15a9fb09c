"""Hand-built rows with known answers for the edge cases of each operator."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from settlewatch.functions.columns import after_cutoff, surrogate_key, threshold_decision
from settlewatch.functions.ranking import ordered_position
from settlewatch.functions.sequences import bucket_carry, trailing_values
from settlewatch.operators import features as fe
from settlewatch.operators import reports as rp
from settlewatch.plans.warehouse_jobs import validate_upload
from settlewatch.sources.tables import TRADES_SCHEMA, latest_trades

D = dt.date


def trades_frame(spark, rows):
    """Trade rows from dicts; unspecified columns are filled with plain values."""
    base = {
        "trade_reference": None, "trade_date": "2025-01-10", "trade_time": "10:00:00", "trade_currency": "MAD",
        "trade_status": "OK", "trader_id": "T1", "counterparty_id": "C1", "security_id": "S1",
        "alt_security_id": None, "instrument_type": "EQUITY", "market_segment": "MAIN", "settlement_type": "XRVP",
        "settlement_cycle": "T+2", "settlement_date": "2025-01-12", "settled_date": None, "exchange_reference": "X",
        "matched_trade_ref": None, "settlement_amount": 100.0, "trade_price": 10.0, "trade_quantity": 10,
        "market_volume": 1000.0, "received_at": dt.datetime(2025, 1, 10, 18, 0),
    }
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in TRADES_SCHEMA.fields) for r in full], TRADES_SCHEMA)


def by_ref(df, col):
    return {r["trade_reference"]: r[col] for r in df.collect()}


def test_cutoff_boundaries(spark):
    times = ["14:59:59", "15:00:00", "15:00:59", "15:01:00", "16:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select("t", after_cutoff("t").alias("c"))
    got = {r["t"]: r["c"] for r in df.collect()}
    assert got == {"14:59:59": 0, "15:00:00": 0, "15:00:59": 0, "15:01:00": 1, "16:00:00": 1, None: None}


def test_latest_version_wins(spark):
    t = trades_frame(spark, [
        {"trade_reference": "A", "trade_status": "OPEN", "received_at": dt.datetime(2025, 1, 10, 18)},
        {"trade_reference": "A", "trade_status": "SFSL", "received_at": dt.datetime(2025, 1, 14, 18)},
        {"trade_reference": "A", "trade_status": "SFSL", "received_at": dt.datetime(2025, 1, 14, 18)},
        {"trade_reference": "B", "trade_date": "N/A"},
    ])
    lt = latest_trades(t)
    assert by_ref(lt, "trade_status") == {"A": "SFSL", "B": "OK"}
    assert by_ref(lt, "day") == {"A": D(2025, 1, 10), "B": None}


def test_history_window_is_five_calendar_days_before(spark):
    rows = [
        {"trade_reference": "d-6", "trade_date": "2025-01-04", "trade_status": "RFSL"},
        {"trade_reference": "d-5", "trade_date": "2025-01-05", "trade_status": "SFSL"},
        {"trade_reference": "d-1", "trade_date": "2025-01-09", "trade_status": "OK"},
        {"trade_reference": "same", "trade_date": "2025-01-10", "trade_status": "RFSL"},
        {"trade_reference": "d", "trade_date": "2025-01-10", "trade_status": "OK"},
        {"trade_reference": "flar", "trade_date": "2025-01-08", "trade_status": "FLAR", "trader_id": "T2"},
        {"trade_reference": "t2", "trade_date": "2025-01-09", "trader_id": "T2"},
        {"trade_reference": "sell", "trade_date": "2025-01-10", "settlement_type": "XDVP"},
        {"trade_reference": "nulltrader", "trade_date": "2025-01-10", "trader_id": None},
        {"trade_reference": "nullday", "trade_date": "bad"},
    ]
    out = fe.with_participant_features(latest_trades(trades_frame(spark, rows)))
    buy = by_ref(out, "buyer_historical_suspens")
    assert buy["d"] == pytest.approx(0.5)  # d-5 (SFSL) and d-1 (OK); d-6 and the same day are outside
    assert buy["same"] == pytest.approx(0.5)
    assert buy["d-6"] == 0.0  # empty history
    assert buy["t2"] == 0.0  # FLAR is not a history failure status
    assert buy["sell"] == 0.0 and buy["nulltrader"] == 0.0 and buy["nullday"] == 0.0
    act = by_ref(out, "daily_activity")
    assert act["d"] == 3 and act["same"] == 3 and act["nulltrader"] == 0 and act["nullday"] == 0


def test_ratios_never_infinite(spark):
    rows = [
        {"trade_reference": "zero_vol", "market_volume": 0.0},
        {"trade_reference": "null_vol", "market_volume": None},
        {"trade_reference": "zero_price", "trade_price": 0.0},
    ]
    out = fe.with_price_transforms(fe.with_market_ratio(latest_trades(trades_frame(spark, rows))))
    ratio = by_ref(out, "ratio_instruction_vs_market")
    assert ratio["zero_vol"] is None and ratio["null_vol"] is None
    assert by_ref(out, "ratio_volume_prix")["zero_price"] == 0.0


def test_liquidity_fill_carries_across_securities(spark):
    rows = [
        {"trade_reference": "a1", "security_id": "A", "trade_date": "2025-01-01", "settlement_amount": 10.0},
        {"trade_reference": "a2", "security_id": "A", "trade_date": "2025-01-02", "settlement_amount": 20.0},
        {"trade_reference": "a3", "security_id": "A", "trade_date": "2025-01-03", "settlement_amount": 30.0},
        {"trade_reference": "b1", "security_id": "B", "trade_date": "2025-01-01", "settlement_amount": 5.0},
        {"trade_reference": "b2", "security_id": "B", "trade_date": "2025-01-01", "settlement_amount": 7.0},
    ]
    out = fe.liquidity_table(fe.security_sequences(latest_trades(trades_frame(spark, rows)), ranges=2))
    liq = by_ref(out, "liquidite_volume_5j")
    # rolling: a1 NULL, a2 10, a3 15, b1 NULL, b2 5; mean of rolling = 10
    assert liq == pytest.approx({"a1": 10.0, "a2": 10.0, "a3": 15.0, "b1": 15.0, "b2": 5.0})
    assert all(v == pytest.approx(10.0) for v in by_ref(out, "moyenne_volume_5j").values())


def _pandas_macd(prices):
    s = pd.Series(prices, dtype=float)
    fast = s.ewm(span=3, adjust=False).mean()
    slow = s.ewm(span=5, adjust=False).mean()
    macd = (fast - slow).where(s.index >= 4)
    sig = macd.ewm(span=2, adjust=False, min_periods=2).mean()
    return (macd - sig).fillna(0.0).tolist()


def test_macd_and_rsi_follow_their_definitions(spark):
    prices = [10.0, 10.5, 10.2, 10.8, 11.0, 10.7, 10.9, 11.4, 11.1]
    rows = [
        {"trade_reference": f"r{i}", "trade_date": f"2025-01-{i + 1:02d}", "trade_price": p}
        for i, p in enumerate(prices)
    ]
    rows.append({"trade_reference": "sell", "trade_date": "2025-01-05", "settlement_type": "XDVP", "trade_price": 99.0})
    seq = fe.security_sequences(latest_trades(trades_frame(spark, rows)), ranges=3)
    macd = by_ref(fe.macd_table(seq), "macd_diff")
    # the sell row is part of the MACD series, ordered by day then reference
    series = sorted(
        [(f"2025-01-{i + 1:02d}", f"r{i}", p) for i, p in enumerate(prices)] + [("2025-01-05", "sell", 99.0)]
    )
    want = dict(zip([s[1] for s in series], _pandas_macd([s[2] for s in series])))
    assert macd == pytest.approx(want, abs=1e-12)

    rsi = by_ref(fe.rsi_table(seq), "rsi_5")
    assert rsi["r0"] is None and rsi["sell"] is None
    d = pd.Series(prices).diff()
    gain = d.where(d > 0, 0.0).where(d.notna()).rolling(5, min_periods=1).mean()
    loss = (-d).where(d < 0, 0.0).where(d.notna()).rolling(5, min_periods=1).mean()
    want_rsi = (100 - 100 / (1 + gain / (loss + 1e-10))).tolist()
    for i in range(1, len(prices)):
        assert rsi[f"r{i}"] == pytest.approx(want_rsi[i], abs=1e-9)


def test_prior_row_changes(spark):
    rows = [
        {"trade_reference": "a", "trade_date": "2025-01-01", "trade_price": 0.0, "trade_quantity": 5},
        {"trade_reference": "b", "trade_date": "2025-01-01", "trade_price": 4.0, "trade_quantity": 10},
        {"trade_reference": "c", "trade_date": "2025-01-02", "trade_price": 5.0, "trade_quantity": 5, "security_id": "S9"},
        {"trade_reference": "n", "trade_date": "bad", "trade_price": 7.0},
    ]
    out = fe.prior_row_changes(latest_trades(trades_frame(spark, rows)))
    p = by_ref(out, "taux_changement_prix")
    q = by_ref(out, "taux_changement_volume")
    assert p == pytest.approx({"a": 0.0, "b": 0.0, "c": 0.25, "n": 0.0})  # previous price 0 gives 0
    assert q == pytest.approx({"a": 0.0, "b": 1.0, "c": -0.5, "n": 0.0})


def test_rows_carried_over_a_cut_are_limited_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id % 7 AS d", "id AS ref", "id AS v")
    carry = bucket_carry(df, ["k"], "d", ["ref"], ["v"], 2)
    plan = carry._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert {(r["k"], r["d"]): [x["v"] for x in r["_carry"]] for r in carry.collect()}[(0, 1)] == [63, 84]


def test_trailing_values_match_a_plain_shift(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "HOT" if i % 3 else f"K{i % 7}"  # one key holds two thirds of the rows
        rows.append((key, D(2025, 1, 1 + rnd.randrange(20)), f"r{i:04d}", float(i)))
    df = spark.createDataFrame(rows, "k string, d date, ref string, v double")
    got = trailing_values(df, ["k"], "d", ["ref"], ["v"], 3).select(
        "ref", F.transform("_prev", lambda x: x["v"]).alias("prev"), "_pos"
    )
    got = {r["ref"]: (list(r["prev"]), r["_pos"]) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "d", "ref", "v"]).sort_values(["k", "d", "ref"])
    for _, g in pdf.groupby("k"):
        vals = g["v"].tolist()
        for pos, ref in enumerate(g["ref"]):
            assert got[ref] == (vals[max(0, pos - 3):pos], pos + 1)


def test_ordered_position_equals_row_number(spark):
    df = spark.createDataFrame([(g, v) for g in ("a", "b") for v in ("x", "m", "c", "z", "b")], "g string, v string")
    got = {(r["g"], r["v"]): r["position"] for r in ordered_position(df, ["g"], [F.col("v")], ranges=3).collect()}
    for g in ("a", "b"):
        for i, v in enumerate(sorted(["x", "m", "c", "z", "b"])):
            assert got[(g, v)] == i + 1


def test_threshold_and_histogram_edges(spark):
    probs = [0.5, 0.4999, 0.0, 1.0, None]
    sv = spark.createDataFrame([(f"t{i}", p, "2025-01-02") for i, p in enumerate(probs)], "trade_reference string, suspension_probability double, trade_date string")
    dec = {r["p"]: r["d"] for r in sv.select(F.col("suspension_probability").alias("p"), threshold_decision("suspension_probability").alias("d")).collect()}
    assert dec == {0.5: 1, 0.4999: 0, 0.0: 0, 1.0: 1, None: None}
    hist = {r["bin"]: r["trades"] for r in rp.score_histogram(sv.withColumn("day", F.to_date("trade_date"))).collect()}
    assert len(hist) == 20 and hist[19] == 1 and hist[10] == 1 and hist[9] == 1 and hist[0] == 1 and sum(hist.values()) == 4


def test_surrogate_key_is_md5_prefix(spark):
    import hashlib

    got = spark.createDataFrame([("BP1",), (" bp1",), (None,)], "k string").select("k", surrogate_key("k").alias("key")).collect()
    for r in got:
        want = None if r["k"] is None else int(hashlib.md5(r["k"].encode()).hexdigest()[:15], 16)
        assert r["key"] == want


def _fact(spark, rows):
    src = trades_frame(spark, rows)
    return latest_trades(src)


def test_upload_validation_names_missing_columns(spark):
    # an upload lacking two required columns (made up for the test)
    df = spark.createDataFrame([("TRD1", "2025-01-02", "BP1", 0.4)], "trade_reference string, trade_date string, trader_id string, suspension_probability double")
    with pytest.raises(ValueError, match="suspension_predicted, trade_status"):
        validate_upload(df)


def test_sequence_features_do_not_depend_on_the_ranges(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):  # one security holds most rows, most of them on one day
        rows.append({
            "trade_reference": f"r{i:04d}",
            "security_id": "HOT" if i % 4 else rnd.choice(["COLD", "WARM", None]),
            "trade_date": f"2025-02-{max(1, rnd.randrange(-20, 20)):02d}" if i % 37 else "bad",
            "settlement_type": "XRVP" if i % 3 else "XDVP",
            "trade_price": 10.0 + rnd.random() if i % 11 else None,
            "settlement_amount": 100.0 * rnd.random() if i % 7 else None,
        })
    t = latest_trades(trades_frame(spark, rows))
    features = {"liquidite_volume_5j": fe.liquidity_table, "rsi_5": fe.rsi_table, "macd_diff": fe.macd_table}
    whole = {name: by_ref(f(fe.security_sequences(t, ranges=1)), name) for name, f in features.items()}
    assert all(len(v) == len(rows) for v in whole.values())
    for ranges in (3, 50):
        seq = fe.security_sequences(t, ranges)
        for name, f in features.items():
            assert by_ref(f(seq), name) == pytest.approx(whole[name], abs=1e-9), (name, ranges)
