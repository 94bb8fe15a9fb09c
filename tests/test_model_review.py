"""Explained scores add up, tuning looks only at later days, and late outcomes are told from early ones."""

import datetime as dt
import json
import math
import os

import pytest

from settlewatch.operators import features
from settlewatch.operators.leakage import history_rates
from settlewatch.sources.tables import TRADES_SCHEMA


def test_outcomes_count_only_once_they_are_known(spark):
    def version(ref, day, at, status):
        row = {"trade_reference": ref, "trade_date": day, "received_at": dt.datetime(2025, 1, at), "trade_status": status, "trader_id": "P", "settlement_type": "XRVP"}
        return tuple(row.get(c) for c in TRADES_SCHEMA.names)

    rows = [
        version("a", "2025-01-02", 2, "OPEN"), version("a", "2025-01-02", 8, "RFSL"), version("b", "2025-01-03", 3, "SFSL"),
        version("late", "2025-01-03", 9, "OK"), version("t", "2025-01-06", 6, "OK"), version("t", "2025-01-06", 6, "OK"), version("old", "2024-12-01", 6, "OK"),
    ]
    got = {r[0]: tuple(r)[2:] for r in history_rates(spark.createDataFrame(rows, TRADES_SCHEMA)).collect()}
    assert got["t"] == (3, pytest.approx(2 / 3), 2, 0.5)
    assert got["b"] == (1, 1.0, 1, 0.0) and got["a"] == got["old"] == (0, 0.0, 0, 0.0)
