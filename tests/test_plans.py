"""Plan shape: built-in expressions only, pruned scans, no whole-table single task."""

import os

import pytest

from settlewatch.operators.features import INPUT_COLUMNS, engineer_features
from settlewatch.plans import feature_jobs, report_jobs, warehouse_jobs
from settlewatch.sources.tables import latest_trades, read_trades


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (feature_jobs, "buyer_history_rate"),
    (feature_jobs, "security_macd_diff"),
    (feature_jobs, "prior_row_change_rates"),
    (feature_jobs, "trade_features"),
    (report_jobs, "participant_league"),
    (report_jobs, "filter_option_lists"),
    (warehouse_jobs, "security_daily_heatmap_view"),
]


# Jobs whose MACD pass runs as an Arrow-batched pandas function over sorted rows.
ARROW_BATCHED = {"security_macd_diff", "trade_features", "security_daily_heatmap_view"}


@pytest.mark.parametrize("module,name", JOBS)
def test_no_row_python_in_batch_plans(spark, data_root, module, name):
    p = plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p
    if name not in ARROW_BATCHED:
        assert "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark, data_root):
    df = feature_jobs.cutoff_flag(spark, os.path.join(data_root, "sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "trade_time" in p and "settlement_amount" not in p and "exchange_reference" not in p


def test_joins_of_features_do_not_carry_row_wise_ones(spark, data_root):
    trades = latest_trades(read_trades(spark, os.path.join(data_root, "sf0.001"))).select(INPUT_COLUMNS)
    p = engineer_features(trades)._jdf.queryExecution().optimizedPlan().toString()
    assert "log_tradeprice" in p and p.rindex("log_tradeprice") < p.index("Join")


def test_only_trades_with_an_rsi_are_joined_for_it(spark, data_root):
    trades = latest_trades(read_trades(spark, os.path.join(data_root, "sf0.001"))).select(INPUT_COLUMNS)
    p = engineer_features(trades)._jdf.queryExecution().optimizedPlan().toString()
    assert "null AS rsi_5" not in p and "rsi_5" in p
