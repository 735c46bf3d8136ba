"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from fleetcare.functions.rules import parse_number
from fleetcare.operators import reports as R
from fleetcare.operators import views as V
from fleetcare.sources.tables import load_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01"), "equipment", "predictions", "alerts",
                       "maintenance_logs", "reading_batches", "users")


def test_time_window_reaches_the_scan(t):
    text = plan(R.risk_breakdown(t["predictions"]))
    assert "GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<risk_level:string,created_at:timestamp>" in text


def test_latest_per_asset_combines_before_the_shuffle(t):
    text = plan(V.equipment_overview(t["equipment"], t["predictions"]))
    assert "partial_max_by" in text
    assert "Window" not in text


def test_reports_join_nothing_pairwise(spark, t):
    text = plan(R.dashboard_summary(spark, t["equipment"], t["alerts"], t["maintenance_logs"], t["predictions"]))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_running_state_windows_are_split_into_blocks(t):
    text = plan(R.condition_runs(t["predictions"]))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("_blk" in line or "equipment_id" in line for line in windows)
    assert all("_blk" in line for line in windows if "unboundedpreceding, currentrow" in line)


def test_a_raw_number_is_parsed_once(t):
    text = plan(t["reading_batches"].select(parse_number("temperature").alias("n")))
    assert text.count("try_cast(") == 1
