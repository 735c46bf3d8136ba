"""Table upgrades and seeding are idempotent; exports read back exactly."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetcare.operators.reports import DateRangeError
from fleetcare.operators import reports as R
from fleetcare.operators import views as V
from fleetcare.plans import reports as PR
from fleetcare.plans import views as PV
from fleetcare.sources import exports as X
from fleetcare.sources import legacy as L
from fleetcare.sources.tables import load_tables
from tests.compare import as_multiset


def test_upgrade_adds_missing_columns_once(spark):
    # Made-up staff rows in the older table layout.
    legacy = spark.createDataFrame([(1, "s1", "Ana", "staff"), (2, "s2", "Bo", "Staff")],
                                   "id long, staff_id string, full_name string, role string")
    once = L.remap_legacy_roles(L.upgrade_schema(legacy, "users"))
    twice = L.remap_legacy_roles(L.upgrade_schema(once, "users"))
    rows = {r["id"]: r for r in once.collect()}
    assert rows[1]["role"] == "maintenance_staff" and rows[2]["role"] == "Staff"
    assert rows[1]["status"] == "active" and rows[1]["email"] is None
    assert as_multiset(once.collect()) == as_multiset(twice.select(*once.columns).collect())
    kept = spark.createDataFrame([(1, "x@y", "inactive")], "id long, email string, status string")
    assert L.upgrade_schema(kept, "users").first()["status"] == "inactive"


def test_seeding_is_idempotent(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"), "users", "equipment")
    seeds_u, seeds_e = L.seed_users_frame(spark), L.seed_equipment_frame(spark)
    new_u, new_e = L.seed_if_absent(t["users"], t["equipment"], seeds_u, seeds_e)
    assert new_e.count() == 0
    users = t["users"].unionByName(new_u)
    again_u, _ = L.seed_if_absent(users, t["equipment"], seeds_u, seeds_e)
    assert again_u.count() == 0
    empty = t["equipment"].limit(0)
    _, first = L.seed_if_absent(users, empty, seeds_u, seeds_e)
    assert first.count() == len(L.SEED_EQUIPMENT)
    _, second = L.seed_if_absent(users, empty.unionByName(first), seeds_u, seeds_e)
    assert second.count() == 0


def test_json_export_reads_back_exactly(spark, data_dir, scratch_dir):
    t = load_tables(spark, os.path.join(data_dir, "odd"), "equipment", "predictions")
    overview = V.equipment_overview(t["equipment"], t["predictions"]).select(*PV.OVERVIEW_COLUMNS)
    back = X.export_json(overview, os.path.join(scratch_dir, "json"))
    assert back.columns == overview.columns
    assert as_multiset(back.collect()) == as_multiset(overview.collect())
    line = open(glob.glob(os.path.join(scratch_dir, "json", "part-*"))[0]).readline()
    assert '"last_condition":null' in line or '"last_condition":"' in line


def test_report_csv_layout(spark, data_dir, scratch_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"), "equipment", "maintenance_logs", "predictions")
    report = R.report_overview(spark, t["equipment"], t["maintenance_logs"], t["predictions"])
    rows = X.export_csv(X.report_rows(report, "all"), os.path.join(scratch_dir, "csv"))
    files = glob.glob(os.path.join(scratch_dir, "csv", "part-*.csv"))
    assert len(files) == 1
    raw = open(files[0], newline="").read()
    assert raw.startswith('"section","label","value","risk_label","action"\r\n')
    parsed = list(csv.reader(raw.splitlines()))
    sections = [r[0] for r in parsed[1:]]
    order = ["Report", "Summary", "Equipment status (current)", "Maintenance activity", "Prediction summary"]
    assert sections == sorted(sections, key=order.index)
    assert len(parsed) - 1 == rows.count() == 4 + 4 + 3 + 4 + 4
    only_equipment = X.report_rows(report, "equipment").collect()
    assert {r["section"] for r in only_equipment} == {"Report", "Summary", "Equipment status (current)"}
    with pytest.raises(ValueError):
        X.report_rows(report, "everything")


def test_filters_with_parameters(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    all_rows = PV.filter_equipment(spark, source)
    some = PV.filter_equipment(spark, source, category="workshop equipment", search="l_the")
    got = some.collect()
    assert got and all(r["category"].lower() == "workshop equipment" for r in got)
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    assert all("l" in r["name"].lower() for r in got) and some.count() < all_rows.count()
    with pytest.raises(DateRangeError):
        PR.predictions_in_date_range(spark, source, "2024-03-02", "2024-03-01")
    one_day = PR.predictions_in_date_range(spark, source, "2024-03-01", "2024-03-01")
    assert one_day.where(F.to_date("created_at") != F.lit("2024-03-01").cast("date")).count() == 0
    assert one_day.count() > 0


def test_list_limits_are_clamped():
    assert V.clamp_limit("abc") == 100 and V.clamp_limit(None) == 100 and V.clamp_limit("7.5") == 100
    assert V.clamp_limit(0) == 1 and V.clamp_limit(1000) == 500 and V.clamp_limit("7") == 7


def test_report_range_error(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"), "equipment", "maintenance_logs", "predictions")
    with pytest.raises(R.DateRangeError, match="The From date cannot be later than the To date"):
        R.report_overview(spark, t["equipment"], t["maintenance_logs"], t["predictions"],
                          date_from="2024-03-02", date_to="2024-03-01")


def test_recent_predictions_for_one_asset(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    one = PV.recent_predictions(spark, source, equipment_id="1", limit=7).collect()
    assert len(one) == 7 and all(r["equipment_id"] == 1 for r in one)
    assert [r["id"] for r in one] == sorted((r["id"] for r in one), reverse=True)
    assert PV.recent_predictions(spark, source, equipment_id="abc").count() == 0
