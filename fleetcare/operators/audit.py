"""Rules that an application and its database enforce on stored tables and plain files don't."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.schema import (ALERT_STATUSES, EQUIPMENT_STATUSES, EQUIPMENT_TYPES, JOB_STATUSES, MAINTENANCE_HISTORY, ROLES,
                              USER_STATUSES)

# By table and column: the allowed texts.
VOCABULARIES = {
    ("equipment", "equipment_type"): EQUIPMENT_TYPES,
    ("equipment", "status"): EQUIPMENT_STATUSES,
    ("predictions", "maintenance_history"): MAINTENANCE_HISTORY,
    ("maintenance_logs", "status"): JOB_STATUSES,
    ("alerts", "status"): ALERT_STATUSES,
    ("users", "role"): ROLES,
    ("users", "status"): USER_STATUSES,
}
# By table and column: the most characters.
LENGTHS = {
    ("equipment", "name"): 120, ("equipment", "category"): 50, ("equipment", "location"): 120,
    ("users", "staff_id"): 50, ("users", "full_name"): 100, ("users", "email"): 120,
    ("maintenance_logs", "maintenance_type"): 50, ("maintenance_logs", "technician"): 120,
}
# Tables whose equipment_id must name an asset, and columns whose texts must differ, ignoring case.
REFERENCES = ("predictions", "alerts", "maintenance_logs")
UNIQUE = {("users", "staff_id")}


def _rules(table: str) -> dict[tuple[str, str], Column]:
    """Whether a row breaks each of a table's rules, by column and rule."""
    out = {}
    if table in REFERENCES:
        out["equipment_id", "reference"] = F.col("_asset").isNull()
    for name, column in UNIQUE:
        if name == table:
            out[column, "unique"] = F.col(f"_{column}_rows") > 1
    for (name, column), allowed in VOCABULARIES.items():
        if name == table:
            out[column, "vocabulary"] = ~F.col(column).isin(*allowed)
    for (name, column), most in LENGTHS.items():
        if name == table:
            out[column, "length"] = F.char_length(column) > most
    return out


def _with_context(table: str, rows: DataFrame, equipment: DataFrame) -> DataFrame:
    """Add what a rule needs beyond the row: its asset's id, and how many rows share a text."""
    if table in REFERENCES:
        rows = rows.join(equipment.select(F.col("id").alias("_asset")), F.col("equipment_id") == F.col("_asset"), "left")
    for name, column in UNIQUE:
        if name == table:
            shared = rows.groupBy(F.lower(column).alias("_text")).agg(F.count(F.lit(1)).alias(f"_{column}_rows"))
            rows = rows.join(shared, F.lower(column) == F.col("_text"), "left")
    return rows


def audit_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, id, broken) for each non-NULL value under a rule.

    tables: equipment, users, predictions, alerts and maintenance_logs by name.  Each table is
    read once for all its rules.
    """
    def of_table(table: str, rows: DataFrame) -> DataFrame:
        checks = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                           F.when(F.col(column).isNotNull(), broken).alias("broken"))
                  for (column, rule), broken in _rules(table).items()]
        return _with_context(table, rows, tables["equipment"]).select("id", F.inline(F.array(*checks))).where("broken is not null")

    return reduce(DataFrame.unionByName, [of_table(name, rows) for name, rows in tables.items()]).select(
        "table_name", "column_name", "rule", "id", "broken")


def audit_summary(checked: DataFrame, tables: list[str]) -> DataFrame:
    """Checked and broken values by rule; rules of empty tables have a row too."""
    names = [(table, column, rule) for table in tables for column, rule in _rules(table)]
    spine = checked.sparkSession.createDataFrame(names, "table_name string, column_name string, rule string")
    counts = checked.groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("broken").alias("broken"))
    return spine.join(counts, ["table_name", "column_name", "rule"], "left").select(
        "table_name", "column_name", "rule", F.coalesce("checked", F.lit(0)).alias("checked"),
        F.coalesce("broken", F.lit(0)).alias("broken"))
