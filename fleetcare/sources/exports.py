"""Exports: JSON records and the overview report as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.functions.labels import action_for, risk_label_for
from fleetcare.schema import CONDITIONS
from fleetcare.session import as_clock
from fleetcare.sources.storage import ensure_checkpoint_dir

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON records (ISO dates, UTC timestamps, explicit nulls, column order kept) and read them back."""
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)


REPORT_TYPES = ("all", "equipment", "maintenance", "prediction")


def report_rows(report: DataFrame, report_type: str = "all", as_of=None, date_from=None,
                date_to=None) -> DataFrame:
    """Flatten the one-row overview report into ordered (section, label, value) rows."""
    if report_type not in REPORT_TYPES:
        raise ValueError(f"report_type must be one of: {', '.join(REPORT_TYPES)}")
    clock = as_clock(as_of)

    def row(order: int, section: str, label: str | Column, val: Column | str,
            risk: Column | None = None, action: Column | None = None) -> Column:
        return F.struct(F.lit(order).alias("_order"), F.lit(section).alias("section"),
                        (F.lit(label) if isinstance(label, str) else label).alias("label"),
                        (F.lit(val) if isinstance(val, str) else val).cast("string").alias("value"),
                        (risk if risk is not None else F.lit(None).cast("string")).alias("risk_label"),
                        (action if action is not None else F.lit(None).cast("string")).alias("action"))

    def bound(value) -> str:
        return str(value)[:10] if value not in (None, "") else "all dates"

    rows = [row(1, "Report", "Generated", clock.as_of.isoformat()),
            row(2, "Report", "Report type", report_type),
            row(3, "Report", "From", bound(date_from)), row(4, "Report", "To", bound(date_to)),
            row(10, "Summary", "Total equipment", F.col("total_equipment")),
            row(11, "Summary", "Maintenance records", F.col("maintenance_records")),
            row(12, "Summary", "Predictions made", F.col("predictions_made")),
            row(13, "Summary", "At risk / faulty equipment", F.col("at_risk_faulty"))]
    if report_type in ("all", "equipment"):
        rows += [row(20, "Equipment status (current)", "Healthy", F.col("healthy")),
                 row(21, "Equipment status (current)", "At risk", F.col("at_risk")),
                 row(22, "Equipment status (current)", "Faulty", F.col("faulty"))]
    if report_type in ("all", "maintenance"):
        rows += [row(30, "Maintenance activity", "Scheduled", F.col("scheduled")),
                 row(31, "Maintenance activity", "Due soon", F.col("due_soon")),
                 row(32, "Maintenance activity", "Overdue", F.col("overdue")),
                 row(33, "Maintenance activity", "Completed", F.col("completed"))]
    if report_type in ("all", "prediction"):
        def entry_for(condition: str) -> Column:
            return F.filter("prediction_summary", lambda e: e["predicted_condition"] == condition)[0]

        for i, condition in enumerate(CONDITIONS):
            entry = entry_for(condition)
            rows.append(row(40 + i, "Prediction summary", condition, entry["equipment_count"],
                            risk_label_for(F.lit(condition)), action_for(F.lit(condition))))
    return report.select(F.inline(F.array(*rows))).orderBy("_order")


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the report rows as one CSV file: header, every field quoted, CRLF line ends."""
    ensure_checkpoint_dir(rows.sparkSession)
    # Computed once, for the file and for the caller.
    ordered = rows.orderBy("_order").drop("_order").checkpoint()
    # The report is a few dozen rows; one file keeps its section order.
    (ordered.coalesce(1).write.mode("errorifexists")
     .options(header="true", quoteAll="true", escape='"', lineSep="\r\n", emptyValue="")
     .csv(path))
    return ordered
