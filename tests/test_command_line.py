"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from fleetcare.__main__ import main


def test_runs_a_job_and_writes_it(spark, data_dir, scratch_dir):
    target = os.path.join(scratch_dir, "counts")
    main(["maintenance_status_counts", os.path.join(data_dir, "sf0.001"), "date_from=2024-03-01", "--write", target])
    row = spark.read.parquet(target).first()
    assert row["scheduled"] + row["due_soon"] + row["overdue"] + row["completed"] > 0
