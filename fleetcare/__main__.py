"""Run one fleetcare job from the command line (or through spark-submit).

    python -m fleetcare dashboard_summary /data/fleet as_of="2024-04-01 00:00:00"
    spark-submit --master yarn -m fleetcare maintenance_list /data/fleet status=scheduled \\
        --write /data/out/maintenance_list

Parameters are key=value pairs passed to the job.  Without --write the first rows are
shown; with it the whole result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from fleetcare.plans import changes, forecasts, ingest, model, reports, streams, trends, upkeep, views
from fleetcare.session import build_session

MODULES = (views, reports, trends, forecasts, model, changes, ingest, upkeep, streams)


def jobs() -> dict:
    """Every runnable job: public functions of the plan modules taking (spark, source, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(signature.parameters)[:2] == ["spark", "source"]
                    and signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fleetcare", description="Run one fleetcare job.")
    parser.add_argument("job", help="job name, e.g. dashboard_summary")
    parser.add_argument("source", help="folder holding one <table>.parquet per table")
    parser.add_argument("params", nargs="*", help="job parameters as key=value")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --write")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(available))}")
    params = dict(p.split("=", 1) for p in args.params)

    spark = build_session(f"fleetcare-{args.job}")
    result = available[args.job](spark, args.source, **params)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
