"""Session settings suited to the fleetcare jobs, and the clock they run against."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetcare.schema import DEFAULT_AS_OF

# Settings the jobs rely on.  Adaptive execution re-plans joins and splits skewed
# partitions at run time; UTC keeps date arithmetic identical on every executor;
# micro-second timestamps let Parquet readers skip row groups by time; the RocksDB state
# store keeps streaming state (one row per asset, per delivered seq) on local disk
# instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "fleetcare", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (overridable by `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: dates of timestamps are UTC calendar dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class Clock:
    """The `as_of` instant a job treats as now, with `today` its UTC date.

    Passing the clock in (instead of reading the wall clock) makes every job
    repeatable and lets Catalyst fold the bounds into constants.
    """

    def __init__(self, as_of: str | _dt.datetime = DEFAULT_AS_OF):
        if isinstance(as_of, str):
            as_of = _dt.datetime.fromisoformat(as_of)
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        self.as_of = as_of
        self.today = as_of.date()

    @staticmethod
    def ts(value: _dt.datetime) -> Column:
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")

    @staticmethod
    def day(value: _dt.date) -> Column:
        return F.lit(value.isoformat()).cast("date")

    def now(self) -> Column:
        return self.ts(self.as_of)

    def today_col(self) -> Column:
        return self.day(self.today)

    def days_ago(self, days: int) -> Column:
        return self.ts(self.as_of - _dt.timedelta(days=days))

    def days_ahead(self, days: int) -> Column:
        return self.day(self.today + _dt.timedelta(days=days))

    def __repr__(self) -> str:
        return f"Clock({self.as_of.isoformat()})"


def as_clock(as_of) -> Clock:
    return as_of if isinstance(as_of, Clock) else Clock(as_of if as_of is not None else DEFAULT_AS_OF)
