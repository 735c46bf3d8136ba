"""How assets behave over time: unusual readings, the effect of maintenance, bursts of alerts,
drift of the model's inputs, and risks nobody attends to.

An asset may hold a tenth of all rows.  Its rows are first summarised by day, which combines
map-side, and only those few summaries per asset are put in order.  Unusual readings do so for
busy assets only: others have about as many days as readings, so summaries would save nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.functions.labels import action_for
from fleetcare.operators.ordering import running_totals
from fleetcare.operators.views import latest_predictions
from fleetcare.schema import CONDITIONS
from fleetcare.session import as_clock

MEASURES = ("temperature", "vibration", "voltage")
# Assets with more readings than this are summarised by day before their readings are compared,
# up to so many assets, the busiest first.
BUSY_READINGS = 10_000
BUSY_ASSETS = 10_000
# Alert severities, worst first.
SEVERITIES = ("critical", "high", "medium", "low")
NUMBER_FEATURES = ("temperature", "vibration", "voltage", "operating_hours")
TEXT_FEATURES = ("equipment_type", "maintenance_history")


def day_number(time: str | Column) -> Column:
    return F.unix_date(F.to_date(time))


# ----------------------------------------------------------------------------- unusual readings

def _day_summary(measure: str) -> Column:
    """Mean, squared deviations from it, least and greatest value; such summaries can be merged."""
    return F.struct(F.avg(measure).alias("mean"), (F.var_pop(measure) * F.count(measure)).alias("squares"),
                    F.min(measure).alias("low"), F.max(measure).alias("high")).alias(measure)


def _merged(measure: str, count: Column, least: int) -> list[Column]:
    """Mean and sample standard deviation over the collected days; equal values have a spread of exactly 0."""
    total = lambda value: F.aggregate("days", F.lit(0.0), lambda sum_, day: sum_ + value(day))
    same = F.array_min(F.transform("days", lambda day: day[measure]["low"]))
    equal = same == F.array_max(F.transform("days", lambda day: day[measure]["high"]))
    mean = F.when(equal, same).otherwise(total(lambda day: day["n"] * day[measure]["mean"]) / count)
    squares = total(lambda day: day[measure]["squares"] + day["n"] * F.pow(day[measure]["mean"] - mean, F.lit(2)))
    enough = count >= least
    return [F.when(enough, mean).alias(f"{measure}_mean"),
            F.when(enough, F.when(equal, 0.0).otherwise(F.sqrt(squares / (count - 1)))).alias(f"{measure}_spread")]


def _compared_by_day(rows: DataFrame, days: int, least: int) -> DataFrame:
    """Readings with their baselines, merged from day summaries; no task gets all readings of an asset."""
    daily = rows.groupBy("equipment_id", "day").agg(F.count(F.lit(1)).alias("n"), *map(_day_summary, MEASURES))
    # At most `days` summaries are before any day.
    before = Window.partitionBy("equipment_id").orderBy("day").rangeBetween(-days, -1)
    count = F.col("baseline_count")
    baselines = (daily.select("equipment_id", "day", F.collect_list(F.struct("n", *MEASURES)).over(before).alias("days"))
                 .withColumn("baseline_count", F.aggregate("days", F.lit(0).cast("long"), lambda sum_, day: sum_ + day["n"]))
                 .select("equipment_id", "day", "baseline_count", *(c for m in MEASURES for c in _merged(m, count, least))))
    return rows.join(baselines, ["equipment_id", "day"])


def _compared_by_reading(rows: DataFrame, days: int, least: int) -> DataFrame:
    """Readings with their baselines, each asset in one task: its readings are shuffled once and joined to nothing.

    A missing value counts as the mean of its day, and totals are summed day by day, as with day summaries.
    """
    in_order = Window.partitionBy("equipment_id").orderBy("day")
    today, before = in_order.rangeBetween(0, 0), in_order.rangeBetween(-days, -1)
    new_day = ~F.lag("day").over(in_order).eqNullSafe(F.col("day"))
    dated = rows.where(F.col("equipment_id").isNotNull() & F.col("day").isNotNull())
    filled = dated.withColumns({"_n": F.count(F.lit(1)).over(today), "_new_day": new_day} | {
        f"_{m}_today": F.avg(m).over(today) for m in MEASURES})
    found = {"baseline_count": F.count(F.lit(1)).over(before)}
    for measure in MEASURES:
        today_mean = F.col(f"_{measure}_today")
        value = F.coalesce(measure, today_mean)
        found |= {f"_{measure}_known": F.count(value).over(before), f"_{measure}_low": F.min(value).over(before),
                  f"_{measure}_high": F.max(value).over(before), f"_{measure}_deviation": F.stddev_samp(value).over(before),
                  f"_{measure}_total": F.sum(F.when(F.col("_new_day"), F.col("_n") * today_mean)).over(before)}
    count = F.col("baseline_count")

    def baseline(measure: str) -> list[Column]:
        known, low, high, deviation, total = (F.col(f"_{measure}_{name}") for name in ("known", "low", "high", "deviation", "total"))
        either = lambda if_equal, otherwise: F.when(count >= least, F.when(low == high, if_equal).when(known == count, otherwise))
        return [either(low, total / count).alias(f"{measure}_mean"), either(F.lit(0.0), deviation).alias(f"{measure}_spread")]

    return filled.withColumns(found).select(*rows.columns, "baseline_count", *(c for m in MEASURES for c in baseline(m)))


def unusual_readings(predictions: DataFrame, days: int = 30, least: int = 10, spreads: float = 3.0) -> DataFrame:
    """Compare each reading with its own asset's readings of the `days` days before its day.

    Returns per prediction the number of those readings, their mean and sample standard
    deviation per measure (NULL with fewer than `least` readings), and `unusual`: whether a
    measure is more than `spreads` deviations from its mean.  A measure that never varied is
    never unusual.
    """
    rows = predictions.select("id", "equipment_id", *MEASURES, day_number("created_at").alias("day"))
    # At most BUSY_ASSETS rows, whatever the size of the fleet.
    busy = F.broadcast(rows.groupBy("equipment_id").count().where(F.col("count") > BUSY_READINGS)
                       .orderBy(F.desc("count"), "equipment_id").limit(BUSY_ASSETS).select("equipment_id"))
    compared = _compared_by_reading(rows.join(busy, "equipment_id", "left_anti"), days, least).unionByName(
        _compared_by_day(rows.join(busy, "equipment_id", "left_semi"), days, least))
    far = lambda m: (F.col(f"{m}_spread") > 0) & (F.abs(F.col(m) - F.col(f"{m}_mean")) > spreads * F.col(f"{m}_spread"))
    unusual = F.coalesce(far(MEASURES[0]), F.lit(False))
    for measure in MEASURES[1:]:
        unusual = unusual | F.coalesce(far(measure), F.lit(False))
    return compared.select(
        "id", "equipment_id", "baseline_count",
        *(f"{m}_{part}" for m in MEASURES for part in ("mean", "spread")), unusual.alias("unusual"))


# ----------------------------------------------------------------------------- effect of maintenance

def maintenance_effect(jobs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each completed job with its asset's condition just before and just after the day of the work.

    Just before is the prediction with the highest id of all earlier days, just after that with
    the lowest id of all later days; predictions of the day itself count for neither.
    """
    done = jobs.where((F.col("status") == "completed") & F.col("completed_date").isNotNull()).select(
        "id", "equipment_id", "maintenance_type", "completed_date", F.unix_date("completed_date").alias("day"))
    daily = predictions.groupBy("equipment_id", day_number("created_at").alias("day")).agg(
        F.max(F.struct("id", "predicted_condition")).alias("last"), F.min(F.struct("id", "predicted_condition")).alias("first"))
    work_days = done.select("equipment_id", "day").distinct().withColumn("work", F.lit(True))
    # One row for each asset and day, so a busy asset has no more rows than its history has days.
    days = daily.join(work_days, ["equipment_id", "day"], "full")
    earlier = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("equipment_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select("equipment_id", "day", "work", F.max("last").over(earlier).alias("before"),
                         F.min("first").over(later).alias("after")).where("work")
    known = F.array(*map(F.lit, CONDITIONS))
    place = lambda condition: F.nullif(F.array_position(known, condition), F.lit(0))
    change = place(F.col("condition_after")) - place(F.col("condition_before"))
    return (done.join(around, ["equipment_id", "day"])
            .withColumns({"condition_before": F.col("before.predicted_condition"),
                          "condition_after": F.col("after.predicted_condition")})
            .select("id", "equipment_id", "maintenance_type", "completed_date", "condition_before", "condition_after",
                    F.when(change < 0, "improved").when(change > 0, "worsened").when(change == 0, "unchanged").alias("effect")))


# ----------------------------------------------------------------------------- alert incidents

def alert_incidents(alerts: DataFrame, pause_hours: int = 24) -> DataFrame:
    """Alerts of one asset grouped into incidents, which end when none follows within `pause_hours`.

    Time is cut into blocks as long as the pause.  Alerts of one asset and block are never
    further apart, so each block is one summary, and only summaries are put in order.
    """
    pause = pause_hours * 3_600_000_000
    rank = F.nullif(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")), F.lit(0))
    summary = [F.min("started_at").alias("started_at"), F.max("last_alert_at").alias("last_alert_at"),
               F.sum("alert_count").alias("alert_count"), F.sum("open_count").alias("open_count"),
               F.min("worst").alias("worst"), F.max("resolved_at").alias("resolved_at"), F.sum("resolved").alias("resolved")]
    rows = alerts.select(
        "equipment_id", F.floor(F.unix_micros("created_at") / pause).alias("block"), F.col("created_at").alias("started_at"),
        F.col("created_at").alias("last_alert_at"), F.lit(1).alias("alert_count"),
        (F.coalesce(F.col("status"), F.lit("")) == "open").cast("long").alias("open_count"), rank.alias("worst"), "resolved_at",
        (F.coalesce(F.col("status"), F.lit("")) == "resolved").cast("long").alias("resolved"))
    blocks = rows.groupBy("equipment_id", "block").agg(*summary)
    in_order = Window.partitionBy("equipment_id").orderBy("block")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("last_alert_at").over(in_order))
    numbered = (blocks.withColumn("new", F.coalesce(gap > pause, F.lit(True)).cast("int"))
                .withColumn("incident", F.sum("new").over(in_order)))
    return numbered.groupBy("equipment_id", "incident").agg(*summary).select(
        "equipment_id", "started_at", "last_alert_at", "alert_count", "open_count",
        F.get(F.array(*map(F.lit, SEVERITIES)), (F.col("worst") - 1).cast("int")).alias("worst_severity"),
        F.when(F.col("resolved") == F.col("alert_count"), F.col("resolved_at")).alias("resolved_at"))


# ----------------------------------------------------------------------------- input drift

def input_drift(labelled: DataFrame, recent: DataFrame) -> DataFrame:
    """How far two groups of readings are apart, feature by feature, from 0 (equal) to 1 (disjoint).

    Numbers: the largest difference between the groups' shares of rows up to any value, NaN
    being the largest value.  Texts: half the summed differences between the texts' shares.
    Both groups are first counted by value; the running counts follow the values' order over
    all tasks.  Always one row a feature; drift is NULL if a group is empty.
    """
    def values(rows: DataFrame, is_recent: int) -> DataFrame:
        number = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("number"),
                           F.lit(None).cast("string").alias("text")) for name in NUMBER_FEATURES]
        text = [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"),
                         F.col(name).alias("text")) for name in TEXT_FEATURES]
        return rows.select(F.inline(F.array(*number, *text)), F.lit(1 - is_recent).alias("a"), F.lit(is_recent).alias("b"))

    counts = (values(labelled, 0).unionByName(values(recent, 1)).groupBy("feature", "number", "text")
              .agg(F.sum("a").alias("a"), F.sum("b").alias("b")).checkpoint())
    sizes = counts.groupBy("feature").agg(F.sum("a").alias("labelled_rows"), F.sum("b").alias("recent_rows"))
    apart = lambda a, b: F.abs(F.try_divide(F.col(a), F.col("labelled_rows")) - F.try_divide(F.col(b), F.col("recent_rows")))
    is_number = F.col("feature").isin(*NUMBER_FEATURES)
    # Six rows, one a feature.
    up_to = running_totals(counts.where(is_number), ["feature"], [F.asc("number")], {"a": "up_to_a", "b": "up_to_b"})
    numbers = up_to.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.max(apart("up_to_a", "up_to_b")).alias("drift"))
    texts = counts.where(~is_number).join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        (F.sum(apart("a", "b")) / 2).alias("drift"))
    spine = labelled.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TEXT_FEATURES[:1] + NUMBER_FEATURES + TEXT_FEATURES[1:]))).alias("feature"))
    both = (F.col("labelled_rows") > 0) & (F.col("recent_rows") > 0)
    return spine.join(sizes, "feature", "left").join(numbers.unionByName(texts), "feature", "left").select(
        "feature", F.coalesce("labelled_rows", F.lit(0)).alias("labelled_rows"),
        F.coalesce("recent_rows", F.lit(0)).alias("recent_rows"), F.when(both, F.col("drift")).alias("drift"))


def recent_readings(predictions: DataFrame, equipment: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Predictions from `days` days before `as_of` on, with their asset's type; those without an asset are left out."""
    types = equipment.select(F.col("id").alias("equipment_id"), "equipment_type")
    return predictions.where(F.col("created_at") >= as_clock(as_of).days_ago(days)).join(types, "equipment_id")


# ----------------------------------------------------------------------------- unattended risks

def unattended_risks(equipment: DataFrame, predictions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assets whose latest prediction calls for work while none is planned or has been done since.

    Planned: a job scheduled or in progress, whatever its date.  Done: a completed job dated on or
    after the day of the prediction.
    """
    latest = latest_predictions(predictions.select("id", "equipment_id", "predicted_condition", "created_at")).where(
        F.col("predicted_condition").isin("Needs Maintenance", "Critical"))
    attended = jobs.groupBy("equipment_id").agg(
        F.coalesce(F.bool_or(F.col("status").isin("scheduled", "in_progress")), F.lit(False)).alias("planned"),
        F.max(F.when(F.col("status") == "completed", F.col("completed_date"))).alias("done"))
    since = F.coalesce(F.col("done") >= F.to_date("created_at"), F.lit(False))
    open_risks = latest.join(attended, "equipment_id", "left").where(~F.coalesce("planned", F.lit(False)) & ~since)
    assets = equipment.select(F.col("id").alias("equipment_id"), "name", "location", "last_maintenance_date")
    return assets.join(open_risks, "equipment_id").select(
        "equipment_id", "name", "location", "last_maintenance_date", "predicted_condition",
        F.col("created_at").alias("predicted_at"), action_for("predicted_condition").alias("report_action"))
