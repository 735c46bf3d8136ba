"""What is ahead for each asset: time to relapse after maintenance, limits its readings will cross,
the chance of a critical week, and how far the condition model's confidence can be trusted.

As an asset may hold a tenth of all rows, its rows are summarised by day, week or asset before
anything is put in order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcare.operators.trends import day_number
from fleetcare.schema import EQUIPMENT_TYPES
from fleetcare.session import as_clock

DAY = 86_400_000_000
WEEK = 7 * DAY
# Upper limits of the condition score; the voltage is judged by its distance from 220 V in per cent.
LIMITS = {"temperature": 85.0, "vibration": 4.0, "voltage_deviation": 15.0}


# ----------------------------------------------------------------------------- relapse after maintenance

def maintenance_survival(jobs: DataFrame, predictions: DataFrame, as_of=None) -> DataFrame:
    """Share of assets still out of critical condition some days after each type of maintenance.

    A completed job starts a spell, which ends with the asset's next critical day (a relapse), with
    the next day of completed work, or with the day before `as_of`.  Spells that ended without a
    relapse count as long as they lasted (Kaplan-Meier estimate).  Jobs from before the first
    prediction are left out, as nothing is known of what followed them.
    """
    today = F.unix_date(as_clock(as_of).today_col())
    known = predictions.select("equipment_id", "predicted_condition", day_number("created_at").alias("day")).where(F.col("day") < today)
    first = known.agg(F.min("day")).scalar()
    work = (jobs.where("status = 'completed'").select("equipment_id", "maintenance_type", F.unix_date("completed_date").alias("day"))
            .where((F.col("day") < today) & (F.col("day") >= first))
            .groupBy("equipment_id", "day", "maintenance_type").agg(F.count(F.lit(1)).alias("spells")))
    critical = known.where("predicted_condition = 'Critical'").select("equipment_id", "day").distinct()
    days = (work.select("equipment_id", "day").distinct().withColumn("worked", F.col("day"))
            .join(critical.withColumn("relapsed", F.col("day")), ["equipment_id", "day"], "full"))
    # One row for each asset and day, however many readings it has.
    later = Window.partitionBy("equipment_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    ends = days.select("equipment_id", "day", "worked", F.min("worked").over(later).alias("next_work"),
                       F.min("relapsed").over(later).alias("relapse")).where("worked is not null")
    relapses = F.col("relapse").isNotNull() & (F.col("relapse") <= F.coalesce("next_work", "relapse"))
    end = F.when(relapses, F.col("relapse")).otherwise(F.coalesce("next_work", today - 1))
    lengths = work.join(ends, ["equipment_id", "day"]).groupBy("maintenance_type", (end - F.col("day")).alias("days")).agg(
        F.sum("spells").alias("ended"), F.sum(F.when(relapses, F.col("spells")).otherwise(0)).alias("relapses"))
    by_type = Window.partitionBy("maintenance_type")
    at_risk = F.sum("ended").over(by_type.orderBy(F.desc("days")))
    stayed = F.col("at_risk") - F.col("relapses")
    # Only the last row of a type can have no spell left.
    surviving = F.when(stayed == 0, 0.0).otherwise(F.exp(F.sum(F.log(stayed / F.col("at_risk"))).over(by_type.orderBy("days"))))
    return lengths.withColumn("at_risk", at_risk).where("relapses > 0").select(
        "maintenance_type", "days", "at_risk", "relapses", surviving.alias("surviving"))


# ----------------------------------------------------------------------------- limit crossings

def limit_crossings(predictions: DataFrame, as_of=None, days: int = 30, least: int = 10, horizon: float = 90.0) -> DataFrame:
    """When each asset's readings reach the limits of the condition score if their trend goes on.

    The trend is the least-squares line through the finite readings of the last `days` days, at
    least `least` of them.  days_left is 0 at or above the limit already, and NULL if the line
    does not reach it within `horizon` days.
    """
    clock = as_clock(as_of)
    measured = {"temperature": F.col("temperature"), "vibration": F.col("vibration"),
                "voltage_deviation": F.abs(F.col("voltage") - 220) / 220 * 100}
    recent = predictions.where((F.col("created_at") >= clock.days_ago(days)) & (F.col("created_at") < clock.now())).select(
        "equipment_id", ((F.unix_micros("created_at") - F.unix_micros(clock.now())) / DAY).alias("at"),
        *(F.when(F.abs(value) < float("inf"), value).alias(name) for name, value in measured.items()))

    def line(name: str) -> Column:
        at = F.when(F.col(name).isNotNull(), F.col("at"))
        return F.struct(F.lit(name).alias("measure"), F.lit(LIMITS[name]).alias("limit"), F.count(name).alias("reading_count"),
                        (F.min(at) < F.max(at)).alias("spans_time"), F.min(name).alias("low"), F.max(name).alias("high"),
                        F.regr_slope(name, "at").alias("slope"), F.regr_intercept(name, "at").alias("now"))

    lines = recent.groupBy("equipment_id").agg(F.array(*map(line, LIMITS)).alias("lines")).select("equipment_id", F.inline("lines"))
    level_line = F.col("low") == F.col("high")
    trends = lines.where(F.col("reading_count") >= least).withColumns({
        "slope_per_day": F.when(F.col("spans_time"), F.when(level_line, 0.0).otherwise(F.col("slope"))),
        "level": F.when(F.col("spans_time"), F.when(level_line, F.col("low")).otherwise(F.col("now")))})
    left = (F.col("limit") - F.col("level")) / F.when(F.col("slope_per_day") > 0, F.col("slope_per_day"))
    return trends.select("equipment_id", "measure", "reading_count", "slope_per_day", "level",
                         F.when(F.col("level") >= F.col("limit"), 0.0).when(left <= horizon, left).alias("days_left"))


# ----------------------------------------------------------------------------- critical weeks

def asset_weeks(equipment: DataFrame, predictions: DataFrame, jobs: DataFrame, as_of=None) -> DataFrame:
    """Each asset with its predictions counted by week before `as_of` (0 is the last one), and its days of work."""
    clock = as_clock(as_of)
    before = F.unix_micros(clock.now()) - F.unix_micros("created_at")
    weekly = (predictions.where(F.col("created_at") < clock.now())
              .groupBy("equipment_id", F.floor((before - 1) / WEEK).cast("int").alias("week"))
              .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("predicted_condition") == "Critical").alias("critical"),
                   F.count_if(F.col("predicted_condition") == "Needs Maintenance").alias("worn")))
    history = weekly.groupBy("equipment_id").agg(F.collect_list(F.struct("week", "readings", "critical", "worn")).alias("weeks"))
    work = jobs.where("status = 'completed' and completed_date is not null").groupBy("equipment_id").agg(
        F.collect_set("completed_date").alias("work_days"))
    return (equipment.select(F.col("id").alias("equipment_id"), "equipment_type", "installed_date")
            .join(history, "equipment_id", "left").join(work, "equipment_id", "left")
            .withColumns({"weeks": F.coalesce("weeks", F.array()), "work_days": F.coalesce("work_days", F.array())}))


def _in_weeks(name: str, first: Column, last: Column | None = None) -> Column:
    """Sum of a weekly count from `first` weeks before `as_of` back to `last`, or back to the beginning."""
    own = F.filter("weeks", lambda week: (week["week"] >= first) & (F.lit(True) if last is None else week["week"] <= last))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, week: total + week[name])


def _week_features(rows: DataFrame, as_of) -> tuple[DataFrame, list[str]]:
    """Features of a forecast that starts `start` weeks before `as_of`, from what was known by then."""
    start, day = F.col("start"), F.date_sub(as_clock(as_of).today_col(), F.col("start") * 7)
    worked = F.array_max(F.filter("work_days", lambda done: done < day))
    features = {f"{name}_{span}": F.log1p(_in_weeks(name, start, None if weeks is None else start + weeks - 1))
                for name in ("readings", "critical", "worn") for span, weeks in (("week", 1), ("month", 4), ("ever", None))}
    features["critical_share"] = (_in_weeks("critical", start) + 0.5) / (_in_weeks("readings", start) + 4)
    features["recent_work"] = F.coalesce(F.exp(-F.datediff(day, worked) / 14), F.lit(0.0))
    features["age_years"] = F.coalesce(F.greatest(F.datediff(day, "installed_date"), F.lit(0)) / 365, F.lit(0.0))
    features |= {f"is_{kind}": F.coalesce(F.col("equipment_type") == kind, F.lit(False)).cast("double") for kind in EQUIPMENT_TYPES}
    return rows.withColumns(features), list(features)


def train_week_model(assets: DataFrame, start: int, as_of=None, weeks: int = 8) -> PipelineModel:
    """Learn which assets turn critical within a week, from the `weeks` weeks that ended by `start` weeks before `as_of`.

    Each asset gives one row a week: what was known before the week, and whether it turned critical in it.
    """
    oldest = assets.agg(F.max(F.array_max(F.transform("weeks", lambda week: week["week"])))).first()[0] or 0
    starts = range(start + 1, max(start + 1, min(start + weeks, oldest)) + 1)
    rows, names = _week_features(assets.withColumn("start", F.explode(F.array(*map(F.lit, starts)))), as_of)
    rows = rows.withColumn("label", (_in_weeks("critical", F.col("start") - 1, F.col("start") - 1) > 0).cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                            LogisticRegression(regParam=1e-4, maxIter=20)]).fit(rows.select("label", *names))


def week_chances(model: PipelineModel, assets: DataFrame, start: int, as_of=None) -> DataFrame:
    """equipment_id and the chance, to six decimals, of turning critical in the week from `start` weeks before `as_of` on."""
    rows, names = _week_features(assets.withColumn("start", F.lit(start)), as_of)
    return model.transform(rows.select("equipment_id", *names)).select(
        "equipment_id", F.round(vector_to_array("probability")[1], 6).alias("chance"))


def turned_critical(assets: DataFrame) -> DataFrame:
    """equipment_id and whether the asset had a critical prediction in the last week before `as_of`."""
    return assets.select("equipment_id", (_in_weeks("critical", F.lit(0), F.lit(0)) > 0).alias("was_critical"))


# ----------------------------------------------------------------------------- honest confidence

def train_correction(judged: DataFrame) -> IsotonicRegressionModel:
    """Learn from confidence and `correct` how often a prediction of some confidence is right.

    A higher confidence never gets a lower chance.  Rows are first counted by confidence, which has
    four decimals, so the fit reads some thousand rows at most.
    """
    counts = judged.groupBy("confidence").agg(F.avg(F.col("correct").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="confidence", weightCol="rows", predictionCol="corrected_confidence").fit(counts)
