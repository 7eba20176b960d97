"""Approximate reports, outcome scoring and demand forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import micros_between
from fleetstar.operators.lookup import match_all
from fleetstar.operators.sketches import heavy_hitters
from fleetstar.operators.temporal import current_rows, transitions
from fleetstar.plans.history import default_run, read_history
from fleetstar.plans.quality import parsed_dailyrate
from fleetstar.plans.warehouse import fleet_usage
from fleetstar.session import checkpointed, stored
from fleetstar.sources import tables

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.02
# Relative rank error of the quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct licenses that rented each car (HyperLogLog++)."""
    leads = current_rows(read_history(spark, data_dir, "leads")).where(F.col("plate") != "").select("plate", "license")
    cars = current_rows(read_history(spark, data_dir, "cars")).where(F.col("plate") != "").select("id", "plate")
    matched = match_all(leads, cars, "plate", "plate", {"id": "car_id"})
    lic = F.when(F.col("license") != "", F.col("license"))
    return matched.groupBy("car_id").agg(F.approx_count_distinct(lic, DISTINCT_RSD).cast("bigint").alias("approx_licenses"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of dwell seconds before leaving each status."""
    moves = transitions(read_history(spark, data_dir, "leads"))
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = moves.groupBy("from_status_id").agg(F.count(F.lit(1)).alias("transitions"), q.alias("_q"))
    return per.select(
        "from_status_id", "transitions",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# Heavy-hitter sketch size: undercount at most N / (counters + 1) per plate.
TOP_PLATE_COUNTERS = 400
# Share of leads above which an estimated plate is reported.
TOP_PLATE_SHARE = 0.01


def approx_top_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates typed most often on current rentals, with approximate counts, in one pass.

    A Misra-Gries summary with 400 counters undercounts each plate by at most N/401;
    plates estimated at 1% of leads or more are reported, so every plate above 1.5%
    is present, none under 0.5% is, and each count is within 0.25% of N.
    """
    leads = current_rows(read_history(spark, data_dir, "leads")).where(
        F.col("plate").isNotNull() & (F.col("plate") != "")
    ).select("plate")
    summary = checkpointed(heavy_hitters(leads, "plate", TOP_PLATE_COUNTERS))
    n = summary.where(F.col("plate").isNull()).collect()[0]["est"] if not summary.isEmpty() else 0
    return summary.where(F.col("plate").isNotNull() & (F.col("est") >= F.lit(TOP_PLATE_SHARE * n))).select(
        "plate", F.col("est").cast("bigint").alias("approx_leads")
    )


# ---------------------------------------------------------------- outcome scoring

_CAT = ["model"]
_NUM = ["log_budget", "rental_hours", "blank_plate", "log_license_leads", "dailyrate_value", "start_month", "name_chars", "has_window"]


def lead_features(leads: DataFrame) -> DataFrame:
    """Features of current leads from their own columns (not status or update time)."""
    lic_leads = stored(leads.where(F.col("license").isNotNull() & (F.col("license") != "")).groupBy("license").agg(
        F.count(F.lit(1)).alias("_lic_n")
    ))
    hours = micros_between(F.col("rental_start"), F.col("rental_end")) / F.lit(3_600_000_000.0)
    rate = parsed_dailyrate(F.col("dailyrate")).cast("double")
    return leads.join(lic_leads, "license", "left").select(
        "id",
        F.when(F.trim(F.coalesce(F.col("model"), F.lit(""))) == "", F.lit("(none)")).otherwise(F.col("model")).alias("model"),
        F.log1p(F.greatest(F.coalesce(F.col("budget").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_budget"),
        F.coalesce(hours, F.lit(0.0)).alias("rental_hours"),
        (F.coalesce(F.col("plate"), F.lit("")) == "").cast("double").alias("blank_plate"),
        F.log1p(F.coalesce(F.col("_lic_n"), F.lit(0))).cast("double").alias("log_license_leads"),
        F.coalesce(F.log1p(rate), F.lit(0.0)).alias("dailyrate_value"),
        F.coalesce(F.month("rental_start"), F.lit(0)).cast("double").alias("start_month"),
        F.log1p(F.coalesce(F.length("name"), F.lit(0))).cast("double").alias("name_chars"),
        (F.col("rental_end") > F.col("rental_start")).cast("double").alias("has_window"),
    ).fillna(0.0, subset=_NUM)


def outcome_model() -> Pipeline:
    """Logistic regression over hashed model names and scaled numeric features."""
    hasher = FeatureHasher(inputCols=_CAT, outputCol="_hashed", numFeatures=1 << 12)
    nums = VectorAssembler(inputCols=_NUM, outputCol="_num")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["_hashed", "_num_scaled"], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, nums, scaler, features, lr])


def labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current leads with their features and label (1 won, 0 lost, NULL open)."""
    leads = current_rows(read_history(spark, data_dir, "leads"))
    sorts = tables.load(spark, data_dir, "status_dict", S.STATUS_DICT).select("status_id", "status_sort")
    label = F.when(F.col("status_sort") == S.WON_SORT, 1.0).when(F.col("status_sort") == S.LOST_SORT, 0.0)
    labels = leads.join(sorts, "status_id", "left").select("id", label.alias("label"))
    return lead_features(leads).join(labels, "id")


def score_leads(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit the outcome model on `train` (labelled rows) and return (lead_id, p_won) for `score`."""
    model = outcome_model().fit(train.where(F.col("label").isNotNull()))
    scored = model.transform(score)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(F.col("id").alias("lead_id"), p.cast("double").alias("p_won"))


def lead_outcome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each current lead is won, learned from closed leads."""
    rows = checkpointed(labelled_leads(spark, data_dir))
    return score_leads(rows, rows)


# ---------------------------------------------------------------- demand forecast

FORECAST_DAYS = 28
# Days after which past usage counts half as much.
HALF_LIFE_DAYS = 28


def fleet_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = FORECAST_DAYS) -> DataFrame:
    """Daily rented car-days forecast for the days after the latest extract.

    Demand of a day is its number of (car, day) usage rows. The forecast for a day is the
    mean demand of the same weekday over all past usage, idle days included, where a day
    counts half as much for every 28 days of age; the band is one standard deviation of
    those weekdays. Car-days already booked for the forecast day are reported beside it.
    """
    day, _ = default_run(spark, data_dir)
    start = day
    usage = fleet_usage(read_history(spark, data_dir, "leads"), current_rows(read_history(spark, data_dir, "cars")))
    demand = usage.select("usage_date", "car_id").distinct().groupBy("usage_date").agg(F.count(F.lit(1)).alias("car_days"))
    past = demand.where(F.col("usage_date") < F.lit(start))
    # Every day since the first usage, idle days included, so quiet days pull the mean down.
    days = past.agg(F.min("usage_date").alias("lo")).where("lo is not null").select(F.explode(F.sequence("lo", F.date_sub(F.lit(start), 1))).alias("usage_date"))
    past = days.join(past, "usage_date", "left").fillna(0, subset=["car_days"])
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "usage_date") / HALF_LIFE_DAYS)
    mean = F.sum(weight * F.col("car_days")) / F.sum(weight)
    square = F.sum(weight * F.col("car_days") * F.col("car_days")) / F.sum(weight)
    by_dow = past.groupBy(F.dayofweek("usage_date").alias("dow")).agg(
        mean.alias("_mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("_sd")
    )
    horizon = spark.range(horizon_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("forecast_date"))
    booked = demand.withColumnRenamed("usage_date", "forecast_date").withColumnRenamed("car_days", "booked_car_days")
    out = (
        horizon.withColumn("dow", F.dayofweek("forecast_date"))
        .join(by_dow, "dow", "left")
        .join(booked, "forecast_date", "left")
    )
    fc = F.coalesce(F.col("_mean"), F.lit(0.0))
    sd = F.coalesce(F.col("_sd"), F.lit(0.0))
    return out.select(
        "forecast_date",
        fc.cast("double").alias("forecast_car_days"),
        F.greatest(fc - sd, F.lit(0.0)).cast("double").alias("lower_car_days"),
        (fc + sd).cast("double").alias("upper_car_days"),
        F.coalesce(F.col("booked_car_days"), F.lit(0)).cast("bigint").alias("booked_car_days"),
    )
