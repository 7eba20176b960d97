"""Reports over time: the sales backlog by day, revenue by month, returning clients, stays in a status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions.columns import month_start, rounded_seconds_between
from fleetstar.operators.lookup import lookup_inner, lookup_unique
from fleetstar.operators.temporal import current_rows, expand_days, lookup_over_time, merged_periods, previous_version, valid_intervals
from fleetstar.plans.history import read_history
from fleetstar.plans.quality import parsed_dailyrate
from fleetstar.sources import tables


def _won_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    statuses = tables.load(spark, data_dir, "status_dict", S.STATUS_DICT)
    return statuses.where(F.col("status_sort") == S.WON_SORT).select("status_id")


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads in each status at the end of every day, and what they were worth.

    A lead enters a status on the day of its last version of that day, and leaves it on the
    day of its next such version. Entries and exits are summed by day and status, and the sums
    run on over the days without any; leads and days are never multiplied.
    """
    history = read_history(spark, data_dir, "leads").withColumn("day", F.col("valid_from").cast("date"))
    stand = history.groupBy("id", "day").agg(F.max_by(F.struct("status_id", "budget"), "valid_from").alias("at"))
    stand = stand.select("id", "day", "at.*").withColumn("left", F.lead("day").over(Window.partitionBy("id").orderBy("day")))
    moves = F.array(F.struct(F.col("day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("left").alias("day"), F.lit(-1).alias("sign")))
    events = stand.select("status_id", "budget", F.explode(moves).alias("move")).where("move.day is not null")
    sign = F.col("move.sign")
    daily = events.groupBy(F.col("move.day").alias("day"), "status_id").agg(
        F.sum(sign).alias("leads"),
        F.sum(F.coalesce(F.col("budget"), F.lit(0).cast(S.DEC)) * sign).alias("budget"),
        F.sum(F.when(F.col("budget").isNull(), sign).otherwise(0)).alias("without_budget"),
    )
    in_status = Window.partitionBy("status_id").orderBy("day")
    running = in_status.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.lit(history.agg(F.max("day")).first()[0]).cast("date")
    totals = daily.select("day", "status_id", F.lead("day").over(in_status).alias("next"), *[F.sum(c).over(running).alias(c) for c in ("leads", "budget", "without_budget")])
    days = F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), last)))
    return totals.where("leads > 0").select(
        days.alias("snapshot_date"), "status_id", F.col("leads").cast("bigint").alias("leads"), F.col("budget").cast(S.DEC).alias("budget"), F.col("without_budget").cast("bigint").alias("without_budget")
    )


def lead_status_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay of a lead in a status: consecutive versions with the same status, edits included."""
    history = read_history(spark, data_dir, "leads").select("id", "valid_from", "valid_to", F.struct("status_id").alias("status"))
    per_lead = Window.partitionBy("id").orderBy("valid_from")
    # The status is compared as a struct, in which NULL is a value like others.
    begins = F.col("prev_status").isNull() | (F.col("status") != F.col("prev_status"))
    numbered = previous_version(history, ["id"], "valid_from", ["status"]).withColumn("stay", F.sum(begins.cast("int")).over(per_lead))
    stays = numbered.groupBy("id", "stay").agg(
        F.min("valid_from").alias("entered_at"), F.first("status.status_id").alias("status_id"), F.count(F.lit(1)).alias("versions"), F.max_by("valid_to", "valid_from").alias("last_to")
    )
    following = F.lead("entered_at").over(Window.partitionBy("id").orderBy("stay"))
    stays = stays.withColumn("left_at", F.coalesce(following, "last_to"))
    return stays.select(F.col("id").alias("lead_id"), "entered_at", "status_id", "versions", "left_at", rounded_seconds_between(F.col("entered_at"), F.col("left_at")).alias("stay_seconds"))


def fleet_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental days and booked revenue per car and month.

    A rental is split at month borders and its days are counted by date arithmetic. Its car
    has exactly its plate; a plate that several current cars hold fails the job. Rentals without
    a known car are one group, with car_id NULL.
    """
    rentals = valid_intervals(current_rows(read_history(spark, data_dir, "leads")))
    cars = current_rows(read_history(spark, data_dir, "cars"))
    rentals = lookup_unique(rentals.select("plate", "status_id", "dailyrate", "rental_start", "rental_end"), cars, "plate", "plate", {"id": "car_id"}, what="car by plate")
    rentals = rentals.join(_won_statuses(spark, data_dir).withColumn("won", F.lit(True)), "status_id", "left")
    first, last = F.col("rental_start").cast("date"), F.timestamp_add("SECOND", F.lit(-1), F.col("rental_end")).cast("date")
    spans = rentals.select("car_id", "won", parsed_dailyrate(F.col("dailyrate")).alias("rate"), first.alias("first"), last.alias("last")).where("last >= first")
    months = F.explode(F.sequence(month_start(F.col("first")), month_start(F.col("last")), F.expr("INTERVAL 1 MONTH")))
    parts = spans.withColumn("month", months)
    days = F.date_diff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    parts = parts.select("car_id", "month", "won", "rate", days.cast("bigint").alias("days")).withColumn("revenue", F.col("rate").cast("decimal(20,2)") * F.col("days"))
    return parts.groupBy("car_id", "month").agg(
        F.sum("days").alias("rental_days"),
        F.sum(F.when(F.col("rate").isNull(), F.col("days")).otherwise(0)).alias("unpriced_days"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(S.DEC).alias("booked_revenue"),
        F.coalesce(F.sum(F.when(F.col("won"), F.col("revenue"))), F.lit(0)).cast(S.DEC).alias("won_revenue"),
    )


def client_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each cohort, by month of first won rental, rent again in later months."""
    leads = current_rows(read_history(spark, data_dir, "leads")).where("rental_start is not null")
    won = leads.join(_won_statuses(spark, data_dir), "status_id", "left_semi").select("license", month_start(F.col("rental_start")).alias("month"))
    clients = current_rows(read_history(spark, data_dir, "clients"))
    active = lookup_unique(won, clients, "license", "license", {"id": "client_id"}, what="client by license").where("client_id is not null")
    active = active.select("client_id", "month").distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("client_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_clients"))
    # Every client of a cohort is active in its first month.
    size = counts.where("months_later = 0").select("cohort_month", F.col("active_clients").alias("cohort_clients"))
    return counts.join(size, "cohort_month").select("cohort_month", "months_later", "cohort_clients", "active_clients", (F.col("active_clients") / F.col("cohort_clients")).alias("retention"))


def stale_fleet_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-days that only replaced versions of leads support, which the usage fact still holds.

    Versions are gathered by plate and day before they meet the cars. A day that a current
    version with the same plate touches is not stale.
    """
    versions = valid_intervals(read_history(spark, data_dir, "leads")).where("plate is not null")
    days = expand_days(versions.select("id", "plate", "is_current", "valid_to", "rental_start", "rental_end"))
    # First by lead, so that a plate held by very many leads is counted in many tasks.
    by_lead = days.groupBy("plate", "usage_date", "id").agg(F.max("is_current").alias("current"), F.max("valid_to").alias("until"))
    by_plate = by_lead.groupBy("plate", "usage_date").agg(F.max("current").alias("current"), F.count(F.lit(1)).alias("leads"), F.max("until").alias("last_supported_until"))
    stale = by_plate.where(~F.coalesce(F.col("current"), F.lit(False)))
    cars = current_rows(read_history(spark, data_dir, "cars"))
    return lookup_inner(stale, cars, "plate", "plate", {"id": "car_id"}).select("usage_date", "car_id", "plate", "leads", "last_supported_until")


def rentals_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rentals fact would have reported for each lead at any past moment.

    One row per longest period in which a lead's status, car and client stay the same. Cars
    and clients are those that held exactly the lead's plate and license at that moment; a
    plate or license with several holders at one moment of a lead fails the job.
    """
    leads = read_history(spark, data_dir, "leads")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    periods = leads.select(F.col("id").alias("lead_id"), "status_id", "plate", "license", F.col("valid_from").alias("since"), following.alias("until"))
    periods = lookup_over_time(periods, read_history(spark, data_dir, "cars"), "plate", "car_id", what="car by plate")
    periods = lookup_over_time(periods, read_history(spark, data_dir, "clients"), "license", "client_id", what="client by license")
    merged = merged_periods(periods, "lead_id", ["status_id", "car_id", "client_id"])
    return merged.select("lead_id", F.col("since").alias("reported_from"), F.col("until").alias("reported_to"), "status_id", "car_id", "client_id")
