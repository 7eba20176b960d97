"""Reports over the warehouse: fleet usage, bookings, clients, statuses and history.

Every report reads whole tables and is a single DataFrame plan. Rankings use a
distributed top-k (`orderBy().limit()`), never a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import differs_null_safe, micros_between, month_start, ntz_literal
from fleetstar.operators.intervals import busy_periods, gaps_between, kth_smallest, overlapping_pairs
from fleetstar.functions.columns import WHITE_SPACE
from fleetstar.operators.lookup import lookup_unique, match_all
from fleetstar.operators.temporal import as_of, current_rows, transitions, valid_intervals
from fleetstar.plans.history import default_run, read_history
from fleetstar.plans.warehouse import fleet_usage
from fleetstar.session import checkpointed
from fleetstar.sources import tables


def _leads(spark, data_dir):
    return read_history(spark, data_dir, "leads")


def _current_cars(spark, data_dir):
    return current_rows(read_history(spark, data_dir, "cars"))


def _current_clients(spark, data_dir):
    return current_rows(read_history(spark, data_dir, "clients"))


def _status_dict(spark, data_dir):
    return tables.load(spark, data_dir, "status_dict", S.STATUS_DICT)


def _top(df: DataFrame, order: list, n: int, cols: list[str]) -> DataFrame:
    """First `n` rows by `order` with a 1-based `rank` (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *cols)


def _outcome(status_sort) -> F.Column:
    return F.when(status_sort == F.lit(S.WON_SORT), F.lit("won")).when(
        status_sort == F.lit(S.LOST_SORT), F.lit("lost")
    ).otherwise(F.lit("open"))


def _with_outcome(leads: DataFrame, statuses: DataFrame) -> DataFrame:
    sorts = statuses.select("status_id", F.col("status_sort").alias("_sort"))
    return lookup_unique(leads, sorts, "status_id", "status_id", {"_sort": "_sort"}, what="status").withColumn(
        "outcome", _outcome(F.col("_sort"))
    ).drop("_sort")


# ---------------------------------------------------------------- fleet usage


def fleet_utilization_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each calendar month that each car spent on rent."""
    days = fleet_usage(_leads(spark, data_dir), _current_cars(spark, data_dir)).select("car_id", "usage_date").distinct()
    per = days.groupBy("car_id", month_start(F.col("usage_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rented_days")
    )
    dim = F.dayofmonth(F.last_day("month")).cast("int")
    return per.select(
        "car_id", "month", "rented_days", dim.alias("days_in_month"),
        (F.col("rented_days") / dim).cast("double").alias("utilization"),
    )


def daily_fleet_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cars on rent and rentals touching each day, against the current fleet size."""
    cars = _current_cars(spark, data_dir)
    fleet_size = cars.select("id").distinct().count()
    usage = fleet_usage(_leads(spark, data_dir), cars)
    per_day = usage.groupBy("usage_date").agg(
        F.count_distinct("car_id").alias("cars_rented"), F.sum("rentals_cnt").cast("bigint").alias("rentals")
    )
    return per_day.select(
        "usage_date", "cars_rented", "rentals", F.lit(fleet_size).cast("bigint").alias("fleet_size"),
        (F.col("cars_rented") / F.lit(fleet_size)).cast("double").alias("occupancy"),
    )


def rented_days_by_model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car-days on rent per car model and month."""
    cars = _current_cars(spark, data_dir)
    days = fleet_usage(_leads(spark, data_dir), cars).select("car_id", "usage_date").distinct()
    models = cars.select(F.col("id").alias("car_id"), "model").dropDuplicates(["car_id"])
    joined = days.join(models, "car_id", "left")
    return joined.groupBy("model", month_start(F.col("usage_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("car_days"), F.count_distinct("car_id").alias("cars")
    )


def top_cars_by_rented_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cars rented on the most distinct days."""
    days = fleet_usage(_leads(spark, data_dir), _current_cars(spark, data_dir))
    per = days.groupBy("car_id").agg(F.count_distinct("usage_date").alias("rented_days"), F.first("plate").alias("plate"))
    return _top(per, [F.col("rented_days").desc(), F.col("car_id").asc()], 10, ["car_id", "plate", "rented_days"])


def _rentals_on_cars(spark, data_dir) -> DataFrame:
    leads = valid_intervals(current_rows(_leads(spark, data_dir))).where(F.col("plate") != F.lit(""))
    cars = _current_cars(spark, data_dir).where(F.col("plate") != F.lit("")).select("id", "plate")
    return match_all(leads.select(F.col("id").alias("lead_id"), "plate", "rental_start", "rental_end"), cars, "plate", "plate", {"id": "car_id"})


def overlapping_car_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current rentals on the same car whose windows overlap (double bookings)."""
    rentals = checkpointed(_rentals_on_cars(spark, data_dir))
    return overlapping_pairs(rentals, "car_id", "lead_id", "rental_start", "rental_end")


def car_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle periods between consecutive busy periods of each car."""
    rentals = checkpointed(_rentals_on_cars(spark, data_dir))
    periods = busy_periods(rentals, "car_id", "lead_id", "rental_start", "rental_end")
    gaps = gaps_between(periods, "car_id")
    hours = micros_between(F.col("idle_start"), F.col("idle_end")) / F.lit(3_600_000_000)
    return gaps.select("car_id", "idle_start", "idle_end", hours.cast("double").alias("idle_hours"))


# ---------------------------------------------------------------- rentals and clients


def _leads_with_client(spark, data_dir) -> DataFrame:
    leads = current_rows(_leads(spark, data_dir))
    return lookup_unique(leads, _current_clients(spark, data_dir), "license", "license", {"id": "client_id"}, what="client by license")


def top_clients_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients with the most current rentals, resolved by exact license."""
    per = _leads_with_client(spark, data_dir).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rentals")
    )
    top = per.orderBy(F.col("rentals").desc(), F.col("client_id").asc()).limit(10)
    names = _current_clients(spark, data_dir).select(F.col("id").alias("client_id"), "client_name")
    named = top.join(names, "client_id", "left")
    return _top(named, [F.col("rentals").desc(), F.col("client_id").asc()], 10, ["client_id", "client_name", "rentals"])


def client_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: rentals, first start, last end, total budget and won deals."""
    leads = _with_outcome(_leads_with_client(spark, data_dir).where(F.col("client_id").isNotNull()), _status_dict(spark, data_dir))
    return leads.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_start").alias("first_rental_start"),
        F.max("rental_end").alias("last_rental_end"),
        F.sum("budget").cast(S.DEC).alias("total_budget"),
        F.count(F.when(F.col("outcome") == "won", 1)).alias("won"),
    )


def unmatched_rental_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates typed on current rentals that match no current car exactly."""
    leads = current_rows(_leads(spark, data_dir)).where(F.col("plate").isNotNull() & (F.col("plate") != ""))
    plates = _current_cars(spark, data_dir).select("plate").where(F.col("plate").isNotNull())
    return leads.join(plates, "plate", "left_anti").groupBy("plate").agg(F.count(F.lit(1)).alias("leads"))


def duplicate_fleet_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates held by more than one current car."""
    pairs = _current_cars(spark, data_dir).where(F.col("plate").isNotNull()).select("plate", "id").distinct()
    per = pairs.groupBy("plate").agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("id")).alias("car_ids"))
    return per.where(F.col("_n") > 1).select("plate", "car_ids")


def license_key(c) -> F.Column:
    """A license with all white space removed."""
    return F.regexp_replace(c, WHITE_SPACE, "")


def duplicate_client_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses shared by several current clients once spacing is ignored."""
    keyed = _current_clients(spark, data_dir).where(F.col("license").isNotNull()).select(
        license_key(F.col("license")).alias("license_key"), "id"
    ).where(F.col("license_key") != "").distinct()
    per = keyed.groupBy("license_key").agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("id")).alias("client_ids"))
    return per.where(F.col("_n") > 1).select("license_key", "client_ids")


def rentals_with_car_as_of_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current rental with the car version valid when the rental started."""
    leads = current_rows(_leads(spark, data_dir)).where(
        F.col("rental_start").isNotNull() & F.col("plate").isNotNull() & (F.col("plate") != "")
    ).select(F.col("id").alias("lead_id"), "plate", "rental_start")
    cars = read_history(spark, data_dir, "cars").where(F.col("plate").isNotNull()).select(
        F.col("id").alias("_car_id"), F.col("plate").alias("_plate"), "valid_from", "valid_to",
        F.col("dailyrate").alias("_rate"), F.col("color").alias("_color"),
    )
    cond = (
        (leads["plate"] == cars["_plate"])
        & (cars["valid_from"] <= leads["rental_start"])
        & (cars["valid_to"].isNull() | (leads["rental_start"] < cars["valid_to"]))
    )
    joined = leads.join(cars, cond, "left")
    n = F.count(F.col("_car_id")).over(Window.partitionBy("lead_id"))
    guard = F.when(n > 1, F.raise_error(F.concat(F.lit("several car versions match rental "), F.col("lead_id").cast("string"))))
    return joined.select(
        "lead_id", "rental_start",
        F.coalesce(guard.cast("bigint"), F.col("_car_id")).alias("car_id"),
        F.col("_rate").alias("car_dailyrate"),
        F.col("_color").alias("car_color"),
    )


# ---------------------------------------------------------------- lead history


def current_lead_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every lead, with the time it has been current since."""
    cur = current_rows(_leads(spark, data_dir))
    return cur.select(F.col("id").alias("lead_id"), *S.LEAD_ATTRS, F.col("valid_from").alias("version_since"))


def lead_state_as_of(spark: SparkSession, data_dir: str, moment: str = "2025-10-01 00:00:00") -> DataFrame:
    """Every lead as the warehouse knew it at `moment`."""
    valid = as_of(_leads(spark, data_dir), moment)
    return valid.select(
        F.col("id").alias("lead_id"), "status_id", "updated_at", "plate", "license", "rental_start", "rental_end",
        "budget", "valid_from",
    )


def late_lead_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead records older than what is already known about the lead."""
    from fleetstar.functions import ts_from_epoch_seconds

    recs = tables.lead_records(spark, data_dir).where(
        (F.col("pipeline_id") == F.lit(S.RENTAL_PIPELINE_ID)) & F.col("updated_at").isNotNull()
    ).select("extract_date", "page", "pos", "id", ts_from_epoch_seconds(F.col("updated_at")).alias("record_updated_at"))
    per_day = recs.groupBy("id", "extract_date").agg(F.max("record_updated_at").alias("_day_max"))
    w = Window.partitionBy("id").orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_day.withColumn("_earlier", F.max("_day_max").over(w)).select("id", "extract_date", "_earlier")
    hist = current_rows(_leads(spark, data_dir)).groupBy("id").agg(F.max("updated_at").alias("_hist"))
    known = recs.join(earlier, ["id", "extract_date"]).join(hist, "id", "left").withColumn(
        "known_updated_at", F.greatest(F.col("_hist"), F.col("_earlier"))
    )
    return known.where(F.col("record_updated_at") < F.col("known_updated_at")).select(
        "extract_date", "page", "pos", "id", "record_updated_at", "known_updated_at"
    )


def stalled_open_leads(spark: SparkSession, data_dir: str, as_of_ts=None, min_days: int = 30) -> DataFrame:
    """Open rental leads whose status has not moved for at least `min_days` days."""
    _, run = default_run(spark, data_dir, None, as_of_ts)
    hist = _leads(spark, data_dir).select("id", "status_id", "valid_from", "is_current")
    w = Window.partitionBy("id").orderBy("valid_from")
    moved = F.when(~F.col("status_id").eqNullSafe(F.lag("status_id").over(w)), 1).otherwise(0)
    runs = hist.withColumn("_moved", moved).withColumn(
        "_run", F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    run_start = runs.groupBy("id", "_run").agg(F.min("valid_from").alias("since"))
    cur = runs.where("is_current").join(run_start, ["id", "_run"])
    cur = _with_outcome(cur, _status_dict(spark, data_dir)).where(F.col("outcome") == "open")
    days = F.floor(micros_between(F.col("since"), ntz_literal(run)) / F.lit(86_400_000_000)).cast("int")
    return cur.select(F.col("id").alias("lead_id"), "status_id", "since", days.alias("days_in_status")).where(
        F.col("days_in_status") >= F.lit(min_days)
    )


def column_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tracked lead column changes between consecutive versions."""
    hist = _leads(spark, data_dir)
    w = Window.partitionBy("id").orderBy("valid_from")
    pairs = hist.select(
        F.lag("valid_from").over(w).isNotNull().alias("_has_prev"),
        *[differs_null_safe(F.col(c), F.lag(c).over(w)).cast("int").alias(c) for c in S.LEAD_ATTRS],
    ).where("_has_prev")
    sums = pairs.agg(F.count(F.lit(1)).alias("pairs"), *[F.sum(c).alias(c) for c in S.LEAD_ATTRS])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changes")) for c in S.LEAD_ATTRS]))
    return sums.select(stacked.alias("s"), "pairs").select(
        "s.column_name", F.coalesce(F.col("s.changes"), F.lit(0)).cast("bigint").alias("changes"), F.col("pairs").cast("bigint")
    )


def lead_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of leads by number of versions, with how many are still open."""
    hist = _leads(spark, data_dir)
    counts = hist.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.when(F.col("is_current"), F.col("status_id"))).alias("status_id"),
        F.max(F.col("is_current").cast("int")).alias("_has_current"),
    )
    with_outcome = _with_outcome(counts, _status_dict(spark, data_dir))
    is_open = (F.col("_has_current") == 1) & (F.col("outcome") == "open")
    return with_outcome.groupBy("versions").agg(
        F.count(F.lit(1)).alias("leads"), F.count(F.when(is_open, 1)).alias("open_leads")
    )


# ---------------------------------------------------------------- statuses


def status_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status transitions counted by from and to status."""
    return transitions(_leads(spark, data_dir)).groupBy("from_status_id", "to_status_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("lead_id").alias("leads")
    )


def status_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, lower median and maximum of dwell seconds before leaving each status."""
    moves = checkpointed(transitions(_leads(spark, data_dir)).select("from_status_id", "dwell_seconds"))
    stats = moves.groupBy("from_status_id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("dwell_seconds").cast("double").alias("avg_dwell_seconds"),
        F.max("dwell_seconds").alias("max_dwell_seconds"),
    )
    ranks = stats.select("from_status_id", F.ceil(F.col("transitions") / F.lit(2)).cast("bigint").alias("k"))
    median = kth_smallest(moves, "from_status_id", "dwell_seconds", ranks)
    return stats.join(median, "from_status_id", "left").select(
        "from_status_id", "transitions", "avg_dwell_seconds", F.col("kth").alias("median_dwell_seconds"), "max_dwell_seconds"
    )


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rental-pipeline status, how many leads ever reached it."""
    reached = _leads(spark, data_dir).select("id", "status_id").distinct().groupBy("status_id").agg(
        F.count(F.lit(1)).alias("leads_reached")
    )
    statuses = _status_dict(spark, data_dir).where(F.col("pipeline_id") == F.lit(S.RENTAL_PIPELINE_ID))
    return statuses.join(reached, "status_id", "left").select(
        "status_id", "status_name", "status_sort", F.coalesce(F.col("leads_reached"), F.lit(0)).cast("bigint").alias("leads_reached")
    )


def lead_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of leads by creation month: won, lost, open and win rate."""
    leads = current_rows(_leads(spark, data_dir)).where(F.col("created_at").isNotNull())
    leads = _with_outcome(leads, _status_dict(spark, data_dir))
    per = leads.groupBy(month_start(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("outcome") == "won", 1)).alias("won"),
        F.count(F.when(F.col("outcome") == "lost", 1)).alias("lost"),
        F.count(F.when(F.col("outcome") == "open", 1)).alias("open"),
    )
    closed = F.col("won") + F.col("lost")
    return per.withColumn("win_rate", F.when(closed > 0, (F.col("won") / closed).cast("double")))


def won_budget_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked budget of won rental deals per month of rental start."""
    leads = current_rows(_leads(spark, data_dir)).where(F.col("rental_start").isNotNull())
    won = _with_outcome(leads, _status_dict(spark, data_dir)).where(F.col("outcome") == "won")
    return won.groupBy(month_start(F.col("rental_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.coalesce(F.sum("budget"), F.lit(0)).cast(S.DEC).alias("budget"),
        F.count(F.when(F.col("budget").isNull(), 1)).alias("deals_without_budget"),
    )


