"""Status dictionary, dimensions and facts of the star schema.

Each builder takes the table's previous state (None for a first build) and its
inputs, and returns the next state. Keyed tables are upserted with
`upsert_if_changed`, so an unchanged row keeps its `load_date`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import ntz_literal
from fleetstar.operators.lookup import lookup_inner, lookup_unique
from fleetstar.operators.merge import fail_on_duplicate_keys, upsert_if_changed
from fleetstar.operators.temporal import count_by_day, current_rows, expand_days, transitions, valid_intervals
from fleetstar.plans.history import build_time, default_run, read_history
from fleetstar.session import new_run_folder
from fleetstar.sources import pages as P
from fleetstar.sources import tables


# Ends the version under which a run empties the status staging table; it sorts behind the run's own.
STAGING_EMPTIED = "~emptied"
# Written dimensions say in this column what the run did to each row.
OUTCOME = "outcome"


def _upsert(prior: DataFrame | None, source: DataFrame, keys: list[str], schema, run_ts, what: str, outcome: str | None = None) -> DataFrame:
    cols = schema.fieldNames()
    if prior is None:
        stamped = fail_on_duplicate_keys(source.withColumn("load_date", ntz_literal(run_ts)).select(*cols), keys, what)
        return stamped.withColumn(outcome, F.lit("inserted")) if outcome else stamped
    return upsert_if_changed(prior.select(*cols), source, keys, run_ts, what=what, outcome=outcome)


# ---------------------------------------------------------------- dictionary


def fetched_statuses(pipeline_pages: DataFrame, extract_date: dt.date) -> DataFrame:
    """Statuses of one day's pipelines fetch, one row per status_id.

    Several bodies of that day must agree: a status id with two different
    definitions fails the job.
    """
    day = pipeline_pages.where(F.col("extract_date") == F.lit(extract_date))
    rows = P.pipeline_statuses(day).drop("extract_date").distinct()
    return fail_on_duplicate_keys(rows, ["status_id"], "pipelines fetch")


def status_dictionary(prior: DataFrame | None, statuses: DataFrame, run_ts) -> DataFrame:
    """Upsert fetched statuses into the dictionary (statuses missing from the fetch stay)."""
    return _upsert(prior, statuses.select(*S.STATUS_STG.fieldNames()), ["status_id"], S.STATUS_DICT, run_ts, "status fetch")


def load_status_dictionary(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None) -> DataFrame:
    """Refresh the status dictionary from the latest pipelines fetch.

    The fetch replaces the status staging table, the dictionary is upserted from it
    and written, and the staging table is then replaced by an empty one.
    """
    day, ts = default_run(spark, data_dir, extract_date, run_ts)
    store = tables.TableStore(spark, new_run_folder(spark, "dict_status_leads"))
    version = ts.isoformat()
    fetched = fetched_statuses(tables.load_pages(spark, data_dir, "pipeline_pages"), day)
    store.write(fetched, version, "dict_status_leads_stg")
    staged = store.read(version, "dict_status_leads_stg", S.STATUS_STG)
    prior = tables.load(spark, data_dir, "status_dict", S.STATUS_DICT)
    store.write(status_dictionary(prior, staged, ts), version, "dict_status_leads")
    store.write(tables.empty(spark, S.STATUS_STG), version + STAGING_EMPTIED, "dict_status_leads_stg")
    return store.read(version, "dict_status_leads", S.STATUS_DICT)


# ---------------------------------------------------------------- dimensions


def dim_from_history(prior: DataFrame | None, history: DataFrame, schema, run_ts, what: str) -> DataFrame:
    """Dimension rows from the current versions of a history, upserted by id."""
    source = current_rows(history).select(*[c for c in schema.fieldNames() if c != "load_date"])
    return _upsert(prior, source, ["id"], schema, run_ts, what, OUTCOME)


def dim_status(prior: DataFrame | None, dictionary: DataFrame, run_ts) -> DataFrame:
    """The whole dictionary, archived statuses included, upserted by status_id."""
    return _upsert(prior, dictionary.select(*S.STATUS_STG.fieldNames()), ["status_id"], S.DIM_STATUS, run_ts, "status dictionary", OUTCOME)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, schema, run_ts) -> DataFrame:
    store = tables.TableStore(spark, new_run_folder(spark, name))
    store.write(df, run_ts.isoformat(), name)
    return store.read(run_ts.isoformat(), name, schema)


def build_dim_car(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the car dimension from the current versions of the car history."""
    ts = build_time(spark, data_dir, run_ts)
    dim = dim_from_history(None, read_history(spark, data_dir, "cars"), S.DIM_CAR, ts, "current cars")
    return _write_and_read(spark, dim, "dim_car", S.DIM_CAR, ts)


def build_dim_client(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the client dimension from the current versions of the client history."""
    ts = build_time(spark, data_dir, run_ts)
    dim = dim_from_history(None, read_history(spark, data_dir, "clients"), S.DIM_CLIENT, ts, "current clients")
    return _write_and_read(spark, dim, "dim_client", S.DIM_CLIENT, ts)


def build_dim_status(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the status dimension from the whole status dictionary."""
    ts = build_time(spark, data_dir, run_ts)
    dim = dim_status(None, tables.load(spark, data_dir, "status_dict", S.STATUS_DICT), ts)
    return _write_and_read(spark, dim, "dim_status", S.DIM_STATUS, ts)


# ---------------------------------------------------------------- facts


def rentals(leads_hist: DataFrame, dim_car: DataFrame, dim_client: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Every current lead with car_id (exact plate), client_id (exact license) and
    status_name; NULL or '' plates and licenses never match, a miss gives NULL, and a
    key matching several dimension rows fails the job."""
    leads = current_rows(leads_hist)
    with_car = lookup_unique(leads, dim_car, "plate", "plate", {"id": "car_id"}, what="car by plate")
    with_client = lookup_unique(with_car, dim_client, "license", "license", {"id": "client_id"}, what="client by license")
    with_status = lookup_unique(
        with_client, dim_status, "status_id", "status_id", {"status_name": "status_name"}, what="status by id"
    )
    return with_status.select(
        F.col("id").alias("lead_id"),
        "car_id",
        "client_id",
        "status_id",
        "status_name",
        "created_at",
        "updated_at",
        "rental_start",
        "rental_end",
        "budget",
        F.col("dailyrate").alias("dailyrate_text"),
    )


def fact_rentals(prior, leads_hist, dim_car, dim_client, dim_status, run_ts) -> DataFrame:
    return _upsert(prior, rentals(leads_hist, dim_car, dim_client, dim_status), ["lead_id"], S.FACT_RENTALS, run_ts, "rentals")


def fact_lead_status_change(prior, leads_hist: DataFrame, run_ts) -> DataFrame:
    return _upsert(prior, transitions(leads_hist), ["lead_id", "change_ts"], S.FACT_STATUS_CHANGE, run_ts, "status changes")


def plate_days(leads: DataFrame) -> DataFrame:
    """(plate, usage_date, rentals_cnt): leads with a valid rental window that touch each day, by plate as typed."""
    days = expand_days(valid_intervals(leads).where(F.col("plate").isNotNull()).select("plate", "rental_start", "rental_end"))
    return count_by_day(days, ["plate", "usage_date"])


def fleet_usage(leads_hist: DataFrame, dim_car: DataFrame) -> DataFrame:
    """(usage_date, car_id, plate, rentals_cnt): rentals touching each car on each day.

    A rental credits every car with exactly its plate ('' matches ''). Rentals are counted
    by plate and day first, so many leads and many cars without a plate never meet one by one.
    """
    matched = lookup_inner(plate_days(current_rows(leads_hist)), dim_car, "plate", "plate", {"id": "car_id"})
    return matched.groupBy("usage_date", "car_id", "plate").agg(F.sum("rentals_cnt").alias("rentals_cnt"))


def fact_fleet_usage_day(prior, leads_hist: DataFrame, dim_car: DataFrame, run_ts) -> DataFrame:
    usage = fleet_usage(leads_hist, dim_car).withColumn("is_rented", F.lit(True))
    return _upsert(prior, usage, ["usage_date", "car_id"], S.FACT_FLEET_USAGE_DAY, run_ts, "fleet usage")


def _cars(spark, data_dir):
    return current_rows(read_history(spark, data_dir, "cars"))


def _clients(spark, data_dir):
    return current_rows(read_history(spark, data_dir, "clients"))


def build_fact_rentals(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the rentals fact from the lead history and today's car, client and status dimensions."""
    ts = build_time(spark, data_dir, run_ts)
    fact = fact_rentals(
        None,
        read_history(spark, data_dir, "leads"),
        _cars(spark, data_dir),
        _clients(spark, data_dir),
        tables.load(spark, data_dir, "status_dict", S.STATUS_DICT),
        ts,
    )
    return _write_and_read(spark, fact, "fact_rentals", S.FACT_RENTALS, ts)


def build_fact_lead_status_change(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the status-change fact from every version of the lead history."""
    ts = build_time(spark, data_dir, run_ts)
    fact = fact_lead_status_change(None, read_history(spark, data_dir, "leads"), ts)
    return _write_and_read(spark, fact, "fact_lead_status_change", S.FACT_STATUS_CHANGE, ts)


def build_fact_fleet_usage_day(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Build the daily fleet usage fact: rentals touching each car on each calendar day."""
    ts = build_time(spark, data_dir, run_ts)
    fact = fact_fleet_usage_day(None, read_history(spark, data_dir, "leads"), _cars(spark, data_dir), ts)
    return _write_and_read(spark, fact, "fact_fleet_usage_day", S.FACT_FLEET_USAGE_DAY, ts)
