"""Landed pages and records to staging tables.

Staging keeps one row per entity id: the first valid occurrence in landing order
(extract_date, page, position), with `load_date` at the load hour of that
occurrence's extract date. Rows that cannot be typed are quarantined, never
silently dropped.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import load_stamp
from fleetstar.operators.merge import first_per_key, upsert_if_changed
from fleetstar.plans.decode import decode_cars, decode_clients, decode_leads
from fleetstar.session import new_run_folder, stored
from fleetstar.sources import pages as P
from fleetstar.sources import tables
from fleetstar.sources.snapshots import read_json_snapshot, write_json_snapshot

log = logging.getLogger(__name__)

ORDER = ["extract_date", "page", "pos", "landing_seq"]

ENTITY_COLUMNS = {
    "cars": [f.name for f in S.STG_CARS.fields if f.name != "load_date"],
    "clients": [f.name for f in S.STG_CLIENTS.fields if f.name != "load_date"],
    "leads": [f.name for f in S.STG_LEADS.fields if f.name != "load_date"],
}
STAGING_SCHEMA = {"cars": S.STG_CARS, "clients": S.STG_CLIENTS, "leads": S.STG_LEADS}


def _d(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


# ---------------------------------------------------------------- readers


def read_car_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car catalog pages to one row per element: extract_date, page, pos, id, custom_fields_values."""
    return P.catalog_elements(tables.load_pages(spark, data_dir, "car_pages")).drop("landing_seq")


def read_client_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client catalog pages to one row per element: extract_date, page, pos, id, custom_fields_values."""
    return P.catalog_elements(tables.load_pages(spark, data_dir, "client_pages")).drop("landing_seq")


def flatten_lead_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pipelines fetch to one row per status, carrying its pipeline's id and name."""
    return P.pipeline_statuses(tables.load_pages(spark, data_dir, "pipeline_pages"))


# ---------------------------------------------------------------- decoding


def decoded_entities(spark: SparkSession, data_dir: str, entity: str, extract_date=None) -> DataFrame:
    """Decoded rows (with bad_fields and landing order) of one entity, optionally one extract."""
    day = _d(extract_date)
    if entity == "cars":
        pages = tables.load_pages(spark, data_dir, "car_pages")
        if day is not None:
            pages = pages.where(F.col("extract_date") == F.lit(day))
        return decode_cars(P.catalog_elements(tables.with_body_order(pages)))
    if entity == "clients":
        pages = tables.load_pages(spark, data_dir, "client_pages")
        if day is not None:
            pages = pages.where(F.col("extract_date") == F.lit(day))
        return decode_clients(P.catalog_elements(tables.with_body_order(pages)))
    if entity == "leads":
        records = tables.lead_records(spark, data_dir)
        if day is not None:
            records = records.where(F.col("extract_date") == F.lit(day))
        return decode_leads(records)
    raise ValueError(f"unknown entity {entity!r}")


def parse_car_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car element decoded into typed columns, with bad_fields naming untypable values."""
    return decoded_entities(spark, data_dir, "cars").drop("landing_seq")


def parse_client_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client element decoded into typed columns, with bad_fields naming untypable values."""
    return decoded_entities(spark, data_dir, "clients").drop("landing_seq")


def parse_lead_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental-pipeline lead record decoded, with bad_fields naming missing or untypable values."""
    return decoded_entities(spark, data_dir, "leads").drop("landing_seq")


def valid_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where((F.size("bad_fields") == 0) & F.col("id").isNotNull())


def rejected_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.size("bad_fields") > 0)


# ---------------------------------------------------------------- staging


def stage_first_seen(decoded: DataFrame, entity: str) -> DataFrame:
    """Staging rows of one entity: the first valid occurrence of each id in landing
    order, with `load_date` at the load hour of its extract date."""
    first = first_per_key(valid_rows(decoded), ["id"], ORDER)
    return first.select(*ENTITY_COLUMNS[entity], load_stamp(F.col("extract_date"), S.LOAD_HOUR).alias("load_date"))


def staged_source(spark: SparkSession, data_dir: str, entity: str, extract_date) -> DataFrame:
    """The merge source of one extract: its first valid record per id."""
    return stage_first_seen(decoded_entities(spark, data_dir, entity, extract_date), entity)


def load_counts(decoded: DataFrame, entity: str, staged: DataFrame | None = None) -> DataFrame:
    """Per extract date: valid records extracted, and distinct ids new to staging.

    Extracts apply in date order, so an id is inserted on the first extract date where
    it has a valid record, unless `staged`, the staging table before them, has it.
    """
    valid = valid_rows(decoded)
    extracted = valid.groupBy("extract_date").agg(F.count(F.lit(1)).alias("extracted"))
    new = valid if staged is None else valid.join(staged.select("id"), "id", "left_anti")
    first_day = new.groupBy("id").agg(F.min("extract_date").alias("extract_date"))
    inserted = first_day.groupBy("extract_date").agg(F.count(F.lit(1)).alias("inserted"))
    return extracted.join(inserted, "extract_date", "left").select(
        F.lit(entity).alias("entity"),
        "extract_date",
        "extracted",
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    )


def staging_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records extracted and ids newly inserted into staging, per entity and extract date."""
    parts = [load_counts(decoded_entities(spark, data_dir, e), e) for e in ("cars", "clients", "leads")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_records(decoded: DataFrame, entity: str) -> DataFrame:
    """Rejected rows: entity, extract_date, page, pos, id, reasons."""
    return rejected_rows(decoded).select(
        F.lit(entity).alias("entity"), "extract_date", "page", "pos", "id", F.col("bad_fields").alias("reasons")
    )


def quarantine_pages(pages: DataFrame, entity: str) -> DataFrame:
    """Bodies that are not valid JSON as quarantine rows, without position and id."""
    return P.malformed_pages(pages, entity).select(
        F.col("source").alias("entity"), "extract_date", "page", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("bigint").alias("id"), F.array(F.lit("body")).alias("reasons"),
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog element and lead record that staging rejects, with its reasons.

    The table is written to the state folder, then returned as written.
    """
    parts = [quarantine_records(decoded_entities(spark, data_dir, e), e) for e in ("cars", "clients", "leads")]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    store = tables.TableStore(spark, new_run_folder(spark, "quarantine"))
    rec = store.write(df, "all", "quarantine")
    return spark.read.parquet(rec["path"]).select(*df.columns)


def malformed_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bodies that are not valid JSON (blank bodies are the normal end of paging)."""
    parts = [
        P.malformed_pages(tables.load_pages(spark, data_dir, name), source)
        for name, source in (("car_pages", "cars"), ("client_pages", "clients"), ("pipeline_pages", "pipelines"))
    ]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    store = tables.TableStore(spark, new_run_folder(spark, "malformed_pages"))
    rec = store.write(df, "all", "malformed_pages")
    return spark.read.parquet(rec["path"]).select(*df.columns)


def _load_staging(spark: SparkSession, data_dir: str, entity: str, root: str | None = None) -> DataFrame:
    decoded = stored(decoded_entities(spark, data_dir, entity))
    rejected = quarantine_records(decoded, entity)
    if entity != "leads":
        rejected = rejected.unionByName(quarantine_pages(tables.load_pages(spark, data_dir, f"{entity[:-1]}_pages"), entity))
    staged = stage_first_seen(decoded, entity)
    store = tables.TableStore(spark, root or new_run_folder(spark, f"stg_{entity}"))
    rec = store.write(staged, "all", f"stg_{entity}")
    result = store.read("all", f"stg_{entity}", STAGING_SCHEMA[entity])
    store.write(rejected, "all", f"quarantine_{entity}")
    counts = store.write(load_counts(decoded, entity), "all", f"load_counts_{entity}")
    for row in spark.read.parquet(counts["path"]).orderBy("extract_date").collect():
        log.info("%s %s: extracted %s, inserted %s", entity, row["extract_date"], row["extracted"], row["inserted"])
    write_json_snapshot(result, f"{store.root}/snapshots/{entity}")
    log.info("staged %s rows of %s", rec["row_count"], entity)
    return result


def load_car_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage cars from landed catalog pages (first valid record per id), writing the
    staging table, the quarantine, load counts and a JSON snapshot."""
    return _load_staging(spark, data_dir, "cars")


def load_client_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage clients from landed catalog pages (first valid record per id)."""
    return _load_staging(spark, data_dir, "clients")


def load_lead_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rental-pipeline leads from lead records (first valid record per id)."""
    return _load_staging(spark, data_dir, "leads")


def load_lead_staging_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rental leads keeping each lead's latest values, one extract date at a time.

    Each day's state is written before the next day reads it, which also cuts the
    plan's lineage.
    """
    decoded = stored(decoded_entities(spark, data_dir, "leads"))
    days = [r[0] for r in decoded.select("extract_date").distinct().orderBy("extract_date").collect()]
    store = tables.TableStore(spark, new_run_folder(spark, "stg_leads_latest"))
    store.write(quarantine_records(decoded, "leads"), "all", "quarantine_leads")
    state = tables.empty(spark, S.STG_LEADS)
    for day in days:
        day_rows = decoded.where(F.col("extract_date") == F.lit(day))
        source = stage_first_seen(day_rows, "leads").drop("load_date")
        run_ts = dt.datetime.combine(day, dt.time(S.LOAD_HOUR))
        nxt = upsert_if_changed(state, source, ["id"], run_ts, what="lead extract")
        version = day.isoformat()
        store.write(nxt, version, "stg_leads")
        state = store.read(version, "stg_leads", S.STG_LEADS)
    return state


def lead_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged leads as a JSON Lines snapshot and read them back with the staging schema."""
    staged = stage_first_seen(decoded_entities(spark, data_dir, "leads"), "leads")
    path = f"{new_run_folder(spark, 'lead_snapshot')}/stg_leads"
    write_json_snapshot(staged, path)
    return read_json_snapshot(spark, path, S.STG_LEADS)


def read_lead_pages(spark: SparkSession, pages_path: str, pipeline_id: int | None = S.RENTAL_PIPELINE_ID) -> DataFrame:
    """Lead API pages landed as JSON text (extract_date, page, body) to decoded lead
    records in page order, optionally only one pipeline's."""
    pages = spark.read.schema(S.LANDED_PAGES).parquet(pages_path)
    return P.lead_entries(pages, pipeline_id)
