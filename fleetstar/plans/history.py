"""Type-2 histories: merges, change sets and integrity checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import ntz_literal
from fleetstar.operators.merge import change_set, scd2_merge
from fleetstar.operators.temporal import current_rows
from fleetstar.plans.staging import staged_source
from fleetstar.session import new_run_folder, stored
from fleetstar.sources import tables

# Histories are stored partitioned by is_current, so jobs that read current versions
# (dimensions, facts, merges) skip the closed ones at the scan.
HISTORY_PARTITIONING = ["is_current"]

HISTORY = {
    "cars": ("car_history", S.CARS_HIST, S.CAR_ATTRS),
    "clients": ("client_history", S.CLIENTS_HIST, S.CLIENT_ATTRS),
    "leads": ("lead_history", S.LEADS_HIST, S.LEAD_ATTRS),
}


# The landed table that each entity is loaded from.
LANDED = {"cars": "car_pages", "clients": "client_pages", "leads": "lead_records"}


def latest_extract_date(spark: SparkSession, data_dir: str, table: str = "pipeline_pages") -> dt.date:
    """The most recent extract date of a landed table (the pipelines fetches, a small one, by default)."""
    row = tables.load(spark, data_dir, table).agg(F.max("extract_date")).collect()[0]
    return row[0]


def run_ts_for(day: dt.date) -> dt.datetime:
    """The daily load time of an extract date."""
    return dt.datetime.combine(day, dt.time(S.LOAD_HOUR))


def default_run(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None, table: str = "pipeline_pages") -> tuple[dt.date, dt.datetime]:
    """Resolve the extract date (by default the latest landed in `table`) and its run time."""
    day = extract_date
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if day is None:
        day = latest_extract_date(spark, data_dir, table)
    return day, _moment(run_ts) or run_ts_for(day)


def _moment(run_ts: dt.datetime | str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(run_ts) if isinstance(run_ts, str) else run_ts


def build_time(spark: SparkSession, data_dir: str, run_ts=None) -> dt.datetime:
    """The load time of a table built from histories: `run_ts`, else that of the latest pipelines fetch."""
    return _moment(run_ts) or run_ts_for(latest_extract_date(spark, data_dir))


def read_history(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The history of an entity; a missing table is an error."""
    name, schema, _ = HISTORY[entity]
    return tables.load(spark, data_dir, name, schema)


def prior_history(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The history that a merge starts from: empty when none exists yet."""
    name, schema, _ = HISTORY[entity]
    return tables.scan_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema)


def merge_history(history: DataFrame, source: DataFrame, entity: str, run_ts) -> DataFrame:
    """One type-2 merge of an entity's source snapshot into its history."""
    _, schema, tracked = HISTORY[entity]
    src = source.select("id", *tracked)
    return scd2_merge(history.select(*schema.fieldNames()), src, ["id"], tracked, run_ts)


def _merge_job(spark: SparkSession, data_dir: str, entity: str, extract_date=None, run_ts=None) -> DataFrame:
    day, ts = default_run(spark, data_dir, extract_date, run_ts, LANDED[entity])
    name, schema, _ = HISTORY[entity]
    merged = merge_history(prior_history(spark, data_dir, entity), staged_source(spark, data_dir, entity, day), entity, ts)
    store = tables.TableStore(spark, new_run_folder(spark, f"merge_{name}"))
    store.write(merged, ts.isoformat(), name, partition_by=HISTORY_PARTITIONING)
    return store.read(ts.isoformat(), name, schema)


def merge_car_history(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None) -> DataFrame:
    """Apply the latest car extract to the type-2 car history and write the new history."""
    return _merge_job(spark, data_dir, "cars", extract_date, run_ts)


def merge_client_history(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None) -> DataFrame:
    """Apply the latest client extract to the type-2 client history and write the new history."""
    return _merge_job(spark, data_dir, "clients", extract_date, run_ts)


def merge_lead_history(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None) -> DataFrame:
    """Apply the latest rental lead extract to the type-2 lead history and write the new history."""
    return _merge_job(spark, data_dir, "leads", extract_date, run_ts)


def earliest_extract_date(spark: SparkSession, data_dir: str) -> dt.date:
    return tables.lead_records(spark, data_dir).agg(F.min("extract_date")).collect()[0][0]


def bootstrap_lead_history(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None, location: str | None = None) -> DataFrame:
    """First load of the lead history: the location holds no table yet, so every staged
    lead of the first extract opens one version.

    `location` is the folder of the history (a fresh one by default). A later run on the
    same extract and location finds its leads there and adds nothing.
    """
    day = extract_date or earliest_extract_date(spark, data_dir)
    day, ts = default_run(spark, data_dir, day, run_ts)
    store, name = tables.TableStore(spark, location or new_run_folder(spark, "bootstrap_lead_history")), "ods_leads_hist"
    latest = max((record["version"] for record in store.records(name)), default=None)
    history = store.read(latest, name, S.LEADS_HIST) if latest else tables.empty(spark, S.LEADS_HIST)
    merged = merge_history(history, staged_source(spark, data_dir, "leads", day), "leads", ts)
    store.write(merged, ts.isoformat(), name)
    return store.read(ts.isoformat(), name, S.LEADS_HIST)


# ---------------------------------------------------------------- change sets


def _change_set_job(spark: SparkSession, data_dir: str, entity: str, extract_date=None) -> DataFrame:
    day, _ = default_run(spark, data_dir, extract_date, None, LANDED[entity])
    _, _, tracked = HISTORY[entity]
    current = current_rows(read_history(spark, data_dir, entity))
    return change_set(current, staged_source(spark, data_dir, entity, day), ["id"], tracked)


def car_change_set(spark: SparkSession, data_dir: str, extract_date=None) -> DataFrame:
    """Classify every car of the latest catalog extract and of the current history."""
    return _change_set_job(spark, data_dir, "cars", extract_date)


def client_change_set(spark: SparkSession, data_dir: str, extract_date=None) -> DataFrame:
    """Classify every client of the latest catalog extract and of the current history."""
    return _change_set_job(spark, data_dir, "clients", extract_date)


def lead_change_set(spark: SparkSession, data_dir: str, extract_date=None) -> DataFrame:
    """Classify every lead of the latest extract and of the current history."""
    return _change_set_job(spark, data_dir, "leads", extract_date)


# ---------------------------------------------------------------- integrity


def history_violations(history: DataFrame, table_name: str) -> DataFrame:
    """Violations of the type-2 rules: table_name, id, valid_from, rule.

    Rules: duplicate_version (one row per extra copy of an (id, valid_from)),
    no_current and many_current (per id, valid_from NULL), current_closed,
    bad_interval and gap_or_overlap (a closed version whose valid_to is not the next
    version's valid_from).
    """
    # Every window needs an id's versions together only, so they are shuffled once.
    per_id = Window.partitionBy("id")
    h = history.select("id", "valid_from", "valid_to", "is_current").withColumn("_n_current", F.coalesce(F.sum(F.col("is_current").cast("int")).over(per_id), F.lit(0)))
    h = h.withColumn("_place", F.row_number().over(per_id.orderBy("valid_from", "valid_to", "is_current")))
    h = h.withColumn("_copy", F.row_number().over(Window.partitionBy("id", "valid_from").orderBy("valid_to", "is_current")) > 1)
    h = h.withColumn("_next_from", F.lead("valid_from").over(Window.partitionBy("id", "_copy").orderBy("valid_from")))
    of_id, is_current, valid_to = F.col("_place") == 1, F.col("is_current"), F.col("valid_to")
    broken = {
        "duplicate_version": F.col("_copy"),
        "no_current": of_id & (F.col("_n_current") == 0),
        "many_current": of_id & (F.col("_n_current") > 1),
        "current_closed": (is_current & valid_to.isNotNull()) | (~is_current & valid_to.isNull()),
        "bad_interval": valid_to <= F.col("valid_from"),
        "gap_or_overlap": ~F.col("_copy") & (valid_to != F.col("_next_from")),
    }
    rules = F.filter(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()]), lambda rule: rule.isNotNull())
    valid_from = F.when(~F.col("rule").isin("no_current", "many_current"), F.col("valid_from"))
    return h.select("id", "valid_from", F.explode(rules).alias("rule")).select(F.lit(table_name).alias("table_name"), "id", valid_from.alias("valid_from"), "rule")


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every type-2 rule violation in the car, client and lead histories."""
    parts = [history_violations(read_history(spark, data_dir, e), HISTORY[e][0]) for e in ("cars", "clients", "leads")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class HistoryIntegrityError(RuntimeError):
    pass


def assert_history_clean(history: DataFrame, table_name: str) -> None:
    """Fail the load when the history breaks any type-2 rule."""
    bad = history_violations(history, table_name).limit(5).collect()
    if bad:
        raise HistoryIntegrityError(f"{table_name} breaks type-2 rules, e.g. {[r.asDict() for r in bad]}")


def assert_merge_clean(written: DataFrame, prior: DataFrame, table_name: str, run_ts: dt.datetime) -> None:
    """Fail the load when a merge broke a type-2 rule.

    Only ids that got a version in this run are looked at. Ids whose versions in `prior`
    broke a rule already are left to the report of inherited violations.
    """
    touched = written.where(F.col("load_date") == ntz_literal(run_ts)).select("id").distinct()
    broken = stored(history_violations(written.join(touched, "id", "left_semi"), table_name))
    if broken.isEmpty():
        return
    # An inner join: Spark would move a semi join into the parts of a history that lies in several
    # folders, and may then give these parts different numbers of partitions, which it can't unite.
    earlier = history_violations(prior.join(broken.select("id").distinct(), "id"), table_name)
    bad = broken.join(earlier.select("id").distinct(), "id", "left_anti").limit(5).collect()
    if bad:
        raise HistoryIntegrityError(f"the merge into {table_name} breaks type-2 rules, e.g. {[r.asDict() for r in bad]}")


# ---------------------------------------------------------------- late extracts


def insert_late_extract(history: DataFrame, extract: DataFrame, entity: str, run_ts: dt.datetime, later: list[tuple[DataFrame, dt.datetime]]) -> DataFrame:
    """The history as if `extract` had been merged in its turn, at `run_ts`.

    `later` holds the extracts that were merged after it, with their run times, in order.
    Only ids whose values in the late extract differ from what the history says of that
    moment are rebuilt: their versions are taken back to that moment, then the late and
    the later extracts are merged for them. All other ids keep their rows. Inserting an extract
    again changes nothing.
    """
    _, _, tracked = HISTORY[entity]
    moment = ntz_literal(run_ts)
    # What was current then: still current now, or closed by a later run.
    open_then = (F.col("valid_from") <= moment) & (F.col("is_current") | (F.col("valid_to") > moment))
    then = history.where(open_then).withColumn("is_current", F.lit(True))
    changes = change_set(then, extract, ["id"], tracked).where(F.col("change_kind").isin("new", "changed"))
    affected = stored(changes.select("id").distinct())
    reopened = history.join(affected, "id", "left_semi").where(F.col("valid_from") <= moment)
    closed_later = ~F.col("is_current") & (F.col("valid_to") > moment)
    rebuilt = reopened.withColumns(
        {"is_current": F.col("is_current") | F.coalesce(closed_later, F.lit(False)), "valid_to": F.when(~F.coalesce(closed_later, F.lit(False)), F.col("valid_to"))}
    )
    for source, ts in [(extract, run_ts), *later]:
        rebuilt = merge_history(stored(rebuilt), source.join(affected, "id", "left_semi"), entity, ts)
    return history.join(affected, "id", "left_anti").unionByName(rebuilt)


def backfill_lead_extract(spark: SparkSession, data_dir: str, late_day=None) -> DataFrame:
    """Load a missed lead extract after the later ones, and write the corrected history.

    The extracts but the missed one (by default the earliest) are merged first, each at its
    own run time; the missed one is then inserted at its own.
    """
    days = [row[0] for row in tables.lead_records(spark, data_dir).select("extract_date").distinct().orderBy("extract_date").collect()]
    late = late_day or days[0]
    extracts = {day: stored(staged_source(spark, data_dir, "leads", day)) for day in days}
    store, name = tables.TableStore(spark, new_run_folder(spark, "backfill_lead_extract")), "ods_leads_hist"
    history = prior_history(spark, data_dir, "leads")
    for day in days:
        if day != late:
            store.write(merge_history(history, extracts[day], "leads", run_ts_for(day)), day.isoformat(), name, HISTORY_PARTITIONING)
            history = store.read(day.isoformat(), name, S.LEADS_HIST)
    later = [(extracts[day], run_ts_for(day)) for day in days if day > late]
    version = f"{days[-1].isoformat()}+{late.isoformat()}"
    store.write(insert_late_extract(history, extracts[late], "leads", run_ts_for(late), later), version, name, HISTORY_PARTITIONING)
    return store.read(version, name, S.LEADS_HIST)
