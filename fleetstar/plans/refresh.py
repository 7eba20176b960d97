"""The daily load as one resumable job.

`daily_refresh_into` builds the 13 warehouse tables of one run in dependency
order: staging and the status dictionary, then histories, then dimensions, then
facts. Each table is committed whole in a `TableStore` under the run's version
(its run time) and every later step reads the committed table, so histories are
written before anything reads them and each step starts from a short plan.

A rerun with the same run time skips committed tables and recomputes only the
rest; an interrupted write is never referenced, so resuming a stopped run gives
the same tables as an uninterrupted one, and repeating a finished run is a no-op.

A ledger in the store lists the tables of every complete run. A new run finds there the
last complete state of each table and goes on from it, so one store can be refreshed
day after day. Closed versions of a history stay in the files where they were first
written; a run writes only the current versions and those that it closes.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import ntz_literal
from fleetstar.operators.merge import insert_if_absent, upsert_if_changed
from fleetstar.operators.temporal import current_rows
from fleetstar.plans import history as H
from fleetstar.plans import staging as ST
from fleetstar.plans import warehouse as W
from fleetstar.session import new_run_folder, stored
from fleetstar.sources import pages as P
from fleetstar.sources import tables

log = logging.getLogger(__name__)

TABLE_ORDER = [
    "stg_cars",
    "stg_clients",
    "stg_leads",
    "dict_status_leads",
    "ods_cars_hist",
    "ods_clients_hist",
    "ods_leads_hist",
    "dim_car",
    "dim_client",
    "dim_status",
    "fact_rentals",
    "fact_lead_status_change",
    "fact_fleet_usage_day",
]

SCHEMAS = {
    "stg_cars": S.STG_CARS,
    "stg_clients": S.STG_CLIENTS,
    "stg_leads": S.STG_LEADS,
    "dict_status_leads": S.STATUS_DICT,
    "ods_cars_hist": S.CARS_HIST,
    "ods_clients_hist": S.CLIENTS_HIST,
    "ods_leads_hist": S.LEADS_HIST,
    "dim_car": S.DIM_CAR,
    "dim_client": S.DIM_CLIENT,
    "dim_status": S.DIM_STATUS,
    "fact_rentals": S.FACT_RENTALS,
    "fact_lead_status_change": S.FACT_STATUS_CHANGE,
    "fact_fleet_usage_day": S.FACT_FLEET_USAGE_DAY,
}

# Dimensions and facts, which are built from histories and the dictionary alone.
BUILT = TABLE_ORDER[7:]

# Tables whose inputs are all in earlier groups; a group's tables are independent
# Spark jobs and are submitted together.
DEPENDENCY_LEVELS = [
    ["stg_cars", "stg_clients", "stg_leads", "dict_status_leads"],
    ["ods_cars_hist", "ods_clients_hist", "ods_leads_hist", "dim_status"],
    ["dim_car", "dim_client", "fact_lead_status_change"],
    ["fact_rentals", "fact_fleet_usage_day"],
]

_PAGES_OF = {"cars": "car_pages", "clients": "client_pages"}

_ENTITY_OF = {"stg_cars": "cars", "stg_clients": "clients", "stg_leads": "leads"}
_HIST_OF = {"ods_cars_hist": "cars", "ods_clients_hist": "clients", "ods_leads_hist": "leads"}
DIMENSIONS = ["dim_car", "dim_client", "dim_status"]
STATUS_STAGING = "dict_status_leads_stg"

# One row per complete run and table. `loaded` counts the rows that the run inserted or changed.
LEDGER = "_complete_runs"
_LEDGER_SCHEMA = S.struct("version string, run_ts timestamp_ntz, table_name string, row_count bigint, loaded bigint")
# A history spread over so many folders is written anew as one.
MOST_FOLDERS = 60


def _version(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y-%m-%dT%H-%M-%S")


class DailyRefresh:
    """One run of the daily load into a store of tables.

    `tables_of_run` limits the warehouse to some tables, which must include what they are
    built from. Tables without a complete earlier state start from the input tables
    (histories and dictionary) or empty (staging, dimensions and facts).
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: tables.TableStore,
        extract_date: dt.date | None,
        run_ts: dt.datetime,
        staging_mode: str = "keep_first",
        tables_of_run: list[str] | None = None,
    ):
        if staging_mode not in ("keep_first", "latest"):
            raise ValueError("staging_mode is 'keep_first' or 'latest'")
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.day = extract_date
        self.run_ts = run_ts
        self.version = _version(run_ts)
        self.staging_mode = staging_mode
        self.tables = tables_of_run or TABLE_ORDER
        complete = ledger(store).select("version", "table_name").collect()
        self.complete = any(row["version"] == self.version for row in complete)
        later = {row["version"] for row in complete if row["version"] > self.version}
        if later and not self.complete:
            raise ValueError(f"run {self.version} is older than the complete run {min(later)}; insert a late extract into the history instead")
        self.prior: dict[str, str] = {}
        for row in complete:
            if row["version"] < self.version:
                self.prior[row["table_name"]] = max(row["version"], self.prior.get(row["table_name"], ""))

    # -- inputs
    def _committed(self, table: str) -> DataFrame:
        """The table as this run wrote it, or as the last run left it if this one does not write it."""
        version = self.version if self.store.is_committed(self.version, table) else self.prior.get(table, self.version)
        return self.store.read(version, table, SCHEMAS[table])

    def _prior(self, table: str) -> DataFrame | None:
        return self.store.read(self.prior[table], table, SCHEMAS[table]) if table in self.prior else None

    def _prior_history(self, table: str) -> DataFrame:
        prior = self._prior(table)
        return prior if prior is not None else H.prior_history(self.spark, self.data_dir, _HIST_OF[table])

    def _prior_dictionary(self) -> DataFrame:
        prior = self._prior("dict_status_leads")
        return prior if prior is not None else tables.load(self.spark, self.data_dir, "status_dict", S.STATUS_DICT)

    def _extract(self, entity: str) -> DataFrame:
        """The day's first valid record per id, decoded once per run and committed,
        together with the day's quarantine and load counts."""
        name = f"_extract_{entity}"
        if self.store.commit_record(self.version, name) is None:
            if entity in _PAGES_OF:
                pages = tables.load_pages(self.spark, self.data_dir, _PAGES_OF[entity])
                day_pages = pages.where(F.col("extract_date") == F.lit(self.day))
                self.store.write(P.malformed_pages(day_pages, entity), self.version, f"_malformed_{entity}")
            decoded = stored(ST.decoded_entities(self.spark, self.data_dir, entity, self.day))
            self.store.write(ST.quarantine_records(decoded, entity), self.version, f"_quarantine_{entity}")
            self.store.write(ST.load_counts(decoded, entity, self._prior(f"stg_{entity}")), self.version, f"_load_counts_{entity}")
            self.store.write(ST.stage_first_seen(decoded, entity), self.version, name)
        return self.store.read(self.version, name, ST.STAGING_SCHEMA[entity])

    # -- table builders
    def build(self, table: str) -> DataFrame:
        ts = self.run_ts
        if table in _ENTITY_OF:
            entity = _ENTITY_OF[table]
            batch = self._extract(entity)
            prior = self._prior(table)
            if prior is None:
                return batch
            if self.staging_mode == "latest":
                return upsert_if_changed(prior, batch.drop("load_date"), ["id"], ts, what=f"{entity} extract")
            return insert_if_absent(prior, batch, ["id"])
        if table == "dict_status_leads":
            pages = tables.load_pages(self.spark, self.data_dir, "pipeline_pages")
            day_pages = pages.where(F.col("extract_date") == F.lit(self.day))
            self.store.write(P.malformed_pages(day_pages, "pipelines"), self.version, "_malformed_pipelines")
            fetched = W.fetched_statuses(pages, self.day)
            self.store.write(fetched, self.version, STATUS_STAGING)
            staged = self.store.read(self.version, STATUS_STAGING, S.STATUS_STG)
            return W.status_dictionary(self._prior_dictionary(), staged, ts)
        if table in _HIST_OF:
            entity = _HIST_OF[table]
            history = self._prior_history(table)
            if self._folders_kept(table):
                history = current_rows(history)
            source = self._committed(f"stg_{entity}") if self.staging_mode == "latest" else self._extract(entity)
            return H.merge_history(history, source, entity, ts)
        if table == "dim_car":
            return W.dim_from_history(self._prior(table), self._committed("ods_cars_hist"), S.DIM_CAR, ts, "current cars")
        if table == "dim_client":
            return W.dim_from_history(self._prior(table), self._committed("ods_clients_hist"), S.DIM_CLIENT, ts, "current clients")
        if table == "dim_status":
            return W.dim_status(self._prior(table), self._committed("dict_status_leads"), ts)
        if table == "fact_rentals":
            return W.fact_rentals(
                self._prior(table),
                self._committed("ods_leads_hist"),
                self._committed("dim_car"),
                self._committed("dim_client"),
                self._committed("dim_status"),
                ts,
            )
        if table == "fact_lead_status_change":
            return W.fact_lead_status_change(self._prior(table), self._committed("ods_leads_hist"), ts)
        if table == "fact_fleet_usage_day":
            return W.fact_fleet_usage_day(self._prior(table), self._committed("ods_leads_hist"), self._committed("dim_car"), ts)
        raise ValueError(f"unknown table {table!r}")

    def _folders_kept(self, table: str) -> list[str]:
        """Folders whose closed versions the next state of a history takes over; none if it is written anew."""
        if table not in self.prior:
            return []
        record = self.store.commit_record(self.prior[table], table)
        folders = [*(record["kept"] or []), record["path"]]
        return folders if record["row_count"] and len(folders) < MOST_FOLDERS else []

    def _ensure(self, table: str) -> dict:
        rec = self.store.commit_record(self.version, table)
        if rec is None:
            if table in _HIST_OF:
                prior, kept = self._prior_history(table), self._folders_kept(table)
                if table not in self.prior:
                    self.store.write(H.history_violations(prior, table), self.version, f"_inherited_violations_{table}")
                check = partial(H.assert_merge_clean, prior=prior, table_name=table, run_ts=self.run_ts)
                keep = (kept, "NOT is_current OR is_current IS NULL") if kept else None
                rec = self.store.write(self.build(table), self.version, table, H.HISTORY_PARTITIONING, check, keep)
            else:
                rec = self.store.write(self.build(table), self.version, table)
            log.info("committed %s (%s rows) for run %s", table, rec["row_count"], self.version)
        if table == "dict_status_leads":
            self.store.write(tables.empty(self.spark, S.STATUS_STG), self.version + W.STAGING_EMPTIED, STATUS_STAGING)
        return rec

    def run(self, only: list[str] | None = None, parallel: int = 4) -> list[dict]:
        """Build (or skip, when committed) every table level by level; returns commit
        records in table order. With `only`, just these are built and the run stays incomplete."""
        records: dict[str, dict] = {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for level in DEPENDENCY_LEVELS:
                todo = [t for t in level if t in self.tables and (only is None or t in only)]
                for table, rec in zip(todo, pool.map(self._ensure, todo)):
                    records[table] = rec
        if only is None:
            self.finish(list(records))
        return [records[t] for t in TABLE_ORDER if t in records]

    def finish(self, built: list[str]) -> None:
        """Enter the run and its tables in the ledger."""
        if self.complete or not built:
            return
        stamp = ntz_literal(self.run_ts)
        counts = [
            self._committed(table).agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum((F.col("load_date") == stamp).cast("long")), F.lit(0)).alias("loaded")).select(
                F.lit(self.version).alias("version"), stamp.alias("run_ts"), F.lit(table).alias("table_name"), "row_count", "loaded"
            )
            for table in built
        ]
        self.store.write(reduce(DataFrame.unionByName, counts).coalesce(1), self.version, LEDGER)
        self.complete = True


def ledger(store: tables.TableStore) -> DataFrame:
    """version, run_ts, table_name, row_count and loaded of every complete run in a store."""
    return store.read_all(LEDGER, _LEDGER_SCHEMA)


def _summary(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [(r["table"], int(r["row_count"])) for r in records]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def daily_refresh_into(
    spark: SparkSession,
    data_dir: str,
    root: str,
    extract_date=None,
    run_ts=None,
    staging_mode: str = "keep_first",
    only: list[str] | None = None,
) -> DataFrame:
    """Run (or resume) one daily load into the table store at `root`, on the state that the
    last complete run left there.

    Returns one row per table: table_name and row_count of the committed table.
    """
    day, ts = H.default_run(spark, data_dir, extract_date, run_ts)
    job = DailyRefresh(spark, data_dir, tables.TableStore(spark, root), day, ts, staging_mode)
    return _summary(spark, job.run(only))


def daily_refresh(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None) -> DataFrame:
    """One whole daily load for the latest extract, written to a fresh table store."""
    return daily_refresh_into(spark, data_dir, new_run_folder(spark, "daily_refresh"), extract_date, run_ts)


def extract_days(spark: SparkSession, data_dir: str, table: str = "lead_records") -> list[dt.date]:
    """The days for which `table` holds an extract, in order."""
    days = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select("extract_date").distinct()
    return [row[0] for row in days.orderBy("extract_date").collect()]


def replay_into(spark: SparkSession, data_dir: str, root: str, staging_mode: str = "keep_first") -> str:
    """Run the daily load for every extract date in order, each run reading the state the
    previous run committed. Returns the version of the last run."""
    days = extract_days(spark, data_dir)
    for day in days:
        daily_refresh_into(spark, data_dir, root, day, H.run_ts_for(day), staging_mode)
    return _version(H.run_ts_for(days[-1]))


def replay_extract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily loads for every extract date in order; returns the final lead history."""
    root = new_run_folder(spark, "replay_extract_days")
    last = replay_into(spark, data_dir, root)
    return tables.TableStore(spark, root).read(last, "ods_leads_hist", S.LEADS_HIST)


def read_committed(spark: SparkSession, root: str, run_ts: dt.datetime, table: str) -> DataFrame:
    """A committed table of the run at `run_ts` in the store at `root`."""
    return tables.TableStore(spark, root).read(_version(run_ts), table, SCHEMAS[table])


# ---------------------------------------------------------------- a lasting warehouse


def start_warehouse(spark: SparkSession, data_dir: str, root: str, run_ts: dt.datetime, tables_of_run: list[str] | None = None) -> None:
    """Enter the given histories and dictionary in an empty store as its first complete state.

    Staging starts empty; dimensions and facts are built from the histories at `run_ts`.
    """
    job = DailyRefresh(spark, data_dir, tables.TableStore(spark, root), None, run_ts, tables_of_run=tables_of_run)
    for table in job.tables:
        if table in _ENTITY_OF:
            job.store.write(tables.empty(spark, SCHEMAS[table]), job.version, table)
        elif table == "dict_status_leads":
            job.store.write(tables.load(spark, data_dir, "status_dict", S.STATUS_DICT), job.version, table)
        elif table in _HIST_OF:
            job.store.write(job._prior_history(table), job.version, table, H.HISTORY_PARTITIONING)
    # The rest is built from these; committed tables are left alone.
    for level in DEPENDENCY_LEVELS:
        for table in level:
            if table in job.tables and table in BUILT:
                job.store.write(job.build(table), job.version, table)
    job.finish(job.tables)


def continue_warehouse_into(spark: SparkSession, data_dir: str, root: str, tables_of_run: list[str] | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """Load every extract that the warehouse at `root` does not hold yet, in order.

    An empty folder first gets the state before the earliest extract. Returns the ledger
    of the daily runs; days whose run is complete are left alone.
    """
    store = tables.TableStore(spark, root)
    days = days or extract_days(spark, data_dir, "lead_records" if tables_of_run is None else "car_pages")
    done = {row["version"] for row in ledger(store).select("version").distinct().collect()}
    start = H.run_ts_for(days[0] - dt.timedelta(days=1))
    if not done:
        start_warehouse(spark, data_dir, root, start, tables_of_run)
    for day in days:
        ts = H.run_ts_for(day)
        if _version(ts) not in done:
            DailyRefresh(spark, data_dir, store, day, ts, tables_of_run=tables_of_run).run()
            for row in load_report(spark, root).where(F.col("extract_date") == F.lit(day)).collect():
                log.info("%s %s: %s new, %s in total", row["entity"], day, row["new"], row["total"])
    first_load = min((row["version"] for row in ledger(store).select("version").collect()))
    return ledger(store).where(F.col("version") > first_load).drop("version")


def continue_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every extract in order on one lasting warehouse (at `root`, by default a new one).

    One row per run and table: its rows after the run, and those the run inserted or changed.
    """
    return continue_warehouse_into(spark, data_dir, root or new_run_folder(spark, "warehouse"))


def refresh_table(spark: SparkSession, data_dir: str, root: str, table: str, run_ts: dt.datetime) -> dict:
    """Refresh one dimension or fact of the warehouse at `root` on its earlier state.

    It is built from the tables that the last complete run left. Returns its commit record.
    """
    if table not in BUILT:
        raise ValueError(f"only dimensions and facts can be refreshed alone, not {table!r}")
    job = DailyRefresh(spark, data_dir, tables.TableStore(spark, root), None, run_ts, tables_of_run=[table])
    return job.run()[0]


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """entity, extract_date, extracted, new and total: records of each extract, ids it added to staging, and ids held after it."""
    store = tables.TableStore(spark, root)
    counts = [store.read_all(f"_load_counts_{entity}", S.struct("entity string, extract_date date, extracted bigint, inserted bigint")) for entity in _ENTITY_OF.values()]
    total = F.sum("inserted").over(Window.partitionBy("entity").orderBy("extract_date"))
    return reduce(DataFrame.unionByName, counts).select("entity", "extract_date", "extracted", F.col("inserted").alias("new"), total.alias("total"))


def dimension_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """run_ts, dimension, inserted, updated and unchanged rows of every daily run's upserts.

    Each run's outcomes are stored with the rows of the dimension, so a repeated run adds none.
    """
    store = tables.TableStore(spark, root)
    runs = ledger(store).where(F.col("table_name").isin(DIMENSIONS)).select("version", "run_ts", "table_name").collect()
    first = min((row["version"] for row in runs), default=None)
    outcomes = F.col(W.OUTCOME)
    logs = [
        spark.read.parquet(store.commit_record(row["version"], row["table_name"])["path"]).agg(*[F.count_if(outcomes == kind).alias(kind) for kind in ("inserted", "updated", "unchanged")])
        .select(ntz_literal(row["run_ts"]).alias("run_ts"), F.lit(row["table_name"]).alias("dimension"), "inserted", "updated", "unchanged")
        for row in runs if row["version"] != first
    ]
    return reduce(DataFrame.unionByName, logs)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily run did to the car, client and status dimensions."""
    root = new_run_folder(spark, "dimension_change_log")
    needed = ["stg_cars", "stg_clients", "dict_status_leads", "ods_cars_hist", "ods_clients_hist", *DIMENSIONS]
    continue_warehouse_into(spark, data_dir, root, needed)
    store = tables.TableStore(spark, root)
    store.write(dimension_outcomes(spark, root), "all", "dimension_change_log")
    return spark.read.parquet(store.latest("dimension_change_log")["path"])
