"""Typed table I/O.

Input tables are Parquet datasets named `<root>/<name>.parquet`. Written tables are
committed whole: each write goes to a fresh attempt folder, and a table becomes
visible only when a small commit record naming that folder has been written.
Readers resolve tables through commit records, so they never see a partly
written table, and an interrupted write is simply never referenced.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar import schemas as S


def load(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table `name` from `data_dir`, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed API pages with a landing sequence for stable ordering of repeated pages.

    `landing_seq` orders rows that share `(extract_date, page)` (a retried page landed
    twice) by the file and row they were landed in.
    """
    df = spark.read.schema(S.LANDED_PAGES).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.withColumn(
        "landing_seq",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def with_body_order(pages: DataFrame) -> DataFrame:
    """Pages whose `landing_seq` begins with the place of the body, by text, among those of its page.

    A page may be landed more than once with different bodies. Only such bodies are
    gathered to be compared; there are as many as retries.
    """
    keys = ["extract_date", "page"]
    repeated = pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    bodies = pages.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.sort_array(F.collect_set("body")).alias("_bodies"))
    place = F.coalesce(F.array_position("_bodies", F.col("body")), F.lit(0))
    ordered = F.struct(place.alias("place"), F.col("landing_seq.file").alias("file"), F.col("landing_seq.row").alias("row"))
    return pages.join(bodies, keys, "left").withColumn("landing_seq", ordered).drop("_bodies")


def lead_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded lead API records, with their landing sequence."""
    df = spark.read.schema(S.LEAD_RECORDS).parquet(f"{data_dir.rstrip('/')}/lead_records.parquet")
    return df.withColumn(
        "landing_seq",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a typed Parquet table, or an empty table of `schema` when none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _segment(version: str) -> str:
    """A version as a path segment (Hadoop paths take no ':')."""
    return version.replace(":", "-")


class TableStore:
    """A folder of committed tables.

    Data of a table goes to `<root>/<table>/<version>/<attempt>/`, where `version`
    names a run (for example its run time). A table is committed by writing a
    one-row commit record (table, version, data path, row count) to a folder of this
    attempt, `<root>/_commits/<version>/<table>-<attempt>/`, once the data is written. Spark publishes
    the record's file only when its write job commits, so the log never points at a
    partly written table, and concurrent commits of different tables never share a
    folder.

    A version may also take rows over from folders that earlier versions wrote: its record
    names them in `kept`, with the condition that their rows must meet. So a table that
    mostly stays the same is not copied.
    """

    _LOG_SCHEMA = "table string, version string, path string, row_count bigint, kept array<string>, kept_rows string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._known: dict[tuple[str, str], dict] = {}
        self._log_ready = False
        self._read_log = False
        self._lock = threading.Lock()

    def _log(self) -> DataFrame:
        with self._lock:
            if not self._log_ready:
                # An empty record folder, so that reading the log never fails on a new store.
                empty = self.spark.createDataFrame([], self._LOG_SCHEMA)
                empty.write.mode("append").parquet(f"{self.log_path}/_store/_created")
                self._log_ready = True
        return self.spark.read.schema(self._LOG_SCHEMA).parquet(f"{self.log_path}/*/*")

    def records(self, table: str | None = None) -> list[dict]:
        """Every commit record, optionally of one table (first commit per version wins)."""
        log = self._log()
        if table is not None:
            log = log.where(F.col("table") == F.lit(table))
        out: dict[tuple[str, str], dict] = {}
        for row in sorted(log.collect(), key=lambda row: row["path"]):
            out.setdefault((row["version"], row["table"]), row.asDict())
        self._known.update(out)
        self._read_log = self._read_log or table is None
        return list(out.values())

    def latest(self, table: str) -> dict | None:
        """The record of the newest version of `table`, the one that sorts last."""
        return max(self.records(table), key=lambda record: record["version"], default=None)

    def commit_record(self, version: str, table: str) -> dict | None:
        """The record of one version of a table, or None.

        The log is read once. After that a store object knows of its own commits only, as
        one run at a time writes to a store; `read` and `latest` look for those of others.
        """
        if (version, table) not in self._known and not self._read_log:
            self.records()
        return self._known.get((version, table))

    def is_committed(self, version: str, table: str) -> bool:
        return self.commit_record(version, table) is not None

    def write(
        self,
        df: DataFrame,
        version: str,
        table: str,
        partition_by: list[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        keep: tuple[list[str], str] | None = None,
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> dict:
        """Write `df` as a new attempt and commit it; returns the commit record.

        A table already committed for `version` is left alone (the call is a no-op),
        which makes reruns of a run idempotent. `check` gets the written rows before the
        commit; if it raises, nothing is committed. `keep` names folders of earlier
        versions and the condition under which their rows belong to this one too.
        """
        existing = self.commit_record(version, table)
        if existing is not None:
            return existing
        attempt = uuid.uuid4().hex
        data_path = f"{self.root}/{table}/{_segment(version)}/{attempt}"
        writer = df.write.mode("errorifexists").format(file_format).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(data_path)
        written = self.spark.read.schema(df.schema).format(file_format).options(**(options or {})).load(data_path)
        if check is not None:
            check(written)
        # Counting a Parquet table reads only its footers.
        count = written.count()
        kept, condition = keep or ([], None)
        for path in kept:
            count += self.spark.read.schema(df.schema).parquet(path).where(condition).count()
        record = {"table": table, "version": version, "path": data_path, "row_count": int(count), "kept": kept, "kept_rows": condition}
        self.spark.createDataFrame([record], self._LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.log_path}/{_segment(version)}/{table}-{attempt}"
        )
        self._known[(version, table)] = record
        return record

    def read(self, version: str, table: str, schema: T.StructType) -> DataFrame:
        """The committed table of `version`, in `schema` column order."""
        record = self.commit_record(version, table)
        if record is None:
            self.records()
            record = self._known.get((version, table))
        if record is None:
            raise FileNotFoundError(f"table {table!r} has no committed version {version!r} in {self.root}")
        # A partitioned table without rows has no files to take a schema from.
        if not record["row_count"]:
            return empty(self.spark, schema)
        rows = self._read_path(record["path"], schema)
        for path in record["kept"] or []:
            rows = rows.unionByName(self._read_path(path, schema).where(record["kept_rows"]))
        return rows

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest version of a table that is replaced as a whole; empty before the first."""
        record = self.latest(table)
        return self.read(record["version"], table, schema) if record else empty(self.spark, schema)

    def read_all(self, table: str, schema: T.StructType, prefix: str = "") -> DataFrame:
        """The union of every committed version of `table` whose version starts with `prefix`."""
        paths = [r["path"] for r in self.records(table) if r["version"].startswith(prefix) and r["row_count"] > 0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self._read_path(paths, schema)

    def _read_path(self, path: str | list[str], schema: T.StructType) -> DataFrame:
        paths = [path] if isinstance(path, str) else path
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
