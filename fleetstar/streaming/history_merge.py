"""Continuous lead history: one type-2 merge per completed extract day.

Lead records stream in, extract dates in order. Each micro-batch is first committed
to a buffer (a no-op when the batch was already committed before a restart). An
extract day is complete once a later day has arrived, or when the caller closes
the input; each complete day is merged into the history exactly once, and each
day's history is committed whole under that day, so a restart never merges a day
twice and readers never see a half-written history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.plans.decode import decode_leads
from fleetstar.plans.history import HISTORY_PARTITIONING, merge_history, run_ts_for
from fleetstar.plans.staging import stage_first_seen
from fleetstar.sources.tables import TableStore
from fleetstar.streaming.common import batch_version, read_landing, run_available

_BUFFER = "buffered_records"
_HISTORY = "ods_leads_hist"


class StreamingHistory:
    def __init__(self, spark: SparkSession, out_dir: str, initial_history: DataFrame):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.store = TableStore(spark, f"{self.out_dir}/store")
        self.initial = initial_history

    # -- state
    def merged_days(self) -> list[dt.date]:
        recs = self.store.records(_HISTORY)
        return sorted(dt.date.fromisoformat(r["version"][4:]) for r in recs if r["version"].startswith("day-"))

    def buffered(self) -> DataFrame | None:
        """Records of days that are not merged yet, or None before the first record."""
        paths = [r["path"] for r in self.store.records(_BUFFER) if r["row_count"] > 0]
        if not paths:
            return None
        # Days arrive in order, so the files' own statistics let the scan pass over merged days.
        days = self.merged_days()
        rows = self.spark.read.parquet(*paths)
        return rows.where(F.col("extract_date") > F.lit(days[-1])) if days else rows

    def history(self) -> DataFrame:
        days = self.merged_days()
        if not days:
            return self.initial
        return self.store.read(f"day-{days[-1].isoformat()}", _HISTORY, S.LEADS_HIST)

    # -- steps
    def buffer_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(batch, batch_version(batch_id), _BUFFER)

    def merge_complete_days(self, through: dt.date | None = None) -> None:
        """Merge every buffered day that is complete: earlier than the latest day seen,
        or not later than `through` when the input is closed."""
        buffered = self.buffered()
        if buffered is None:
            return
        days = [r[0] for r in buffered.select("extract_date").distinct().orderBy("extract_date").collect()]
        if not days:
            return
        done = set(self.merged_days())
        last_seen = days[-1]
        for day in days:
            complete = day < last_seen or (through is not None and day <= through)
            if not complete or day in done:
                continue
            source = stage_first_seen(buffered.where(F.col("extract_date") == F.lit(day)), "leads")
            merged = merge_history(self.history(), source, "leads", run_ts_for(day))
            self.store.write(merged, f"day-{day.isoformat()}", _HISTORY, partition_by=HISTORY_PARTITIONING)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.buffer_batch(batch, batch_id)
        self.merge_complete_days()


def run_lead_history_merge(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    initial_history: DataFrame,
    close_through: dt.date | None = None,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Process every lead-record file landed so far, merging completed days; with
    `close_through`, days up to it are treated as complete once the input is drained.
    Returns the latest committed history."""
    job = StreamingHistory(spark, out_dir, initial_history)
    records = read_landing(spark, landing_dir, S.LEAD_RECORDS, files_per_batch)
    decoded = decode_leads(records)
    valid = decoded.where((F.size("bad_fields") == 0) & F.col("id").isNotNull())
    buffered = valid.withColumn("landing_seq", F.struct(F.lit("").alias("file"), F.lit(0).cast("bigint").alias("row")))
    query = (
        buffered.writeStream.foreachBatch(job.on_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/history")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    if close_through is not None:
        job.merge_complete_days(through=close_through)
    return job.history()
