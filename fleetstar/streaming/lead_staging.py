"""Continuous lead staging: the first valid record of each lead, exactly once.

Records are decoded and checked as in batch staging. The stream keeps the first valid
record of each lead by (extract_date, page, pos), and every rejected record, as an
aggregate in the checkpointed state store, with the times of the batches that first and
last brought it. A batch commits what it brought first. So a record delivered again
changes nothing, no batch reads what earlier ones wrote, and a batch repeated after a
restart finds its commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar import schemas as S
from fleetstar.functions import load_stamp
from fleetstar.plans.decode import decode_leads
from fleetstar.plans.staging import ENTITY_COLUMNS
from fleetstar.sources.tables import TableStore
from fleetstar.streaming.common import batch_version, read_landing, run_available

_STAGED = "stg_leads"
_QUARANTINE = "quarantine_leads"
_QUARANTINE_SCHEMA = S.struct("entity string, extract_date date, page int, pos int, id bigint")
_QUARANTINE_SCHEMA.add("reasons", T.ArrayType(T.StringType()))
_PLACE = ["extract_date", "page", "pos"]


def new_records(records: DataFrame) -> DataFrame:
    """Decoded records that no earlier batch of the stream brought: one per valid lead, and every rejected one."""
    decoded = decode_leads(records).withColumn("valid", (F.size("bad_fields") == 0) & F.col("id").isNotNull())
    # A valid record is known by its lead, a rejected one by its place and content.
    place = F.when(~F.col("valid"), F.struct(*_PLACE, "id", "bad_fields"))
    arrived = decoded.withColumn("_lead", F.when(F.col("valid"), F.col("id"))).withColumn("_place", place).withColumn("_at", F.current_timestamp())
    record = F.struct(*_PLACE, *ENTITY_COLUMNS["leads"], "bad_fields")
    known = arrived.groupBy("valid", "_lead", "_place").agg(F.min(record).alias("_first"), F.min("_at").alias("_since"), F.max("_at").alias("_until"))
    return known.where(F.col("_since") == F.col("_until")).select("valid", "_first.*")


class StreamingStaging:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.store = TableStore(spark, f"{out_dir.rstrip('/')}/store")

    def staged(self) -> DataFrame:
        return self.store.read_all(_STAGED, S.STG_LEADS, prefix="batch-")

    def quarantined(self) -> DataFrame:
        return self.store.read_all(_QUARANTINE, _QUARANTINE_SCHEMA, prefix="batch-")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        batch.persist()
        rejected = batch.where((~F.col("valid")) & (F.size("bad_fields") > 0))
        rejected = rejected.select(F.lit("leads").alias("entity"), *_PLACE, "id", F.col("bad_fields").alias("reasons"))
        self.store.write(rejected, version, _QUARANTINE)
        rows = batch.where("valid").select(*ENTITY_COLUMNS["leads"], load_stamp(F.col("extract_date"), S.LOAD_HOUR).alias("load_date"))
        self.store.write(rows, version, _STAGED)
        batch.unpersist()


def run_lead_staging(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every lead-record file landed so far (available-now), then stop.

    Progress lives in `out_dir/_checkpoints`; a later call resumes there.
    """
    job = StreamingStaging(spark, out_dir)
    query = (
        new_records(read_landing(spark, landing_dir, S.LEAD_RECORDS, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(job.on_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/staging")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staging table committed by the stream."""
    return StreamingStaging(spark, out_dir).staged()


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected records committed by the stream, each once."""
    return StreamingStaging(spark, out_dir).quarantined()
