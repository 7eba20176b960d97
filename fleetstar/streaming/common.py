"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstar.sources.tables import TableStore


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files landing anywhere under `landing_dir`, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {exc}")


def batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def run_per_lead(leads: DataFrame, out_dir: str, table: str) -> None:
    """Run a stream that aggregates by lead `id`; every batch commits the leads that it touched, whole.

    The aggregates live in the checkpointed state store. A batch repeated after a restart
    finds its commit and changes nothing.
    """
    store = TableStore(leads.sparkSession, f"{out_dir.rstrip('/')}/store")

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_version(batch_id), table)

    stream = leads.writeStream.outputMode("update").foreachBatch(commit).trigger(availableNow=True)
    run_available(stream.option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/{table}").start())


def read_per_lead(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """What `run_per_lead` committed last for every lead; `schema` starts with `id`."""
    written = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = TableStore(spark, f"{out_dir.rstrip('/')}/store").read_all(table, written, prefix="batch-")
    newest = rows.groupBy("id").agg(F.max_by(F.struct(*schema.fieldNames()[1:]), "batch").alias("_lead"))
    return newest.select("id", "_lead.*")
