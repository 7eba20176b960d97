"""Session helpers: recommended settings and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Rows that a file holds on average where narrow results are gathered in few files.
ROWS_PER_FILE = 20_000

# Settings the jobs are designed for. Adaptive execution re-plans joins at run time
# (broadcasting a side only once its measured size is under the threshold), splits
# skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced towards this size after each stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # A partition this much larger than the median (and above the threshold) is split.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # No broadcast is planned from file-size estimates; a join side is broadcast only
    # once adaptive execution has measured it under the adaptive threshold.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "fleetstar", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write and for lineage cuts.

    It is the cluster's `spark.checkpoint.dir`. Only when the session names none (a
    local run or a test) is a private folder created and registered as the
    checkpoint directory; on a cluster that would lose data, so a missing setting
    is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="fleetstar-state-")
        sc.setCheckpointDir(configured)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the state root for one job run."""
    return f"{state_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back (a reliable lineage cut).

    Used where one intermediate result feeds several branches of a plan, so it is
    computed once, and where iterative plans would otherwise grow without bound.
    """
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet to a fresh shared folder and read back.

    Unlike a checkpoint it also forgets what the planner derived about the rows, which
    otherwise grows with every step of a loop until planning takes longer than the work.
    """
    folder = new_run_folder(df.sparkSession, "steps")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_few_files(df: DataFrame, write: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """`df` written by `write`, in as many files as its rows need instead of one for every partition.

    For rows of a few ids and numbers, of which there may be very few: they are computed on all
    partitions, held on the executors' disks, counted and then written. Where the shared folder is
    a local one, every file also starts processes that set its permissions. There are two
    files at least, as Spark does all that follows on a single partition in one task.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        return write(held.coalesce(held.count() // ROWS_PER_FILE + 2))
    finally:
        held.unpersist()
