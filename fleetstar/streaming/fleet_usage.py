"""Continuous daily fleet usage from a stream of lead versions.

Versions arrive in any order. The stream keeps the rental window of every lead's latest
version by valid_from as an aggregate in the checkpointed state store, and a batch
writes the windows of the leads that it touched. What was last written for a lead
replaces its earlier windows, so their days stop counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.plans.warehouse import fleet_usage
from fleetstar.streaming.common import read_landing, read_per_lead, run_per_lead

_TABLE = "rental_windows"
_WINDOW = S.struct("id bigint, plate string, rental_start timestamp_ntz, rental_end timestamp_ntz")


def latest_windows(versions: DataFrame) -> DataFrame:
    """(id, plate, rental_start, rental_end) of every lead's latest version, from a stream or a table."""
    window = F.struct("valid_from", *_WINDOW.fieldNames()[1:])
    return versions.groupBy("id").agg(F.max(window).alias("_latest")).select("id", "_latest.*").drop("valid_from")


def run_fleet_usage(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every lead-version file landed so far (available-now), then stop."""
    run_per_lead(latest_windows(read_landing(spark, landing_dir, S.LEADS_HIST, files_per_batch)), out_dir, _TABLE)


def read_usage(spark: SparkSession, out_dir: str, cars: DataFrame) -> DataFrame:
    """(usage_date, car_id, plate, rentals_cnt, is_rented) of the windows as of the last batch and current cars."""
    windows = read_per_lead(spark, out_dir, _TABLE, _WINDOW).withColumn("is_current", F.lit(True))
    return fleet_usage(windows, cars).withColumn("is_rented", F.lit(True))
