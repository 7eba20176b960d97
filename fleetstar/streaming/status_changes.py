"""Continuous status changes from lead versions that may arrive out of order.

The stream keeps every lead's known versions (valid_from and status) as an aggregate in
the checkpointed state store. A batch writes the changes of the leads that it touched
anew, so a late version also mends the rows that it made wrong. The current set of
changes is what was last written for each lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar import schemas as S
from fleetstar.functions import rounded_seconds_between
from fleetstar.streaming.common import read_landing, read_per_lead, run_per_lead

_TABLE = "status_changes"
_CHANGE = T.ArrayType(S.struct("change_ts timestamp_ntz, from_status_id bigint, to_status_id bigint, dwell_seconds bigint"))
_CHANGES = S.struct("id bigint").add("changes", _CHANGE)


def _changes(versions: Column) -> Column:
    """Changes between neighbours of an array of versions, as `temporal.transitions` defines them."""
    ordered = F.sort_array(versions)

    def change(version: Column, place: Column) -> Column:
        before = F.get(ordered, place)
        return F.struct(
            version["valid_from"].alias("change_ts"),
            before["status_id"].alias("from_status_id"),
            version["status_id"].alias("to_status_id"),
            rounded_seconds_between(before["valid_from"], version["valid_from"]).alias("dwell_seconds"),
        )

    pairs = F.transform(F.slice(ordered, F.lit(2), F.size(ordered)), change)
    return F.filter(pairs, lambda c: c["from_status_id"].isNotNull() & ~c["from_status_id"].eqNullSafe(c["to_status_id"]))


def changes_by_lead(versions: DataFrame) -> DataFrame:
    """(id, changes) of every lead, from a stream or a table of lead versions."""
    known = versions.groupBy("id").agg(F.collect_set(F.struct("valid_from", "status_id")).alias("versions"))
    return known.select("id", _changes(F.col("versions")).cast(_CHANGE).alias("changes"))


def run_status_changes(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = 1) -> None:
    """Process every lead-version file landed so far (available-now), then stop."""
    run_per_lead(changes_by_lead(read_landing(spark, landing_dir, S.LEADS_HIST, files_per_batch)), out_dir, _TABLE)


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(lead_id, change_ts, from_status_id, to_status_id, dwell_seconds) as of the last batch."""
    leads = read_per_lead(spark, out_dir, _TABLE, _CHANGES)
    return leads.select(F.col("id").alias("lead_id"), F.explode("changes").alias("_change")).select("lead_id", "_change.*")
