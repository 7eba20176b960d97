"""JSON Lines snapshots of parsed records.

Snapshots keep every column with explicit nulls, ISO-8601 dates and timestamps
with microseconds, and unescaped non-ASCII text, so a read with the same explicit
schema returns the rows exactly. JSON Lines splits across tasks on read and write.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetstar.sources.tables import TableStore

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NAME = "snapshot"
_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": TS_FORMAT,
    "encoding": "UTF-8",
}


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Write `df` to the folder `path` as JSON Lines, in place of any snapshot written there before.

    Readers see the earlier snapshot until the new one is complete. Files of earlier ones
    stay in the folder; nothing is deleted.
    """
    store = TableStore(df.sparkSession, path)
    store.write(df, f"{time.time_ns():020d}", _NAME, file_format="json", options=_OPTIONS)


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the newest snapshot in `path` back with an explicit schema (no inference)."""
    record = TableStore(spark, path).latest(_NAME)
    if record is None:
        raise FileNotFoundError(f"no snapshot in {path}")
    return spark.read.schema(schema).options(**_OPTIONS).option("mode", "FAILFAST").json(record["path"])
