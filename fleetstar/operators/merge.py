"""Keyed merge operators.

All operators compute the next state of a table as a DataFrame (no row-level
writes): the caller writes the result to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.functions import differs_null_safe, differs_with_sentinel, ntz_literal, sentinel_for


def _ts(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return ntz_literal(value)


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column]) -> DataFrame:
    """The first row of each key by `order_by` (ties broken by later columns of `order_by`).

    Planned as a window `row_number() = 1`, which Spark evaluates with a partial
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fail_on_duplicate_keys(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """`df` unchanged, but the job fails if any key occurs twice or is NULL.

    The check runs inside the plan (`raise_error` on a column that is kept), so it
    costs one shuffle on the key and no separate job.
    """
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    guard = (
        F.when(n > 1, F.raise_error(F.concat(F.lit(f"duplicate key in {what}: "), F.to_json(F.struct(*keys)))))
        .when(null_key, F.raise_error(F.lit(f"NULL key in {what}")))
        .otherwise(F.lit(None))
    )
    first = keys[0]
    return df.withColumn(first, F.coalesce(guard.cast(df.schema[first].dataType), F.col(first)))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `batch` whose key is not in `target`, appended to `target`.

    `batch` must already hold one row per key (see `first_per_key`); rows already
    in `target` never change.
    """
    new = batch.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(new.select(*target.columns))


def scd2_merge(
    history: DataFrame,
    source: DataFrame,
    keys: list[str],
    tracked: list[str],
    run_ts: dt.datetime | str | Column,
    sentinels: bool = True,
) -> DataFrame:
    """Apply a source snapshot to a type-2 history in one pass.

    For a source key whose current version differs in a tracked column, that version
    is closed (`valid_to = run_ts`, `is_current = false`, `load_date` kept) and a new
    one opens. A source key with no current version opens one. New versions carry
    `valid_from = load_date = run_ts`, `valid_to = NULL`, `is_current = true`.
    Everything else is unchanged; keys absent from the source stay open.

    Differences are judged after replacing NULL by a per-type sentinel when
    `sentinels` is true ('' text, -1 numbers, 1900-01-01 dates, epoch timestamps),
    otherwise null-safely. The job fails if a change arrives at or before the
    current version's `valid_from`.

    The plan is one full outer join of current versions with the source; each
    joined row yields one or two versions, and closed versions pass straight through.
    """
    run = _ts(run_ts)
    cols = history.columns
    attrs = [c for c in cols if c not in set(keys) | {"valid_from", "valid_to", "is_current", "load_date"}]
    is_current = F.col("is_current")
    closed = history.where(~is_current | is_current.isNull())
    current = history.where(is_current)

    src = source.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs]).withColumn("_s_present", F.lit(True))
    joined = current.withColumn("_h_present", F.lit(True)).join(src, on=keys, how="full_outer")

    schema = dict((f.name, f.dataType) for f in history.schema.fields)
    changed = F.lit(False)
    for a in tracked:
        s = sentinel_for(schema[a]) if sentinels else None
        changed = changed | differs_with_sentinel(F.col(a), F.col(f"_s_{a}"), s)
    has_h = F.col("_h_present").isNotNull()
    has_s = F.col("_s_present").isNotNull()
    is_change = has_h & has_s & changed
    guard = F.when(
        is_change & (F.col("valid_from") >= run),
        F.raise_error(F.lit("a change arrived at or before the current version's valid_from")),
    )

    def version(prefix: str, valid_from: Column, valid_to: Column, current_flag: Column, load: Column) -> Column:
        fields = [F.col(k).alias(k) for k in keys]
        fields += [F.col(f"{prefix}{a}").alias(a) for a in attrs]
        fields += [
            valid_from.alias("valid_from"),
            valid_to.cast("timestamp_ntz").alias("valid_to"),
            current_flag.alias("is_current"),
            load.alias("load_date"),
        ]
        return F.struct(*fields)

    kept_or_closed = F.when(
        has_h,
        version(
            "",
            F.col("valid_from"),
            F.when(is_change, run).otherwise(F.col("valid_to")),
            F.when(is_change, F.lit(False)).otherwise(F.col("is_current")),
            F.coalesce(guard.cast("timestamp_ntz"), F.col("load_date")),
        ),
    )
    opened = F.when(
        has_s & (~has_h | changed), version("_s_", run, F.lit(None), F.lit(True), run)
    )
    versions = joined.select(F.explode(F.filter(F.array(kept_or_closed, opened), lambda v: v.isNotNull())).alias("v"))
    merged = versions.select("v.*")
    return closed.select(*cols).unionByName(merged.select(*cols))


def upsert_if_changed(
    target: DataFrame, source: DataFrame, keys: list[str], run_ts: dt.datetime | str | Column, what: str = "source", outcome: str | None = None
) -> DataFrame:
    """Type-1 upsert that touches a row only when a value really changed.

    New keys are inserted with `load_date = run_ts`. A matched key takes the source
    values and `load_date = run_ts` only if some non-key column differs null-safely
    (NULL versus '' differs). Other target rows stay as they were. The job fails on
    a duplicate or NULL key in `source`. With `outcome`, a column of that name says
    what became of each row: inserted, updated or unchanged.
    """
    run = _ts(run_ts)
    cols = target.columns
    attrs = [c for c in cols if c not in set(keys) and c != "load_date"]
    src = fail_on_duplicate_keys(source.select(*keys, *attrs), keys, what)
    src = src.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs]).withColumn("_s_present", F.lit(True))
    joined = target.withColumn("_t_present", F.lit(True)).join(src, on=keys, how="full_outer")
    changed = F.lit(False)
    for a in attrs:
        changed = changed | differs_null_safe(F.col(a), F.col(f"_s_{a}"))
    take_source = F.col("_s_present").isNotNull() & (F.col("_t_present").isNull() | changed)
    out = [F.col(k) for k in keys]
    out += [F.when(take_source, F.col(f"_s_{a}")).otherwise(F.col(a)).alias(a) for a in attrs]
    out.append(F.when(take_source, run).otherwise(F.col("load_date")).alias("load_date"))
    if outcome:
        out.append(F.when(~take_source, "unchanged").when(F.col("_t_present").isNull(), "inserted").otherwise("updated").alias(outcome))
    return joined.select(*out).select(*cols, *([outcome] if outcome else []))


def change_set(
    current: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], sentinels: bool = True
) -> DataFrame:
    """Classify each key of `current` or `source` as new, changed, unchanged or absent.

    Returns keys, change_kind and changed_columns (differing tracked columns in
    `tracked` order, empty unless 'changed'). Differences use the same rule as
    `scd2_merge`.
    """
    schema = dict((f.name, f.dataType) for f in current.schema.fields)
    cur = current.select(*keys, *tracked).withColumn("_c", F.lit(True))
    src = source.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in tracked]).withColumn("_s", F.lit(True))
    joined = cur.join(src, on=keys, how="full_outer")
    flags = F.array(
        *[
            F.when(differs_with_sentinel(F.col(a), F.col(f"_s_{a}"), sentinel_for(schema[a]) if sentinels else None), F.lit(a))
            for a in tracked
        ]
    )
    diff = F.filter(flags, lambda x: x.isNotNull())
    both = F.col("_c").isNotNull() & F.col("_s").isNotNull()
    kind = (
        F.when(F.col("_c").isNull(), F.lit("new"))
        .when(F.col("_s").isNull(), F.lit("absent"))
        .when(F.size(diff) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        *keys,
        kind.alias("change_kind"),
        F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


# ---------------------------------------------------------------- the type-2 merge in steps
#
# `scd2_merge` does the whole merge in one join. The steps below state the same merge
# as separate operators (find changed keys, close their versions, open new ones),
# for callers that need one step alone, such as a change report or a backfill.


def _changed_condition(history: DataFrame, tracked: list[str], sentinels: bool, src_prefix: str) -> Column:
    schema = dict((f.name, f.dataType) for f in history.schema.fields)
    changed = F.lit(False)
    for a in tracked:
        s = sentinel_for(schema[a]) if sentinels else None
        changed = changed | differs_with_sentinel(F.col(a), F.col(f"{src_prefix}{a}"), s)
    return changed


def match_current(history: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows joined to the current version of their key (inner join).

    Source attributes are prefixed with `_s_`; history columns keep their names.
    """
    attrs = [c for c in source.columns if c not in keys]
    src = source.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in attrs])
    return history.where(F.col("is_current")).join(src, on=keys, how="inner")


def new_keys(history: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key has no current version (anti join)."""
    return source.join(history.where(F.col("is_current")).select(*keys), on=keys, how="left_anti")


def detect_changes(
    history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], sentinels: bool = True
) -> DataFrame:
    """(keys, valid_from) of current versions that differ from the source in a tracked column."""
    matched = match_current(history, source.select(*keys, *tracked), keys)
    return matched.where(_changed_condition(history, tracked, sentinels, "_s_")).select(*keys, "valid_from")


def close_versions(history: DataFrame, changed: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """History with the versions in `changed` (keys, valid_from) closed at `run_ts`;
    `load_date` is kept."""
    run = _ts(run_ts)
    hit = changed.select(*keys, "valid_from").withColumn("_close", F.lit(True))
    joined = history.join(hit, on=[*keys, "valid_from"], how="left")
    closing = F.coalesce(F.col("_close"), F.lit(False))
    return joined.select(
        *[
            F.when(closing, run).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in history.columns
        ]
    )


def open_versions(history: DataFrame, source: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """History plus an open version for every source key without a current version."""
    run = _ts(run_ts)
    opened = new_keys(history, source, keys).select(
        *[c for c in source.columns],
        run.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        run.alias("load_date"),
    )
    return history.unionByName(opened.select(*history.columns))


def union_new_and_changed(
    history: DataFrame, source: DataFrame, keys: list[str], tracked: list[str], sentinels: bool = True
) -> DataFrame:
    """Source rows that need a new version: keys without a current version, plus keys
    whose current version differs (judged on the history before any closing)."""
    changed = detect_changes(history, source, keys, tracked, sentinels).select(*keys)
    return new_keys(history, source, keys).unionByName(source.join(changed, on=keys, how="left_semi"))
