"""Temporal operators over versioned and interval data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.functions import ntz_literal, rounded_seconds_between


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a type-2 history (`is_current` true)."""
    return history.where(F.col("is_current"))


def as_of(history: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """Versions valid at `moment`: `valid_from <= moment < coalesce(valid_to, +inf)`."""
    m = ntz_literal(moment)
    return history.where((F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))))


def valid_intervals(df: DataFrame, start: str = "rental_start", end: str = "rental_end") -> DataFrame:
    """Rows whose interval has both ends and `end > start` (NULL ends drop out)."""
    return df.where(F.col(end) > F.col(start))


def day_span(start: Column, end: Column) -> Column:
    """Calendar days touched by `[start, end)`: date(start) .. date(end - 1 second).

    An interval ending exactly at midnight does not touch the new day; when the last
    day falls before the first, the array is empty.
    """
    d0 = start.cast("date")
    d1 = F.timestamp_add("SECOND", F.lit(-1), end).cast("date")
    return F.when(d1 >= d0, F.sequence(d0, d1)).otherwise(F.array().cast("array<date>"))


def expand_days(df: DataFrame, start: str = "rental_start", end: str = "rental_end", out: str = "usage_date") -> DataFrame:
    """One row per calendar day touched by each row's interval (see `day_span`)."""
    return df.withColumn(out, F.explode(day_span(F.col(start), F.col(end))))


def previous_version(
    history: DataFrame, keys: list[str], order_by: str, columns: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Each version with `columns` (and `order_by`) of the version before it of the same key."""
    w = Window.partitionBy(*keys).orderBy(order_by)
    out = history
    for c in [order_by, *columns]:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    return out


def count_by_day(df: DataFrame, keys: list[str], out: str = "rentals_cnt") -> DataFrame:
    """Rows per `keys` (for example usage_date, car_id, plate), aggregated map-side first."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def transitions(
    history: DataFrame,
    key: str = "id",
    order_by: str = "valid_from",
    state: str = "status_id",
) -> DataFrame:
    """Versions whose `state` differs from a non-NULL predecessor's.

    Per `key`, versions are ordered by `order_by`. The first version never gives a
    row; A -> NULL does, NULL -> B does not. Returns key, change_ts (the version's
    `order_by`), from_state, to_state and dwell_seconds (seconds since the
    predecessor, rounded half up).
    """
    w = Window.partitionBy(key).orderBy(order_by)
    prev_state = F.lag(state).over(w)
    prev_ts = F.lag(order_by).over(w)
    with_prev = history.select(
        F.col(key), F.col(order_by), F.col(state), prev_state.alias("_prev_state"), prev_ts.alias("_prev_ts")
    )
    changes = with_prev.where(F.col("_prev_state").isNotNull() & ~F.col(state).eqNullSafe(F.col("_prev_state")))
    return changes.select(
        F.col(key).alias("lead_id"),
        F.col(order_by).alias("change_ts"),
        F.col("_prev_state").alias("from_status_id"),
        F.col(state).alias("to_status_id"),
        rounded_seconds_between(F.col("_prev_ts"), F.col(order_by)).alias("dwell_seconds"),
    )


def holders_over_time(history: DataFrame, value: str) -> DataFrame:
    """Which id holds each `value` at every moment: (value, since, until, holder, holders).

    A version holds from its `valid_from` until the next one of its id, the last one for
    good. The periods of a value cover all time: `since` is NULL in the first, `until` in the
    last. `holder` is NULL where nobody or several ids hold the value; NULL and '' are no
    values. Arrivals and departures are summed along each value's timeline, so versions
    never meet in pairs.
    """
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    versions = history.select("id", value, "valid_from", following.alias("next_from")).where(F.col(value) != "")
    moves = F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("next_from").alias("at"), F.lit(-1).alias("sign")),
    )
    events = versions.select(value, "id", F.explode(moves).alias("move")).where("move.at is not null")
    # While one id holds the value, the sum of its holders' ids is that id.
    ids = F.sum(F.col("id").cast("decimal(20,0)") * F.col("move.sign"))
    changes = events.groupBy(value, F.col("move.at").alias("at")).agg(F.sum("move.sign").alias("n"), ids.alias("ids")).where("n != 0 or ids != 0")
    timeline = Window.partitionBy(value).orderBy("at")
    running = changes.select(
        value, "at", F.lag("at").over(timeline).alias("before"), F.lead("at").over(timeline).alias("after"), F.sum("n").over(timeline).alias("n"), F.sum("ids").over(timeline).alias("ids")
    )
    holder = F.when(F.col("n") == 1, F.col("ids").cast("bigint"))
    period = F.struct(F.col("at").alias("since"), F.col("after").alias("until"), holder.alias("holder"), F.col("n").alias("holders"))
    never = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("since"), F.col("at").alias("until"), F.lit(None).cast("bigint").alias("holder"), F.lit(0).cast("bigint").alias("holders")
    )
    periods = F.when(F.col("before").isNull(), F.array(never, period)).otherwise(F.array(period))
    return running.select(value, F.explode(periods).alias("period")).select(value, "period.*")


def lookup_over_time(df: DataFrame, history: DataFrame, value: str, out: str, what: str = "lookup") -> DataFrame:
    """Splits the periods (since, until) of `df` where the holder of their `value` changes, and adds it as `out`.

    A period in which nobody holds the value gets NULL; one in which several ids do fails the job.
    """
    held = holders_over_time(history, value)
    held = held.select(*[F.col(c).alias(f"_{c}") for c in held.columns])
    until, since = F.col("until"), F.col("since")
    meets = (F.col("_until").isNull() | (since < F.col("_until"))) & (F.col("_since").isNull() | until.isNull() | (F.col("_since") < until))
    joined = df.join(held, (F.col(value) == F.col(f"_{value}")) & meets, "left")
    several = F.when(F.col("_holders") > 1, F.raise_error(F.concat(F.lit(f"{what}: several ids hold at one moment: "), F.col(f"_{value}"))))
    rest = [c for c in df.columns if c not in ("since", "until")]
    return joined.select(
        *rest, F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until"), F.coalesce(several.cast("bigint"), F.col("_holder")).alias(out)
    )


def merged_periods(df: DataFrame, key: str, state: list[str]) -> DataFrame:
    """Joins consecutive periods (since, until) of a key with equal `state`, NULL being a value.

    The periods of a key must follow each other without gap, the last one with `until` NULL.
    """
    timeline = Window.partitionBy(key).orderBy("since")
    now = F.struct(*state)
    begins = df.select(key, "since", *state, F.lag(now).over(timeline).alias("_before")).where(~now.eqNullSafe(F.col("_before")))
    return begins.select(key, "since", F.lead("since").over(timeline).alias("until"), *state)
