"""Scalar column builders.

Every function returns a `Column` made of built-in expressions, so the work stays
inside whole-stage code generation. Times are `TIMESTAMP_NTZ` (UTC wall clock)
and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# White space of any kind, no-break spaces included.
WHITE_SPACE = r"[\s\p{Z}]+"
_INT_PATTERN = r"^[+-]?[0-9]+$"
# Largest epoch-second magnitude that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def custom_field(bag: Column, field_id: int) -> Column:
    """Text of the first value of the last bag entry with `field_id`, or NULL.

    The bag is an array of `{field_id, values: [{value}]}`. A repeated id takes its
    last occurrence; only the first entry of `values` is read; a NULL bag, an absent
    id or an empty `values` list gives NULL.
    """
    last = F.try_element_at(F.filter(bag, lambda e: e["field_id"] == F.lit(field_id)), F.lit(-1))
    return F.get(last["values"], 0)["value"]


def integer_text(text: Column) -> Column:
    """The 64-bit integer written in `text` (optionally signed digits), else NULL."""
    return F.when(text.rlike(_INT_PATTERN), text.try_cast("bigint"))


def ts_from_epoch_seconds(seconds: Column) -> Column:
    """UTC wall-clock `TIMESTAMP_NTZ` for a count of epoch seconds ; NULL for NULL
    and for times that a timestamp cannot hold."""
    safe = F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    return F.timestamp_add("SECOND", safe, F.expr(_EPOCH_NTZ))


def date_from_epoch_seconds(seconds: Column, lo: str = "1900-01-01", hi: str = "2100-12-31") -> Column:
    """UTC calendar date of epoch seconds (negative allowed); NULL outside [lo, hi]."""
    epoch = dt.date(1970, 1, 1)
    lo_days = (dt.date.fromisoformat(lo) - epoch).days
    hi_days = (dt.date.fromisoformat(hi) - epoch).days
    # Limited before any arithmetic, which the largest 64-bit numbers would overflow.
    safe = F.when(seconds.between(lo_days * 86400, hi_days * 86400 + 86399), seconds)
    return F.date_add(F.lit(epoch), _floor_div(safe, 86400).cast("int"))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time, whatever the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def load_stamp(extract_date: Column, hour: int = 3) -> Column:
    """The load time of an extract: `hour`:00 UTC on its extract date, as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", F.lit(hour), extract_date.cast("timestamp_ntz"))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(c.cast("date"), "month")


def sentinel_for(data_type: T.DataType) -> Column | None:
    """Stand-in for NULL when comparing history versions: '' for text, -1 for numbers,
    1900-01-01 for dates and the Unix epoch for timestamps."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(-1).cast(data_type)
    if isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.lit(-1).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.lit(dt.date(1900, 1, 1))
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.expr(_EPOCH_NTZ).cast(data_type)
    return None


def differs_with_sentinel(a: Column, b: Column, sentinel: Column | None) -> Column:
    """True when `a` and `b` differ after replacing NULL by `sentinel` (null-safe if None)."""
    if sentinel is None:
        return differs_null_safe(a, b)
    return F.coalesce(a, sentinel) != F.coalesce(b, sentinel)


def differs_null_safe(a: Column, b: Column) -> Column:
    """`a IS DISTINCT FROM b`: NULL versus a value differs, NULL versus NULL does not."""
    return ~a.eqNullSafe(b)


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, read from its wall-clock
    fields. Unlike `timestamp_diff`, this never consults the session time zone, so a
    wall-clock time that a zone skips (a daylight-saving gap) still counts exactly."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from `start` to `end` (TIMESTAMP_NTZ), independent of the session zone."""
    return wall_micros(end) - wall_micros(start)


def rounded_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, rounded to nearest with halves up (BIGINT)."""
    micros = micros_between(start, end) + F.lit(500000)
    return _floor_div(micros, 1000000)


def _floor_div(a: Column, n: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    whole = (a - F.pmod(a, F.lit(n))).cast("decimal(38,0)")
    return (whole / F.lit(n).cast("decimal(38,0)")).cast("bigint")
