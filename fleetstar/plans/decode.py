"""Decoding of catalog elements and lead records into typed entity columns.

Each decoder keeps one row per input row and adds `bad_fields`, the names of
values that could not be typed (in column order). Staging rejects rows with a
non-empty `bad_fields`; reports list them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import (
    custom_field,
    date_from_epoch_seconds,
    integer_text,
    ts_from_epoch_seconds,
)

_BAG = "custom_fields_values"


def _typed(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind == "int":
        return integer_text(raw).try_cast("int")
    if kind == "decimal":
        return raw.try_cast(S.DEC)
    if kind == "epoch_date":
        return date_from_epoch_seconds(integer_text(raw))
    if kind == "epoch_ts":
        return ts_from_epoch_seconds(integer_text(raw))
    raise ValueError(f"unknown field kind {kind!r}")


def _bad_fields(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    if not checks:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def _decode_bag(fields: list[tuple[str, int, str]], bag: str = _BAG) -> tuple[list[Column], list[tuple[str, Column]]]:
    cols, checks = [], []
    for name, field_id, kind in fields:
        raw = custom_field(F.col(bag), field_id)
        value = _typed(raw, kind)
        cols.append(value.alias(name))
        if kind != "text":
            checks.append((name, raw.isNotNull() & value.isNull()))
    return cols, checks


def pivot_custom_fields(df: DataFrame, fields: list[tuple[str, int, str]], bag: str = "custom_fields_values") -> DataFrame:
    """`df` with one typed column per (name, field_id, kind) read from the bag, plus
    bad_fields naming values that could not be typed. Kinds: text, int, decimal,
    epoch_date, epoch_ts."""
    cols, checks = _decode_bag(fields, bag)
    return df.select("*", *cols, _bad_fields(checks).alias("bad_fields"))


def _keep(df: DataFrame) -> list[str]:
    return [c for c in ("landing_seq",) if c in df.columns]


def decode_cars(elements: DataFrame) -> DataFrame:
    """Car catalog elements to: extract_date, page, pos, id, model, color, year, plate, vin,
    dailyrate, bad_fields. A year that is not an integer or a rate that is not a
    decimal number becomes NULL and is named in bad_fields."""
    cols, checks = _decode_bag(S.CAR_FIELDS)
    return elements.select(
        "extract_date", "page", "pos", "id", *cols, _bad_fields(checks).alias("bad_fields"), *_keep(elements)
    )


def decode_clients(elements: DataFrame) -> DataFrame:
    """Client catalog elements to typed client columns plus bad_fields. birth_date is the
    UTC date of integer epoch seconds within 1900-01-01..2100-12-31."""
    cols, checks = _decode_bag(S.CLIENT_FIELDS)
    return elements.select(
        "extract_date", "page", "pos", "id", *cols, _bad_fields(checks).alias("bad_fields"), *_keep(elements)
    )


def decode_leads(records: DataFrame, pipeline_id: int | None = S.RENTAL_PIPELINE_ID) -> DataFrame:
    """Lead records to typed lead columns plus bad_fields.

    Required fields status_id, created_at and updated_at are named when NULL or
    beyond what a timestamp holds; rental
    times are named when present but not an integer. With `pipeline_id` set, only
    that pipeline's records are decoded.
    """
    if pipeline_id is not None:
        records = records.where(F.col("pipeline_id") == F.lit(pipeline_id))
    cols, checks = _decode_bag(S.LEAD_FIELDS)
    times = {c: ts_from_epoch_seconds(F.col(c)) for c in ("created_at", "updated_at")}
    required = [("status_id", F.col("status_id").isNull()), *((c, value.isNull()) for c, value in times.items())]
    return records.select(
        "extract_date",
        "page",
        "pos",
        "id",
        "name",
        "status_id",
        *(value.alias(c) for c, value in times.items()),
        *cols,
        F.col("price").cast(S.DEC).alias("budget"),
        _bad_fields(required + checks).alias("bad_fields"),
        *_keep(records),
    )
