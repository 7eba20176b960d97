"""Column expressions shared by the warehouse jobs. All are built-in Spark expressions."""

from fleetstar.functions.columns import (
    custom_field,
    date_from_epoch_seconds,
    differs_null_safe,
    differs_with_sentinel,
    integer_text,
    load_stamp,
    micros_between,
    month_start,
    ntz_literal,
    rounded_seconds_between,
    sentinel_for,
    ts_from_epoch_seconds,
    wall_micros,
)
