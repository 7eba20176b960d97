"""Property checks of the scalar rules against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetstar.functions import rounded_seconds_between
from fleetstar.operators.temporal import day_span

BASE = dt.datetime(2025, 1, 1)
instants = st.integers(min_value=0, max_value=400 * 86400 * 1_000_000).map(lambda us: BASE + dt.timedelta(microseconds=us))


def python_days(start, end):
    last = (end - dt.timedelta(seconds=1)).date()
    first = start.date()
    n = (last - first).days
    return [first + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=30))
def test_day_span_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    got = [(r.s, r.e, r.days) for r in df.select("s", "e", day_span(F.col("s"), F.col("e")).alias("days")).collect()]
    for s, e, days in got:
        assert days == python_days(s, e)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(instants, st.integers(min_value=0, max_value=10**12)), min_size=1, max_size=30))
def test_rounded_seconds_half_up(spark, rows):
    pairs = [(a, a + dt.timedelta(microseconds=d)) for a, d in rows]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.n for r in df.select(rounded_seconds_between(F.col("a"), F.col("b")).alias("n")).collect()]
    want = [(d + 500_000) // 1_000_000 for _, d in rows]
    assert got == want
