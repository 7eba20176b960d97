"""Interval and ranking operators that stay distributed when one entity is hot.

Running sums and maxima along an entity's timeline are computed in two levels:
a per-(entity, time bucket) summary gets a prefix over the entity's buckets (a
small table), and only the rows of one bucket are ordered together. No step
sorts a whole entity in one task. Overlapping pairs are produced without
comparing all pairs of an entity: in start order, the partners of an interval
form a contiguous run of ranks, which is enumerated directly and joined back by
(entity, rank).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstar.functions import wall_micros

# Width of the time buckets that split an entity's timeline, in seconds.
BUCKET_SECONDS = 7 * 86400
# Width of the value buckets used to find exact order statistics.
VALUE_BUCKET = 3600



def time_bucket(ts: Column, width: int = BUCKET_SECONDS) -> Column:
    return F.floor(wall_micros(ts) / F.lit(width * 1_000_000)).cast("bigint")


def running_along(
    df: DataFrame,
    key: str,
    time_col: str,
    order_cols: list[str | Column],
    value: Column,
    how: str,
    inclusive: bool,
    out: str,
) -> DataFrame:
    """Add `out` = running `how` ('sum' or 'max') of `value` over rows of the same
    `key` that come before (and, if `inclusive`, at) each row in `order_cols` order.

    `order_cols` must start with `time_col`, whose time buckets split the work.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    tmp = df.withColumn("_b", time_bucket(F.col(time_col))).withColumn("_v", value)
    per_b = tmp.groupBy(key, "_b").agg(agg("_v").alias("_bv"))
    w_b = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_b.select(key, "_b", agg("_bv").over(w_b).alias("_pre"))
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(key, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    local = tmp.withColumn("_in", agg("_v").over(w_in)).join(prefix, [key, "_b"])
    if how == "sum":
        combined = F.coalesce(F.col("_pre"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        combined = F.greatest(F.col("_pre"), F.col("_in"))
    return local.withColumn(out, combined).drop("_b", "_v", "_pre", "_in")


def rank_along(df: DataFrame, key: str, time_col: str, tie_cols: list[str], out: str = "rank") -> DataFrame:
    """1-based rank of each row within `key` by (`time_col`, *tie_cols)."""
    return running_along(df, key, time_col, [time_col, *tie_cols], F.lit(1), "sum", True, out)


def overlapping_pairs(intervals: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Pairs of intervals of the same `key` that overlap (each starts strictly before
    the other ends). Returns key, item_a < item_b, overlap_start, overlap_end."""
    iv = intervals.select(key, item, start, end)
    ranked = rank_along(iv, key, start, [item], "_rank")
    # For each interval, how many intervals of its key start strictly before its end.
    events = iv.select(key, F.col(start).alias("_t"), F.lit(1).alias("_tie"), F.lit(1).alias("_ev"), F.lit(None).cast(iv.schema[item].dataType).alias("_q"))
    queries = iv.select(key, F.col(end).alias("_t"), F.lit(0).alias("_tie"), F.lit(0).alias("_ev"), F.col(item).alias("_q"))
    counted = running_along(events.unionByName(queries), key, "_t", ["_t", "_tie"], F.col("_ev"), "sum", True, "_n_before")
    reach = counted.where(F.col("_ev") == 0).select(key, F.col("_q").alias(item), F.col("_n_before").alias("_reach"))
    spans = ranked.join(reach, [key, item])
    partners = spans.where(F.col("_reach") > F.col("_rank")).select(
        key,
        F.col(item).alias("_i"),
        F.col(start).alias("_si"),
        F.col(end).alias("_ei"),
        F.explode(F.sequence(F.col("_rank") + 1, F.col("_reach"))).alias("_rank"),
    )
    pairs = partners.join(ranked, [key, "_rank"])
    return pairs.select(
        key,
        F.least(F.col("_i"), F.col(item)).alias(f"{item}_a"),
        F.greatest(F.col("_i"), F.col(item)).alias(f"{item}_b"),
        F.greatest(F.col("_si"), F.col(start)).alias("overlap_start"),
        F.least(F.col("_ei"), F.col(end)).alias("overlap_end"),
    )


def busy_periods(intervals: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Merge intervals of the same `key` that overlap or touch into busy periods:
    key, period (1-based, in time order), period_start, period_end."""
    iv = intervals.select(key, item, start, end)
    prev_max = running_along(iv, key, start, [start, item], F.col(end), "max", False, "_prev_end")
    flagged = prev_max.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), 1).otherwise(0)
    )
    numbered = running_along(flagged, key, start, [start, item], F.col("_new"), "sum", True, "period")
    return numbered.groupBy(key, "period").agg(
        F.min(start).alias("period_start"), F.max(end).alias("period_end")
    )


def gaps_between(periods: DataFrame, key: str) -> DataFrame:
    """Idle time between consecutive periods: key, idle_start, idle_end."""
    a = periods.select(key, (F.col("period") + 1).alias("period"), F.col("period_end").alias("idle_start"))
    b = periods.select(key, "period", F.col("period_start").alias("idle_end"))
    return a.join(b, [key, "period"]).select(key, "idle_start", "idle_end")


def kth_smallest(values: DataFrame, group: str, value: str, ranks: DataFrame, rank: str = "k") -> DataFrame:
    """Exact k-th smallest `value` per `group`, for k given per group in `ranks`.

    Values are first reduced to (group, value, count). Cumulative counts are taken
    over value buckets per group (a small table), then only the distinct values of
    the bucket holding rank k are ordered. Returns (group, kth).
    """
    freq = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    freq = freq.withColumn("_vb", F.floor(F.col(value) / F.lit(VALUE_BUCKET)).cast("bigint"))
    coarse = freq.groupBy(group, "_vb").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(group).orderBy("_vb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.withColumn("_cum", F.sum("_bc").over(w)).withColumn("_before", F.col("_cum") - F.col("_bc"))
    target = coarse.join(ranks.select(group, F.col(rank).alias("_k")), group).where(
        (F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))
    )
    inside = freq.join(target.select(group, "_vb", "_before", "_k"), [group, "_vb"])
    w2 = Window.partitionBy(group, "_vb").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_run", F.col("_before") + F.sum("_c").over(w2))
    hit = inside.where((F.col("_run") >= F.col("_k")) & (F.col("_run") - F.col("_c") < F.col("_k")))
    return hit.select(group, F.col(value).alias("kth"))
