"""Dimension lookups that never fan out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_unique(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    take: dict[str, str],
    blank_matches: bool = False,
    what: str = "lookup",
) -> DataFrame:
    """Left lookup of `take` columns (dim column -> output name) by `left_key = dim_key`.

    A row of `df` whose key matches several dimension rows fails the job. NULL keys
    never match; '' matches only when `blank_matches`. The dimension's keys are checked
    once: if none repeats, it is joined as it is, so that adaptive execution can split a hot
    key's rows; else it is first reduced to one row per key with a count.
    """
    keyed = dim.where(F.col(dim_key).isNotNull())
    if not blank_matches and isinstance(dim.schema[dim_key].dataType, T.StringType):
        keyed = keyed.where(F.col(dim_key) != F.lit(""))
    values = {c: f"_lk_{c}" for c in take}
    repeated = keyed.groupBy(dim_key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        found = keyed.select(F.col(dim_key).alias("_lk"), *[F.col(c).alias(name) for c, name in values.items()])
        joined = df.join(found, df[left_key] == found["_lk"], "left")
        return joined.select(*df.columns, *[F.col(values[c]).alias(name) for c, name in take.items()])
    reduced = keyed.groupBy(F.col(dim_key).alias("_lk")).agg(
        F.count(F.lit(1)).alias("_lk_n"), *[F.first(F.col(c)).alias(name) for c, name in values.items()]
    )
    joined = df.join(reduced, df[left_key] == reduced["_lk"], "left")
    guard = F.when(
        F.col("_lk_n") > 1,
        F.raise_error(F.concat(F.lit(f"{what}: key matches several rows: "), F.col("_lk").cast("string"))),
    )
    out = joined
    for c, name in take.items():
        col = F.col(f"_lk_{c}")
        out = out.withColumn(name, F.coalesce(guard.cast(joined.schema[f"_lk_{c}"].dataType), col))
    return out.drop("_lk", "_lk_n", *[f"_lk_{c}" for c in take])


def match_all(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: dict[str, str]) -> DataFrame:
    """Inner equi-join keeping every dimension match (a shared key credits each row)."""
    d = dim.select(F.col(dim_key).alias("_mk"), *[F.col(c).alias(n) for c, n in take.items()])
    return df.join(d, df[left_key] == d["_mk"], "inner").drop("_mk")


def lookup_nonblank(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: dict[str, str], what: str = "lookup") -> DataFrame:
    """Left lookup where a NULL or '' key never matches (plates, licenses)."""
    return lookup_unique(df, dim, left_key, dim_key, take, blank_matches=False, what=what)


def lookup_left(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: dict[str, str], what: str = "lookup") -> DataFrame:
    """Plain left lookup (only NULL never matches), used for status names."""
    return lookup_unique(df, dim, left_key, dim_key, take, blank_matches=True, what=what)


def lookup_inner(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: dict[str, str]) -> DataFrame:
    """Inner lookup that drops unknown keys and credits every matching row ('' matches '')."""
    return match_all(df, dim.where(F.col(dim_key).isNotNull()), left_key, dim_key, take)
