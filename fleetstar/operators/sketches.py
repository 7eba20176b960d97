"""Mergeable sketches for one-pass approximate answers."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def heavy_hitters(df: DataFrame, item: str, counters: int) -> DataFrame:
    """Misra-Gries summary of `item`: (item, est) with est <= true count.

    Each task keeps at most `counters` counters over its rows (vectorised over
    Arrow batches); summaries are merged by summing per item. For every item the
    estimate undercounts by at most N / (counters + 1), N the number of rows, and
    every item with more than N / (counters + 1) rows is present. The row with a
    NULL item carries N itself, so one pass gives both. Rows whose item is NULL
    are not counted.
    """
    k = int(counters)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf[item].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        items = list(summary.index.astype(str)) + [None]
        yield pd.DataFrame({item: items, "est": list(summary.values.astype("int64")) + [total]})

    schema = f"{item} string, est long"
    partial = df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarize, schema)
    return partial.groupBy(item).agg(F.sum("est").alias("est"))
