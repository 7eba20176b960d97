"""Mixes sources to target weights by Pareto order sampling, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar.llm.text import WORD, read_table, small_side
from fleetstar.session import checkpointed, in_few_files

# Most times that a document may be repeated, and source sizes relative to the input.
MOST_COPIES = 3
# Documents that one bucket of ranks holds at most on average; only buckets from the cut on are ordered.
BUCKET_DOCUMENTS = 5_000


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds to one row per source (source, weight, source_size) its target.

    The targets share the sum of all sizes by weight. None exceeds `most_copies` times
    its source's size; what is over is shared again by weight until no target is above.
    Going through sources by the share at which they fill up, a source is full when the
    share left for it and those after it reaches its limit.
    """
    limit = F.col("source_size") * most_copies
    everything = Window.partitionBy()
    by_limit = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    full = sizes.withColumn("_full", share * F.col("weight") >= limit)
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("_full"), limit).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0)).over(everything)
    target = F.when(F.col("_full"), limit.cast("double")).otherwise(left * F.col("weight") / open_weight)
    return full.withColumn("target", target).drop("_full")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Joins by source, null included; a small table of sources is broadcast, a large one shuffled."""
    return rows.join(small_side(sources), rows["source"].eqNullSafe(sources["_source"]), "left").drop("_source")


def _fill_gaps(spare: DataFrame, ends: DataFrame) -> DataFrame:
    """Documents (source, doc_id) of `spare` that fill what is due after the cut, the gap of `ends`.

    Goes down the ranks of every source and takes what fits. A step takes all buckets whose
    fitting documents fit together, and what fits of the next one, so few steps are needed.
    """
    units = spare.where(F.col("size") < 2 * F.col("gap")).groupBy("source", "bucket", "rank", "doc_id").agg(F.sum("size").alias("size"))
    units = in_few_files(units)
    gaps = ends.select("_source", "gap", (F.col("cut") - 1).alias("passed"))
    taken = units.select("source", "doc_id").limit(0)
    through = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ids = f"array<{units.schema['doc_id'].dataType.simpleString()}>"

    def take(so_far: Column, unit: Column) -> Column:
        more = F.struct((so_far["gap"] - unit["size"]).alias("gap"), F.concat(so_far["ids"], F.array(unit["doc_id"])).alias("ids"))
        return F.when(unit["size"] <= so_far["gap"], more).otherwise(so_far)

    while True:
        fitting = _with_source(units, gaps).where((F.col("bucket") > F.col("passed")) & (F.col("size") <= F.col("gap")))
        buckets = fitting.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
        buckets = buckets.withColumn("left", F.col("gap") - F.coalesce(F.sum("words").over(through), F.lit(0))).where("left > 0")
        buckets = in_few_files(buckets.select(F.col("source").alias("_from"), F.col("bucket").alias("_bucket"), "left", F.col("gap").alias("most")))
        if buckets.isEmpty():
            break
        reached = units.join(small_side(buckets), units["source"].eqNullSafe(buckets["_from"]) & (F.col("bucket") == F.col("_bucket"))).where("size <= most")
        ordered = reached.groupBy("source", "bucket").agg(F.first("left").alias("gap"), F.sort_array(F.collect_list(F.struct("rank", "doc_id", "size"))).alias("units"))
        step = in_few_files(ordered.select("source", "bucket", F.aggregate("units", F.struct("gap", F.array().cast(ids).alias("ids")), take).alias("_took")))
        taken = taken.unionByName(step.select("source", F.explode("_took.ids").alias("doc_id")))
        left = step.groupBy(F.col("source").alias("_from")).agg(F.min("_took.gap").alias("_left"), F.max("bucket").alias("_reached"))
        gaps = gaps.join(left, gaps["_source"].eqNullSafe(left["_from"]), "left")
        gaps = in_few_files(gaps.select("_source", F.coalesce("_left", "gap").alias("gap"), F.coalesce("_reached", "passed").alias("passed")))

    # One more document per source, if it brings the source nearer to its target.
    taken = in_few_files(taken)
    gone = taken.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"))
    rest = units.join(small_side(gone), units["source"].eqNullSafe(gone["_source"]) & units["doc_id"].eqNullSafe(gone["_id"]), "left_anti")
    miss = F.abs(F.col("gap") - F.col("size"))
    last = _with_source(rest, gaps).where(miss < F.col("gap")).groupBy("source").agg(F.min(F.struct(miss, "rank", "doc_id")).alias("_best"))
    return in_few_files(taken.unionByName(last.select("source", "_best.doc_id")))


def mix_sources(documents: DataFrame, weights: list[float], seed: int = 7, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes every document: doc_id, size, source, source_size, target, copies.

    `size` counts words. Sources in code point order, null last, get the given weights in
    turn. Every document of a source first gets the whole copies that all its documents
    are due. For the rest, documents are ranked by random odds divided by inclusion odds
    (Pareto order sampling) and taken in this order; one that exceeds the words still due
    is passed over. At the end one more document is taken if that brings the source nearer
    to its target, so no document left out could mend what a source misses.

    The random numbers derive from `doc_id` and `seed`, so reruns agree. Documents
    without words get no copies; repeated rows are sampled together; an empty table
    gives an empty mix. No step orders a whole source: sizes are summed by ranges of
    ranks, and only ranges are ordered in which documents are passed over.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = checkpointed(documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), "source", uniform.alias("u")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).withColumn("weight", F.array(*map(F.lit, weights))[turn % len(weights)])
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = source_targets(sizes, most_copies).withColumn("whole", F.least(F.floor(due + 1e-12), F.lit(most_copies))).withColumn("odds", F.greatest(due - F.col("whole"), F.lit(0.0)))
    sources = in_few_files(sources.select(F.col("source").alias("_source"), "source_size", "target", "whole", "odds", (F.col("odds") * F.col("source_size")).alias("wanted"), F.ceil(F.col("n") / BUCKET_DOCUMENTS).alias("buckets")))

    # Random odds over inclusion odds. Mapped to (0, 1), the quotient gives the ranges of ranks.
    quotient = (F.col("u") / (1 - F.col("u"))) / (F.col("odds") / (1 - F.col("odds")))
    ranked = _with_source(docs, sources).withColumn("rank", F.when(F.col("odds") > 0, quotient))
    ranked = ranked.withColumn("bucket", F.floor(F.col("u") * F.col("buckets") * 4))
    open_ = ranked.where((F.col("odds") > 0) & (F.col("size") > 0))

    through = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = open_.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("words").over(through), F.lit(0)))
    cuts = buckets.where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted")))
    cuts = in_few_files(cuts.select(F.col("source").alias("_source"), F.col("bucket").alias("cut"), "before", F.col("wanted").alias("due")))

    # The range at the cut is ordered; ranks are taken while their words still fit.
    at_cut = _with_source(open_, cuts).where(F.col("bucket") == F.col("cut"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"))
    ends = at_cut.withColumn("_end", F.col("before") + running).where(F.col("_end") <= F.col("wanted"))
    ends = ends.groupBy("source").agg(F.max("_end").alias("reached"), F.max(F.struct("rank", "doc_id")).alias("last"))
    ends = _with_source(cuts.withColumnRenamed("_source", "source"), ends.withColumnRenamed("source", "_source"))
    ends = in_few_files(ends.select(F.col("source").alias("_source"), "cut", (F.col("due") - F.coalesce("reached", "before")).alias("gap"), "last"))

    inside = (F.col("bucket") < F.col("cut")) | ((F.col("bucket") == F.col("cut")) & F.coalesce(F.struct("rank", "doc_id") <= F.col("last"), F.lit(False)))
    sampled = _with_source(ranked, ends).withColumn("inside", (F.col("odds") > 0) & F.coalesce(inside, F.lit(True)))

    chosen = _fill_gaps(sampled.where(~F.col("inside") & (F.col("odds") > 0) & (F.col("size") > 0)), ends)
    chosen = small_side(chosen.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"), F.lit(1).alias("_more")))
    mixed = sampled.join(chosen, sampled["source"].eqNullSafe(chosen["_source"]) & sampled["doc_id"].eqNullSafe(chosen["_id"]), "left")
    chosen = F.col("inside") | F.col("_more").isNotNull()
    copies = F.when(F.col("size") > 0, F.col("whole") + chosen.cast("long")).otherwise(0).cast("long")
    return mixed.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"))


def repeat_documents(documents: DataFrame, weights: list[float], seed: int = 7) -> DataFrame:
    """The mixed documents themselves, each row as often as the mix takes it."""
    copies = mix_sources(documents, weights, seed).where("copies > 0").select(F.col("doc_id").alias("id"), "copies").distinct()
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    taken = rows.join(copies, rows["doc_id"].eqNullSafe(copies["id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighing sources 1, 2, 3 in turn takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), [1.0, 2.0, 3.0])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
