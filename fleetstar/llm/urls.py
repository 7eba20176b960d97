"""Judges URLs by rules and, where none fits, by what the link graph says of their host.

Trust spreads from hosts that rules allow along links; distrust spreads from hosts that
rules block against the links, since a host that links to blocked ones is suspect too.
Both are personalised PageRanks over edges between hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstar.llm.text import read_table, small_side
from fleetstar.session import checkpointed

DAMPING = 0.85
# The ranks are taken as final once no host's rank can still change by more than this.
TOLERANCE = 0.001
# A host is blocked once its distrust exceeds its trust by so much.
MOST_DISTRUST = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first `://` up to the path, A-Z lower-cased; empty for null or without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for null or without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds host, path, and the longest rule that fits with its verdict, both null if none does."""
    named = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return named.withColumn("_fit", fitting).withColumns({"rule": F.col("_fit.rule"), "verdict": F.col("_fit.verdict")}).drop("_fit")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: src, dst, links. Links inside a host say nothing of it."""
    linked = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^/?#"'\s>]+)"""), F.lit(1))
    edges = pages.select(F.col("host").alias("src"), F.explode(linked).alias("url")).withColumn("dst", host_of(F.col("url")))
    return edges.where("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that has any: host, trust, distrust.

    `seeds` has host, trust and distrust, each 0 to 1. A host passes its trust on to the
    hosts that it links to, and its distrust to the hosts that link to it, by the number
    of links, and keeps its own seed in full. How far they reach does not depend on hosts
    without a path to them.
    """
    forward = edges.select(F.lit("trust").alias("kind"), "src", "dst", "links")
    both = forward.unionByName(edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "links"))
    out = both.groupBy("kind", "src").agg(F.sum("links").alias("all_links"))
    shares = checkpointed(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("links") / F.col("all_links")).alias("share")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).where("seed > 0")
    start = checkpointed(start)
    total = start.agg(F.coalesce(F.sum("seed"), F.lit(0.0))).first()[0]
    ranks, change = start.withColumnRenamed("seed", "rank"), total if shares.limit(1).count() else 0.0
    # All later changes together are at most the last ones times the sum of the powers of DAMPING.
    while change * DAMPING / (1 - DAMPING) > TOLERANCE:
        passed = ranks.withColumnRenamed("host", "src").join(shares, ["kind", "src"]).select("kind", F.col("dst").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"), F.lit(0.0).alias("was"))
        given = start.select("kind", "host", F.col("seed").alias("rank"), F.lit(0.0).alias("was"))
        before = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("was"))
        stepped = checkpointed(passed.unionByName(given).unionByName(before).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("was").alias("was")))
        change = stepped.agg(F.sum(F.abs(F.col("rank") - F.col("was")))).first()[0]
        ranks = stepped.drop("was")
    of = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*of)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds host, path, rule and verdict to every page, in place of columns of these names.

    The longest rule that fits decides. Elsewhere a page is blocked if its host's
    distrust exceeds its trust by more than MOST_DISTRUST. A host's seeds are the shares of its pages that rules allow and
    block; a host that nothing is known of is allowed. An empty table gives an empty result.
    """
    ruled = apply_rules(pages, rules)
    shares = [F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0)).alias(kind) for verdict, kind in (("allow", "trust"), ("block", "distrust"))]
    seeds = ruled.where("host != ''").groupBy("host").agg(*shares)
    blocked = checkpointed(propagate(host_edges(ruled), seeds).where(F.col("distrust") - F.col("trust") > MOST_DISTRUST).select(F.col("host").alias("_host"), F.lit("block").alias("_verdict")))
    judged = ruled.join(small_side(blocked), F.col("host") == F.col("_host"), "left")
    return judged.withColumn("verdict", F.coalesce("verdict", "_verdict", F.lit("allow"))).drop("_host", "_verdict")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select("page_id", "host", "path", "rule", "verdict")
