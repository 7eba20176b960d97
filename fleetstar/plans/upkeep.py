"""Jobs that tidy the warehouse: merge duplicate clients, retire deleted leads, copy histories without personal data.

Each job writes its tables to `root`, by default a new folder of the run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstar import schemas as S
from fleetstar.functions import ntz_literal
from fleetstar.functions.columns import WHITE_SPACE
from fleetstar.operators.graph import components_by_shared_keys
from fleetstar.operators.lookup import lookup_unique
from fleetstar.operators.merge import close_versions
from fleetstar.operators.temporal import current_rows, valid_intervals
from fleetstar.plans.history import default_run, read_history
from fleetstar.plans.quality import identity_keys
from fleetstar.plans.warehouse import build_fact_fleet_usage_day, build_fact_rentals, fleet_usage
from fleetstar.session import checkpointed, new_run_folder
from fleetstar.sources import tables

# ---------------------------------------------------------------- duplicate clients

CLIENT_CARDS = S.struct("card_id bigint, client_id bigint")
LEAD_CLIENTS = S.struct(S.LEAD_COLS, "client_id bigint")
MERGED_CLIENTS = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("card_ids", T.ArrayType(T.LongType()))]
    + [f for f in S.STG_CLIENTS if f.name in S.CLIENT_ATTRS]
    + [T.StructField("rentals", T.LongType())]
)


def _compact(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def merge_cards(cards: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person from the cards that `persons` (card_id, client_id) assigns to it.

    Every attribute comes from the newest card that has one, the larger id if two are as new;
    text of white space only counts as missing.
    """
    newest = F.struct("valid_from", "id")
    filled = {c: F.col(c).isNotNull() if c == "birth_date" else _compact(F.col(c)) != "" for c in S.CLIENT_ATTRS}
    attributes = [F.max_by(c, F.when(filled[c], newest)).alias(c) for c in S.CLIENT_ATTRS]
    return cards.join(persons, cards["id"] == persons["card_id"]).groupBy("client_id").agg(F.sort_array(F.collect_set("card_id")).alias("card_ids"), *attributes)


def merge_duplicate_clients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the client cards of one person into a single record and move their rentals to it.

    Cards belong together if they share a license, phone or email, transitively. Writes the
    merged clients, the person of every card, and the current leads with their person. A
    license counts without its white space; all cards with one license are one person, so
    a rental has at most one.
    """
    store = tables.TableStore(spark, root or new_run_folder(spark, "merged_clients"))
    version = "merged"
    cards = current_rows(read_history(spark, data_dir, "clients"))
    persons = components_by_shared_keys(identity_keys(cards), "client_id", "key")
    store.write(persons.select(F.col("client_id").alias("card_id"), F.col("component").alias("client_id")), version, "client_cards")
    persons = store.read(version, "client_cards", CLIENT_CARDS)

    licenses = cards.join(persons, cards["id"] == persons["card_id"]).groupBy(_compact(F.col("license")).alias("license_key")).agg(F.min("client_id").alias("client_id"))
    leads = current_rows(read_history(spark, data_dir, "leads")).withColumn("license_key", _compact(F.col("license")))
    moved = lookup_unique(leads, licenses, "license_key", "license_key", {"client_id": "client_id"}, what="person by license")
    store.write(moved.select(*LEAD_CLIENTS.fieldNames()), version, "lead_clients")

    rentals = store.read(version, "lead_clients", LEAD_CLIENTS).where("client_id is not null").groupBy("client_id").agg(F.count(F.lit(1)).alias("rentals"))
    merged = merge_cards(cards, persons).join(rentals, "client_id", "left").withColumn("rentals", F.coalesce("rentals", F.lit(0)))
    store.write(merged.select(*MERGED_CLIENTS.fieldNames()), version, "clients")
    return store.read(version, "clients", MERGED_CLIENTS)


# ---------------------------------------------------------------- deleted leads


def retired_leads(history: DataFrame, export: DataFrame, pipeline_id: int = S.RENTAL_PIPELINE_ID) -> DataFrame:
    """Current versions of leads that a full export no longer has in the pipeline, with the `reason`.

    A lead is 'moved' if the export has it in another pipeline, else 'deleted'. An export
    without any record of the pipeline is taken for a failed one and retires nothing.
    """
    seen = export.groupBy("id").agg(F.max(F.col("pipeline_id") == pipeline_id).alias("present"))
    if seen.where("present").isEmpty():
        seen = current_rows(history).select("id", F.lit(True).alias("present")).distinct()
    gone = current_rows(history).join(seen, "id", "left").where(~F.coalesce("present", F.lit(False)))
    return gone.withColumn("reason", F.when(F.col("present").isNull(), "deleted").otherwise("moved")).drop("present")


def usage_without(usage: DataFrame, retired: DataFrame, cars: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The usage fact less the rentals of retired leads; days without any other rental go."""
    lost = fleet_usage(retired, cars).select("usage_date", "car_id", F.col("rentals_cnt").alias("lost"))
    left = usage.join(lost, ["usage_date", "car_id"], "left").withColumn("rentals_cnt", F.col("rentals_cnt") - F.coalesce("lost", F.lit(0)))
    stamped = left.withColumn("load_date", F.when(F.col("lost").isNull(), F.col("load_date")).otherwise(ntz_literal(run_ts)))
    return stamped.where("rentals_cnt > 0").select(*usage.columns)


def usage_days(leads: DataFrame, cars: DataFrame) -> DataFrame:
    """(id, usage_days): rows of the usage fact that each lead counts in, by date arithmetic."""
    last = F.timestamp_add("SECOND", F.lit(-1), F.col("rental_end")).cast("date")
    days = F.greatest(F.date_diff(last, F.col("rental_start").cast("date")) + 1, F.lit(0))
    same_plate = cars.groupBy("plate").agg(F.count(F.lit(1)).alias("cars"))
    return valid_intervals(leads).join(same_plate, "plate").select("id", (days * F.col("cars")).alias("usage_days"))


def retire_deleted_leads(spark: SparkSession, data_dir: str, extract_date=None, run_ts=None, root: str | None = None) -> DataFrame:
    """Take leads that were deleted, or moved to another pipeline, out of the history and the facts.

    The extract (by default the latest) must be a full export. Writes the lead history with
    the retired versions closed, and both facts as if built from the remaining leads.
    """
    day, ts = default_run(spark, data_dir, extract_date, run_ts, "lead_records")
    store = tables.TableStore(spark, root or new_run_folder(spark, "retired_leads"))
    version = ts.isoformat()
    history, cars = read_history(spark, data_dir, "leads"), current_rows(read_history(spark, data_dir, "cars"))
    export = tables.load(spark, data_dir, "lead_records", S.LEAD_RECORDS).where(F.col("extract_date") == F.lit(day))
    retired = checkpointed(retired_leads(history, export))

    store.write(close_versions(history, retired, ["id"], ts), version, "ods_leads_hist", ["is_current"])
    rentals = build_fact_rentals(spark, data_dir, ts)
    store.write(rentals.join(retired.select(F.col("id").alias("lead_id")), "lead_id", "left_anti"), version, "fact_rentals")
    store.write(usage_without(build_fact_fleet_usage_day(spark, data_dir, ts), retired, cars, ts), version, "fact_fleet_usage_day")
    counted = retired.select("id", "reason").join(usage_days(retired, cars), "id", "left")
    return counted.select(F.col("id").alias("lead_id"), "reason", F.coalesce("usage_days", F.lit(0)).cast("bigint").alias("usage_days"))


# ---------------------------------------------------------------- copies without personal data

# Environment variable with the secret key of the tokens.
KEY_VARIABLE = "FLEETSTAR_PSEUDONYM_KEY"
PERSONAL = {"clients": ["license", "client_name", "phone", "email"], "leads": ["license", "client_name"]}


def keyed_token(column: str, key: bytes) -> Column:
    """A text column as HMAC-SHA256 tokens; NULL and '' stay as they are.

    Equal texts of columns with one name get equal tokens. This runs in Python on purpose: with
    built-in functions the key would stand in the query plan, and so in Spark's event logs.
    """

    @F.pandas_udf("string")
    def token(texts: pd.Series) -> pd.Series:
        return pd.Series([hmac.new(key, f"{column}\0{text}".encode(), hashlib.sha256).hexdigest() if text else text for text in texts], dtype=object)

    return token(F.col(column)).alias(column)


def pseudonymize_histories(spark: SparkSession, data_dir: str, key: bytes | None = None, root: str | None = None) -> DataFrame:
    """Copy the client and lead histories with tokens in place of names, licenses, phones and emails.

    Joins and counts on these columns come out as before. The key is `key`, else that of the
    environment variable FLEETSTAR_PSEUDONYM_KEY, else a random one that is kept nowhere, so
    that later copies have other tokens. Birth dates keep their year; the lead's name, free
    text, is left out. Returns the tokens of all versions.
    """
    key = key or os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)
    if len(key) < 16:
        raise ValueError("the key of the tokens needs at least 16 bytes, or it can be guessed")
    store = tables.TableStore(spark, root or new_run_folder(spark, "pseudonymized"))
    tokens = []
    for entity, name in (("clients", "client_history"), ("leads", "lead_history")):
        history = read_history(spark, data_dir, entity)
        kept = {c: F.col(c) for c in history.columns if (entity, c) != ("leads", "name")}
        kept |= {c: keyed_token(c, key) for c in PERSONAL[entity]}
        if entity == "clients":
            kept["birth_date"] = F.trunc("birth_date", "year").alias("birth_date")
        copy = history.select(*kept.values())
        store.write(copy, "copy", name)
        written = store.read("copy", name, copy.schema)
        columns = [F.col(c) if c in PERSONAL[entity] else F.lit(None).cast("string").alias(c) for c in PERSONAL["clients"]]
        tokens.append(written.select(F.lit(name).alias("table_name"), "id", "valid_from", *columns))
    return tokens[0].unionByName(tokens[1])
