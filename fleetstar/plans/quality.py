"""Data-quality reports over landed inputs and identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions.columns import WHITE_SPACE
from fleetstar.operators.graph import components_by_shared_keys
from fleetstar.operators.temporal import current_rows
from fleetstar.plans.history import read_history
from fleetstar.session import stored
from fleetstar.sources import pages as P
from fleetstar.sources import tables

# Latin capitals that look like Cyrillic ones, and the Cyrillic letters they stand for.
LATIN_LOOKALIKES = "ABEKMHOPCTYX"
CYRILLIC_EQUIVALENTS = "АВЕКМНОРСТУХ"


def normalized_plate(plate: Column) -> Column:
    """Upper-cased plate without white space, Latin look-alikes mapped to Cyrillic."""
    return F.translate(F.regexp_replace(F.upper(plate), WHITE_SPACE, ""), LATIN_LOOKALIKES, CYRILLIC_EQUIVALENTS)


def normalized_plate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current lead's plate to a car: exact, else after normalisation."""
    leads = current_rows(read_history(spark, data_dir, "leads")).select(F.col("id").alias("lead_id"), "plate")
    cars = current_rows(read_history(spark, data_dir, "cars")).where(F.col("plate").isNotNull()).select("id", "plate")
    exact = cars.groupBy(F.col("plate").alias("_p")).agg(F.count(F.lit(1)).alias("_en"), F.min("id").alias("_eid"))
    normed = cars.groupBy(normalized_plate(F.col("plate")).alias("_np")).agg(
        F.count(F.lit(1)).alias("_nn"), F.min("id").alias("_nid")
    )
    # Written first, so that adaptive execution can split the joins where a plate is hot.
    exact, normed = stored(exact), stored(normed)
    keyed = leads.withColumn("_norm", normalized_plate(F.col("plate")))
    joined = keyed.join(exact, keyed["plate"] == exact["_p"], "left").join(normed, keyed["_norm"] == normed["_np"], "left")
    none = F.col("plate").isNull() | (F.col("_norm") == "")
    kind = (
        F.when(none, "none")
        .when(F.col("_en") == 1, "exact")
        .when(F.col("_en") > 1, "ambiguous")
        .when(F.col("_nn") == 1, "normalized")
        .when(F.col("_nn") > 1, "ambiguous")
        .otherwise("none")
    )
    car = F.when(none, None).when(F.col("_en") == 1, F.col("_eid")).when(
        F.col("_en").isNull() & (F.col("_nn") == 1), F.col("_nid")
    )
    return joined.select("lead_id", "plate", kind.alias("match_kind"), car.cast("bigint").alias("car_id"))


def identity_keys(clients: DataFrame) -> DataFrame:
    """(client_id, key) for the license (no white space), the phone's last 10 digits
    (when it has at least 10) and the trimmed lower-case email; empty keys dropped."""
    lic = F.regexp_replace(F.col("license"), WHITE_SPACE, "")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    email = F.lower(F.regexp_replace(F.col("email"), f"^{WHITE_SPACE}|{WHITE_SPACE}$", ""))
    keys = F.array(
        F.when(lic != "", F.concat(F.lit("license:"), lic)),
        F.when(phone != "", F.concat(F.lit("phone:"), phone)),
        F.when(email != "", F.concat(F.lit("email:"), email)),
    )
    return clients.select(F.col("id").alias("client_id"), F.explode_outer(keys).alias("key"))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current client cards that share a license, phone or email, transitively."""
    clients = current_rows(read_history(spark, data_dir, "clients"))
    comps = components_by_shared_keys(identity_keys(clients), "client_id", "key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "client_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def parsed_dailyrate(text: Column) -> Column:
    """The number in a free-text daily rate, when unambiguous.

    White space (no-break spaces included) is removed, then one trailing 'руб/сут'
    or else 'руб' (any case); 1 to 9 ASCII digits remain or the value is NULL.
    """
    compact = F.regexp_replace(text, WHITE_SPACE, "")
    bare = F.regexp_replace(compact, r"(?iu)(руб/сут|руб)$", "")
    return F.when(bare.rlike(r"^[0-9]{1,9}$"), bare.cast(S.DEC))


def lead_dailyrate_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text daily rates of current leads turned into numbers where unambiguous."""
    leads = current_rows(read_history(spark, data_dir, "leads"))
    return leads.select(
        F.col("id").alias("lead_id"), F.col("dailyrate").alias("dailyrate_text"), parsed_dailyrate(F.col("dailyrate")).alias("dailyrate_value")
    )


def duplicate_lead_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads returned more than once in one extract, and whether the copies agree.

    Copies are found from a count per (extract_date, id) first, so only the few
    duplicated records are shuffled whole.
    """
    recs = tables.load(spark, data_dir, "lead_records", S.LEAD_RECORDS)
    dup_keys = recs.groupBy("extract_date", "id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    body = F.struct(*[c for c in S.LEAD_RECORDS.fieldNames() if c not in ("extract_date", "id", "page", "pos")])
    dups = recs.join(dup_keys.select("extract_date", "id"), ["extract_date", "id"], "left_semi")
    per = dups.groupBy("extract_date", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("page", "pos")).alias("_first"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
    )
    return per.select(
        "extract_date", "id", "copies", F.col("_first.page").alias("first_page"), F.col("_first.pos").alias("first_pos"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def status_dictionary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive pipelines fetches: added, removed or changed.

    A status may have several definitions on one date; an attribute changed if the set of
    its values did, NULL being a value.
    """
    statuses = P.pipeline_statuses(tables.load_pages(spark, data_dir, "pipeline_pages"))
    attrs = S.STATUS_ATTRS
    sets = statuses.groupBy("extract_date", "status_id").agg(*[F.sort_array(F.collect_set(F.struct(a))).alias(a) for a in attrs])
    days = statuses.select("extract_date").distinct()
    # A handful of fetch dates, one a day.
    pairs = days.select(F.col("extract_date").alias("prev_date"), F.lead("extract_date").over(Window.orderBy("extract_date")).alias("next_date")).where("next_date is not null")
    prev, nxt = (
        sets.join(pairs, F.col("extract_date") == F.col(day)).select("prev_date", "next_date", "status_id", *[F.col(a).alias(f"{mark}{a}") for a in attrs])
        for day, mark in (("prev_date", "_p_"), ("next_date", "_n_"))
    )
    joined = prev.join(nxt, ["prev_date", "next_date", "status_id"], "full_outer")
    first = attrs[0]
    kind = F.when(F.col(f"_p_{first}").isNull(), "added").when(F.col(f"_n_{first}").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(F.col(f"_p_{a}") != F.col(f"_n_{a}"), F.lit(a)) for a in attrs]))
    out = joined.select("prev_date", "next_date", "status_id", kind.alias("kind"), differing.alias("changed_columns"))
    return out.where((F.col("kind") != "changed") | (F.size("changed_columns") > 0))


# Custom-field ids each parser knows.
KNOWN_FIELDS = {
    "cars": [f for _, f, _ in S.CAR_FIELDS],
    "clients": [f for _, f, _ in S.CLIENT_FIELDS],
    "leads": [f for _, f, _ in S.LEAD_FIELDS],
}


def _unknown_entries(rows: DataFrame, entity: str) -> DataFrame:
    known = KNOWN_FIELDS[entity]
    unknown = F.filter(F.col("custom_fields_values.field_id"), lambda field: ~field.isin(known))
    # Counted within each record, so that only sums per field are shuffled.
    fields = F.transform(F.array_distinct("unknown"), lambda field: F.struct(field.alias("field_id"), F.size(F.filter("unknown", lambda other: other == field)).alias("n")))
    found = rows.select(unknown.alias("unknown")).select(F.explode(fields).alias("found"))
    return found.groupBy("found.field_id").agg(F.count(F.lit(1)).alias("records"), F.sum("found.n").alias("entries")).select(
        F.lit(entity).alias("entity"), "field_id", "records", "entries"
    )


def unknown_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom-field ids no parser knows, per entity, with how many records and entries carry them."""
    cars = P.catalog_elements(tables.load_pages(spark, data_dir, "car_pages"))
    clients = P.catalog_elements(tables.load_pages(spark, data_dir, "client_pages"))
    leads = tables.lead_records(spark, data_dir)
    return _unknown_entries(cars, "cars").unionByName(_unknown_entries(clients, "clients")).unionByName(
        _unknown_entries(leads, "leads")
    )
