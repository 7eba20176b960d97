"""Type-2 merge, change-aware upsert and change sets on hand-made rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.operators.merge import change_set, insert_if_absent, scd2_merge, upsert_if_changed
from fleetstar.plans.history import history_violations

T1 = dt.datetime(2025, 8, 1)
T2 = dt.datetime(2025, 8, 2)
T3 = dt.datetime(2025, 8, 3)
TRACKED = S.CAR_ATTRS


def _cars(spark, rows):
    """rows: (id, color, dailyrate)"""
    return spark.createDataFrame(
        [(i, "M", c, 2020, f"P{i}", f"V{i}", None if r is None else Decimal(r)) for i, c, r in rows],
        "id bigint, model string, color string, year int, plate string, vin string, dailyrate decimal(38,9)",
    )


def _empty_hist(spark):
    return spark.createDataFrame([], S.CARS_HIST)


def _day1(spark):
    return _cars(spark, [(1, "white", 2500), (2, None, 3000), (3, "red", None), (4, "blue", 2000)])


def _day2(spark):
    return _cars(spark, [(1, "white", 2700), (2, "", 3000), (3, "red", -1), (5, "black", 4000)])


def test_scd2_rules(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    h2 = scd2_merge(h1, _day2(spark), ["id"], TRACKED, T2)
    rows = sorted(h2.collect(), key=lambda r: (r.id, r.valid_from))
    assert len(rows) == 6
    car1 = [r for r in rows if r.id == 1]
    assert [(float(r.dailyrate), r.valid_from, r.valid_to, r.is_current, r.load_date) for r in car1] == [
        (2500.0, T1, T2, False, T1),
        (2700.0, T2, None, True, T2),
    ]
    car2 = [r for r in rows if r.id == 2]
    assert len(car2) == 1 and car2[0].color is None and car2[0].is_current
    car3 = [r for r in rows if r.id == 3]
    assert len(car3) == 1 and car3[0].dailyrate is None
    assert [r.is_current for r in rows if r.id == 4] == [True]
    assert [(r.valid_from, r.load_date) for r in rows if r.id == 5] == [(T2, T2)]
    assert history_violations(h2, "cars").count() == 0


def test_scd2_without_sentinels_sees_null_to_blank(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1, sentinels=False)
    assert scd2_merge(h1, _day2(spark), ["id"], TRACKED, T2, sentinels=False).count() == 8


def test_scd2_rerun_changes_nothing(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    again = scd2_merge(h1, _day1(spark), ["id"], TRACKED, T3)
    assert sorted(again.collect()) == sorted(h1.collect())


def test_scd2_rejects_change_at_or_before_current(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T2)
    with pytest.raises(PySparkException):
        scd2_merge(h1, _day2(spark), ["id"], TRACKED, T1).collect()


def test_scd2_result_does_not_depend_on_partitioning(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    a = scd2_merge(h1, _day2(spark), ["id"], TRACKED, T2).collect()
    b = scd2_merge(h1.repartition(5), _day2(spark).repartition(3, "color"), ["id"], TRACKED, T2).collect()
    assert sorted(a) == sorted(b)


def _statuses(spark, rows):
    return spark.createDataFrame(rows, "status_id bigint, status_name string")


def test_upsert_if_changed(spark):
    target = spark.createDataFrame(
        [(100, "New", T1), (200, None, T1), (300, "Done", T1)], "status_id bigint, status_name string, load_date timestamp_ntz"
    )
    source = _statuses(spark, [(100, "New"), (200, ""), (400, "Lost")])
    rows = {r.status_id: (r.status_name, r.load_date) for r in upsert_if_changed(target, source, ["status_id"], T2).collect()}
    assert rows == {100: ("New", T1), 200: ("", T2), 300: ("Done", T1), 400: ("Lost", T2)}


def test_upsert_fails_on_duplicate_source_key(spark):
    target = spark.createDataFrame([], "status_id bigint, status_name string, load_date timestamp_ntz")
    source = _statuses(spark, [(400, "Lost"), (400, "Lost again")])
    with pytest.raises(PySparkException):
        upsert_if_changed(target, source, ["status_id"], T2).collect()


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "a", T1)], "id bigint, v string, load_date timestamp_ntz")
    batch = spark.createDataFrame([(1, "changed", T2), (2, "b", T2)], "id bigint, v string, load_date timestamp_ntz")
    rows = sorted(insert_if_absent(target, batch, ["id"]).collect())
    assert [(r.id, r.v, r.load_date) for r in rows] == [(1, "a", T1), (2, "b", T2)]


def test_change_set(spark):
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    cs = {r.id: (r.change_kind, r.changed_columns) for r in change_set(h1.where("is_current"), _day2(spark), ["id"], TRACKED).collect()}
    assert cs == {
        1: ("changed", ["dailyrate"]),
        2: ("unchanged", []),
        3: ("unchanged", []),
        4: ("absent", []),
        5: ("new", []),
    }


def test_merge_equals_close_then_open(spark):
    """The one-pass merge equals closing changed versions and then opening versions for
    every source key without a current version."""
    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    merged = sorted(scd2_merge(h1, _day2(spark), ["id"], TRACKED, T2).collect())
    changed = {r.id for r in change_set(h1.where("is_current"), _day2(spark), ["id"], TRACKED).collect() if r.change_kind == "changed"}
    closed = h1.withColumn("_chg", F.col("id").isin(list(changed)) & F.col("is_current"))
    closed = closed.select(
        "id", *S.CAR_ATTRS, "valid_from",
        F.when(F.col("_chg"), F.lit(T2)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_chg"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "load_date",
    )
    open_ids = {r.id for r in closed.where("is_current").collect()}
    opened = _day2(spark).where(~F.col("id").isin(list(open_ids))).select(
        "*", F.lit(T2).alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"), F.lit(T2).alias("load_date"),
    )
    assert merged == sorted(closed.unionByName(opened).collect())


def test_merge_steps_equal_one_pass_merge(spark):
    from fleetstar.operators.merge import close_versions, detect_changes, open_versions, union_new_and_changed

    h1 = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1)
    src = _day2(spark)
    changed = detect_changes(h1, src, ["id"], TRACKED)
    assert [r.id for r in changed.collect()] == [1]
    stepped = open_versions(close_versions(h1, changed, ["id"], T2), src, ["id"], T2)
    assert Counter(stepped.collect()) == Counter(scd2_merge(h1, src, ["id"], TRACKED, T2).collect())
    assert sorted(r.id for r in union_new_and_changed(h1, src, ["id"], TRACKED).collect()) == [1, 5]


def test_run_time_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = scd2_merge(_empty_hist(spark), _day1(spark), ["id"], TRACKED, T1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert {(r.valid_from, r.load_date) for r in rows} == {(T1, T1)}


def test_all_history_rules_share_one_shuffle(spark):
    versions = spark.range(3).repartition(3).selectExpr("id", "timestamp_ntz '2026-01-01 00:00:00' AS valid_from", "CAST(NULL AS timestamp_ntz) AS valid_to", "id > 0 AS is_current")
    found = history_violations(versions, "made_up")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((row["id"], row["rule"]) for row in found.collect()) == [(0, "current_closed"), (0, "no_current")]
