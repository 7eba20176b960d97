"""Whole-table jobs at sf0.01 checked against exact answers, held-out accuracy and round trips."""

import math
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetstar.operators.temporal import current_rows, transitions
from fleetstar.plans import history, insights, refresh, staging
from fleetstar.plans.history import read_history, history_violations


def test_approx_distinct_clients_within_bounds(spark, sf001):
    approx = {r.car_id: r.approx_licenses for r in insights.approx_distinct_clients_per_car(spark, sf001).collect()}
    leads = current_rows(read_history(spark, sf001, "leads")).where("plate <> ''")
    cars = current_rows(read_history(spark, sf001, "cars")).where("plate <> ''").select(F.col("id").alias("car_id"), "plate")
    exact = leads.join(cars, "plate").groupBy("car_id").agg(
        F.count_distinct(F.when(F.col("license") != "", F.col("license"))).alias("n")
    )
    exact = {r.car_id: r.n for r in exact.collect()}
    assert set(approx) == set(exact)
    for car, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(approx[car] - n) <= bound
        if n == 0:
            assert approx[car] == 0


def test_approx_dwell_quantiles_rank_bounds(spark, sf001):
    got = {r.from_status_id: r for r in insights.approx_dwell_quantiles(spark, sf001).collect()}
    moves = transitions(read_history(spark, sf001, "leads")).select("from_status_id", "dwell_seconds").collect()
    by_status = {}
    for m in moves:
        by_status.setdefault(m.from_status_id, []).append(m.dwell_seconds)
    assert set(got) == set(by_status)
    for status, values in by_status.items():
        values.sort()
        n = len(values)
        row = got[status]
        assert row.transitions == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of status {status}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_top_plates_guarantees(spark, sf001):
    got = {r.plate: r.approx_leads for r in insights.approx_top_plates(spark, sf001).collect()}
    leads = current_rows(read_history(spark, sf001, "leads")).where("plate IS NOT NULL AND plate <> ''")
    exact = {r.plate: r["count"] for r in leads.groupBy("plate").count().collect()}
    n = sum(exact.values())
    for plate, c in exact.items():
        if c >= 0.015 * n:
            assert plate in got
        if c < 0.005 * n:
            assert plate not in got
    for plate, est in got.items():
        assert abs(est - exact[plate]) <= 0.005 * n


def test_outcome_scores_hold_out_auc(spark, sf001):
    rows = insights.labelled_leads(spark, sf001)
    labelled = rows.where(F.col("label").isNotNull())
    train, held = labelled.randomSplit([0.8, 0.2], seed=17)
    scored = insights.score_leads(train, held).join(held.select(F.col("id").alias("lead_id"), "label"), "lead_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_won", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    all_scores = insights.lead_outcome_scores(spark, sf001)
    assert all_scores.count() == current_rows(read_history(spark, sf001, "leads")).count()
    assert all_scores.where("p_won < 0 OR p_won > 1 OR p_won IS NULL").count() == 0


def test_snapshot_round_trip_is_exact(spark, sf001):
    staged = staging.stage_first_seen(staging.decoded_entities(spark, sf001, "leads"), "leads")
    back = staging.lead_snapshot_roundtrip(spark, sf001)
    assert back.schema == staged.schema
    assert Counter(back.collect()) == Counter(staged.collect())


@pytest.mark.parametrize("entity", ["cars", "clients", "leads"])
def test_merged_history_keeps_type2_rules_and_rerun_is_noop(spark, sf001, entity):
    day, ts = history.default_run(spark, sf001)
    src = staging.staged_source(spark, sf001, entity, day)
    merged = history.merge_history(read_history(spark, sf001, entity), src, entity, ts).checkpoint()
    assert history_violations(merged, entity).count() == 0
    later = ts.replace(hour=ts.hour + 1)
    again = history.merge_history(merged, src, entity, later)
    assert Counter(again.collect()) == Counter(merged.collect())


def test_daily_refresh_counts_match_single_jobs(spark, sf001):
    counts = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, sf001).collect()}
    assert list(counts) == refresh.TABLE_ORDER
    assert counts["dim_status"] == counts["dict_status_leads"]
    merged = history.merge_lead_history(spark, sf001)
    assert counts["ods_leads_hist"] == merged.count()
    assert counts["fact_rentals"] == merged.where("is_current").count()


def test_replay_in_both_staging_modes_gives_the_same_history(spark, sf0001):
    from fleetstar import schemas as S
    from fleetstar.session import new_run_folder
    from fleetstar.sources.tables import TableStore

    histories = []
    for mode in ("keep_first", "latest"):
        root = new_run_folder(spark, f"replay_{mode}")
        last = refresh.replay_into(spark, sf0001, root, staging_mode=mode)
        histories.append(Counter(TableStore(spark, root).read(last, "ods_leads_hist", S.LEADS_HIST).collect()))
    assert histories[0] == histories[1]
