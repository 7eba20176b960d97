"""Physical plans of the main jobs: no Python evaluation, no nested-loop or cartesian
joins, and filters pushed to the Parquet scans."""

import uuid

import pytest

from fleetstar.operators.temporal import current_rows
from fleetstar.plans import history, reports, staging, warehouse
from fleetstar.plans.history import read_history


def plan_text(spark, df) -> str:
    view = f"plan_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    return "\n".join(r[0] for r in spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").collect())


def _jobs(spark, d):
    leads = read_history(spark, d, "leads")
    cars = current_rows(read_history(spark, d, "cars"))
    clients = current_rows(read_history(spark, d, "clients"))
    statuses = spark.read.parquet(f"{d}/status_dict.parquet")
    day, ts = history.default_run(spark, d)
    return {
        "usage": warehouse.fleet_usage(leads, cars),
        "rentals": warehouse.rentals(leads, cars, clients, statuses),
        "transitions": warehouse.fact_lead_status_change(None, leads, ts),
        "merge": history.merge_history(leads, staging.staged_source(spark, d, "leads", day), "leads", ts),
        "staging": staging.stage_first_seen(staging.decoded_entities(spark, d, "cars"), "cars"),
        "overlaps": reports.overlapping_car_bookings(spark, d),
        "matrix": reports.status_change_matrix(spark, d),
    }


@pytest.mark.parametrize("name", ["usage", "rentals", "transitions", "merge", "staging", "overlaps", "matrix"])
def test_plan_shape(spark, sf001, name):
    text = plan_text(spark, _jobs(spark, sf001)[name])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, f"{name} plan uses {bad}"
    assert "Scan " in text


def test_current_version_filter_reaches_the_scan(spark, sf001):
    text = plan_text(spark, current_rows(read_history(spark, sf001, "leads")).select("id", "plate"))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)]" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert read == ["ReadSchema: struct<id:bigint,plate:string,is_current:boolean>"]
