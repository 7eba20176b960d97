"""Streaming jobs on small landed files: restarts, re-delivery and out-of-order versions."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.operators.temporal import transitions
from fleetstar.plans.decode import decode_leads
from fleetstar.plans.staging import stage_first_seen
from fleetstar.plans.warehouse import fleet_usage
from fleetstar.streaming import fleet_usage as usage_stream
from fleetstar.streaming import lead_staging, status_changes

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
P = S.RENTAL_PIPELINE_ID


def bag(start, end, plate="A1"):
    return [
        {"field_id": 884379, "values": [{"value": plate}]},
        {"field_id": 883843, "values": [{"value": start}]},
        {"field_id": 883845, "values": [{"value": end}]},
    ]


def records(spark, rows):
    return spark.createDataFrame(rows, S.LEAD_RECORDS)


def land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_stream_staging_survives_restart_and_redelivery(spark):
    root = tempfile.mkdtemp(prefix="stream-staging-")
    day1 = [
        (D1, 1, 0, 1, "a", 10, P, None, 100, 100, bag("1754042400", "1754128800")),
        (D1, 1, 1, 2, "b", None, P, None, 100, 100, None),  # quarantined: no status
        (D1, 2, 0, 1, "a again", 10, P, None, 100, 100, None),
        (D1, 2, 1, 3, "other pipeline", 10, 1, None, 100, 100, None),
    ]
    day2 = [
        (D2, 1, 0, 2, "b fixed", 10, P, None, 200, 200, None),
        (D2, 1, 1, 1, "a changed", 11, P, None, 200, 200, None),
        (D2, 1, 2, 4, "d", 10, P, None, 200, 200, bag("x", "1754128800")),  # quarantined: bad start
    ]
    land(records(spark, day1), f"{root}/landing/part-1")
    lead_staging.run_lead_staging(spark, f"{root}/landing", f"{root}/out")
    land(records(spark, day2), f"{root}/landing/part-2")
    land(records(spark, day1), f"{root}/landing/part-1-again")
    lead_staging.run_lead_staging(spark, f"{root}/landing", f"{root}/out")
    got = lead_staging.read_staged(spark, f"{root}/out")
    batch = stage_first_seen(decode_leads(records(spark, day1 + day2)).withColumn("landing_seq", F.lit(0)), "leads")
    assert Counter(got.collect()) == Counter(batch.collect())
    assert {r.id: r.name for r in got.collect()} == {1: "a", 2: "b fixed"}
    # The record of lead 2 that was rejected on the first day arrived twice and is listed once.
    rejected = lead_staging.read_quarantined(spark, f"{root}/out").collect()
    assert sorted((r.extract_date, r.id, r.reasons) for r in rejected) == [(D1, 2, ["status_id"]), (D2, 4, ["rental_start"])]


def _versions(spark, rows):
    """rows: (id, valid_from, status_id, plate, start, end)"""
    full = [
        (i, "n", st, None, None, None, plate, None, None, None, s, e, None, vf, None, False, vf)
        for i, vf, st, plate, s, e in rows
    ]
    return spark.createDataFrame(full, S.LEADS_HIST)


def ts(s):
    return dt.datetime.fromisoformat(s)


VERSIONS = [
    (1, ts("2025-08-01"), 100, "A1", ts("2025-08-10 10:00"), ts("2025-08-12 10:00")),
    (1, ts("2025-08-03"), 200, "A1", ts("2025-08-20 10:00"), ts("2025-08-21 10:00")),
    (1, ts("2025-08-02"), 150, "A1", ts("2025-08-15 10:00"), ts("2025-08-16 10:00")),
    (2, ts("2025-08-01"), 100, "A1", ts("2025-08-20 12:00"), ts("2025-08-22 00:00")),
    (2, ts("2025-08-05"), None, "B2", ts("2025-08-20 12:00"), ts("2025-08-22 00:00")),
    # Beyond what a double holds exactly, next to a missing status.
    (2, ts("2025-08-06"), 2**53 + 1, "B2", ts("2025-08-20 12:00"), ts("2025-08-22 00:00")),
    (2, ts("2025-08-07"), 2**53 + 3, "B2", ts("2025-08-20 12:00"), ts("2025-08-22 00:00")),
    (3, ts("2025-08-01"), 100, "", ts("2025-08-01 00:00"), ts("2025-08-01 05:00")),
]


def test_stream_status_changes_correct_late_versions(spark):
    root = tempfile.mkdtemp(prefix="stream-changes-")
    first = [VERSIONS[i] for i in (0, 1, 3)]
    late = [VERSIONS[i] for i in (2, 4, 5, 6, 7)]
    land(_versions(spark, first), f"{root}/landing/a")
    status_changes.run_status_changes(spark, f"{root}/landing", f"{root}/out")
    land(_versions(spark, late), f"{root}/landing/b")
    land(_versions(spark, first), f"{root}/landing/a-again")
    status_changes.run_status_changes(spark, f"{root}/landing", f"{root}/out")
    got = status_changes.read_changes(spark, f"{root}/out")
    want = transitions(_versions(spark, VERSIONS))
    assert Counter(got.collect()) == Counter(want.collect())


def test_stream_fleet_usage_retracts_old_days(spark):
    root = tempfile.mkdtemp(prefix="stream-usage-")
    cars = spark.createDataFrame(
        [(10, None, None, None, "A1", None, None, ts("2025-07-01"), None, True, ts("2025-07-01")),
         (20, None, None, None, "B2", None, None, ts("2025-07-01"), None, True, ts("2025-07-01")),
         (30, None, None, None, "", None, None, ts("2025-07-01"), None, True, ts("2025-07-01"))],
        S.CARS_HIST,
    )
    land(_versions(spark, [VERSIONS[i] for i in (1, 3, 7)]), f"{root}/landing/a")
    usage_stream.run_fleet_usage(spark, f"{root}/landing", f"{root}/out")
    land(_versions(spark, [VERSIONS[i] for i in (0, 2, 4, 5, 6)]), f"{root}/landing/b")
    usage_stream.run_fleet_usage(spark, f"{root}/landing", f"{root}/out")
    got = usage_stream.read_usage(spark, f"{root}/out", cars)
    latest = _versions(spark, [VERSIONS[i] for i in (1, 6, 7)]).withColumn("is_current", F.lit(True))
    want = fleet_usage(latest, cars)
    assert Counter((r.usage_date, r.car_id, r.plate, r.rentals_cnt) for r in got.collect()) == Counter(
        (r.usage_date, r.car_id, r.plate, r.rentals_cnt) for r in want.collect()
    )
