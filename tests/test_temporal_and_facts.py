"""Transitions, day expansion, lookups and the facts on hand-made rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from fleetstar import schemas as S
from fleetstar.operators.temporal import transitions
from fleetstar.plans.warehouse import fleet_usage, rentals


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_transitions_rules(spark):
    rows = [
        (1, ts("2025-08-01"), 100), (1, ts("2025-08-02"), 100), (1, ts("2025-08-03"), 200),
        (1, ts("2025-08-03 00:00:02.5"), 300),
        (2, ts("2025-08-01"), 100), (2, ts("2025-08-02"), None), (2, ts("2025-08-03"), 200),
        (3, ts("2025-08-01"), 100),
    ]
    hist = spark.createDataFrame(rows, "id bigint, valid_from timestamp_ntz, status_id bigint")
    got = sorted((r.lead_id, r.from_status_id, r.to_status_id, r.dwell_seconds) for r in transitions(hist).collect())
    assert got == [(1, 100, 200, 86400), (1, 200, 300, 3), (2, 100, None, 86400)]


def _leads(spark, rows):
    """rows: (id, plate, start, end, license, status_id)"""
    full = []
    for i, plate, s, e, lic, st in rows:
        full.append((i, f"L{i}", st, None, None, None, plate, "1000", None, lic, s and ts(s), e and ts(e), None,
                     ts("2025-07-01"), None, True, ts("2025-07-01")))
    return spark.createDataFrame(full, S.LEADS_HIST)


def _cars(spark, rows):
    return spark.createDataFrame([(i, None, None, None, p, None, None, ts("2025-07-01"), None, True, ts("2025-07-01")) for i, p in rows], S.CARS_HIST)


LEADS = [
    (1, "A001", "2025-08-01 10:00", "2025-08-03 00:00", None, 1),
    (2, "A001", "2025-08-02 18:00", "2025-08-03 00:00:01", None, 1),
    (3, "B002", "2025-08-05 09:00", "2025-08-05 12:00", None, 1),
    (4, "", "2025-08-06 09:00", "2025-08-06 10:00", None, 1),
    (5, "ZZZ", "2025-08-01 00:00", "2025-08-02 00:00", None, 1),
    (6, "B002", "2025-08-07 09:00", "2025-08-07 09:00", None, 1),
    (7, "B002", "2025-08-08 00:00", None, None, 1),
    (8, "B002", "2025-08-09 00:00", "2025-08-09 00:00:00.5", None, 1),
]


def test_usage_days(spark):
    cars = _cars(spark, [(1, "A001"), (2, "B002"), (3, "")])
    got = sorted((str(r.usage_date), r.car_id, r.rentals_cnt) for r in fleet_usage(_leads(spark, LEADS), cars).collect())
    assert got == [
        ("2025-08-01", 1, 1), ("2025-08-02", 1, 2), ("2025-08-03", 1, 1), ("2025-08-05", 2, 1), ("2025-08-06", 3, 1)
    ]


def test_usage_credits_every_car_with_a_shared_plate(spark):
    cars = _cars(spark, [(1, "A001"), (9, "A001")])
    got = {r.car_id for r in fleet_usage(_leads(spark, LEADS[:1]), cars).collect()}
    assert got == {1, 9}


def _status(spark):
    return spark.createDataFrame([(1, 1, "P", "New", 10, False, ts("2025-07-01"))], S.DIM_STATUS)


def _clients(spark, rows):
    return spark.createDataFrame([(i, None, None, None, None, None, lic, None, ts("2025-07-01")) for i, lic in rows], S.DIM_CLIENT)


def test_rentals_lookups(spark):
    cars = _cars(spark, [(1, "A001"), (2, "B002"), (3, "")]).drop("valid_from", "valid_to", "is_current")
    leads = _leads(spark, [(1, "A001", None, None, "X1", 1), (4, "", None, None, "", 1), (5, "ZZZ", None, None, None, 2)])
    clients = _clients(spark, [(7, "X1"), (8, "")])
    got = {r.lead_id: (r.car_id, r.client_id, r.status_name) for r in rentals(leads, cars, clients, _status(spark)).collect()}
    assert got == {1: (1, 7, "New"), 4: (None, None, "New"), 5: (None, None, None)}


def test_rentals_fail_on_ambiguous_plate(spark):
    cars = _cars(spark, [(1, "A001"), (9, "A001")]).drop("valid_from", "valid_to", "is_current")
    leads = _leads(spark, LEADS[:1])
    with pytest.raises(PySparkException):
        rentals(leads, cars, _clients(spark, []), _status(spark)).collect()


def test_dwell_ignores_daylight_saving_gaps_of_the_session_zone(spark):
    # 02:15 on 2025-03-09 does not exist in New York; the warehouse keeps UTC wall clock.
    hist = spark.createDataFrame(
        [(1, ts("2025-03-09 02:15:00.5"), 100), (1, ts("2025-03-10 02:15:00"), 200)],
        "id bigint, valid_from timestamp_ntz, status_id bigint",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.dwell_seconds for r in transitions(hist).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [86400]
