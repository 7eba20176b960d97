"""Decoding of landed pages and first-seen staging, on small hand-made bodies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.plans.decode import decode_cars, decode_clients, decode_leads
from fleetstar.plans.staging import load_counts, stage_first_seen
from fleetstar.sources import pages as P

D1 = dt.date(2026, 1, 1)
D2 = dt.date(2026, 1, 2)


def _pages(spark, rows):
    return spark.createDataFrame(rows, S.LANDED_PAGES)


def _bag(*entries):
    return [{"field_id": f, "values": [{"value": v} for v in vals]} for f, vals in entries]


CAR_BODY = json.dumps(
    {
        "_page": 1,
        "_embedded": {
            "elements": [
                {
                    "id": 1,
                    "name": "ignored",
                    "custom_fields_values": _bag(
                        (883383, ["Нива", "ignored"]),
                        (883385, ["red"]),
                        (883385, ["white"]),
                        (883387, ["2020"]),
                        (883393, [2500.5]),
                        (999999, ["unknown field"]),
                    ),
                },
                {"id": 2},
                {"id": 1, "custom_fields_values": _bag((883385, ["black"]))},
                {"id": 3, "custom_fields_values": None},
                {"id": 4, "custom_fields_values": [{"field_id": 883383, "values": []}]},
                {"id": 5, "custom_fields_values": _bag((883387, [2019]), (883393, ["договорная"]))},
                {"id": 6, "custom_fields_values": _bag((883387, ["н/д"]))},
            ]
        },
    },
    ensure_ascii=False,
)


def test_catalog_elements_keep_order_and_number_text(spark):
    pages = _pages(spark, [(D1, 1, CAR_BODY), (D1, 2, ""), (D1, 3, "{}"), (D1, 4, '{"_embedded": {"elem')])
    rows = P.catalog_elements(pages).orderBy("pos").collect()
    assert [r.id for r in rows] == [1, 2, 1, 3, 4, 5, 6]
    assert [r.pos for r in rows] == list(range(7))
    assert rows[0].custom_fields_values[4]["values"][0]["value"] == "2500.5"
    assert rows[3].custom_fields_values is None


def test_malformed_bodies_are_reported_not_dropped(spark):
    bad = '{"_embedded": {"elements": [{"id": 1'
    pages = _pages(spark, [(D1, 1, CAR_BODY), (D1, 2, "  "), (D1, 3, "{}"), (D1, 4, bad), (D1, 4, bad)])
    rows = P.malformed_pages(pages, "cars").collect()
    assert [(r.source, r.page, r.body_chars) for r in rows] == [("cars", 4, len(bad))] * 2


def test_custom_field_rules(spark):
    dec = decode_cars(P.catalog_elements(_pages(spark, [(D1, 1, CAR_BODY)]))).orderBy("pos").collect()
    first = dec[0]
    assert (first.model, first.color, first.year, first.plate, first.vin) == ("Нива", "white", 2020, None, None)
    assert float(first.dailyrate) == 2500.5 and first.bad_fields == []
    assert dec[1].model is None and dec[1].bad_fields == []
    assert dec[3].color is None and dec[3].bad_fields == []
    assert dec[4].model is None and dec[4].bad_fields == []
    assert dec[5].year == 2019 and dec[5].dailyrate is None and dec[5].bad_fields == ["dailyrate"]
    assert dec[6].year is None and dec[6].bad_fields == ["year"]


def test_first_valid_occurrence_wins(spark):
    decoded = decode_cars(P.catalog_elements(_pages(spark, [(D1, 1, CAR_BODY)])).withColumn("landing_seq", F.lit(0)))
    staged = {r.id: r for r in stage_first_seen(decoded, "cars").collect()}
    assert sorted(staged) == [1, 2, 3, 4]
    assert staged[1].color == "white"
    assert staged[1].load_date == dt.datetime(2026, 1, 1, 3, 0)
    counts = load_counts(decoded, "cars").collect()
    assert [(c.extracted, c.inserted) for c in counts] == [(5, 4)]


def test_birth_date_rules(spark):
    # The license number below is made up for the test.
    body = json.dumps(
        {
            "_embedded": {
                "elements": [
                    {"id": 1, "custom_fields_values": _bag((883529, [631238400]))},
                    {"id": 2, "custom_fields_values": _bag((883529, ["-1"]))},
                    {"id": 3, "custom_fields_values": _bag((883529, ["12.05.1988"]))},
                    {"id": 4, "custom_fields_values": _bag((883529, [631238400000]))},
                    {"id": 5, "custom_fields_values": _bag((883531, ["01 02 123456"]))},
                ]
            }
        }
    )
    rows = decode_clients(P.catalog_elements(_pages(spark, [(D1, 1, body)]))).orderBy("pos").collect()
    assert rows[0].birth_date == dt.date(1990, 1, 2) and rows[0].bad_fields == []
    assert rows[1].birth_date == dt.date(1969, 12, 31)
    assert rows[2].birth_date is None and rows[2].bad_fields == ["birth_date"]
    assert rows[3].birth_date is None and rows[3].bad_fields == ["birth_date"]
    assert rows[4].license == "01 02 123456" and rows[4].bad_fields == []


@pytest.mark.parametrize("tz", ["UTC", "Asia/Vladivostok", "America/Los_Angeles"])
def test_lead_times_do_not_depend_on_session_zone(spark, tz):
    records = spark.createDataFrame(
        [
            (D1, 1, 0, 10, "a", 5, S.RENTAL_PIPELINE_ID, None, 1754042400, 1754042400, _bag((883843, ["1754042400"]))),
            (D1, 1, 1, 11, "b", None, S.RENTAL_PIPELINE_ID, None, 1, 1, _bag((883845, ["01.08.2025 10:00"]))),
            (D1, 1, 2, 12, "c", 5, 123, None, 1, 1, None),
        ],
        S.LEAD_RECORDS,
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = decode_leads(records).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(rows) == 2
    assert rows[0].rental_start == dt.datetime(2025, 8, 1, 10, 0) and rows[0].created_at == dt.datetime(2025, 8, 1, 10, 0)
    assert rows[0].bad_fields == []
    assert rows[1].bad_fields == ["status_id", "rental_end"]


def test_pipeline_statuses(spark):
    body = json.dumps(
        {
            "_embedded": {
                "pipelines": [
                    {"id": 1, "name": "Main ", "_embedded": {"statuses": [
                        {"id": 10, "name": "New", "sort": 10},
                        {"id": 11, "name": "Won", "sort": 10000, "is_archive": None},
                        {"id": 12, "name": "Old", "sort": 5, "is_archive": True},
                    ]}},
                    {"id": 2, "name": "Empty", "_embedded": {"statuses": []}},
                ]
            }
        }
    )
    rows = P.pipeline_statuses(_pages(spark, [(D1, 1, body)])).orderBy("status_id").collect()
    assert [(r.status_id, r.pipeline_name, r.is_archive) for r in rows] == [(10, "Main ", False), (11, "Main ", False), (12, "Main ", True)]


def test_a_mistyped_value_costs_only_itself(spark):
    # Made-up page: the first id is a word, the second is sent as text.
    body = '{"_embedded": {"elements": [{"id": "x"}, {"id": "7"}, {"id": 8, "custom_fields_values": [{"field_id": "883383", "values": [{"value": "A"}]}]}]}}'
    page = spark.createDataFrame([(dt.date(2026, 1, 1), 1, body)], "extract_date date, page int, body string")
    rows = P.catalog_elements(page).orderBy("pos").collect()
    assert [r["id"] for r in rows] == [None, 7, 8]
    assert rows[2]["custom_fields_values"][0]["field_id"] == 883383


@pytest.mark.parametrize(
    ("body", "valid"),
    [("123", True), ("null", True), ("[]", True), ('{"a": 1}', True), ('{"a": 1} x', False), ("1, 2", False), ("{'a': 1}", False), ("NaN", False), ('{"a": ', False)],
)
def test_malformed_means_not_one_json_value(spark, body, valid):
    page = spark.createDataFrame([(dt.date(2026, 1, 1), 1, body)], "extract_date date, page int, body string")
    assert P.malformed_pages(page, "cars").count() == (0 if valid else 1)
