"""Values at the edge of what a type holds, stopped commits and empty or missing tables."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.functions import date_from_epoch_seconds, ts_from_epoch_seconds
from fleetstar.operators.lookup import lookup_unique
from fleetstar.plans import history, reports
from fleetstar.plans.staging import load_counts
from fleetstar.sources import pages, tables

SMALLEST = -(2**63)


def test_numbers_keep_their_json_text(spark):
    # The page is made up for this test.
    values = ["2500.50", "1e3", "-0.10", "123456789012345678901234567890.5", r'"a \" 7, 2.50: [1.0"']
    bags = ",".join(f'{{"field_id": {i}, "values": [{{"value": {v}}}]}}' for i, v in enumerate(values))
    body = f'{{"_embedded": {{"elements": [{{"id": 5, "custom_fields_values": [{bags}]}}]}}}}'
    landed = spark.createDataFrame([(dt.date(2026, 1, 1), 1, body)], S.LANDED_PAGES)
    row = pages.catalog_elements(landed).first()
    assert row["id"] == 5
    assert [e["values"][0]["value"] for e in row["custom_fields_values"]] == [*values[:4], 'a " 7, 2.50: [1.0']


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(SMALLEST,), (2**63 - 1,), (-1,)], "s bigint")
    found = rows.select(ts_from_epoch_seconds(F.col("s")).cast("string"), date_from_epoch_seconds(F.col("s"))).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), ("1969-12-31 23:59:59", dt.date(1969, 12, 31))]


def test_write_succeeds_after_a_stopped_commit(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path))
    # What a run leaves that stops while it writes the commit record.
    (tmp_path / "_commits" / "v1" / "t" / "_temporary").mkdir(parents=True)
    store.write(spark.range(3), "v1", "t")
    again = tables.TableStore(spark, str(tmp_path))
    assert again.read("v1", "t", spark.range(1).schema).count() == 3
    assert again.write(spark.range(9), "v1", "t")["row_count"] == 3


def test_a_failed_check_commits_nothing(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path))
    day = dt.datetime(2026, 1, 1)
    twice = spark.createDataFrame([(1, day, None, True), (1, day, None, True)], "id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    with pytest.raises(history.HistoryIntegrityError):
        store.write(twice, "v1", "h", check=lambda written: history.assert_history_clean(written, "h"))
    assert not store.is_committed("v1", "h")


def test_an_empty_history_can_be_written_and_read(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path))
    store.write(tables.empty(spark, S.LEADS_HIST), "v1", "h", partition_by=history.HISTORY_PARTITIONING)
    assert store.read("v1", "h", S.LEADS_HIST).count() == 0


def test_a_missing_table_fails_a_report(spark, tmp_path):
    with pytest.raises(AnalysisException):
        reports.duplicate_fleet_plates(spark, str(tmp_path / "mistyped"))


def test_bootstrap_adds_nothing_the_second_time(spark, sf001, tmp_path):
    first = history.bootstrap_lead_history(spark, sf001, location=str(tmp_path))
    later = history.bootstrap_lead_history(spark, sf001, run_ts="2026-01-01T09:00:00", location=str(tmp_path))
    assert first.count() > 0 and later.exceptAll(first).isEmpty() and first.exceptAll(later).isEmpty()


def test_staged_ids_are_not_counted_as_inserted(spark):
    day = dt.date(2026, 1, 2)
    decoded = spark.createDataFrame([(1, day, []), (2, day, [])], "id bigint, extract_date date, bad_fields array<string>")
    row = load_counts(decoded, "cars", spark.createDataFrame([(1,)], "id bigint")).first()
    assert (row["extracted"], row["inserted"]) == (2, 1)


def test_a_key_with_several_matches_fails(spark):
    dim = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "id bigint, plate string")
    leads = spark.createDataFrame([("y",), ("",), (None,)], "plate string")
    found = lookup_unique(leads, dim, "plate", "plate", {"id": "car"}).collect()
    assert {r["plate"]: r["car"] for r in found} == {"y": 3, "": None, None: None}
    with pytest.raises(Exception, match="matches several rows"):
        lookup_unique(spark.createDataFrame([("x",)], "plate string"), dim, "plate", "plate", {"id": "car"}).collect()


def test_license_keys_ignore_no_break_spaces(spark):
    row = spark.createDataFrame([("99\u00a099\u202f9 1",)], "license string").select(reports.license_key(F.col("license"))).first()
    assert row[0] == "999991"
