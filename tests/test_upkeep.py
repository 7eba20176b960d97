"""Upkeep jobs leave tables that keep their promises."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetstar import schemas as S
from fleetstar.operators.temporal import current_rows, holders_over_time, lookup_over_time
from fleetstar.plans import upkeep
from fleetstar.plans.history import read_history
from fleetstar.plans.warehouse import fleet_usage
from fleetstar.sources import tables
from tests.compare import rows_of_spark

KEY = b"made up for this test only"


def _day(number):
    return dt.datetime(2025, 1, number)


def _cars(spark, rows):
    return spark.createDataFrame(rows, "id long, plate string, valid_from timestamp_ntz")


def test_holders_follow_each_other_without_gap(spark):
    cars = _cars(spark, [(1, "A", _day(2)), (1, "B", _day(4)), (2, "A", _day(4)), (3, "", _day(1)), (4, None, _day(1)), (5, "A", _day(8)), (5, None, _day(9))])
    got = sorted((r.since or dt.datetime.min, r.until, r.holder, r.holders) for r in holders_over_time(cars, "plate").where("plate = 'A'").collect())
    assert got == [(dt.datetime.min, _day(2), None, 0), (_day(2), _day(4), 1, 1), (_day(4), _day(8), 2, 1), (_day(8), _day(9), None, 2), (_day(9), None, 2, 1)]
    assert holders_over_time(cars, "plate").where("plate is null or plate = ''").count() == 0


def test_several_holders_fail_only_leads_of_that_time(spark):
    cars = _cars(spark, [(1, "A", _day(2)), (2, "A", _day(5)), (2, "B", _day(6))])
    leads = "lead_id long, plate string, since timestamp_ntz, until timestamp_ntz"
    before = spark.createDataFrame([(7, "A", _day(1), _day(5)), (8, None, _day(1), None)], leads)
    assert {(r.lead_id, r.since.day, r.car_id) for r in lookup_over_time(before, cars, "plate", "car_id").collect()} == {(7, 1, None), (7, 2, 1), (8, 1, None)}
    during = spark.createDataFrame([(7, "A", _day(1), None)], leads)
    with pytest.raises(Exception, match="several ids hold"):
        lookup_over_time(during, cars, "plate", "car_id").collect()


def test_facts_equal_those_of_the_remaining_leads(spark, odd, tmp_path):
    root = str(tmp_path / "retired")
    retired = {r.lead_id for r in upkeep.retire_deleted_leads(spark, odd, root=root).collect()}
    assert retired
    store = tables.TableStore(spark, root)
    history = store.read_latest("ods_leads_hist", S.LEADS_HIST)
    before = read_history(spark, odd, "leads")
    assert history.count() == before.count()
    cars = current_rows(read_history(spark, odd, "cars"))
    usage = store.read_latest("fact_fleet_usage_day", S.FACT_FLEET_USAGE_DAY)
    columns = ["usage_date", "car_id", "plate", "rentals_cnt"]
    assert rows_of_spark(usage.select(*columns)) == rows_of_spark(fleet_usage(history, cars).select(*columns))
    rentals = store.read_latest("fact_rentals", S.FACT_RENTALS)
    assert rows_of_spark(rentals.select("lead_id")) == rows_of_spark(current_rows(history).select("id"))
    export = tables.load(spark, odd, "lead_records", S.LEAD_RECORDS).where("extract_date = '2026-01-02'")
    assert upkeep.retired_leads(history, export).count() == 0
    assert upkeep.retired_leads(before, export.where("false")).count() == 0


def test_copies_join_as_before_and_hide_the_texts(spark, odd, tmp_path):
    root = str(tmp_path / "copies")
    got = upkeep.pseudonymize_histories(spark, odd, KEY, root)
    again = upkeep.pseudonymize_histories(spark, odd, KEY)
    assert rows_of_spark(got) == rows_of_spark(again)
    store = tables.TableStore(spark, root)
    originals = {"client_history": read_history(spark, odd, "clients"), "lead_history": read_history(spark, odd, "leads")}
    pairs = None
    for name, history in originals.items():
        stored = history.select(F.lit(name).alias("table_name"), "id", "valid_from", F.col("license").alias("text"))
        pairs = stored if pairs is None else pairs.union(stored)
    joined = got.join(pairs, ["table_name", "id", "valid_from"]).select("text", "license").distinct().collect()
    texts = {}
    for row in joined:
        assert (row.text or None) is None and row.text == row.license or row.text and len(row.license) == 64
        assert texts.setdefault(row.license, row.text) == row.text
    assert len(joined) == len({row.text for row in joined})
    path = store.latest("lead_history")["path"]
    assert spark.read.parquet(path).columns == [c for c in originals["lead_history"].columns if c != "name"]
    with pytest.raises(ValueError, match="at least 16 bytes"):
        upkeep.pseudonymize_histories(spark, odd, b"short")
