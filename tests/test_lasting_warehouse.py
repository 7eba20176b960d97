"""One warehouse loaded day after day: continuing, repeating, refreshing one table, late extracts."""

import datetime as dt
from collections import Counter

import pytest

from fleetstar import schemas as S
from fleetstar.operators.merge import upsert_if_changed
from fleetstar.plans import history, refresh, warehouse
from fleetstar.session import new_run_folder
from fleetstar.sources import tables
from fleetstar.sources.snapshots import read_json_snapshot, write_json_snapshot

FIRST, SECOND = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A warehouse that loaded one day, what it held then, and the ledger after the second day."""
    data, root = f"{data_root}/odd", new_run_folder(spark, "warehouse_test")
    refresh.continue_warehouse_into(spark, data, root, days=[FIRST])
    earlier = Counter(refresh.read_committed(spark, root, history.run_ts_for(FIRST), "ods_leads_hist").collect())
    runs = refresh.continue_warehouse(spark, data, root).collect()
    return data, root, earlier, runs


def test_a_warehouse_continues_and_a_repeated_run_changes_nothing(spark, loaded):
    data, root, _, runs = loaded
    assert Counter(r["run_ts"].date() for r in runs) == {FIRST: 13, SECOND: 13}
    assert Counter(refresh.continue_warehouse(spark, data, root).collect()) == Counter(runs)
    staged = refresh.read_committed(spark, root, history.run_ts_for(SECOND), "stg_leads")
    report = {(r["entity"], r["extract_date"]): r for r in refresh.load_report(spark, root).collect()}
    assert report["leads", SECOND]["total"] == staged.count()
    with pytest.raises(ValueError, match="older than the complete run"):
        refresh.daily_refresh_into(spark, data, root, FIRST, dt.datetime(2026, 1, 1, 9))


def test_closed_versions_stay_in_their_files_and_earlier_days_stay_readable(spark, loaded):
    _, root, earlier, _ = loaded
    store = tables.TableStore(spark, root)
    records = {r["version"][:10]: r for r in store.records("ods_leads_hist")}
    assert records["2026-01-02"]["kept"] == [records["2025-12-31"]["path"], records["2026-01-01"]["path"]]
    assert Counter(refresh.read_committed(spark, root, history.run_ts_for(FIRST), "ods_leads_hist").collect()) == earlier
    written = spark.read.parquet(records["2026-01-02"]["path"]).where("NOT is_current")
    assert {r[0] for r in written.select("valid_to").distinct().collect()} == {history.run_ts_for(SECOND)}


def test_a_history_of_many_folders_is_written_anew(spark, loaded, monkeypatch):
    data, root, _, _ = loaded
    monkeypatch.setattr(refresh, "MOST_FOLDERS", 2)
    merged = new_run_folder(spark, "warehouse_test")
    refresh.continue_warehouse(spark, data, merged)
    store = tables.TableStore(spark, merged)
    assert not store.latest("ods_leads_hist")["kept"]
    last = history.run_ts_for(SECOND)
    assert Counter(refresh.read_committed(spark, merged, last, "ods_leads_hist").collect()) == Counter(refresh.read_committed(spark, root, last, "ods_leads_hist").collect())


def test_one_fact_is_refreshed_on_its_earlier_state(spark, loaded):
    data, root, _, _ = loaded
    later = dt.datetime(2026, 1, 2, 9)
    before = refresh.read_committed(spark, root, history.run_ts_for(SECOND), "fact_rentals")
    record = refresh.refresh_table(spark, data, root, "fact_rentals", later)
    assert Counter(refresh.read_committed(spark, root, later, "fact_rentals").collect()) == Counter(before.collect())
    assert record["version"] == tables.TableStore(spark, root).latest("fact_rentals")["version"]
    with pytest.raises(ValueError, match="alone"):
        refresh.refresh_table(spark, data, root, "ods_leads_hist", later)


def test_status_staging_is_empty_after_the_merge(spark, loaded):
    store = tables.TableStore(spark, loaded[1])
    assert store.read_latest(refresh.STATUS_STAGING, S.STATUS_STG).count() == 0
    assert store.read("2026-01-02T03-00-00", refresh.STATUS_STAGING, S.STATUS_STG).count() > 0


def test_dimension_outcomes_add_up(spark, loaded):
    _, root, _, runs = loaded
    rows = {(r["run_ts"], r["table_name"]): r["row_count"] for r in runs}
    log = refresh.dimension_outcomes(spark, root).collect()
    assert len(log) == 6
    for r in log:
        assert r["inserted"] + r["updated"] + r["unchanged"] == rows[r["run_ts"], r["dimension"]]


def test_inserting_a_late_extract_again_changes_nothing(spark, loaded):
    data, root, _, _ = loaded
    whole = refresh.read_committed(spark, root, history.run_ts_for(SECOND), "ods_leads_hist")
    first, second = (history.staged_source(spark, data, "leads", day) for day in (FIRST, SECOND))
    again = history.insert_late_extract(whole, first, "leads", history.run_ts_for(FIRST), [(second, history.run_ts_for(SECOND))])
    assert Counter(again.collect()) == Counter(whole.collect())


def test_new_violations_fail_a_merge_and_inherited_ones_do_not(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    columns = "id long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, load_date timestamp_ntz"
    # Neither version of id 1 is open, though the earlier history never closed the first.
    prior = spark.createDataFrame([(1, t1, None, False, t1), (2, t1, None, True, t1)], columns)
    opened = spark.createDataFrame([(1, t2, None, True, t2)], columns)
    history.assert_merge_clean(prior.unionByName(opened), prior, "h", t2)
    twice = spark.createDataFrame([(2, t2, None, True, t2)], columns)
    with pytest.raises(history.HistoryIntegrityError):
        history.assert_merge_clean(prior.unionByName(twice), prior, "h", t2)


def test_outcomes_of_an_upsert(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    target = spark.createDataFrame([(1, "a", t1), (2, None, t1), (3, "c", t1)], "id long, v string, load_date timestamp_ntz")
    source = spark.createDataFrame([(1, "a"), (2, ""), (4, None)], "id long, v string")
    merged = upsert_if_changed(target, source, ["id"], t2, outcome=warehouse.OUTCOME).collect()
    assert {r["id"]: r["outcome"] for r in merged} == {1: "unchanged", 2: "updated", 3: "unchanged", 4: "inserted"}


def test_a_second_snapshot_replaces_the_first(spark):
    path = new_run_folder(spark, "snapshot_test")
    for text in ("first", "second"):
        write_json_snapshot(spark.createDataFrame([(text,)], "v string"), path)
        assert [r["v"] for r in read_json_snapshot(spark, path, "v string").collect()] == [text]


def test_bodies_of_one_page_are_ordered_by_text(spark, tmp_path):
    # Made-up pages: one landed twice with different bodies, the later text first.
    bodies = [('{"_embedded": {"elements": [{"id": 1, "name": "%s"}]}}' % name) for name in ("b", "a")]
    pages = spark.createDataFrame([(FIRST, 1, bodies[0]), (FIRST, 1, bodies[1]), (FIRST, 2, "x")], "extract_date date, page int, body string")
    pages.coalesce(1).write.parquet(str(tmp_path / "client_pages.parquet"))
    ordered = tables.with_body_order(tables.load_pages(spark, str(tmp_path), "client_pages"))
    assert [r["body"] for r in ordered.where("page = 1").orderBy("landing_seq").collect()] == sorted(bodies)
