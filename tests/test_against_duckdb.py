"""Each report, fact and dimension equals its DuckDB statement over the same tables."""

import pytest

from fleetstar.plans import duckdb_sql, history, quality, refresh, reports, staging, trends, upkeep, warehouse
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

JOBS = {
    "build_fact_fleet_usage_day": warehouse.build_fact_fleet_usage_day,
    "build_fact_lead_status_change": warehouse.build_fact_lead_status_change,
    "build_fact_rentals": warehouse.build_fact_rentals,
    "build_dim_car": warehouse.build_dim_car,
    "build_dim_client": warehouse.build_dim_client,
    "build_dim_status": warehouse.build_dim_status,
    "fleet_utilization_by_month": reports.fleet_utilization_by_month,
    "daily_fleet_occupancy": reports.daily_fleet_occupancy,
    "rented_days_by_model_month": reports.rented_days_by_model_month,
    "top_cars_by_rented_days": reports.top_cars_by_rented_days,
    "top_clients_by_rentals": reports.top_clients_by_rentals,
    "client_rental_summary": reports.client_rental_summary,
    "unmatched_rental_plates": reports.unmatched_rental_plates,
    "duplicate_fleet_plates": reports.duplicate_fleet_plates,
    "duplicate_client_licenses": reports.duplicate_client_licenses,
    "current_lead_versions": reports.current_lead_versions,
    "lead_state_as_of": reports.lead_state_as_of,
    "rentals_with_car_as_of_start": reports.rentals_with_car_as_of_start,
    "stalled_open_leads": reports.stalled_open_leads,
    "column_change_frequency": reports.column_change_frequency,
    "lead_version_stats": reports.lead_version_stats,
    "status_change_matrix": reports.status_change_matrix,
    "status_dwell_summary": reports.status_dwell_summary,
    "status_funnel": reports.status_funnel,
    "lead_conversion_by_month": reports.lead_conversion_by_month,
    "won_budget_by_month": reports.won_budget_by_month,
    "overlapping_car_bookings": reports.overlapping_car_bookings,
    "car_idle_gaps": reports.car_idle_gaps,
    "lead_dailyrate_parsed": quality.lead_dailyrate_parsed,
    "normalized_plate_matching": quality.normalized_plate_matching,
    "history_integrity_check": history.history_integrity_check,
    "late_lead_updates": reports.late_lead_updates,
    "duplicate_lead_records": quality.duplicate_lead_records,
    "client_identity_clusters": quality.client_identity_clusters,
    "flatten_lead_statuses": staging.flatten_lead_statuses,
    "read_car_pages": staging.read_car_pages,
    "read_client_pages": staging.read_client_pages,
    "parse_car_elements": staging.parse_car_elements,
    "parse_client_elements": staging.parse_client_elements,
    "parse_lead_records": staging.parse_lead_records,
    "load_car_staging": staging.load_car_staging,
    "load_client_staging": staging.load_client_staging,
    "load_lead_staging": staging.load_lead_staging,
    "staging_load_counts": staging.staging_load_counts,
    "quarantine_bad_records": staging.quarantine_bad_records,
    "malformed_page_report": staging.malformed_page_report,
    "unknown_custom_fields": quality.unknown_custom_fields,
    "merge_car_history": history.merge_car_history,
    "merge_client_history": history.merge_client_history,
    "merge_lead_history": history.merge_lead_history,
    "car_change_set": history.car_change_set,
    "client_change_set": history.client_change_set,
    "lead_change_set": history.lead_change_set,
    "lead_snapshot_roundtrip": staging.lead_snapshot_roundtrip,
    "bootstrap_lead_history": history.bootstrap_lead_history,
    "load_lead_staging_latest": staging.load_lead_staging_latest,
    "load_status_dictionary": warehouse.load_status_dictionary,
    "status_dictionary_diff": quality.status_dictionary_diff,
    "daily_status_snapshot": trends.daily_status_snapshot,
    "lead_status_stays": trends.lead_status_stays,
    "fleet_revenue_by_month": trends.fleet_revenue_by_month,
    "client_retention_by_month": trends.client_retention_by_month,
    "stale_fleet_usage_days": trends.stale_fleet_usage_days,
    "rentals_fact_history": trends.rentals_fact_history,
    "merge_duplicate_clients": upkeep.merge_duplicate_clients,
    "retire_deleted_leads": upkeep.retire_deleted_leads,
    "backfill_lead_extract": history.backfill_lead_extract,
    "daily_refresh": refresh.daily_refresh,
    "replay_extract_days": refresh.replay_extract_days,
}

# Statements whose jobs need input landed first; they are checked with the entry module.
LANDED = {"read_lead_pages", "stream_lead_staging", "stream_fleet_usage_day", "stream_status_changes", "resume_daily_refresh",
          "stream_lead_history_merge"}


@pytest.mark.parametrize("name", sorted(set(duckdb_sql.ALL) - LANDED))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    con = duckdb_over(data_dir)
    cols, expected = rows_of_duckdb(con, duckdb_sql.ALL[name])
    got_df = JOBS[name](spark, data_dir)
    assert got_df.columns == cols
    got = rows_of_spark(got_df)
    assert got == expected, diff(got, expected)
