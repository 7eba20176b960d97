"""Every job of the warehouse by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetstar.plans import history, insights, quality, refresh, reports, staging, trends, warehouse

_MODULES = (staging, history, warehouse, refresh, reports, trends, quality, insights)

_NAMES = [
    "read_car_pages", "read_client_pages", "flatten_lead_statuses", "parse_car_elements", "parse_client_elements",
    "parse_lead_records", "staging_load_counts", "quarantine_bad_records", "malformed_page_report",
    "load_car_staging", "load_client_staging", "load_lead_staging", "load_lead_staging_latest",
    "lead_snapshot_roundtrip", "merge_car_history", "merge_client_history", "merge_lead_history",
    "bootstrap_lead_history", "car_change_set", "client_change_set", "lead_change_set", "history_integrity_check",
    "load_status_dictionary", "build_dim_car", "build_dim_client", "build_dim_status", "build_fact_rentals",
    "build_fact_lead_status_change", "build_fact_fleet_usage_day", "daily_refresh", "replay_extract_days",
    "fleet_utilization_by_month", "daily_fleet_occupancy", "overlapping_car_bookings", "car_idle_gaps",
    "top_cars_by_rented_days", "top_clients_by_rentals", "client_rental_summary", "unmatched_rental_plates",
    "duplicate_fleet_plates", "duplicate_client_licenses", "current_lead_versions", "lead_state_as_of",
    "late_lead_updates", "rentals_with_car_as_of_start", "stalled_open_leads", "column_change_frequency",
    "lead_version_stats", "status_change_matrix", "status_dwell_summary", "status_funnel",
    "lead_conversion_by_month", "won_budget_by_month", "rented_days_by_model_month", "normalized_plate_matching",
    "client_identity_clusters", "lead_dailyrate_parsed", "duplicate_lead_records", "status_dictionary_diff",
    "unknown_custom_fields", "approx_distinct_clients_per_car", "approx_dwell_quantiles", "approx_top_plates",
    "lead_outcome_scores", "fleet_demand_forecast", "backfill_lead_extract", "continue_warehouse", "dimension_change_log",
    "daily_status_snapshot", "lead_status_stays", "fleet_revenue_by_month", "client_retention_by_month", "stale_fleet_usage_days",
]


def _find(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {name: _find(name) for name in _NAMES}
