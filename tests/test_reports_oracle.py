"""Report jobs against independent DuckDB statements over the same tables."""

import pytest

from airtrail.plans import reports as jobs
from airtrail.plans import reports_sql as sql
from airtrail.plans import silver_gold as silver_jobs
from tests.frames import assert_same, data_dir

CASES = {
    "dashboard_slice": (jobs.dashboard_slice, sql.DASHBOARD_SLICE_SQL),
    "map_points": (jobs.map_points, sql.MAP_POINTS_SQL),
    "station_totals": (jobs.station_totals, sql.STATION_TOTALS_SQL),
    "top_stations": (jobs.top_stations, sql.TOP_STATIONS_SQL),
    "top_stations_all_selections": (jobs.top_stations_all_selections, sql.TOP_STATIONS_ALL_SELECTIONS_SQL),
    "variable_facet_counts": (jobs.variable_facet_counts, sql.VARIABLE_FACET_COUNTS_SQL),
    "kommune_facet_counts": (jobs.kommune_facet_counts, sql.KOMMUNE_FACET_COUNTS_SQL),
    "kommune_latest_summary": (jobs.kommune_latest_summary, sql.KOMMUNE_LATEST_SUMMARY_SQL),
    "stale_series": (jobs.stale_series, sql.STALE_SERIES_SQL),
    "upcoming_hours": (jobs.upcoming_hours, sql.UPCOMING_HOURS_SQL),
    "missing_metric_summary": (jobs.missing_metric_summary, sql.MISSING_METRIC_SUMMARY_SQL),
    "kpi_daily_summary": (jobs.kpi_daily_summary, sql.KPI_DAILY_SUMMARY_SQL),
    "largest_forecast_changes": (jobs.largest_forecast_changes, sql.LARGEST_FORECAST_CHANGES_SQL),
    "forecast_run_summary": (jobs.forecast_run_summary, sql.FORECAST_RUN_SUMMARY_SQL),
    "lead_time_change_profile": (jobs.lead_time_change_profile, sql.LEAD_TIME_CHANGE_PROFILE_SQL),
    "hourly_variable_stats": (jobs.hourly_variable_stats, sql.HOURLY_VARIABLE_STATS_SQL),
    "station_completeness": (jobs.station_completeness, sql.STATION_COMPLETENESS_SQL),
    "station_daily_peak": (jobs.station_daily_peak, sql.STATION_DAILY_PEAK_SQL),
    "renamed_station_hours": (jobs.renamed_station_hours, sql.RENAMED_STATION_HOURS_SQL),
    "station_hourly_wide": (jobs.station_hourly_wide, sql.STATION_HOURLY_WIDE_SQL),
    "record_hash_collisions": (jobs.record_hash_collisions, sql.RECORD_HASH_COLLISIONS_SQL),
    "same_instant_keys": (jobs.same_instant_keys, sql.SAME_INSTANT_KEYS_SQL),
    "file_quality_report": (jobs.file_quality_report, sql.FILE_QUALITY_REPORT_SQL),
    "late_file_report": (jobs.late_file_report, sql.LATE_FILE_REPORT_SQL),
    "repeated_entries": (jobs.repeated_entries, sql.REPEATED_ENTRIES_SQL),
    "run_coverage": (jobs.run_coverage, sql.RUN_COVERAGE_SQL),
    "row_validity_flags": (silver_jobs.row_validity_flags, sql.ROW_VALIDITY_FLAGS_SQL),
    "history_as_of": (silver_jobs.history_as_of, sql.HISTORY_AS_OF_SQL),
    "key_revision_counts": (silver_jobs.key_revision_counts, sql.KEY_REVISION_COUNTS_SQL),
    "forecast_revision_error": (silver_jobs.forecast_revision_error, sql.FORECAST_REVISION_ERROR_SQL),
    "kommune_daily_average": (silver_jobs.kommune_daily_average, sql.KOMMUNE_DAILY_AVERAGE_SQL),
    "scd_invariant_check": (silver_jobs.scd_invariant_check, sql.SCD_INVARIANT_CHECK_SQL),
    "late_version_overwrites": (silver_jobs.late_version_overwrites, sql.LATE_VERSION_OVERWRITES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, statement = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, statement)
