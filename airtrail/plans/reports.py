"""Dashboard, monitoring and file reports over a folder of stored tables.

Each job takes the Spark session and the table folder and returns a lazy
DataFrame; see ``airtrail.plans.silver_gold`` for the tables they build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators import files, reports, serve
from airtrail.plans.silver_gold import (
    REPORT_AS_OF,
    as_timestamp_text,
    bronze,
    cleaned_rows,
    completeness_kpis,
    forecast_changes,
    geo,
    latest,
)

# Dashboard selection.


def dashboard_slice(
    spark: SparkSession, tables: str, variable: str = serve.DEFAULT_VARIABLE, kommune: str | None = None
) -> DataFrame:
    return serve.dashboard_slice(latest(spark, tables), variable, kommune)


def map_points(
    spark: SparkSession, tables: str, variable: str = serve.DEFAULT_VARIABLE, kommune: str | None = None
) -> DataFrame:
    return serve.map_points(dashboard_slice(spark, tables, variable, kommune))


def station_totals(
    spark: SparkSession, tables: str, variable: str = serve.DEFAULT_VARIABLE, kommune: str | None = None
) -> DataFrame:
    return serve.station_totals(dashboard_slice(spark, tables, variable, kommune))


def top_stations(
    spark: SparkSession, tables: str, variable: str = serve.DEFAULT_VARIABLE, kommune: str | None = None
) -> DataFrame:
    return serve.top_stations(dashboard_slice(spark, tables, variable, kommune))


def top_stations_all_selections(spark: SparkSession, tables: str) -> DataFrame:
    return serve.top_stations_all_selections(latest(spark, tables))


def variable_facet_counts(spark: SparkSession, tables: str, kommune: str | None = None) -> DataFrame:
    return serve.variable_facet_counts(latest(spark, tables), kommune)


def kommune_facet_counts(spark: SparkSession, tables: str, variable: str = serve.DEFAULT_VARIABLE) -> DataFrame:
    return serve.kommune_facet_counts(latest(spark, tables), variable)


def kommune_latest_summary(spark: SparkSession, tables: str) -> DataFrame:
    return serve.kommune_latest_summary(latest(spark, tables))


def stale_series(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return serve.stale_series(latest(spark, tables, as_of), as_timestamp_text(as_of))


def upcoming_hours(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return serve.upcoming_hours(geo(spark, tables), as_timestamp_text(as_of))


# Gold monitoring.


def missing_metric_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.missing_metric_summary(completeness_kpis(spark, tables))


def kpi_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.kpi_daily_summary(completeness_kpis(spark, tables))


def largest_forecast_changes(spark: SparkSession, tables: str) -> DataFrame:
    return reports.largest_forecast_changes(forecast_changes(spark, tables))


def forecast_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.forecast_run_summary(forecast_changes(spark, tables))


def lead_time_change_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.lead_time_change_profile(forecast_changes(spark, tables))


def hourly_station_count_approx(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hourly_station_count_approx(geo(spark, tables))


def hourly_variable_stats(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hourly_variable_stats(geo(spark, tables))


def station_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return reports.station_completeness(geo(spark, tables))


def station_daily_peak(spark: SparkSession, tables: str) -> DataFrame:
    return reports.station_daily_peak(geo(spark, tables))


def renamed_station_hours(spark: SparkSession, tables: str) -> DataFrame:
    return reports.renamed_station_hours(geo(spark, tables))


def station_hourly_wide(spark: SparkSession, tables: str) -> DataFrame:
    return reports.station_hourly_wide(geo(spark, tables))


def record_hash_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return reports.record_hash_collisions(cleaned_rows(spark, tables))


def same_instant_keys(spark: SparkSession, tables: str) -> DataFrame:
    return reports.same_instant_keys(cleaned_rows(spark, tables))


# Landing files in bronze.


def file_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return files.file_quality_report(bronze(spark, tables))


def late_file_report(spark: SparkSession, tables: str) -> DataFrame:
    return files.late_file_report(bronze(spark, tables))


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    return files.redelivered_files(bronze(spark, tables))


def repeated_entries(spark: SparkSession, tables: str) -> DataFrame:
    return files.repeated_entries(bronze(spark, tables))


def run_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return files.run_coverage(bronze(spark, tables))
