"""Silver and gold jobs against independent DuckDB statements over the same tables."""

import pytest

from airtrail.plans import silver_gold as jobs
from airtrail.plans import silver_gold_sql as sql
from tests.frames import assert_same, data_dir

AS_OF = "2026-02-12 00:00:00"

CASES = {
    "clean_types": (jobs.clean_types, sql.CLEAN_TYPES_SQL),
    "record_hash": (jobs.record_hash, sql.RECORD_HASH_SQL),
    "drop_rule_counts": (jobs.drop_rule_counts, sql.DROP_RULE_COUNTS_SQL),
    "quarantined_rows": (jobs.quarantined_rows, sql.QUARANTINED_ROWS_SQL),
    "scd1_current": (jobs.scd1_current, sql.SCD1_CURRENT_SQL),
    "scd2_history": (jobs.scd2_history, sql.SCD2_HISTORY_SQL),
    "hourly_wide": (jobs.hourly_wide, sql.HOURLY_WIDE_SQL),
    "completeness_kpis": (jobs.completeness_kpis, sql.COMPLETENESS_KPIS_SQL),
    "daily_average": (jobs.daily_average, sql.DAILY_AVERAGE_SQL),
    "run_hour_max": (jobs.run_hour_max, sql.RUN_HOUR_MAX_SQL),
    "forecast_changes": (jobs.forecast_changes, sql.FORECAST_CHANGES_SQL),
    "geo_hourly": (jobs.geo_hourly, sql.GEO_HOURLY_SQL),
    "series_delta": (jobs.series_delta, sql.series_delta_sql(AS_OF)),
    "latest_with_trend": (jobs.latest_with_trend, sql.latest_with_trend_sql(AS_OF)),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, statement = CASES[name]
    tables = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert_same(job(spark, tables), tables, statement)
