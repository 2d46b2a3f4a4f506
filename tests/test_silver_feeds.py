"""Withdrawn files and alerts: the jobs against DuckDB, and restarts, replays and repeats on small splits."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airtrail.operators import clean, gold, history
from airtrail.plans import pipeline, silver_gold
from airtrail.plans import silver_feeds_sql as sql
from tests.frames import assert_same, data_dir, rows, spark_rows


def _same(got, want):
    assert sorted(got.columns) == sorted(want.columns)
    assert rows(spark_rows(got), list(want.columns)) == rows(spark_rows(want), list(want.columns))


def _folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alert_feed_matches_duckdb(spark, scale):
    assert_same(pipeline.forecast_alert_feed(spark, data_dir(scale)), data_dir(scale), sql.FORECAST_ALERT_FEED_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawal_matches_duckdb(spark, scale):
    got = pipeline.withdraw_redeliveries(spark, data_dir(scale), database=f"repair_{scale.replace('.', '_')}")
    assert_same(got, data_dir(scale), sql.WITHDRAW_REDELIVERIES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_state_matches_duckdb(spark, scale):
    database = f"newest_run_{scale.replace('.', '_')}"
    got = pipeline.repair_current_state(spark, data_dir(scale), database=database)
    assert_same(got, data_dir(scale), sql.REPAIR_CURRENT_STATE_SQL)
    # No row is lost, and the analytical tables show the repaired state.
    stored = spark.table(f"{database}.current_state")
    _same(spark.table(f"{database}.geo_hourly"), gold.geo_hourly(stored))
    cleaned = silver_gold.cleaned_rows(spark, data_dir(scale))
    usable = cleaned.filter("time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL").count()
    assert spark.table(f"{database}.unusable_times").count() == cleaned.count() - usable


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_matches_duckdb(spark, scale):
    assert_same(pipeline.archive_history(spark, data_dir(scale)), data_dir(scale), sql.ARCHIVE_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_map_matches_duckdb(spark, scale):
    database = f"restated_{scale.replace('.', '_')}"
    got = pipeline.restate_stations(spark, data_dir(scale), database=database)
    assert_same(got, data_dir(scale), sql.RESTATE_STATIONS_SQL)
    _same(spark.table(f"{database}.latest_with_trend"), gold.latest_with_trend(got, "2026-02-12 00:00:00"))


def test_ranges_hold_what_values_become(spark):
    tables, as_of = data_dir("sf0.01"), "2026-02-12 00:00:00"
    found = silver_gold.forecast_ranges(spark, tables).cache()
    assert found.filter("NOT coalesce(low <= high AND NOT isnan(low) AND NOT isnan(high), false)").count() == 0
    known = history.history_as_of(silver_gold.versions(spark, tables), as_of)
    assert found.count() == known.filter(F.col("time_from_ts") > as_of).filter("value_double IS NOT NULL AND NOT isnan(value_double)").count()
    final = silver_gold.current(spark, tables).filter("value_double IS NOT NULL AND NOT isnan(value_double)")
    judged = (
        found.join(final.select(*history.BUSINESS_KEY, "value_double"), history.BUSINESS_KEY)
        .groupBy("variable")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.col("value_double").between(F.col("low"), F.col("high")).cast("int")).alias("held"),
            F.median(F.col("high") - F.col("low")).alias("width"),
            F.percentile(F.abs(F.col("value_double") - F.col("value")), 0.8).alias("moved"),
        )
        .filter("n >= 200")
        .collect()
    )
    assert len(judged) == 6
    assert all(row.held >= 0.7 and row.width <= 3 * row.moved for row in judged), judged


def test_newest_run_wins_in_any_order_of_ingest(spark):
    """Rows are made up for the test: one hour written in two ways, delivered by three runs."""
    columns = "ingested_at_utc string, _ingest_ts string, time_from string, time_to string, value string"
    given = [
        ("2026-02-02T00:00:00Z", "2026-02-02 01:00:00", "2026-02-03T05:00:00Z", "2026-02-03T06:00:00Z", None),
        ("2026-02-01T00:00:00Z", "2026-02-02 09:00:00", "2026-02-03T06:00:00+01:00", "2026-02-03T07:00:00+01:00", "2"),
        (None, "2026-02-02 10:00:00", "2026-02-03T05:00:00Z", "2026-02-03T06:00:00Z", "3"),
        ("2026-02-04T00:00:00Z", "2026-02-04 10:00:00", "2026-02-03T05:00:00Z", "soon", "4"),
    ]
    rows = spark.createDataFrame(given, columns).selectExpr(
        "*", "'AQI' AS variable", "CAST(NULL AS string) AS station_eoi", "'f' AS source_file", "1L AS line_no"
    )
    found = history.newest_run_current(clean.cleaned(rows.withColumn("_ingest_ts", F.col("_ingest_ts").cast("timestamp")))).collect()
    assert [(r.ingested_at_utc, r.value_double) for r in found] == [("2026-02-02T00:00:00Z", None)]
