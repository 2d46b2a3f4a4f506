"""Jobs for health reports and for watching deliveries, over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators import deliveries, exposure
from airtrail.plans.silver_gold import bronze, geo
from airtrail.sources.landing import jsonl_scan
from airtrail.sources.tables import read_table


def daily_limit_figures(spark: SparkSession, tables: str) -> DataFrame:
    return exposure.daily_limit_figures(geo(spark, tables))


def pollution_episodes(spark: SparkSession, tables: str, level: float = exposure.POOR_AIR) -> DataFrame:
    return exposure.pollution_episodes(geo(spark, tables), level)


def pollution_spread(
    spark: SparkSession, tables: str, level: float = exposure.POOR_AIR, max_km: float = 100
) -> DataFrame:
    return exposure.pollution_spread(geo(spark, tables), level, max_km)


def nearest_station_fill(spark: SparkSession, tables: str, max_km: float = 100) -> DataFrame:
    return exposure.nearest_station_fill(geo(spark, tables), max_km)


def station_dropouts_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Over all delivered rows: those in bronze and those still waiting in landing files."""
    columns = ["source_file", "ingested_at_utc", "station_eoi", "variable"]
    delivered = bronze(spark, tables).select(*columns)
    for name in ("landing_lines", "later_lines"):
        delivered = delivered.unionByName(jsonl_scan(read_table(spark, tables, name)).select(*columns))
    lists, pollutants = (read_table(spark, tables, name) for name in ("station_lists", "pollutants"))
    return deliveries.station_dropouts_by_run(delivered, lists, pollutants)


def landing_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    columns = ["source_file", "landed_at", "line"]
    first, later = (read_table(spark, tables, name).select(*columns) for name in ("landing_lines", "later_lines"))
    return deliveries.landing_field_drift(first.unionByName(later))
