"""Batch jobs over a folder of stored tables: bronze to silver to gold.

Each job takes the Spark session and the folder holding the tables (one
Parquet dataset per table, named ``<table>.parquet``) and returns a lazy
DataFrame. Parameters default to the values used by the bundled reports;
pass others to build a different cutoff or selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators import clean, gold, history, ranges
from airtrail.session import new_work_dir, use_utc
from airtrail.sources.tables import read_table

# Build time of the dashboard tables in the bundled reports.
REPORT_AS_OF = "2026-02-12T00:00:00Z"
# Moment at which the bundled history report looks at the forecast.
HISTORY_AT = "2026-02-09T00:00:00Z"


def as_timestamp_text(ts: str) -> str:
    """ISO text accepted by a timestamp cast (``Z`` read as UTC)."""
    return ts.replace("T", " ").replace("Z", "")


def bronze(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "bronze_rows")


def cleaned_rows(spark: SparkSession, tables: str) -> DataFrame:
    return clean.cleaned(bronze(spark, tables))


def current(spark: SparkSession, tables: str) -> DataFrame:
    return history.current_from_bronze(bronze(spark, tables))


def versions(spark: SparkSession, tables: str) -> DataFrame:
    return history.history_from_bronze(bronze(spark, tables))


def geo(spark: SparkSession, tables: str) -> DataFrame:
    return gold.geo_hourly(current(spark, tables))


def latest(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return gold.latest_with_trend(geo(spark, tables), as_timestamp_text(as_of))


# Cleaning and quality rules over bronze.


def clean_types(spark: SparkSession, tables: str) -> DataFrame:
    """Typed interval ends and value for every bronze row."""
    typed = clean.clean_types(bronze(spark, tables))
    return typed.select("source_file", "line_no", "time_from_ts", "time_to_ts", "value_double")


def record_hash(spark: SparkSession, tables: str) -> DataFrame:
    """The key hash of every bronze row."""
    typed = clean.clean_types(bronze(spark, tables))
    return typed.select("source_file", "line_no", "record_hash")


def drop_rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    return clean.drop_rule_counts(bronze(spark, tables))


def quarantined_rows(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """Store the bronze rows failing a drop rule in their own table and return it."""
    path = quarantine_path or new_work_dir(spark, "quarantine")
    clean.quarantined_rows(bronze(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def row_validity_flags(spark: SparkSession, tables: str) -> DataFrame:
    return clean.row_validity_flags(cleaned_rows(spark, tables))


# Silver.


def scd1_current(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables)


def scd2_history(spark: SparkSession, tables: str) -> DataFrame:
    return versions(spark, tables)


def history_as_of(spark: SparkSession, tables: str, at: str = HISTORY_AT) -> DataFrame:
    return history.history_as_of(versions(spark, tables), as_timestamp_text(at))


def scd_invariant_check(spark: SparkSession, tables: str) -> DataFrame:
    return history.scd_invariant_check(versions(spark, tables), current(spark, tables))


def key_revision_counts(spark: SparkSession, tables: str) -> DataFrame:
    return history.key_revision_counts(versions(spark, tables))


def forecast_error_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return history.forecast_error_distribution(versions(spark, tables))


def late_version_overwrites(spark: SparkSession, tables: str) -> DataFrame:
    return history.late_version_overwrites(versions(spark, tables))


def forecast_revision_error(spark: SparkSession, tables: str) -> DataFrame:
    return history.forecast_revision_error(versions(spark, tables))


# Gold.


def hourly_wide(spark: SparkSession, tables: str) -> DataFrame:
    return gold.hourly_wide(current(spark, tables))


def completeness_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return gold.completeness_kpis(hourly_wide(spark, tables))


def daily_average(spark: SparkSession, tables: str) -> DataFrame:
    return gold.daily_average(current(spark, tables))


def kommune_daily_average(spark: SparkSession, tables: str) -> DataFrame:
    return gold.kommune_daily_average(current(spark, tables))


def daily_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return gold.daily_value_quantiles(current(spark, tables))


def run_hour_max(spark: SparkSession, tables: str) -> DataFrame:
    return gold.run_hour_max(versions(spark, tables))


def forecast_changes(spark: SparkSession, tables: str) -> DataFrame:
    return gold.forecast_changes(run_hour_max(spark, tables))


def geo_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return geo(spark, tables)


def series_delta(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return gold.series_delta(geo(spark, tables), as_timestamp_text(as_of))


def latest_with_trend(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return latest(spark, tables, as_of)


def forecast_ranges(spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The range in which each coming hour's value will settle, from what was ingested by ``as_of``."""
    moment = as_timestamp_text(as_of)
    known = bronze(spark, tables).filter(F.col("_ingest_ts") <= F.lit(moment).cast("timestamp"))
    return ranges.forecast_ranges(history.history_from_bronze(known), moment)
