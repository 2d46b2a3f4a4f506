"""Monitoring reports derived from the gold tables.

All are grouped aggregations or partitioned windows over an upstream table;
none needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions import REQUIRED_METRICS, VARIABLES

_HOUR_MICROS = 3_600_000_000


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def _whole_hours(later: Column | str, earlier: Column | str) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_HOUR_MICROS)).cast("bigint")


# Reports over completeness_kpis.


def missing_metric_summary(kpis: DataFrame, metrics: list[str] = REQUIRED_METRICS) -> DataFrame:
    """Per required metric: hours missing it, out of all hours with a known hour."""
    hours = kpis.filter(F.col("hour_ts").isNotNull())
    totals = hours.agg(
        *[F.count_if(F.array_contains("missing_metrics", m)).alias(f"m{i}") for i, m in enumerate(metrics)],
        F.count(F.lit(1)).alias("hours_total"),
    )
    stacked = ", ".join(f"'{m}', m{i}" for i, m in enumerate(metrics))
    return totals.selectExpr(f"stack({len(metrics)}, {stacked}) AS (metric, hours_missing)", "hours_total")


def kpi_daily_summary(kpis: DataFrame) -> DataFrame:
    """Per UTC day: forecast hours, complete hours and hours still predicted."""
    return (
        kpis.filter(F.col("hour_ts").isNotNull())
        .groupBy(F.to_date("hour_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(F.col("is_complete")).alias("complete_hours"),
            F.count_if(F.col("is_prediction")).alias("prediction_hours"),
        )
    )


# Reports over forecast_changes.


def largest_forecast_changes(changes: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the ``k`` target hours and variables that moved most since the previous run."""
    w = Window.partitionBy("forecast_run_ts").orderBy(F.col("abs_delta").desc(), "target_hour_ts", "variable")
    return (
        changes.filter(_valid("abs_delta"))
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("forecast_run_ts", "rank", "target_hour_ts", "variable", "value_double", "prev_value", "delta")
    )


def forecast_run_summary(changes: DataFrame) -> DataFrame:
    """Per run: target hours covered, hours compared with a previous run, mean and largest change."""
    valid_abs = F.when(_valid("abs_delta"), F.col("abs_delta"))
    return changes.groupBy("forecast_run_ts").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count("delta").alias("compared"),
        F.avg(valid_abs).alias("mean_abs_delta"),
        F.max(valid_abs).alias("max_abs_delta"),
    )


def lead_time_change_profile(changes: DataFrame) -> DataFrame:
    """How much forecasts move between runs, by variable and whole hours of lead time."""
    valid_abs = F.when(_valid("abs_delta"), F.col("abs_delta"))
    valid_pct = F.when(_valid("abs_pct_change"), F.col("abs_pct_change"))
    return changes.groupBy("variable", _whole_hours("target_hour_ts", "forecast_run_ts").alias("lead_hours")).agg(
        F.count(valid_abs).alias("n"),
        F.avg(valid_abs).alias("mean_abs_delta"),
        F.avg(valid_pct).alias("mean_abs_pct_change"),
    )


# Reports over geo_hourly.


def hourly_station_count_approx(geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations with a value, per hour and variable (HyperLogLog++)."""
    reporting = F.when(F.col("value").isNotNull(), F.col("station_eoi"))
    return geo.groupBy("hour_ts", "variable").agg(
        F.approx_count_distinct(reporting, rsd=rsd).cast("bigint").alias("stations_approx")
    )


def hourly_variable_stats(geo: DataFrame) -> DataFrame:
    """Per hour and variable: reporting stations and the spread of their values."""
    valid = _valid("value")
    value = F.when(valid, F.col("value"))
    return geo.groupBy("hour_ts", "variable").agg(
        F.count_distinct(F.when(valid, F.col("station_eoi"))).alias("stations"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    )


def station_completeness(geo: DataFrame) -> DataFrame:
    """Share of hours with a value, per station and variable."""
    per_hour = geo.groupBy("station_eoi", "variable", "hour_ts").agg(
        F.max(F.col("value").isNotNull()).alias("has_value")
    )
    return (
        per_hour.groupBy("station_eoi", "variable")
        .agg(F.count(F.lit(1)).alias("hours"), F.count_if("has_value").alias("hours_with_value"))
        .withColumn("share", F.col("hours_with_value") / F.col("hours"))
    )


def station_daily_peak(geo: DataFrame) -> DataFrame:
    """Each station's daily peak value per variable and the earliest hour it occurred."""
    per_hour = geo.groupBy("station_eoi", F.to_date("hour_ts").alias("date"), "variable", "hour_ts").agg(
        F.max(F.when(_valid("value"), F.col("value"))).alias("hour_value")
    )
    # Highest value first, then the earliest hour.
    pick = F.struct(F.col("hour_value"), (-F.unix_micros("hour_ts")).alias("earliest"))
    return (
        per_hour.groupBy("station_eoi", "date", "variable")
        .agg(
            F.max("hour_value").alias("peak_value"),
            F.max_by("hour_ts", pick).alias("peak_hour"),
            F.count(F.lit(1)).alias("hours"),
        )
        .filter(F.col("peak_value").isNotNull())
    )


def renamed_station_hours(geo: DataFrame) -> DataFrame:
    """Station hours with more than one name, position or municipality."""
    return (
        geo.groupBy("hour_ts", "station_eoi", "variable")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("station_name")).alias("names"))
        .filter(F.col("n_rows") >= 2)
    )


def station_hourly_wide(geo: DataFrame, variables: list[str] = VARIABLES) -> DataFrame:
    """One row per station and hour with the variables side by side."""
    return geo.groupBy("hour_ts", "station_eoi", "station_name", "latitude", "longitude", "kommune").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables]
    )


# Reports over the cleaned rows.


def record_hash_collisions(cleaned_rows: DataFrame) -> DataFrame:
    """Record hashes shared by two or more distinct business keys."""
    keys = cleaned_rows.select("station_eoi", "time_from", "time_to", "variable", "record_hash").distinct()
    return keys.groupBy("record_hash").agg(F.count(F.lit(1)).alias("n_keys")).filter(F.col("n_keys") >= 2)


def same_instant_keys(cleaned_rows: DataFrame) -> DataFrame:
    """Keys whose time texts differ but denote the same interval."""
    return (
        cleaned_rows.filter(F.col("time_from_ts").isNotNull() & F.col("time_to_ts").isNotNull())
        .groupBy("station_eoi", "time_from_ts", "time_to_ts", "variable")
        .agg(F.count_distinct("time_from", "time_to").alias("n_spellings"))
        .filter(F.col("n_spellings") >= 2)
    )
