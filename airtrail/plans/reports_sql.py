"""DuckDB statements stating what the dashboard, monitoring and file reports return.

Written independently of the Spark jobs over views named after the stored
tables; tests compare the jobs with them. They reuse the silver and gold
definitions of ``silver_gold_sql``.
"""

from __future__ import annotations

from airtrail.plans.silver_gold_sql import (
    CLEANED_CTE,
    CURRENT_CTE,
    GEO_CTE,
    HISTORY_CTE,
    HOURLY_WIDE_CTE,
    RUN_HOUR_MAX_CTE,
    duck_number,
    duck_timestamp,
    series_cte,
)

AS_OF = "2026-02-12 00:00:00"
HISTORY_AT = "2026-02-09 00:00:00"


def _bigint(expr: str) -> str:
    return f"CAST({expr} AS BIGINT)"


def _count_if(cond: str) -> str:
    return _bigint(f"count(*) FILTER (WHERE {cond})")


def _hours(later: str, earlier: str) -> str:
    return _bigint(f"floor((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)")


LATEST = series_cte(AS_OF)
SLICE = LATEST + ",\nsel AS (SELECT * FROM latest WHERE variable = 'AQI')"

DASHBOARD_SLICE_SQL = SLICE + "\nSELECT * FROM sel"
MAP_POINTS_SQL = SLICE + "\nSELECT trend, latitude, longitude, kommune, station_name, hour_ts, value FROM sel"
STATION_TOTALS_SQL = (
    SLICE
    + "\nSELECT kommune, date_trunc('hour', hour_ts) AS hour_ts, station_name, sum(value) AS total"
    + " FROM sel GROUP BY ALL"
)
TOP_STATIONS_SQL = (
    SLICE
    + """
SELECT CAST(rank AS INT) AS rank, station_name, total FROM (
  SELECT station_name, total,
         row_number() OVER (ORDER BY total DESC NULLS LAST, station_name ASC NULLS LAST) AS rank
  FROM (SELECT station_name, sum(value) AS total FROM sel GROUP BY station_name))
WHERE rank <= 10"""
)
TOP_STATIONS_ALL_SELECTIONS_SQL = (
    LATEST
    + """,
selections AS (
  SELECT variable, kommune, station_name, sum(value) AS total FROM latest WHERE kommune IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT variable, NULL AS kommune, station_name, sum(value) AS total FROM latest GROUP BY variable, station_name
)
SELECT variable, kommune, CAST(rank AS INT) AS rank, station_name, total FROM (
  SELECT *, row_number() OVER (PARTITION BY variable, kommune
                               ORDER BY total DESC NULLS LAST, station_name ASC NULLS LAST) AS rank
  FROM selections)
WHERE rank <= 10"""
)
VARIABLE_FACET_COUNTS_SQL = LATEST + "\nSELECT variable, CAST(count(*) AS BIGINT) AS n_rows FROM latest GROUP BY 1"
_AQI_ROWS = _count_if("variable = 'AQI'")
KOMMUNE_FACET_COUNTS_SQL = LATEST + f"\nSELECT kommune, {_AQI_ROWS} AS n_rows FROM latest GROUP BY 1"
KOMMUNE_LATEST_SUMMARY_SQL = (
    LATEST
    + f"""
SELECT kommune, variable, {_bigint('count(DISTINCT station_eoi)')} AS stations, max(value) AS max_value,
       {_count_if("trend = 'Increasing'")} AS n_increasing, {_count_if("trend = 'Decreasing'")} AS n_decreasing,
       {_count_if("trend = 'Flat'")} AS n_flat, {_count_if("trend = 'No trend'")} AS n_no_trend
FROM latest GROUP BY 1, 2"""
)
_CUT = f"date_trunc('hour', TIMESTAMP '{AS_OF}')"
STALE_SERIES_SQL = (
    LATEST
    + f"""
SELECT station_eoi, variable, hour_ts, {_hours(_CUT, 'hour_ts')} AS hours_stale
FROM latest WHERE hour_ts < {_CUT} - INTERVAL 24 HOUR"""
)
UPCOMING_HOURS_SQL = (
    GEO_CTE + f"\nSELECT * FROM geo WHERE hour_ts > {_CUT} AND hour_ts <= {_CUT} + INTERVAL 24 HOUR"
)

KPIS = HOURLY_WIDE_CTE + ",\nk AS (SELECT *, len(missing_metrics) = 0 AS is_complete FROM kpis)"
MISSING_METRIC_SUMMARY_SQL = (
    KPIS
    + """
SELECT m.metric, CAST(count(*) FILTER (WHERE list_contains(k.missing_metrics, m.metric)) AS BIGINT) AS hours_missing,
       CAST(count(*) AS BIGINT) AS hours_total
FROM (VALUES ('AQI'), ('pm25_concentration'), ('pm10_concentration'), ('no2_concentration'), ('o3_concentration'))
     AS m(metric)
JOIN k ON k.hour_ts IS NOT NULL
GROUP BY m.metric"""
)
KPI_DAILY_SUMMARY_SQL = (
    KPIS
    + f"""
SELECT CAST(hour_ts AS DATE) AS date, {_bigint('count(*)')} AS hours, {_count_if('is_complete')} AS complete_hours,
       {_count_if('is_prediction')} AS prediction_hours
FROM k WHERE hour_ts IS NOT NULL GROUP BY 1"""
)

_VALID_ABS = "CASE WHEN abs_delta IS NOT NULL AND NOT isnan(abs_delta) THEN abs_delta END"
LARGEST_FORECAST_CHANGES_SQL = (
    RUN_HOUR_MAX_CTE
    + """
SELECT forecast_run_ts, CAST(rank AS INT) AS rank, target_hour_ts, variable, value_double, prev_value, delta FROM (
  SELECT *, row_number() OVER (PARTITION BY forecast_run_ts ORDER BY abs_delta DESC, target_hour_ts, variable) AS rank
  FROM changes WHERE abs_delta IS NOT NULL AND NOT isnan(abs_delta))
WHERE rank <= 10"""
)
FORECAST_RUN_SUMMARY_SQL = (
    RUN_HOUR_MAX_CTE
    + f"""
SELECT forecast_run_ts, {_bigint('count(*)')} AS groups, {_bigint('count(delta)')} AS compared,
       avg({_VALID_ABS}) AS mean_abs_delta, max({_VALID_ABS}) AS max_abs_delta
FROM changes GROUP BY 1"""
)
LEAD_TIME_CHANGE_PROFILE_SQL = (
    RUN_HOUR_MAX_CTE
    + f"""
SELECT variable, {_hours('target_hour_ts', 'forecast_run_ts')} AS lead_hours, {_bigint(f'count({_VALID_ABS})')} AS n,
       avg({_VALID_ABS}) AS mean_abs_delta,
       avg(CASE WHEN abs_pct_change IS NOT NULL AND NOT isnan(abs_pct_change) THEN abs_pct_change END)
         AS mean_abs_pct_change
FROM changes GROUP BY 1, 2"""
)

_VALID_VALUE = "value IS NOT NULL AND NOT isnan(value)"
HOURLY_VARIABLE_STATS_SQL = (
    GEO_CTE
    + f"""
SELECT hour_ts, variable, {_bigint(f'count(DISTINCT CASE WHEN {_VALID_VALUE} THEN station_eoi END)')} AS stations,
       min(CASE WHEN {_VALID_VALUE} THEN value END) AS min_value,
       max(CASE WHEN {_VALID_VALUE} THEN value END) AS max_value,
       avg(CASE WHEN {_VALID_VALUE} THEN value END) AS mean_value
FROM geo GROUP BY 1, 2"""
)
STATION_COMPLETENESS_SQL = (
    GEO_CTE
    + f"""
SELECT station_eoi, variable, {_bigint('count(DISTINCT hour_ts)')} AS hours,
       {_bigint('count(DISTINCT CASE WHEN value IS NOT NULL THEN hour_ts END)')} AS hours_with_value,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN hour_ts END) / count(DISTINCT hour_ts) AS share
FROM geo GROUP BY 1, 2"""
)
STATION_DAILY_PEAK_SQL = (
    GEO_CTE
    + f""",
peaks AS (
  SELECT station_eoi, CAST(hour_ts AS DATE) AS date, variable, max(CASE WHEN {_VALID_VALUE} THEN value END) AS peak,
         count(DISTINCT hour_ts) AS hours
  FROM geo GROUP BY 1, 2, 3
)
SELECT p.station_eoi, p.date, p.variable, p.peak AS peak_value,
       (SELECT min(g.hour_ts) FROM geo g
        WHERE g.station_eoi IS NOT DISTINCT FROM p.station_eoi AND g.variable IS NOT DISTINCT FROM p.variable
          AND CAST(g.hour_ts AS DATE) = p.date AND g.value = p.peak) AS peak_hour,
       CAST(p.hours AS BIGINT) AS hours
FROM peaks p WHERE p.peak IS NOT NULL"""
)
RENAMED_STATION_HOURS_SQL = (
    GEO_CTE
    + """
SELECT hour_ts, station_eoi, variable, CAST(count(*) AS BIGINT) AS n_rows,
       list_sort(list_distinct(list(station_name) FILTER (WHERE station_name IS NOT NULL))) AS names
FROM geo GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
)
STATION_HOURLY_WIDE_SQL = (
    GEO_CTE
    + """
SELECT hour_ts, station_eoi, station_name, latitude, longitude, kommune,
       max(CASE WHEN variable = 'AQI' THEN value END) AS AQI,
       max(CASE WHEN variable = 'pm25_concentration' THEN value END) AS pm25_concentration,
       max(CASE WHEN variable = 'pm10_concentration' THEN value END) AS pm10_concentration,
       max(CASE WHEN variable = 'no2_concentration' THEN value END) AS no2_concentration,
       max(CASE WHEN variable = 'o3_concentration' THEN value END) AS o3_concentration,
       max(CASE WHEN variable = 'so2_concentration' THEN value END) AS so2_concentration
FROM geo GROUP BY ALL"""
)
RECORD_HASH_COLLISIONS_SQL = (
    CLEANED_CTE
    + """
SELECT record_hash, CAST(count(*) AS BIGINT) AS n_keys FROM (
  SELECT DISTINCT station_eoi, time_from, time_to, variable, record_hash FROM cleaned)
GROUP BY 1 HAVING count(*) >= 2"""
)
SAME_INSTANT_KEYS_SQL = (
    CLEANED_CTE
    + """
SELECT station_eoi, time_from_ts, time_to_ts, variable, CAST(count(DISTINCT (time_from, time_to)) AS BIGINT) AS n_spellings
FROM cleaned WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (time_from, time_to)) >= 2"""
)

FILE_QUALITY_REPORT_SQL = f"""
SELECT source_file, {_bigint('count(*)')} AS rows,
       {_count_if('time_from IS NULL OR variable IS NULL')} AS dropped,
       {_count_if('value IS NULL')} AS null_value,
       {_count_if(f'value IS NOT NULL AND {duck_number("value")} IS NULL')} AS bad_value,
       {_count_if(f'(time_from IS NOT NULL AND {duck_timestamp("time_from")} IS NULL) OR (time_to IS NOT NULL AND {duck_timestamp("time_to")} IS NULL)')} AS bad_time
FROM bronze_rows GROUP BY 1"""

_FILES = f"""files AS (
  SELECT source_file, split_part(source_file, '/', 1) AS area, min(ingested_at_utc) AS ingested_at_utc,
         min(_ingest_ts) AS _ingest_ts
  FROM bronze_rows GROUP BY 1, 2
),
runs AS (SELECT *, {duck_timestamp('ingested_at_utc')} AS run_ts FROM files)"""

LATE_FILE_REPORT_SQL = f"""
WITH {_FILES}
SELECT a.source_file, a.run_ts, a._ingest_ts,
       (epoch_us(a._ingest_ts) - epoch_us(a.run_ts)) / 1000000.0 AS lag_seconds,
       EXISTS (SELECT 1 FROM runs b WHERE b.area = a.area AND b.run_ts > a.run_ts AND b._ingest_ts < a._ingest_ts)
         AS out_of_order
FROM runs a"""

REPEATED_ENTRIES_SQL = """
SELECT source_file, station_eoi, time_from, time_to, variable, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS differing
FROM bronze_rows GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2"""

RUN_COVERAGE_SQL = f"""
SELECT source_file, {_bigint('count(*)')} AS rows, {_bigint('count(DISTINCT station_eoi)')} AS stations,
       {_bigint('count(DISTINCT variable)')} AS variables, min({duck_timestamp('time_from')}) AS first_target,
       max({duck_timestamp('time_from')}) AS last_target
FROM bronze_rows GROUP BY 1"""

ROW_VALIDITY_FLAGS_SQL = (
    CLEANED_CTE
    + """
SELECT source_file, line_no,
       coalesce(time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL AND time_to_ts - time_from_ts < INTERVAL 1 HOUR, false)
         AS strict_valid,
       coalesce(time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL AND time_to_ts - time_from_ts <= INTERVAL 1 HOUR, false)
         AS inclusive_valid,
       latitude IS NOT NULL AND longitude IS NOT NULL AS coordinates_valid
FROM cleaned"""
)

HISTORY_AS_OF_SQL = (
    HISTORY_CTE
    + f"""
SELECT * FROM history
WHERE valid_from <= TIMESTAMP '{HISTORY_AT}' AND (valid_to IS NULL OR valid_to > TIMESTAMP '{HISTORY_AT}')"""
)

KEY_REVISION_COUNTS_SQL = (
    HISTORY_CTE
    + """,
marked AS (
  SELECT station_eoi, time_from, time_to, variable,
         lag(valid_from) OVER w IS NOT NULL
           AND (value_double IS DISTINCT FROM lag(value_double) OVER w) AS changed
  FROM history WINDOW w AS (PARTITION BY station_eoi, time_from, time_to, variable ORDER BY valid_from)
),
per_key AS (
  SELECT station_eoi, time_from, time_to, variable, count(*) AS versions, count(*) FILTER (WHERE changed) AS changes
  FROM marked GROUP BY 1, 2, 3, 4
)
SELECT station_eoi, variable, CAST(count(*) AS BIGINT) AS keys, CAST(sum(versions) AS BIGINT) AS versions,
       CAST(sum(changes) AS BIGINT) AS value_changes
FROM per_key GROUP BY 1, 2"""
)

FORECAST_REVISION_ERROR_SQL = (
    HISTORY_CTE
    + f"""
SELECT h.variable, {_hours('h.time_from_ts', 'h.valid_from')} AS lead_hours, CAST(count(*) AS BIGINT) AS n,
       avg(abs(h.value_double - c.value_double)) AS mean_abs_diff
FROM history h JOIN current c
  ON h.station_eoi IS NOT DISTINCT FROM c.station_eoi AND h.time_from IS NOT DISTINCT FROM c.time_from
 AND h.time_to IS NOT DISTINCT FROM c.time_to AND h.variable IS NOT DISTINCT FROM c.variable
WHERE h.time_from_ts IS NOT NULL AND h.value_double IS NOT NULL AND NOT isnan(h.value_double)
  AND c.value_double IS NOT NULL AND NOT isnan(c.value_double)
GROUP BY 1, 2"""
)

KOMMUNE_DAILY_AVERAGE_SQL = (
    CURRENT_CTE
    + """
SELECT CAST(time_from_ts AS DATE) AS date, kommune, variable, avg(value_double) AS avg_value,
       CAST(count(value_double) AS BIGINT) AS n_values
FROM current
WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL AND time_to_ts - time_from_ts < INTERVAL 1 HOUR
GROUP BY 1, 2, 3"""
)

SCD_INVARIANT_CHECK_SQL = """
SELECT * FROM (VALUES ('one_open_version', CAST(0 AS BIGINT)), ('no_gap_or_overlap', CAST(0 AS BIGINT)),
                      ('open_equals_current', CAST(0 AS BIGINT)), ('positive_interval', CAST(0 AS BIGINT)))
  AS t("check", violations)"""

LATE_VERSION_OVERWRITES_SQL = (
    HISTORY_CTE
    + """,
newest AS (
  SELECT *, max(ingested_at_utc) OVER k AS newest_run,
         arg_max_null(value_double, (ingested_at_utc, valid_from)) OVER k AS newest_run_value
  FROM history WINDOW k AS (PARTITION BY station_eoi, time_from, time_to, variable)
)
SELECT station_eoi, time_from, time_to, variable, ingested_at_utc AS current_run, value_double AS current_value,
       newest_run, newest_run_value, valid_from AS overwritten_at
FROM newest WHERE valid_to IS NULL AND ingested_at_utc < newest_run"""
)
