"""DuckDB statements stating what the silver and gold jobs return.

They are written independently of the Spark code, over views named after the
stored tables (``bronze_rows`` and so on), and serve as a second opinion on
the Spark results in tests. Times are naive UTC timestamps.
"""

from __future__ import annotations

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$"
_NUM = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)$"


def duck_timestamp(c: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({c}, '{_ISO}', {i})"

    local = (
        f"try_strptime({part(1)} || ' ' || {part(2)} || coalesce(nullif({part(3)}, ''), ':00'), "
        f"'%Y-%m-%d %H:%M:%S')"
    )
    z = part(4)
    minutes = (
        f"(CASE WHEN {z} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({z}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({z}, 2, 2) AS INT) * 60 + CAST(substr({z}, 5, 2) AS INT)) END)"
    )
    return f"(CASE WHEN regexp_matches({c}, '{_ISO}') THEN {local} - to_minutes({minutes}) END)"


def duck_number(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"


TYPED_BRONZE_CTE = f"""
typed AS (
  SELECT * EXCLUDE (value),
         {duck_timestamp('time_from')} AS time_from_ts,
         {duck_timestamp('time_to')} AS time_to_ts,
         {duck_number('value')} AS value_double,
         sha256(concat_ws('||', time_from, time_to, variable, station_eoi)) AS record_hash
  FROM bronze_rows
)"""

CLEANED_CTE = (
    "WITH"
    + TYPED_BRONZE_CTE
    + """,
cleaned AS (SELECT * FROM typed WHERE time_from IS NOT NULL AND variable IS NOT NULL)"""
)

CURRENT_CTE = (
    CLEANED_CTE
    + """,
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_eoi, time_from, time_to, variable
      ORDER BY _ingest_ts DESC, ingested_at_utc DESC, source_file DESC, line_no DESC) AS rn
    FROM cleaned) WHERE rn = 1
)"""
)

HISTORY_CTE = (
    CURRENT_CTE
    + """,
history AS (
  SELECT *, _ingest_ts AS valid_from,
         lead(_ingest_ts) OVER (PARTITION BY station_eoi, time_from, time_to, variable ORDER BY _ingest_ts) AS valid_to
  FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (
        PARTITION BY station_eoi, time_from, time_to, variable, _ingest_ts
        ORDER BY ingested_at_utc DESC, source_file DESC, line_no DESC) AS rn
      FROM cleaned) WHERE rn = 1)
)"""
)

GEO_CTE = (
    HISTORY_CTE
    + """,
geo AS (
  SELECT date_trunc('hour', time_from_ts) AS hour_ts, station_eoi, station_name, latitude, longitude,
         variable, kommune, max(value_double) AS value
  FROM current
  WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL
    AND time_to_ts - time_from_ts <= INTERVAL 1 HOUR
    AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
)"""
)


def series_cte(as_of: str) -> str:
    return (
        GEO_CTE
        + f""",
series AS (
  SELECT *, lag(value) OVER w AS prev_value
  FROM geo
  WHERE hour_ts <= date_trunc('hour', TIMESTAMP '{as_of}')
  WINDOW w AS (PARTITION BY station_eoi, variable
               ORDER BY hour_ts ASC NULLS FIRST, station_name ASC NULLS FIRST, latitude ASC NULLS FIRST,
                        longitude ASC NULLS FIRST, kommune ASC NULLS FIRST)
),
trended AS (
  SELECT *, value - prev_value AS delta, abs(value - prev_value) AS abs_delta,
         CASE WHEN prev_value IS NULL THEN 'No trend'
              WHEN abs(value - prev_value) <= 0.001 THEN 'Flat'
              WHEN value - prev_value > 0 THEN 'Increasing'
              ELSE 'Decreasing' END AS trend,
         row_number() OVER (PARTITION BY station_eoi, variable
               ORDER BY hour_ts DESC NULLS LAST, station_name DESC NULLS LAST, latitude DESC NULLS LAST,
                        longitude DESC NULLS LAST, kommune DESC NULLS LAST) AS newest
  FROM series
),
latest AS (
  SELECT hour_ts, station_eoi, station_name, latitude, longitude, variable, value, delta, abs_delta, trend, kommune
  FROM trended WHERE newest = 1
)"""
    )


SCD1_CURRENT_SQL = CURRENT_CTE + "\nSELECT * FROM current"
SCD2_HISTORY_SQL = HISTORY_CTE + "\nSELECT * FROM history"
GEO_HOURLY_SQL = GEO_CTE + "\nSELECT * FROM geo"

CLEAN_TYPES_SQL = (
    "WITH" + TYPED_BRONZE_CTE + "\nSELECT source_file, line_no, time_from_ts, time_to_ts, value_double FROM typed"
)
RECORD_HASH_SQL = "WITH" + TYPED_BRONZE_CTE + "\nSELECT source_file, line_no, record_hash FROM typed"

DROP_RULE_COUNTS_SQL = """
SELECT 'time_from_present' AS rule, CAST(count(*) FILTER (WHERE time_from IS NULL) AS BIGINT) AS rows FROM bronze_rows
UNION ALL
SELECT 'variable_present', CAST(count(*) FILTER (WHERE variable IS NULL) AS BIGINT) FROM bronze_rows
UNION ALL
SELECT 'kept', CAST(count(*) FILTER (WHERE time_from IS NOT NULL AND variable IS NOT NULL) AS BIGINT) FROM bronze_rows
"""

QUARANTINED_ROWS_SQL = """
SELECT source_file, line_no,
       list_filter([CASE WHEN time_from IS NULL THEN 'time_from_present' END,
                    CASE WHEN variable IS NULL THEN 'variable_present' END], lambda x: x IS NOT NULL) AS failed_rules
FROM bronze_rows WHERE time_from IS NULL OR variable IS NULL
"""

HOURLY_WIDE_CTE = (
    CURRENT_CTE
    + """,
wide AS (
  SELECT date_trunc('hour', time_from_ts) AS hour_ts,
         max(CASE WHEN variable = 'AQI' THEN value_double END) AS AQI,
         max(CASE WHEN variable = 'pm25_concentration' THEN value_double END) AS pm25_concentration,
         max(CASE WHEN variable = 'pm10_concentration' THEN value_double END) AS pm10_concentration,
         max(CASE WHEN variable = 'no2_concentration' THEN value_double END) AS no2_concentration,
         max(CASE WHEN variable = 'o3_concentration' THEN value_double END) AS o3_concentration,
         max(CASE WHEN variable = 'so2_concentration' THEN value_double END) AS so2_concentration,
         max(_ingest_ts) AS _ingest_ts
  FROM current GROUP BY 1
),
kpis AS (
  SELECT *, hour_ts > _ingest_ts AS is_prediction,
         list_filter(['AQI', 'pm25_concentration', 'pm10_concentration', 'no2_concentration', 'o3_concentration'],
           lambda m: (m = 'AQI' AND AQI IS NULL) OR (m = 'pm25_concentration' AND pm25_concentration IS NULL)
             OR (m = 'pm10_concentration' AND pm10_concentration IS NULL)
             OR (m = 'no2_concentration' AND no2_concentration IS NULL)
             OR (m = 'o3_concentration' AND o3_concentration IS NULL)) AS missing_metrics
  FROM wide
)"""
)

HOURLY_WIDE_SQL = HOURLY_WIDE_CTE + "\nSELECT * EXCLUDE (missing_metrics) FROM kpis"
COMPLETENESS_KPIS_SQL = HOURLY_WIDE_CTE + "\nSELECT *, len(missing_metrics) = 0 AS is_complete FROM kpis"

DAILY_AVERAGE_SQL = (
    CURRENT_CTE
    + """
SELECT CAST(time_from_ts AS DATE) AS date, variable, avg(value_double) AS avg_value,
       CAST(count(value_double) AS BIGINT) AS n_values
FROM current
WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL AND time_to_ts - time_from_ts < INTERVAL 1 HOUR
GROUP BY 1, 2"""
)

RUN_HOUR_MAX_CTE = (
    HISTORY_CTE
    + """,
run_max AS (
  SELECT valid_from AS forecast_run_ts, CAST(valid_from AS DATE) AS forecast_run_date,
         date_trunc('hour', time_from_ts) AS target_hour_ts, variable, max(value_double) AS value_double
  FROM history
  WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL AND time_to_ts - time_from_ts < INTERVAL 1 HOUR
  GROUP BY valid_from, date_trunc('hour', time_from_ts), variable
),
changes AS (
  SELECT *, value_double - prev_value AS delta, abs(value_double - prev_value) AS abs_delta,
         (value_double - prev_value) / nullif(prev_value, 0) AS pct_change,
         abs((value_double - prev_value) / nullif(prev_value, 0)) AS abs_pct_change
  FROM (
    SELECT *, lag(forecast_run_ts) OVER w AS prev_forecast_run_ts, lag(value_double) OVER w AS prev_value
    FROM run_max WINDOW w AS (PARTITION BY target_hour_ts, variable ORDER BY forecast_run_ts))
)"""
)

RUN_HOUR_MAX_SQL = RUN_HOUR_MAX_CTE + "\nSELECT * FROM run_max"
FORECAST_CHANGES_SQL = RUN_HOUR_MAX_CTE + "\nSELECT * FROM changes"


def series_delta_sql(as_of: str) -> str:
    return (
        series_cte(as_of)
        + """
SELECT hour_ts, station_eoi, station_name, latitude, longitude, variable, kommune, value, prev_value, delta,
       abs_delta, trend FROM trended"""
    )


def latest_with_trend_sql(as_of: str) -> str:
    return series_cte(as_of) + "\nSELECT * FROM latest"
