"""DuckDB statements stating what the jobs on top of the silver stream return, over views named after the stored tables."""

from airtrail.plans.silver_gold_sql import CLEANED_CTE, CURRENT_CTE, HISTORY_CTE

FORECAST_ALERT_FEED_SQL = (
    HISTORY_CTE
    + """,
marked AS (SELECT *, coalesce(value_double >= 3 AND NOT isnan(value_double), false) AS high FROM history WHERE variable = 'AQI'),
compared AS (
  SELECT *, lag(high, 1, false) OVER w AS was_high, lag(value_double) OVER w AS prev_value
  FROM marked WINDOW w AS (PARTITION BY station_eoi, time_from, time_to ORDER BY valid_from))
SELECT station_eoi, time_from, time_to, valid_from AS issued_at, CASE WHEN high THEN 'raised' ELSE 'withdrawn' END AS alert,
       value_double AS value, prev_value, station_name, kommune
FROM compared WHERE high <> was_high AND time_from_ts > valid_from
"""
)

_REDELIVERED = """
files AS (
  SELECT source_file, split_part(source_file, '/', 1) AS area, min(ingested_at_utc) AS run, min(_ingest_ts) AS ingested
  FROM bronze_rows GROUP BY source_file),
redelivered AS (
  SELECT source_file FROM files QUALIFY row_number() OVER (PARTITION BY area, run ORDER BY ingested, source_file) > 1)"""

WITHDRAW_REDELIVERIES_SQL = (
    CURRENT_CTE
    + f""",
{_REDELIVERED},
repaired AS (
  SELECT * FROM cleaned WHERE source_file NOT IN (FROM redelivered)
  QUALIFY row_number() OVER (PARTITION BY station_eoi, time_from, time_to, variable
                             ORDER BY _ingest_ts DESC, ingested_at_utc DESC, source_file DESC, line_no DESC) = 1)
SELECT c.station_eoi, c.time_from, c.time_to, c.variable,
       CASE WHEN r.source_file IS NULL THEN 'removed' ELSE 'restored' END AS action,
       c.source_file AS withdrawn_file, c.value_double AS old_value, r.source_file AS new_file, r.value_double AS new_value
FROM current c LEFT JOIN repaired r
  ON c.station_eoi IS NOT DISTINCT FROM r.station_eoi AND c.time_from = r.time_from
 AND c.time_to IS NOT DISTINCT FROM r.time_to AND c.variable = r.variable
WHERE c.source_file IN (FROM redelivered)
"""
)

REPAIR_CURRENT_STATE_SQL = (
    CLEANED_CTE
    + """
SELECT station_eoi, time_from_ts, time_to_ts, variable, value_double, station_name, latitude, longitude, kommune,
       ingested_at_utc, _ingest_ts, source_file, line_no
FROM cleaned WHERE time_from_ts IS NOT NULL AND time_to_ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station_eoi, time_from_ts, time_to_ts, variable
  ORDER BY ingested_at_utc DESC NULLS LAST, _ingest_ts DESC, source_file DESC, line_no DESC) = 1
"""
)

_ROW = "hour_ts, station_eoi, station_name, latitude, longitude, variable, kommune"

# The whole map table as of every ingest time, each compared with the one before.
MAP_CHANGE_FEED_SQL = (
    HISTORY_CTE
    + f""",
stamps AS (SELECT stamp, row_number() OVER (ORDER BY stamp) AS n FROM (SELECT DISTINCT _ingest_ts AS stamp FROM bronze_rows)),
maps AS (
  SELECT n, date_trunc('hour', time_from_ts) AS hour_ts, station_eoi, station_name, latitude, longitude, variable, kommune,
         max(value_double) AS value
  FROM history JOIN stamps ON valid_from <= stamp AND (valid_to IS NULL OR valid_to > stamp)
  WHERE time_to_ts - time_from_ts <= INTERVAL 1 HOUR AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL),
sides AS (
  SELECT n, {_ROW}, value, 1 AS newer FROM maps
  UNION ALL SELECT n + 1, {_ROW}, value, 0 FROM maps WHERE n < (SELECT max(n) FROM stamps)),
compared AS (
  SELECT n, {_ROW}, max(newer) AS now, min(newer) AS only_new,
         max(value) FILTER (WHERE newer = 1) AS value, max(value) FILTER (WHERE newer = 0) AS prev_value
  FROM sides GROUP BY ALL)
SELECT stamp AS batch_ts, {_ROW},
       CASE WHEN now = 0 THEN 'removed' WHEN only_new = 1 THEN 'added' ELSE 'changed' END AS change, value, prev_value
FROM compared JOIN stamps USING (n) WHERE now = 0 OR only_new = 1 OR value IS DISTINCT FROM prev_value
"""
)

# A stretch begins at each closed version that differs from the one before it.
ARCHIVE_HISTORY_SQL = (
    HISTORY_CTE
    + """,
closed AS (
  SELECT *, hash(value_double, station_name, latitude, longitude, kommune) AS shown FROM history
  WHERE valid_to <= TIMESTAMP '2026-02-12'),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY station_eoi, time_from, time_to, variable ORDER BY valid_from)
          - row_number() OVER (PARTITION BY station_eoi, time_from, time_to, variable, shown ORDER BY valid_from) AS stretch
  FROM closed)
SELECT station_eoi, time_from, time_to, variable, any_value(value_double) AS value_double, any_value(station_name) AS station_name,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(kommune) AS kommune,
       min(valid_from) AS valid_from, max(valid_to) AS valid_to, count(*) AS versions
FROM placed GROUP BY station_eoi, time_from, time_to, variable, shown, stretch
"""
)

RESTATE_STATIONS_SQL = (
    CURRENT_CTE
    + """,
fetches AS (
  SELECT fetch_id, fetched_at, TRY_CAST(body AS JSON) AS body FROM station_lists
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
listed AS (SELECT fetch_id, fetched_at, k, body -> CAST(k AS INT) AS s FROM fetches, LATERAL (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS k)),
entries AS (
  SELECT s ->> 'eoi' AS eoi, s ->> 'name' AS name, TRY_CAST(s ->> 'latitude' AS DOUBLE) AS lat,
         TRY_CAST(s ->> 'longitude' AS DOUBLE) AS lon, s -> 'kommune' ->> 'name' AS municipality
  FROM listed WHERE s ->> 'eoi' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s ->> 'eoi' ORDER BY fetched_at DESC, fetch_id DESC, k DESC) = 1),
restated AS (
  SELECT time_from_ts, time_to_ts, station_eoi, variable, value_double,
         CASE WHEN eoi IS NULL THEN station_name ELSE name END AS station_name,
         CASE WHEN eoi IS NULL THEN latitude ELSE lat END AS latitude,
         CASE WHEN eoi IS NULL THEN longitude ELSE lon END AS longitude,
         CASE WHEN eoi IS NULL THEN kommune ELSE municipality END AS kommune
  FROM current LEFT JOIN entries ON eoi = station_eoi)
SELECT date_trunc('hour', time_from_ts) AS hour_ts, station_eoi, station_name, latitude, longitude, variable, kommune, max(value_double) AS value
FROM restated
WHERE time_to_ts - time_from_ts <= INTERVAL 1 HOUR AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
"""
)
