"""DuckDB statements stating what the health reports return, over views named after the stored tables."""

from airtrail.plans.silver_gold_sql import GEO_CTE

_VALUED = "value IS NOT NULL AND NOT isnan(value)"

DAILY_LIMIT_FIGURES_SQL = (
    GEO_CTE
    + f""",
h AS (
  SELECT station_eoi, variable, hour_ts, max(value) AS value FROM geo
  WHERE station_eoi IS NOT NULL AND {_VALUED} AND variable IN ('pm25_concentration', 'pm10_concentration',
        'so2_concentration', 'no2_concentration', 'o3_concentration')
  GROUP BY ALL),
days AS (SELECT DISTINCT station_eoi, CAST(hour_ts AS DATE) AS date FROM h),
ends AS (SELECT station_eoi, date, date + to_hours(k) AS hour_ts FROM days, range(24) r(k)),
eight AS (
  SELECT e.station_eoi, e.date, avg(h.value) AS mean FROM ends e
  JOIN h ON h.station_eoi = e.station_eoi AND h.variable = 'o3_concentration'
        AND h.hour_ts BETWEEN e.hour_ts - INTERVAL 7 HOURS AND e.hour_ts
  GROUP BY e.station_eoi, e.date, e.hour_ts HAVING count(*) >= 6),
ozone AS (SELECT station_eoi, date, max(mean) AS o3_max_8h FROM eight GROUP BY ALL),
figures AS (
  SELECT station_eoi, CAST(hour_ts AS DATE) AS date, variable, count(*) AS n, avg(value) AS mean, max(value) AS top
  FROM h GROUP BY ALL)
SELECT d.station_eoi, d.date,
       max(mean) FILTER (WHERE variable = 'pm25_concentration' AND n >= 18) AS pm25_mean,
       max(mean) FILTER (WHERE variable = 'pm10_concentration' AND n >= 18) AS pm10_mean,
       max(mean) FILTER (WHERE variable = 'so2_concentration' AND n >= 18) AS so2_mean,
       max(top) FILTER (WHERE variable = 'no2_concentration') AS no2_max,
       any_value(o3_max_8h) AS o3_max_8h
FROM days d JOIN figures USING (station_eoi, date) LEFT JOIN ozone USING (station_eoi, date)
GROUP BY d.station_eoi, d.date
"""
)

POLLUTION_EPISODES_SQL = (
    GEO_CTE
    + f""",
poor AS (SELECT * FROM geo WHERE variable = 'AQI' AND kommune IS NOT NULL AND {_VALUED} AND value >= 3),
starts AS (
  SELECT DISTINCT kommune, hour_ts AS start_hour FROM poor p
  WHERE NOT EXISTS (SELECT 1 FROM poor q WHERE q.kommune = p.kommune AND q.hour_ts = p.hour_ts - INTERVAL 1 HOUR)),
placed AS (SELECT p.*, s.start_hour FROM poor p ASOF JOIN starts s ON p.kommune = s.kommune AND p.hour_ts >= s.start_hour)
SELECT kommune, start_hour, max(hour_ts) AS end_hour, count(DISTINCT hour_ts) AS hours,
       count(DISTINCT station_eoi) AS stations, max(value) AS peak_value,
       first(hour_ts ORDER BY value DESC, hour_ts) AS peak_hour
FROM placed GROUP BY kommune, start_hour
"""
)

NEAREST_STATION_FILL_SQL = (
    GEO_CTE
    + f""",
gaps AS (SELECT row_number() OVER () AS gap, * EXCLUDE (value) FROM geo WHERE station_eoi IS NOT NULL AND NOT coalesce({_VALUED}, false)),
pairs AS (
  SELECT gap, d.station_eoi AS donor_eoi, d.value AS fill_value,
         2 * 6371 * asin(sqrt(least(1, power(sin(radians(g.latitude - d.latitude) / 2), 2)
           + cos(radians(g.latitude)) * cos(radians(d.latitude)) * power(sin(radians(g.longitude - d.longitude) / 2), 2)))) AS distance_km
  FROM gaps g JOIN geo d ON d.hour_ts = g.hour_ts AND d.variable = g.variable AND d.station_eoi <> g.station_eoi
  WHERE d.value IS NOT NULL AND NOT isnan(d.value) AND NOT isnan(d.latitude) AND NOT isnan(d.longitude)
        AND NOT isnan(g.latitude) AND NOT isnan(g.longitude)),
best AS (
  SELECT * FROM pairs WHERE distance_km <= 100
  QUALIFY row_number() OVER (PARTITION BY gap ORDER BY distance_km, donor_eoi, fill_value DESC) = 1)
SELECT g.* EXCLUDE (gap), fill_value, donor_eoi, distance_km FROM gaps g LEFT JOIN best USING (gap)
"""
)
