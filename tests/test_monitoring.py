"""Health reports against DuckDB statements; delivery checks on rows made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from airtrail.operators import deliveries
from airtrail.plans import monitoring as jobs
from airtrail.plans import monitoring_sql as sql
from airtrail.plans.silver_gold import geo
from tests.frames import assert_same, data_dir

CASES = {
    "daily_limit_figures": (jobs.daily_limit_figures, sql.DAILY_LIMIT_FIGURES_SQL),
    "pollution_episodes": (jobs.pollution_episodes, sql.POLLUTION_EPISODES_SQL),
    "nearest_station_fill": (jobs.nearest_station_fill, sql.NEAREST_STATION_FILL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, statement = CASES[name]
    assert_same(job(spark, data_dir(scale)), data_dir(scale), statement)


def spread_by_hand(rows, level, max_km):
    """Events found by comparing all pairs of readings."""
    rows = [r for r in rows if r.variable == "AQI" and r.value is not None and r.value >= level]
    rows = [r for r in rows if math.isfinite(r.latitude) and math.isfinite(r.longitude) and not math.isnan(r.value)]
    lat, lon = (np.radians([getattr(r, c) for r in rows]) for c in ("latitude", "longitude"))
    hours = np.array([r.hour_ts.timestamp() for r in rows])
    event = np.full(len(rows), -1)
    for first in range(len(rows)):
        waiting = [first] if event[first] < 0 else []
        event[waiting] = first
        while waiting:
            i = waiting.pop()
            h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
            near = (2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= max_km) & (np.abs(hours - hours[i]) <= 3600) & (event < 0)
            event[near] = first
            waiting += np.flatnonzero(near).tolist()
    out = []
    for e in set(event.tolist()):
        own = [r for r, found in zip(rows, event, strict=True) if found == e]
        stations, places = ({getattr(r, c) for r in own} - {None} for c in ("station_eoi", "kommune"))
        start = min((r.hour_ts, r.latitude, r.longitude) for r in own)
        out.append((*start, max(r.hour_ts for r in own), len(stations), len(places), max(r.value for r in own)))
    return sorted(out)


@pytest.mark.parametrize(("scale", "level", "max_km"), [("sf0.001", 2, 100), ("sf0.001", 1.5, 5), ("odd", 1, 100)])
def test_spread_equals_comparing_all_pairs(spark, scale, level, max_km):
    found = jobs.pollution_spread(spark, data_dir(scale), level, max_km).collect()
    want = spread_by_hand(geo(spark, data_dir(scale)).collect(), level, max_km)
    assert want and sorted(map(tuple, found)) == want


def at(hour):
    return dt.datetime(2026, 2, 2, hour)


def test_dropouts_compare_with_the_list_of_their_time(spark):
    lists = spark.createDataFrame(
        [
            (1, "N", at(1), 200, '[{"eoi": "A"}, {"eoi": "B"}, {"eoi": "B"}, {"eoi": null}]'),
            (2, "N", at(5), 200, '[{"eoi": "A"}, {"eoi": "C"}]'),
            (3, "N", at(6), 503, None),
        ],
        "fetch_id long, area string, fetched_at timestamp, http_status int, body string",
    )
    pollutants = spark.createDataFrame([("x", 2), ("y", 1), ("z", None)], "variable string, pull_order int")
    early, exact, before = "2026-02-02T04:59:59Z", "2026-02-02T05:00:00Z", "2026-02-02T00:00:00Z"
    delivered = spark.createDataFrame(
        [("N/1", early, "A", "x"), ("N/2", early, "A", "y"), ("N/3", exact, "A", "y"), ("N/3", exact, "a", "x"), ("N/0", before, "A", "x"), ("N/4", None, "A", "x")],
        "source_file string, ingested_at_utc string, station_eoi string, variable string",
    )
    found = deliveries.station_dropouts_by_run(delivered, lists, pollutants).collect()
    assert sorted(map(tuple, found)) == [
        ("N", early, "B", ["y", "x"], True),
        ("N", exact, "A", ["x"], False),
        ("N", exact, "C", ["y", "x"], True),
    ]


def test_field_drift_between_files_of_an_area(spark):
    lines = spark.createDataFrame(
        [
            ("N/a", at(2), '{"v": 1, "gone": null, "same": [1]}'),
            ("N/a", at(2), '{"v": "1"}'),
            ("N/b", at(1), '{"v": 1.5, "same": [], "late": null}'),
            ("N/c", at(3), "{cut off"),
            ("N/d", at(4), '{"V": true, "v": {}, "same": null}'),
            ("S/a", at(1), '{"v": 1}'),
            ("S/b", at(2), "{}"),
        ],
        "source_file string, landed_at timestamp, line string",
    )
    found = deliveries.landing_field_drift(lines).collect()
    assert sorted(map(tuple, found)) == [
        ("N/a", "gone", "added", [], []),
        ("N/a", "late", "removed", [], []),
        ("N/a", "v", "retyped", ["number"], ["number", "string"]),
        ("N/d", "V", "added", [], ["boolean"]),
        ("N/d", "gone", "removed", [], []),
        ("N/d", "v", "retyped", ["number", "string"], ["object"]),
        ("S/b", "v", "removed", ["number"], []),
    ]


def test_delivery_jobs_read_the_stored_tables(spark):
    dropouts = jobs.station_dropouts_by_run(spark, data_dir("sf0.001")).collect()
    assert dropouts and all(row.missing_variables for row in dropouts)
    assert {row.field for row in jobs.landing_field_drift(spark, data_dir("sf0.001")).collect()} >= {"qc", "unit"}


def test_hourly_values_are_built_once_for_gaps_and_donors(spark):
    filled = jobs.nearest_station_fill(spark, data_dir("sf0.001"))
    assert not [f for f in filled.inputFiles() if "bronze_rows" in f]
