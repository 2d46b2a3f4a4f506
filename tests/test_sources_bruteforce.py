"""Source jobs against plain-Python versions over the same (small) tables."""

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from airtrail.plans import reports, silver_gold
from tests.frames import data_dir, rows, spark_rows

SCALES = ["odd", "sf0.01"]


def _table(scale, name):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def _as_float(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _fetches(scale):
    out = []
    for r in _table(scale, "station_lists").itertuples(index=False):
        if r.http_status != 200 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, list):
            out.append((r, body))
    return out


def _station(e):
    k = e.get("kommune") if isinstance(e.get("kommune"), dict) else None
    return {
        "eoi": e.get("eoi"),
        "name": e.get("name"),
        "height": None if e.get("height") is None else int(e["height"]),
        "latitude": _as_float(e.get("latitude")),
        "longitude": _as_float(e.get("longitude")),
        "kommune_areacode": None if k is None else k.get("areacode"),
        "kommune_name": None if k is None else k.get("name"),
    }


def _same(got_sdf, want_rows, columns):
    got = spark_rows(got_sdf)
    want = pd.DataFrame(want_rows, columns=columns)
    assert list(got.columns) == columns
    assert rows(got, columns) == rows(want, columns)


def _snapshots(scale):
    best = {}
    for r, body in _fetches(scale):
        key = (r.fetched_at, r.fetch_id)
        if r.area not in best or key > best[r.area][0]:
            best[r.area] = (key, r, body)
    return best


def _per_fetch_stations(scale):
    """area -> list of (fetched_at, fetch_id, {eoi: attrs}) in time order; later duplicate wins."""
    areas = defaultdict(list)
    for r, body in _fetches(scale):
        st = {}
        for e in body:
            s = _station(e)
            if s["eoi"] is not None:
                st[s["eoi"]] = (s["name"], s["latitude"], s["longitude"], s["kommune_name"])
        areas[r.area].append((r.fetched_at.to_pydatetime(), r.fetch_id, st))
    for a in areas:
        areas[a].sort(key=lambda x: (x[0], x[1]))
    return areas


def _eq(a, b):
    return all((x is None and y is None) or x == y for x, y in zip(a, b))


def _value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


LANDING_FIELDS = ["time_from", "time_to", "variable", "value", "station_name", "station_eoi", "latitude",
                  "longitude", "kommune", "ingested_at_utc", "unit"]


def _parse_line(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for f in ("latitude", "longitude"):
        if not isinstance(obj.get(f), (int, float)):
            obj[f] = None
    return obj


@pytest.mark.parametrize("scale", SCALES)
def test_redelivered_files(spark, scale):
    b = _table(scale, "bronze_rows").drop_duplicates(["source_file", "line_no"])
    content = ["line_no", "time_from", "time_to", "variable", "value", "station_name", "station_eoi", "latitude",
               "longitude", "kommune", "unit"]
    files = {}
    for f, g in b.groupby("source_file"):
        rows_ = Counter(tuple(None if (isinstance(x, float) and math.isnan(x)) or x is None else x for x in t)
                        for t in g[content].astype(object).where(g[content].notna(), None).itertuples(index=False))
        files[f] = (f.split("/")[0], g.ingested_at_utc.min(), g._ingest_ts.min(), rows_)
    groups = defaultdict(list)
    for f, (area, run, ing, rows_) in files.items():
        groups[(area, run)].append((ing, f, rows_))
    want = []
    for (area, run), fs in groups.items():
        fs.sort(key=lambda x: (x[0], x[1]))
        for ing, f, rows_ in fs[1:]:
            want.append((f, fs[0][1], run, rows_ == fs[0][2]))
    _same(reports.redelivered_files(spark, data_dir(scale)), want,
          ["source_file", "original_file", "ingested_at_utc", "same_content"])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_daily_quantiles_within_rank_error(spark, scale):
    current = silver_gold.current(spark, data_dir(scale))
    from airtrail.functions import interval_valid

    kept = spark_rows(current.filter(interval_valid()).selectExpr("to_date(time_from_ts) AS date", "variable", "value_double"))
    got = {(r.date, r.variable): r for r in spark_rows(silver_gold.daily_value_quantiles(spark, data_dir(scale))).itertuples()}
    for (date, var), g in kept.groupby(["date", "variable"], dropna=False):
        vals = sorted(v for v in g.value_double if v is not None and not math.isnan(v))
        r = got[(date, var)]
        assert r.n == len(vals)
        for q, col in ((0.5, r.p50), (0.95, r.p95)):
            if not vals:
                assert col is None or (isinstance(col, float) and math.isnan(col))
                continue
            rank = math.ceil(q * len(vals))
            tol = math.ceil(0.01 * len(vals))
            lo, hi = vals[max(rank - 1 - tol, 0)], vals[min(rank - 1 + tol, len(vals) - 1)]
            assert lo <= col <= hi


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_station_count_approx_within_five_percent(spark, scale):
    geo = spark_rows(silver_gold.geo_hourly(spark, data_dir(scale)))
    got = {(r.hour_ts, r.variable): r.stations_approx
           for r in spark_rows(reports.hourly_station_count_approx(spark, data_dir(scale))).itertuples()}
    for (h, v), g in geo.groupby(["hour_ts", "variable"], dropna=False):
        exact = g[g.value.notna()].station_eoi.dropna().nunique()
        approx = got[(h, v)]
        assert abs(approx - exact) <= math.ceil(0.05 * exact)
        assert (approx == 0) == (exact == 0)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_forecast_error_distribution_within_rank_error(spark, scale):
    from tests.frames import duck
    from airtrail.plans import reports_sql

    dist_sql = reports_sql.HISTORY_CTE + """
SELECT h.variable, CAST(floor((epoch_us(h.time_from_ts) - epoch_us(h.valid_from)) / 3600000000.0) AS BIGINT) AS lead_hours,
       list(abs(h.value_double - c.value_double)) AS diffs
FROM history h JOIN current c
  ON h.station_eoi IS NOT DISTINCT FROM c.station_eoi AND h.time_from IS NOT DISTINCT FROM c.time_from
 AND h.time_to IS NOT DISTINCT FROM c.time_to AND h.variable IS NOT DISTINCT FROM c.variable
WHERE h.time_from_ts IS NOT NULL AND h.value_double IS NOT NULL AND NOT isnan(h.value_double)
  AND c.value_double IS NOT NULL AND NOT isnan(c.value_double)
GROUP BY 1, 2"""
    want = duck(data_dir(scale), dist_sql)
    got = {(r.variable, r.lead_hours): r for r in spark_rows(silver_gold.forecast_error_distribution(spark, data_dir(scale))).itertuples()}
    assert len(got) == len(want)
    for w in want.itertuples():
        vals = sorted(w.diffs)
        r = got[(w.variable, w.lead_hours)]
        assert r.n == len(vals) and r.max_abs_diff == vals[-1]
        for q, col in ((0.5, r.p50_abs_diff), (0.9, r.p90_abs_diff)):
            rank = math.ceil(q * len(vals))
            tol = math.ceil(0.01 * len(vals))
            assert vals[max(rank - 1 - tol, 0)] <= col <= vals[min(rank - 1 + tol, len(vals) - 1)]
