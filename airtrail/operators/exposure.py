"""What people breathe: daily limit figures, stretches of poor air, and gaps filled from neighbours.

All of them start from the hourly values per station and position (``gold.geo_hourly``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.operators.components import connected_components
from airtrail.sources.tables import stored

#: Hours of a day that must have a value before their mean counts.
DAY_HOURS = 18
#: Length of ozone's moving mean, and how many of its hours must have a value.
OZONE_HOURS, OZONE_LEAST = 8, 6
#: The air quality index runs from 1 (good) to 4 (very poor).
POOR_AIR = 3
EARTH_RADIUS_KM = 6371.0


def _has_value() -> Column:
    return F.col("value").isNotNull() & ~F.isnan("value")


def daily_limit_figures(geo: DataFrame) -> DataFrame:
    """Per station and day, the figures that health limits are set on.

    Particles and sulphur dioxide count by their daily mean, nitrogen dioxide
    by its highest hour and ozone by its highest eight-hour mean. A mean over
    too few hours is NULL. An eight-hour mean belongs to the day it ends on.
    """
    of = {v: F.max(F.when(F.col("variable") == f"{v}_concentration", F.col("value"))).alias(v) for v in ("pm25", "pm10", "so2", "no2", "o3")}
    hourly = (
        geo.filter(F.col("station_eoi").isNotNull() & _has_value() & F.col("variable").isin(*(f"{v}_concentration" for v in of)))
        .groupBy("station_eoi", "hour_ts")
        .agg(*of.values())
    )
    daily = hourly.groupBy("station_eoi", F.to_date("hour_ts").alias("date")).agg(
        *(F.when(F.count(v) >= DAY_HOURS, F.avg(v)).alias(f"{v}_mean") for v in ("pm25", "pm10", "so2")),
        F.max("no2").alias("no2_max"),
    )
    # Each value takes part in the means that end with its own hour and the seven after it.
    ends = F.explode(F.sequence("hour_ts", F.col("hour_ts") + F.expr(f"INTERVAL {OZONE_HOURS - 1} HOURS"), F.expr("INTERVAL 1 HOUR")))
    ozone = (
        hourly.filter("o3 IS NOT NULL")
        .select("station_eoi", "o3", ends.alias("end_ts"))
        .groupBy("station_eoi", "end_ts")
        .agg(F.avg("o3").alias("mean"), F.count("*").alias("n"))
        .filter(F.col("n") >= OZONE_LEAST)
        .groupBy("station_eoi", F.to_date("end_ts").alias("date"))
        .agg(F.max("mean").alias("o3_max_8h"))
    )
    return daily.join(ozone, ["station_eoi", "date"], "left")


def pollution_episodes(geo: DataFrame, level: float = POOR_AIR) -> DataFrame:
    """Unbroken runs of hours in which some station of a municipality has an index of ``level`` or worse.

    Hours are numbered per municipality after stations have been reduced to
    one row an hour, so the window sorts hours, not readings.
    """
    poor = geo.filter((F.col("variable") == "AQI") & F.col("kommune").isNotNull() & _has_value() & (F.col("value") >= level))
    hour_no = F.unix_timestamp("hour_ts") / 3600 - F.row_number().over(Window.partitionBy("kommune").orderBy("hour_ts"))
    hours = poor.select("kommune", "hour_ts").distinct().withColumn("episode", hour_no.cast("bigint"))
    return (
        poor.join(hours, ["kommune", "hour_ts"])
        .groupBy("kommune", "episode")
        .agg(
            F.min("hour_ts").alias("start_hour"),
            F.max("hour_ts").alias("end_hour"),
            F.count_distinct("station_eoi").alias("stations"),
            F.max("value").alias("peak_value"),
            F.min_by("hour_ts", F.struct(-F.col("value"), "hour_ts")).alias("peak_hour"),
        )
        .select(
            "kommune",
            "start_hour",
            "end_hour",
            ((F.unix_timestamp("end_hour") - F.unix_timestamp("start_hour")) / 3600 + 1).cast("bigint").alias("hours"),
            "stations",
            "peak_value",
            "peak_hour",
        )
    )


def _cell(max_km: float) -> list[Column]:
    """The cube of side ``max_km`` that a position lies in, around the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * EARTH_RADIUS_KM / max_km) for axis in axes]


def _distance_km() -> Column:
    """Great-circle distance between ``latitude, longitude`` and the donor's position."""
    lat, donor_lat = F.radians("latitude"), F.radians("donor_latitude")
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half("latitude", "donor_latitude") + F.cos(lat) * F.cos(donor_lat) * half("longitude", "donor_longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_station_fill(geo: DataFrame, max_km: float = 100) -> DataFrame:
    """For each missing hourly value, the nearest other station's value of that hour, up to ``max_km`` away.

    A straight line is never longer than the way over the ground, so stations
    in reach lie in neighbouring cubes of side ``max_km``. Only stations of the
    same hour, variable and neighbourhood are compared.
    """
    # Gaps and donors both read the hourly values, which are built once.
    rows = stored(geo.filter(F.col("station_eoi").isNotNull()), "hourly-values")
    columns = [c for c in geo.columns if c != "value"]
    near = [F.sequence(c - 1, c + 1) for c in _cell(max_km)]
    gaps = rows.filter(~F.coalesce(_has_value(), F.lit(False))).select(*columns)
    for axis, cells in zip("xyz", near, strict=True):
        gaps = gaps.withColumn(axis, F.explode(cells))
    donors = rows.filter(_has_value() & ~F.isnan("latitude") & ~F.isnan("longitude")).select(
        "hour_ts",
        "variable",
        *(c.alias(axis) for axis, c in zip("xyz", _cell(max_km), strict=True)),
        F.col("station_eoi").alias("donor_eoi"),
        F.col("latitude").alias("donor_latitude"),
        F.col("longitude").alias("donor_longitude"),
        F.col("value").alias("donor_value"),
    )
    distance = F.when((F.col("donor_eoi") != F.col("station_eoi")) & (_distance_km() <= max_km), _distance_km())
    order = F.struct(F.col("distance").alias("km"), F.col("donor_eoi").alias("eoi"), (-F.col("donor_value")).alias("minus_value"))
    return (
        gaps.join(donors, ["hour_ts", "variable", "x", "y", "z"], "left")
        .withColumn("distance", distance)
        .groupBy(*columns)
        .agg(F.min(F.when(F.col("distance").isNotNull(), order)).alias("_donor"))
        .select(
            *columns,
            (-F.col("_donor.minus_value")).alias("fill_value"),
            F.col("_donor.eoi").alias("donor_eoi"),
            F.col("_donor.km").alias("distance_km"),
        )
    )


def pollution_spread(geo: DataFrame, level: float = POOR_AIR, max_km: float = 100) -> DataFrame:
    """Events of poor air that pass from station to station, whichever municipality they lie in.

    Readings of ``level`` or worse belong together when they are at most an hour
    and ``max_km`` apart, directly or through others. Unbroken hours at one position are
    one node from the start, and positions are compared once, not every hour. A node is
    named by its first hour and position, so the least name in an event says where it began.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("latitude", "longitude")]
    poor = geo.filter((F.col("variable") == "AQI") & finite[0] & finite[1] & _has_value() & (F.col("value") >= level))
    place = ["latitude", "longitude"]
    poor = poor.select("hour_ts", *((F.col(c) + 0.0).alias(c) for c in place), "station_eoi", "kommune", "value")
    rank = F.dense_rank().over(Window.partitionBy(*place).orderBy("hour_ts"))
    poor = stored(poor.withColumn("run", (F.unix_timestamp("hour_ts") / 3600).cast("bigint") - rank), "poor-hours")

    start, end = F.min("hour_ts").alias("start"), F.max("hour_ts").alias("end")
    runs = poor.groupBy(*place, "run").agg(start, end).withColumn("node", F.struct("start", *place))
    hour = F.expr("INTERVAL 1 HOUR")
    # Runs meet on a day that one of them reaches and the other reaches within an hour.
    here = runs.withColumn("day", F.explode(F.sequence(F.to_date(F.col("start") - hour), F.to_date(F.col("end") + hour))))
    there = runs.select(
        *(F.col(c).alias(f"donor_{c}") for c in place),
        F.struct("start", "end", "node").alias("other"),
        F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"),
    )
    in_reach = (F.col("start") <= F.col("other.end") + hour) & (F.col("other.start") <= F.col("end") + hour)
    links = (
        here.join(_near_places(runs.select(*place).distinct(), max_km), place)
        .join(there, ["donor_latitude", "donor_longitude", "day"])
        .filter(in_reach)
        .select(F.col("node").alias("a"), F.col("other.node").alias("b"))
    )
    events = runs.join(connected_components(links), "node", "left").select(*place, "run", F.coalesce("root", "node").alias("event"))
    return (
        poor.join(events, [*place, "run"])
        .groupBy("event")
        .agg(
            F.max("hour_ts").alias("end_hour"),
            F.count_distinct("station_eoi").alias("stations"),
            F.count_distinct("kommune").alias("municipalities"),
            F.max("value").alias("peak_value"),
        )
        .select(
            F.col("event.start").alias("start_hour"),
            F.col("event.latitude").alias("origin_latitude"),
            F.col("event.longitude").alias("origin_longitude"),
            "end_hour",
            "stations",
            "municipalities",
            "peak_value",
        )
    )


def _near_places(places: DataFrame, max_km: float) -> DataFrame:
    """Each position with every other one up to ``max_km`` away, once per pair."""
    axes = _cell(max_km)
    near = places
    for axis, cell in zip("xyz", axes, strict=True):
        near = near.withColumn(axis, F.explode(F.sequence(cell - 1, cell + 1)))
    others = places.select(
        F.col("latitude").alias("donor_latitude"),
        F.col("longitude").alias("donor_longitude"),
        *(cell.alias(axis) for axis, cell in zip("xyz", axes, strict=True)),
    )
    once = F.struct("latitude", "longitude") < F.struct("donor_latitude", "donor_longitude")
    return near.join(others, ["x", "y", "z"]).filter(once & (_distance_km() <= max_km)).drop("x", "y", "z")
