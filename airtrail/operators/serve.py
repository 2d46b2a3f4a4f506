"""Dashboard queries over the latest-with-trend table.

A selection is one variable (mandatory) and optionally one municipality,
both matched exactly; a NULL municipality never matches a selected one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_VARIABLE = "AQI"
TOP_K = 10


def _kommune_matches(kommune: str | None) -> Column:
    return F.lit(True) if kommune is None else F.coalesce(F.col("kommune") == F.lit(kommune), F.lit(False))


def dashboard_slice(latest: DataFrame, variable: str = DEFAULT_VARIABLE, kommune: str | None = None) -> DataFrame:
    """Rows of the selected variable and, if given, municipality."""
    return latest.filter((F.col("variable") == F.lit(variable)) & _kommune_matches(kommune))


def map_points(selection: DataFrame) -> DataFrame:
    """One unaggregated map point per selected row; identical points stay."""
    return selection.select("trend", "latitude", "longitude", "kommune", "station_name", "hour_ts", "value")


def station_totals(selection: DataFrame) -> DataFrame:
    """Sum of values per municipality, hour and station name, for bar charts."""
    return selection.groupBy("kommune", F.date_trunc("hour", "hour_ts").alias("hour_ts"), "station_name").agg(
        F.sum("value").alias("total")
    )


def _ranked_top(totals: DataFrame, partition: list[str], k: int) -> DataFrame:
    """Rank station totals within each selection and keep the first ``k``.

    Spark cuts each partition of the window to ``k`` rows inside the map tasks
    (``WindowGroupLimit``) before the shuffle, so no task sees more than ``k``
    rows per selection and map task.
    """
    w = Window.partitionBy(*partition).orderBy(F.col("total").desc_nulls_last(), F.col("station_name").asc_nulls_last())
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_stations(selection: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` station names with the highest summed value in the selection.

    Ranked by total descending with NULL totals last, ties by name with NULL
    last.
    """
    totals = selection.groupBy("variable", "station_name").agg(F.sum("value").alias("total"))
    return _ranked_top(totals, ["variable"], k).select("rank", "station_name", "total")


def top_stations_all_selections(latest: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-``k`` station list for every variable, alone and with each municipality.

    Per-municipality sums are computed once and rolled up to the
    variable-only selection, so the table is read once.
    """
    by_kommune = latest.groupBy("variable", "kommune", "station_name").agg(F.sum("value").alias("total"))
    per_kommune = by_kommune.filter(F.col("kommune").isNotNull())
    whole = by_kommune.groupBy("variable", "station_name").agg(F.sum("total").alias("total"))
    selections = per_kommune.unionByName(whole.withColumn("kommune", F.lit(None).cast("string")))
    return _ranked_top(selections, ["variable", "kommune"], k).select(
        "variable", "kommune", "rank", "station_name", "total"
    )


def variable_facet_counts(latest: DataFrame, kommune: str | None = None) -> DataFrame:
    """Each variable with the number of rows matching the municipality filter."""
    return latest.groupBy("variable").agg(F.count_if(_kommune_matches(kommune)).alias("n_rows"))


def kommune_facet_counts(latest: DataFrame, variable: str = DEFAULT_VARIABLE) -> DataFrame:
    """Each municipality with the number of rows of the selected variable."""
    return latest.groupBy("kommune").agg(
        F.count_if(F.coalesce(F.col("variable") == F.lit(variable), F.lit(False))).alias("n_rows")
    )


def kommune_latest_summary(latest: DataFrame) -> DataFrame:
    """Per municipality and variable: stations, highest value and trend counts."""
    return latest.groupBy("kommune", "variable").agg(
        F.count_distinct("station_eoi").alias("stations"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("trend") == "Increasing").alias("n_increasing"),
        F.count_if(F.col("trend") == "Decreasing").alias("n_decreasing"),
        F.count_if(F.col("trend") == "Flat").alias("n_flat"),
        F.count_if(F.col("trend") == "No trend").alias("n_no_trend"),
    )


def _cut(as_of) -> Column:
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return F.date_trunc("hour", ts)


def stale_series(latest: DataFrame, as_of) -> DataFrame:
    """Series whose latest hour lies more than 24 hours before the cutoff hour."""
    cut = _cut(as_of)
    hours = F.floor((F.unix_micros(cut) - F.unix_micros("hour_ts")) / F.lit(3_600_000_000)).cast("bigint")
    return latest.filter(F.col("hour_ts") < cut - F.expr("INTERVAL 24 HOURS")).select(
        "station_eoi", "variable", "hour_ts", hours.alias("hours_stale")
    )


def upcoming_hours(geo: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Geo hourly rows after the cutoff hour and at most ``hours`` hours after it."""
    cut = _cut(as_of)
    return geo.filter((F.col("hour_ts") > cut) & (F.col("hour_ts") <= cut + F.expr(f"INTERVAL {int(hours)} HOURS")))
