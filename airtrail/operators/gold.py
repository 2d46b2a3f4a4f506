"""The six analytical tables and the series steps between them.

Every table is a batch function of one upstream table. Aggregations use
conditional aggregates instead of ``pivot`` (one shuffle instead of two), and
windows are always partitioned, so no step collects a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrail.sources.tables import stored
from airtrail.functions import (
    REQUIRED_METRICS,
    TREND_EPSILON,
    VARIABLES,
    abs_pct_change,
    coordinates_valid,
    interval_valid,
    key_partition,
    pct_change,
    trend_label,
)

# Grain of the geo hourly table.
GEO_GRAIN = ["hour_ts", "station_eoi", "station_name", "latitude", "longitude", "variable", "kommune"]
# A station series and the order of its rows (the last three break ties when a
# station is renamed or moved within an hour).
SERIES_KEY = ["station_eoi", "variable"]
SERIES_ORDER = ["hour_ts", "station_name", "latitude", "longitude", "kommune"]


def _as_timestamp(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def hourly_wide(current: DataFrame, variables: list[str] = VARIABLES) -> DataFrame:
    """Per hour, the highest value of each variable over all stations.

    There is no station, duration or coordinate filter: a 24-hour row counts
    toward its start hour. Unknown variables still create the hour and move
    its ``_ingest_ts``. ``is_prediction`` compares the hour with the hour's
    latest ingest time, not with the clock.
    """
    hour = F.date_trunc("hour", F.col("time_from_ts").cast("timestamp")).alias("hour_ts")
    value = F.col("value_double").cast("double")
    wide = current.groupBy(hour).agg(
        *[F.max(F.when(F.col("variable") == v, value)).alias(v) for v in variables],
        F.max(F.col("_ingest_ts").cast("timestamp")).alias("_ingest_ts"),
    )
    return wide.withColumn("is_prediction", F.col("hour_ts") > F.col("_ingest_ts"))


def missing_metrics(metrics: list[str] = REQUIRED_METRICS) -> Column:
    """Names of the required metrics whose column is NULL, in metric order."""
    return F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in metrics]))


def completeness_kpis(wide: DataFrame, metrics: list[str] = REQUIRED_METRICS) -> DataFrame:
    """Hourly wide rows with the missing required metrics and a completeness flag.

    NaN is a value, not a missing metric. A narrow step: no shuffle.
    """
    return wide.withColumn("missing_metrics", missing_metrics(metrics)).withColumn(
        "is_complete", F.size("missing_metrics") == 0
    )


def daily_average(current: DataFrame) -> DataFrame:
    """Unweighted daily mean and count of values per variable over short intervals.

    Rows of exactly one hour are excluded (strict check). An all-NULL group
    gives a NULL mean and a count of 0; NaN makes the mean NaN.
    Means are rounded to 12 decimals, below which they depend on the order of the rows.
    """
    return (
        current.filter(interval_valid(inclusive=False))
        .groupBy(F.to_date("time_from_ts").alias("date"), "variable")
        .agg(F.round(F.avg("value_double"), 12).alias("avg_value"), F.count("value_double").alias("n_values"))
    )


def kommune_daily_average(current: DataFrame) -> DataFrame:
    """Daily mean and count of values per municipality and variable over short intervals."""
    return (
        current.filter(interval_valid(inclusive=False))
        .groupBy(F.to_date("time_from_ts").alias("date"), "kommune", "variable")
        .agg(F.avg("value_double").alias("avg_value"), F.count("value_double").alias("n_values"))
    )


def daily_value_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per variable over short intervals.

    Uses Spark's mergeable quantile sketch (``percentile_approx``), so each
    group is summarised inside the map tasks and only sketches are shuffled.
    The rank error is at most ``1 / accuracy`` of the group size. NULL and NaN
    values are left out; ``n`` is the exact count of the values used.
    """
    value = F.when(F.col("value_double").isNotNull() & ~F.isnan("value_double"), F.col("value_double"))
    return (
        current.filter(interval_valid(inclusive=False))
        .groupBy(F.to_date("time_from_ts").alias("date"), "variable")
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(value, [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("date", "variable", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def run_hour_max(history: DataFrame) -> DataFrame:
    """Highest value per forecast run, target hour and variable over all stations.

    The run is identified by the version's ``valid_from``. Uses every history
    version with a strictly-under-one-hour interval.
    """
    return (
        history.filter(interval_valid(inclusive=False))
        .groupBy(
            F.col("valid_from").alias("forecast_run_ts"),
            F.date_trunc("hour", "time_from_ts").alias("target_hour_ts"),
            "variable",
        )
        .agg(F.max("value_double").alias("value_double"))
        .select(
            "forecast_run_ts",
            F.to_date("forecast_run_ts").alias("forecast_run_date"),
            "target_hour_ts",
            "variable",
            "value_double",
        )
        .filter(F.col("forecast_run_ts").isNotNull() & F.col("target_hour_ts").isNotNull())
    )


def forecast_changes(run_max: DataFrame) -> DataFrame:
    """How each target hour's forecast changed from one run to the next.

    The first run of a target hour stays, with NULL previous fields.
    """
    w = Window.partitionBy("target_hour_ts", "variable").orderBy("forecast_run_ts")
    prev_value = F.lag("value_double").over(w)
    with_prev = run_max.select(
        "forecast_run_ts",
        "forecast_run_date",
        "target_hour_ts",
        "variable",
        "value_double",
        F.lag("forecast_run_ts").over(w).alias("prev_forecast_run_ts"),
        prev_value.alias("prev_value"),
    )
    delta = F.col("value_double") - F.col("prev_value")
    return with_prev.select(
        "*",
        delta.alias("delta"),
        F.abs(delta).alias("abs_delta"),
        pct_change(delta, F.col("prev_value")).alias("pct_change"),
        abs_pct_change(delta, F.col("prev_value")).alias("abs_pct_change"),
    )


def geo_hourly(current: DataFrame, *by: str) -> DataFrame:
    """Hourly highest value per station, name, position, variable and municipality.

    Intervals of at most one hour pass (inclusive check), and both coordinates
    must be present. A renamed or moved station can give two rows in one hour.
    Columns named in ``by`` tell rows apart as well.
    """
    return (
        current.filter(interval_valid(inclusive=True) & coordinates_valid())
        .groupBy(
            F.date_trunc("hour", "time_from_ts").alias("hour_ts"),
            "station_eoi",
            "station_name",
            "latitude",
            "longitude",
            "variable",
            "kommune",
            *by,
        )
        .agg(F.max("value_double").alias("value"))
    )


def up_to_cutoff(geo: DataFrame, as_of) -> DataFrame:
    """Hours at or before ``as_of`` truncated to the hour."""
    return geo.filter(F.col("hour_ts") <= F.date_trunc("hour", _as_timestamp(as_of)))


def _series_window(descending: bool = False) -> Window:
    if descending:
        order = [F.col(c).desc_nulls_last() for c in SERIES_ORDER]
    else:
        order = [F.col(c).asc_nulls_first() for c in SERIES_ORDER]
    return Window.partitionBy(*key_partition(SERIES_KEY)).orderBy(*order)


def _with_trend(df: DataFrame, prev: Column, epsilon: float) -> DataFrame:
    delta = F.col("value") - F.col("prev_value")
    return df.withColumn("prev_value", prev).select(
        "*",
        delta.alias("delta"),
        F.abs(delta).alias("abs_delta"),
        trend_label(F.col("prev_value"), delta, epsilon).alias("trend"),
    )


def series_delta(geo: DataFrame, as_of, epsilon: float = TREND_EPSILON) -> DataFrame:
    """Previous value, change and trend along each station and variable series.

    "Previous" is the preceding row however old, so gaps do not reset it.

    A series can be very long (all stations without a code share one series
    per variable), so tasks do not follow series: all rows are put in order and
    dealt out in ranges of equal size. Within a range, the row before is the
    previous one if it is of the same series; the first row of a range looks at
    the last row of the range before. The result is the same as one window over
    each whole series.
    """
    spark = geo.sparkSession
    order = [F.col(c).asc_nulls_first() for c in SERIES_KEY + SERIES_ORDER]
    # Written once before they are ranged, since Spark reads the rows twice to find the ranges; and once
    # after, since other ranges could come out for the second reader.
    rows = stored(up_to_cutoff(geo, as_of).select(*GEO_GRAIN, "value"), "series-rows")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "series-ranges")

    row = F.struct(*SERIES_KEY, "value")
    last = dict(ranged.groupBy("_range").agg(F.max_by(row, "_at")).collect())  # one row per task
    before = list(zip(sorted(last)[1:], map(last.get, sorted(last)), strict=False))
    carried = spark.createDataFrame(before, T.StructType([T.StructField("_range", T.IntegerType()), T.StructField("_carried", ranged.select(row).schema[0].dataType)]))
    in_range = Window.partitionBy("_range").orderBy("_at")
    placed = ranged.withColumn("_before", F.lag(row).over(in_range)).join(F.broadcast(carried), "_range", "left")
    found = F.coalesce("_before", "_carried")
    same = F.lit(True)
    for c in SERIES_KEY:
        same = same & found[c].eqNullSafe(F.col(c))
    out = _with_trend(placed, F.when(found.isNotNull() & same, found["value"]), epsilon)
    return out.select(*GEO_GRAIN, "value", "prev_value", "delta", "abs_delta", "trend")


def latest_with_trend(geo: DataFrame, as_of, epsilon: float = TREND_EPSILON) -> DataFrame:
    """The last row of each station and variable series up to ``as_of``, with its trend.

    Only the two newest rows of a series matter, so the rows are ranked newest
    first and cut to two per series; Spark applies that cut inside each map
    task before the shuffle, which keeps long or hot series cheap. The second
    row supplies the previous value.
    """
    newest_first = _series_window(descending=True)
    top2 = (
        up_to_cutoff(geo, as_of)
        .select(*GEO_GRAIN, "value")
        .withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") <= 2)
    )
    out = _with_trend(top2, F.lead("value").over(newest_first), epsilon).filter(F.col("_rank") == 1)
    return out.select(
        "hour_ts",
        "station_eoi",
        "station_name",
        "latitude",
        "longitude",
        "variable",
        "value",
        "delta",
        "abs_delta",
        "trend",
        "kommune",
    )
