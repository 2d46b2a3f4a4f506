"""What landing files and forecast runs failed to deliver, or deliver differently than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions import iso_timestamp
from airtrail.functions.parsing import json_document
from airtrail.sources.stations import parsed_fetches, station_rows


def area_of(source_file: str = "source_file") -> Column:
    return F.substring_index(source_file, "/", 1)


def station_dropouts_by_run(delivered: DataFrame, fetches: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Listed stations that a forecast run has no rows of, for some or all requested variables.

    ``delivered`` has ``source_file, ingested_at_utc, station_eoi, variable``.
    A run is compared with the newest usable station list that its area had
    when it started. Rows are reduced to one per run and station before the
    stations of the lists are matched with them.
    """
    requested = pollutants.filter("pull_order IS NOT NULL").agg(
        F.array_distinct(F.array_sort(F.collect_list(F.struct("pull_order", "variable")))["variable"]).alias("requested")
    )
    sent = (
        delivered.filter("ingested_at_utc IS NOT NULL")
        .groupBy(area_of().alias("area"), "ingested_at_utc", "station_eoi")
        .agg(F.collect_set("variable").alias("sent"))
    )
    runs = sent.select("area", "ingested_at_utc").distinct()
    # Lists and runs of an area in order of time; each run takes the last list before it.
    events = (
        parsed_fetches(fetches)
        .select("area", F.col("fetched_at").alias("at"), "fetch_id", F.lit(None).cast("string").alias("ingested_at_utc"))
        .unionByName(runs.select("area", iso_timestamp("ingested_at_utc").alias("at"), F.lit(None).cast("long").alias("fetch_id"), "ingested_at_utc"))
        .filter("at IS NOT NULL")
    )
    in_time = Window.partitionBy("area").orderBy("at", F.col("fetch_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    listed = (
        events.withColumn("fetch_id", F.last("fetch_id", ignorenulls=True).over(in_time))
        .filter("ingested_at_utc IS NOT NULL")
        .select("fetch_id", "area", "ingested_at_utc")
        .join(station_rows(fetches).filter("eoi IS NOT NULL").select("fetch_id", F.col("eoi").alias("station_eoi")).distinct(), "fetch_id")
    )
    none = F.array().cast("array<string>")
    return (
        listed.join(sent, ["area", "ingested_at_utc", "station_eoi"], "left")
        .select("*", requested.scalar().alias("requested"))
        .withColumn("missing_variables", F.array_except("requested", F.coalesce("sent", none)))
        .filter(F.size("missing_variables") > 0)
        .select(
            "area",
            "ingested_at_utc",
            "station_eoi",
            "missing_variables",
            (F.size("missing_variables") == F.size("requested")).alias("absent"),
        )
    )


def _json_type(value: Column) -> Column:
    """The JSON type of a variant, NULL for null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), None)
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def landing_field_drift(lines: DataFrame) -> DataFrame:
    """Fields that a landing file adds, lacks or types differently than the file before it in its area.

    ``lines`` has ``source_file, landed_at, line``. Lines that are not one JSON
    object are ignored. Each file's fields are compared with the next file's
    by one aggregation over both, without a join of fields.
    """
    fields = F.try_variant_get(json_document("line"), "$", "map<string,variant>")
    found = (
        lines.select("source_file", "landed_at", fields.alias("fields"))
        .filter("fields IS NOT NULL")
        .select("source_file", "landed_at", F.explode_outer("fields").alias("field", "value"))
        .groupBy("source_file", "field")
        .agg(F.min("landed_at").alias("landed_at"), F.sort_array(F.collect_set(_json_type(F.col("value")))).alias("types"))
    )
    in_area = Window.partitionBy(area_of()).orderBy("landed_at", "source_file")
    files = (
        found.groupBy("source_file")
        .agg(F.min("landed_at").alias("landed_at"))
        .select("source_file", F.lag("source_file").over(in_area).alias("before"), F.lead("source_file").over(in_area).alias("after"))
    )
    own = F.struct(F.when(F.col("before").isNotNull(), F.col("source_file")).alias("file"), F.lit(False).alias("earlier"))
    following = F.struct(F.col("after").alias("file"), F.lit(True).alias("earlier"))
    types = lambda earlier: F.max(F.when(F.col("side.earlier") == earlier, F.col("types")))
    none = F.array().cast("array<string>")
    before, after = F.col("_before"), F.col("_after")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when((before != after) & (F.size(before) > 0) & (F.size(after) > 0), "retyped")
    )
    return (
        found.filter("field IS NOT NULL")
        .join(files, "source_file")
        .select("field", "types", F.explode(F.array(own, following)).alias("side"))
        .filter("side.file IS NOT NULL")
        .groupBy(F.col("side.file").alias("source_file"), "field")
        .agg(types(True).alias("_before"), types(False).alias("_after"))
        .select(
            "source_file",
            "field",
            change.alias("change"),
            F.coalesce(before, none).alias("types_before"),
            F.coalesce(after, none).alias("types_after"),
        )
        .filter("change IS NOT NULL")
    )
