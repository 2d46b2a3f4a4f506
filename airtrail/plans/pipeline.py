"""The update pipeline: bronze stream to silver tables, silver to gold tables.

Steps run in a fixed order (bronze, then silver, then gold), each finishing
before the next starts, so gold is always built from a complete silver.
Intermediate tables live under a work folder inside the cluster's shared
checkpoint location unless a caller names one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators import alerts, clean, files, gold, history
from airtrail.plans.silver_gold import REPORT_AS_OF, as_timestamp_text, bronze
from airtrail.session import new_work_dir, use_utc
from airtrail.sources import stations
from airtrail.sources.tables import materialize_table, read_table, table_path, with_zoned_timestamps
from airtrail.streaming import ingest, silver

REPAIRED_COLUMNS = [
    "station_eoi",
    "time_from_ts",
    "time_to_ts",
    "variable",
    "value_double",
    "station_name",
    "latitude",
    "longitude",
    "kommune",
    "ingested_at_utc",
    "_ingest_ts",
    "source_file",
    "line_no",
]

# One-line descriptions stored with the analytical tables.
GOLD_COMMENTS = {
    "hourly_wide": "Per forecast hour, the highest value of each variable over all stations.",
    "daily_average": "Daily mean and count of values per variable over intervals under one hour.",
    "completeness_kpis": "Hourly wide rows with the missing required metrics and a completeness flag.",
    "forecast_changes": "Change of each target hour's forecast from one forecast run to the next.",
    "geo_hourly": "Hourly highest value per station, position, variable and municipality.",
    "latest_with_trend": "Latest hourly value per station and variable with its change and trend.",
}


def _bronze_schema(spark: SparkSession, bronze_source: str):
    return spark.read.option("mergeSchema", "true").parquet(bronze_source).schema


def _stream_dirs(spark: SparkSession, name: str, work: str | None) -> str:
    return work or new_work_dir(spark, name)


def cleaned_stream(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The cleaned view, built by the stream that also feeds the current-state and history tables."""
    use_utc(spark)
    root = _stream_dirs(spark, "silver", work)
    update_silver_tables(spark, table_path(tables, "bronze_rows"), root)
    return _zoned(silver.read_cleaned(spark, root))


def batch_drop_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Per ingest batch of the bronze stream: rows read, failing each rule and kept."""
    use_utc(spark)
    source = table_path(tables, "bronze_rows")
    root = _stream_dirs(spark, "drop-counts", work)
    out = silver.batch_drop_counts(
        spark, source, _bronze_schema(spark, source), os.path.join(root, "counts"), os.path.join(root, "_checkpoint")
    )
    return _zoned(out).select("_ingest_ts", "rows", "time_from_missing", "variable_missing", "kept")


def _zoned(df: DataFrame) -> DataFrame:
    return with_zoned_timestamps(df)


def update_silver_tables(
    spark: SparkSession, bronze_source: str, silver_root: str, files_per_trigger: int | None = None
) -> None:
    """Bring the current-state and history tables up to date with bronze."""
    silver.silver_incremental_update(
        spark,
        bronze_source,
        _bronze_schema(spark, bronze_source),
        silver_root,
        os.path.join(silver_root, "_checkpoint"),
        files_per_trigger,
    )


def silver_incremental_update(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The history table kept up to date by streaming the bronze table."""
    use_utc(spark)
    root = _stream_dirs(spark, "silver", work)
    update_silver_tables(spark, table_path(tables, "bronze_rows"), root)
    return _zoned(silver.read_history(spark, root))


def forecast_alert_feed(
    spark: SparkSession, tables: str, level: float = alerts.POOR, work: str | None = None
) -> DataFrame:
    """Every alert that the bronze stream gave rise to, each sent once however often the job is run."""
    use_utc(spark)
    root = _stream_dirs(spark, "alerts", work)
    source = table_path(tables, "bronze_rows")
    silver.silver_incremental_update(
        spark,
        source,
        _bronze_schema(spark, source),
        root,
        os.path.join(root, "_checkpoint"),
        only=F.col("variable") == alerts.INDEX_VARIABLE,
        alert_level=level,
    )
    return _zoned(silver.read_alerts(spark, root))


def map_change_feed(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """What each ingest added to, changed in or removed from the hourly map table, each change sent once."""
    use_utc(spark)
    root = _stream_dirs(spark, "map-feed", work)
    source = table_path(tables, "bronze_rows")
    silver.silver_incremental_update(
        spark, source, _bronze_schema(spark, source), root, os.path.join(root, "_checkpoint"), with_map=True
    )
    return _zoned(silver.read_map_changes(spark, root))


def archive_history(spark: SparkSession, tables: str, cutoff: str = REPORT_AS_OF, work: str | None = None) -> DataFrame:
    """Bring silver up to date, then move the versions that were closed by ``cutoff`` to the archive and return that."""
    use_utc(spark)
    root = _stream_dirs(spark, "archived", work)
    update_silver_tables(spark, table_path(tables, "bronze_rows"), root)
    silver.archive_versions(spark, root, as_timestamp_text(cutoff))
    return _zoned(silver.read_archive(spark, root))


def refresh_gold(
    spark: SparkSession, current: DataFrame, history: DataFrame | None, database: str, location: str, as_of: str
) -> DataFrame:
    """Rebuild the six analytical tables from silver, each replaced whole.

    Without a history, the table of forecast changes, which alone reads it, stays as it is.

    Completeness is built from the stored hourly table and the latest values
    from the stored geo table. Returns one row per table with its row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def store(name: str, df: DataFrame) -> DataFrame:
        return materialize_table(df, f"{database}.{name}", os.path.join(location, name), GOLD_COMMENTS[name])

    hourly = store("hourly_wide", gold.hourly_wide(current))
    store("daily_average", gold.daily_average(current))
    store("completeness_kpis", gold.completeness_kpis(hourly))
    if history is not None:
        store("forecast_changes", gold.forecast_changes(gold.run_hour_max(history)))
    geo = store("geo_hourly", gold.geo_hourly(current))
    store("latest_with_trend", gold.latest_with_trend(geo, as_timestamp_text(as_of)))
    built = [name for name in GOLD_COMMENTS if history is not None or name != "forecast_changes"]
    return _row_counts({name: spark.table(f"{database}.{name}") for name in built})


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def gold_refresh(
    spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF, database: str = "gold", work: str | None = None
) -> DataFrame:
    """Store the current-state and history tables built from bronze, then the six analytical tables.

    The history is written once. The current state is its open versions, and
    gold is built from the stored copy of both.
    """
    rows = bronze(spark, tables)
    root = _stream_dirs(spark, "gold", work)
    path = os.path.join(root, "silver_history")
    history.history_from_bronze(rows).write.mode("overwrite").parquet(path)
    versions = _zoned(spark.read.parquet(path))
    current = versions.filter("valid_to IS NULL").drop("valid_from", "valid_to")
    return refresh_gold(spark, current, versions, database, os.path.join(root, "tables"), as_of)


def withdraw_redeliveries(
    spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF, database: str = "gold", work: str | None = None
) -> DataFrame:
    """Undo late deliveries of old runs that overwrote newer forecasts, in silver and gold.

    Brings silver up to date with bronze, withdraws the redelivered files and
    rebuilds the analytical tables. Returns each key whose current value came
    from such a file, with the value it has now or the note that it is gone.
    """
    use_utc(spark)
    source = table_path(tables, "bronze_rows")
    root = _stream_dirs(spark, "repair", work)
    silver_root = os.path.join(root, "silver")
    update_silver_tables(spark, source, silver_root)
    redelivered = files.redelivered_files(bronze(spark, tables)).select("source_file")
    before = silver.read_current(spark, silver_root)
    silver.withdraw_files(spark, silver_root, redelivered)
    after, versions = (_zoned(read(spark, silver_root)) for read in (silver.read_current, silver.read_history))
    refresh_gold(spark, after, versions, database, os.path.join(root, "gold"), as_of)
    return history.replaced_keys(before.join(redelivered, "source_file", "left_semi"), after)


def repair_current_state(
    spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF, database: str = "repaired", work: str | None = None
) -> DataFrame:
    """Repair the current state where late old files or differently written times spoiled it.

    Stores the repaired state as ``current_state`` and the rows whose times are
    unusable as ``unusable_times``, then rebuilds the analytical tables that read
    the current state. Returns the repaired state.
    """
    root = _stream_dirs(spark, "repaired", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    raw = bronze(spark, tables)
    rows = clean.cleaned(raw)

    def store(name: str, df: DataFrame, comment: str) -> DataFrame:
        return materialize_table(df, f"{database}.{name}", os.path.join(root, name), comment)

    unusable = rows.filter(F.col("time_from_ts").isNull() | F.col("time_to_ts").isNull())
    store("unusable_times", unusable, "Cleaned rows without a readable start or end.")
    current = store("current_state", history.newest_run_from_bronze(raw), "Newest run's row per station, interval and variable.")
    refresh_gold(spark, current, None, database, root, as_of)
    return current.select(*REPAIRED_COLUMNS)


def restate_stations(
    spark: SparkSession, tables: str, as_of: str = REPORT_AS_OF, database: str = "restated", work: str | None = None
) -> DataFrame:
    """Rebuild the map tables with every station's newest listed name, position and municipality.

    Stores ``geo_hourly`` and, from it, ``latest_with_trend``; returns the first. Bronze and history stay as they were.
    """
    root = _stream_dirs(spark, "restated", work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    entries = stations.newest_entries(read_table(spark, tables, "station_lists"))
    current = history.with_listed_stations(history.current_from_bronze(bronze(spark, tables)), entries)

    def store(name: str, df: DataFrame) -> DataFrame:
        return materialize_table(df, f"{database}.{name}", os.path.join(root, name), GOLD_COMMENTS[name])

    geo = store("geo_hourly", gold.geo_hourly(current))
    store("latest_with_trend", gold.latest_with_trend(geo, as_timestamp_text(as_of)))
    return geo


def catch_up_backlog(
    spark: SparkSession, backlog: list[tuple[str, str]], work: str, as_of: str, database: str = "gold"
) -> DataFrame:
    """Ingest several waiting landing folders in turn, then refresh all tables; returns the latest values.

    ``backlog`` names each folder and the ingest time of its rows. Bronze, silver
    and gold lie under ``work``. Every folder's stream keeps its own record there of the
    files it has read, so a job that was stopped goes on where it ended, and one
    that had finished reads nothing again.
    """
    use_utc(spark)
    bronze_path, silver_root = os.path.join(work, "bronze"), os.path.join(work, "silver")
    for number, (landing_root, batch_ts) in enumerate(backlog):
        ingest.incremental_ingest(
            spark,
            landing_root,
            bronze_path,
            os.path.join(work, "_ingest_checkpoints", str(number)),
            os.path.join(work, "bronze_schema"),
            batch_ts=as_timestamp_text(batch_ts),
        )
    update_silver_tables(spark, bronze_path, silver_root)
    current, versions = (_zoned(read(spark, silver_root)) for read in (silver.read_current, silver.read_history))
    refresh_gold(spark, current, versions, database, os.path.join(work, "gold"), as_of)
    return spark.table(f"{database}.latest_with_trend")


FULL_UPDATE_AS_OF = "2026-02-20T00:00:00Z"


def full_update(
    spark: SparkSession,
    landing_root: str,
    work: str,
    batch_ts: str | None = None,
    as_of: str | None = None,
    database: str = "gold",
) -> DataFrame:
    """Ingest new landing files, update silver, then rebuild gold; returns table row counts.

    ``work`` holds bronze, the saved schema, silver and gold together with
    their checkpoints, so running the update again resumes where the last
    run stopped and reads every landing file once.
    """
    use_utc(spark)
    bronze_path = os.path.join(work, "bronze")
    ingest.incremental_ingest(
        spark,
        landing_root,
        bronze_path,
        os.path.join(work, "_ingest_checkpoint"),
        os.path.join(work, "bronze_schema"),
        batch_ts=as_timestamp_text(batch_ts) if batch_ts else None,
    )
    silver_root = os.path.join(work, "silver")
    update_silver_tables(spark, bronze_path, silver_root)
    current = _zoned(silver.read_current(spark, silver_root))
    hist = _zoned(silver.read_history(spark, silver_root))
    gold_counts = refresh_gold(
        spark, current, hist, database, os.path.join(work, "gold"), as_of or FULL_UPDATE_AS_OF
    )
    return _row_counts({"scd1_current": current, "scd2_history": hist}).unionByName(gold_counts)
