"""Current-state (SCD type 1) and history (SCD type 2) tables of forecast keys.

Versions are ordered by the ingest time of the micro-batch that delivered
them, so a late file with an older run still wins when it arrives later.
Ties inside one micro-batch are broken by the run stamp, then the file and
line, which makes every result deterministic.

Rows are dealt to tasks once, by station, variable and target day, in the order
in which they came. Neighbours then differ in little, so the shuffle compresses to
about 30 bytes a row, and no map task has to sort, and spill, its rows before
it. Picking versions and closing them both work on rows that lie so. The
history table keeps every version by definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions import BUSINESS_KEY, business_key_partition, iso_timestamp, key_block, null_safe_equal
from airtrail.operators import clean

# Version order of the current-state table: greatest wins.
VERSION_ORDER = ["_ingest_ts", "ingested_at_utc", "source_file", "line_no"]
# What a version shows of its forecast and station.
SHOWN = ["value_double", "station_name", "latitude", "longitude", "kommune"]


def _latest_by(df: DataFrame, group: list[Column], order: list[str]) -> DataFrame:
    """The greatest row per ``group`` by ``order``, all columns kept.

    Columns that later steps do not use are pruned below the window, down to
    the scan.
    """
    w = Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def scd1_current(cleaned_rows: DataFrame, sequence: list[str] | None = None) -> DataFrame:
    """One row per business key: its latest delivered version.

    NULL key parts match each other. A newer NULL value replaces an older
    number, because the whole row of the latest version is kept.
    """
    return _latest_by(cleaned_rows.repartition(key_block()), business_key_partition(), sequence or VERSION_ORDER)


def _by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``_day`` and ``_block``, dealt to tasks in ranges of these.

    A task then holds whole keys of one or a few target days, so tables by date can be stored
    from it in few files without another shuffle.
    """
    return rows.withColumns({"_day": F.substring("time_from", 1, 10), "_block": key_block()}).repartitionByRange("_day", "_block")


def scd2_history(cleaned_rows: DataFrame, sequence: str = "_ingest_ts", by_day: bool = False) -> DataFrame:
    """Every delivered version of every key with ``[valid_from, valid_to)``.

    Rows of one key and one ingest time collapse to one version (the greatest
    by run stamp, file and line). Every delivery opens a version even when
    the value did not change. The open version has a NULL ``valid_to``.

    One shuffle and one sort serve both the collapse and ``valid_to``. ``by_day`` suits
    histories that are stored by target date: each task then has few dates.
    """
    tie_break = [c for c in VERSION_ORDER if c != sequence]
    key = ["_day", "_block", *BUSINESS_KEY] if by_day else business_key_partition()
    dealt = _by_day(cleaned_rows) if by_day else cleaned_rows.repartition(key_block())
    versions = _latest_by(dealt, [*key, F.col(sequence)], tie_break)
    by_key = Window.partitionBy(*key).orderBy(sequence)
    return versions.select(
        *cleaned_rows.columns,
        F.col(sequence).alias("valid_from"),
        F.lead(sequence).over(by_key).alias("valid_to"),
    )


def newest_run_current(cleaned_rows: DataFrame) -> DataFrame:
    """One row per station, interval and variable: the one from the newest forecast run.

    Unlike ``scd1_current`` it goes by the run stamp before the ingest time, so
    late files of old runs change nothing, and by the moments that the times
    denote, so it does not matter whether they are written with ``Z`` or an
    offset. Rows without both times denote no interval and take no part.
    """
    usable = cleaned_rows.filter(F.col("time_from_ts").isNotNull() & F.col("time_to_ts").isNotNull())
    interval = [F.col(c) for c in ("station_eoi", "time_from_ts", "time_to_ts", "variable")]
    block = key_block(F.to_date("time_from_ts"))
    return _latest_by(
        usable.repartition(block),
        [block, *interval],
        ["ingested_at_utc", "_ingest_ts", "source_file", "line_no"],
    )


def newest_run_from_bronze(bronze: DataFrame) -> DataFrame:
    """``newest_run_current`` straight from bronze rows; only the picked rows get their value and hash."""
    moments = {f"{c}_ts": iso_timestamp(c) for c in ("time_from", "time_to")}
    return clean.clean_types(newest_run_current(clean.apply_drop_rules(bronze).withColumns(moments)).drop(*moments))


def current_from_bronze(bronze: DataFrame) -> DataFrame:
    """The current-state table straight from bronze rows.

    Equal to ``scd1_current(cleaned(bronze))``: typing and hashing are
    per-row functions of columns the pick keeps, so they run after the pick,
    on one row per key instead of every delivered row, and the shuffle
    carries the raw text instead of the typed columns and the hash.
    """
    return clean.clean_types(scd1_current(clean.apply_drop_rules(bronze)))


def history_from_bronze(bronze: DataFrame, by_day: bool = False) -> DataFrame:
    """The history table straight from bronze rows; equal to ``scd2_history(cleaned(bronze))``."""
    versions = clean.clean_types(scd2_history(clean.apply_drop_rules(bronze), by_day=by_day))
    cols = [c for c in versions.columns if c not in ("valid_from", "valid_to")]
    return versions.select(*cols, "valid_from", "valid_to")


def add_versions(history: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` with the versions of ``new``, another history, in their places.

    Both may hold a version of the same key and ingest time; the tie-break of
    ``scd2_history`` picks one, as if all rows had come together. Tasks have few target dates.
    """
    rows = (h.drop("valid_from", "valid_to") for h in (history, new))
    merged = scd2_history(next(rows).unionByName(next(rows), allowMissingColumns=True), by_day=True)
    return merged.select(*(c for c in merged.columns if c not in ("valid_from", "valid_to")), "valid_from", "valid_to")


def merged_stretches(versions: DataFrame) -> DataFrame:
    """Successive versions of a key that show the same as one row, as many as possible.

    Takes rows with their interval and the number of ``versions`` they stand for, so
    stretches that were merged before can be merged with what follows them.
    One shuffle serves the comparison and the merge, and leaves few target dates in a task.
    """
    by_key = Window.partitionBy("_day", "_block", *BUSINESS_KEY).orderBy("valid_from")
    goes_on = F.lag("valid_to").over(by_key).eqNullSafe(F.col("valid_from"))
    for c in SHOWN:
        goes_on = goes_on & F.lag(c).over(by_key).eqNullSafe(F.col(c))
    return (
        _by_day(versions)
        .select("_day", "_block", *BUSINESS_KEY, *SHOWN, "valid_from", "valid_to", "versions", goes_on.alias("_goes_on"))
        .withColumn("_stretch", F.count_if(~F.col("_goes_on")).over(by_key))
        .groupBy("_day", "_block", *BUSINESS_KEY, "_stretch", *SHOWN)
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("versions").alias("versions"))
        .drop("_day", "_block", "_stretch")
    )


def not_archived(new: DataFrame, history: DataFrame, archived_to) -> DataFrame:
    """``new``, a history, without versions that left ``history`` for the archive before.

    Every key keeps its open version, so what began before both the archive's end
    and the key's first version in ``history`` is in the archive already.
    """
    first = history.groupBy(*BUSINESS_KEY).agg(F.min("valid_from").alias("_first"))
    archived = (new["valid_from"] < first["_first"]) & (new["valid_from"] < F.lit(archived_to))
    return new.join(first, null_safe_equal(new, first, BUSINESS_KEY) & archived, "left_anti")


def with_listed_stations(current: DataFrame, entries: DataFrame) -> DataFrame:
    """``current`` with name, position and municipality of each station as ``entries`` list them.

    A listed NULL counts; rows of stations without an entry keep their own.
    """
    listed = entries.select(F.col("eoi").alias("_eoi"), F.struct("name", "latitude", "longitude", "kommune").alias("_listed"))
    fields = {"station_name": "name", "latitude": "latitude", "longitude": "longitude", "kommune": "kommune"}
    newest = {c: F.when(F.col("_eoi").isNotNull(), F.col(f"_listed.{f}")).otherwise(F.col(c)) for c, f in fields.items()}
    return current.join(listed, F.col("station_eoi") == F.col("_eoi"), "left").withColumns(newest).drop("_eoi", "_listed")


def replaced_keys(withdrawn: DataFrame, repaired: DataFrame) -> DataFrame:
    """What became of the keys of ``withdrawn``, rows of a current state, in the ``repaired`` one."""
    old = withdrawn.select(*BUSINESS_KEY, F.col("source_file").alias("withdrawn_file"), F.col("value_double").alias("old_value"))
    new = repaired.select(*BUSINESS_KEY, F.col("source_file").alias("new_file"), F.col("value_double").alias("new_value"))
    return old.join(new, null_safe_equal(old, new, BUSINESS_KEY), "left").select(
        *(old[c] for c in BUSINESS_KEY),
        F.when(F.col("new_file").isNull(), "removed").otherwise("restored").alias("action"),
        "withdrawn_file",
        "old_value",
        "new_file",
        "new_value",
    )


def history_as_of(history: DataFrame, at) -> DataFrame:
    """The version of every key valid at ``at``; keys not yet known are absent."""
    at = F.lit(at).cast("timestamp") if not hasattr(at, "alias") else at
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def scd_invariant_check(history: DataFrame, current: DataFrame) -> DataFrame:
    """Count violations of the four history invariants; all are 0 when correct."""
    by_key = Window.partitionBy(*business_key_partition()).orderBy("valid_from")
    one_open = (
        history.groupBy(*business_key_partition())
        .agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
        .agg(F.count_if(F.col("open") != 1).alias("violations"))
        .select(F.lit("one_open_version").alias("check"), "violations")
    )
    gaps = (
        history.select("valid_to", F.lead("valid_from").over(by_key).alias("next_from"))
        .agg(F.count_if(~F.col("valid_to").eqNullSafe(F.col("next_from"))).alias("violations"))
        .select(F.lit("no_gap_or_overlap").alias("check"), "violations")
    )
    # Equal rows of both tables cancel out; the keys of what is left differ.
    cols = current.columns
    open_versions = history.filter(F.col("valid_to").isNull()).select(*cols, F.lit(1).alias("_side"))
    both = open_versions.unionByName(current.select(*cols, F.lit(-1).alias("_side")))
    both = both.withColumn("_block", key_block()).repartition("_block")
    open_eq = (
        both.groupBy("_block", *cols)
        .agg(F.sum("_side").alias("_side"))
        .filter(F.col("_side") != 0)
        .groupBy(*BUSINESS_KEY)
        .agg(F.lit(1))
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("open_equals_current").alias("check"), "violations")
    )
    positive = history.agg(
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("violations")
    ).select(F.lit("positive_interval").alias("check"), "violations")
    return one_open.unionByName(gaps).unionByName(open_eq).unionByName(positive)


def key_revision_counts(history: DataFrame) -> DataFrame:
    """Per station and variable: distinct keys, versions and value changes.

    A value change is a version whose value differs from the key's previous
    version (NULL equal to NULL, NaN equal to NaN); first versions never count.
    """
    by_key = Window.partitionBy(*business_key_partition()).orderBy("valid_from")
    prev_value = F.lag("value_double").over(by_key)
    has_prev = F.lag("valid_from").over(by_key).isNotNull()
    per_key = (
        history.select(*BUSINESS_KEY, (has_prev & ~F.col("value_double").eqNullSafe(prev_value)).alias("changed"))
        .groupBy(*BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("versions"), F.count_if("changed").alias("value_changes"))
    )
    return per_key.groupBy("station_eoi", "variable").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("versions").alias("versions"),
        F.sum("value_changes").alias("value_changes"),
    )


def _revision_distances(history: DataFrame) -> DataFrame:
    """Per usable version: variable, whole hours of lead time and distance from the current value.

    The current value is the value of the key's open version, which equals
    the current-state row; it is read off the same key partition as the
    history, so no join is needed. ``lead_hours`` is whole hours from
    ``valid_from`` to ``time_from_ts``, rounded down.
    """
    by_key = Window.partitionBy(*business_key_partition())
    current_value = F.max_by("value_double", "valid_from").over(by_key)
    rows = history.select(
        "variable", "time_from_ts", "valid_from", "value_double", current_value.alias("current_value")
    ).filter(
        F.col("time_from_ts").isNotNull()
        & F.col("value_double").isNotNull()
        & ~F.isnan("value_double")
        & F.col("current_value").isNotNull()
        & ~F.isnan("current_value")
    )
    lead_micros = F.unix_micros("time_from_ts") - F.unix_micros("valid_from")
    lead_hours = F.floor(lead_micros / F.lit(3_600_000_000)).cast("bigint")
    return rows.select(
        "variable",
        lead_hours.alias("lead_hours"),
        F.abs(F.col("value_double") - F.col("current_value")).alias("abs_diff"),
    )


def forecast_revision_error(history: DataFrame) -> DataFrame:
    """Mean distance of earlier versions from the key's current value, by lead time.

    Open versions count, with distance 0.
    """
    return (
        _revision_distances(history)
        .groupBy("variable", "lead_hours")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_diff").alias("mean_abs_diff"))
    )


def forecast_error_distribution(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th percentile and largest distance of versions from the current value, by lead time.

    Quantiles come from Spark's mergeable sketch (rank error at most
    ``1 / accuracy`` of the group size), so groups are summarised inside the
    map tasks and never gathered whole.
    """
    return (
        _revision_distances(history)
        .groupBy("variable", "lead_hours")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("abs_diff", [0.5, 0.9], accuracy).alias("_q"),
            F.max("abs_diff").alias("max_abs_diff"),
        )
        .select(
            "variable",
            "lead_hours",
            "n",
            F.col("_q")[0].alias("p50_abs_diff"),
            F.col("_q")[1].alias("p90_abs_diff"),
            "max_abs_diff",
        )
    )


def late_version_overwrites(history: DataFrame) -> DataFrame:
    """Keys whose current value came from an older run delivered after a newer one.

    Versions are ordered by ingest time, so a late file of an older run
    replaces a newer forecast. Per key, this lists the open version's run
    next to the newest run the key was ever delivered in, and both values.
    The window runs over the key partitioning the history already has.
    """
    by_key = Window.partitionBy(*business_key_partition())
    newest = F.max_by(F.struct("ingested_at_utc", "value_double"), F.struct("ingested_at_utc", "valid_from"))
    rows = history.select("*", newest.over(by_key).alias("_newest"))
    return rows.filter(F.col("valid_to").isNull() & (F.col("ingested_at_utc") < F.col("_newest.ingested_at_utc"))).select(
        *BUSINESS_KEY,
        F.col("ingested_at_utc").alias("current_run"),
        F.col("value_double").alias("current_value"),
        F.col("_newest.ingested_at_utc").alias("newest_run"),
        F.col("_newest.value_double").alias("newest_run_value"),
        F.col("valid_from").alias("overwritten_at"),
    )
