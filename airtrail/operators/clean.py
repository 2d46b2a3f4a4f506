"""Bronze to cleaned rows: ingest stamp, typing, key hash and drop rules.

All steps are narrow (no shuffle): they run in the same stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.functions import coordinates_valid, interval_valid, iso_timestamp, number_or_null, record_hash

# Drop rules of the cleaned view, by name. A row is kept only when every rule
# is true; a rule that evaluates to NULL drops the row as well.
DROP_RULES: dict[str, str] = {
    "time_from_present": "time_from IS NOT NULL",
    "variable_present": "variable IS NOT NULL",
}


def stamp_ingest(df: DataFrame, ingest_col: str = "_ingest_ts", clock: Column | None = None) -> DataFrame:
    """Add the processing time under ``ingest_col``.

    ``clock`` defaults to ``current_timestamp()``, which Spark evaluates once
    per query, so every row of one micro-batch gets the same stamp.
    """
    return df.withColumn(ingest_col, clock if clock is not None else F.current_timestamp())


def clean_types(df: DataFrame) -> DataFrame:
    """Parse both interval ends and the value, hash the key and drop ``value``.

    Bad times and numbers become NULL. All other columns, including ones
    added to bronze later, are carried through unchanged.
    """
    kept = [F.col(c) for c in df.columns if c != "value"]
    return df.select(
        *kept,
        iso_timestamp("time_from").alias("time_from_ts"),
        iso_timestamp("time_to").alias("time_to_ts"),
        number_or_null("value").alias("value_double"),
        record_hash().alias("record_hash"),
    )


def rule_passes(name: str) -> Column:
    """The named drop rule as a boolean column (NULL counts as failing)."""
    return F.coalesce(F.expr(DROP_RULES[name]), F.lit(False))


def rules_pass() -> Column:
    cond = F.lit(True)
    for name in DROP_RULES:
        cond = cond & rule_passes(name)
    return cond


def apply_drop_rules(df: DataFrame) -> DataFrame:
    """Keep rows passing every drop rule."""
    return df.filter(rules_pass())


def cleaned(bronze: DataFrame) -> DataFrame:
    """The cleaned view: typed, hashed rows that pass the drop rules.

    The rules test the raw text, so an unparseable ``time_from`` stays.
    Filtering first lets the NULL tests reach the Parquet scan.
    """
    return clean_types(apply_drop_rules(bronze))


def failed_rules() -> Column:
    """Names of the drop rules a row fails, in rule order."""
    return F.array_compact(F.array(*[F.when(~rule_passes(n), F.lit(n)) for n in DROP_RULES]))


def quarantined_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows failing some drop rule, with the rules they fail."""
    return bronze.filter(~rules_pass()).select("source_file", "line_no", failed_rules().alias("failed_rules"))


def rule_count_columns() -> list[Column]:
    """Aggregates counting rows failing each rule and rows kept."""
    return [F.count_if(~rule_passes(n)).alias(n) for n in DROP_RULES] + [F.count_if(rules_pass()).alias("kept")]


def drop_rule_counts(bronze: DataFrame) -> DataFrame:
    """One row per rule with the bronze rows failing it, plus a ``kept`` row."""
    names = list(DROP_RULES) + ["kept"]
    totals = bronze.agg(*rule_count_columns())
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, rows)")


def batch_drop_counts(bronze: DataFrame) -> DataFrame:
    """Per ingest batch: rows read, rows failing each rule and rows kept."""
    return bronze.groupBy("_ingest_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~rule_passes("time_from_present")).alias("time_from_missing"),
        F.count_if(~rule_passes("variable_present")).alias("variable_missing"),
        F.count_if(rules_pass()).alias("kept"),
    )


def row_validity_flags(cleaned_rows: DataFrame) -> DataFrame:
    """Strict and inclusive one-hour checks and the coordinate check per row."""
    return cleaned_rows.select(
        "source_file",
        "line_no",
        interval_valid(inclusive=False).alias("strict_valid"),
        interval_valid(inclusive=True).alias("inclusive_valid"),
        coordinates_valid().alias("coordinates_valid"),
    )
