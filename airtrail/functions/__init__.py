"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation.
"""

from airtrail.functions.parsing import iso_timestamp, number_or_null, trimmed
from airtrail.functions.keys import (
    BUSINESS_KEY,
    VARIABLES,
    REQUIRED_METRICS,
    business_key_partition,
    key_block,
    key_partition,
    null_safe_equal,
    record_hash,
)
from airtrail.functions.measures import (
    TREND_EPSILON,
    abs_pct_change,
    coordinates_valid,
    interval_valid,
    pct_change,
    trend_label,
)

__all__ = [
    "BUSINESS_KEY",
    "REQUIRED_METRICS",
    "TREND_EPSILON",
    "VARIABLES",
    "abs_pct_change",
    "business_key_partition",
    "coordinates_valid",
    "interval_valid",
    "key_block",
    "key_partition",
    "iso_timestamp",
    "null_safe_equal",
    "number_or_null",
    "pct_change",
    "record_hash",
    "trend_label",
    "trimmed",
]
