"""Business key, variable list and the record hash."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A forecast is identified by the raw text of these four columns.
BUSINESS_KEY = ["station_eoi", "time_from", "time_to", "variable"]

# The six variables the poller requests, in request order.
VARIABLES = [
    "AQI",
    "pm25_concentration",
    "pm10_concentration",
    "no2_concentration",
    "o3_concentration",
    "so2_concentration",
]

# Metrics an hour must have to count as complete, in reporting order
# (so2_concentration is not required).
REQUIRED_METRICS = [
    "AQI",
    "pm25_concentration",
    "pm10_concentration",
    "no2_concentration",
    "o3_concentration",
]

# Parts of the record hash, in hash order, and their separator.
HASH_PARTS = ["time_from", "time_to", "variable", "station_eoi"]
HASH_SEPARATOR = "||"


def record_hash() -> Column:
    """Lower-case hex SHA-256 of the non-NULL hash parts joined by ``||``.

    ``concat_ws`` skips NULL parts together with their separator, so two
    different keys can share a hash; the hash is never used as a merge key.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[F.col(c) for c in HASH_PARTS]), 256)


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition matching ``columns`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def key_partition(columns: list[str]) -> list[Column]:
    """Window partition columns for a multi-column text key, led by a 64-bit hash of it.

    The grouping is the same as by the columns alone (the hash is a function
    of them, NULLs included), but Spark's sort compares the hash as an 8-byte
    prefix first, which settles almost every comparison without reading the
    text columns.
    """
    return [F.xxhash64(*[F.col(c) for c in columns]).alias("_key_hash"), *[F.col(c) for c in columns]]


def key_block(day: Column | None = None) -> Column:
    """A 64-bit hash of a forecast's station, variable and target day (by default, the day in ``time_from``'s text).

    Rows of one key share it. A landing file lists a station's hours one after the
    other, so dealing rows to tasks by it leaves alike rows next to each other,
    and their shuffle compresses well.
    """
    return F.xxhash64("station_eoi", "variable", F.substring("time_from", 1, 10) if day is None else day)


def business_key_partition(*more: str) -> list[Column]:
    """Window partition columns for the business key (and ``more``), led by the key's block.

    Windows over rows that lie by ``key_block`` already need no further shuffle.
    """
    return [key_block(), *[F.col(c) for c in (*BUSINESS_KEY, *more)]]
