"""Odd input lines, answers and files. All of them are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtrail.functions import iso_timestamp, number_or_null
from airtrail.session import use_utc


@pytest.fixture(autouse=True)
def settings(spark):
    use_utc(spark)


def test_text_that_ends_in_a_newline_is_no_time(spark):
    row = spark.range(1).select(iso_timestamp(F.lit("2031-01-01T00:00:00Z\n")).alias("t"), number_or_null(F.lit("x")).alias("n")).first()
    assert row.t is None and row.n is None


def _bronze(spark, rows):
    columns = ["time_from", "time_to", "variable", "value", "station_name", "station_eoi", "latitude", "longitude", "kommune", "unit"]
    table = spark.createDataFrame(rows, "source_file string, ingested_at_utc string, _ingest_ts timestamp, line_no bigint, station_name string, station_eoi string")
    return table.select("*", *(F.lit(None).cast("string").alias(c) for c in columns if c not in table.columns))
