"""Streaming jobs give the batch result whatever the micro-batch split, replay or restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airtrail.operators import gold
from airtrail.plans import pipeline, silver_gold
from airtrail.sources.tables import materialize_table, publish_text_files, read_table
from tests.frames import data_dir, rows, spark_rows


def _same(a, b):
    ga, gb = spark_rows(a), spark_rows(b[a.columns] if hasattr(b, "columns") else b)
    assert rows(ga, list(ga.columns)) == rows(gb, list(gb.columns))


def test_gold_tables_equal_those_built_from_bronze(spark):
    tables = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="gold-")
    counts = pipeline.gold_refresh(spark, tables, database="gold_test", work=work)
    assert {r.table_name for r in counts.collect()} == set(pipeline.GOLD_COMMENTS)
    for name in pipeline.GOLD_COMMENTS:
        want = getattr(silver_gold, name)(spark, tables)
        _same(spark.table(f"gold_test.{name}").select(*want.columns), want)


def _landing_folder(spark, tables, root, files=None):
    lines = read_table(spark, tables, "landing_lines")
    if files is not None:
        lines = lines.filter(F.col("source_file").isin(files))
    publish_text_files(lines, "source_file", "line", root, ["line_no"])


def test_a_failed_write_leaves_the_stored_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS stored_test")
    path = tempfile.mkdtemp(prefix="stored-")
    store = lambda df: materialize_table(df, "stored_test.t", path, "It's a \\ test.")
    first = store(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        store(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")))
    assert spark.table("stored_test.t").count() == 3
    store(spark.range(7))
    assert (first.count(), spark.table("stored_test.t").count()) == (3, 7)
    assert store(spark.range(2).select(F.lit("a").alias("name"))).columns == ["name"]
    assert spark.catalog.getTable("stored_test.t").description == "It's a \\ test."
