"""Plan checks: batch jobs run without Python evaluation and without unpartitioned windows."""

import inspect
import json
import re

import pytest
from pyspark.sql import functions as F

from airtrail.operators import clean, history
from airtrail.plans import silver_gold
from tests.frames import data_dir


@pytest.mark.parametrize("build", [history.current_from_bronze, history.history_from_bronze, history.newest_run_from_bronze])
def test_versions_are_shuffled_once_and_sorted_only_afterwards(spark, build):
    rows = build(silver_gold.bronze(spark, data_dir("sf0.001")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Sort " not in plan[plan.index("Exchange ") :]


def test_stored_versions_and_stretches_are_shuffled_once(spark):
    bronze = silver_gold.bronze(spark, data_dir("sf0.001"))
    rows = clean.cleaned(bronze).withColumns({"valid_from": F.col("_ingest_ts"), "valid_to": F.col("_ingest_ts"), "versions": F.lit(1)})
    for built in (history.history_from_bronze(bronze, by_day=True), history.merged_stretches(rows)):
        assert built._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
