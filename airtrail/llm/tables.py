"""What the text operators share: reading and storing tables, Arrow mapping."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtrail.sources.tables import stored, table_path

__all__ = ["map_batches", "read", "stored", "tokenizer_dir"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def map_batches(df: DataFrame, per_batch: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that turn one batch into a dict of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(per_batch(batch))

    return df.mapInArrow(run, schema)


def tokenizer_dir(path: str | None = None) -> str:
    """The folder of the public vocabulary files: ``path``, or else ``$TOKENIZER_DIR``."""
    return path or os.environ["TOKENIZER_DIR"]
