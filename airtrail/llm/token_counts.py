"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Documents arrive in numbered batches of changes: ``upsert`` (new or changed
text) and ``delete``. Each batch is tokenized once and stored as signed
entries: what a document adds now, and minus what it added before. The sums of
those entries are stored with the batch, and totals add up these few rows only.

A batch is one folder that appears whole when its write commits. Committing a
batch again changes nothing, so a job may be run again after any failure.

A null text counts as empty; null sources and languages are groups of their
own. If a document occurs more than once in a batch, every row counts and a
later change replaces them all. Documents without an id are counted but can be
neither changed nor deleted.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.tables import map_batches, stored
from airtrail.llm.tokenizer import token_ids
from airtrail.session import path_exists

ENTRY = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"


def _counted(changes: DataFrame, rank_file: str) -> DataFrame:
    changes.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def per_batch(batch: pa.RecordBatch) -> dict:
        n = [len(token_ids(name, text.as_py() or "")) for text in batch.column("text")]
        one = pa.array([1] * len(n), pa.int64())
        return {c: batch.column(c) for c in ("doc_id", "source", "lang", "tokenizer")} | {
            "docs": one,
            "tokens": pa.array(n, pa.int64()),
        }

    columns = changes.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.lit(name).alias("tokenizer"), "text"
    )
    return map_batches(columns, per_batch, ENTRY)


def committed(spark: SparkSession, ledger: str, batch: int) -> bool:
    """Whether the batch's folder was written to its end."""
    return path_exists(spark, f"{ledger}/batch={batch}/_SUCCESS")


def commit_batch(changes: DataFrame, ledger: str, batch: int, rank_file: str) -> None:
    """Add a batch of changes (``doc_id, source, lang, text, op``) to ``ledger``.

    Batches are numbered from 0 and committed in order. One that was cut off
    is written anew; one that was committed is left alone.
    """
    spark = changes.sparkSession
    if committed(spark, ledger, batch):
        return
    if batch and not committed(spark, ledger, batch - 1):
        raise ValueError(f"batch {batch - 1} is not committed yet")
    entries = _counted(changes.filter("op = 'upsert'"), rank_file)
    if batch:
        tokenizer = rank_file.rsplit("/", 1)[-1]
        touched = changes.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        before = (
            _entries(spark, ledger, batch)
            .filter(F.col("tokenizer") == tokenizer)
            .join(touched, "doc_id", "left_semi")
            .groupBy("doc_id", "source", "lang", "tokenizer")
            .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .filter("docs != 0 or tokens != 0")
        )
        entries = entries.unionByName(before.withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")}))
    entries = stored(entries, "token_entries")
    sums = entries.groupBy("source", "lang", "tokenizer").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    # One write, so that a batch never has entries without their sums.
    both = entries.withColumn("kind", F.lit("entry")).unionByName(sums.withColumn("kind", F.lit("sum")), allowMissingColumns=True)
    both.write.mode("overwrite").partitionBy("kind").parquet(f"{ledger}/batch={batch}")


def _entries(spark: SparkSession, ledger: str, batches: int, kind: str = "entry") -> DataFrame:
    """The entries of each document in the first ``batches``, or with ``kind`` "sum" the sums of each batch."""
    folders = (f"{ledger}/batch={b}" for b in range(batches))
    rows = spark.read.schema(ENTRY + ", kind string").option("basePath", ledger).parquet(*folders)
    return rows.filter(F.col("kind") == kind).drop("kind", "batch")


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches."""
    batches = 0
    while committed(spark, ledger, batches):
        batches += 1
    return (
        _entries(spark, ledger, batches, "sum")
        .groupBy("source", "lang", "tokenizer")
        .agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        .filter("n_docs != 0 or n_tokens != 0")
    )
