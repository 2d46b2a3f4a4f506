"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``, whatever those are. ``run`` writes every
stage's result under the shared work folder before the next one reads it.

Documents are told apart by id and text: different texts with one id are all
kept, and so are those without an id; repeated rows count once. Texts of any length are
worked through whole. An empty table goes through all stages and gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm import queries, quality_classifier, quality_rules, simhash, suffix_dedup
from airtrail.llm.tables import read, stored

_KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that is the id, or a large number from the text where there is none."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn(_KEY, F.coalesce(F.col("doc_id").cast("long"), by_text))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current rule policy rejects."""
    rows = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"))
    ledger = quality_rules.rule_ledger(rows, id_col="document")
    return ledger.filter(~quality_rules.rejected_by("v1")).select("doc_id.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier takes for poor ones."""
    model = queries.quality_model(spark, sf_dir)
    return docs.filter(quality_classifier.quality_score(model, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    keyed = docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS, id_col=_KEY)
    members = groups.select(F.col("doc_id").alias(_KEY), "component_id").distinct().join(keyed.select(_KEY, "doc_id"), _KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _KEY))
    kept = members.groupBy("component_id").agg(first.alias("kept")).select(f"kept.{_KEY}")
    return keyed.join(kept, _KEY, "left_semi").dropDuplicates([_KEY, "doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that documents with smaller ids already hold."""
    digest = "_document_digest"
    keyed = _keyed(docs).withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    found = suffix_dedup.remove_repeats(keyed, queries.REPEAT_BYTES, id_col=_KEY, only_cut=True)
    left = found.filter("n_removed > 0").select(
        F.col("doc_id").alias(_KEY), F.col("digest").alias(digest), F.make_valid_utf8(F.col("kept").cast("string")).alias("_left")
    )
    joined = keyed.join(left.dropDuplicates([_KEY, digest]), [_KEY, digest], "left")
    # A cut can fall inside a character. What is left of one became a replacement character, and goes too.
    broken = F.lit("\ufffd")
    whole = F.when(F.contains("text", broken), F.col("_left")).otherwise(F.replace("_left", broken, F.lit("")))
    text = F.coalesce(whole, F.col("text"))
    new = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining texts out in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
