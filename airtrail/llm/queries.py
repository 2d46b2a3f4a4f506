"""Jobs over the stored text tables: each applies one operator to a whole table.

Every function takes the session and the folder of the tables. Files of public
tokenizers are looked for in ``tokenizers``, or else in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm import byte_bpe, html_text, language_model, packing, quality_classifier, quality_rules, simhash
from airtrail.llm import suffix_dedup, token_alignment, token_counts, topk_search, vector_links
from airtrail.llm.tables import read, tokenizer_dir
from airtrail.session import new_work_dir

SEQUENCE_TOKENS = 1024
#: Closes each document in packed sequences.
END_ID = 2
SHINGLE_WORDS = 3
FINGERPRINT_BITS = 3
#: Cosine from which two vectors of a label are near-duplicates.
VECTOR_COSINE = 0.93
REPEAT_BYTES = 50


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The part of ``folds`` that a document belongs to, from a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document's text is, under a model of the documents outside one of seven folds."""
    return language_model.score_texts(read(spark, root, "documents"), fold(7) == 2)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, laid out in training sequences of 1024 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    ranks = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, ranks, END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of each query vector: those whose id is divisible by 20."""
    vectors = read(spark, root, "embeddings")
    return topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding", 64)


def quality_model(spark: SparkSession, root: str) -> quality_classifier.QualityModel:
    """Fitted on the labels outside one of three folds."""
    labels = read(spark, root, "labels").filter(fold(3) != 1)
    return quality_classifier.train(read(spark, root, "documents"), labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    score = quality_classifier.quality_score(quality_model(spark, root), F.col("text"))
    scored = read(spark, root, "documents").select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read(spark, root, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier ones already hold, and a digest of what is left."""
    found = suffix_dedup.remove_repeats(read(spark, root, "documents"), REPEAT_BYTES, with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ranks = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encoding_digests(read(spark, root, "documents"), ranks)


def token_totals(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, from a ledger that starts with all documents."""
    ranks = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.tiktoken")
    ledger = new_work_dir(spark, "token_counts")
    token_counts.commit_batch(read(spark, root, "documents").withColumn("op", F.lit("upsert")), ledger, 0, ranks)
    return token_counts.token_totals(spark, ledger)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of each document and whether the quality rules keep it."""
    return quality_rules.rule_ledger(read(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.rejected_by("base").alias("base_failed"),
        (~quality_rules.rejected_by("v1")).alias("kept"),
        "failed_rules",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(read(spark, root, "pages"))


def token_links(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their pairs are."""
    folder = tokenizer_dir(tokenizers)
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.align(read(spark, root, "documents"), *files)


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors of equal label."""
    return vector_links.near_vectors(read(spark, root, "embeddings"), VECTOR_COSINE)
