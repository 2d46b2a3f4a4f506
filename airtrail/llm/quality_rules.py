"""Rule-based document quality: a ledger of failure bits, and policies over it.

``rule_ledger`` evaluates every rule once per document and keeps its
measurements and one bit per failed rule. A policy is a named, versioned set
of rules; applying one, or asking what a rule rejects that no other does, only
reads the bits, so texts are not scanned again when a policy changes.

Everything is built-in column functions inside one projection over the table:
no shuffle, so neither a large source nor many copies of a text matter.

A null text counts as empty. An empty text has no words and fails
``too_few_words``. Rows are judged one by one, so repeated rows repeat in the
result, and columns other than the id and the text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, and tab to carriage return.
WORD_SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows that count as repeats.
WINDOW = 3

#: Rule names in bit order. New rules go at the end: stored ledgers keep their meaning.
RULES = (
    "too_few_words",
    "repeated_windows",
    "symbol_heavy",
    "repeated_lines",
    "odd_word_length",
    "shouting",
)

#: Policy version -> the rules that reject a document under it.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": RULES,
}


def rule_bit(rule: str) -> int:
    return 1 << RULES.index(rule)


def policy_mask(policy: str) -> int:
    """The bits that reject a document under ``policy``."""
    return sum(rule_bit(rule) for rule in POLICIES[policy])


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document with every measurement the rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WORD_SEPARATORS))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
        .alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WORD_SEPARATORS)) != "").alias("lines"),
    )

    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.char_length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        # The last words start windows cut short by the end of the text; each has a length of its own
        # and so repeats no other.
        F.transform(
            "words", lambda word, i: F.xxhash64(word, *(F.get(F.col("words"), i + k) for k in range(1, WINDOW)))
        ).alias("windows"),
    )
    # Only texts with some window twice go on to sort theirs. Windows are compared within one
    # document by 64-bit hash, so even a text of a million words errs once in 10^7 such texts.
    plain = [c for c in hashed.columns if c != "windows"]
    ordered = hashed.select(
        *plain,
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ).alias("windows"),
    )

    def same_as(window: Column, i: Column) -> Column:
        return F.coalesce(F.get(F.col("windows"), i)["window"] == window["window"], F.lit(False))

    repeats = ordered.select(
        *plain,
        F.sort_array(
            F.transform(
                F.filter("windows", lambda w, i: same_as(w, i - 1) | same_as(w, i + 1)), lambda w: w["at"]
            )
        ).alias("starts"),
    )
    # A repeated window covers its words up to the start of the next repeated one.
    covered = F.transform(
        "starts",
        lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), i + 1) - at, F.lit(WINDOW))),
    )
    return repeats.select(
        *plain,
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0))
        .cast("long")
        .alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failed_rules`` (one bit per rule of ``RULES``) of every document."""
    n = F.col("n_words")
    fails = {
        "too_few_words": n < 50,
        "repeated_windows": 100 * F.col("n_repeat_words") > 50 * n,
        "symbol_heavy": 10 * F.col("n_symbols") > n,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "odd_word_length": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 12 * n),
        "shouting": 2 * F.col("n_upper") > F.col("word_chars"),
    }
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(fails[rule], F.lit(rule_bit(rule)).cast("long")).otherwise(F.lit(0).cast("long")))
    ledger = _measured(docs, id_col, text_col).withColumn("failed_rules", bits)
    # A filter on the ledger must not be pushed below the steps above: they would be merged into one
    # expression that splits the text again for every word. It cannot pass a generator.
    return ledger.select(F.inline(F.array(F.struct("*"))))


def rejected_by(policy: str, failed_rules: Column | None = None) -> Column:
    """Whether a ledger row is rejected under ``policy``."""
    bits = F.col("failed_rules") if failed_rules is None else failed_rules
    return bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it rejects, and those that no other rule of the policy rejects.

    Documents are first counted per combination of bits, so at most 2^rules
    rows are left before the rules are looked at.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).cast("long").alias("bit")) for r in POLICIES[policy]))
    )
    return (
        combinations.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
        )
    )
