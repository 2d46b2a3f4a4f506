"""Text probabilities from a hashed maximum-entropy model.

The model predicts each token from the tokens before it: the last one, the last
two, and the one before the last alone (a skip). The softmax is factored: first
the token's class, then the token within its class. Every pair of a context
feature and a softmax node hashes to one row of weights. The number of rows and of
outcomes follows from the number of training tokens, so a larger corpus teaches the
model more contexts and more words. Both grow with its fourth root, so that tasks can hold
the weights: 30 MB for a hundred million tokens, 2 GB for twenty trillion.

Learning is distributed. Every executor counts tokens, then how often its texts ask for
each weight; the sums meet in one table and give a first value per weight. Gradient
rounds then move all weights to where the model expects each as often as it was seen
(generalized iterative scaling). They cover all training texts: what the model expects
depends on the context alone, so equal contexts are counted first and taken once.

The most common tokens have outcomes of their own. All
others share one outcome and are told apart by their counts, with one further
count kept for tokens never seen. So the probabilities of all tokens sum to one.

Tokens are words, A-Z in lower case, and one end per text; they are handled as
64-bit hashes. A null text counts as empty: it has the end alone. Repeated rows
count, and repeat in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.llm.tables import stored

#: Size of the smallest model: classes, outcomes in each, and the logarithm of the rows of weights.
CLASSES = 32
CLASS_SIZE = 64
ROW_BITS = 14
#: Training tokens from which models grow: rows and outcomes with the fourth root of the tokens.
SMALLEST_CORPUS = 1_000_000
#: Common tokens whose counts every task holds; the counts of others are joined.
HELD_COUNTS = 200_000
#: Gradient rounds over all weights.
TUNING_ROUNDS = 3
#: Observations added to what was seen and to what is expected, so that rare contexts move little.
DAMPING = 5.0
#: How much each kind of feature counts before the gradient rounds.
FIRST_SHARE = 0.4
#: How many observations the class-wide distribution is worth in a feature's row.
PRIOR = 30.0
#: Bytes of text handled at a time; a longer text is taken alone.
BATCH_BYTES = 2_000_000

_TEMPLATES = 3
_PART = 1 << 16  # weights summed together
_SUMS = "part int, cells binary, n binary"
_TO_SPACE = bytes(32 if b in b" \t\n\x0b\f\r" else b for b in range(256))
_END = 1  # hash of the end token


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and where each text ends among them."""
    lowered = [t.encode().lower().translate(_TO_SPACE) for t in texts]
    # A zero byte stands for each end: no word can hold it unless a text does, so it is told by its place.
    raw = np.frombuffer(b" " + b"".join(t + b" \0 " for t in lowered), np.uint8)
    ends_at = np.cumsum([len(t) + 3 for t in lowered]) - 1
    space = raw == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw) - starts[0]) - np.repeat(starts - starts[0], lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, 0x5851F42D4C957F2D, np.uint64))
    values = np.where(space, 0, raw.astype(np.uint64) + np.uint64(1))[starts[0] :]
    hashes = np.add.reduceat(values * powers[place], starts - starts[0])
    hashes ^= hashes >> np.uint64(31)
    ends = np.searchsorted(starts, ends_at)
    hashes[ends] = _END
    return hashes.view(np.int64), ends + 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column("text")]
        start, size = 0, 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > BATCH_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if texts:
            yield batch.slice(start), texts[start:]


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` (hash) and ``n`` over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for _, part in _parts(batches):
            held.append(tokens(part)[0])
            size += len(held[-1])
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), ["token", "n"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(held), return_counts=True))), ["token", "n"])

    return texts.select("text").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class MaxEntModel:
    """Weights by row and outcome, the outcomes' own biases."""

    def __init__(self, n_tokens: int = 0):
        growth = max(n_tokens / SMALLEST_CORPUS, 1.0)
        self.classes = round(CLASSES * growth**0.125)
        self.class_size = round(CLASS_SIZE * growth**0.125)
        self.row_bits = ROW_BITS + round(np.log2(growth) / 4)
        self.words = self.classes * self.class_size  # also stands for all tokens without an outcome of their own
        self.class_bias = np.zeros(self.classes + 1, np.float32)
        self.word_bias = np.zeros((self.classes, self.class_size), np.float32)
        self.rows = np.zeros((1 << self.row_bits, max(self.classes + 1, self.class_size)), np.float32)
        self.name(np.empty(0, np.int64))

    def name(self, words: np.ndarray) -> None:
        """Set the tokens with outcomes of their own, by falling count."""
        self.numbers = np.argsort(words)
        self.sorted = words[self.numbers]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The outcome of each token; ``words`` for all without one of their own."""
        if not len(self.sorted):
            return np.full(len(hashes), self.words)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.numbers[at], self.words)

    def before(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The last two tokens before each token, as one number."""
        none = self.words + 1
        before = np.full((2, len(numbers)), none)
        starts = np.append(0, ends[:-1])
        before[0, 1:], before[1, 2:] = numbers[:-1], numbers[:-2]
        before[0, starts] = before[1, starts] = none
        second = starts + 1
        before[1, second[second < ends]] = none
        return before[0] * (none + 1) + before[1]

    def features(self, before: np.ndarray) -> np.ndarray:
        """Hashes of the context features, one row per template."""
        last, skipped = np.stack(np.divmod(before, self.words + 2)).astype(np.uint64)
        return np.stack((last * np.uint64(3), before.astype(np.uint64) * np.uint64(3) + np.uint64(1), skipped * np.uint64(3) + np.uint64(2)))

    def row(self, contexts: np.ndarray, node: np.ndarray | int) -> np.ndarray:
        """The row of weights of each feature at a node: a class, or ``classes`` for the choice of class.

        The first half of the rows is for the choice of class.
        """
        mixed = (contexts * np.uint64(self.classes + 1) + np.asarray(node, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        half = np.where(np.asarray(node) < self.classes, 1 << (self.row_bits - 1), 0)
        return (mixed >> np.uint64(65 - self.row_bits)).astype(np.int64) + half

    def outcomes(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows per template and outcome of each choice of class, and of each choice within a class."""
        contexts = self.features(self.before(numbers, ends))
        group = self.group(numbers)
        for i in range(0, len(numbers), 1 << 15):
            own = slice(i, i + (1 << 15))
            yield self.row(contexts[:, own], self.classes), group[own]
            known = np.flatnonzero(group[own] < self.classes) + i
            yield self.row(contexts[:, known], group[known]), numbers[known] // self.classes

    def group(self, numbers: np.ndarray) -> np.ndarray:
        """The class of each outcome. They are dealt by count in turn, so each class has common and rarer ones."""
        return np.where(numbers < self.words, numbers % self.classes, self.classes)

    def logs(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log probability of each text's outcomes."""
        contexts = self.features(self.before(numbers, ends))
        group = self.group(numbers)
        out = np.zeros(len(numbers))
        for i in range(0, len(numbers), 1 << 13):
            own = np.arange(i, min(i + (1 << 13), len(numbers)))
            out[own] += self._step(self.row(contexts[:, own], self.classes), group[own], self.class_bias)
            known = own[group[own] < self.classes]
            rows = self.row(contexts[:, known], group[known])
            out[known] += self._step(rows, numbers[known] // self.classes, self.word_bias[group[known]])
        return np.add.reduceat(out, np.append(0, ends[:-1]))

    def _logits(self, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        width = bias.shape[-1]
        logits = self.rows[rows[0], :width] + bias
        for row in rows[1:]:
            logits += self.rows[row, :width]
        return logits

    def _step(self, rows: np.ndarray, outcome: np.ndarray, bias: np.ndarray) -> np.ndarray:
        logits = self._logits(rows, bias)
        chosen = logits[np.arange(len(outcome)), outcome]
        np.exp(logits, out=logits)
        return chosen - np.log(logits.sum(1))

    def expected(self, choices: np.ndarray, n: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total`` how often the model expects each weight where each of the ``choices`` is made ``n`` times."""
        before, node = np.divmod(choices, self.classes + 1)
        for within, own in enumerate((np.flatnonzero(node == self.classes), np.flatnonzero(node < self.classes))):
            for i in range(0, len(own), 1 << 13):
                at = own[i : i + (1 << 13)]
                rows = self.row(self.features(before[at]), node[at])
                chances = np.exp(self._logits(rows, self.word_bias[node[at]] if within else self.class_bias))
                times = (chances * (n[at] / chances.sum(1))[:, None]).ravel()
                outcome = np.arange(chances.shape[1])
                for row in rows:
                    np.add.at(total, (row[:, None] * self.rows.shape[1] + outcome).ravel(), times)

    def choices(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each token's choice of class and, for those with outcomes of their own, the choice within it."""
        before, group = self.before(numbers, ends) * (self.classes + 1), self.group(numbers)
        return np.concatenate((before + self.classes, (before + group)[group < self.classes]))


def _sent(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's sums by weight, in parts and without the weights that it never met."""
    for i in range(0, len(sums), _PART):
        found = np.flatnonzero(sums[i : i + _PART])
        if len(found):
            cells, n = found.astype(np.uint16).tobytes(), sums[i + found].astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([i // _PART], pa.int32()), "cells": [cells], "n": [n]})


def _summed(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sums by weight over all tasks."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums.setdefault(part, np.zeros(_PART))[np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.float32)
        for part, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": [total.astype(np.float32).tobytes()]})

    size = shape[0] * shape[1]
    total = np.zeros(-(-size // _PART) * _PART, np.float32)
    for row in parts.repartition("part").mapInArrow(added, "part int, n binary").collect():
        total[row.part * _PART : (row.part + 1) * _PART] = np.frombuffer(row.n, np.float32)
    return total[:size].reshape(shape)


def train(texts: DataFrame, counts: DataFrame, n_tokens: int) -> MaxEntModel:
    """Fit a model on all ``texts``; ``counts`` are their token counts."""
    model = MaxEntModel(n_tokens)
    common = counts.orderBy(F.desc("n"), "token").limit(model.words).toArrow()
    model.name(common["token"].to_numpy())
    frequency = np.zeros(model.words)
    frequency[: len(common)] = common["n"].to_numpy()
    by_class = frequency.reshape(model.class_size, model.classes).T + 1e-3
    model.word_bias = np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32)
    classes = np.append(by_class.sum(1), max(n_tokens - frequency.sum(), 0) + 1)
    model.class_bias = np.log(classes / classes.sum()).astype(np.float32)
    width = model.rows.shape[1]

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(model.rows.size, np.int32)
        for _, part in _parts(batches):
            hashes, ends = tokens(part)
            for rows, outcome in model.outcomes(model.number(hashes), ends):
                np.add.at(seen, rows * width + outcome, np.int32(1))
        yield from _sent(seen)

    seen = _summed(texts.select("text").mapInArrow(observed, _SUMS), model.rows.shape)
    # At the biases, the gradient of a weight is what was seen less what was expected. A step in the
    # log of their ratio, held back by the prior, is the gradient over the curvature for small steps.
    for part, weights in zip(np.split(seen, 2), np.split(model.rows, 2), strict=True):
        expected = part.sum(0, dtype=np.float64) + 1e-3
        expected = (expected / expected.sum()).astype(np.float32)
        weights[:] = FIRST_SHARE * np.log((part + PRIOR * expected) / ((part.sum(1, keepdims=True) + PRIOR) * expected))
    tune(model, texts, seen)
    return model


def tune(model: MaxEntModel, texts: DataFrame, seen: np.ndarray) -> None:
    """Move all weights by gradient rounds over all ``texts``, which ask for each weight as often as ``seen``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            choices, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"choice": choices, "n": n})

        for _, part in _parts(batches):
            hashes, ends = tokens(part)
            held.append(model.choices(model.number(hashes), ends))
            if sum(map(len, held)) > 8_000_000:
                yield rows()
                held.clear()
        if held:
            yield rows()

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.rows.size)
        for batch in batches:
            model.expected(batch.column("choice").to_numpy(), batch.column("n").to_numpy(), total)
        yield from _sent(total)

    if not seen.any():
        return
    counts = texts.select("text").mapInArrow(counted, "choice long, n long").groupBy("choice").agg(F.sum("n").alias("n"))
    # Each task sends a sum for every weight, so there are as many tasks as can run at once.
    choices = stored(counts, "choices").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    for _ in range(TUNING_ROUNDS):
        found = _summed(choices.mapInArrow(expected, _SUMS), model.rows.shape)
        # For small steps this is the gradient over the curvature, shared by the features of a choice.
        model.rows = model.rows + np.log((seen + DAMPING) / (found + DAMPING)) / _TEMPLATES


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score all.

    ``base_score`` is the log10 probability under token counts alone, ``score``
    under the model; ``n_known`` counts tokens that the training texts hold.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    training = texts.filter("not held_out")
    counts = stored(token_counts(training), "token_counts")
    n, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    model = train(training, counts, n)
    held = np.array([(r.token, r.n) for r in counts.orderBy(F.desc("n"), "token").limit(HELD_COUNTS).toLocalIterator()], np.int64).reshape(-1, 2)
    held = held[np.argsort(held[:, 0])]
    own = min(model.words, distinct)
    common = int(held[np.isin(held[:, 0], model.sorted), 1].sum())
    base_total = np.log10(n + distinct + 1.0)
    rest_total = np.log10((n - common) + (distinct - own) + 1.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _parts(batches):
            hashes, ends = tokens(part)
            starts = np.append(0, ends[:-1])
            numbers = model.number(hashes)
            at = np.minimum(np.searchsorted(held[:, 0], hashes), max(len(held) - 1, 0))
            found = held[at, 0] == hashes if len(held) else np.zeros(len(hashes), bool)
            logs = np.where(found, np.log10((held[at, 1] if len(held) else 0) + 1.0), 0.0)
            rest = np.where(numbers == model.words, logs - rest_total, 0.0)
            # Logs of the counts that are not held here are added after a join.
            missing = np.flatnonzero(~found)
            cuts = np.searchsorted(missing, np.append(0, ends))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "held_out": batch.column("held_out"),
                    "n_tokens": ends - starts,
                    "n_known": np.add.reduceat(found.astype(np.int64), starts),
                    "base_score": np.add.reduceat(logs - base_total, starts),
                    "score": model.logs(numbers, ends) / np.log(10) + np.add.reduceat(rest, starts),
                    "missing": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[missing])),
                }
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, missing array<long>"
    partial = stored(texts.mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    joined = (
        partial.select("row", F.explode("missing").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return partial.join(joined, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
