"""Quality scores from supervised subword embeddings.

Every word and every run of 3 or 4 bytes inside a word (its edges included)
hashes to a learned vector. A document is the average of its vectors, and a
softmax over that average gives the probability of good quality. A word that
repeats the one before it also counts as a feature of its own.

The model learns by stochastic gradient descent in numpy from a bounded sample
of labelled documents (``SAMPLE_ROWS``). It never sees a document's id, source
or language. For scoring, the output layer is folded into the vectors, so a
feature is one number and whole batches of texts are scored by a few vector
operations, without a shuffle.

A null text counts as empty. Texts without words get the model's bias alone.
Labels that are null or whose document is missing are left out; repeated rows
count, and repeat in the result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 4000
BUCKET_BITS = 16
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 0.5
#: Bytes of text hashed at a time; longer texts are taken alone.
BATCH_BYTES = 4_000_000

_TO_SPACE = bytes(32 if b in b" \t\n\x0b\f\r" else b for b in range(256))
_SHIFT = np.uint64(64 - BUCKET_BITS)
_REPEAT = 1  # bucket of a repeated word; bucket 0 holds what is no feature


def _buckets(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes.astype(np.uint64) * np.uint64(8) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return np.maximum((mixed >> _SHIFT).astype(np.int32), 2)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets and the place of each in the joined texts, one array for each kind of feature.

    The texts are joined by one space and start with one.
    """
    joined = (" " + " ".join(texts) + " ").encode().translate(_TO_SPACE)
    raw = np.frombuffer(joined, np.uint8)
    space = raw == 32
    wide = raw.astype(np.uint32)
    three = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    inner = ~space[1:-1]
    yield np.where(inner, _buckets(three, 3), 0), np.arange(len(three))
    if len(raw) > 3:
        four = three[:-1] | wide[3:] << np.uint32(24)
        yield np.where(inner[:-1] & inner[1:], _buckets(four, 4), 0), np.arange(len(four))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        # Each byte times an odd power that depends on its place in the word; the sum is the word's hash.
        place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(raw)]))))
        powers = np.cumprod(np.full(64, 0x5851F42D4C957F2D, np.uint64))
        words = np.add.reduceat(np.where(space, 0, raw).astype(np.uint64) * powers[place & 63], starts)
        yield _buckets(words ^ words >> np.uint64(29), 1), starts
        repeats = np.append(False, words[1:] == words[:-1])
        ends = np.cumsum([len(t.encode()) + 1 for t in texts])[:-1]
        first = np.searchsorted(starts, ends)
        repeats[first[first < len(starts)]] = False  # the word before is another text's
        again = np.flatnonzero(repeats)
        yield np.full(len(again), _REPEAT, np.int32), starts[again]


def _batches(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > BATCH_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class QualityModel:
    """One number per feature bucket and a bias: the folded vectors and output layer."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)
        self.weights[0] = 0

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality of each text."""
        return np.concatenate([np.empty(0), *(self._scores(part) for part in _batches(texts))])

    def _scores(self, texts: list[str]) -> np.ndarray:
        ends = np.cumsum([len(t.encode()) + 1 for t in texts])
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, places in features(texts):
            # A feature that starts at a text's leading space belongs to that text.
            cuts = np.searchsorted(places, np.concatenate(([0], ends)))
            for out, values in ((total, self.weights[buckets]), (n, buckets > 0)):
                sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
                out += sums[cuts[1:]] - sums[cuts[:-1]]
        return 1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias)))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Learn vectors and output layer from (buckets, shares) per document and labels 0 or 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * max(len(bags), 1)
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(EPOCHS)]) if bags else []):
        buckets, shares = bags[i]
        mean = shares @ vectors[buckets]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        rate = np.float32(LEARNING_RATE * (1 - step / steps))
        # Shares are small numbers that add up to one; the root evens out how fast common and rare features learn.
        vectors[buckets] -= rate * np.sqrt(shares)[:, None] * (output @ error)
        output -= rate * np.outer(mean, error)
        bias -= rate * error
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``quality``), picked by a hash of the id."""
    picked = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter("quality in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                counts = np.zeros(1 << BUCKET_BITS, np.int64)
                for buckets, _ in features([text.as_py() or ""]):
                    counts += np.bincount(buckets, minlength=len(counts))
                counts[0] = 0
                kept = np.flatnonzero(counts)
                shares = counts[kept] / max(counts.sum(), 1)
                found.append((kept.astype("<i4").tobytes(), shares.astype("<f4").tobytes()))
            buckets, shares = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "quality": batch.column("quality"),
                    "buckets": pa.array(buckets, pa.binary()),
                    "shares": pa.array(shares, pa.binary()),
                }
            )

    # The sample has a fixed bound, so it can go to every task.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .mapInArrow(bags, "doc_id long, quality int, buckets binary, shares binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.buckets)))
    pairs = [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return fit(pairs, np.array([r.quality for r in rows], np.int64))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of a text column."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return score(text)
