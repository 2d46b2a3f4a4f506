"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has a bit set if it is set in over half the hashes of the text's
word shingles. Texts whose fingerprints differ in few bits are linked.

To find the links, each 32-bit half of the fingerprint space is covered by the
words of a perfect single-error code: every half lies within one bit of exactly
one codeword, its anchor. Fingerprints at most three bits apart are at most one
bit apart in some half, so it is enough to send each fingerprint to every anchor
within the covering radius plus one bit of its halves (17 per half) and to
compare the fingerprints that meet at an anchor.

Copies share a fingerprint and are compared once. At an anchor where many meet,
links are a spanning forest, never all pairs.

A null text counts as empty; texts without words have the fingerprint zero and
are linked like any others. Rows without an id are returned and take part, but
never name a component: it is null if no member has an id. Repeated rows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.operators.components import connected_components
from airtrail.llm.tables import map_batches, stored

#: Seed of the shingle hash.
SEED = 42
#: Bits that one half can differ in when two fingerprints are linked: the code covers up to three in all.
MAX_DISTANCE = 3
_BLOCK = 1 << 14


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text; letters A-Z count as lower case."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        shingles = [joined[a:b] for a, b in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK], strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 rows fit a byte, which adds much faster.
        short = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
        ones += short.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def per_batch(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": values.view(np.int64)}

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, per_batch, "doc_id long, fingerprint long")


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions 1 to 31 of set bits: the position of the bit off the codeword, 0 for none."""
    out = np.zeros(len(halves), np.uint32)
    for k in range(5):
        mask = np.uint32(sum(1 << p for p in range(1, 32) if p >> k & 1))
        out |= (np.bitwise_count(halves & mask).astype(np.uint32) & 1) << np.uint32(k)
    return out


def anchors(halves: np.ndarray) -> np.ndarray:
    """The codeword next to each 32-bit half. Bit 0 is outside the code and stays as it is."""
    off = _syndromes(halves)
    return np.where(off > 0, halves ^ (np.uint32(1) << off), halves)


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at every anchor within two bits of one of its halves."""
    flips = np.array([0, *(1 << k for k in range(32))], np.uint32)
    for batch in batches:
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        for i in range(0, len(values), _BLOCK):
            part = values[i : i + _BLOCK]
            for side, half in enumerate((part & np.uint64(0xFFFFFFFF), part >> np.uint64(32))):
                near = half.astype(np.uint32)[:, None] ^ flips
                found = np.sort(anchors(near.reshape(-1)).reshape(near.shape), axis=1)
                new = np.ones(found.shape, bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                row, _ = np.nonzero(new)
                yield pa.RecordBatch.from_pydict(
                    {"anchor": found[new].astype(np.int64) * 2 + side, "fingerprint": part[row].view(np.int64)}
                )


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what links of up to ``distance`` bits connect: one per value at most."""
    links, waiting = [], np.arange(len(values))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(values[waiting] ^ values[at]) <= distance
            found, waiting = waiting[near], waiting[~near]
            links += [(int(at), int(other)) for other in found]
            reached += found.tolist()
    return links


def _compared(distance: int):
    """Links among the fingerprints of each anchor; rows come sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_anchors, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(at: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            sizes = np.diff(np.append(first, len(at)))
            left, right = [], []
            for size in np.unique(sizes[sizes > 1]):
                starts = first[sizes == size]
                if size <= 8:
                    for i in range(size):
                        for j in range(i + 1, size):
                            near = np.bitwise_count(values[starts + i] ^ values[starts + j]) <= distance
                            left.append(starts[near] + i)
                            right.append(starts[near] + j)
                else:
                    for start in starts:
                        links = np.array(_forest(values[start : start + size], distance), np.int64).reshape(-1, 2)
                        left.append(start + links[:, 0])
                        right.append(start + links[:, 1])
            a, b = (values[np.concatenate(x)] if x else values[:0] for x in (left, right))
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            held_anchors = np.concatenate((held_anchors, batch.column("anchor").to_numpy()))
            held = np.concatenate((held, batch.column("fingerprint").to_numpy().view(np.uint64)))
            whole = np.searchsorted(held_anchors, held_anchors[-1]) if len(held) else 0
            if whole:  # the last anchor may go on in the next batch
                yield linked(held_anchors[:whole], held[:whole])
                held_anchors, held = held_anchors[whole:], held[whole:]
        if len(held):
            yield linked(held_anchors, held)

    return run


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id reachable over links."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the anchors cover distances of 0 to {MAX_DISTANCE} bits")
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = (
        distinct.select("fingerprint")
        .mapInArrow(_covered, "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compared(max_distance), "a long, b long")
    )
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
