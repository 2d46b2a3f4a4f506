"""Packing documents into as few fixed-length training sequences as possible.

Linear grouping: large pieces are split into groups of equal cardinality and
rounded up to the largest of their group, which leaves few sizes. Whole bin
configurations are built for those sizes, the actual pieces take the places of
the rounded ones, and small pieces go to the gap that fits them best.

Lengths are whole numbers up to the sequence length, so all of this runs on
counts per length: the plan has at most a few thousand runs of equal bins,
whatever the number of documents. Pieces then find their place in parallel from
their rank among the pieces of their length. Ranks are counted in shards, so one
very common length does not meet in one task.

A null text counts as empty; an empty document is the closing id alone. Longer
documents are cut from the end, so that only the first piece may be short.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm.tables import map_batches, stored
from airtrail.llm.tokenizer import token_ids

#: Up to which share of a sequence pieces are small, and in how many groups the others are
#: rounded up: all pairs are tried, and the plan with the fewest sequences is taken.
SMALL_SHARES = (1 / 16, 1 / 6, 1 / 3)
GROUP_COUNTS = (32, 128, 1024)


@dataclass
class Run:
    """``bins`` sequences that hold pieces of the same lengths."""

    bins: int
    lengths: list[int]


def _grouped(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Large lengths, longest first, in groups of equal cardinality; a group lists [length, pieces]."""
    share = -(-sum(counts.values()) // groups)
    out: list[list[list[int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            taken = min(left, room)
            out[-1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def _configurations(sizes: list[int], left: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """(bins, group of each place): each starts with the largest size left and fills the rest as full as it can."""
    out = []
    top = 0
    while True:
        while top < len(sizes) and not left[top]:
            top += 1
        if top == len(sizes):
            return out
        room = capacity - sizes[top]
        # Bit s of `reached`: some places of the groups seen so far add up to s. Large sizes come
        # first and small ones only help where they must, so that they last for later bins.
        reached, steps, full = 1, [(top, 1)], (1 << (room + 1)) - 1
        for g in range(top, len(sizes)):
            if sizes[g] > room:
                continue
            spare = left[g] - (g == top)
            if spare > 0:
                step, most = reached, min(spare, room // sizes[g])
                for _ in range(most):
                    step |= (step << sizes[g]) & full
                if step != reached:
                    reached = step
                    steps.append((g, reached))
                if reached >> room:
                    break
        filled = reached.bit_length() - 1
        places = [top]
        for (g, _), (_, before) in zip(reversed(steps[1:]), reversed(steps[:-1]), strict=True):
            while not before >> filled & 1:
                places.append(g)
                filled -= sizes[g]
        bins = min(left[g] // places.count(g) for g in set(places))
        for g in places:
            left[g] -= bins
        out.append((bins, places))


def _substituted(configurations: list[tuple[int, list[int]]], groups: list[list[list[int]]]) -> list[Run]:
    """Runs of bins with the actual lengths in the places of the rounded ones."""
    runs = []
    for bins, places in configurations:
        while bins:
            uses = {g: places.count(g) for g in places}
            step = min(bins, *(groups[g][0][1] // n for g, n in uses.items()))
            lengths = []
            for g in places:
                lengths.append(groups[g][0][0])
                groups[g][0][1] -= max(step, 1)
                if not groups[g][0][1]:
                    groups[g].pop(0)
            runs.append(Run(max(step, 1), lengths))
            bins -= max(step, 1)
    return runs


def _add_small(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Put small pieces, longest first, into the least gap that holds them; open bins when none does."""
    gaps: dict[int, list[Run]] = {}
    for run in runs:
        gaps.setdefault(capacity - sum(run.lengths), []).append(run)
    sizes = sorted(gaps)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = min(left, capacity // length)
                run, gap = Run(left // each, [length] * each), capacity - length * each
                left -= run.bins * each
            else:
                gap = sizes[at]
                run = gaps[gap].pop()
                each = min(left, gap // length)
                filled = min(run.bins, left // each)
                if filled < run.bins:
                    gaps[gap].append(Run(run.bins - filled, run.lengths))
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
                run, gap = Run(filled, run.lengths + [length] * each), gap - length * each
                left -= filled * each
            if gap not in gaps:
                gaps[gap] = []
                sizes.insert(bisect_left(sizes, gap), gap)
            gaps[gap].append(run)
    return [run for found in gaps.values() for run in found]


def packing_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs of bins that hold all pieces; ``counts`` has the number of pieces per length."""
    best: list[Run] | None = None
    for share, n_groups in product(SMALL_SHARES, GROUP_COUNTS):
        large = {n: c for n, c in counts.items() if capacity * share < n < capacity}
        small = {n: c for n, c in counts.items() if n <= capacity * share}
        groups = _grouped(large, n_groups) if large else []
        sizes = [group[0][0] for group in groups]
        configurations = _configurations(sizes, [sum(n for _, n in group) for group in groups], capacity)
        runs = _add_small(_substituted(configurations, groups), small, capacity)
        if best is None or sum(r.bins for r in runs) < sum(r.bins for r in best):
            best = runs
    return [*best, *([Run(counts[capacity], [capacity])] if counts.get(capacity) else [])]


def _places(runs: list[Run]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: first rank, first sequence and offset of each run of places."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            found.setdefault(length, []).append((used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + run.bins
            offset += length
        sequence += run.bins
    return {length: tuple(np.array(places, np.int64).T) for length, places in found.items()}


def token_pieces(docs: DataFrame, rank_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and a closing ``end_id``, cut into pieces of at most ``capacity``."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]
    end = end_id.to_bytes(4, "little")

    def per_batch(batch: pa.RecordBatch) -> dict:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = token_ids(name, text.as_py() or "").tobytes() + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
            rows += [
                (doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            ]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        return {n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)}

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, per_batch, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; sequences are filled from 0 without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    """
    spark, columns = pieces.sparkSession, pieces.columns
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = stored(pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))), "pieces")
    per_shard = sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    counts = {r.length: r.n for r in per_shard.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(packing_plan(counts, capacity)) if counts else {}
    earlier = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_shard.select("length", "_shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_shard = Window.partitionBy("length", "_shard").orderBy(*pieces.columns)
    ranked = (
        sharded.withColumn("_rank", F.row_number().over(in_shard) - 1)
        .join(offsets, ["length", "_shard"])
        .select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))
    )

    def per_batch(batch: pa.RecordBatch) -> dict:
        lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "_rank"))
        sequence, offset = np.zeros_like(ranks), np.zeros_like(ranks)
        for length in np.unique(lengths).tolist():
            own = lengths == length
            first_rank, first_sequence, at = places[length]
            run = np.searchsorted(first_rank, ranks[own], side="right") - 1
            sequence[own] = first_sequence[run] + ranks[own] - first_rank[run]
            offset[own] = at[run]
        return {c: batch.column(c) for c in columns} | {"sequence_id": sequence, "offset": offset}

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return map_batches(ranked, per_batch, f"{kept}, sequence_id long, offset long")
