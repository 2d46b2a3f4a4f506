"""The trie of conversation prefixes: which conversations begin alike, and how much text they share.

Every distinct sequence of first turns is a node; the conversations that begin
with it are its members. Most conversations soon leave the others, and all
nodes from there on have one member. A count-min sketch over digests of all
prefixes finds them: a count that it puts at one is one. Their nodes are made
where the rows lie; only prefixes that may be shared are shuffled and counted
exactly. The sketch has a fixed largest size; where it is too small for the
corpus it proves less, and more prefixes take the exact way with the same result.

Figures of whole subtrees need no walk over the levels. The smallest member of
a node represents it, so each conversation represents the nodes from some depth
on. Every conversation hands each node on its path the sum of what it represents
from there on, and the nodes add up what their members bring.

Turns are ordered by number, missing ones first; equal numbers by a digest of
role and text. A missing role or text counts as empty. Turns without a
conversation id are in no conversation. Repeated rows are repeated turns. Texts
of any length are read once, for their digest. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm.tables import stored

#: Turns of a long conversation that one task numbers.
BLOCK_BITS = 12
#: Conversation ids whose numbers share all but these bits are joined to one text before hashing.
ID_BITS = 12
#: Largest width of the sketch; its answer of one bit a cell is sent to all tasks (4 MB for both rows).
MAX_CELLS = 1 << 24
#: Cells that the tasks' sketches are added up by.
BAND = 1 << 16
#: So many nodes with the most members are joined without a shuffle.
LARGE_NODES = 10_000

NODE = ["depth", "key_1", "key_2"]
_EMPTY_SHA = hashlib.sha256(b"").hexdigest()


def _along(
    turns: DataFrame, block: Column, order: list[Column], values: dict[str, Column], total: Callable, add: Callable
) -> DataFrame:
    """Running totals of ``values`` along each conversation, and whether a row is its last one.

    A conversation is cut into blocks, so a long one is spread over many tasks;
    each block then adds what the ones before it hold.
    """
    turns = turns.withColumn("_block", block)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order)
    blocks = turns.groupBy("conv_id", "_block").agg(*(total(v).alias(f"_before_{n}") for n, v in values.items()))
    across = Window.partitionBy("conv_id").orderBy("_block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "conv_id",
        "_block",
        F.lead("_block").over(across).isNotNull().alias("_goes_on"),
        *(total(f"_before_{n}").over(earlier).alias(f"_before_{n}") for n in values),
    ).filter(F.col("_goes_on") | F.col(f"_before_{next(iter(values))}").isNotNull())
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = turns.withColumns(
        {n: total(v).over(upto) for n, v in values.items()} | {"is_last": F.lead(F.lit(1)).over(inside).isNull()}
    ).join(offsets, ["conv_id", "_block"], "left")
    return running.withColumns(
        {n: F.coalesce(add(F.col(n), F.col(f"_before_{n}")), F.col(n)) for n in values}
        | {"is_last": F.col("is_last") & ~F.coalesce("_goes_on", F.lit(False))}
    ).drop("_block", "_goes_on", *(f"_before_{n}" for n in values))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, with digests of its first turns up to there and up to the turn before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = stored(
        turns.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.xxhash64(F.lit(1), role, text).alias("hash_1"),
            F.xxhash64(F.lit(2), role, text).alias("hash_2"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        ),
        "turns",
    )
    numbered = _along(
        hashed,
        F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-(1 << 62))),
        [F.col("turn").asc_nulls_first(), F.col("hash_1"), F.col("hash_2")],
        {"depth": F.lit(1)},
        F.sum,
        lambda a, b: a + b,
    ).select("conv_id", "depth", "hash_1", "hash_2", "n_bytes", F.col("is_last").alias("ends"))
    own = {f"key_{i}": F.xxhash64("depth", f"hash_{i}") for i in (1, 2)}
    keyed = _along(
        numbered, F.shiftright(F.col("depth") - 1, BLOCK_BITS), [F.col("depth")], own, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    before = [F.col(n).bitwiseXOR(v).alias(f"parent_{n}") for n, v in own.items()]
    return keyed.select("conv_id", *NODE, *before, "n_bytes", F.col("ends").alias("is_last"))


def _cells(batch: pa.RecordBatch, names: list[str], width: int) -> list[np.ndarray]:
    return [batch.column(n).to_numpy() & (width - 1) for n in names]


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """Bits of the cells that two or more prefixes fall into, one row of cells per digest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, cells in zip(seen, _cells(batch, ["key_1", "key_2"], width), strict=True):
                at, n = np.unique(cells, return_counts=True)
                row[at] = np.minimum(row[at] + np.minimum(n, 2), 2)
        for band, part in enumerate(seen.reshape(-1, min(width, BAND))):
            if part.any():
                yield pa.RecordBatch.from_pydict({"band": [band], "cells": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, cells = None, None
        for batch in batches:
            for at, part in zip(batch.column("band").to_pylist(), batch.column("cells"), strict=True):
                part = np.frombuffer(part.as_buffer(), np.uint8)
                if at == band:
                    cells = np.minimum(cells + part, 2)
                    continue
                if band is not None:
                    yield pa.RecordBatch.from_pydict({"band": [band], "shared": [np.packbits(cells > 1).tobytes()]})
                band, cells = at, part
        if band is not None:
            yield pa.RecordBatch.from_pydict({"band": [band], "shared": [np.packbits(cells > 1).tobytes()]})

    counted = prefixes.select("key_1", "key_2").mapInArrow(count, "band long, cells binary")
    added = counted.repartition("band").sortWithinPartitions("band").mapInArrow(add, "band long, shared binary")
    bits = np.zeros((2 * width // min(width, BAND), min(width, BAND) // 8), np.uint8)
    for band, shared in added.collect():
        bits[band] = np.frombuffer(shared, np.uint8)
    return bits.reshape(2, -1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Adds ``alone`` and ``parent_alone``: whether the sketch proves that one conversation has the prefix."""
    width = 1 << 12
    while width < MAX_CELLS and width < 4 * prefixes.count():
        width *= 2
    sent = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, width))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, keys in (("alone", ["key_1", "key_2"]), ("parent_alone", ["parent_key_1", "parent_key_2"])):
                shared = np.ones(batch.num_rows, bool)
                for row, cell in zip(sent.value, _cells(batch, keys, width), strict=True):
                    shared &= (row[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
                # The root belongs to all.
                depth = batch.column("depth").to_numpy()
                batch = batch.append_column(name, pa.array(~shared & (depth > (name == "parent_alone"))))
            yield batch

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(look_up, f"{types}, alone boolean, parent_alone boolean")


def _member_hashes(rows: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ascending ids of the conversations that end there, joined by commas.

    Ids are first joined to texts of nearby ids, so the task that hashes a node
    with very many of them reads few rows, one after another.
    """
    near = rows.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else ([], [], [], [])
        types = pa.int64(), pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*NODE, "ends_sha256"])

    ordered = near.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(run, "depth long, key_1 long, key_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name more ids, each once; those without turns are
    members of the root alone.

    ``conv_id`` is the smallest member and ``depth`` the number of turns;
    together they name a node. ``parent_conv_id`` is the parent's (null for the
    root), ``n_convs`` counts members, ``n_children`` children and ``n_leaves``
    the childless nodes of the subtree. ``saved_tokens`` are the bytes of text
    that the subtree's nodes share: those of a node's last text, for every member
    but one. ``ends_sha256`` digests the ids of the members that end at the node.
    """
    screened = stored(_screened(stored(_prefixes(turns), "prefixes")), "screened_prefixes")
    own_tail = F.col("alone") & F.col("parent_alone") & ~F.col("is_last")
    tails = screened.filter(own_tail).select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        *(F.lit(n).cast("long").alias(c) for c, n in (("n_convs", 1), ("n_children", 1), ("n_leaves", 1), ("saved_tokens", 0))),
        F.lit(_EMPTY_SHA).alias("ends_sha256"),
    )

    columns = ["conv_id", *NODE, "n_bytes", "is_last", "parent_alone"]
    begun = screened.filter("depth = 1").select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        begun = begun.unionByName(ids.join(begun, "conv_id", "left_anti").withColumn("is_last", F.lit(True)))
    root = begun.select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in [*NODE, "n_bytes"]), "is_last", F.lit(False).alias("parent_alone")
    )
    rows = stored(screened.filter(~own_tail).select(*columns).unionByName(root), "shared_prefixes")
    nodes = stored(
        rows.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.count_if("is_last").alias("n_ends")
        ),
        "prefix_counts",
    )
    large = F.broadcast(nodes.orderBy(F.desc("n_convs"), *NODE).limit(LARGE_NODES))
    counted = rows.join(large, NODE).unionByName(rows.join(large.select(*NODE), NODE, "left_anti").join(nodes, NODE))

    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    represents = F.col("first") == F.col("conv_id")
    leaf = represents & F.col("is_last") & (F.col("n_ends") == F.col("n_convs"))
    saved = F.when(represents, (F.col("n_convs") - 1) * F.col("n_bytes")).otherwise(0)
    brought = counted.select(
        *NODE,
        "conv_id",
        "n_convs",
        "n_ends",
        F.when(F.col("parent_alone"), F.col("conv_id")).otherwise(F.lead("first").over(upwards)).alias("parent"),
        F.coalesce(F.lag(represents.cast("long")).over(upwards), F.lit(0)).alias("child"),
        F.sum(leaf.cast("long")).over(below).alias("leaves"),
        F.sum(saved).over(below).alias("saved"),
    )
    shared = brought.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        # The only member's next turn may be among the tails.
        F.when(F.max("n_convs") == 1, 1 - F.max("n_ends")).otherwise(F.sum("child")).alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    digests = _member_hashes(rows.filter("is_last"))
    whole = shared.join(digests, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY_SHA)))
    return whole.select(*tails.columns).unionByName(tails)
