"""Removing passages that an earlier document already holds, by suffix arrays.

A byte is removed if it lies in a run of ``length`` bytes that also starts in a
document with a smaller id. The result is exact and counts every match,
wherever it starts.

One suffix array over a corpus does not fit a task, so the work is divided where
equal passages must meet:

1. Equal texts are kept once, with their smallest id, in blocks of bounded size.
2. Every run of ``length`` bytes has an anchor: the 24-byte string in it with the
   least hash. Equal runs have equal anchors. Neighbouring runs with the same
   anchor form one window. Blocks exchange 4 bytes per window to learn which
   anchors other texts have too; windows without such an anchor are done.
3. The other windows go to the task of their anchor, each block sending equal ones
   once. Windows that share a run with a different one, as hashes of all their runs
   tell, have their suffixes ordered; suffixes that start with the same ``length``
   bytes stand together, and the smallest id among them is where that run occurs first.
4. The runs with an earlier owner are joined and cut from each text.

So a passage in a third of all documents counts once per block. A null text counts as empty. Documents without an
id come after all others; documents with equal ids never remove from each other.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.llm.suffix_array import suffix_array
from airtrail.llm.tables import stored
from airtrail.session import new_work_dir

BLOCK_BYTES = 12_000_000
#: Windows whose anchors one task compares, roughly.
PART_WINDOWS = 500_000
ANCHOR = 24
LAST = (1 << 63) - 1  # stands for no id

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, up to the last that has so many."""
    padded = data + bytes(16)
    eight = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        found = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)
        eight[k::8] = found[: len(eight[k::8])]
    n = len(data) - length + 1
    mixed = np.zeros(n, np.uint64)
    for i, at in enumerate([*range(0, length - 8, 8), length - 8]):
        mixed += eight[at : at + n] * (_MIX[i % 3] + np.uint64(2 * i))
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[3]
    return mixed


class Block:
    """The distinct texts of a block in a fixed order, and their windows."""

    def __init__(self, table: pa.Table, length: int):
        least: dict[str, int] = {}
        for text, doc in zip(table.column("text").to_pylist(), table.column("doc").to_pylist(), strict=True):
            least[text] = min(doc, least.get(text, LAST))
        texts = sorted(least)
        self.docs = np.array([least[t] for t in texts], np.int64)
        self.texts = [t.encode() for t in texts]
        self.length = length
        self.ends = np.cumsum([len(t) for t in self.texts]) if texts else np.empty(0, np.int64)
        self.joined = b"".join(self.texts)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, text number, first byte and number of runs of each window."""
        n = len(self.joined) - self.length + 1
        if n <= 0:
            return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
        wanted = self.length - ANCHOR + 1
        least, width = _hashes(self.joined, ANCHOR), 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[wanted - width : wanted - width + n])
        row = np.repeat(np.arange(len(self.texts)), [len(t) for t in self.texts])
        inside = row[:n] == row[self.length - 1 :]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:n] != row[: n - 1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        edges = np.append(np.flatnonzero(new | ~inside), n)
        return least[first], row[first], first, edges[np.searchsorted(edges, first, side="right")] - first

    def anchors(self) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """The windows, the distinct anchors of each text in ascending order, and each window's place there."""
        found = self.windows()
        order = np.lexsort((found[1], found[0]))
        key, row = found[0][order], found[1][order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        place = np.empty(len(key), np.int64)
        place[order] = np.cumsum(new) - 1
        return found, key[new], place


def _sent_anchors(length: int, bits: int):
    def run(table: pa.Table) -> pa.Table:
        _, keys, _ = Block(table, length).anchors()
        parts = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        numbers, starts = np.unique(parts, return_index=True)
        short = (keys >> np.uint64(32 - bits)).astype("<u4")
        return pa.table(
            {
                "part": pa.array(numbers, pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(numbers), pa.int64()),
                "anchors": pa.array([short[a:b].tobytes() for a, b in pairwise([*starts, len(short)])], pa.binary()),
            }
        )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each block's anchors, a bit that says whether more than one text has it."""
    blobs = [np.frombuffer(x.as_py(), "<u4") for x in table.column("anchors")]
    _, place, n = np.unique(np.concatenate(blobs), return_inverse=True, return_counts=True)
    flags = np.split(n[place] > 1, np.cumsum([len(b) for b in blobs])[:-1])
    return pa.table(
        {
            "block": table.column("block"),
            "part": table.column("part"),
            "n": pa.array([len(b) for b in blobs], pa.int64()),
            "shared": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary()),
        }
    )


_WINDOWS = "anchor long, window binary, doc long, block long, row long, from long, to long"
_SPANS = "block long, row long, from long, to long"


def _candidates(length: int):
    """The windows of a block whose anchors other texts have too, as byte ranges of its texts.

    A range that a smaller document of the block holds too is settled: it comes without its bytes.
    """

    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        names = [part.split()[0] for part in _WINDOWS.split(", ")]
        rows: dict[str, list] = {name: [] for name in names}
        if len(texts) and len(shared):
            block = Block(texts, length)
            (key, row, first, runs), _, place = block.anchors()
            parts = sorted(shared.to_pylist(), key=lambda r: r["part"])
            flags = np.concatenate([np.unpackbits(np.frombuffer(p["shared"], np.uint8), count=p["n"]) for p in parts])
            kept = np.flatnonzero(flags[place])
            row, first, size = row[kept], first[kept], runs[kept] + length - 1
            docs = block.docs[row]
            windows = [block.joined[a : a + n] for a, n in zip(first.tolist(), size.tolist(), strict=True)]
            least: dict[bytes, int] = {}
            for window, doc in zip(windows, docs.tolist(), strict=True):
                if doc < least.get(window, LAST + 1):
                    least[window] = doc
            settled = docs > np.fromiter(map(least.__getitem__, windows), np.int64, len(windows))
            # Settled ranges only pass through; any task can take them.
            rows["anchor"] = np.where(settled, first * 0x9E3779B1 + row, key[kept].view(np.int64))
            rows["window"] = [None if done else window for done, window in zip(settled.tolist(), windows, strict=True)]
            at = first - (block.ends - [len(t) for t in block.texts])[row]
            rows["doc"], rows["row"], rows["from"], rows["to"] = docs, row, at, at + size
            rows["block"] = [texts.column("block")[0].as_py()] * len(kept)
        return pa.table({c: pa.array(v, pa.binary() if c == "window" else pa.int64()) for c, v in rows.items()})

    return run


def earlier_runs(windows: list[bytes], docs: list[int], length: int) -> list[list[tuple[int, int]]]:
    """Per window, the byte ranges covered by runs of ``length`` that a window of a smaller document holds too."""
    text: list[int] = []
    owner: list[int] = []  # window of each run's start, -1 where none starts
    for number, window in enumerate(windows):
        text += window
        text.append(-1)
        runs = len(window) - length + 1
        owner += [number] * runs + [-1] * length
    joined = b"\0".join(windows)
    starts = [0]
    for window in windows:
        starts.append(starts[-1] + len(window) + 1)
    out: list[list[tuple[int, int]]] = [[] for _ in windows]

    def settle(same: list[int]) -> None:
        first = min(docs[owner[p]] for p in same)
        for p in same:
            if docs[owner[p]] > first:
                at = p - starts[owner[p]]
                out[owner[p]].append((at, at + length))

    same: list[int] = []
    run = b""
    for p in suffix_array(text):
        if owner[p] >= 0:
            if joined[p : p + length] != run:
                if len(same) > 1:
                    settle(same)
                same, run = [], joined[p : p + length]
            same.append(p)
    if len(same) > 1:
        settle(same)
    return [_joined(ranges) for ranges in out]


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _sharing(windows: pa.Array, length: int) -> np.ndarray:
    """Whether a run of each window may occur once more among them. Equal runs are never missed."""
    sizes = pc.binary_length(windows).to_numpy()
    ends = sizes.cumsum()
    window = np.repeat(np.arange(len(windows)), sizes)[: ends[-1] - length + 1]
    starts = np.flatnonzero(np.arange(len(window)) + length <= ends[window])
    _, place, n = np.unique(_hashes(b"".join(windows.to_pylist()), length)[starts], return_inverse=True, return_counts=True)
    found = np.zeros(len(windows), bool)
    found[window[starts[n[place] > 1]]] = True
    return found


def _earlier_ranges(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The ranges of texts that smaller documents hold too; ``rows`` are whole anchors, sorted by window and document."""
    settled = pc.is_null(rows.column("window"))
    spans = [rows.filter(settled).select(["block", "row", "from", "to"])]
    rows = rows.filter(pc.invert(settled))
    if rows.num_rows > 1:
        anchor, doc, start = (rows.column(c).to_numpy() for c in ("anchor", "doc", "from"))
        windows = rows.column("window")
        new = np.ones(len(doc), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~pc.equal(windows[1:], windows[:-1]).to_numpy(zero_copy_only=False)
        owner = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
        spans.append(rows.take(pa.array(np.flatnonzero(doc > doc[owner]))).select(["block", "row", "from", "to"]))
        distinct = np.flatnonzero(new)
        distinct = distinct[_sharing(windows.take(pa.array(distinct)), length)]
        found: dict[int, list[tuple[int, int]]] = {}
        for group in np.split(distinct, np.flatnonzero(np.diff(anchor[distinct])) + 1):
            if len(group) > 1:
                ranges = earlier_runs(windows.take(pa.array(group)).to_pylist(), doc[group].tolist(), length)
                found |= {i: r for i, r in zip(group.tolist(), ranges, strict=True) if r}
        at = np.flatnonzero(np.isin(owner, list(found)) & (doc == doc[owner]))
        cut = [(i, start[i] + a, start[i] + b) for i in at.tolist() for a, b in found[int(owner[i])]]
        if cut:
            i, a, b = np.array(cut, np.int64).T
            places = rows.select(["block", "row"]).take(pa.array(i))
            spans.append(places.append_column("from", pa.array(a)).append_column("to", pa.array(b)))
    return pa.concat_batches(spans)


def _ordered(length: int):
    """``_earlier_ranges`` of each anchor; rows come sorted by anchor, window and document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            if held and anchors[-1] == held[0].column("anchor")[-1].as_py():
                held.append(batch)  # all of one anchor, which may go on
                continue
            whole = int(np.searchsorted(anchors, anchors[-1]))
            yield _earlier_ranges(pa.concat_batches([*held, batch.slice(0, whole)]), length)
            held = [batch.slice(whole)]
        if held:
            yield _earlier_ranges(pa.concat_batches(held), length)

    return run


def _cut(length: int, with_text: bool, only_cut: bool):
    """What is left of each text of a block."""

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        rows = []
        if len(texts):
            block = Block(texts, length)
            found: dict[int, list[tuple[int, int]]] = {}
            for row, a, b in zip(*(spans.column(c).to_pylist() for c in ("row", "from", "to")), strict=True):
                found.setdefault(row, []).append((a, b))
            for row, text in enumerate(block.texts):
                removed = _joined(found.get(row, []))
                edges = [0, *(x for span in removed for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if removed else text
                rows.append(
                    {
                        "digest": hashlib.sha256(text).hexdigest(),
                        "first": int(block.docs[row]),
                        "n_removed": len(text) - len(kept),
                        "n_spans": len(removed),
                        "kept_sha256": hashlib.sha256(kept).hexdigest(),
                        "kept": kept if with_text and (removed or not only_cut) else None,
                    }
                )
        kinds = [("digest", pa.string()), ("first", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]
        return pa.Table.from_pylist(rows, pa.schema(kinds))

    return run


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one row with their smallest id, so that a text with many copies travels light."""
    for batch in batches:
        least: dict[str, int] = {}
        for text, doc in zip(batch.column("text").to_pylist(), batch.column("doc").to_pylist(), strict=True):
            least[text] = min(doc, least.get(text, LAST))
        yield pa.RecordBatch.from_pydict({"text": pa.array(least, pa.string()), "doc": pa.array(least.values(), pa.int64())})


def _blocked(texts: DataFrame, n_blocks: int) -> str:
    """The name of a table of the distinct texts by block, whose blocks later steps read without moving texts again."""
    spark = texts.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    (
        texts.mapInArrow(_distinct_in_batch, "text string, doc long")
        .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
        .repartition(n_blocks, "block")
        .write.bucketBy(n_blocks, "block")
        .option("path", new_work_dir(spark, name))
        .option("compression", "zstd")
        .saveAsTable(name)
    )
    return name


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True, only_cut: bool = False
) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` bytes.

    ``kept`` is null unless ``with_text``. With ``only_cut`` it is also null where nothing was
    removed, so that texts the caller has already are not moved again.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / 13 / PART_WINDOWS))))
    spark = docs.sparkSession
    name = _blocked(texts, max(1, math.ceil(total / BLOCK_BYTES)))
    blocks = spark.table(name)
    shared = (
        blocks.groupBy("block")
        .applyInArrow(_sent_anchors(length, min(bits, 32)), "part long, block long, anchors binary")
        .groupBy("part")
        .applyInArrow(_shared, "block long, part long, n long, shared binary")
    )
    spans = (
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(_candidates(length), _WINDOWS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "window", "doc")
        .mapInArrow(_ordered(length), _SPANS)
    )
    cut = (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(
            _cut(length, with_text, only_cut),
            "digest string, first long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )
    cut = stored(cut, "cut_texts")
    spark.sql(f"DROP TABLE {name}")
    rows = texts.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
    copy = (F.col("doc") > F.col("first")) & (F.col("n_bytes") >= length)

    def unless_copy(column: str, value: Column) -> Column:
        return F.when(copy, value).otherwise(F.col(column)).alias(column)

    return rows.join(cut, "digest").select(
        F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"),
        "digest",
        "n_bytes",
        unless_copy("n_removed", F.col("n_bytes")),
        unless_copy("n_spans", F.lit(1).cast("long")),
        unless_copy("kept_sha256", F.sha2(F.lit(""), 256)),
        unless_copy("kept", F.lit(b"") if with_text else F.lit(None).cast("binary")),
    )
