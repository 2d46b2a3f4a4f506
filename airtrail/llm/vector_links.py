"""Near-duplicate vectors: an exact range join under a metric, in cells around pivots.

Vectors of one label are compared by cosine. For unit vectors that is a distance,
so the triangle inequality holds. Pivots are drawn from the data; each
vector belongs to the cell of its nearest one. A vector can only have a partner
in another cell if its distance to that cell's pivot lies within the range of
the cell's own distances, widened by the largest distance that still links. It
is copied to those cells, and then every cell is worked through by itself.

Vectors within half the linking distance of their pivot are all linked with each
other. They form a cell of their own, the pivot's core, which needs no
comparisons inside: a large group of near copies costs no more than other rows.
Cells with many vectors are dealt to several tasks in blocks. A task holds one
block and reads the vectors it meets one batch after another. Of the links it
writes counts and a spanning forest, never all pairs.

Exact copies are compared once. Vectors without a label, null or empty ones, those
of length zero and those holding null or non-finite components are returned
without links. Vectors of different dimension are never linked. Rows without an
id take part but never name a component; repeated rows count as often as they stand there.

In many dimensions, unrelated vectors lie about equally far from every pivot.
Then few cells can be ruled out, and the work nears that of comparing all vectors of
a label; the bounds pay off as far as the vectors form groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.operators.components import connected_components
from airtrail.llm.tables import stored

#: Distinct vectors per pivot, and the most pivots of all labels together; all tasks get them.
PIVOT_SHARE = 1024
MAX_PIVOTS = 4096
#: Distinct vectors of a cell that one task holds.
BLOCK = 8192
#: Products of vectors computed at once.
_PRODUCTS = 1 << 22
#: Kept between computed distances and bounds, far above their rounding errors.
_SLACK = 1e-9

_SPACE = ["label", "size"]


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (vectors @ pivots.T), 0))


def _pivots(distinct: DataFrame, reach: float) -> dict[tuple, tuple[int, np.ndarray]]:
    """Per label and dimension, the number of its first pivot and the pivots, none of them near each other."""
    wanted = min(MAX_PIVOTS, 16 + distinct.count() // PIVOT_SHARE)
    drawn = defaultdict(list)
    for label, size, vector in distinct.orderBy(F.xxhash64("node")).limit(wanted).select(*_SPACE, "vector").collect():
        vector = _unit(np.array([vector]))
        kept = drawn[label, size]
        if not kept or _distances(vector, np.concatenate(kept)).min() > reach:
            kept.append(vector)
    out, first = {}, 1
    for space, kept in drawn.items():
        out[space] = first, np.concatenate(kept)
        first += len(kept)
    return out


def _by_space(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of a batch by label and dimension."""
    labels, sizes = (batch.column(c) for c in _SPACE)
    codes = labels.dictionary_encode()
    key = codes.indices.to_numpy().astype(np.int64) << 32 | sizes.to_numpy()
    for value in np.unique(key):
        rows = np.flatnonzero(key == value)
        yield (codes.dictionary[int(value >> 32)].as_py(), int(value & 0xFFFFFFFF)), batch.take(pa.array(rows))


def _own_pivots(pivots: dict, space: tuple) -> tuple[int, np.ndarray]:
    """The pivots of a label; one that none was drawn from gets a fixed point, which serves as well."""
    return pivots[space] if space in pivots else (0, np.eye(1, space[1]))


def _cells(distinct: DataFrame, pivots: dict, reach: float) -> DataFrame:
    """Each vector at length one with its cell (twice the pivot's number, one more outside the core) and distance."""
    sent = distinct.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows in _by_space(batch):
                first, points = _own_pivots(sent.value, space)
                vectors = _unit(_matrix(rows.column("vector"), space[1]))
                away = _distances(vectors, points)
                nearest = away.argmin(axis=1)
                distance = away[np.arange(len(away)), nearest]
                cell = 2 * (first + nearest) + (distance > reach / 2 - _SLACK)
                flat = pa.array(vectors.reshape(-1))
                ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * space[1])
                yield pa.RecordBatch.from_pydict(
                    {c: rows.column(c) for c in ("node", *_SPACE, "copies")}
                    | {"vector": pa.ListArray.from_arrays(ends, flat), "cell": cell, "distance": distance}
                )

    return distinct.select("node", *_SPACE, "copies", "vector").mapInArrow(
        run, "node long, label string, size int, copies long, vector array<double>, cell long, distance double"
    )


def _visits(placed: DataFrame, pivots: dict, cells: dict, reach: float) -> DataFrame:
    """Each vector in its own block, and as a visitor in every block of lower number that may hold a partner."""
    sent = placed.sparkSession.sparkContext.broadcast((pivots, cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, cells = sent.value
        for batch in batches:
            for space, rows in _by_space(batch):
                first, points = _own_pivots(pivots, space)
                own = rows.column("cell").to_numpy()
                node = rows.column("node").to_numpy()
                away = _distances(_matrix(rows.column("vector"), space[1]), points)
                blocks = {c: -(-cells[space, c][2] // BLOCK) for c in range(2 * first, 2 * (first + len(points))) if (space, c) in cells}
                home = np.zeros(len(own), np.int64)
                for cell, n in blocks.items():
                    home[own == cell] = node[own == cell] % n
                at = [(np.arange(len(own)), own, home, 0)]
                for cell, n in blocks.items():
                    near, far = cells[space, cell][:2]
                    distance = away[:, cell // 2 - first]
                    visits = (own > cell) & (distance >= near - reach - _SLACK) & (distance <= far + reach + _SLACK)
                    # Inside a core all are linked; elsewhere blocks of one cell meet as well.
                    meets = (own == cell) if cell % 2 else np.zeros(len(own), bool)
                    for block in range(n):
                        found = np.flatnonzero(visits | meets & (home > block))
                        at.append((found, np.full(len(found), cell), np.full(len(found), block), 1))
                for found, cell, block, visitor in at:
                    if len(found):
                        part = rows.select(["node", *_SPACE, "copies", "vector"]).take(pa.array(found))
                        for name, values in (("cell", cell), ("block", block), ("visitor", np.full(len(found), visitor))):
                            part = part.append_column(name, pa.array(values))
                        yield part

    return placed.mapInArrow(
        run, "node long, label string, size int, copies long, vector array<double>, cell long, block long, visitor long"
    )


class _Block:
    """The vectors of one block, the links counted so far and the groups they form."""

    def __init__(self, space: tuple, cell: int, core: tuple | None):
        self.size, self.core = space[1], core if cell % 2 == 0 else None
        self.nodes, self.copies = np.empty(0, np.int64), np.empty(0, np.int64)
        self.vectors = np.empty((0, self.size))
        self.counts = self.group = None

    def hold(self, rows: pa.RecordBatch) -> None:
        self.nodes = np.concatenate((self.nodes, rows.column("node").to_numpy()))
        self.copies = np.concatenate((self.copies, rows.column("copies").to_numpy()))
        self.vectors = np.concatenate((self.vectors, _matrix(rows.column("vector"), self.size)))

    def close(self, least: float) -> Iterator[tuple]:
        """Links among the block's own vectors, once all are there."""
        if self.core:
            _, _, _, total, leader = self.core
            self.counts, self.group = total - self.copies, np.zeros(len(self.nodes), np.int64)
            yield self.nodes, np.zeros(len(self.nodes), np.int64), np.full(len(self.nodes), leader)
        else:
            self.counts, self.group = np.zeros(len(self.nodes), np.int64), np.arange(len(self.nodes))
            yield from self._compare(self.nodes, self.vectors, None, least)

    def meet(self, rows: pa.RecordBatch, least: float) -> Iterator[tuple]:
        """Links between the block's vectors and visitors."""
        nodes, copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
        yield from self._compare(nodes, _matrix(rows.column("vector"), self.size), copies, least)

    def _compare(self, nodes: np.ndarray, vectors: np.ndarray, copies: np.ndarray | None, least: float) -> Iterator[tuple]:
        step = max(1, _PRODUCTS // len(self.nodes))
        for i in range(0, len(nodes), step):
            part = slice(i, i + step)
            linked = vectors[part] @ self.vectors.T >= least
            own = np.arange(i, i + len(linked)) if copies is None else None
            if own is not None:
                linked[np.arange(len(linked)), own] = False
            elif len(linked):
                self.counts += copies[part] @ linked
            counts = linked @ self.copies
            if own is not None:
                self.counts[own] += counts
                linked[np.arange(len(linked)), own] = True
            rows = np.flatnonzero(linked.any(axis=1))
            links = [(nodes[i + r], self.nodes[h]) for r in rows for h in self._joined(linked[r])]
            if own is None:
                # One link leads to the visitor's group; those above join groups.
                one = linked[rows].argmax(axis=1)
                yield nodes[i + rows], counts[rows], self.nodes[one]
            if links:
                a, b = np.array(links, np.int64).T
                yield a, np.zeros(len(a), np.int64), b

    def _joined(self, linked: np.ndarray) -> list[int]:
        """Makes the groups of these vectors one; returns a vector of each if they were several."""
        groups = self.group[linked]
        if (groups == groups[0]).all():
            return []
        groups, at = np.unique(groups, return_index=True)
        self.group[np.isin(self.group, groups)] = groups[0]
        return np.flatnonzero(linked)[at].tolist()

    def totals(self) -> tuple:
        return self.nodes, self.counts, self.nodes


def _links(visits: DataFrame, cells: dict, least: float) -> DataFrame:
    """Rows of ``node``, ``links`` to add to its count and ``other``, a vector of the same component."""
    sent = visits.sparkSession.sparkContext.broadcast({k: v for k, v in cells.items() if k[1] % 2 == 0})
    key = [*_SPACE, "cell", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "links", "other"), part, strict=True)))

        at, block = None, None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in key), strict=True))
            visitor = batch.column("visitor").to_numpy()
            new = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1] or visitor[i] != visitor[i - 1]]
            for start, end in zip(new, [*new[1:], len(keys)], strict=True):
                part = batch.slice(start, end - start)
                if keys[start] != at:
                    if block:
                        yield from rows(block.close(least) if block.counts is None else ())
                        yield from rows([block.totals()])
                    at = keys[start]
                    block = _Block(at[:2], at[2], sent.value.get((at[:2], at[2])))
                if not visitor[start]:
                    block.hold(part)
                    continue
                if block.counts is None:
                    yield from rows(block.close(least))
                yield from rows(block.meet(part, least))
        if block:
            yield from rows(block.close(least) if block.counts is None else ())
            yield from rows([block.totals()])

    return visits.repartition(*key).sortWithinPartitions(*key, "visitor").mapInArrow(run, "node long, links long, other long")


def near_vectors(
    vectors: DataFrame, least: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least``, one row per vector.

    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept``: whether it is that one.
    """
    if not 0 < least <= 1:
        raise ValueError("the least cosine is above 0 and at most 1")
    reach = float(np.sqrt(2 - 2 * least))
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    distinct = (
        rows.filter(usable)
        .groupBy("label", F.size("vector").alias("size"), "vector")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "distinct_vectors")
    pivots = _pivots(distinct, reach)
    placed = stored(_cells(distinct, pivots, reach), "vector_cells")
    # As many rows as there are cells: two for each pivot, and one for each label that none was drawn from.
    figures = placed.groupBy(*_SPACE, "cell").agg(
        F.min("distance"), F.max("distance"), F.count("*"), F.sum("copies"), F.min("node")
    )
    cells = {((label, size), cell): tuple(rest) for label, size, cell, *rest in figures.collect()}
    links = stored(_links(_visits(placed, pivots, cells, reach), cells, least), "vector_links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.filter("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    rooted = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    keys = [F.xxhash64(F.lit(i), "label", "vector").alias(f"key_{i}") for i in (1, 2)]
    found = (
        rooted.select("node", "root", *keys, "copies")
        .join(counts, "node")
        .join(components, "root")
        .select("key_1", "key_2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    keyed = rows.select("vec_id", *(F.when(usable, k).alias(f"key_{i}") for i, k in enumerate(keys, 1)))
    joined = keyed.join(found, ["key_1", "key_2"], "left")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
