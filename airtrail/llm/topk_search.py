"""Exact top-k search by inner product over whole-number vectors, without random access.

Every dimension is a list of the candidates sorted by their component. A query
reads each list from its good end: the top where its own component is positive,
the bottom where it is negative. After some depth a candidate's score lies
between two bounds: components already read count as they are, the others as the
best (or worst) value that the unread part of their list can still hold.
Candidates whose upper bound stays under the k-th best lower bound are out. A query
reads on until only k are left, or until its lists end, where both bounds are the score.

Queries and candidates meet in blocks: the bounds of a block of queries against
a block of candidates are matrix products. Each block pair gives its own k best,
and a window picks each query's k best of those, so nothing is larger than a
block in any task.

Vectors that are null, empty or of another length than the rest's most common
one, or that hold null or non-finite components, take no part. Rows with the
query's own id are no candidates for it. If an id repeats among the queries, its
least vector counts; repeated candidates each take a rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm.tables import stored

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 256
#: Shares of the lists after which bounds are compared.
DEPTHS = (0.85, 0.95, 1)


def _bounds(queries: np.ndarray, values: np.ndarray, order: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after reading ``depth`` entries of every list."""
    n, dims = values.shape
    if depth == n:
        scores = queries @ values.T
        return scores, scores.copy()
    columns = np.arange(dims)
    lower = np.zeros((len(queries), n))
    upper = np.zeros((len(queries), n))
    for side, read in ((np.maximum(queries, 0), order[::-1][:depth]), (np.minimum(queries, 0), order[:depth])):
        seen = np.zeros(values.shape, bool)
        seen[read, columns] = True
        frontier = values[read[-1], columns]
        last = values[order[0] if side.max(initial=0) > 0 else order[-1], columns]
        upper += side @ np.where(seen, values, frontier).T
        lower += side @ np.where(seen, values, last).T
    return lower, upper


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of each query's ``k`` best candidates of the block; ties go to smaller ids."""
    order = np.argsort(values, axis=0, kind="stable")
    reading = np.arange(len(queries))
    left = []
    for share in DEPTHS:
        depth = math.ceil(share * len(ids))
        lower, upper = _bounds(queries[reading], values, order, depth)
        own = query_ids[reading, None] == ids
        lower[own] = -np.inf
        place = max(0, len(ids) - k)
        alive = ~own & (upper >= np.partition(lower, place, axis=1)[:, place, None])
        settled = (alive.sum(axis=1) <= k) | (depth == len(ids))
        found, column = np.nonzero(alive[settled])
        left.append((reading[settled][found], column))
        reading = reading[~settled]
        if not len(reading):
            break
    row, column = (np.concatenate(x) for x in zip(*left, strict=True))
    scores = np.concatenate(
        [np.empty(0)]
        + [
            np.einsum("ij,ij->i", queries[row[i : i + 65536]], values[column[i : i + 65536]])
            for i in range(0, len(row), 65536)
        ]
    )
    ranked = np.lexsort((ids[column], -scores, row))
    row, column, scores = row[ranked], column[ranked], scores[ranked]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[kept]], ids[column[kept]], scores[kept].astype(np.int64)


def _blocks(vectors: DataFrame, size: int, n: int, names: tuple[str, str, str]) -> DataFrame:
    """Rows packed into blocks of about ``size``: block number, ids and components as bytes."""
    block, ids, values = names

    def packed(table: pa.Table) -> pa.Table:
        components = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table(
            {
                block: table.column("block").slice(0, 1),
                ids: pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                values: pa.array([components.tobytes()], pa.binary()),
            }
        )

    number = F.pmod(F.xxhash64("id", "vector"), F.lit(max(1, math.ceil(n / size))))
    return (
        vectors.withColumn("block", number)
        .groupBy("block")
        .applyInArrow(packed, f"{block} long, {ids} binary, {values} binary")
    )


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Each query row's ``k`` best other rows by inner product of ``floor(scale * component)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    doubles = F.col(vector_col).cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & (F.size(doubles) > 0) & ~bad).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(doubles, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        is_query.alias("is_query"),
    )
    usable = stored(usable, "vectors")
    counts = usable.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"))
    most = counts.orderBy(F.desc("n"), "dims").first()
    dims, n, n_queries = (most.dims, most.n, most.q) if most else (1, 0, 0)
    usable = usable.filter(F.size("vector") == dims)
    queries = usable.filter("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    candidate_blocks = max(1, math.ceil(n / CANDIDATE_BLOCK))
    left = _blocks(queries, QUERY_BLOCK, n_queries, ("query_block", "query_ids", "queries")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)).cast("array<long>"))
    )
    right = _blocks(usable.select("id", "vector"), CANDIDATE_BLOCK, n, ("block", "ids", "vectors"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, ids, values = (batch.column(c)[row].as_py() for c in ("query_ids", "queries", "ids", "vectors"))
                found = best_in_block(
                    np.frombuffer(q_ids, np.int64),
                    np.frombuffer(q).reshape(-1, dims),
                    np.frombuffer(ids, np.int64),
                    np.frombuffer(values).reshape(-1, dims),
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    best = left.join(right, "block").select("query_ids", "queries", "ids", "vectors").mapInArrow(
        searched, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
