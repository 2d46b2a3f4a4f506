"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Where tokens of both end at the same byte, a text is cut into groups, and all
tokens of a group are linked across. A stretch of a text gives a fragment: the
tokens up to its first cut, closed groups, and the tokens after its last cut.
Joining two neighbouring fragments closes the group at their seam, and in
whatever order neighbours are joined the result is the same. So a very long text
is dealt to many tasks in stretches of bytes, whose fragments are joined level
by level; a short one is a single fragment.

Linked pairs of ids are then counted over all texts, each text once per pair, and
every text is scored by the counts of its own links. The most frequent pairs, a
bounded number, go to all tasks; only links of rarer pairs are shuffled.

Texts that are null or empty, or that a tokenizer does not give back byte for
byte, have no tokens: zeros and an empty digest. Special tokens in a text are
plain text. Repeated rows are texts of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.byte_bpe import read_ranks
from airtrail.llm.tables import stored
from airtrail.llm.tokenizer import token_ids

#: Bytes of text whose tokens one task aligns.
STRETCH = 1 << 20
#: Neighbouring fragments joined at once.
FAN_IN = 16
#: Pairs whose counts all tasks get (16 bytes each).
FREQUENT_PAIRS = 1 << 20


class Fragment(NamedTuple):
    """Tokens of a stretch of text, and how many of them each group has that is closed in it.

    The first group may begin in an earlier stretch: only its tokens from here on
    are counted. Tokens after the last group are open, and without a cut all are.
    """

    a: np.ndarray
    b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray


def fragment(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of tokens with these ids and end positions."""
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    last = (np.searchsorted(ends, cuts, side="right") for ends in (ends_a, ends_b))
    return Fragment(a, b, *(np.diff(n, prepend=0) for n in last))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches; associative, and empty fragments change nothing."""
    sizes = []
    for ids, before, after in ((left.a, left.sizes_a, right.sizes_a), (left.b, left.sizes_b, right.sizes_b)):
        after = after.copy()
        if len(after):  # the left's open tokens belong to the first group that the right closes
            after[0] += len(ids) - before.sum()
        sizes.append(np.concatenate((before, after)))
    return Fragment(np.concatenate((left.a, right.a)), np.concatenate((left.b, right.b)), *sizes)


@cache
def _bytes_of_ids(ranks: str, pieces: str) -> tuple[list[bytes], np.ndarray, list[bytes], np.ndarray]:
    """What each id of both tokenizers stands for, and its length."""
    with open(SparkFiles.get(ranks), "rb") as lines:
        by_rank = {i: token for token, i in read_ranks(lines.read()).items()}
    a = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
    model = _pieces(pieces)
    b = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        b.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return a, np.array([*map(len, a)]), b, np.array([*map(len, b)])


@cache
def _pieces(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


def _tokens(text: str, ranks: str, pieces: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of both tokenizers for a space and the text; none if either does not give the text back."""
    spaced = " " + text
    bytes_a, _, bytes_b, _ = _bytes_of_ids(ranks, pieces)
    a, b = token_ids(ranks, spaced), np.array(_pieces(pieces).encode(text, num_threads=1), np.int64)
    whole = spaced.encode()
    if b"".join(map(bytes_a.__getitem__, a.tolist())) != whole or b"".join(map(bytes_b.__getitem__, b.tolist())) != whole:
        return a[:0], b[:0]
    return a, b


@cache
def _printed(size_a: int, size_b: int) -> np.ndarray:
    """Each id with what follows it: a comma, or the mark after its side of a group."""
    ids = [[str(i) + mark for i in range(n)] for n, mark in ((size_a, ","), (size_a, "|"), (size_b, ","), (size_b, ";"))]
    return np.array([text for part in ids for text in part], object)


def _figures(whole: Fragment, size_a: int, size_b: int) -> dict:
    """What is reported of a text whose groups are all closed."""
    a, b = whole.a.astype(np.int64), whole.b.astype(np.int64)
    if not len(a):
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "links": []}
    na, nb = whole.sizes_a, whole.sizes_b
    ends_a, ends_b = na.cumsum(), nb.cumsum()
    group_a, group_b = np.repeat(np.arange(len(na)), na), np.repeat(np.arange(len(nb)), nb)
    written = np.empty(len(a) + len(b), np.int64)
    closing_a, closing_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    closing_a[ends_a - 1] = closing_b[ends_b - 1] = True
    written[np.arange(len(a)) + (ends_b - nb)[group_a]] = a + closing_a * size_a
    written[np.arange(len(b)) + ends_a[group_b]] = b + 2 * size_a + closing_b * size_b
    text = "".join(_printed(size_a, size_b)[written].tolist())[:-1]
    digest = hashlib.sha256(text.encode()).hexdigest()
    # Each token of A meets all tokens of B in its group, a part of the tokens at a time.
    met = nb[group_a]
    upto = met.cumsum()
    pairs, links = np.empty(0, np.int64), np.empty(0, np.int64)
    start = 0
    while start < len(a):
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + (1 << 22), side="right")))
        part = slice(start, end)
        nth = np.arange(upto[end - 1] - done) - np.repeat(upto[part] - met[part] - done, met[part])
        other = b[np.repeat((ends_b - nb)[group_a[part]], met[part]) + nth]
        found, n = np.unique(np.repeat(a[part], met[part]) << 32 | other, return_counts=True)
        if len(pairs):
            found, at = np.unique(np.concatenate((pairs, found)), return_inverse=True)
            n = np.bincount(at, np.concatenate((links, n))).astype(np.int64)
        pairs, links, start = found, n, end
    return {
        "n_a": len(a),
        "n_b": len(b),
        "n_groups": len(na),
        "n_links": int(upto[-1]),
        "groups_sha256": digest,
        "pairs": pairs,
        "links": links,
    }


_FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"
_IDS = "a array<long>, b array<long>"
_FRAGMENT = f"{_IDS}, sizes_a array<long>, sizes_b array<long>"


def _arrow(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    lists = {"a", "b", "ends_a", "ends_b", "sizes_a", "sizes_b", "pairs", "links"}
    types = {n: pa.list_(pa.int64()) if n in lists else pa.string() if n == "groups_sha256" else pa.int64() for n in names}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], types[n]) for n in names], names)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _aligned(docs: DataFrame, ranks: str, pieces: str, stretch: int) -> DataFrame:
    """``_FIGURES`` of every text by ``row``, the number that each one has in ``docs``."""
    schema = f"row long, doc_id long, stretch long, {_FIGURES}, {_IDS}, ends_a array<long>, ends_b array<long>"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, lengths_a, _, lengths_b = _bytes_of_ids(ranks, pieces)
        for batch in batches:
            done = []
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                a, b = _tokens(text, ranks, pieces) if text else ((), ())
                a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
                ends_a, ends_b = lengths_a[a].cumsum(), lengths_b[b].cumsum()
                if not len(a) or ends_a[-1] <= stretch:
                    figures = _figures(fragment(a, ends_a, b, ends_b), len(lengths_a), len(lengths_b))
                    done.append({"row": row, "doc_id": doc_id} | figures)
                    continue
                for i in range(-(-int(ends_a[-1]) // stretch)):
                    cut = [slice(*np.searchsorted(e, [i * stretch, (i + 1) * stretch], side="right")) for e in (ends_a, ends_b)]
                    tokens = {"a": a[cut[0]], "ends_a": ends_a[cut[0]], "b": b[cut[1]], "ends_b": ends_b[cut[1]]}
                    yield _arrow([{"row": row, "doc_id": doc_id, "stretch": i} | tokens], _names(schema))
            if done:
                yield _arrow(done, _names(schema))

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(numbered.mapInArrow(tokenize, schema), "aligned_tokens")
    figures = ["row", "doc_id", *_names(_FIGURES)]
    short = tokens.filter("stretch IS NULL").select(*figures)
    stretches = tokens.filter("stretch IS NOT NULL")
    last = stretches.agg(F.max("stretch")).first()[0]
    if last is None:
        return short

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, ends_a, b, ends_b = (batch.column(c)[row].values.to_numpy() for c in ("a", "ends_a", "b", "ends_b"))
                key = {c: batch.column(c)[row].as_py() for c in ("row", "doc_id", "stretch")}
                yield _arrow([key | fragment(a, ends_a, b, ends_b)._asdict()], _names(level))

    def join_neighbours(group: pa.Table) -> pa.Table:
        group = group.sort_by("stretch")
        parts = (
            Fragment(*(group.column(c)[i].values.to_numpy() for c in Fragment._fields)) for i in range(group.num_rows)
        )
        *_, whole = accumulate(parts, joined)
        key = {c: group.column(c)[0].as_py() for c in ("row", "doc_id")}
        return pa.Table.from_batches([_arrow([key | {"stretch": group.column("next")[0].as_py()} | whole._asdict()], _names(level))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, lengths_a, _, lengths_b = _bytes_of_ids(ranks, pieces)
        for batch in batches:
            for row in range(batch.num_rows):
                whole = Fragment(*(batch.column(c)[row].values.to_numpy() for c in Fragment._fields))
                key = {c: batch.column(c)[row].as_py() for c in ("row", "doc_id")}
                yield _arrow([key | _figures(whole, len(lengths_a), len(lengths_b))], figures)

    level = f"row long, doc_id long, stretch long, {_FRAGMENT}"
    parts = stretches.select("row", "doc_id", "stretch", "a", "ends_a", "b", "ends_b").repartition("row", "stretch")
    parts = parts.mapInArrow(fragments, level)
    while last:
        above = parts.withColumn("next", F.floor(F.col("stretch") / FAN_IN).cast("long"))
        parts = above.groupBy("row", "next").applyInArrow(join_neighbours, level)
        last //= FAN_IN
    return short.unionByName(stored(parts.mapInArrow(finish, f"row long, doc_id long, {_FIGURES}"), "aligned_long_texts"))


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many texts have each pair linked, and whether no pair with its A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_texts"))
    counts = stored(counts, "pair_counts")
    first = F.shiftright("pair", 32).alias("a")
    most = counts.groupBy(first).agg(F.max("n_texts").alias("most"))  # one row per id of the vocabulary
    joined = counts.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(most), "a")
    return joined.select("pair", "n_texts", (F.col("n_texts") == F.col("most")).alias("is_best"))


def align(docs: DataFrame, ranks: str, pieces: str, stretch: int = STRETCH) -> DataFrame:
    """One row per text of ``docs`` (``doc_id``, ``text``) with its groups, links and what their pairs count.

    ``ranks`` is the rank file of a byte-level tokenizer (A), ``pieces`` the model of
    one that puts a space in front of a text (B); A gets that space too. ``n_a`` and
    ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` pairs of tokens within
    groups. ``count_sum`` adds up, over the links, how many texts hold the link's pair;
    ``n_best`` counts links to the partner, or partners, that the A id has in most
    texts. ``groups_sha256`` digests the ids, as in ``a1,a2|b1;a3|b2,b3``.
    """
    context = docs.sparkSession.sparkContext
    for path in (ranks, pieces):
        context.addFile(path)
    aligned = _aligned(docs, ranks.rsplit("/", 1)[-1], pieces.rsplit("/", 1)[-1], stretch)
    counts = stored(_pair_counts(aligned), "scored_pairs")
    frequent = counts.orderBy(F.desc("n_texts"), "pair").limit(FREQUENT_PAIRS)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l"))
    links = links.select("row", F.col("l.pairs").alias("pair"), F.col("l.links").alias("links"))
    scored = links.join(F.broadcast(frequent), "pair")
    if counts.count() > FREQUENT_PAIRS:
        scored = scored.unionByName(links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(counts, "pair"))
    sums = scored.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n_texts") * F.col("links")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")),
        "groups_sha256",
    )
