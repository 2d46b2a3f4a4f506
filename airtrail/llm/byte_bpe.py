"""Byte-level BPE encoding and decoding.

A text is split by the vocabulary's pattern and every piece is merged on its
own. The merge keeps a segment tree over the piece's byte positions: a leaf
holds the rank of the pair that starts there, an inner node the leftmost
minimum below it. Each merge takes the root, joins two live neighbours and
updates three leaves, so a piece of n bytes costs O(n log n) however long it is.
Short pieces that a batch of texts needs are merged side by side, one row of a
numpy matrix each, whose tree is a single wide node; long ones alone.

Texts are handled whole, in Arrow batches, with no shuffle. A null text counts
as empty and has no tokens. Repeated rows repeat in the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.tables import map_batches

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks and pieces whose ids a worker remembers; looked at between batches of texts.
REMEMBERED = 400_000
#: Characters of text encoded at a time.
BATCH_CHARS = 2_000_000
#: Pieces up to so many bytes are merged side by side.
SHORT = 64

_NONE = 1 << 30
_MARKS = ".,;:!?*#$%&|"
_WIDE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _chunks(text: str) -> list[str]:
    """Parts of ``text`` that can be encoded alone.

    A single space between two other characters always starts a new piece of
    the split pattern. Every part but the first lacks that leading space.
    """
    odd = text[:1].isspace() or text[-1:].isspace() or _WIDE_SPACE.search(text)
    return _SINGLE_SPACE.split(text) if odd else text.split(" ")


@cache
def _newer_letters() -> str:
    """Letters and digits by the tables of ``regex`` that ``tiktoken``, whose tables are older, takes for neither.

    Both are asked about each character that Python's own tables, the oldest, do
    not know. The vocabulary for this joins an "a" or "1" with any first byte behind it, which
    only happens within a piece.
    """
    tokens = [bytes([b]) for b in range(256)] + [first + bytes([b]) for first in (b"a", b"1") for b in range(0xC2, 0xF5)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    ask = tiktoken.Encoding("letters", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    unknown = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    kinds = (("a", r"\p{L}"), ("1", r"\p{N}"))
    return "".join(c for first, kind in kinds for c in regex.findall(kind, unknown) if len(ask(first + c)) > len(c.encode()))


@cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Splits texts by ``pattern`` as ``tiktoken`` does."""
    plain = regex.compile(pattern).findall
    newer = frozenset(_newer_letters())
    # For the split, a newer letter is the same as a private character: neither letter, digit nor space.
    private = dict.fromkeys(map(ord, newer), "\ue000")

    def split(text: str) -> list[str]:
        if text.isascii() or newer.isdisjoint(text):
            return plain(text)
        ends = accumulate(map(len, plain(text.translate(private))))
        return [text[a:b] for a, b in pairwise([0, *ends])]

    return split


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The rank of each token, from lines of a base64 token and its rank."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairCodec:
    """Encoder and decoder of one rank table: token bytes to rank, the rank being the id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = splitter(pattern)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pair_keys = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [0], np.int64)
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @classmethod
    def from_lines(cls, lines: bytes) -> BytePairCodec:
        return cls(read_ranks(lines))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` of each text, with the pieces that many texts need merged together."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(_chunks(text))
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._encode_chunks(waiting)
                waiting, chars = [], 0
        yield from self._encode_chunks(waiting)

    def _encode_chunks(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        firsts = [self.split(text[0]) for text in texts]
        new = [(chunk, self._split_chunk(chunk)) for chunk in set().union(*(t[1:] for t in texts)).difference(self.chunks)]
        self._remember({piece for pieces in (*firsts, *(p for _, p in new)) for piece in pieces}.difference(self.pieces))
        piece_ids = self.pieces.__getitem__
        for chunk, pieces in new:
            self.chunks[chunk] = b"".join(map(piece_ids, pieces))
        for first, chunks in zip(firsts, texts, strict=True):
            yield b"".join(map(piece_ids, first)) + b"".join(map(self.chunks.__getitem__, chunks[1:]))

    def _split_chunk(self, chunk: str) -> list[str]:
        """Pieces of a chunk after its space; letters and then marks need no pattern."""
        word = chunk.rstrip(_MARKS)
        if word.isalpha():
            return [" " + word, chunk[len(word) :]] if len(word) < len(chunk) else [" " + word]
        return self.split(" " + chunk)

    def _remember(self, pieces: set[str]) -> None:
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            token = piece.encode()
            rank = self.ranks.get(token)
            if rank is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            else:
                by_size.setdefault(max(2, 1 << (len(token) - 1).bit_length()), []).append((piece, token))
        for size, found in by_size.items():
            step = max(1, (1 << 21) // size)
            for i in range(0, len(found), step):
                part = found[i : i + step]
                merged = self.merge_short([t for _, t in part], size) if size <= SHORT else [self.merge(t) for _, t in part]
                self.pieces.update(zip((piece for piece, _ in part), merged, strict=True))

    def merge_short(self, tokens: list[bytes], size: int) -> list[bytes]:
        """Ids of many pieces of at most ``size`` bytes (a power of two).

        Every matrix row is a segment tree of one wide node: its leaves lie side by side, and their
        minimum is taken in one vector step instead of level by level.
        """
        m, bits = len(tokens), size.bit_length() - 1
        lengths = np.fromiter(map(len, tokens), np.int64, m)
        raw = np.frombuffer(b"".join(t.ljust(size, b"\0") for t in tokens), np.uint8).reshape(m, size)
        # Column `size` and the columns past a piece's end hold -1: no token, so no pair.
        ids = np.full((m, size + 1), -1, np.int64)
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, size + 2), (m, 1))
        before = np.tile(np.arange(-1, size), (m, 1))
        leaves = self._pairs(ids[:, :-1], ids[:, 1:], np.arange(size), bits)
        live, root = np.arange(m), leaves.min(1)
        while len(live := live[root < _NONE]):
            root = root[root < _NONE]
            at, merged = root & (size - 1), root >> bits
            gone = after[live, at]
            following, previous = after[live, gone], before[live, at]
            ids[live, at], ids[live, gone] = merged, -1
            after[live, at], before[live, following] = following, at
            left = np.where(previous >= 0, ids[live, previous], -1)
            leaves[live, gone] = _NONE
            pairs = self._pairs(np.stack((left, merged)), np.stack((merged, ids[live, following])), np.stack((previous, at)), bits)
            leaves[live, previous] = np.where(previous >= 0, pairs[0], leaves[live, previous])
            leaves[live, at] = pairs[1]
            root = leaves[live].min(1)
        kept = ids >= 0
        out, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _pairs(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """Leaves for the pairs: rank and position, so that the least is the leftmost of the lowest rank."""
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, (1 << 62) - 1)
        found = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found] << bits | at, _NONE)

    def merge(self, piece: bytes) -> bytes:
        """Ids of one piece of any length, by the same tree."""
        n, get, none = len(piece), self.ranks.get, 1 << 62
        size = 1 << max(1, (n - 1).bit_length())
        tree = [none] * (2 * size)
        for i in range(n - 1):
            rank = get(piece[i : i + 2])
            if rank is not None:
                tree[size + i] = rank * size + i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ends = list(range(1, n + 1))  # where the live token starting here ends
        before = list(range(-1, n))  # start of the live token before

        def put(at: int) -> None:
            """Set the leaf of the pair starting at ``at``, and the minima above it."""
            middle = ends[at] if at not in dead else n
            rank = get(piece[at : ends[middle]]) if middle < n else None
            value, node = none if rank is None else rank * size + at, size + at
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                tree[node] = value

        dead: set[int] = set()
        while tree[1] != none:
            at = tree[1] & (size - 1)
            gone = ends[at]
            dead.add(gone)
            ends[at] = ends[gone]
            before[ends[gone]] = at
            for changed in (gone, at, before[at]):
                if changed >= 0:
                    put(changed)
        out, at = [], 0
        while at < n:
            out.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return np.array(out, "<u4").tobytes()


_codecs: dict[str, BytePairCodec] = {}


def shared_codec(name: str) -> BytePairCodec:
    """The codec of a rank file that was sent to the executors; one per worker process."""
    if name not in _codecs:
        with open(SparkFiles.get(name), "rb") as lines:
            _codecs[name] = BytePairCodec.from_lines(lines.read())
    return _codecs[name]


def encode_decode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and decode the ids again.

    ``rank_file`` is a table of base64 tokens and ranks. Returns ``doc_id``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` bytes.
    """
    return _coded(docs, rank_file, id_col, text_col, False)


def encoding_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_decode`` with both results as SHA-256 digests, plus ``n_tokens``."""
    return _coded(docs, rank_file, id_col, text_col, True)


def _coded(docs: DataFrame, rank_file: str, id_col: str, text_col: str, digests: bool) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def per_batch(batch: pa.RecordBatch) -> dict:
        codec = shared_codec(name)
        out: dict[str, list] = {"n_tokens": [], "ids": [], "decoded": []}
        for ids in codec.encode_all(text.as_py() or "" for text in batch.column("text")):
            decoded = codec.decode(ids)
            out["n_tokens"].append(len(ids) // 4)
            out["ids"].append(hashlib.sha256(ids).hexdigest() if digests else ids)
            out["decoded"].append(hashlib.sha256(decoded).hexdigest() if digests else decoded)
        kind = pa.string() if digests else pa.binary()
        return {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(out["n_tokens"], pa.int64()),
            "ids_sha256" if digests else "ids": pa.array(out["ids"], kind),
            "decoded_sha256" if digests else "decoded": pa.array(out["decoded"], kind),
        }

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded binary"
    return map_batches(texts, per_batch, f"doc_id long, n_tokens long, {columns}")
