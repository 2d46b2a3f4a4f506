"""Prefix trie, vector links and token alignment against plain versions. All rows are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from airtrail.llm import prefix_trie, token_alignment, vector_links

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


# --- conversations -------------------------------------------------------------------------------


def made_up_turns():
    """Chat turns that no one said: many branches, copies, repeated and missing values."""
    rng = random.Random(3)
    said = ["hello", "höre", "", None, "why?", "x" * 3000]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(said[: 2 + t % 5])) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(c, t, "user", f"the same {t}") for c in range(100, 140) for t in range(4)]
    rows += [(200, t, "user", f"a long talk {t}") for t in range(40)] + [(201, t, "user", f"a long talk {t}") for t in range(37)]
    return rows + [(300, None, "user", "first"), (300, -5, "user", "second"), (None, 0, "user", "of no conversation"), rows[0], (-7, 1, "user", "b")]


def plain_trie(rows, more_ids=()):
    talks = defaultdict(list, {c: [] for c in more_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        out.append(
            (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]))
            + (len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    return out


TURNS = "conv_id long, turn long, role string, text string, depth string, n_convs string"


@pytest.mark.parametrize("setting", [{}, {"BLOCK_BITS": 2, "ID_BITS": 3, "LARGE_NODES": 2}, {"MAX_CELLS": 64}])
def test_prefix_trie(spark, monkeypatch, setting):
    """Also with long conversations cut into blocks, and with a sketch too small to prove much."""
    for name, value in setting.items():
        monkeypatch.setattr(prefix_trie, name, value)
    # Equal turn numbers only occur as repeated rows, so the order of turns is fixed.
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "d", "n") for row in rows], TURNS).repartition(3)
    ids = spark.createDataFrame([(200,), (900,), (901,), (None,)], "conv_id long")
    assert in_order(prefix_trie.prefix_trie(turns).collect()) == in_order(plain_trie(rows))
    assert in_order(prefix_trie.prefix_trie(turns, ids).collect()) == in_order(plain_trie(rows, (200, 900, 901)))


def test_prefix_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


# --- vectors -------------------------------------------------------------------------------------


def made_up_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        spread = (0.02, 0.1, 0.25, 1)[i % 4]
        rows.append((i, (centres[i % 6] + spread * rng.normal(size=8)).tolist(), ("a", "b")[i % 5 == 0]))
    rows += [(i, rows[7][1], "a") for i in range(400, 430)] + [rows[9], (None, rows[9][1], "a"), (9, rows[8][1], "a")]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] + [1.0] * 7]
    rows += [(500 + i, v, "a") for i, v in enumerate(odd)] + [(510, rows[0][1], None), (511, [3.0, 4.0], "a"), (512, [6.0, 8.0], "a")]
    return rows


def plain_links(rows, least):
    def unit(vector, label):
        if label is None or not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            return None
        return np.array(vector) / np.linalg.norm(vector)

    units = [unit(v, label) for _, v, label in rows]
    linked = [
        [
            j
            for j, b in enumerate(units)
            if i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b >= least
        ]
        for i, a in enumerate(units)
    ]
    component = [None] * len(rows)
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0])):
        waiting = [i] if component[i] is None else []
        while waiting:
            j = waiting.pop()
            if component[j] is None:
                component[j] = (rows[i][0],)
                waiting += linked[j]
    return [(r[0], len(near), c[0], r[0] is not None and r[0] == c[0]) for r, near, c in zip(rows, linked, component, strict=True)]


VECTORS = "vec_id long, embedding array<double>, label string, node string, cell string"


@pytest.mark.parametrize("setting", [{}, {"BLOCK": 16, "PIVOT_SHARE": 8, "_PRODUCTS": 64}, {"MAX_PIVOTS": 1}])
def test_vector_links(spark, monkeypatch, setting):
    """Also with cells cut into many blocks, and with a label that no pivot was drawn from."""
    for name, value in setting.items():
        monkeypatch.setattr(vector_links, name, value)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*row, "n", "c") for row in rows], VECTORS).repartition(3)
    found = vector_links.near_vectors(vectors, 0.93)
    assert in_order(found.collect()) == in_order(plain_links(rows, 0.93))
    assert max(row.n_links for row in found.collect()) > 30


def test_links_of_no_vectors(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], VECTORS), 0.93).count() == 0


# --- tokens --------------------------------------------------------------------------------------


def byte_characters():
    """The printable characters that byte-level vocabularies write bytes as."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(rows):
    model_a = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    model_a.encode_special_tokens = True
    model_b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    as_byte, texts, counts = byte_characters(), [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            encoded = model_a.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(as_byte[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            pieces = [(i, model_b.id_to_piece(i)) for i in model_b.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if model_b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [{}, {}]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for i, token in tokens:
                        at += len(token)
                        ends[side][at] = i
                start = 0
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    groups.append(tuple([i for at, i in side.items() if start < at <= cut] for side in ends))
                    start = cut
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        counts.update(links.keys())
        texts.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in texts:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            *(doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values())),
            *(sum(n for (x, y), n in links.items() if counts[x, y] == best[x]), sum(n * counts[p] for p, n in links.items())),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("stretch", [token_alignment.STRETCH, 7])
def test_token_alignment(spark, monkeypatch, stretch):
    """Also with texts dealt out in stretches of a few bytes, and with most pairs taken for rare."""
    if stretch == 7:
        monkeypatch.setattr(token_alignment, "FAN_IN", 3)
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 5)
    rng = random.Random(2)
    words = ["unbelievable", "the", "naïve", "漢字かな", "🙂", "<s>", "<|endoftext|>", "  ", "\n", "x1234567", "don't", "of"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "a▁b"), (53, " lead"), (54, "z" * 900), (55, "\x00"), (None, "no id"), rows[3], (3, "other")]
    docs = spark.createDataFrame([(*row, "r", 1) for row in rows], "doc_id long, text string, row string, pairs int").repartition(3)
    files = (os.path.join(VOCABULARIES, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    assert in_order(token_alignment.align(docs, *files, stretch).collect()) == in_order(plain_alignment(rows))


def test_alignment_of_no_texts(spark):
    files = (os.path.join(VOCABULARIES, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
