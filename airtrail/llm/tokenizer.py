"""Token ids of whole texts by a public rank file, where only the ids matter.

``byte_bpe`` holds the codec of this library, which also decodes. Here the
compiled encoder does the same work in less time. Its split pattern overflows on
very long white space, so texts with any go to the codec.
"""

from __future__ import annotations

import re

import numpy as np
import tiktoken
from pyspark import SparkFiles

from airtrail.llm.byte_bpe import SPLIT_PATTERN, read_ranks, shared_codec

#: White space of so many characters is left to the codec.
LONG_SPACE = 100_000

_long_space = re.compile(r"\s{%d}" % LONG_SPACE)
_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(name: str) -> tiktoken.Encoding:
    if name not in _encodings:
        with open(SparkFiles.get(name), "rb") as lines:
            ranks = read_ranks(lines.read())
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def token_ids(name: str, text: str) -> np.ndarray:
    """The ids of ``text`` by the rank file ``name``, which was sent to the executors."""
    if len(text) >= LONG_SPACE and _long_space.search(text):
        return np.frombuffer(shared_codec(name).encode(text), "<u4")
    return np.array(_encoding(name).encode_ordinary(text), "<u4")
