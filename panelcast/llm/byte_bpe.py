"""Byte-level BPE as a monoid: token sequences of neighbouring texts are joined, never re-encoded whole.

A text is cut into pieces by the vocabulary's split pattern. A piece is encoded by halves, recursively; the
token sequences of the halves are joined by re-encoding a window around the border. The window grows until
the tokens next to it stand: a sequence is the BPE encoding of its bytes exactly if every two neighbours are
the encoding of their own concatenation, so once both border pairs pass that test, no token outside the
window can change. Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.frames import with_computed

#: White space as Unicode's White_Space property has it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES_KEPT = 150_000
PARTS_KEPT = 60_000
LEAF_TOKENS = 1024
#: Bytes up to which a part of a piece is merged directly instead of by halves.
LEAF_BYTES = 16
#: Bytes up to which scanning all pairs for the lowest rank beats keeping them in a heap.
SCANNED_BYTES = 64
NO_RANK = sys.maxsize


ASTRAL = re.compile("[\U00010000-\U0010ffff]")


def char_class(major: str, last: int) -> str:
    """Ranges of the characters up to ``last`` whose Unicode category starts with ``major``, for use inside brackets."""
    ranges, first = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == major
        if inside and first is None:
            first = code
        elif not inside and first is not None:
            ranges.append(f"\\U{first:08x}-\\U{code - 1:08x}")
            first = None
    return "".join(ranges)


@lru_cache(2)
def splitter(last: int = sys.maxunicode) -> re.Pattern[str]:
    """The split pattern of the byte-level vocabularies: letters, numbers, contractions, other signs, spaces.

    For texts without characters beyond ``last``; the shorter classes of the basic plane match much faster.
    """
    letters, numbers = char_class("L", last), char_class("N", last)
    return re.compile(
        f" ?[{letters}]+| ?[{numbers}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines()) if a}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.halves = lru_cache(PARTS_KEPT)(self.encode_bytes)
        self.meet = lru_cache(PARTS_KEPT)(self._meet)
        self.piece_ids = lru_cache(PIECES_KEPT)(self._piece_ids)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Plain BPE of a short window: merge the pair of lowest rank, leftmost first, until none is left."""
        if len(data) <= SCANNED_BYTES:
            return self.merge_scanning(data)
        ranks, n = self.ranks, len(data)
        ends = list(range(1, n + 1))  # part i is data[i:ends[i]]
        before = list(range(-1, n - 1))
        alive = [True] * n
        queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = ends[i]
            if not alive[i] or middle >= end or ends[middle] != end:
                continue
            alive[middle] = False
            ends[i] = end
            if end < n:
                before[end] = i
                if (rank := ranks.get(data[i:ends[end]])) is not None:
                    heapq.heappush(queue, (rank, i, ends[end]))
            if (j := before[i]) >= 0 and (rank := ranks.get(data[j:end])) is not None:
                heapq.heappush(queue, (rank, j, end))
        return tuple(ranks[data[i:ends[i]]] for i in range(n) if alive[i])

    def merge_scanning(self, data: bytes) -> tuple[int, ...]:
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < NO_RANK:
            i = pairs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NO_RANK)
        return tuple(map(self.ranks.__getitem__, parts))

    def _meet(self, left: int, right: int) -> tuple[int, ...]:
        """Encoding of two tokens' joint text: the same two tokens if they stand side by side."""
        return self.merge(self.tokens[left] + self.tokens[right])

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the concatenated texts of two encodings."""
        if not left or not right:
            return left + right
        meet, i, j = self.meet, 1, 1
        window = meet(left[-1], right[0])
        while True:
            left_stands = i >= len(left) or meet(before := left[-i - 1], window[0]) == (before, window[0])
            right_stands = j >= len(right) or meet(window[-1], after := right[j]) == (window[-1], after)
            if left_stands and right_stands:
                return left[:-i] + window + right[j:]
            i, j = (i if left_stands else 2 * i), (j if right_stands else 2 * j)
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """Encoding of one piece: itself if it is a token, else the join of its halves' encodings."""
        if (rank := self.ranks.get(data)) is not None:
            return (rank,)
        if len(data) <= LEAF_BYTES:
            return self.merge_scanning(data)
        middle = len(data) // 2
        half = self.halves if len(data) < 32 else self.encode_bytes
        return self.join(half(data[:middle]), half(data[middle:]))

    def _piece_ids(self, piece: str) -> bytes:
        return array("i", self.encode_bytes(piece.encode())).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as packed 32-bit numbers."""
        text = text or ""
        pieces = splitter(sys.maxunicode if ASTRAL.search(text) else 0xFFFF).findall(text)
        short = self.piece_ids
        return b"".join([short(p) if len(p) < 64 else self._piece_ids(p) for p in pieces])

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence, concatenated pairwise up the tree."""
        level = [b"".join(map(self.tokens.__getitem__, ids[i:i + LEAF_TOKENS])) for i in range(0, len(ids), LEAF_TOKENS)]
        while len(level) > 1:
            level = [b"".join(level[i:i + 2]) for i in range(0, len(level), 2)]
        return level[0] if level else b""


@lru_cache(2)
def encoder(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file (a few hundred kilobytes), by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, text: str = "text", ranks_path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of every whole text; a null or empty text has none."""
    table = shared_ranks(df.sparkSession, ranks_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = encoder(table.value).encode
        packed = [encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]

    return with_computed(df, text, compute, f"`{ids}` array<int>")


def decode_ids(df: DataFrame, ids: str = "token_ids", ranks_path: str | None = None, decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null."""
    table = shared_ranks(df.sparkSession, ranks_path)

    def compute(sequences: pa.Array) -> list[pa.Array]:
        decode = encoder(table.value).decode
        return [pa.array([None if s is None else decode(s) for s in lists(sequences)], pa.binary())]

    return with_computed(df, ids, compute, f"`{decoded}` binary")


def lists(sequences: pa.Array) -> Iterable[list[int] | None]:
    for s in sequences:
        yield s.values.to_numpy(zero_copy_only=False).tolist() if s.is_valid else None


def shared_ranks(spark: SparkSession, ranks_path: str | None):
    """The rank file as a broadcast: its size is the vocabulary's, not the corpus's."""
    return spark.sparkContext.broadcast(read_ranks(ranks_path))
