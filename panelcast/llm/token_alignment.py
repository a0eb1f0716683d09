"""Which tokens of two tokenizers stand for the same text.

Both token sequences of a text are merged by their byte ends. The merge runs in lockstep: one NumPy vector holds
the place of every lane in both sequences, each step moves all lanes on by a token, and lanes that are done leave
the vector. Where both sequences end a token at the same byte, the text is cut; tokens between two cuts form a
group and are linked with each other. A lane covers a stretch of ``LANE_TOKENS`` tokens, so that one long text
takes no more steps than many short ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from panelcast.llm.frames import named, other_columns
from panelcast.llm.token_counts import ID_BYTES, WordTokens, shared_definition
from panelcast.session import ensure_checkpoint_dir

LANE_TOKENS = 64
#: Text bytes and rows aligned at a time, which bounds a task's arrays; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2000
#: Bits of a pair's number that hold the id of the second tokenizer's token.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, token_groups string,"
           "block long, linked binary, block_pairs array<long>, block_texts array<int>")


class Tokens(NamedTuple):
    """Tokens of a block of texts: all ids in a row, and where each text's tokens begin (one more than texts)."""

    ids: np.ndarray
    starts: np.ndarray

    def only(self, texts: np.ndarray) -> Tokens:
        """The same block with no tokens for texts that are not in the mask."""
        sizes = np.diff(self.starts)
        return Tokens(self.ids[np.repeat(texts, sizes)], offsets(sizes * texts))


class TokenTable:
    """What the tokens of one tokenizer stand for, and their ids as decimal text."""

    def __init__(self, entries: list[bytes]):
        self.bytes = pa.array(entries, pa.binary())
        self.sizes = np.array([len(e) for e in entries], np.int64)

    def joined(self, tokens: Tokens) -> pa.Array:
        """Bytes of each text's tokens, concatenated."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(tokens.starts, pa.int32()), self.bytes.take(pa.array(tokens.ids))), b"")


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.words = WordTokens(definition)
        self.pieces = SentencePieceProcessor(model_proto=model)
        own = self.words.token_bytes
        self.a = TokenTable([own.get(i, b"") for i in range(max(own) + 1)])
        self.b = TokenTable([self.piece_bytes(i) for i in range(self.pieces.vocab_size())])

    def piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def read(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of every text by both. A text stands after one space; B puts it there itself."""
        of_a = [self.words.of(" " + t) if t else b"" for t in texts]
        of_b = self.pieces.encode(texts, num_threads=1)
        starts_a, starts_b = (offsets(np.fromiter(map(len, ids), np.int64, len(texts))) for ids in (of_a, of_b))
        return (Tokens(np.frombuffer(b"".join(of_a), np.int32), starts_a // ID_BYTES),
                Tokens(np.fromiter(chain.from_iterable(of_b), np.int32, int(starts_b[-1])), starts_b))


def offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of A and of B tokens before each byte at which both end one, in text order.

    The ends ascend strictly over the whole block, whose texts follow each other, and both have the same last end.
    """
    at_a = np.arange(0, len(ends_a), LANE_TOKENS)
    stop_a = np.minimum(at_a + LANE_TOKENS, len(ends_a))
    bounds = np.searchsorted(ends_b, ends_a[stop_a - 1], "right")  # B tokens that end within the lane
    at_b, stop_b = np.concatenate([[0], bounds[:-1]])[:len(at_a)], bounds
    cuts = []
    while True:
        open_lanes = (at_a < stop_a) & (at_b < stop_b)
        if not open_lanes.all():
            at_a, stop_a, at_b, stop_b = (v[open_lanes] for v in (at_a, stop_a, at_b, stop_b))
        if not len(at_a):
            break
        a, b = ends_a[at_a], ends_b[at_b]
        at_a, at_b = at_a + (a <= b), at_b + (b <= a)
        cuts.append(np.stack([at_a, at_b])[:, a == b])
    found = np.concatenate(cuts, 1) if cuts else np.zeros((2, 0), np.int64)
    found.sort(1)  # both counts grow together, so sorting them apart keeps the pairs
    return found[0], found[1]


def tallied(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and how often (or with what total weight) each occurs."""
    order = np.argsort(keys, kind="stable")  # keys begin with a text's or group's number, so they are nearly sorted
    keys = keys[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    if weights is None:
        return keys[firsts], np.diff(np.append(firsts, len(keys)))
    return keys[firsts], np.diff(offsets(weights[order])[np.append(firsts, len(keys))])


def linked_ids(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Texts, pair numbers and link counts of the id pairs that each text links, pairs of one text side by side."""
    of_a, times_a = tallied(group_a << ID_BITS | a)
    of_b, times_b = tallied(group_b << ID_BITS | b)
    groups, in_b = of_a >> ID_BITS, of_b >> ID_BITS
    first_b = np.searchsorted(in_b, groups)
    partners = np.searchsorted(in_b, groups, "right") - first_b
    left = np.repeat(np.arange(len(of_a)), partners)
    right = np.arange(len(left)) - np.repeat(offsets(partners)[:-1] - first_b, partners)
    pairs = (of_a[left] & ID_MASK) << ID_BITS | of_b[right] & ID_MASK
    keys, links = tallied(text_of[groups[left]] << 2 * ID_BITS | pairs, times_a[left] * times_b[right])
    return keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1, links


def short_numbers(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Lists of numbers as bytes, seven bits each, the lowest first; the top bit says that the number goes on."""
    sizes = 1 + sum((values >> 7 * i > 0).astype(np.int64) for i in range(1, 5))
    ends = offsets(sizes)
    coded = np.zeros(ends[-1], np.uint8)
    for i in range(5):
        here = np.flatnonzero(sizes > i)
        coded[ends[here] + i] = values[here] >> 7 * i & 127 | (sizes[here] > i + 1) << 7
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends[starts].astype(np.int32)), pa.py_buffer(coded)])


def read_numbers(coded: np.ndarray) -> np.ndarray:
    """The numbers that ``short_numbers`` wrote, for all lists in a row."""
    ends = np.flatnonzero(coded < 128)
    starts = np.append(0, ends + 1)[:-1]
    values = np.zeros(len(ends), np.int64)
    for i in range(5):
        here = np.flatnonzero(starts + i <= ends)
        values[here] |= (coded[starts[here] + i] & 127).astype(np.int64) << 7 * i
    return values


@lru_cache(1)
def written_ids(n_a: int, n_b: int) -> pa.Array:
    """Ids of A followed by a comma, of A by a bar, of B by a comma, of B by a semicolon."""
    return pa.array([f"{i}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for sign in signs for i in range(n)])


def written_groups(a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray, n_a: int, n_b: int) -> pa.Array:
    """Groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[cut_a - 1] = last_b[cut_b - 1] = 1
    sizes_a, sizes_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    # A group's A tokens stand after all earlier B tokens, its B tokens after its own A tokens.
    codes[np.arange(len(a.ids)) + np.repeat(cut_b - sizes_b, sizes_a)] = a.ids + last_a * n_a
    codes[np.arange(len(b.ids)) + np.repeat(cut_a, sizes_b)] = b.ids + last_b * n_b + 2 * n_a
    texts = pa.ListArray.from_arrays(pa.array(a.starts + b.starts, pa.int32()), written_ids(n_a, n_b).take(pa.array(codes)))
    return pc.utf8_rtrim(pc.binary_join(texts, ""), characters=";")


def align_block(tools: Tokenizers, texts: pa.Array, block: int) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for a block of texts."""
    values = [t or "" for t in texts.to_pylist()]
    a, b = tools.read(values)
    spaced = pa.array([(" " + t).encode() if t else b"" for t in values], pa.binary())
    whole = pc.and_(pc.equal(tools.a.joined(a), spaced), pc.equal(tools.b.joined(b), spaced)).to_numpy(zero_copy_only=False)
    a, b = a.only(whole), b.only(whole)
    cut_a, cut_b = common_ends(np.cumsum(tools.a.sizes[a.ids]), np.cumsum(tools.b.sizes[b.ids]))
    text_of = np.searchsorted(a.starts, cut_a - 1, "right") - 1
    sizes_a, sizes_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    groups = np.arange(len(cut_a))
    owner, number, links = linked_ids(a.ids, b.ids, np.repeat(groups, sizes_a), np.repeat(groups, sizes_b), text_of)
    known, place, texts_with = np.unique(number, return_inverse=True, return_counts=True)
    per_text = lambda of, weights=None: np.bincount(of, weights, len(values)).astype(np.int64)
    begins = np.searchsorted(owner, np.arange(len(values) + 1))
    steps = np.diff(place, prepend=0)
    firsts = begins[:-1][np.diff(begins) > 0]
    steps[firsts] = place[firsts]
    of_block = lambda v, kind: pa.array([v, *[None] * (len(values) - 1)], pa.list_(kind))
    return [pa.array(np.diff(a.starts)), pa.array(np.diff(b.starts)), pa.array(per_text(text_of)), pa.array(per_text(text_of, sizes_a * sizes_b)),
            written_groups(a, b, cut_a, cut_b, len(tools.a.sizes), len(tools.b.sizes)), pa.array(np.full(len(values), block)),
            short_numbers(np.stack([steps, links], 1).ravel(), 2 * begins), of_block(known, pa.int64()), of_block(texts_with, pa.int32())]


def blocks(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch with at most ``BLOCK_ROWS`` rows, and more than ``BLOCK_BYTES`` of text only in a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        limit = BLOCK_BYTES + (ends[start - 1] if start else 0)
        size = max(1, min(BLOCK_ROWS, int(np.searchsorted(ends, limit, "right")) - start))
        yield batch.slice(start, size), texts.slice(start, size)
        start += size


@lru_cache(1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    return Tokenizers(definition, model)


def align_tokens(df: DataFrame, text: str = "text", tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Add the alignment of every whole text: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``token_groups``.

    ``token_groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers. A null or empty text,
    or one that a tokenizer changes, has no tokens. Rows are aligned one by one, so repeated rows stay; input columns
    named like a result are replaced, all others stay.

    The remaining columns are for ``weigh_links``: a ``block``'s first row lists the id pairs linked in it
    (``block_pairs``) and how many of its texts link each (``block_texts``); ``linked`` gives each text's pairs as
    ascending places in that list, written as steps, and the number of links after each.
    """
    spark = df.sparkSession
    shared = shared_definition(spark, tokenizer_path)
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared_model = spark.sparkContext.broadcast(file.read())
    added = T.StructType.fromDDL(ALIGNED)
    kept = other_columns(df, *added.names)
    schema = T.StructType([f for f in df.schema if f.name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(shared.value, shared_model.value)
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for rows, texts in blocks(batch, batch.column(len(kept))):
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *align_block(tools, texts, next(numbers))], names=schema.names)

    return df.select(*map(named, kept), named(text).alias("aligned text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many texts link each pair of ids: ``a_id``, ``b_id``, ``n_texts``, and whether none of the A id's pairs has more (``best``)."""
    listed = aligned.where("block_pairs is not null").select(F.explode(F.arrays_zip("block_pairs", "block_texts")).alias("p"))
    totals = listed.groupBy(F.col("p.block_pairs").alias("pair")).agg(F.sum("p.block_texts").alias("n_texts"))
    totals = totals.withColumn("a_id", F.shiftright("pair", ID_BITS).cast("int"))
    most = totals.groupBy("a_id").agg(F.max("n_texts").alias("most"))
    return totals.join(most, "a_id").select(
        "a_id", F.col("pair").bitwiseAND(ID_MASK).cast("int").alias("b_id"), "n_texts", (F.col("n_texts") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace the block columns of ``align_tokens`` by how usual each text's links are in all texts.

    ``n_best`` counts the links whose pair is linked in as many texts as any pair of the same A id, and ``count_sum``
    adds up the number of texts over all links. The alignment is written to the shared checkpoint folder once. Pairs
    are counted and looked up by block, not by text, so even a pair in every text is one row a block.
    """
    spark = aligned.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    aligned.write.parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)
    counts = pair_counts(stored).select((F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")).alias("pair"), "n_texts", "best")
    places = stored.where("block_pairs is not null").select(F.col("block").alias("of_block"), F.posexplode("block_pairs").alias("place", "pair"))
    known = places.join(counts, "pair").select("of_block", "place", "n_texts", "best")
    kept = other_columns(aligned, "linked", "block_pairs", "block_texts", "block", "n_best", "count_sum")
    schema = T.StructType([f for f in aligned.schema if f.name in kept] + T.StructType.fromDDL("n_best long, count_sum long").fields)

    def weigh(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        usual, best = np.zeros((2, len(place)), np.int64)
        usual[place], best[place] = pairs.column("n_texts").to_numpy(), pairs.column("best").to_numpy()
        linked = texts.column("linked").to_pylist()
        coded = np.frombuffer(b"".join(linked), np.uint8)
        steps, links = read_numbers(coded).reshape(-1, 2).T
        ends = offsets(coded < 128)[offsets(np.array([len(c) for c in linked]))] // 2  # pairs up to each text
        reached = offsets(steps)
        found = reached[1:] - np.repeat(reached[ends[:-1]], np.diff(ends))
        summed = lambda v: pa.array(np.diff(offsets(v * links)[ends]))
        return pa.Table.from_arrays([*map(texts.column, kept), summed(best[found]), summed(usual[found])], names=schema.names)

    rows = stored.select(*map(named, kept), "block", "linked")
    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(weigh, schema)
