"""Exact removal of byte strings that occur earlier in the corpus, by suffix arrays over content-addressed shards.

Every window of ``length`` bytes has an anchor, the smallest hash of the shorter strings inside it, so equal
windows have equal anchors wherever they stand. Stretches of text whose anchor occurs once can't hold a repeat.
Where all stretches of an anchor have the same bytes, by their digest, all but the earliest go at once. Only the
others, such as the edges of shared passages, send their text to shards, dealt by anchor. A shard's suffix array,
made by induced sorting, brings equal windows together, and all but the earliest are removed from their documents.
An anchor with more text than a shard holds is dealt to several shards; what is first in one of them is then
compared across them, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import FACTOR, powers
from panelcast.llm.frames import named, other_columns, with_computed
from panelcast.llm.induced_sorting import common_prefix_at_least, suffix_array
from panelcast.session import cut_lineage, scratch_folder

#: Windows share an anchor over so many positions; the anchors' strings are the window length less this, plus one.
REACH = 64
SHARD_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
#: The marks of repeated anchors take two to the power of this many 64-bit words.
MARK_WORDS = 21
STRETCH = "key long, doc long, anchor long, start int, windows int, twice boolean, digest long"
Piece = tuple[int, int, int, bytes, int, bool, bool]
Found = tuple[int, int, int, int, bytes | None]
SPANS = "array<struct<start:int,end:int>>"


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    span = 1 << max(16, len(data).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(FACTOR, span)[:len(data)], dtype=np.uint64)))
    hashes = (sums[size:] - sums[:-size]) * powers(pow(FACTOR, -1, 1 << 64), span)[:len(data) - size + 1]
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


class Stretches(NamedTuple):
    """Stretches of windows with the same anchor: their text, the anchor, the first window's byte position and their number.

    ``twice`` tells that the anchor's string stands twice within its reach, so that a stretch can repeat itself.
    """

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    twice: np.ndarray


def anchored_stretches(texts: list[bytes], length: int) -> Stretches:
    """The stretches of all texts, worked out over their joint bytes; no window crosses texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return Stretches(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    grams = least = string_hashes(data, length - REACH + 1)
    steps = [1 << k for k in range(REACH.bit_length() - 1)]
    for step in steps:
        least = np.minimum(least[:-step], least[step:])
    chosen = np.pad(least, REACH - 1)  # for each string, the greatest anchor of the windows that hold it
    for step in steps:
        chosen = np.maximum(chosen[:-step], chosen[step:])
    anchors = np.flatnonzero(chosen == grams)
    close = (np.diff(anchors) <= REACH) & (grams[anchors[1:]] == grams[anchors[:-1]])
    long = sizes >= length
    edges = np.zeros(len(least) + 1, np.int8)
    edges[(ends - sizes)[long]] += 1
    edges[(ends - length + 1)[long]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    runs = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))))
    counts = np.diff(np.append(runs, len(least)))[inside[runs]]
    runs = runs[inside[runs]]
    text = np.searchsorted(ends, runs, "right")
    return Stretches(text, least[runs].view(np.int64), runs - (ends - sizes)[text], counts, np.isin(least[runs], grams[anchors[1:][close]]))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with the bytes of their first column, at most ``SLICE_BYTES`` at a time unless one text is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            limit = SLICE_BYTES + (ends[start - 1] if start else 0)
            size = max(1, int(np.searchsorted(ends, limit, "right")) - start)
            rows = batch.slice(start, size)
            yield rows, rows.column(0).cast(pa.binary()).to_pylist()
            start += size


def anchors_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchor of every stretch, twice if the stretch can repeat itself."""
    for _, texts in slices(batches):
        found = anchored_stretches(texts, length)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((found.anchor, found.anchor[found.twice])))], names=["anchor"])


def marked(anchors: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each anchor's bit is set: true for all that were marked, and for few others while marks are sparse."""
    anchors = anchors.view(np.uint64)
    return (marks[anchors >> np.uint64(64 - MARK_WORDS)] >> (anchors & np.uint64(63))) & np.uint64(1) > 0


def shared_marks(anchors: DataFrame) -> np.ndarray:
    """One bit for each anchor, in 16 MB whatever the number of anchors, merged by Spark."""
    word = F.shiftrightunsigned("anchor", 64 - MARK_WORDS).alias("word")
    words = anchors.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, int(anchor & 63)))").alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_WORDS, np.uint64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return marks


def in_columns(rows: Sequence[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)], names=list(columns))


def spans_of(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def with_common_windows(pieces: dict[bytes, tuple[int, int, int]], length: int) -> Iterator[tuple[bytes, tuple[int, int, int]]]:
    """The pieces that have a window whose hash comes again in any of them; the others need no sorting."""
    sizes = np.array([len(data) for data in pieces])
    ends = np.cumsum(sizes)
    hashes = string_hashes(np.frombuffer(b"".join(pieces), np.uint8), length)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(hashes)]
    whole = np.arange(len(hashes)) + length <= ends[owner]
    hashes, owner = hashes[whole], owner[whole]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    common = np.zeros(len(sizes), bool)
    common[owner[order[1:][same]]] = common[owner[order[:-1][same]]] = True
    return (piece for piece, kept in zip(pieces.items(), common.tolist(), strict=True) if kept)


def repeats_in_shard(pieces: list[Piece], length: int) -> Iterator[Found]:
    """Row key, byte range and document of every window run that also starts earlier.

    A piece is a document's id, a start, the row's key, the bytes, their anchor, whether they may repeat
    themselves and whether other shards hold pieces of that anchor. Equal pieces are compared as one; where all
    pieces of an anchor are equal, that settles it. Windows that other shards may hold too follow one by one, with
    a digest of their bytes, unless they start earlier in this shard.
    """
    first: dict[bytes, tuple[int, int, int]] = {}
    kinds: dict[int, list[bytes]] = {}
    alone, spread = set(), set()
    for doc, start, key, data, anchor, twice, split in sorted(pieces, key=lambda p: p[:3]):
        if data not in first:
            first[data] = (doc, start, key)
            kinds.setdefault(anchor, []).append(data)
            if split:
                spread.add(data)
            elif not twice:
                alone.add(data)
        elif first[data] != (doc, start, key):
            yield key, start, start + len(data), doc, None
    for same_anchor in kinds.values():
        if len(same_anchor) == 1 and same_anchor[0] in alone:
            del first[same_anchor[0]]
    if not first:
        return
    first = {data: place for data, place in first.items() if data in spread} | dict(with_common_windows(first, length))
    first = dict(sorted(first.items(), key=lambda piece: piece[1]))
    if not first:
        return
    text = np.frombuffer(b"".join([*first, b"\1"]), np.uint8)
    sizes = np.array([len(d) for d in first])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(piece)) - begins[piece]
    valid = np.flatnonzero(within <= sizes[piece] - length)
    order, same = common_prefix_at_least(text, suffix_array(text, length), valid, length)
    group = np.cumsum(~same)
    # Pieces are in order of document and start, but may overlap within a document.
    docs, starts = np.array([(d, s) for d, s, _ in first.values()], np.int64).T
    place = starts[piece[order]] + within[order]
    ranked = np.lexsort((place, docs[piece[order]], group))
    again = np.concatenate(([False], group[ranked][1:] == group[ranked][:-1]))
    repeated = np.zeros(len(text), bool)
    repeated[order[ranked[again]]] = True
    for (data, (doc, start, key)), begin, size in zip(first.items(), begins.tolist(), sizes.tolist(), strict=True):
        for a, b in spans_of(repeated[begin:begin + size]):
            yield key, start + a, start + b + length - 1, doc, None
        if data in spread:
            for a in np.flatnonzero(~repeated[begin:begin + size - length + 1]).tolist():
                yield key, start + a, start + a + length, doc, xxhash.xxh3_128_digest(data[a:a + length])


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Add ``removed_spans`` (byte ranges, merged) and ``kept`` (the remaining bytes) to every row.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a row of smaller id, or
    further ahead in the same text. Null texts count as empty, null ids come first, and repeated rows of one
    document count as one. The text and columns named like the results are left out.
    """
    if length < REACH + 8:
        raise ValueError(f"length must be at least {REACH + 8}")
    kept = other_columns(df, "removed_spans", "kept", text)
    rows = df.select(F.struct(*map(named, kept)).alias("row"), F.xxhash64(named(id_column), named(text)).alias("key"),
                     F.coalesce(named(id_column).cast("long"), F.lit(-(2**63))).alias("doc"), named(text).alias("text"))
    texts = rows.select(F.coalesce("text", F.lit("")).alias("text"), "key", "doc")
    anchors = texts.select("text").mapInArrow(lambda batches: anchors_of(batches, length), "anchor long")
    marks = df.sparkSession.sparkContext.broadcast(shared_marks(anchors.groupBy("anchor").count().where("count > 1")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches whose anchor is marked, with a digest of their bytes."""
        for rows, texts in slices(batches):
            found = anchored_stretches(texts, length)
            kept = marked(found.anchor, marks.value)
            text, anchor, start, windows, twice = (column[kept] for column in found)
            cuts = zip(text.tolist(), start.tolist(), (start + windows + length - 1).tolist(), strict=True)
            digests = np.array([xxhash.xxh3_64_intdigest(texts[i][a:b]) for i, a, b in cuts], np.uint64)
            key, doc = (rows.column(i).to_numpy()[text] for i in (1, 2))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                key, doc, anchor, start.astype(np.int32), windows.astype(np.int32), twice, digests.view(np.int64))], names=[field.split()[0] for field in STRETCH.split(", ")])

    stretches = texts.mapInArrow(describe, STRETCH)
    place = F.struct("doc", "start", "key")
    kinds = stretches.groupBy("anchor").agg(
        F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"), F.min(place).alias("first"),
        ((F.min("digest") == F.max("digest")) & ~F.bool_or("twice")).alias("equal"),
        (F.sum(F.col("windows") + length - 1) / SHARD_BYTES + 1).cast("int").alias("shards")).where("n > 1").drop("n")
    known = stretches.drop("digest").join(kinds, "anchor")
    held = known.where(~F.col("equal") | (place != F.col("first"))).select("key", "equal", "start", "anchor", "windows", "twice", "shards")
    # Parquet takes a fraction of a checkpoint's space here, as these rows are many and small.
    folder = scratch_folder(df.sparkSession, "stretches")
    held.write.parquet(folder)
    held = df.sparkSession.read.schema(held.schema).parquet(folder)
    settled = held.where("equal").select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    suspects = held.where("NOT equal").groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "windows", "twice", "shards")).alias("stretches"))

    columns = {"anchor": pa.int64(), "doc": pa.int64(), "start": pa.int32(), "key": pa.int64(), "piece": pa.binary(), "twice": pa.bool_(), "split": pa.bool_(), "shard": pa.int32()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                key, doc, value, found = (column[row].as_py() for column in batch.columns)
                data = value.encode()
                for s in found:
                    start, shards = s["start"], s["shards"]
                    piece = data[start:start + s["windows"] + length - 1]
                    held.append((s["anchor"], doc, start, key, piece, s["twice"], shards > 1, (key + start) % shards))
                    size += len(piece)
                if size > SLICE_BYTES:
                    yield in_columns(held, columns)
                    held, size = [], 0
        if held:
            yield in_columns(held, columns)

    pieces = rows.select("key", "doc", "text").join(suspects, "key").mapInArrow(cut, "anchor long, doc long, start int, key long, piece binary, twice boolean, split boolean, shard int")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(held: list[Piece]) -> Iterator[pa.RecordBatch]:
            for some in batched(repeats_in_shard(held, length), 50_000):
                yield in_columns(some, {"key": pa.int64(), "start": pa.int32(), "end": pa.int32(), "doc": pa.int64(), "window": pa.binary()})

        held: list[Piece] = []
        size = 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, same in groupby(rows, key=lambda r: (r[0], r[7])):
            more = [(doc, start, key, piece, anchor, twice, split) for anchor, doc, start, key, piece, twice, split, _ in same]
            grown = sum(len(p[3]) for p in more)
            if held and size + grown > SHARD_BYTES:
                yield from found(held)
                held, size = [], 0
            held += more
            size += grown
        yield from found(held)

    dealt = pieces.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    found = cut_lineage(dealt.mapInArrow(search, "key long, start int, end int, doc long, window binary"))
    # A window comes at most once from each shard, so none has many rows here.
    earlier = F.lag("key").over(Window.partitionBy("window").orderBy("doc", "start", "key"))
    again = found.where("window IS NOT NULL").select("key", "start", "end", earlier.alias("earlier")).where("earlier IS NOT NULL")
    ranges = settled.union(found.where("window IS NULL").select("key", "start", "end")).union(again.select("key", "start", "end"))
    by_row = ranges.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def finish(batch: pa.StructArray) -> list[pa.Array]:
        spans, rest = [], []
        for value, found in zip(batch.field(0).to_pylist(), batch.field(1).to_pylist(), strict=True):
            data, merged = (value or "").encode(), []
            for s in found or ():
                if merged and s["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(s)
            cuts = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
            spans.append(merged)
            rest.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        return [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(rest, pa.binary())]

    joined = rows.join(by_row, "key", "left").select("row", F.struct("text", "ranges").alias("text and ranges"))
    done = with_computed(joined, "text and ranges", finish, f"removed_spans {SPANS}, kept binary").drop("text and ranges")
    return done.select(*[F.col("row")[c].alias(c) for c in kept], "removed_spans", "kept")
