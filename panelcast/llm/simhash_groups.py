"""SimHash near-duplicate groups through a multi-index over the fingerprints' segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.frames import named, other_columns, with_computed
from panelcast.session import cut_lineage

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number.

    Only A-Z are lower-cased and only ASCII white space separates words. A bit is set if it is set in over
    half of the shingle hashes (XXH64, seed 42), repeats included. Fewer words than a shingle: the whole
    sequence is one shingle. No word, or null: zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)]
    block = np.array(hashes, "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(block), 65_536):  # bounds the unpacked bits of very long texts
        counts += np.unpackbits(block[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(block), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) of every row's text."""
    compute = lambda texts: [pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())]
    return with_computed(df, text, compute, "fingerprint long")


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 2, segments: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` (0 or 2) differing bits.

    Every fingerprint is entered under each value of the Hamming ball of radius one around each of its
    segments. Two fingerprints two bits apart then share a value: the changed bits lie in one segment or in
    two, and changing one of them on either side meets in between. The untouched segments stay part of the key, so a key
    holds at most 65 fingerprints however many near copies share a segment. Neighbours under a key are
    linked in a chain after their complete distance is verified.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    width = BITS // segments
    balls = [[1 << (s * width + i) for i in range(width)] for s in range(segments)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    flips = [0, *(signed(m) for ball in balls for m in ball)] if max_distance else [0]
    entered = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.lit(flips).cast("array<bigint>")).alias("flip"))
    entered = entered.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"))
    previous = F.lag("fingerprint").over(Window.partitionBy("key").orderBy("fingerprint"))
    met = entered.select(F.col("fingerprint").alias("a"), previous.alias("b")).where("b IS NOT NULL")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def simhash_groups(df: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    Rows link if their fingerprints differ in at most ``max_distance`` bits; rows without words share the
    fingerprint zero. Repeated rows share a component. A component without any id has a null one. Other
    columns pass through, except the text and those named like the results; an empty table stays empty.
    """
    kept = other_columns(df, "fingerprint", "component_id", text)
    rows = df.select(F.struct(*map(named, kept)).alias("row"), named(id_column).alias("id"), named(text).alias("text"))
    marked = cut_lineage(with_fingerprints(rows, "text", shingle).drop("text"))
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(linked_fingerprints(classes, max_distance))
    joined = classes.join(components, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(
        *[F.col("row")[c].alias(c) for c in kept], F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
