"""Benchmark decontamination: test phrases are looked up in an FM-index of every training shard.

A shard is one Arrow batch of documents. Words outside the benchmark's vocabulary can't be part of an
occurrence, so the index holds only runs of benchmark words that are long enough for a phrase; phrases are
found by backward search, located by sampled positions, and merged to spans of words to remove.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.fm_index import FmIndex
from panelcast.llm.frames import named, other_columns, packed, unpacked, with_computed

#: Byte of a word, lower-cased, or 0 for all that separates words: ASCII other than letters and digits.
WORD_BYTE = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FACTOR = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20
#: Benchmark text that is held in a task at once; a larger benchmark is looked up in several passes.
BLOCK_BYTES = 32 << 20


@lru_cache(4)
def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words of the texts in order, and the number of words of each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    hashes, counts, first = [], [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        cuts = ends[first:last + 1] - ends[first]
        letters = WORD_BYTE[data[ends[first]:ends[last]]]
        inside = np.concatenate(([False], letters != 0, [False]))
        fresh = np.zeros(len(letters) + 1, bool)
        fresh[cuts] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        size = 1 << max(20, int(len(letters) + 1).bit_length())
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * powers(FACTOR, size)[:len(letters)], dtype=np.uint64)))
        value = (sums[stops] - sums[starts]) * powers(pow(FACTOR, -1, 1 << 64), size)[starts]
        hashes.append(value ^ (value >> np.uint64(29)))
        counts.append(np.diff(np.searchsorted(starts, cuts)))
        first = last
    return (np.concatenate(hashes), np.concatenate(counts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


@dataclass
class Phrases:
    """Distinct word windows of a block of benchmark items."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its place plus 2
    windows: list[np.ndarray]  # one matrix of symbols for each window length
    owners: list[list[list[str]]]  # the items that hold each window

    @classmethod
    def of(cls, ids: list[str | None], texts: pa.Array, length: int) -> Phrases:
        hashes, counts = word_hashes(texts)
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        held: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, end, n in zip(ids, np.cumsum(counts).tolist(), counts.tolist(), strict=True):
            words = (symbols[end - n:end] + 2).tolist()
            size = min(length, n)
            for i in range(n - size + 1 if n else 0):
                held.setdefault(size, {}).setdefault(tuple(words[i:i + size]), set()).update([] if item is None else [item])
        return cls(vocabulary, [np.array(list(w), np.int64) for w in held.values()], [[sorted(s) for s in w.values()] for w in held.values()])


def known_runs(symbols: np.ndarray, document: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``shortest`` known words within a document: their symbols with a 1 after each run, and their places."""
    known = symbols > 0
    new = np.ones(len(symbols), bool)
    new[1:] = ~known[:-1] | (document[1:] != document[:-1])
    run = np.cumsum(new & known)
    keep = np.flatnonzero(known & (np.bincount(run[known], minlength=int(run[-1]) + 1 if len(run) else 1)[run] >= shortest)
                          if len(run) else known)
    place = np.arange(len(keep)) + np.cumsum(np.concatenate(([0], np.diff(run[keep]) != 0)))[:len(keep)]
    text = np.ones(int(place[-1]) + 2 if len(place) else 0, np.int64)
    origin = np.full(len(text), -1)
    text[place], origin[place] = symbols[keep], keep
    return text, origin


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
    """Words of each text, whether each word is inside an occurrence, and the items found by text."""
    hashes, counts = word_hashes(texts)
    document = np.repeat(np.arange(len(counts)), counts)
    hit = np.zeros(len(hashes) + 1, np.int64)
    found: dict[int, set[str]] = {}
    if len(phrases.vocabulary) and len(hashes):
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        symbols = np.where(phrases.vocabulary[at] == hashes, at + 2, 0)
        text, origin = known_runs(symbols, document, min(w.shape[1] for w in phrases.windows))
        if len(text):
            index = FmIndex(text, len(phrases.vocabulary) + 2)
            for windows, owners in zip(phrases.windows, phrases.owners, strict=True):
                low, high = index.search(windows)
                n = high - low
                rows = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                words = origin[index.locate(rows)]
                np.add.at(hit, words, 1)
                np.add.at(hit, words + windows.shape[1], -1)
                pairs = np.unique(np.stack((document[words], np.repeat(np.arange(len(n)), n))), axis=1)
                for doc, window in pairs.T.tolist():
                    found.setdefault(doc, set()).update(owners[window])
    return counts, np.cumsum(hit[:-1]) > 0, found


def mark(batch: pa.StructArray, phrases: Phrases) -> list[pa.Array]:
    """Word count, spans of words to remove and items found, merged with those of earlier passes."""
    texts, spans, items = (batch.field(i) for i in range(3))
    counts, hit, found = find_phrases(texts, phrases)
    ends = np.cumsum(counts)
    earlier = [(i, s, set(items[i].as_py())) for i, s in enumerate(spans.to_pylist()) if s]
    for i, old, names in earlier:
        for s in old:
            hit[ends[i] - counts[i] + s["start"]:ends[i] - counts[i] + s["end"]] = True
        found.setdefault(i, set()).update(names)
    out_spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for i in np.unique(np.repeat(np.arange(len(counts)), counts)[hit]).tolist():
        own = np.diff(np.concatenate(([0], hit[ends[i] - counts[i]:ends[i]].astype(np.int8), [0])))
        out_spans[i] = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist(), strict=True)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(counts, pa.int64()), pa.array(out_spans, kind),
            pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))]


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                       item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word ranges, end exclusive, merged) and ``hit_items`` (sorted ids as text).

    A window is ``window`` consecutive words of an item; an item of fewer words is one window. Words are runs
    of letters, digits and non-ASCII characters, A-Z lower-cased. Null texts have no words; an item without id
    marks words but names no item; repeated items count once. The benchmark is held in blocks of about
    ``block_bytes``: each further block is one more pass over the documents.
    """
    names = ("n_words", "hit_spans", "hit_items")
    marked = df.select(*map(named, other_columns(df, *names)), F.lit(None).cast("array<struct<start:int,end:int>>").alias("hit_spans"),
                       F.lit(None).cast("array<string>").alias("hit_items"))
    items = benchmark.select(named(item_id).cast("string").alias("item"), named(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = df.sparkSession.sparkContext.broadcast(Phrases.of([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), window))
        source = marked.select(*map(named, other_columns(marked, *names)), F.struct(named(text), "hit_spans", "hit_items").alias("text and hits"))
        marked = with_computed(source, "text and hits", lambda batch, p=phrases: mark(batch, p.value),
                               "n_words long, hit_spans array<struct<start:int,end:int>>, hit_items array<string>").drop("text and hits")
    return marked


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    """The text without the given word ranges."""
    words = [m.span() for m in WORD.finditer(text)]
    out, last = [], 0
    for s in spans:
        out.append(text[last:words[s["start"]][0]])
        last = words[s["end"] - 1][1]
    return "".join([*out, text[last:]])


def remove_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """The rows with all benchmark passages cut out of their texts; other rows and columns stay as they are."""
    found = find_contamination(packed(df, text), benchmark, text, window)

    def compute(batch: pa.StructArray) -> list[pa.Array]:
        texts, spans = batch.field(0), batch.field(1).to_pylist()
        return [pa.array([cut_words(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans, strict=True)], pa.string())]

    source = found.select("row", F.struct(named(text), "hit_spans").alias("text and hits"))
    return unpacked(with_computed(source, "text and hits", compute, f"`{text}` string"), df.columns, text)
