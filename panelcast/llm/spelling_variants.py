"""Groups spelling variants of words: rare forms lead to a frequent word that differs by one letter.

All words form a trie, their reversals a second one. A node has a number, worked out on the way down from its
parent's number and the letter, so that every task gives a node the same number without seeing the others. A word
with one letter skipped is then a pair of numbers: the node before the gap in the first trie, and the node after it
in the second. Words that differ in one letter share such a pair, and a word with one letter more shares it with
the shorter word cut at the same place. A pair is shared by one word for each letter of the alphabet at most, and
by the shorter word, so no key of the join is ever large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Two independent numberings make up a node's 128-bit number.
SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Letters of words that are numbered at a time; a longer word is taken alone.
SLICE_LETTERS = 200_000
NODE_PAIRS = "prefix long, prefix_low long, suffix long, suffix_low long, skips boolean, counts boolean, number long, n long"


def runs_of_letters(text: Column, at_least: int) -> Column:
    """Maximal runs of Latin letters with at least so many of them, A to Z in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{at_least},}})"), 1)
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda run: F.translate(run, UPPER, UPPER.lower()))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, without short and rare ones."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def child_numbers(parents: np.ndarray, letters: np.ndarray, seed: int) -> np.ndarray:
    """Numbers of the nodes that the letters lead to: a 64-bit mix of parent and letter."""
    x = (parents + np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9) + letters.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def walk(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int, seed: int) -> np.ndarray:
    """Number of the node before each letter and after the last, for all words at once, a letter further each time.

    A word of n letters takes n + 1 places from its start plus its position. ``step`` -1 walks from the last letter.
    """
    nodes = np.zeros(len(letters) + len(sizes), np.uint64)
    first = starts + np.arange(len(sizes))
    here = first if step == 1 else first + sizes
    order = np.argsort(-sizes, kind="stable")  # longer words first, so that those still walking are a prefix
    lasting = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    at = np.zeros(len(sizes), np.uint64)
    for depth, n in enumerate(lasting):
        on = order[:n]
        letter = starts[on] + (depth if step == 1 else sizes[on] - 1 - depth)
        at[on] = child_numbers(at[on], letters[letter], seed)
        nodes[here[on] + step * (depth + 1)] = at[on]
    return nodes


def node_pairs(words: pa.Array, numbers: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The columns of ``NODE_PAIRS``: every word at every gap between letters, and with every letter skipped."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(sizes) - sizes
    before = [walk(letters, starts, sizes, 1, seed) for seed in SEEDS]
    after = [walk(letters, starts, sizes, -1, seed) for seed in SEEDS]
    gaps = np.arange(len(letters) + len(sizes))
    skips = np.delete(gaps, starts + np.arange(len(sizes)) + sizes)  # all but the gap after the last letter
    keys = [np.concatenate([nodes[gaps], nodes[skips + shift]]).view(np.int64) for nodes, shift in ((*((b, 0) for b in before), *((a, 1) for a in after)))]
    # Skipping any letter of "ee" gives the same word, so only the first of a run counts for the shorter word.
    new = np.ones(len(letters), bool)
    new[1:] = letters[1:] != letters[:-1]
    new[starts] = True
    spread = lambda v: np.concatenate([np.repeat(v, sizes + 1), np.repeat(v, sizes)])
    is_skip = np.arange(len(gaps) + len(skips)) >= len(gaps)
    return [*keys, is_skip, np.concatenate([np.zeros(len(gaps), bool), new]), spread(numbers), spread(counts)]


def pairs_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in NODE_PAIRS.split(", ")]
    for batch in batches:
        words, numbers, counts = batch.columns
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(words):
            limit = SLICE_LETTERS + (ends[start - 1] if start else 0)
            size = max(1, int(np.searchsorted(ends, limit, "right")) - start)
            columns = node_pairs(words.slice(start, size), numbers.slice(start, size).to_numpy(), counts.slice(start, size).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
            start += size


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near one: ``number``, ``n_near`` and ``best``, its near word of largest ``n``, the first among equals.

    ``words`` has ``word``, ``number`` (ascending in the order of words) and ``n``.
    """
    pairs = words.select("word", "number", "n").mapInArrow(pairs_of_words, NODE_PAIRS)
    member = F.struct("n", (-F.col("number")).alias("place"))
    shared = pairs.groupBy("prefix", "prefix_low", "suffix", "suffix_low").agg(
        F.collect_list(F.when(F.col("skips"), F.struct("n", (-F.col("number")).alias("place"), "counts"))).alias("longer"),
        F.max(F.when(~F.col("skips"), member)).alias("shorter"))
    shared = shared.where((F.size("longer") > 1) | (F.col("shorter").isNotNull() & (F.size("longer") > 0)))
    plain = lambda m: F.struct(m["n"].alias("n"), m["place"].alias("place"))
    ranked = F.reverse(F.array_sort(F.transform("longer", plain)))
    dropped = F.filter("longer", lambda m: m["counts"])
    whole = shared.select("longer", "shorter", ranked.alias("ranked"), dropped.alias("dropped"))
    one_letter_more = whole.where("shorter is not null and size(dropped) > 0").select(
        F.col("shorter.place").alias("place"), F.size("dropped").alias("near"), F.array_max(F.transform("dropped", plain)).alias("best"))
    members = whole.select(F.explode("longer").alias("m"), "shorter", "ranked")
    other = F.when(F.col("ranked")[0]["place"] == F.col("m.place"), F.get("ranked", F.lit(1))).otherwise(F.col("ranked")[0])
    cut = F.when(F.col("m.counts"), F.col("shorter"))
    same_length = members.select(
        F.col("m.place").alias("place"), (F.size("ranked") - 1 + cut.isNotNull().cast("int")).alias("near"), F.greatest(other, cut).alias("best"))
    found = same_length.where("near > 0").union(one_letter_more)
    return found.groupBy((-F.col("place")).alias("number")).agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """Last number that each ``number`` leads to by ``form``, doubling the reach of every link until none moves.

    A form is several times as frequent as its word, so chains are as short as a logarithm of the counts.
    """
    reach = cut_lineage(forms.where("form is not null").select("number", F.col("form").alias("root")))
    while True:
        step = reach.select(F.col("number").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(reach.join(step, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.select("number", "root")
        reach = longer.select("number", "root")


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Near words and usual form of every word in ``words`` (distinct ``word``, count ``n``).

    Words are near if one inserted, deleted or replaced letter turns one into the other. A word's ``form`` is its most
    frequent near word (of equals the first in code-point order) if that is at least ``factor`` times as frequent, else
    null; ``root`` is the last word that forms lead to, the word itself without one. Also returned: ``n``, ``n_near``
    (0 without near words) and ``form_n``. Null words are left out; an empty table gives an empty result; repeated
    words are merged and their counts added.
    """
    distinct = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    numbered = cut_lineage(distinct.orderBy("word").withColumn("number", F.monotonically_increasing_id()))
    near = near_words(numbered)
    usual = F.col("best.n") >= factor * F.col("n")
    forms = cut_lineage(numbered.join(near, "number", "left").select(
        "word", "number", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.place")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")))
    text = numbered.select("number", "word")
    leading = forms.select("number", "form").join(follow_forms(forms), "number")
    leading = leading.join(text.toDF("form", "form_word"), "form").join(text.toDF("root", "root_word"), "root")
    return forms.join(leading.select("number", "form_word", "root_word"), "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
