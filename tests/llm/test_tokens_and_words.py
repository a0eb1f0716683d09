"""Token counts, token alignment and spelling variants against brute force, on small made-up tables."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.spelling_variants import count_words, runs_of_letters, spelling_variants
from panelcast.llm.token_alignment import align_tokens, pair_counts, weigh_links
from panelcast.llm.token_counts import TokenCounter, byte_signs, count_tokens, read_definition

PARTS = ["the ", "Token", "ization", " ", "  \n", "é", "日本", "🎉", "½", "12", "'s", "aaaa", "\t", "x=[1]", "▁", "<|endoftext|>", "\x00", "Ᲊ"]


def random_texts(seed, n):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(PARTS[:rng.randint(1, len(PARTS))], k=rng.randint(0, 30))) for _ in range(n)]
    return [None, "", "a" * 40_000, "ab " * 5000, *texts, *texts[:5]]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_definition())


def test_counts_equal_the_library(spark, library):
    texts = random_texts(1, 400)
    rows = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "id long, text string, n_tokens string")
    got = sorted((r.id, r.n_tokens) for r in count_tokens(rows).collect())
    assert got == sorted((i % 50, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert count_tokens(rows.limit(0)).count() == 0


def test_every_character_is_cut_as_by_the_library(library):
    count = TokenCounter(read_definition()).count
    for start in range(0, 0x110000, 0x800):
        if start != 0xD800:
            text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(start, start + 0x800))
            assert count(text) == len(library.encode(text, add_special_tokens=False).ids)


def groups_of(text, library, pieces):
    """Token groups of one text, from the sets of both tokenizers' ends."""
    signs, entries = byte_signs(), {number: entry for entry, number in library.get_vocab().items()}
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    sides = []
    for ids, tokens in ((a, [bytes(map(signs.get, entries[i])) for i in a]),
                        (b, [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)])):
        if b"".join(tokens) != (" " + text).encode():
            return []
        sides.append([(sum(map(len, tokens[:i + 1])), n) for i, n in enumerate(ids)])
    groups, start = [], 0
    for end in sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]}):
        groups.append([[n for e, n in side if start < e <= end] for side in sides])
        start = end
    return groups


def test_alignment_equals_brute_force(spark, library, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_ROWS", 7)
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for t in random_texts(2, 150) if len(t or "") < 1000] + ["aaaa bb" * 60]
    groups = [groups_of(t, library, pieces) if t else [] for t in texts]
    links = [[(a, b) for side_a, side_b in g for a in side_a for b in side_b] for g in groups]
    usual = Counter(pair for pairs in links for pair in set(pairs))
    most = {a: max(n for (other, _), n in usual.items() if other == a) for a, _ in usual}
    expected = [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs),
                 ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
                 sum(usual[p] == most[p[0]] for p in pairs), sum(usual[p] for p in pairs)) for i, (g, pairs) in enumerate(zip(groups, links, strict=True))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("block", F.lit("own")).repartition(3)
    aligned = align_tokens(rows)
    got = weigh_links(aligned).select("id", "n_a", "n_b", "n_groups", "n_links", "token_groups", "n_best", "count_sum").collect()
    assert sorted(map(tuple, got)) == expected
    assert {(r.a_id, r.b_id): (r.n_texts, r.best) for r in pair_counts(aligned).collect()} == {p: (n, n == most[p[0]]) for p, n in usual.items()}
    assert weigh_links(align_tokens(rows.limit(0))).count() == 0


def is_near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(0, 6))): rng.choice([1, 2, 25, 25, 300, 4000]) for _ in range(300)} | {"a" * 3000: 2, "a" * 3001: 40}
    near = {w: [v for v in words if is_near(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= 10 * words[w] else None for w, v in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    rows = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    assert set(map(tuple, spelling_variants(rows).collect())) == expected
    assert spelling_variants(rows.limit(0)).count() == 0


def test_words_are_maximal_runs_of_letters(spark):
    rows = spark.createDataFrame([("ÀBCDEFG, abcdefg1abcdefgh x",), ("Àbcdefg",), (None,), ("",)], "text string")
    words = rows.select(F.explode(runs_of_letters(F.col("text"), 7)).alias("word"))
    assert sorted(r.word for r in words.collect()) == ["abcdefg", "abcdefgh", "Àbcdefg", "Àbcdefg"]
    assert [tuple(r) for r in count_words(words).collect()] == [("Àbcdefg", 2)]
