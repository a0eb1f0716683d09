"""The operators' inner functions against brute force, on made-up texts."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import tiktoken

from panelcast.llm.byte_bpe import ByteBpe, read_ranks
from panelcast.llm.curve_shards import curve_positions
from panelcast.llm.decontaminate import Phrases, find_phrases
from panelcast.llm.induced_sorting import suffix_array
from panelcast.llm.lattice_links import cell_keys, minimal_vectors, nearest_point
from panelcast.llm.page_template import main_text
from panelcast.llm.personal_data import base_spans, personal_spans
from panelcast.llm.segment_crf import best_segments, example_line, luhn, trained_weights

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def random_text(rng, parts, most):
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, most)))


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 3), (3, 4), (2, 1)):
        order = np.argsort(curve_positions(dims, bits))
        coords = np.stack([order >> bits * i & (1 << bits) - 1 for i in range(dims)])
        assert sorted(order) == list(range(1 << dims * bits)) and (np.abs(np.diff(coords)).sum(0) == 1).all()


def test_bpe_equals_the_reference_library_and_decodes_back():
    bpe, rng = ByteBpe(read_ranks()), random.Random(1)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = [random_text(rng, rng.choice(["ab", "aAé ", "12 .'s", "\n\t  x", "日本🎉½_e", ["tion", " the", "er", "ing"]]), 60) for _ in range(3000)]
    for text in [*texts, "", "a" * 20_000, "ab" * 10_000, " " * 9000]:
        ids = np.frombuffer(bpe.encode(text), "<i4").tolist()
        assert ids == library.encode_ordinary(text) and bpe.decode(ids) == text.encode()
    assert bpe.encode(None) == b"" and os.environ["TOKENIZER_DIR"]


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for _ in range(500):
        text = (random_text(rng, rng.choice(["ab", "a", "abcdefg"]), 40) or "b") * rng.randint(1, 4)
        depth = rng.choice([8, 1000])
        heads = [text[i:i + depth] for i in suffix_array(np.frombuffer(text.encode(), np.uint8), depth)]
        assert len(heads) == len(text) and heads == sorted(heads)


def brute_phrases(texts, items, size):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        found = words(text)
        n = min(size, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[i:i + n]), set()).add(item)
    out = []
    for text in texts:
        found, names = words(text), set()
        hit = [False] * len(found)
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    names |= owners
                    hit[i:i + len(window)] = [True] * len(window)
        out.append((len(found), sum(hit), sorted(names)))
    return out


def test_phrases_are_found_as_by_brute_force():
    rng = random.Random(3)
    for _ in range(150):
        parts = rng.choice([["a ", "B."], ["a ", "b\n", "É-", "7 "], [c + " " for c in "abcdefgh"]])
        items = [(str(i), rng.choice([None, "", random_text(rng, parts, 14)])) for i in range(rng.randint(0, 5))]
        texts = [rng.choice([None, "", random_text(rng, parts, 80)]) for _ in range(rng.randint(0, 8))]
        phrases = Phrases.of([i for i, _ in items], pa.array([t for _, t in items], pa.string()), 5)
        counts, hit, found = find_phrases(pa.array(texts, pa.string()), phrases)
        ends = np.cumsum(counts)
        got = [(int(n), int(hit[e - n:e].sum()), sorted(found.get(i, ()))) for i, (n, e) in enumerate(zip(counts, ends, strict=True))]
        assert got == brute_phrases(texts, items, 5)


def test_base_patterns_match_leftmost_and_without_overlap():
    rng = random.Random(4)
    for _ in range(5000):
        text = random_text(rng, ["a", "@", ".", "1", "0", "25", "4", "-", " ", "+", "(", "b.c", "é", "123456"], 40)
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert base_spans(text) == expected


def test_the_random_field_finds_credentials_and_leaves_numbers_alone():
    weights, rng = trained_weights(), random.Random(99)
    lines = [example_line(rng) for _ in range(200)]
    assert sum(best_segments(text, weights) == spans for text, spans in lines) > 140
    # A made-up password between harmless numbers.
    text = "on 2024-05-01 at 12:30 password=9f8e7d6c5b4a39281706 was 1.5 or 42"
    assert [(k, text[a:b]) for k, a, b, _ in personal_spans(text, weights)] == [("secret", "9f8e7d6c5b4a39281706")]
    assert personal_spans(None, weights) == personal_spans("", weights) == []


def test_lattice_decoding_and_recall():
    steps, rng = minimal_vectors(), np.random.default_rng(5)
    y = rng.normal(size=(300, 8)) * 2
    z = nearest_point(y)
    assert (((y - z)**2).sum(1)[:, None] <= ((y[:, None] - z[:, None] - steps)**2).sum(2) + 1e-9).all()
    a = rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = (cell_keys(a, 8, 6, 2)[:, :, :1] == cell_keys(b, 8, 6, 2)).any((1, 2))
    assert met.mean() > 0.9


def test_main_text_of_a_page():
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/x">menu</a></nav><div class="ad">buy</div>'
            "<article><h1>Head</h1><p><b>One&amp;\n two<br><p>th<i>re</i>e</article><div class='comments'><p>me too</p></div><footer>&copy;</footer>")
    assert main_text(page, {}) == "Head One& two three"
    assert main_text(None, {}) == main_text("", {}) == "" and main_text("plain", {}) == "plain"


def test_odd_markup_takes_no_text_along():
    assert main_text("<p title='it's'>Hello don't go</p><p>more text</p>", set()) == "Hello don't go more text"
    assert main_text('<article><p class="share price">Prices rose</p><div class="share">tell all</div></article>', set()) == "Prices rose"
    assert main_text('<p data-x="a>b">one</p><!-- left > open', set()) == "one" == main_text("<p>one</p><script>if (a > b) left open", set())
    begun = time.process_time()
    assert main_text("<a " * 100_000 + "<b x='" * 100_000, set()).startswith("<a <a")
    assert time.process_time() - begun < 2
