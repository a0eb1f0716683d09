"""Operators on small made-up tables with nulls, empty and repeated rows, ties and clashing column names."""

import random
from string import ascii_letters

import pytest

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_group
from panelcast.llm import repeated_passages
from panelcast.llm.byte_bpe import decode_ids, encode_texts
from panelcast.llm.chat_format import render_conversations
from panelcast.llm.curve_shards import curve_shards
from panelcast.llm.decontaminate import remove_contamination
from panelcast.llm.lattice_links import lattice_links
from panelcast.llm.page_template import extract_main_text
from panelcast.llm.personal_data import redact_personal_data
from panelcast.llm.quality_model import fit_quality_model, score_quality
from panelcast.llm.repeated_passages import remove_repeats
from panelcast.llm.simhash_groups import fingerprint, simhash_groups

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty".split()
LONG = " ".join(WORDS * 3)
ROWS = [(1, LONG, "en", "x"), (2, LONG + " end", "en", None), (2, LONG + " end", "en", None), (3, None, None, "y"), (4, "", "de", "y"),
        (None, "short", "en", "x"), (5, "start " + LONG, "fr", "z"), (6, "mail a.b@c.de now", "en", "x")]
SCHEMA = "doc_id long, text string, lang string, `row` string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_shards_are_even_and_gapless(docs):
    got = curve_shards(docs.withColumnRenamed("row", "shard"), ["lang", "doc_id"], 3, "doc_id").collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(3)]
    assert sorted(map(len, slots)) == [2, 3, 3] and all(s == list(range(len(s))) for s in slots)
    assert curve_shards(docs.limit(0), ["lang"], 3).count() == 0


def test_tokens_decode_to_the_texts(docs):
    got = decode_ids(encode_texts(docs)).collect()
    assert len(got) == len(ROWS) and all(bytes(r.decoded) == (r.text or "").encode() and r["row"] != 0 for r in got)


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chats: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (2, 1, "bot", "yes"), (3, 5, "user", "hi"), (3, 6, "bot", "yes"),
             (4, 0, None, None), (None, 0, "user", "lost")]
    got = {r.conv_id: r.text for r in render_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {2: "<|user|>\nhi\n<|bot|>\nyes", 4: "<|unknown|>\n"}


def test_simhash_links_by_full_distance(spark, docs):
    got = {(r.doc_id, r["row"]): (int(r.fingerprint, 16), r.component_id) for r in simhash_groups(docs).collect()}
    prints = {k: v[0] for k, v in got.items()}
    assert prints[3, "y"] == prints[4, "y"] == 0 and got[4, "y"][1] == 3
    texts = [" ".join(WORDS[i % 7:i % 7 + 4 + i % 3]) for i in range(60)]
    rows = simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    own = {i: fingerprint(t) & 2**64 - 1 for i, t in enumerate(texts)}
    group = {i: i for i in own}
    for _ in own:
        group = {i: min(group[j] for j in own if (own[i] ^ own[j]).bit_count() <= 2) for i in own}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash_groups(docs.limit(0)).count() == 0


def test_one_row_of_every_near_copy_group_stays(spark):
    red, blue, green = (" ".join(WORDS[i:i + 6]) for i in (0, 6, 12))
    rows = [(None, red, "a"), (None, blue, "a"), (None, blue, "b"), (7, green, "a"), (7, LONG, "a"), (7, LONG, "a"), (9, green, "a"), (None, LONG, "a"), (None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(None, red), (None, blue), (7, green), (7, LONG), (None, None)], key=str)


def without_repeats(rows):
    seen, expected = set(), {}
    for doc, text in sorted({(r[0] or 0, r[1] or "") for r in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        expected[doc] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return expected


def test_repeats_are_removed_as_by_brute_force(docs):
    expected = without_repeats(ROWS)
    got = remove_repeats(docs.withColumnRenamed("lang", "kept")).collect()
    assert len(got) == len(ROWS) and all(bytes(r.kept) == expected[r.doc_id or 0] for r in got)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_lines_of_every_length_are_removed(spark):
    letters = random.Random(5)
    rows = [(n, ("".join(letters.choices(ascii_letters, k=n - 1)) + "\n") * (640 // n + 1)) for n in range(1, 131)]
    expected = without_repeats(rows)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected


def test_a_widely_shared_passage_is_dealt_to_several_shards(spark, monkeypatch):
    search = repeated_passages.repeats_in_shard

    def bounded(pieces, length):
        assert sum(len(p[3]) for p in pieces) < 12_000
        return search(pieces, length)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "repeats_in_shard", bounded)
    letters = random.Random(6)
    around = lambda: "".join(letters.choices(ascii_letters, k=150))
    rows = [(n, around() + LONG[:300] + around()) for n in range(200)]
    expected = without_repeats(rows)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected


def test_benchmark_passages_and_personal_data_go(spark, docs):
    items = spark.createDataFrame([("i", " ".join(WORDS[:12])), (None, None)], "item_id string, text string")
    clean = {r.doc_id: r.text for r in remove_contamination(docs, items).collect()}
    assert "three four" not in clean[5] and clean[5].startswith("start ") and clean[6] == ROWS[-1][1] and clean[3] is None
    assert {r.doc_id: r.text for r in redact_personal_data(docs).collect()}[6] == "mail <email> now"


def test_the_pipeline_keeps_columns_and_takes_odd_rows(spark, tmp_path):
    """Columns named like any stage's results pass through; rejected texts, near copies and planted passages go."""
    good = [" ".join(random.Random(i).choices(WORDS, k=40)) for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    texts = [*good, *bad, good[0], None, "", good[1] + " mail a.b@c.de"]
    rows = [(i if i != 5 else None, t, "en", "s", len(t or ""), f"p{i}", f"s{i}", f"w{i}", f"r{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, place string, score string, n_words string, `row` string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    passage = " ".join(good[7].split()[5:25])
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
    found = kept.collect()
    assert all((r.place[1:], r.n_words[1:], r["row"][1:]) == (r.score[1:],) * 3 and r.n_chars == len(r.text or "") for r in found)
    by_place = {int(r.place[1:]): r.text for r in found}
    assert passage not in by_place[7] and by_place[5] == good[5] and 300 not in by_place and sum(150 <= i < 300 for i in by_place) < 8
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) == len(found) and all((r.n_tokens > 0) == bool(by_place.get(r.doc_id if r.doc_id is not None else 5)) for r in tokens)


def test_embedding_links_count_copies(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.01], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], 1), (5, [0.0, 0.0], 0), (6, None, 0), (7, [1.0, None], 0),
            (8, [float("nan"), 1.0], 0), (9, [1.0, 0.0], None), (10, [0.0, 1.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 11)}


def test_pages_of_a_host_are_extracted(spark):
    page = "<body><nav><a>m</a></nav><article><p>text {}</p></article><footer>f</footer>"
    rows = [(i, "http://h/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "odd", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "text 0", 1: "text 1", 2: "text 2", 3: "", 4: ""}


def test_texts_on_every_page_of_a_host_go_and_links_end_no_text(spark):
    page = ('<body><nav><a class="menu">m</a><a class="menu">n</a></nav><div class="zone7">All rights reserved</div>'
            '<p>See <a class="related">this</a> for details {}.</p></body>')
    rows = [(i, "http://h/x", page.format(i)) for i in range(4)] + [(4, "http://other/x", page.format(4))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"See for details {i}." for i in range(4)} | {4: "All rights reserved See for details 4."}


def test_a_template_holds_texts_that_keep_their_place_among_its_tags(spark):
    """Cut-off pages don't hide a template. Texts that move about, or that copies of an article share, are content."""
    page = "<html><body><h2>{}</h2><p>news {}</p><section>{}</section><address>Made in town</address></body></html>"
    texts = [("Today", "Weather") if i % 2 else ("Weather", "Today") for i in range(20)]
    rows = [(i, "http://h/x", page.format(a, 7 if i < 9 else i, b)) for i, (a, b) in enumerate(texts)]
    rows[19] = (19, "http://h/x", rows[19][2][:rows[19][2].index("<address>")])
    rows += [(20 + i, "http://h/x", rows[3][2]) for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: f"{a} news {7 if i < 9 else i} {b}" for i, (a, b) in enumerate(texts)}
    assert got == expected | {20 + i: expected[3] for i in range(30)}


def test_quality_model_tells_noise_from_prose(spark):
    good = [" ".join(WORDS[(i * k) % 20] for k in range(1, 30)) for i in range(1, 120)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    rows = list(enumerate([*good, *bad]))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(good))) for i, _ in rows] + [(900, None)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality_model(docs, labels)).where("doc_id < 900").collect()
    assert sum(r.predicted == (r.doc_id < len(good)) for r in got) > 0.95 * len(got)


