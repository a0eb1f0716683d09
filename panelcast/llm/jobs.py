"""Corpus jobs: each reads whole tables from a folder and returns one operator's result in digest form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import decode_ids, encode_texts
from panelcast.llm.chat_format import render_conversations
from panelcast.llm.curve_shards import curve_shards
from panelcast.llm.decontaminate import find_contamination
from panelcast.llm.frames import read_corpus
from panelcast.llm.lattice_links import lattice_links
from panelcast.llm.page_template import extract_main_text
from panelcast.llm.personal_data import BASE, find_personal_data, listed
from panelcast.llm.quality_model import fit_quality_model, is_held_out, score_quality
from panelcast.llm.repeated_passages import remove_repeats
from panelcast.llm.simhash_groups import simhash_groups
from panelcast.llm.token_alignment import align_tokens, weigh_links
from panelcast.llm.token_counts import count_tokens


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, cut from a Hilbert curve through language, source and length."""
    docs = read_corpus(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    sharded = curve_shards(docs, ["lang", "source", "n_chars"], 8, "doc_id")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs).drop("text"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered as one training text."""
    return render_conversations(read_corpus(spark, folder, "conversations"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return simhash_groups(docs, "doc_id", "text", shingle=3, max_distance=2)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out fold."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus(spark, folder, "labels"))
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item, and the items found."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_corpus(spark, folder, "benchmark"), window=10)
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def equals(value: str) -> Callable[[Column], Column]:
    return lambda c: c == value


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    exact = F.filter("personal_spans", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, equals(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without what all pages of its host repeat."""
    pages = read_corpus(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings with equal labels."""
    vectors = read_corpus(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    return lattice_links(vectors, least_cosine=0.93).select("vec_id", "n_links", "component_id", "kept")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs, length=100).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are in the corpus."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    groups = F.when(F.col("n_a") > 0, F.sha2("token_groups", 256)).otherwise("")
    aligned = align_tokens(docs).withColumn("groups_sha256", groups).drop("token_groups")
    return weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    docs = read_corpus(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
