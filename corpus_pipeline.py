"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it.

Every stage takes null and empty texts, null and repeated ids, repeated rows and empty tables, and columns beside those
of ``documents``, whatever their names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import encode_texts
from panelcast.llm.decontaminate import remove_contamination
from panelcast.llm.frames import packed, read_corpus, unpacked
from panelcast.llm.personal_data import redact_personal_data
from panelcast.llm.quality_model import fit_quality_model, score_quality
from panelcast.llm.simhash_groups import simhash_groups
from panelcast.session import ensure_checkpoint_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def recounted(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date after a stage that changes texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; a null text is judged like an empty one."""
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return unpacked(score_quality(packed(docs, "text"), model, threshold=0.3).where("predicted = 1"), docs.columns, "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the smallest id, null ids last, then the smallest hash of the text.

    These make up each row's place, which is never null and stands for the id, so groups without ids stay apart.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), F.xxhash64(*docs.columns).alias("row"))
    groups = simhash_groups(docs.select("text", place.alias("place")), "place", shingle=3, max_distance=2)
    first = groups.select(F.col("component_id").alias("place")).distinct()
    placed = docs.select(F.struct(*docs.columns).alias("row"), place.alias("place"))
    return placed.join(first, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every ten-word window of a benchmark item out of the texts; the documents stay, also those without a text."""
    return recounted(remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark"), window=10))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by placeholders; a null text stays null."""
    return recounted(redact_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, ready for packing into training sequences; a null text has none."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text")).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", cut_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; intermediate tables go to the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
