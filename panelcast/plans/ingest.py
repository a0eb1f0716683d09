"""Release ingest jobs: worksheet rows to monthly values, changes and the next observations state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ingest as I
from panelcast.sources.tables import read_table


def forward_fill_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.forward_fill_year(read_table(spark, base_dir, "sheet_rows")).select("path", "row_no", "year")


def extract_monthly_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.extract_monthly_values(read_table(spark, base_dir, "sheet_rows")).select(
        "path", "series_id", "year", "month", "value"
    )


def _incoming(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.latest_release_values(I.extract_monthly_values(read_table(spark, base_dir, "sheet_rows")))


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.detect_changes(read_table(spark, base_dir, "observations"), _incoming(spark, base_dir))


def release_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.release_revisions(read_table(spark, base_dir, "sheet_rows"))


def rejected_release_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled worksheet rows that gave the store no value, with the reason."""
    return I.rejected_rows(read_table(spark, base_dir, "sheet_rows"))


def ingest_release(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.ingest(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "sheet_rows")).select(
        "series_id", "year", "month", "value", "change"
    )


def upsert_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_release(spark, base_dir).select("series_id", "year", "month", "value")


def changed_series(merged: DataFrame) -> DataFrame:
    """Series with any new or revised month, with their counts: the ingest report."""
    return merged.groupBy("series_id").agg(
        F.count_if(F.col("change") == "new").alias("n_new"), F.count_if(F.col("change") == "revised").alias("n_revised")
    ).where((F.col("n_new") + F.col("n_revised")) > 0)


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the next observations state to ``out_dir`` and return the series with new or revised months.

    Worksheet rows that gave no value are set apart in ``rejected_rows`` beside it, for someone to correct.
    """
    from panelcast.sources.sinks import write_next_state
    from panelcast.sources.tables import table_path

    merged = I.ingest(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "sheet_rows"))
    merged = merged.select("series_id", "year", "month", "value", "change")
    write_next_state(merged.select("series_id", "year", "month", "value"), table_path(out_dir, "observations"),
                     table_path(base_dir, "observations"))
    write_next_state(rejected_release_rows(spark, base_dir), table_path(out_dir, "rejected_rows"), base_dir)
    return changed_series(merged)
