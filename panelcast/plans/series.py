"""Series repair and feature jobs over the stored observations (and promoted forecasts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as FE
from panelcast.operators import series as S
from panelcast.sources.tables import read_table

TARGET_MONTH = "2026-05-01"
FRAMEWORK = "automl"


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.gap_report(_obs(spark, base_dir))


def trim_to_observed_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.trim_to_observed_span(_obs(spark, base_dir))


def regularize_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.regularize_months(_obs(spark, base_dir)).select("series_id", "period", "year", "month", "value")


def interpolate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.interpolate_gaps(_obs(spark, base_dir)).select("series_id", "period", "value", "filled")


def repaired_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.interpolate_gaps(_obs(spark, base_dir))


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.build_features(repaired_series(spark, base_dir))


def target_features(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    return FE.target_features(repaired_series(spark, base_dir), target_month)


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.chronological_split(FE.build_features(repaired_series(spark, base_dir))).select(
        "series_id", "period", "split"
    )


def series_needing_forecast(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    return S.series_needing_forecast(_obs(spark, base_dir), target_month)


def same_month_last_value(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    return S.same_month_last_value(_obs(spark, base_dir), target_month)


def bridge_with_forecasts(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, framework: str = FRAMEWORK
) -> DataFrame:
    preds = read_table(spark, base_dir, "predictions")
    return S.bridge_with_forecasts(repaired_series(spark, base_dir), preds, framework, target_month)


def prepare_forecast_frame(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, framework: str = FRAMEWORK
) -> DataFrame:
    preds = read_table(spark, base_dir, "predictions")
    return FE.prepare_forecast_frame(_obs(spark, base_dir), preds, target_month, framework)


def model_frame(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Training, test and target rows of every repaired series, as the model jobs read them."""
    return FE.model_frame(repaired_series(spark, base_dir), target_month)


def run_preparation(spark: SparkSession, base_dir: str, out_dir: str, target_month: str = TARGET_MONTH,
                    framework: str = FRAMEWORK) -> DataFrame:
    """Persist the prepared feature table for the model jobs and return the per-series status.

    Status is 'empty' (no value), 'observed' (already observed at the target) or 'ready'.
    """
    import os

    from panelcast.sources.sinks import write_next_state

    write_next_state(prepare_forecast_frame(spark, base_dir, target_month, framework),
                     os.path.join(out_dir, "forecast_frame.parquet"), base_dir)
    return FE.preparation_status(_obs(spark, base_dir), target_month)
