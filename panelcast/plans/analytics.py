"""Dashboard and store report jobs over observations, promoted forecasts and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import analytics as A
from panelcast.operators import registry as R
from panelcast.operators import reports as RP
from panelcast.sources.sinks import write_next_state
from panelcast.sources.tables import read_table

YOY_CUTOFF = "2021-05-01"
AS_OF = "2026-05-20"
PRESET = "last_3_years"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = R.distinct_runs(_t(spark, base_dir, "runs"))
    return A.forecast_errors(runs, _t(spark, base_dir, "observations"))


def selection_regret(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether choosing forecasts by R² pays: the chosen run beside the one that came closest."""
    return A.selection_regret(R.distinct_runs(_t(spark, base_dir, "runs")), _t(spark, base_dir, "observations"))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.forecast_accuracy(_t(spark, base_dir, "predictions"), _t(spark, base_dir, "observations"))


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.seasonal_profile(_t(spark, base_dir, "observations"))


def seasonal_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.seasonal_outliers(_t(spark, base_dir, "observations"))


def current_year_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.current_year_overlay(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"))


def latest_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.latest_kpis(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"))


def yoy_percent(spark: SparkSession, base_dir: str, cutoff: str = YOY_CUTOFF) -> DataFrame:
    return A.yoy_percent(_t(spark, base_dir, "observations"), cutoff)


def forecast_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.forecast_timeline(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"))


def filter_period(spark: SparkSession, base_dir: str, as_of: str = AS_OF, preset: str = PRESET) -> DataFrame:
    return A.filter_period(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"), as_of, preset)


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.table_counts(
        _t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"), _t(spark, base_dir, "runs")
    )


def table_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in ("observations", "predictions", "runs"):
        fp = RP.table_fingerprint(name, _t(spark, base_dir, name))
        out = fp if out is None else out.unionByName(fp)
    return out


def change_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.change_signal(_t(spark, base_dir, "predictions"), _t(spark, base_dir, "runs"))


def model_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.model_families(_t(spark, base_dir, "runs"), _t(spark, base_dir, "predictions"))


def run_history_report(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _t(spark, base_dir, "runs").dropDuplicates(["run_id"])
    return RP.run_history_report(runs)


def ordered_history(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = R.distinct_runs(_t(spark, base_dir, "runs"))
    return RP.ordered_history(_t(spark, base_dir, "observations"), _t(spark, base_dir, "predictions"), runs)


def write_ordered_history(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the lists so that their rows are stored in reading order, within and across files."""
    keys = ["list", "series_id", "position"]
    rows = ordered_history(spark, base_dir).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return write_next_state(rows, out_path, base_dir)
