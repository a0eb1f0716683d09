"""Physical plans: no nested-loop or Cartesian joins, no row-at-a-time Python UDFs, and no
single-partition exchanges except the two deliberately tiny global steps."""

import os
import tempfile

import pytest
from oracle import data_dir

from panelcast.plans import analytics, ingest, models, registry, series, telemetry

JOBS = {
    "prepare_forecast_frame": series.prepare_forecast_frame,
    "bridge_with_forecasts": series.bridge_with_forecasts,
    "chronological_split": series.chronological_split,
    "promotion_cycle": registry.promotion_cycle,
    "cap_active_runs": registry.cap_active_runs,
    "upsert_prediction": registry.upsert_prediction,
    "rank_models": registry.rank_models,
    "forecast_errors": analytics.forecast_errors,
    "seasonal_outliers": analytics.seasonal_outliers,
    "latest_kpis": analytics.latest_kpis,
    "forecast_timeline": analytics.forecast_timeline,
    "table_fingerprint": analytics.table_fingerprint,
    "ingest_release": ingest.ingest_release,
    "attribute_runs": telemetry.attribute_runs,
    "stitch_log_records": telemetry.stitch_log_records,
    "tail_logs": telemetry.tail_logs,
    "container_usage": telemetry.container_usage,
    "scheduler_status": telemetry.scheduler_status,
    "forecast_ridge": models.forecast_ridge,
    "standardize": models.standardize,
}


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


# Whole-table aggregates end in one exchange of a single partial row per partition.
GLOBAL_AGGREGATES = {"table_fingerprint"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_quadratic_or_serial_step(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert bad not in plan, (name, bad)
    if name in GLOBAL_AGGREGATES:
        assert "partial_" in plan
    else:
        assert "SinglePartition" not in plan, name


def test_global_ranking_never_sorts_the_table_in_one_task(spark):
    plan = _plan(analytics.run_history_report(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "hashpartitioning(_hour" in plan


def test_structured_logs_are_written_by_stream_and_day(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-logs-", dir="/tmp"), "records")
    telemetry.write_structured_logs(spark, data_dir("sf0.001"), out)
    streams = [d for d in os.listdir(out) if d.startswith("stream_id=")]
    assert streams and all(any(x.startswith("day=") for x in os.listdir(os.path.join(out, s))) for s in streams)
    assert spark.read.parquet(out).count() == telemetry.stitch_log_records(spark, data_dir("sf0.001")).count()
