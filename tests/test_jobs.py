"""Jobs that write next states: new locations only, idempotent reruns, status reports."""

import os
import tempfile

import pytest
from oracle import data_dir
from panelcast.operators import registry as R
from panelcast.plans import registry as JR
from panelcast.plans import series as JS
from panelcast.sources.sinks import write_next_state
from panelcast.sources.tables import read_table


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")


def test_sink_refuses_to_overwrite_its_input(spark, out_dir):
    df = spark.range(3)
    with pytest.raises(ValueError):
        write_next_state(df, os.path.join(out_dir, "t.parquet"), out_dir)
    write_next_state(df, os.path.join(out_dir, "t.parquet"), "/elsewhere")
    assert spark.read.parquet(os.path.join(out_dir, "t.parquet")).count() == 3


def test_promotion_cycle_rerun_changes_nothing(spark, out_dir):
    base = data_dir("sf0.001")
    JR.run_promotion_cycle(spark, base, out_dir)
    first = {r.run_id: r.status for r in spark.read.parquet(os.path.join(out_dir, "runs.parquet")).collect()}
    assert len(first) == read_table(spark, base, "runs").select("run_id").distinct().count()
    runs2 = R.distinct_runs(spark.read.parquet(os.path.join(out_dir, "runs.parquet")))
    preds2 = spark.read.parquet(os.path.join(out_dir, "predictions.parquet"))
    nxt, _ = R.promotion_cycle(runs2, preds2, JR.TARGET_MONTH, JR.TARGET_DATE, JR.PROMOTED_AT)
    assert {r.run_id: r.status for r in nxt.collect()} == first


def test_preparation_persists_features_and_reports_status(spark, out_dir):
    base = data_dir("sf0.001")
    status = {r.status for r in JS.run_preparation(spark, base, out_dir).collect()}
    assert status <= {"empty", "observed", "ready"} and "ready" in status
    assert spark.read.parquet(os.path.join(out_dir, "forecast_frame.parquet")).where("is_target").count() > 0
