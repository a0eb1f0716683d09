"""Forecasts that build on one another, quarantined worksheet rows, recurring faults and regret: worked cases and laws."""

import datetime as dt
import os
import tempfile

import numpy as np
from oracle import data_dir
from pyspark.sql import functions as F

from panelcast.models.estimators import ridge
from panelcast.models.year_ahead import extended, forecast_ahead
from panelcast.operators import analytics as A
from panelcast.operators import features as FE
from panelcast.operators.series import interpolate_gaps
from panelcast.plans import analytics as JA
from panelcast.plans import ingest as JI
from panelcast.plans import models as J
from panelcast.sources.tables import read_table

OBSERVATIONS = "series_id STRING, year INT, month STRING, value DOUBLE"


def months(series, first, count, value):
    return [(series, (first + i) // 12, f"{(first + i) % 12 + 1:02d}", float(value(i))) for i in range(count)]


def test_each_forecast_is_the_next_months_history(spark):
    """Every step equals a fit-and-forecast by the target-row rules on the series with the earlier forecasts stored."""
    start = 2023 * 12
    rows = [*months("whole", start, 40, lambda i: 100 + 3 * i + 20 * np.sin(i)), *months("stopped", start, 30, lambda i: 50 + i * i % 17),
            *months("short", start + 30, 8, lambda i: i), *months("observed", start, 41, lambda i: i)]
    observed = spark.createDataFrame(rows, OBSERVATIONS)
    got = {(r.series_id, r.step): (r.period, r.prediction) for r in forecast_ahead(interpolate_gaps(observed), "2026-05-01", 4).collect()}
    assert {s for s, _ in got} == {"whole", "stopped"}
    known = FE.complete_rows(FE.build_features(interpolate_gaps(observed))).toPandas()
    for step in range(1, 5):
        month = dt.date(2026, 4 + step, 1)
        for row in FE.target_features(interpolate_gaps(spark.createDataFrame(rows, OBSERVATIONS)), str(month)).collect():
            if row.series_id in ("whole", "stopped"):
                past = known[known["series_id"] == row.series_id].sort_values("period")
                features = past[FE.FEATURES].to_numpy(dtype=float)
                expected = ridge(features, past["value"].to_numpy(dtype=float), np.array([[row[f] for f in FE.FEATURES]], dtype=float))[0]
                period, predicted = got[row.series_id, step]
                assert period == month and np.isclose(predicted, expected, rtol=1e-9)
        rows += [(s, 2026, f"{4 + step:02d}", got[s, step][1]) for s in ("whole", "stopped")]


def test_a_gap_before_a_forecast_is_filled_in_whole_numbers():
    assert extended([1.0, 10.0], 5, 8, 11.6) == [1.0, 10.0, 11.0, 11.0, 11.6]
    assert extended([10.0], 5, 6, 11.6) == [10.0, 11.6]


def test_the_plan_has_all_months_or_none_and_every_series_a_status(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-plan-", dir="/tmp")
    status = {r.series_id: r.status for r in J.run_forecast_year_ahead(spark, base, out).collect()}
    steps = {r.series_id: r.n for r in spark.read.parquet(os.path.join(out, "plan.parquet")).groupBy("series_id").agg(F.count("*").alias("n")).collect()}
    assert set(steps.values()) == {12} and set(steps) == {s for s, v in status.items() if v == "forecast"}
    assert set(status) == {r.series_id for r in read_table(spark, base, "observations").select("series_id").distinct().collect()}


def test_ingest_sets_rejected_rows_apart(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-rejected-", dir="/tmp")
    JI.run_ingest(spark, base, out)
    assert spark.read.parquet(os.path.join(out, "rejected_rows.parquet")).count() == JI.rejected_release_rows(spark, base).count() > 0


def test_regret_of_choosing_by_r2(spark):
    # Made-up runs for actuals of 100 and 0.
    at = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [(1, "s", "f", 2025, 1, at, 110, "best", 90.0, 1.0, 1.0), (2, "s", "f", 2025, 1, at, 97, "near", 80.0, 1.0, 1.0),
         (3, "s", "f", 2025, 1, at, 103, "tied", None, 1.0, 1.0), (4, "s", "f", 2025, 2, at, 5, "only", None, None, None), (5, "s", "f", 2025, 3, at, 5, "open", 1.0, 1.0, 1.0)],
        "run_id BIGINT, series_id STRING, framework STRING, year INT, month INT, run_timestamp TIMESTAMP_NTZ, prediction BIGINT, model STRING, r2 DOUBLE, rmse DOUBLE, mae DOUBLE")
    actual = spark.createDataFrame([("s", 2025, "01", 100), ("s", 2025, "02", 0), ("s", 2025, "03", None)], "series_id STRING, year INT, month STRING, value BIGINT")
    got = {r.month: (r.n_runs, r.chosen_model, r.closest_model, r.regret_pct) for r in A.selection_regret(runs, actual).collect()}
    assert got == {1: (3, "best", "near", 7.0), 2: (1, "only", "only", None)}


def test_regret_sends_no_actuals_through_the_driver(spark):
    plan = JA.selection_regret(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
