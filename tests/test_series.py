"""Series repair and features against DuckDB expected-result SQL and small hand-checked cases."""

import datetime as dt

import pytest
from oracle import assert_same, data_dir

from panelcast.operators import features as FE
from panelcast.operators import series as S
from panelcast.operators import series_sql as Q
from panelcast.plans import series as J

CASES = [
    ("gap_report", J.gap_report, Q.GAP_REPORT_SQL),
    ("trim_to_observed_span", J.trim_to_observed_span, Q.TRIM_TO_OBSERVED_SPAN_SQL),
    ("regularize_months", J.regularize_months, Q.REGULARIZE_MONTHS_SQL),
    ("interpolate_gaps", J.interpolate_gaps, Q.INTERPOLATE_GAPS_SQL),
    ("build_features", J.build_features, Q.BUILD_FEATURES_SQL),
    ("target_features", J.target_features, Q.TARGET_FEATURES_SQL),
    ("chronological_split", J.chronological_split, Q.CHRONOLOGICAL_SPLIT_SQL),
    ("series_needing_forecast", J.series_needing_forecast, Q.SERIES_NEEDING_FORECAST_SQL),
    ("same_month_last_value", J.same_month_last_value, Q.SAME_MONTH_LAST_VALUE_SQL),
    ("bridge_with_forecasts", J.bridge_with_forecasts, Q.BRIDGE_WITH_FORECASTS_SQL),
    ("prepare_forecast_frame", J.prepare_forecast_frame, Q.PREPARE_FORECAST_FRAME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base) >= 0


def _obs(spark, rows):
    return spark.createDataFrame(rows, "series_id STRING, year INT, month STRING, value BIGINT")


def test_interpolation_rounds_half_to_even_and_trims(spark):
    rows = [("a", 2024, "01", None), ("a", 2024, "02", 10), ("a", 2024, "04", 15), ("a", 2024, "05", None),
            ("b", 2024, "01", 7)]
    got = {(r.series_id, r.period.month): (r.value, r.filled) for r in S.interpolate_gaps(_obs(spark, rows)).collect()}
    assert got == {("a", 2): (10, False), ("a", 3): (12, True), ("a", 4): (15, False), ("b", 1): (7, False)}
    gaps = {r.series_id: r.n_gaps for r in S.gap_report(_obs(spark, rows)).collect()}
    assert gaps == {"a": 1, "b": 0}


def test_lags_and_target_row(spark):
    # 15 consecutive months from Jan 2025 rising by 5,000 from 2,500,000; target April 2026.
    rows = []
    for i in range(15):
        y, m = 2025 + (i // 12), i % 12 + 1
        rows.append(("x", y, f"{m:02d}", 2_500_000 + 5_000 * i))
    rows.append(("y", 2025, "01", 1))
    rep = S.interpolate_gaps(_obs(spark, rows))
    feats = {r.TimeIndex: r for r in FE.build_features(rep).where("series_id = 'x'").collect()}
    assert feats[2].Lag1 == 2_500_000 and feats[13].Lag12 == 2_500_000
    t = FE.target_features(rep, "2026-04-01").where("series_id = 'x'").collect()[0]
    assert (t.TimeIndex, t.Lag1, t.Lag12) == (16, 2_570_000, 2_515_000)
    assert (t.Rolling3, t.Rolling6, t.MoM_Change, t.YoY_Change) == (2_565_000, 2_557_500, 5_000, 60_000)


def test_short_series_rolling_on_target_only(spark):
    rows = [("s", 2026, "01", 10), ("s", 2026, "02", 20)]
    rep = S.interpolate_gaps(_obs(spark, rows))
    assert all(r.Rolling3 is None for r in FE.build_features(rep).collect())
    assert FE.target_features(rep, "2026-03-01").collect()[0].Rolling3 == 15


@pytest.mark.parametrize("months,train,test", [(15, 1, 1), (14, 1, 0), (13, 0, 0)])
def test_split_sizes(spark, months, train, test):
    rows = [("s", 2020 + i // 12, f"{i % 12 + 1:02d}", 100 + i) for i in range(months)]
    split = FE.chronological_split(FE.build_features(S.interpolate_gaps(_obs(spark, rows))))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test


def test_bridge_adds_only_missing_months_before_target(spark):
    rows = [("s", 2026, "01", 1), ("s", 2026, "02", 2), ("s", 2026, "03", 3)]
    preds = spark.createDataFrame(
        [("s", "automl", 2026, m, 10 * m) for m in (3, 4, 5)], "series_id STRING, framework STRING, year INT, month INT, prediction BIGINT"
    )
    out = S.bridge_with_forecasts(S.interpolate_gaps(_obs(spark, rows)), preds, "automl", "2026-05-18")
    got = sorted((r.period, r.value, r.origin) for r in out.collect())
    assert got[-1] == (dt.date(2026, 4, 1), 40, "forecast") and len(got) == 4


@pytest.mark.parametrize("job", [J.bridge_with_forecasts, J.prepare_forecast_frame])
def test_bridging_reads_observations_once_and_broadcasts_nothing(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("observations.parquet") == 1
