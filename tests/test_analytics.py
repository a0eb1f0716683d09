"""Dashboard analytics and store reports against DuckDB expected-result SQL, plus hand-checked cases."""

import pytest
from oracle import assert_same, data_dir
from pyspark.sql import functions as F

from panelcast.functions import formatting as FM
from panelcast.operators import analytics as A
from panelcast.operators import analytics_sql as Q
from panelcast.plans import analytics as J

CASES = [
    ("forecast_errors", J.forecast_errors, Q.FORECAST_ERRORS_SQL),
    ("selection_regret", J.selection_regret, Q.SELECTION_REGRET_SQL),
    ("forecast_accuracy", J.forecast_accuracy, Q.FORECAST_ACCURACY_SQL),
    ("seasonal_profile", J.seasonal_profile, Q.SEASONAL_PROFILE_SQL),
    ("seasonal_outliers", J.seasonal_outliers, Q.SEASONAL_OUTLIERS_SQL),
    ("current_year_overlay", J.current_year_overlay, Q.CURRENT_YEAR_OVERLAY_SQL),
    ("latest_kpis", J.latest_kpis, Q.LATEST_KPIS_SQL),
    ("yoy_percent", J.yoy_percent, Q.YOY_PERCENT_SQL),
    ("forecast_timeline", J.forecast_timeline, Q.FORECAST_TIMELINE_SQL),
    ("filter_period", J.filter_period, Q.FILTER_PERIOD_SQL),
    ("table_counts", J.table_counts, Q.TABLE_COUNTS_SQL),
    ("change_signal", J.change_signal, Q.CHANGE_SIGNAL_SQL),
    ("model_family", J.model_family, Q.MODEL_FAMILY_SQL),
    ("run_history_report", J.run_history_report, Q.RUN_HISTORY_REPORT_SQL),
    ("ordered_history", J.ordered_history, Q.ORDERED_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base) >= 0


def test_quartiles_and_fences(spark):
    rows = [("s", y, "03", v) for y, v in zip((2020, 2021, 2022, 2023), (1, 2, 4, 100))] + [("s", 2024, "01", 5)]
    obs = spark.createDataFrame(rows, "series_id STRING, year INT, month STRING, value BIGINT")
    prof = A.seasonal_profile(obs).where("month = 3").collect()[0]
    assert (prof.q1, prof.q3) == (1.75, 28.0)
    out = A.seasonal_outliers(obs).collect()
    assert [(o.value, o.upper_fence) for o in out] == [(100, 67.375)]


def test_accuracy_case(spark):
    obs = spark.createDataFrame([("s", 2026, f"0{m}", v) for m, v in ((1, 10), (2, 20), (3, 30))],
                                "series_id STRING, year INT, month STRING, value BIGINT")
    preds = spark.createDataFrame([("s", "automl", 2026, m, p) for m, p in ((1, 12), (2, 18), (3, 33))],
                                  "series_id STRING, framework STRING, year INT, month INT, prediction BIGINT")
    r = A.forecast_accuracy(preds, obs).collect()[0]
    assert (r.r2, r.rmse, r.mae) == (91.5, 2.0, 2.0)


def test_formatters(spark):
    df = spark.createDataFrame([(3007203.0, 1234567.89, 98.69)], "a DOUBLE, b DOUBLE, c DOUBLE")
    r = df.select(
        FM.format_count(F.col("a")), FM.format_count(F.col("a"), "de"), FM.format_decimal(F.col("b")),
        FM.format_decimal(F.col("b"), "de"), FM.format_percent(F.col("c")), FM.format_percent(F.col("c"), "de"),
        FM.model_family(F.lit("GradientBoosting (GBM)")), FM.model_family(F.lit("PolynomialRegression (deg 2)")),
        FM.model_family(F.lit("")),
    ).collect()[0]
    assert list(r) == ["3,007,203", "3.007.203", "1,234,567.89", "1.234.567,89", "98.69%", "98,69%",
                       "GBM", "PolynomialRegression (...", "Unknown"]


def test_target_date_parsing(spark):
    from panelcast.functions.calendar import parse_target_date

    df = spark.createDataFrame([("2026-05-01",), ("2026-05-18 06:30:00",), (None,)], "t STRING")
    got = [r[0] for r in df.select(parse_target_date(F.col("t"), F.lit("2026-01-09").cast("date"))).collect()]
    assert [str(g) for g in got] == ["2026-05-01 00:00:00", "2026-05-18 06:30:00", "2026-01-09 00:00:00"]
    bad = spark.createDataFrame([("next month",)], "t STRING")
    with pytest.raises(Exception):
        bad.select(parse_target_date(F.col("t"))).collect()
