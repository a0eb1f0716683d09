"""Run registry operators against DuckDB expected-result SQL and the promotion and retention cases."""

import datetime as dt

import pytest
from oracle import assert_same, data_dir
from pyspark.sql import functions as F

from panelcast.operators import registry as R
from panelcast.operators import registry_sql as Q
from panelcast.plans import registry as J

CASES = [
    ("archive_past_targets", J.archive_past_targets, Q.ARCHIVE_PAST_TARGETS_SQL),
    ("cap_active_runs", J.cap_active_runs, Q.CAP_ACTIVE_RUNS_SQL),
    ("append_run", J.append_run, Q.APPEND_RUN_SQL),
    ("promote_best", J.promote_best, Q.PROMOTE_BEST_SQL),
    ("promotion_cycle", J.promotion_cycle, Q.PROMOTION_CYCLE_SQL),
    ("upsert_prediction", J.upsert_prediction, Q.UPSERT_PREDICTION_SQL),
    ("rank_models", J.rank_models, Q.RANK_MODELS_SQL),
    ("all_runs", J.all_runs, Q.ALL_RUNS_SQL),
    ("merge_leaderboards", J.merge_leaderboards, Q.MERGE_LEADERBOARDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base) >= 0


SCHEMA = (
    "run_id BIGINT, series_id STRING, framework STRING, year INT, month INT, run_timestamp TIMESTAMP_NTZ, "
    "prediction BIGINT, model STRING, r2 DOUBLE, rmse DOUBLE, mae DOUBLE, status STRING"
)


def _runs(spark, rows):
    # Made-up candidate runs for the test.
    full = [(i, "s", "automl", y, m, ts, p, "M", r2, rmse, 1.0, st) for i, (y, m, ts, p, r2, rmse, st) in enumerate(rows, 1)]
    return spark.createDataFrame(full, SCHEMA)


def test_rmse_breaks_r2_tie(spark):
    day = dt.datetime(2026, 8, 1, 10)
    runs = _runs(spark, [(2026, 8, day, 3_000_000, 90.0, 60_000.0, "active"),
                         (2026, 8, day, 3_050_000, 95.0, 50_000.0, "active"),
                         (2026, 8, day, 3_020_000, 95.0, 55_000.0, "active")])
    best = R.promote_best(runs, "2026-08-01", "2026-08-01", "2026-08-02 00:00:00").collect()
    assert [b.prediction for b in best] == [3_050_000]


def test_latest_day_beats_better_score(spark):
    runs = _runs(spark, [(2026, 8, dt.datetime(2026, 7, 1), 1, 99.0, 1.0, "active"),
                         (2026, 8, dt.datetime(2026, 7, 2), 2, 80.0, 1.0, "active")])
    best = R.promote_best(runs, "2026-08-01", "2026-08-01", "2026-08-02 00:00:00").collect()
    assert [b.prediction for b in best] == [2]


def test_cap_keeps_five_newest_and_archives_earlier_days(spark):
    rows = [(2026, 8, dt.datetime(2026, 8, 15, h), h, 90.0, 1.0, "active") for h in range(1, 8)]
    capped = {r.run_id: r.status for r in R.cap_active_runs(_runs(spark, rows)).collect()}
    assert [capped[i] for i in range(1, 8)] == ["archived"] * 2 + ["active"] * 5
    rows = [(2026, 8, dt.datetime(2026, 8, d, h), 1, 90.0, 1.0, "active") for d in (15, 16) for h in (1, 2)]
    capped = {r.run_id: r.status for r in R.cap_active_runs(_runs(spark, rows)).collect()}
    assert [capped[i] for i in range(1, 5)] == ["archived", "archived", "active", "active"]
    again = {r.run_id: r.status for r in R.cap_active_runs(R.cap_active_runs(_runs(spark, rows))).collect()}
    assert again == capped


def test_archive_past_target_on_one_day(spark):
    day = dt.datetime(2026, 8, 20, 9)
    runs = _runs(spark, [(2026, 8, day, 1, 90.0, 1.0, "active"), (2026, 9, day, 2, 90.0, 1.0, "active")])
    got = {r.month: r.status for r in R.archive_past_targets(runs, "2026-09-01").collect()}
    assert got == {8: "archived", 9: "active"}


def test_failing_cap_leaves_the_appended_rows(spark, tmp_path, monkeypatch):
    # A made-up run, and a cap that fails only once its rows are computed.
    base = data_dir("sf0.001")
    batch = _runs(spark, [(2026, 8, dt.datetime(2026, 8, 20, 9), 1, 90.0, 1.0, "active")]).withColumn("run_id", F.lit(-1).cast("bigint"))
    stored = J._runs(spark, base).count()
    monkeypatch.setattr(R, "cap_active_runs", lambda runs, n: runs.withColumn("status", F.raise_error(F.lit("made-up failure")).cast("string")))
    with pytest.warns(UserWarning, match="cap failed"):
        path = J.run_append(spark, base, batch, str(tmp_path))
    written = spark.read.parquet(path)
    assert written.count() == stored + 1 and written.where("run_id = -1").first().status == "active"
