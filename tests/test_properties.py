"""Property tests: results ignore row order and partitioning, series do not influence each other,
features never look ahead, and retention and ingest are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import features as FE
from panelcast.operators import registry as R
from panelcast.operators import series as S

OBS = "series_id STRING, year INT, month STRING, value BIGINT"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _series(draw, sid):
    n = draw(st.integers(min_value=1, max_value=30))
    start = draw(st.integers(min_value=0, max_value=24))
    rows = []
    for i in range(n):
        k = start + i
        if draw(st.booleans()) and i not in (0, n - 1):
            continue  # an absent month
        v = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)))
        rows.append((sid, 2020 + k // 12, f"{k % 12 + 1:02d}", v))
    return rows


@st.composite
def panels(draw):
    return _series(draw, "a") + _series(draw, "b")


def _features(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, OBS)
    if partitions:
        df = df.repartition(partitions).orderBy(F.rand(partitions))
    out = FE.build_features(S.interpolate_gaps(df))
    return sorted(tuple(r) for r in out.collect())


@SETTINGS
@given(rows=panels(), parts=st.integers(min_value=1, max_value=7))
def test_features_ignore_row_order_and_partitioning(spark, rows, parts):
    assert _features(spark, rows) == _features(spark, list(reversed(rows)), parts)


@SETTINGS
@given(rows=panels())
def test_adding_a_series_leaves_the_others_alone(spark, rows):
    only_a = [r for r in rows if r[0] == "a"]
    with_b = [r for r in _features(spark, rows) if r[0] == "a"]
    assert _features(spark, only_a) == with_b


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=10_000), min_size=2, max_size=30),
       cut=st.integers(min_value=0, max_value=29), bump=st.integers(min_value=1, max_value=1000))
def test_features_at_a_month_ignore_that_month_and_later(spark, values, cut, bump):
    # Features are computed on an already repaired (gap-free) series: repair itself interpolates
    # from the next known value by design.
    cut = cut % len(values)
    periods = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(len(values))]
    schema = "series_id STRING, period DATE, value BIGINT"
    base = spark.createDataFrame([("a", p, v) for p, v in zip(periods, values)], schema)
    bumped = spark.createDataFrame(
        [("a", p, v + bump if i >= cut else v) for i, (p, v) in enumerate(zip(periods, values))], schema)
    f1 = {r.period: tuple(r)[3:] for r in FE.build_features(base).collect()}
    f2 = {r.period: tuple(r)[3:] for r in FE.build_features(bumped).collect()}
    assert f1[periods[cut]] == f2[periods[cut]]


RUNS = (
    "run_id BIGINT, series_id STRING, framework STRING, year INT, month INT, run_timestamp TIMESTAMP_NTZ, "
    "prediction BIGINT, model STRING, r2 DOUBLE, rmse DOUBLE, mae DOUBLE, status STRING"
)


@st.composite
def run_sets(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        rows.append((
            i, draw(st.sampled_from(["s1", "s2"])), draw(st.sampled_from(["automl", "autosklearn"])), 2026,
            draw(st.integers(min_value=3, max_value=6)),
            dt.datetime(2026, 5, draw(st.integers(min_value=1, max_value=3)), draw(st.integers(min_value=0, max_value=23))),
            100, "M", float(draw(st.integers(min_value=0, max_value=100))), 1.0, 1.0,
            draw(st.sampled_from(["active", "archived"])),
        ))
    return rows


@SETTINGS
@given(rows=run_sets())
def test_retention_is_idempotent_and_loses_no_run(spark, rows):
    runs = spark.createDataFrame(rows, RUNS)
    once = R.cap_active_runs(runs)
    twice = R.cap_active_runs(once)
    a = {r.run_id: r.status for r in once.collect()}
    assert a == {r.run_id: r.status for r in twice.collect()}
    assert set(a) == {r[0] for r in rows}
    per_pair = {}
    for r in once.collect():
        per_pair[(r.series_id, r.framework)] = per_pair.get((r.series_id, r.framework), 0) + (r.status == "active")
    assert all(v <= 5 for v in per_pair.values())
    assert all(a[r[0]] == "archived" for r in rows if r[-1] == "archived")
