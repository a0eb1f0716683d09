"""Models: closed forms, optimality conditions, planted signals, laws, and expected-result SQL for inputs."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from oracle import assert_same, data_dir

from panelcast.models import estimators as E
from panelcast.models import fitting as M
from panelcast.models import models_sql as Q
from panelcast.models import trees as T
from panelcast.plans import models as J

CASES = [
    ("impute_mean", J.impute_mean, Q.IMPUTE_MEAN_SQL),
    ("standardize", J.standardize, Q.STANDARDIZE_SQL),
    ("naive_seasonal_baseline", J.naive_seasonal_baseline, Q.NAIVE_SEASONAL_BASELINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base, rel_tol=1e-7) >= 0


@pytest.fixture(scope="module")
def planted():
    # Made-up regression data: a linear signal in mixed-scale columns plus a little noise.
    rng = np.random.default_rng(7)
    X = rng.normal(size=(120, 14)) * np.r_[np.full(5, 1e4), np.ones(9)]
    y = X[:, 0] * 0.3 - 2.0 * X[:, 6] + rng.normal(size=120) * 5 + 1000
    return X, y, X[:20] + 1.0


def test_ridge_matches_normal_equations(planted):
    X, y, Xs = planted
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(14), Xc.T @ yc)
    assert np.allclose(E.ridge(X, y, Xs), Xs @ w + y.mean() - X.mean(0) @ w, rtol=1e-9)


@pytest.mark.parametrize("l1_ratio", [1.0, 0.5])
def test_elastic_net_meets_optimality_conditions(planted, l1_ratio):
    X, y, _ = planted
    m = len(y)
    w, b = E.elastic_net_weights(X, y, 1.0, l1_ratio)
    grad = X.T @ (y - b - X @ w) / m - (1.0 - l1_ratio) * w
    lam = 1.0 * l1_ratio
    active = np.abs(w) > 1e-9
    assert np.allclose(grad[active], lam * np.sign(w[active]), atol=1e-4 * lam)
    assert np.all(np.abs(grad[~active]) <= lam * (1 + 1e-4))


def test_polynomial_fits_a_quadratic_exactly():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 14))
    y = 3 * X[:, 0] * X[:, 1] - X[:, 2] ** 2 + 5
    Xs = rng.normal(size=(10, 14))
    assert np.allclose(E.polynomial(X, y, Xs), 3 * Xs[:, 0] * Xs[:, 1] - Xs[:, 2] ** 2 + 5, atol=1e-6)


def test_knn_mean_of_nearest_with_ties_to_earlier_rows():
    X = np.array([[0.0] * 14, [1.0] * 14, [-1.0] * 14, [5.0] * 14, [6.0] * 14, [7.0] * 14])
    y = np.array([10.0, 20.0, 30.0, 40.0, 50.0, 60.0])
    got = E.knn(X, y, np.zeros((1, 14)), k=3)
    assert got[0] == pytest.approx(20.0)


def test_svr_meets_its_tube_on_a_smooth_signal():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 14))
    y = np.sin(X[:, 0]) * 10
    pred = E.svr(X, y, X)
    assert np.mean(np.abs(pred - y)) < 1.0


@pytest.mark.parametrize("fn", [T.decision_tree, T.random_forest, T.extra_trees, T.adaboost_r2])
def test_tree_predictions_stay_in_label_range_and_repeat(planted, fn):
    X, y, Xs = planted
    a, b = fn(X, y, Xs), fn(X, y, Xs)
    assert np.array_equal(a, b)
    assert a.min() >= y.min() - 1e-9 and a.max() <= y.max() + 1e-9


def peak_megabytes(fit, *data):
    tracemalloc.start()
    try:
        fit(*data)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_extra_trees_search_splits_in_small_blocks(planted):
    assert peak_megabytes(T.extra_trees, *planted) < 30


def test_forest_grows_in_small_blocks(planted):
    assert peak_megabytes(T.random_forest, *planted) < 30


def test_lasso_settles_on_collinear_features_without_passes():
    # A made-up seasonal series with the usual features, some of which are sums of others.
    month = np.arange(300)
    v = np.round(50_000 + 100 * month + 3_000 * np.sin(month / 6 * np.pi) + np.random.default_rng(0).normal(size=300) * 500)
    at = month[13:]
    lag = {k: v[at - k] for k in range(1, 14)}
    X = np.column_stack([2000 + at // 12, at % 12 + 1, at + 1, np.sin(at / 6 * np.pi), np.cos(at / 6 * np.pi), *(lag[k] for k in (1, 2, 3, 6, 12)),
                         sum(lag[k] for k in (1, 2, 3)) / 3, sum(lag[k] for k in range(1, 7)) / 6, lag[1] - lag[2], lag[1] - lag[13]])
    w, b = E.elastic_net_weights(X, v[at], max_passes=0)
    grad = X.T @ (v[at] - b - X @ w) / len(at)
    assert np.abs(w).max() > 0 and np.all(np.abs(grad) <= 1.001)
    assert np.allclose(grad[w != 0], np.sign(w[w != 0]), atol=1e-3)


def test_gradient_steps_solved_together_equal_single_ones(planted):
    X, y, _ = planted
    Z, eta = E.zscore(X)[0], 0.01 / np.arange(1, len(y) + 1) ** 0.25
    w, b, errors = np.zeros(14), 0.0, []
    for row, label, rate in zip(Z, y, eta):
        errors.append(row @ w + b - label)
        w, b = w - rate * (errors[-1] * row + 0.1 * w), b - rate * errors[-1]
    got = E.sgd_steps(Z, y, np.zeros(14), 0.0, eta, 0.1)
    assert all(np.allclose(a, b, rtol=1e-9) for a, b in zip(got, (w, b, errors)))


def test_shallow_trees_take_no_more_memory_the_deeper_they_are(planted):
    series = [planted] * 8
    shallow, deep = (peak_megabytes(lambda: T.adaboost_r2_of_all(series, rounds=3, depth=depth)) for depth in (2, 6))
    assert deep < 1.5 * shallow


def test_equal_splits_go_to_the_first_feature(planted):
    X, y, Xs = planted[0][:60], planted[1][:60], planted[2]
    mirrored, elsewhere = np.hstack([X, -X]), np.hstack([Xs, np.zeros_like(Xs)])
    assert np.array_equal(T.boosted_trees(mirrored, y, elsewhere, rounds=60), T.boosted_trees(X, y, Xs, rounds=60))


def test_depth_five_tree_has_at_most_32_values(planted):
    X, y, _ = planted
    assert len(np.unique(T.decision_tree(X, y, X))) <= 32


def test_rows_reach_their_leaves_while_shallow_trees_grow(planted, monkeypatch):
    X, y, Xs = planted
    w = np.arange(len(y)) % 3
    bins = T.Bins(X)
    values = T.shallow_values(bins, bins.with_others(X), y, w, 4)
    assert np.array_equal(values[:len(y)], values[len(y):])
    for v in np.unique(values):
        leaf = values[:len(y)] == v
        assert np.isclose(v, np.average(y[leaf], weights=w[leaf]))
    monkeypatch.delattr(T.TreeSet, "predict_each")
    assert all(np.isfinite(fit(X, y, Xs)).all() for fit in (T.boosted_trees, T.adaboost_r2))


@pytest.mark.parametrize("fn", [T.random_forest, T.extra_trees])
def test_forests_grow_only_where_scored_rows_lead(planted, fn, monkeypatch):
    X, y, Xs = planted
    split, nodes = T.TreeSet.split, []
    monkeypatch.setattr(T.TreeSet, "split", lambda trees, ids, *cut: nodes.append(len(ids)) or split(trees, ids, *cut))
    everywhere = fn(X, y, np.vstack([Xs[:1], X]))
    grown = sum(nodes)
    nodes.clear()
    assert fn(X, y, Xs[:1])[0] == everywhere[0]
    assert sum(nodes) < grown / 3


@pytest.mark.parametrize("together,alone", [(T.boosted_trees_of_all, T.boosted_trees), (T.adaboost_r2_of_all, T.adaboost_r2)])
def test_series_boosted_together_equal_single_ones(planted, together, alone):
    X, y, Xs = planted
    series = [(X, y, Xs), (X[:30], np.round(y[:30]), Xs[:1]), (X[:1], y[:1], Xs), (X, np.ones(len(y)), Xs[:3])]
    for found, one in zip(together(series, rounds=40), series, strict=True):
        assert np.allclose(found, alone(*one, rounds=40), rtol=1e-9)


def test_boosting_fits_training_rows(planted):
    X, y, _ = planted
    fit = T.boosted_trees(X, y, X)
    assert 1 - ((fit - y) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.9


def test_evaluate_candidates_ranks_every_model(spark):
    board = J.evaluate_candidates(spark, data_dir("sf0.001")).toPandas()
    assert set(board.model) == set(J.ALL_CANDIDATES)
    for _, g in board.groupby("series_id"):
        assert sorted(g["rank"]) == list(range(1, len(J.ALL_CANDIDATES) + 1))
    assert board.loc[board.status == "failed", "prediction"].isna().all()


def test_series_stay_whole_across_batches():
    rows = pd.DataFrame({"model": ["a"] * 7 + ["b"] * 3, "series_id": [None, None, "x", "x", "x", "y", "y", "x", "x", "y"], "period": range(10)})
    for size in (1, 2, 3, 10):
        bundles = list(M.neighbours([rows[i:i + size] for i in range(0, 10, size)], "model"))
        assert [[list(series["period"]) for series in bundle] for bundle in bundles] == [[[0, 1], [2, 3, 4], [5, 6]], [[7, 8], [9]]]
