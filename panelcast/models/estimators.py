"""NumPy estimators fitted on one series' training rows inside a Spark task.

Each function takes training features ``X`` (rows x 14), labels ``y`` and rows to score ``Xs``,
and returns predictions for ``Xs``. They are small on purpose: a series has a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from panelcast.models import trees


def zscore(X: np.ndarray, *others: np.ndarray):
    """Scale by training mean and population deviation (deviation 1 for constant columns)."""
    m = X.mean(axis=0)
    s = X.std(axis=0)
    s = np.where(s > 0, s, 1.0)
    return [(X - m) / s] + [(o - m) / s for o in others]


def ridge_weights(X, y, alpha=1.0):
    """Weights and unpenalised intercept of least squares + alpha * |w|^2, solved through the SVD."""
    xm, ym = X.mean(axis=0), y.mean()
    U, s, Vt = np.linalg.svd(X - xm, full_matrices=False)
    w = Vt.T @ ((s / (s * s + alpha)) * (U.T @ (y - ym)))
    return w, ym - xm @ w


def ridge(X, y, Xs, alpha=1.0):
    w, intercept = ridge_weights(X, y, alpha)
    return Xs @ w + intercept


def _optimal(G, c, l1, l2, idx, w, rel=1e-9) -> bool:
    """Optimality conditions of the scaled problem at ``w``."""
    grad = c - G @ w - l2 * w
    tol = rel * max(1.0, float(np.abs(c).max()))
    act = idx[w[idx] != 0]
    rest = idx[w[idx] == 0]
    return bool(np.all(np.abs(grad[act] - l1[act] * np.sign(w[act])) <= tol)
                and np.all(np.abs(grad[rest]) <= l1[rest] + tol))


def _active_set(G, c, l1, l2, idx, max_steps=500):
    """Exact solution of the scaled problem by an active-set method, or None if it cycles.

    Starting from all-zero weights, the coordinate that most violates the optimality conditions
    joins with the sign of its gradient; coordinates whose solved sign flips leave again.
    """
    p = len(c)
    act: list[int] = []
    sgn = np.zeros(p)
    w = np.zeros(p)
    scale = max(1.0, float(np.abs(c).max()))
    for _ in range(max_steps):
        if act:
            A = G[np.ix_(act, act)] + np.diag(l2[act])
            rhs = c[act] - l1[act] * sgn[act]
            # Least squares keeps the step defined when active columns are exactly collinear.
            sol = np.linalg.lstsq(A, rhs, rcond=1e-12)[0]
            # What it leaves over is a direction that changes no fit, only lowers the penalty: follow it until a weight is gone.
            idle = rhs - A @ sol
            shrinking = w[act] * idle < 0
            if np.abs(idle).max() > 1e-9 * scale and shrinking.any():
                steps = np.full(len(act), np.inf)
                steps[shrinking] = -w[act][shrinking] / idle[shrinking]
                gone = steps <= steps.min() * (1 + 1e-12)
                w[act] = np.where(gone, 0.0, w[act] + steps.min() * idle)
                sgn[np.array(act)[gone]] = 0.0
                act = [j for j, out in zip(act, gone) if not out]
                continue
            flipped = [k for k, j in enumerate(act) if np.sign(sol[k]) != sgn[j]]
            if flipped:
                # step towards the solution until the first weight crosses zero, then drop it
                cur = w[act]
                steps = [cur[k] / (cur[k] - sol[k]) if cur[k] != sol[k] else 1.0 for k in flipped]
                t = min(max(0.0, min(steps)), 1.0)
                w[act] = cur + t * (sol - cur)
                drop = {act[k] for k, st in zip(flipped, steps) if st <= t + 1e-12}
                for j in drop:
                    w[j] = 0.0
                    sgn[j] = 0.0
                act = [j for j in act if j not in drop]
                continue
            w[:] = 0.0
            w[act] = sol
        grad = c - G @ w - l2 * w
        slack = np.abs(grad) - l1
        slack[act] = -np.inf
        mask = np.zeros(p, dtype=bool)
        mask[idx] = True
        slack[~mask] = -np.inf
        j = int(np.argmax(slack))
        if slack[j] <= 1e-10 * scale:
            return w if _optimal(G, c, l1, l2, idx, w) else None
        act.append(j)
        sgn[j] = np.sign(grad[j])
    return None


def elastic_net(X, y, Xs, alpha=1.0, l1_ratio=1.0, max_passes=10_000):
    """Predictions of ``elastic_net_weights``."""
    w, b = elastic_net_weights(X, y, alpha, l1_ratio, max_passes)
    return Xs @ w + b


def elastic_net_weights(X, y, alpha=1.0, l1_ratio=1.0, max_passes=10_000):
    """Minimise (1/2m)|y - b - Xw|^2 + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2.

    Solved on columns scaled to unit deviation with per-coordinate penalties, which keeps the
    optimum of the unscaled problem: an exact active-set method first, and cyclic coordinate
    descent (at most ``max_passes`` passes) if that does not settle. Lasso is ``l1_ratio=1``.
    """
    m = len(y)
    xm, ym = X.mean(axis=0), y.mean()
    sd = X.std(axis=0)
    live = sd > 0
    Z = np.zeros_like(X, dtype=float)
    Z[:, live] = (X[:, live] - xm[live]) / sd[live]
    G = (Z.T @ Z) / m
    c = (Z.T @ (y - ym)) / m
    sdl = np.where(live, sd, 1.0)
    l1 = alpha * l1_ratio / sdl
    l2 = alpha * (1.0 - l1_ratio) / sdl ** 2
    idx = np.flatnonzero(live)
    v = _active_set(G, c, l1, l2, idx)
    if v is None:
        v = np.zeros(X.shape[1])
        for _ in range(max_passes):
            before = v.copy()
            for j in idx:
                r = c[j] - G[j] @ v + G[j, j] * v[j]
                v[j] = np.sign(r) * max(abs(r) - l1[j], 0.0) / (G[j, j] + l2[j])
            if np.max(np.abs(v - before), initial=0.0) <= 1e-13 * max(1.0, float(np.abs(v).max(initial=0.0))):
                break
    w = np.where(live, v / sdl, 0.0)
    return w, ym - xm @ w


def polynomial_terms(X: np.ndarray) -> np.ndarray:
    """Degree-2 terms without a constant: the features, then each product x_i * x_j for i <= j."""
    n, f = X.shape
    iu, ju = np.triu_indices(f)
    return np.hstack([X, X[:, iu] * X[:, ju]])


def polynomial(X, y, Xs):
    """Least squares on z-scored degree-2 terms with an intercept; minimum-norm weights."""
    P, Ps = zscore(polynomial_terms(X), polynomial_terms(Xs))
    ym = y.mean()
    w, *_ = np.linalg.lstsq(P - P.mean(axis=0), y - ym, rcond=None)
    return Ps @ w + (ym - P.mean(axis=0) @ w)


def knn(X, y, Xs, k=5, train_order=None):
    """Mean label of the ``k`` nearest training rows on z-scored features; ties go to earlier rows."""
    Z, Zs = zscore(X, Xs)
    d = ((Zs[:, None, :] - Z[None, :, :]) ** 2).sum(axis=2)
    order = np.arange(len(y)) if train_order is None else train_order
    pick = np.lexsort((np.broadcast_to(order, d.shape), d), axis=1)[:, : min(k, len(y))]
    return y[pick].mean(axis=1)


def svr(X, y, Xs, C=1000.0, epsilon=0.1, tol=1e-3, max_iter=1_000_000):
    """Epsilon-insensitive support vector regression with an RBF kernel on z-scored features.

    Sequential minimal optimisation with second-order working-set selection on the dual; gamma is
    1 / (features * variance of the scaled training values).
    """
    Z, Zs = zscore(X, Xs)
    var = Z.var()
    gamma = 1.0 / (Z.shape[1] * var) if var > 0 else 1.0
    sq = (Z * Z).sum(1)
    K = np.exp(-gamma * np.maximum(sq[:, None] + sq[None, :] - 2 * Z @ Z.T, 0))
    n = len(y)
    sign = np.concatenate([np.ones(n), -np.ones(n)])
    both = np.hstack([K, K])  # a row's kernel values beside its two multipliers
    curve = 2.0 - 2.0 * both
    curve[curve <= 0] = 1e-12
    a = np.zeros(2 * n)
    # Minus each multiplier's slope times its sign; the bounds are zero where it may still move that way, else infinite.
    mg = np.concatenate([y - epsilon, y + epsilon]).astype(float)
    up = np.where(sign > 0, 0.0, -np.inf)
    low = np.where(sign < 0, 0.0, np.inf)
    for _ in range(max_iter):
        i = int(np.argmax(mg + up))
        b = (mg[i] + up[i]) - (mg + low)
        if b.max() < tol:
            break
        np.maximum(b, 0.0, out=b)
        b *= b
        b /= curve[i % n]
        j = int(np.argmax(b))
        Ki, Kj = both[i % n], both[j % n]
        Gi, Gj = -sign[i] * mg[i], -sign[j] * mg[j]
        q = max(2.0 - 2.0 * Ki[j], 1e-12)
        ai, aj = a[i], a[j]
        if sign[i] != sign[j]:
            delta = (-Gi - Gj) / q
            diff = ai - aj
            ai += delta; aj += delta
            if diff > 0 and aj < 0:
                aj, ai = 0.0, diff
            elif diff <= 0 and ai < 0:
                ai, aj = 0.0, -diff
            if diff > 0 and ai > C:
                ai, aj = C, C - diff
            elif diff <= 0 and aj > C:
                aj, ai = C, C + diff
        else:
            delta = (Gi - Gj) / q
            total = ai + aj
            ai -= delta; aj += delta
            if total > C and ai > C:
                ai, aj = C, total - C
            elif total <= C and aj < 0:
                aj, ai = 0.0, total
            if total > C and aj > C:
                aj, ai = C, total - C
            elif total <= C and ai < 0:
                ai, aj = 0.0, total
        mg -= Ki * (sign[i] * (ai - a[i])) + Kj * (sign[j] * (aj - a[j]))
        for k, moved in ((i, ai), (j, aj)):
            a[k] = moved
            up[k] = 0.0 if (moved < C if sign[k] > 0 else moved > 0) else -np.inf
            low[k] = 0.0 if (moved > 0 if sign[k] > 0 else moved < C) else np.inf
    free = (a > 0) & (a < C)
    yg = -mg
    if free.any():
        rho = yg[free].mean()
    else:
        upper = np.where(((sign > 0) & (a >= C)) | ((sign < 0) & (a <= 0)), yg, np.inf).min()
        lower = np.where(((sign > 0) & (a <= 0)) | ((sign < 0) & (a >= C)), yg, -np.inf).max()
        rho = (upper + lower) / 2 if np.isfinite(upper) and np.isfinite(lower) else 0.0
    beta = a[:n] - a[n:]
    sqs = (Zs * Zs).sum(1)
    Ks = np.exp(-gamma * np.maximum(sqs[:, None] + sq[None, :] - 2 * Zs @ Z.T, 0))
    return Ks @ beta - rho


#: Gradient steps solved together.
SGD_BLOCK = 64


def sgd_steps(Z, y, w, b, eta, alpha):
    """One gradient step per row, in order: the weights and intercept after them, and each row's error before its step.

    A row's error depends linearly on those of the rows before it, so all of them solve one triangular system.
    """
    kept = np.cumprod(1.0 - eta * alpha)  # what the penalty leaves of a weight after each step
    before = np.concatenate([[1.0], kept[:-1]])
    pull = np.tril((Z @ Z.T) * (before[:, None] / kept) + 1.0, -1) * eta
    err = np.linalg.solve(pull + np.eye(len(y)), before * (Z @ w) + b - y)
    step = eta * err
    return kept[-1] * w - (step * (kept[-1] / kept)) @ Z, b - step.sum(), err


def sgd(X, y, Xs, alpha=1e-4, eta0=0.01, power_t=0.25, max_epochs=1000, tol=1e-3, patience=5, seed=42):
    """Linear model by stochastic gradient descent on z-scored features (squared loss, L2 penalty).

    Inverse-scaling learning rate; stops after ``patience`` epochs without the epoch loss falling
    by ``tol``, or after ``max_epochs``.
    """
    Z, Zs = zscore(X, Xs)
    rng = np.random.default_rng(seed)
    n, f = Z.shape
    w = np.zeros(f)
    b = 0.0
    t = 1
    best = np.inf
    stall = 0
    for _ in range(max_epochs):
        loss = 0.0
        order = rng.permutation(n)
        for rows in np.split(order, range(SGD_BLOCK, n, SGD_BLOCK)):
            eta = eta0 / np.arange(t, t + len(rows)) ** power_t
            w, b, err = sgd_steps(Z[rows], y[rows], w, b, eta, alpha)
            loss += 0.5 * float(err @ err)
            t += len(rows)
        loss /= n
        if loss > best - tol:
            stall += 1
            if stall >= patience:
                break
        else:
            stall = 0
        best = min(best, loss)
    return Zs @ w + b


def lasso(X, y, Xs):
    return elastic_net(X, y, Xs, alpha=1.0, l1_ratio=1.0)


def elastic_net_half(X, y, Xs):
    return elastic_net(X, y, Xs, alpha=1.0, l1_ratio=0.5)


# Candidate models by the name reported in leaderboards.
CANDIDATES = {
    "Ridge": ridge,
    "Lasso": lasso,
    "ElasticNet": elastic_net_half,
    "KNeighborsRegressor": knn,
    "SVR": svr,
    "DecisionTreeRegressor": trees.decision_tree,
    "RandomForestRegressor": trees.random_forest,
    "ExtraTreesRegressor": trees.extra_trees,
    "GradientBoostingRegressor": trees.boosted_trees,
    "AdaBoostRegressor": trees.adaboost_r2,
    "SGDRegressor": sgd,
    "PolynomialRegression (deg 2)": polynomial,
}

#: Models that fit many series at once, with the same results as one by one, and how many share a core's cache well.
FIT_ALL = {trees.boosted_trees: trees.boosted_trees_of_all, trees.adaboost_r2: trees.adaboost_r2_of_all}
AT_ONCE = 24


def fit_each(fit: Callable[..., np.ndarray], series: list[trees.Series], options: dict) -> list[np.ndarray | Exception]:
    """The predictions of ``fit`` for every series' scored rows, or the error with which it fails on that series."""
    if fit in FIT_ALL and len(series) > 1:
        try:
            return [found for i in range(0, len(series), AT_ONCE) for found in FIT_ALL[fit](series[i:i + AT_ONCE], **options)]
        except Exception:  # one by one, the other series still get their predictions
            pass
    found = []
    for one in series:
        try:
            found.append(fit(*one, **options))
        except Exception as failure:  # a model may fail in any way; the others go on
            found.append(failure)
    return found
