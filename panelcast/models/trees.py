"""Regression trees grown level by level for many trees at once.

All trees of an ensemble grow together: at each depth, every open node of every tree searches
its best split in a handful of vectorised NumPy operations, so a 500-tree forest over one series
costs a few dozen array passes rather than one Python loop per node. The rows to score move down with
the growing trees, and a branch that none of them has reached is not grown further, as it has no part in any prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: One series to learn and forecast: training features, labels and scored features.
Series = tuple[np.ndarray, np.ndarray, np.ndarray]


class TreeSet:
    """Flat arrays describing a set of binary regression trees (roots are nodes 0..n_trees-1), and where in them the rows ``scored`` are."""

    def __init__(self, n_trees: int, scored: np.ndarray):
        self.scored = scored
        self.at = np.tile(np.arange(n_trees), len(scored))
        self.moving = np.arange(len(self.at))
        self.n_trees = n_trees
        self.feature = np.full(n_trees, -1, dtype=np.int64)
        self.threshold = np.zeros(n_trees)
        self.left = np.full(n_trees, -1, dtype=np.int64)
        self.right = np.full(n_trees, -1, dtype=np.int64)
        self.value = np.zeros(n_trees)

    def add_nodes(self, k: int) -> np.ndarray:
        start = len(self.feature)
        self.feature = np.concatenate([self.feature, np.full(k, -1, dtype=np.int64)])
        self.threshold = np.concatenate([self.threshold, np.zeros(k)])
        self.left = np.concatenate([self.left, np.full(k, -1, dtype=np.int64)])
        self.right = np.concatenate([self.right, np.full(k, -1, dtype=np.int64)])
        self.value = np.concatenate([self.value, np.zeros(k)])
        return np.arange(start, start + k)

    def split(self, ids: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Give nodes a left and a right child each; returns the children, pair after pair."""
        kids = self.add_nodes(2 * len(ids))
        self.feature[ids], self.threshold[ids] = feature, threshold
        self.left[ids], self.right[ids] = kids[0::2], kids[1::2]
        return kids

    def follow(self) -> np.ndarray:
        """Move the scored rows of nodes that have been split into the children; returns for every node whether one has just come there."""
        node = self.at[self.moving]
        inner = self.feature[node] >= 0
        self.moving, node = self.moving[inner], node[inner]
        x = self.scored[self.moving // self.n_trees, self.feature[node]]
        node = np.where(x <= self.threshold[node], self.left[node], self.right[node])
        self.at[self.moving] = node
        reached = np.zeros(len(self.feature), dtype=bool)
        reached[node] = True
        return reached

    def predict_each(self) -> np.ndarray:
        """Predictions of every grown tree for every scored row: shape (rows, trees)."""
        self.follow()
        return self.value[self.at].reshape(len(self.scored), self.n_trees)


class Bins:
    """Column bins and every row's bin. By default each distinct value is its own bin (exact
    splits); with ``max_bins`` a column with more distinct values is cut at quantiles instead."""

    def __init__(self, X: np.ndarray, max_bins: int | None = None):
        cols = []
        cuts = []
        values = []
        for j in range(X.shape[1]):
            v = np.unique(X[:, j])
            if max_bins is not None and len(v) > max_bins:
                edges = np.unique(np.quantile(X[:, j], np.linspace(0, 1, max_bins + 1)[1:], method="higher"))
                cut = edges[:-1]
            else:
                edges = v
                mid = (v[:-1] + v[1:]) / 2.0
                cut = np.where(mid >= v[1:], v[:-1], mid)
            cols.append(np.searchsorted(edges, X[:, j], side="left"))
            cuts.append(cut)
            values.append(edges)
        self.codes = np.column_stack(cols)
        self.by_value = np.ascontiguousarray(np.argsort(self.codes, axis=0, kind="stable").T)
        self.in_order = np.sort(self.codes.T, axis=1).astype(np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        width = max(len(c) + 1 for c in cuts)
        self.cuts = np.full((X.shape[1], width), np.inf)
        self.values = np.full((X.shape[1], width), np.inf)
        for j, (c, v) in enumerate(zip(cuts, values)):
            self.cuts[j, : len(c)] = c
            self.values[j, : len(v)] = v

    def with_others(self, Xs: np.ndarray) -> np.ndarray:
        """The bins of the rows that were cut up, followed by those of ``Xs``: shape (features, rows)."""
        others = [np.searchsorted(cuts, x, side="left") for cuts, x in zip(self.cuts, Xs.T)]
        return np.concatenate([self.codes.T, np.array(others)], axis=1)


#: Rows, counted once per tree, whose splits are searched together: few enough for a core's cache.
ROWS_AT_ONCE = 8_000


class OpenNodes:
    """The nodes of one depth that may still split, and their rows, node after node."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids, counts
        self.starts = np.cumsum(counts) - counts

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value per node as a value per row."""
        return np.repeat(values, self.counts, axis=-1)

    def blocks(self) -> Iterator[tuple[OpenNodes, slice, slice]]:
        """Runs of nodes with about ``ROWS_AT_ONCE`` rows together, and their places among the nodes and the rows."""
        ends = self.starts + self.counts
        first = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, self.starts[first] + ROWS_AT_ONCE, side="right")))
            yield OpenNodes(self.ids[first:last], self.counts[first:last]), slice(first, last), slice(self.starts[first], ends[last - 1])
            first = last

    def settle(self, trees: TreeSet, w: np.ndarray, wy: np.ndarray, wyy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set the nodes' values; returns which nodes are not pure, and the nodes' weights and weighted label sums."""
        tw, ty, tyy = (np.add.reduceat(v, self.starts) for v in (w, wy, wyy))
        trees.value[self.ids] = ty / tw
        return (self.counts >= 2) & (tyy - np.square(ty, dtype=float) / tw > 1e-9 * np.maximum(tyy, 1.0)), tw, ty


def part_pairs(X: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best split of nodes that hold only the rows ``a`` and ``b``: the first feature in which they differ.

    Returns the feature, whether there is one, the two values in ascending order, and whether ``a`` has the lower one.
    """
    differ = X[a] != X[b]
    feature = np.argmax(differ, axis=1)
    xa, xb = X[a, feature], X[b, feature]
    return feature, differ[np.arange(len(a)), feature], np.minimum(xa, xb), np.maximum(xa, xb), xa < xb


def halfway(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    mid = (low + high) / 2.0
    return np.where(mid >= high, low, mid)


def whole_labels(y: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """Labels times a power of two for each series, as integers of so many bits: sums of them are exact, so equal splits gain the same."""
    size = np.frexp(np.maximum.reduceat(np.abs(y), starts))[1]
    return np.rint(np.ldexp(y, bits - np.repeat(size, np.diff(starts, append=len(y))))).astype(np.int64)


def split_gains(inst: np.ndarray, codes: np.ndarray, nodes: OpenNodes, w: np.ndarray | None, labels: np.ndarray, tw: np.ndarray) -> np.ndarray:
    """What nodes gain by a split behind each of their rows, for every feature's order ``inst`` of the rows; 0 where none is possible.

    ``codes`` are the rows' bins, ``w`` says how often a row counts (without it, once), ``labels`` are whole numbers
    already times ``w``, and ``tw`` are the nodes' weights. A row adds its label x the node's weight - its weight x the
    node's labels, which is 0 over the whole node. A split gains the square of that sum over the rows on its left,
    divided by the weights of both sides.
    """
    first, last = inst[0], nodes.starts + nodes.counts - 1
    pull = np.zeros(len(labels), dtype=np.int64)
    pull[first] = labels[first] * nodes.spread(tw) - (1 if w is None else w[first]) * nodes.spread(np.add.reduceat(labels[first], nodes.starts))
    gain = np.cumsum(pull[inst], axis=1).astype(float)
    gain *= gain
    left = np.arange(1, len(first) + 1) if w is None else np.cumsum(w[inst], axis=1)
    left -= nodes.spread(np.cumsum(tw) - tw)
    right = nodes.spread(tw) - left
    right[..., last] = 1
    left *= right
    gain /= left
    gain += 1e-300  # a split that gains nothing is still one
    parts = np.zeros(gain.shape, dtype=bool)
    np.not_equal(codes[:, :-1], codes[:, 1:], out=parts[:, :-1])
    parts[:, last] = False
    gain *= parts
    return gain


def grow_exact(X: np.ndarray, y: np.ndarray, Xs: np.ndarray, weights: np.ndarray, bins: Bins) -> TreeSet:
    """One full tree per row of ``weights`` (counts of shape (trees, rows); 0 leaves a row out of a tree), with exact splits.

    Trees are grown to the end wherever a row of ``Xs`` leads.

    Every feature keeps its own order of the rows, by node and then by value. A split parts each order into left and
    right rows without changing it otherwise, so only the roots are sorted.
    """
    t_count, n = weights.shape
    trees = TreeSet(t_count, Xs)
    w = weights.ravel()
    wy = (weights * y).ravel()
    fixed = (weights * whole_labels(y, bins.starts, 61 - 2 * n.bit_length())).ravel()
    wyy = (weights * (y * y)).ravel()
    grid = (bins.by_value[:, None, :] + n * np.arange(t_count)[:, None]).reshape(X.shape[1], -1)
    inst = grid[w[grid] > 0].reshape(X.shape[1], -1)
    codes = bins.codes.T.astype(np.int32)[np.arange(X.shape[1])[:, None], inst % n]
    nodes = OpenNodes(np.arange(t_count), np.count_nonzero(weights, axis=1))
    goes_left = np.zeros(len(w), dtype=bool)
    depth = 0
    while inst.size:
        first = inst[0]
        mixed, tw, _ = nodes.settle(trees, w[first], wy[first], wyy[first])
        pair = mixed & (nodes.counts == 2) & (depth >= 2)
        if pair.any():
            a, b = first[nodes.starts[pair]], first[nodes.starts[pair] + 1]
            feature, differ, low, high, a_left = part_pairs(X, a % n, b % n)
            kids = trees.split(nodes.ids[pair][differ], feature[differ], halfway(low, high)[differ])
            trees.value[kids[0::2]], trees.value[kids[1::2]] = ((wy[i] / w[i])[differ] for i in (np.where(a_left, a, b), np.where(a_left, b, a)))
        larger = mixed & ~pair
        if not larger.all():
            rows = np.flatnonzero(nodes.spread(larger))
            inst, codes = inst[:, rows], codes[:, rows]
            nodes, tw = OpenNodes(nodes.ids[larger], nodes.counts[larger]), tw[larger]
        if not inst.size:
            break
        gain = split_gains(inst, codes, nodes, w, fixed, tw)
        best = np.maximum.reduceat(gain, nodes.starts, axis=1)
        feature = np.argmax(best, axis=0)
        top = best[feature, np.arange(len(feature))]
        split = top > 0
        position = np.arange(inst.shape[1])
        hit = np.where(gain[nodes.spread(feature), position] == nodes.spread(top), position, inst.shape[1])
        at = np.where(split, np.minimum.reduceat(hit, nodes.starts), 0)
        low, high = codes[feature, at], codes[feature, np.minimum(at + 1, inst.shape[1] - 1)]
        # The first two levels cut halfway to the next value of all rows, deeper ones to the next value of the node.
        threshold = bins.cuts[feature, low] if depth < 2 else halfway(bins.values[feature, low], bins.values[feature, high])
        order = inst[0]
        goes_left[order] = bins.codes[order % n, nodes.spread(feature)] <= nodes.spread(low)
        left = goes_left[inst]
        right = ~left
        n_left = np.add.reduceat(left[0].astype(np.int64), nodes.starts)
        kids = trees.split(nodes.ids[split], feature[split], threshold[split]).reshape(-1, 2)
        reached = np.zeros((len(split), 2), dtype=bool)
        reached[split] = trees.follow()[kids]
        left &= nodes.spread(reached[:, 0])
        right &= nodes.spread(reached[:, 1])
        moved = np.concatenate([np.flatnonzero(side).reshape(len(inst), -1) for side in (left, right)], axis=1)
        inst, codes = inst.ravel()[moved], codes.ravel()[moved]
        counts = np.concatenate([n_left[reached[:, 0]], (nodes.counts - n_left)[reached[:, 1]]])
        nodes = OpenNodes(kids.T[reached[split].T], counts)
        depth += 1
    return trees


def between(low: np.ndarray, high: np.ndarray, share: np.ndarray) -> np.ndarray:
    cut = low + share * (high - low)
    return np.where(cut >= high, low, cut)


def best_draws(x: np.ndarray, y: np.ndarray, nodes: OpenNodes, draw: np.ndarray, tw: np.ndarray, ty: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best of the nodes' drawn thresholds: its feature, the threshold, whether it parts the node, and which rows go left."""
    lo, hi = np.minimum.reduceat(x, nodes.starts, axis=1), np.maximum.reduceat(x, nodes.starts, axis=1)
    cut = between(lo, hi, draw)
    below = x <= nodes.spread(cut)
    lw = np.add.reduceat(below, nodes.starts, axis=1, dtype=float)
    ly = np.add.reduceat(below * y, nodes.starts, axis=1)
    rw, ry = tw - lw, ty - ly
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((hi > lo) & (lw > 0) & (rw > 0), ly * ly / lw + ry * ry / rw, -np.inf)
    best, each = np.argmax(gain, axis=0), np.arange(len(tw))
    return best, cut[best, each], np.isfinite(gain[best, each]), below[nodes.spread(best), np.arange(len(y))]


def numbered_draws(keys: np.ndarray, first: int, last: int) -> np.ndarray:
    """Random 64-bit numbers ``first`` to ``last`` - 1 of every key (Steele et al., 2014), whichever others are drawn."""
    z = keys[:, None] + np.arange(first + 1, last + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def grow_random(X: np.ndarray, y: np.ndarray, Xs: np.ndarray, t_count: int, rng: np.random.Generator) -> TreeSet:
    """``t_count`` full trees on all rows, whose nodes draw one uniform threshold per feature.

    A threshold lies between the feature's least and greatest value in the node; the best of a node's thresholds is taken.
    Trees are grown to the end wherever a row of ``Xs`` leads. A node's draws depend on its place in the tree alone.
    """
    n, f = X.shape
    trees = TreeSet(t_count, Xs)
    columns = np.ascontiguousarray(X.T)
    inst = np.tile(np.arange(n), t_count)
    nodes = OpenNodes(np.arange(t_count), np.full(t_count, n))
    keys = rng.integers(2**64, size=t_count, dtype=np.uint64)
    while inst.size:
        label = y[inst]
        mixed, tw, ty = nodes.settle(trees, np.ones(len(inst)), label, label * label)
        keys = keys[mixed]
        draw = (numbered_draws(keys, 0, f) >> np.uint64(11)) * 2.0**-53
        inst = inst[np.flatnonzero(nodes.spread(mixed))]
        nodes, tw, ty = OpenNodes(nodes.ids[mixed], nodes.counts[mixed]), tw[mixed], ty[mixed]
        if not inst.size:
            break
        feature, threshold, split = np.empty(len(tw), dtype=np.int64), np.empty(len(tw)), np.empty(len(tw), dtype=bool)
        pair = nodes.counts == 2
        a, b = inst[nodes.starts[pair]], inst[nodes.starts[pair] + 1]
        feature[pair], split[pair], low, high, a_left = part_pairs(X, a, b)
        threshold[pair] = between(low, high, draw[pair, feature[pair]])
        inst = inst[np.flatnonzero(nodes.spread(~pair))]
        larger = OpenNodes(nodes.ids[~pair], nodes.counts[~pair])
        found = [best_draws(columns[:, inst[rows]], y[inst[rows]], some, draw[~pair][part].T, tw[~pair][part], ty[~pair][part])
                 for some, part, rows in larger.blocks()]
        if found:
            feature[~pair], threshold[~pair], split[~pair], left = (np.concatenate(v) for v in zip(*found))
        kids = trees.split(nodes.ids[split], feature[split], threshold[split]).reshape(-1, 2)
        ends = kids[pair[split]]
        trees.value[ends[:, 0]], trees.value[ends[:, 1]] = (y[i][split[pair]] for i in (np.where(a_left, a, b), np.where(a_left, b, a)))
        if not inst.size:
            break
        n_left = np.add.reduceat(left.astype(np.int64), larger.starts)
        parted = split[~pair]
        counts = np.column_stack([n_left, larger.counts - n_left])[parted]
        reached = trees.follow()[kids[~pair[split]]].ravel()
        # Rows move behind the other rows of their new node.
        rows = np.flatnonzero(larger.spread(parted))
        node = 2 * np.repeat(np.arange(len(counts)), counts.sum(axis=1)) + ~left[rows]
        rows, node = rows[reached[node]], node[reached[node]]
        inst = inst[rows[np.argsort(node, kind="stable")]]
        nodes = OpenNodes(kids[~pair[split]].ravel()[reached], counts.ravel()[reached])
        keys = numbered_draws(keys[~pair & split], f, f + 2).ravel()[reached]
    return trees


class Panel:
    """Training rows of several series, then their scored rows, each with the bins of its own series.

    A series is given as training features, labels and scored features.
    """

    def __init__(self, series: list[Series], max_bins: int | None = None):
        bins = [Bins(X, max_bins) for X, _, _ in series]
        codes = [b.with_others(Xs) for b, (_, _, Xs) in zip(bins, series)]
        sizes = [len(y) for _, y, _ in series]
        self.starts = np.cumsum(sizes) - sizes
        self.codes = np.concatenate([c[:, :n] for c, n in zip(codes, sizes)] + [c[:, n:] for c, n in zip(codes, sizes)], axis=1)
        self.by_value = np.concatenate([b.by_value + start for b, start in zip(bins, self.starts)], axis=1)
        self.in_order = np.concatenate([b.in_order for b in bins], axis=1)
        self.owner = np.concatenate([np.repeat(np.arange(len(series)), n) for n in (sizes, [len(Xs) for _, _, Xs in series])])
        self.y = np.concatenate([y for _, y, _ in series])
        self.ends = np.cumsum(np.concatenate([sizes, [len(Xs) for _, _, Xs in series]]))[:-1]

    def by_series(self, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Values of all rows as one array per series: those of the training rows and those of the scored rows."""
        parts = np.split(values, self.ends)
        return parts[:len(parts) // 2], parts[len(parts) // 2:]


def shallow_values(bins: Bins | Panel, codes: np.ndarray, y: np.ndarray, w: np.ndarray | None, max_depth: int, owner: np.ndarray | None = None) -> np.ndarray:
    """Every row's value in one tree of depth ``max_depth``, grown on the first ``len(y)`` rows of ``codes`` (features x rows).

    ``w`` says how often each of them counts; without it, each counts once. With ``owner``, the number of each row's
    series, every series gets a tree of its own and all trees grow at once. Splits are exact: every feature keeps its
    own order of the rows, by node and then by value, and a split parts each order without changing it otherwise.
    All rows move down with the growing tree by their bins, so none is looked up in it afterwards.
    """
    f, inst, binned = len(codes), bins.by_value, bins.in_order
    place = np.arange(codes.shape[1])
    at = np.zeros(len(place), dtype=np.int64) if owner is None else owner  # each row's node on this level, -1 once it has reached its leaf
    total = len(y) if w is None else int(w.sum())
    labels = whole_labels(y, bins.starts, 61 - 2 * total.bit_length())
    weighted, squares = y, y * y
    if w is not None:
        labels, weighted, squares = labels * w, y * w, squares * w
        drawn = np.flatnonzero(w[inst]).reshape(f, -1)
        inst, binned = inst.ravel()[drawn], binned.ravel()[drawn]
    first, value = inst[0], np.zeros(len(place))
    for depth in range(max_depth + 1):
        node = at[first]
        tw = np.bincount(node, None if w is None else w[first]).astype(np.int64)
        ty = np.bincount(node, weighted[first])
        value = np.where(at >= 0, (ty / tw)[at], value)
        if depth == max_depth:
            break
        tyy = np.bincount(node, squares[first])
        mixed = tyy - ty ** 2 / tw > 1e-9 * np.maximum(tyy, 1.0)
        nodes = OpenNodes(np.arange(len(tw)), np.bincount(node))
        gain = split_gains(inst, binned, nodes, w, labels, tw)
        best = np.maximum.reduceat(gain, nodes.starts, axis=1)
        feature = best.argmax(axis=0)
        top = best[feature, nodes.ids]
        split = mixed & (top > 0)
        n_split = np.count_nonzero(split)
        if not n_split:
            break
        hits = np.flatnonzero(gain[nodes.spread(feature), np.arange(len(first))] == nodes.spread(top))
        cut = binned[feature, hits[np.searchsorted(hits, nodes.starts)]]
        goes_right = codes[feature[at], place] > cut[at]
        kids = np.full(len(split) + 1, -1)
        kids[:-1][split] = np.arange(n_split)
        kid = kids[at]
        at = np.where(kid >= 0, kid + n_split * goes_right, -1)
        if depth == max_depth - 1:
            first = first[at[first] >= 0]
            continue
        sides = goes_right[inst]
        sides = [~sides, sides] if n_split == len(split) else [~sides & nodes.spread(split), sides & nodes.spread(split)]
        moved = np.concatenate([np.flatnonzero(side).reshape(f, -1) for side in sides], axis=1)
        inst, binned = inst.ravel()[moved], binned.ravel()[moved]
        first = inst[0]
    return value


def random_forest(X, y, Xs, n_trees=500, seed=42):
    """Mean of ``n_trees`` fully grown trees on bootstrap samples, all features per split."""
    rng = np.random.default_rng(seed)
    n = len(y)
    draws = rng.integers(0, n, size=(n_trees, n))
    w = np.bincount((draws + n * np.arange(n_trees)[:, None]).ravel(), minlength=n_trees * n).reshape(n_trees, n)
    bins = Bins(X)
    step = max(1, ROWS_AT_ONCE // n)
    parts = [grow_exact(X, y, Xs, w[i:i + step], bins).predict_each() for i in range(0, n_trees, step)]
    return np.concatenate(parts, axis=1).mean(axis=1)


def extra_trees(X, y, Xs, n_trees=500, seed=42):
    """Mean of ``n_trees`` extremely randomised trees grown on all rows."""
    return grow_random(X, y, Xs, n_trees, np.random.default_rng(seed)).predict_each().mean(axis=1)


def decision_tree(X, y, Xs, max_depth=5):
    bins = Bins(X)
    return shallow_values(bins, bins.with_others(Xs), y, None, max_depth)[len(y):]


def boosted_trees_of_all(series: list[Series], rounds=300, depth=4, rate=0.05) -> list[np.ndarray]:
    """Squared-error gradient boosting from the training mean, for every series on its own; their trees grow side by side."""
    panel = Panel(series, max_bins=64)
    n = len(panel.y)
    fit = np.array([np.mean(y) for _, y, _ in series], dtype=float)[panel.owner]
    for _ in range(rounds):
        fit += rate * shallow_values(panel, panel.codes, panel.y - fit[:n], None, depth, panel.owner)
    return panel.by_series(fit)[1]


def boosted_trees(X, y, Xs, **options):
    return boosted_trees_of_all([(X, y, Xs)], **options)[0]


def weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted median of every column; both arrays have a row per tree, and a tree without weight has no part in it."""
    order = np.argsort(values, axis=0, kind="stable")
    upto = np.cumsum(np.take_along_axis(weights, order, axis=0), axis=0)
    pick = (upto >= 0.5 * upto[-1]).argmax(axis=0)
    each = np.arange(values.shape[1])
    return values[order[pick, each], each]


def adaboost_r2_of_all(series: list[Series], rounds=300, depth=3, seed=42) -> list[np.ndarray]:
    """AdaBoost.R2 (Drucker, 1997) with linear loss, for every series on its own; their trees grow side by side.

    A tree is weighed by its error on the training rows, and the next one draws more of the rows that it misses. A
    series is done once a tree has no error or is no better than chance.
    """
    panel = Panel(series)
    y, starts, n = panel.y, panel.starts, len(panel.y)
    owner, scored_owner = panel.owner[:n], panel.owner[n:]
    sizes = np.diff(starts, append=n)
    shares, drawn = (1.0 / sizes)[owner], np.ones(n, dtype=np.int64)
    draws = [np.random.default_rng(seed) for _ in series]
    live = np.ones(len(series), dtype=bool)
    values, alphas = [], []
    while live.any() and len(values) < rounds:
        for i in np.flatnonzero(live):
            rows = slice(starts[i], starts[i] + sizes[i])
            upto = shares[rows].cumsum()
            upto /= upto[-1]
            drawn[rows] = np.bincount(upto.searchsorted(draws[i].random(sizes[i]), side="right"), minlength=sizes[i])
        fit = shallow_values(panel, panel.codes, y, drawn, depth, panel.owner)
        err = np.abs(fit[:n] - y)
        worst = np.maximum.reduceat(err, starts)
        err /= np.where(worst > 0, worst, 1.0)[owner]
        e = np.add.reduceat(shares * err, starts)
        useful = (e > 0) & (e < 0.5)
        odds = np.where(useful, e, 0.5) / np.where(useful, 1.0 - e, 0.5)
        counted = live & ((e < 0.5) | (len(values) == 0))
        values.append(fit[n:])
        alphas.append(np.where(counted, np.where(useful, -np.log(odds), 1.0), 0.0)[scored_owner])
        live &= useful
        shares *= np.power(odds[owner], 1.0 - err)
        shares /= np.add.reduceat(shares, starts)[owner]
    return np.split(weighted_medians(np.array(values), np.array(alphas)), panel.ends[len(series):] - n)


def adaboost_r2(X, y, Xs, **options):
    return adaboost_r2_of_all([(X, y, Xs)], **options)[0]
