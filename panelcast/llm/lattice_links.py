"""Embedding near-duplicates by lattice hashing: projections decoded to E8 points, neighbouring cells probed."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.frames import named, other_columns, with_computed
from panelcast.session import cut_lineage

#: Edge of the lattice against the unit sphere: larger cells find more links and more chance candidates.
SCALE = 0.45


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point they lead to the touching cells."""
    signs = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    halves = signs[(signs < 0).sum(1) % 2 == 0]
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    return np.concatenate((whole, halves))


def nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest points of D8: rounded, and where the sum is odd, the worst coordinate rounded the other way."""
    z = np.rint(y)
    error = y - z
    worst = np.abs(error).argmax(1)
    rows = np.flatnonzero(z.sum(1) % 2)
    worst = worst[rows]
    z[rows, worst] += np.where(error[rows, worst] >= 0, 1, -1)
    return z


def nearest_point(y: np.ndarray) -> np.ndarray:
    """Nearest E8 points: the better one of D8 and D8 shifted by a half."""
    a, b = nearest_even(y), nearest_even(y - 0.5) + 0.5
    return np.where((((y - a)**2).sum(1) <= ((y - b)**2).sum(1))[:, None], a, b)


def cell_keys(unit: np.ndarray, tables: int, probes: int, blocks: int, scale: float = SCALE) -> np.ndarray:
    """Keys of every vector's cell and its ``probes`` nearest neighbouring cells in each table.

    A table joins ``blocks`` independent lattices, so that chance meetings stay rare; the result has the shape
    (vectors, tables, 1 + probes), own cell first.
    """
    steps = minimal_vectors()
    rng = np.random.default_rng(8)
    mix = rng.integers(1, 1 << 62, (blocks, 8)) | 1
    out = np.zeros((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        points, ways = [], []
        for _ in range(blocks):
            y = unit @ rng.normal(0, scale, (unit.shape[1], 8)) + rng.random(8)
            z = nearest_point(y)
            points.append(z)
            # Squared distance gained by moving on to each touching cell.
            ways.append(2 - 2 * (y - z) @ steps.T)
        key = lambda b, z: (np.rint(2 * z).astype(np.int64) * mix[b]).sum(-1)
        own = [key(b, z) for b, z in enumerate(points)]
        total = sum(own) + (t + 1) * 0x2545F4914F6CDD1D % (1 << 62)
        out[:, t, 0] = total
        if probes:
            gain = np.concatenate(ways, 1)
            best = np.argpartition(gain, probes - 1, axis=1)[:, :probes]
            shift = np.concatenate([(np.rint(2 * steps).astype(np.int64) * mix[b]).sum(1) for b in range(blocks)])
            out[:, t, 1:] = total[:, None] + shift[best]
    return out


def usable(vector: str) -> Column:
    """Vectors with a direction: not null, no null or non-finite component, not all zero."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_cells(df: DataFrame, vector: str, tables: int, probes: int, blocks: int) -> DataFrame:
    """Add ``own`` (a key for each table) and ``near`` (the own and the probed keys) of every vector."""

    def compute(vectors: pa.Array) -> list[pa.Array]:
        rows = vectors.to_pylist()
        own, near = [None] * len(rows), [None] * len(rows)
        for size in {len(r) for r in rows}:
            at = [i for i, r in enumerate(rows) if len(r) == size]
            x = np.array([rows[i] for i in at], np.float64)
            x /= np.abs(x).max(1, keepdims=True)  # keeps the norm of extreme vectors finite
            keys = cell_keys(x / np.linalg.norm(x, axis=1, keepdims=True), tables, probes, blocks)
            for i, k in zip(at, keys, strict=True):
                own[i], near[i] = k[:, 0], k.ravel()
        return [pa.array(own, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.int64()))]

    return with_computed(df, vector, compute, "own array<bigint>, near array<bigint>")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays in double precision; null for arrays of different lengths."""
    total = lambda products: F.aggregate(products, F.lit(0.0), lambda s, x: s + x)
    dot = lambda u, v: total(F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double")))
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def lattice_links(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", group: str = "label", least_cosine: float = 0.93,
                  tables: int = 8, probes: int = 6, blocks: int = 2) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` (whether the row has its component's smallest id).

    Vectors of the same non-null group link if their cosine is at least ``least_cosine``. Equal vectors form a
    class and are compared once, then counted as often as they occur. Null, zero and non-finite vectors and
    those without group or id link with nothing and are components of their own. The other columns pass through,
    but for the vector and those named like the results.
    """
    kept = other_columns(df, "n_links", "component_id", "kept", vector)
    able = usable(f"`{vector}`") & named(group).isNotNull() & named(id_column).isNotNull()
    rows = df.select(F.struct(*map(named, kept)).alias("row"), named(id_column).alias("id"), named(group).alias("group"),
                     named(vector).alias("vector"), F.when(able, F.xxhash64(named(group), named(vector))).alias("class"))
    classes = rows.where("class IS NOT NULL").groupBy("class").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("group").alias("group"), F.first("vector").alias("vector"))
    classes = cut_lineage(with_cells(classes, "vector", tables, probes, blocks))

    entered = classes.select(F.col("class").alias("a"), "group", F.explode("own").alias("cell"))
    probed = classes.select(F.col("class").alias("b"), "group", F.explode("near").alias("cell"))
    met = entered.join(probed, ["group", "cell"]).where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    side = lambda name: classes.select(F.col("class").alias(name), F.col("vector").alias(f"vector {name}"), F.col("copies").alias(f"copies {name}"))
    verified = pairs.join(side("a"), "a").join(side("b"), "b").where(cosine(named("vector a"), named("vector b")) >= least_cosine)
    links = cut_lineage(verified.select("a", "b", "copies a", "copies b"))

    ends = [links.select(F.col(x).alias("class"), named(f"copies {y}").alias("others")) for x, y in ("ab", "ba")]
    counts = reduce(DataFrame.union, ends).groupBy("class").agg(F.sum("others").alias("others"))
    components = connected_components(links).withColumnRenamed("node", "class")
    found = classes.select("class", "first_id", "copies").join(counts, "class", "left").join(components, "class", "left")
    found = found.withColumn("component", F.coalesce("component", "class"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("smallest"))
    found = found.join(smallest, "component").select("class", "smallest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    joined = rows.drop("vector", "group").join(found, "class", "left")
    component = F.coalesce("smallest", "id")
    return joined.select(*[F.col("row")[c].alias(c) for c in kept], F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
