"""Spark side of model fitting: tasks fit the candidates a few series at a time, Spark scores and ranks them.

``mapInPandas`` hands the tasks each series' training, test and target rows, series after series (a series has a
few hundred monthly rows, so a few of them fit in memory); metrics, leaderboards and winners are
ordinary Spark aggregations and windows over the returned prediction rows.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.models.estimators import CANDIDATES, fit_each
from panelcast.operators.features import FEATURES
from panelcast.operators.metrics import metric_exprs

PREDICTION_SCHEMA = (
    "series_id STRING, period DATE, split STRING, model STRING, prediction DOUBLE, label DOUBLE, status STRING, error STRING"
)


class SeriesModel(Protocol):
    """A caller's own model. Executors get a pickled copy, and every series is fitted by a fresh copy of that.

    Its class must be importable on the executors, or stand in the caller's own script or notebook, whose code travels along.
    """

    def fit(self, features: pd.DataFrame, labels: np.ndarray) -> object:
        """Learn from one series' training rows, oldest first; the columns are ``FEATURES``."""

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        """One number for each row."""


#: Series handed to a model together.
SERIES_AT_ONCE = 24


def neighbours(batches: Iterable[pd.DataFrame], model: str) -> Iterator[list[pd.DataFrame]]:
    """Up to ``SERIES_AT_ONCE`` whole series of one model at a time, from rows sorted by the column ``model`` and by series."""
    bundle, last = [], None
    for batch in batches:
        for (name, series), rows in batch.groupby([model, "series_id"], sort=False, dropna=False):
            key = name, None if pd.isna(series) else series
            if key == last:
                bundle[-1] = pd.concat([bundle[-1], rows])
                continue
            if bundle and (len(bundle) == SERIES_AT_ONCE or name != last[0]):
                yield bundle
                bundle = []
            bundle.append(rows)
            last = key
    if bundle:
        yield bundle


def by_model_and_series(frame: DataFrame, models: list[str], column: str, partitions: int | None = None) -> DataFrame:
    """A copy of every series' rows for each model named in ``column``, dealt over tasks by both and sorted for ``neighbours``.

    Heavy and light fits so spread evenly over tasks. The rows are few but the fitting is heavy, so they get their own
    number of partitions. A user repartition is neither coalesced by adaptive execution nor removed, as long as its count
    differs from the input's, so the count is kept above the shuffle default and several times the cores for balanced tasks.
    """
    spark = frame.sparkSession
    n = partitions or max(4 * spark.sparkContext.defaultParallelism, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    copies = frame.select("series_id", "period", "split", *FEATURES, "label", F.explode(F.array(*[F.lit(m) for m in models])).alias(column))
    return copies.repartition(n, "series_id", column).sortWithinPartitions(column, "series_id", "period")


def _predict(model: str | SeriesModel, parts: list[tuple[pd.DataFrame, pd.DataFrame]], options: dict) -> list[np.ndarray | Exception]:
    """Predictions for each series' scored rows by a built-in model (given by name) or a caller's, or the error that it ends with.

    A part is a series' training rows and its scored rows.
    """
    def own_fit(train: pd.DataFrame, labels: np.ndarray, scored: pd.DataFrame) -> np.ndarray:
        own = copy.deepcopy(model)
        own.fit(train, labels)
        return own.predict(scored)

    found: list = [None] * len(parts)
    ready = {}
    for i, (train, scored) in enumerate(parts):
        known, asked = train[FEATURES].astype(float), scored[FEATURES].astype(float)
        if len(train) == 0 or len(scored) == 0:
            found[i] = ValueError("nothing to fit or score")
        elif not (np.isfinite(known.to_numpy()).all() and np.isfinite(asked.to_numpy()).all()):
            found[i] = ValueError("missing features")
        else:
            ready[i] = known, train["label"].to_numpy(dtype=float), asked
    if isinstance(model, str):
        fitted = fit_each(CANDIDATES[model], [(known.to_numpy(), labels, asked.to_numpy()) for known, labels, asked in ready.values()], options)
    else:
        fitted = fit_each(own_fit, list(ready.values()), {})
    for i, predicted in zip(ready, fitted):
        found[i] = predicted if isinstance(predicted, Exception) else _checked(predicted, len(parts[i][1]))
    return found


def _checked(predicted: object, n: int) -> np.ndarray | Exception:
    try:
        predicted = np.asarray(predicted, dtype=float)
    except Exception as failure:  # a caller's model may return anything
        return failure
    if predicted.shape != (n,):
        return ValueError(f"expected {n} predictions, got an array of shape {predicted.shape}")
    return predicted if np.isfinite(predicted).all() else ValueError("non-finite prediction")


def describe(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _fit_all(models: dict[str, str | SeriesModel], options: dict[str, dict] | None = None):
    """Fits the model named in the rows' ``model`` column to each of their series."""
    options = options or {}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bundle in neighbours(batches, "model"):
            name = bundle[0]["model"].iloc[0]
            parts = [(rows[rows["split"] == "train"], rows[rows["split"] != "train"]) for rows in bundle]
            out = []
            for (_, scored), predicted in zip(parts, _predict(models[name], parts, options.get(name, {}))):
                failed = isinstance(predicted, Exception)
                out.append(scored[["series_id", "period", "split", "model", "label"]].assign(
                    prediction=np.nan if failed else predicted, status="failed" if failed else "ok", error=describe(predicted) if failed else None))
            yield pd.concat(out, ignore_index=True)

    return run


def forecast(
    frame: DataFrame, models: list[str] | dict[str, str | SeriesModel], options: dict[str, dict] | None = None, partitions: int | None = None
) -> DataFrame:
    """Fit ``models`` per series on training rows; predict test and target rows.

    ``models`` lists built-in candidates, or maps the names to report to built-in candidates or callers' own models.
    Returns one row per series, scored period and model (``PREDICTION_SCHEMA``); a model that
    fails on a series reports status 'failed' and its error with NULL predictions instead of failing the job.
    """
    models = models if isinstance(models, dict) else {name: name for name in models}
    out = by_model_and_series(frame, list(models), "model", partitions).mapInPandas(_fit_all(models, options), PREDICTION_SCHEMA)
    return out.withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction")))


def score(predictions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Holdout metrics and the target forecast per series and model, with a status.

    r2 is NULL for a constant or one-row holdout; rmse and mae are NULL without test rows.
    """
    keys = keys or ["series_id", "model"]
    test = F.col("split") == "test"
    err = F.col("prediction") - F.col("label")
    agg = predictions.groupBy(*keys).agg(
        F.count_if(test).alias("_n"),
        F.sum(F.when(test, err * err)).alias("_sse"),
        (F.var_pop(F.when(test, F.col("label"))) * F.count_if(test)).alias("_sst"),
        F.avg(F.when(test, F.abs(err))).alias("_mae"),
        F.max(F.when(F.col("split") == "target", F.col("prediction"))).alias("prediction"),
        F.bool_or(F.col("status") == "failed").alias("_failed"), F.max("error").alias("error"),
    )
    failed = F.col("_failed")
    metrics = [F.when(~failed, c).alias(k) for k, c in metric_exprs("_sse", "_sst", "_n", "_mae").items()]
    return agg.select(
        *keys, F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"), "error", *metrics,
        F.when(~failed, F.col("prediction")).alias("prediction"), F.col("_n").alias("n_test"),
    )


def leaderboard(scores: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Rank candidates per series: R² descending (NULL last), RMSE ascending, then model name."""
    partition = partition or ["series_id"]
    w = Window.partitionBy(*partition).orderBy(F.col("r2").desc_nulls_last(), F.col("rmse").asc_nulls_last(), F.col("model"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))
