"""Forecasts of past months, each by a model that knows only what came before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.estimators import CANDIDATES
from panelcast.operators.features import FEATURES
from panelcast.operators.replay import replay_frame

FORECASTS = "series_id STRING, period DATE, actual BIGINT, prediction DOUBLE, seasonal BIGINT"


def _replay_series(model: str):
    """Fits one series' model once for each target row, on the complete rows up to that row's ``known_until``."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        is_target = rows["known_until"].notna()
        past, targets = rows[~is_target].sort_values("period"), rows[is_target]
        actual = past[past["observed"]].set_index("period")["label"]
        complete = past.dropna(subset=FEATURES)
        features, labels, periods = complete[FEATURES].to_numpy(dtype=float), complete["label"].to_numpy(dtype=float), complete["period"].to_numpy()
        out = []
        for target in targets.to_dict("records"):
            n = int((periods <= target["known_until"]).sum())
            if n and target["period"] in actual.index:
                row = np.array([[target[f] for f in FEATURES]], dtype=float)
                row = np.where(np.isnan(row), features[:n].mean(axis=0), row)
                predicted = float(CANDIDATES[model](features[:n], labels[:n], row)[0])
                seasonal = None if np.isnan(target["Lag12"]) else int(target["Lag12"])
                out.append((rows["series_id"].iloc[0], target["period"], int(actual[target["period"]]), predicted, seasonal))
        return pd.DataFrame(out, columns=["series_id", "period", "actual", "prediction", "seasonal"]).astype({"seasonal": "Int64"})

    return run


def backtest(repaired: DataFrame, months: list[str], model: str = "Ridge") -> DataFrame:
    """One forecast per series and past month whose value was stored, beside that value and the one a year before.

    A month is forecast by the model fitted on all complete rows before it; missing features of its row take their
    means. A series has one row a month, so a group stays small whatever the number of series.
    """
    frame = replay_frame(repaired, months)
    forecasts = frame.groupBy("series_id").applyInPandas(_replay_series(model), FORECASTS)
    error = lambda forecast: F.when(F.col("actual") != 0, (F.col(forecast) - F.col("actual")) / F.col("actual") * 100)
    return forecasts.select("series_id", "period", "actual", "prediction", error("prediction").alias("error_pct"), "seasonal",
                            error("seasonal").alias("seasonal_error_pct"))
