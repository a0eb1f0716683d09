"""Forecasts of several months in a row, each built on the ones before it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.models.estimators import ridge_weights
from panelcast.operators.features import FEATURES, build_features

FORECASTS = "series_id STRING, period DATE, step INT, prediction DOUBLE"


def month_index(year: int, month: int) -> int:
    return year * 12 + month - 1


def next_features(values: list[float], last: int, target: int) -> list[float]:
    """``FEATURES`` of month ``target`` as the row after a gap-free series that ends in month ``last``; NaN where too short."""
    back = lambda n: values[-n] if n <= len(values) else np.nan
    year, month = target // 12, target % 12 + 1
    angle = 2 * np.pi * month / 12
    return [year, month, len(values) + 1, np.sin(angle), np.cos(angle), back(1), back(2), back(3), back(6), back(1 + (last - target) % 12),
            np.mean(values[-3:]), np.mean(values[-6:]), back(1) - back(2), back(1) - back(13)]


def extended(values: list[float], last: int, month: int, value: float) -> list[float]:
    """The series with a value for a later month; months in between are filled linearly and rounded, like any gap."""
    gap = month - last
    return [*values, *(float(np.round(values[-1] + (value - values[-1]) * i / gap)) for i in range(1, gap)), value]


def _forecast_series(first: int, steps: int):
    """Fits one series' ridge model once and lets it forecast ``steps`` months from month ``first`` on."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        last = month_index(rows["Year"].iloc[-1], rows["Month"].iloc[-1])
        complete = rows.dropna(subset=FEATURES)
        out = []
        if len(complete) and last < first:
            known = complete[FEATURES].to_numpy(dtype=float)
            weights, intercept = ridge_weights(known, complete["value"].to_numpy(dtype=float))
            values = rows["value"].astype(float).tolist()
            for step in range(steps):
                target = first + step
                row = np.array(next_features(values, last, target), dtype=float)
                predicted = float(np.where(np.isnan(row), known.mean(axis=0), row) @ weights + intercept)
                out.append((rows["series_id"].iloc[0], pd.Timestamp(target // 12, target % 12 + 1, 1).date(), step + 1, predicted))
                values, last = extended(values, last, target, predicted), target
        return pd.DataFrame(out, columns=["series_id", "period", "step", "prediction"])

    return run


def forecast_ahead(repaired: DataFrame, first_month: str, steps: int = 12) -> DataFrame:
    """``steps`` monthly forecasts per series from ``first_month`` on; each counts as the series' value for the next.

    One ridge model per series is fitted on all complete rows. Series that are observed at ``first_month`` or have no
    complete row get none. A series has one row a month, so a group stays small whatever the number of series.
    """
    first = pd.Timestamp(first_month)
    return build_features(repaired).groupBy("series_id").applyInPandas(_forecast_series(month_index(first.year, first.month), steps), FORECASTS)
