"""Callers' own models, and forecasts of past months."""

import datetime as dt
import sys

import numpy as np
import pytest
from oracle import data_dir
from pyspark import cloudpickle
from pyspark.sql import functions as F

from panelcast.models import fitting as M
from panelcast.models.backtest import backtest
from panelcast.operators.features import model_frame
from panelcast.operators.series import interpolate_gaps, with_period
from panelcast.plans import models as J
from panelcast.sources.tables import read_table

# Executors cannot import the test module, so its classes travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LastValue:
    def fit(self, features, labels):
        assert not hasattr(self, "last"), "a series was fitted by another one's copy"
        self.last = labels[-1]

    def predict(self, features):
        return np.full(len(features), self.last)


class Failing:
    def fit(self, features, labels):
        raise KeyError("no such month")


class TooShort(LastValue):
    def predict(self, features):
        return np.zeros(1)


def by_model(board, model):
    return {r.series_id: (r.status, r.error, r.r2, r.rmse, r.mae, r.prediction) for r in board if r.model == model}


def test_own_models_are_ranked_beside_built_in_ones(spark):
    base = data_dir("sf0.001")
    own = {"Mine": LastValue(), "Linear": "Ridge", "Failing": Failing(), "TooShort": TooShort()}
    board = J.score_models(spark, base, own).collect()
    frame = J.model_frame(spark, base).where("split = 'train'").groupBy("series_id").agg(F.max_by("label", "period").alias("last")).collect()
    assert {s: row[-1] for s, row in by_model(board, "Mine").items()} == {r.series_id: r.last for r in frame}
    assert {row[:2] for row in by_model(board, "Failing").values()} == {("failed", "KeyError: 'no such month'")}
    assert all(row[0] == "failed" and row[2:] == (None,) * 4 for row in by_model(board, "TooShort").values())
    alone = J.evaluate_candidates(spark, base, models=["Ridge"]).collect()
    assert {s: row[2:] for s, row in by_model(board, "Linear").items()} == {r.series_id: (r.r2, r.rmse, r.mae, r.prediction) for r in alone}
    reversed_board = J.score_models(spark, base, dict(reversed(own.items()))).collect()
    assert sorted(map(str, reversed_board)) == sorted(map(str, board))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtests_equal_forecasts_from_cut_tables(spark, scale):
    base = data_dir(scale)
    observations = read_table(spark, base, "observations")
    got = {(r.series_id, r.period): r for r in J.backtest_forecasts(spark, base).collect()}
    stored = {(r.series_id, r.period): r.value for r in with_period(observations).where("value is not null").collect()}
    assert len({period for _, period in got}) == 12
    for month in ("2025-05-01", "2025-12-01", "2026-04-01"):
        day = dt.date.fromisoformat(month)
        before = with_period(observations).where(F.col("period") < F.lit(month)).select(
            "series_id", F.year("period").alias("year"), F.date_format("period", "MM").alias("month"), "value")
        frame = model_frame(interpolate_gaps(before), month, train_share=1.0)
        expected = {r.series_id: r.prediction for r in M.forecast(frame, ["Ridge"]).where("split = 'target'").collect() if (r.series_id, day) in stored}
        own = {s: r for (s, period), r in got.items() if period == day}
        assert own.keys() == expected.keys() and expected
        assert all(np.isclose(own[s].prediction, p, rtol=1e-6) and own[s].actual == stored[s, day] for s, p in expected.items())


def test_later_values_change_no_earlier_forecast(spark):
    # Made-up series with a gap before the target month.
    value = lambda i, late: None if i in (30, 31) else (i * 7 % 12 * 10 + i if i < 32 or not late else 9999)
    rows = lambda late: [("s", 2020 + i // 12, f"{i % 12 + 1:02d}", value(i, late)) for i in range(40)]
    month = str(dt.date(2022, 9, 1))
    first, second = (backtest(interpolate_gaps(spark.createDataFrame(rows(late), "series_id string, year int, month string, value bigint")), [month]).collect()
                     for late in (False, True))
    assert first[0].prediction == second[0].prediction and (first[0].actual, second[0].actual) == (32 * 7 % 12 * 10 + 32, 9999)
    assert first[0].seasonal == 20 * 7 % 12 * 10 + 20 and np.isclose(second[0].seasonal_error_pct, (first[0].seasonal - 9999) / 99.99)


def test_other_target_texts_are_refused(spark):
    for text in ("2025-5-1", "05/2025", "2025-05-01T06:00"):
        with pytest.raises(Exception, match="invalid target date"):
            J.backtest_forecasts(spark, data_dir("sf0.001"), [text])
