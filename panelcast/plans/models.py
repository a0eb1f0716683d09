"""Model jobs: per-series forecasts of each candidate, the candidate leaderboard and helpers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import fitting as M
from panelcast.models import pooled as P
from panelcast.models.backtest import backtest
from panelcast.models.panel_search import fit_penalised, refit_winner, score_rows, search_panel, with_double_features
from panelcast.models.year_ahead import forecast_ahead
from panelcast.operators import features as FE
from panelcast.operators.metrics import metric_columns
from panelcast.operators.replay import target_months
from panelcast.plans.series import TARGET_MONTH, repaired_series
from panelcast.session import cut_lineage, scratch_folder
from panelcast.sources.sinks import write_next_state
from panelcast.sources.tables import read_table, table_path

PANEL_CUTOFF = "2020-01-01"
SEARCH_YEARS = [2023, 2024, 2025]
#: A year of past monthly runs: by day in odd months, by time of day in even ones.
BACKTEST_DATES = [f"{2025 + (m > 12)}-{(m - 1) % 12 + 1:02d}-" + ("15" if m % 2 else "01 06:00:00") for m in range(5, 17)]
ALL_CANDIDATES = [
    "Ridge", "Lasso", "ElasticNet", "KNeighborsRegressor", "SVR", "DecisionTreeRegressor", "RandomForestRegressor",
    "ExtraTreesRegressor", "GradientBoostingRegressor", "AdaBoostRegressor", "SGDRegressor",
    "PolynomialRegression (deg 2)",
]


def model_frame(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, **kw) -> DataFrame:
    return FE.model_frame(repaired_series(spark, base_dir), target_month, **kw)


def forecast_one(spark: SparkSession, base_dir: str, model: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Holdout and target-month predictions of one candidate for every series with a target row."""
    preds = M.forecast(model_frame(spark, base_dir, target_month), [model])
    return preds.select("series_id", "period", "model", "prediction")


def forecast_ridge(spark, base_dir):
    return forecast_one(spark, base_dir, "Ridge")


def forecast_lasso(spark, base_dir):
    return forecast_one(spark, base_dir, "Lasso")


def forecast_elastic_net(spark, base_dir):
    return forecast_one(spark, base_dir, "ElasticNet")


def forecast_polynomial(spark, base_dir):
    return forecast_one(spark, base_dir, "PolynomialRegression (deg 2)")


def forecast_knn(spark, base_dir):
    return forecast_one(spark, base_dir, "KNeighborsRegressor")


def forecast_svr(spark, base_dir):
    return forecast_one(spark, base_dir, "SVR")


def forecast_tree(spark, base_dir):
    return forecast_one(spark, base_dir, "DecisionTreeRegressor")


def forecast_random_forest(spark, base_dir):
    return forecast_one(spark, base_dir, "RandomForestRegressor")


def forecast_extra_trees(spark, base_dir):
    return forecast_one(spark, base_dir, "ExtraTreesRegressor")


def forecast_boosted_trees(spark, base_dir):
    return forecast_one(spark, base_dir, "GradientBoostingRegressor")


def forecast_adaboost(spark, base_dir):
    return forecast_one(spark, base_dir, "AdaBoostRegressor")


def forecast_sgd(spark, base_dir):
    return forecast_one(spark, base_dir, "SGDRegressor")


def evaluate_candidates(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, models: list[str] = ALL_CANDIDATES
) -> DataFrame:
    """Every candidate fitted per series, scored on the holdout and ranked."""
    preds = M.forecast(model_frame(spark, base_dir, target_month), models)
    board = M.leaderboard(M.score(preds))
    return board.select("series_id", "model", "status", "r2", "rmse", "mae", "prediction", "rank")


def score_models(spark: SparkSession, base_dir: str, models: dict[str, str | M.SeriesModel], target_month: str = TARGET_MONTH) -> DataFrame:
    """Callers' own models beside built-in ones: fitted per series, scored on the holdout and ranked.

    ``models`` maps the names to report to objects with ``fit`` and ``predict``, or to the name of a built-in candidate.
    A model that fails on a series has status 'failed' and its error text there, and changes no other model's row.
    """
    board = M.leaderboard(M.score(M.forecast(model_frame(spark, base_dir, target_month), models)))
    return board.select("series_id", "model", "status", "error", "r2", "rmse", "mae", "prediction", "rank")


def backtest_forecasts(spark: SparkSession, base_dir: str, target_dates: list[str] = BACKTEST_DATES, model: str = "Ridge") -> DataFrame:
    """Forecasts of past months with only the data before each, beside the actual and the value a year before.

    Target dates are text, a date or a date with seconds; any other text is an error before anything is fitted.
    """
    series = repaired_series(spark, base_dir)
    return backtest(series, target_months(series, target_dates), model)


def forecast_year_ahead(spark: SparkSession, base_dir: str, first_month: str = TARGET_MONTH) -> DataFrame:
    """Twelve monthly forecasts of every series, each built on the ones before it."""
    return forecast_ahead(repaired_series(spark, base_dir), first_month)


def run_forecast_year_ahead(spark: SparkSession, base_dir: str, out_dir: str, first_month: str = TARGET_MONTH) -> DataFrame:
    """Write the year's forecasts as ``plan`` under ``out_dir`` and return every series' status.

    A status is 'forecast', 'short' (no complete row to learn from), 'empty' (no value) or 'observed' (already has the first month).
    """
    path = write_next_state(forecast_year_ahead(spark, base_dir, first_month), table_path(out_dir, "plan"), base_dir)
    done = spark.read.parquet(path).where("step = 1").select("series_id", F.lit("forecast").alias("_done"))
    status = FE.preparation_status(read_table(spark, base_dir, "observations"), first_month).join(done, "series_id", "left")
    return status.select("series_id", F.coalesce("_done", F.when(F.col("status") == "ready", "short").otherwise(F.col("status"))).alias("status"))


def forecast_panel(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, cutoff: str = PANEL_CUTOFF) -> DataFrame:
    """Forecasts of a tree, a forest and a boosted model, each trained once on all series together."""
    rows = P.panel_rows(repaired_series(spark, base_dir), target_month, cutoff)
    return P.forecast_rows(rows, P.fit_panel(rows)).drop("label")


def run_forecast_panel(
    spark: SparkSession, base_dir: str, out_dir: str, target_month: str = TARGET_MONTH, cutoff: str = PANEL_CUTOFF
) -> DataFrame:
    """Fit the pooled models, save them and their leaderboard under ``out_dir``, and return the forecasts."""
    rows = P.panel_rows(repaired_series(spark, base_dir), target_month, cutoff)
    fitted = P.fit_panel(rows)
    for name, model in fitted.items():
        model.save(f"{out_dir}/models/{name}")
    forecasts = P.forecast_rows(rows, fitted)
    write_next_state(P.panel_leaderboard(forecasts), f"{out_dir}/leaderboard", base_dir)
    return forecasts.drop("label")


def known_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete feature rows of all series, with their values as ``label``; written once, as every fit reads them."""
    features = FE.complete_rows(FE.build_features(repaired_series(spark, base_dir)))
    return cut_lineage(with_double_features(features.select("series_id", "period", *FE.FEATURES, F.col("value").cast("double").alias("label"))))


def run_search_panel(spark: SparkSession, base_dir: str, out_dir: str, years: list[int] = SEARCH_YEARS) -> DataFrame:
    """Search model families over all series together, save the winner under ``out_dir`` and return the board."""
    rows = known_rows(spark, base_dir)
    board = cut_lineage(search_panel(rows, years))
    winner = refit_winner(rows, board)
    if winner is not None:
        winner.save(f"{out_dir}/winner")
    return board


def search_panel_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The board of ``run_search_panel``, whose winner is saved in a fresh folder beside the checkpoints."""
    return run_search_panel(spark, base_dir, scratch_folder(spark, "panel-search"))


def train_penalised(spark: SparkSession, base_dir: str, path: str, cutoff: str = PANEL_CUTOFF) -> bool:
    """Fit one penalised model on all series' rows before the cutoff and save it with its preparation; false without rows."""
    rows = known_rows(spark, base_dir).where(F.col("period") < F.lit(cutoff).cast("date"))
    if rows.isEmpty():
        return False
    fit_penalised(rows).save(path)
    return True


def forecast_with_saved(spark: SparkSession, base_dir: str, path: str, since: str = PANEL_CUTOFF, target_month: str = TARGET_MONTH) -> DataFrame:
    """Predictions of a saved model for all complete rows since a date and every series' target month."""
    frame = FE.feature_frame(repaired_series(spark, base_dir), target_month, keep_observed=True)
    later = FE.complete_rows(frame).where(~F.col("is_target") & (F.col("period") >= F.lit(since).cast("date")))
    return score_rows(PipelineModel.load(path), later.union(frame.where("is_target")))


def forecast_from_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save a penalised model of the whole panel, then forecast later months from the saved copy."""
    path = scratch_folder(spark, "panel-model")
    if train_penalised(spark, base_dir, path):
        return forecast_with_saved(spark, base_dir, path)
    return spark.createDataFrame([], "series_id string, period date, prediction double")


def impute_mean(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Target-row features per series, missing ones filled with the series' training means."""
    raw = model_frame(spark, base_dir, target_month, impute=False)
    ws = Window.partitionBy("series_id")
    train = F.col("split") == "train"
    rows = raw.select(
        "series_id", "split",
        *[F.col(f).cast("double").alias(f) for f in FE.FEATURES],
        *[F.avg(F.when(train, F.col(f).cast("double"))).over(ws).alias(f"_m_{f}") for f in FE.FEATURES],
    ).where(F.col("split") == "target")
    cells = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.col(f"_m_{f}")).alias("value"),
                 F.col(f).isNull().alias("imputed"))
        for f in FE.FEATURES
    ])
    return rows.select("series_id", F.inline(cells))


def standardize(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Z-scores of every feature with training mean and population deviation, per series."""
    frame = model_frame(spark, base_dir, target_month, require_target=False)
    ws = Window.partitionBy("series_id")
    train = F.col("split") == "train"
    zs = []
    for f in FE.FEATURES:
        x = F.col(f).cast("double")
        m = F.avg(F.when(train, x)).over(ws)
        s = F.stddev_pop(F.when(train, x)).over(ws)
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        zs.append(((x - m) / s).alias(f"_z_{f}"))
    z = frame.select("series_id", "period", "split", *zs)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_z_{f}").alias("z")) for f in FE.FEATURES])
    return z.select("series_id", "period", "split", F.inline(cells))


def naive_seasonal_baseline(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Holdout metrics and target forecast of repeating the value from twelve months earlier."""
    frame = model_frame(spark, base_dir, target_month, impute=False, require_target=False)
    test = F.col("split") == "test"
    err = F.col("Lag12") - F.col("label")
    agg = frame.groupBy("series_id").agg(
        F.count_if(test).alias("n_test"),
        F.sum(F.when(test, err * err)).alias("_sse"),
        (F.var_pop(F.when(test, F.col("label"))) * F.count_if(test)).alias("_sst"),
        F.avg(F.when(test, F.abs(err))).alias("_mae"),
        F.max(F.when(F.col("split") == "target", F.col("Lag12"))).alias("_fc"),
    )
    return agg.select(
        "series_id", "n_test", *metric_columns("_sse", "_sst", "n_test", "_mae"),
        F.bround(F.col("_fc"), 0).cast("bigint").alias("forecast"),
    )
