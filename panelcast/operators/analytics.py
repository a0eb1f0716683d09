"""Dashboard analytics: accuracy, seasonality, outliers, overlays, KPIs, year-over-year and timelines.

Inputs are actuals (observed months, no gap repair) and promoted forecasts. Every result is a
DataFrame keyed by series; the caller writes or plots it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_label, to_period
from panelcast.operators.metrics import regression_metrics
from panelcast.operators.series import KEY, actuals

FRAMEWORKS = ["automl", "autosklearn"]


def _periodised(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("period", to_period(F.col("year"), F.col("month")))


def forecast_errors(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Signed percentage error of each archived run against the actual of its target month."""
    act = actuals(observations).select(KEY, "period", F.col("value").alias("actual"))
    arch = runs.where(F.col("status") == "archived").withColumn("period", to_period(F.col("year"), F.col("month")))
    j = arch.join(act, [KEY, "period"], "inner")
    err = F.when(F.col("actual") != 0, (F.col("prediction") - F.col("actual")) / F.col("actual") * F.lit(100.0))
    return j.select(
        "run_id", KEY, "framework", "model", "period", "run_timestamp", "prediction", "actual", err.alias("error_pct")
    )


def selection_regret(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Per target month, how much further from the actual the best-ranked run was than the closest one, in percent of the actual.

    ``runs`` are distinct. Both sides of the join are shuffled: actuals take far less room in Parquet than in memory, so
    they are not to be broadcast by the size of their files. A month that owns a large part of all runs is split over tasks.
    """
    act = actuals(observations).select(KEY, "period", F.col("value").alias("actual")).hint("merge")
    # The greatest is the first in the leaderboard's order: a missing metric counts as the smallest.
    goodness = [F.col("r2"), (-F.col("rmse")).alias("rmse"), (-F.col("mae")).alias("mae"), F.col("run_timestamp"), F.col("run_id")]
    miss = F.abs(F.col("prediction") - F.col("actual"))
    best = _periodised(runs).join(act, [KEY, "period"]).groupBy(KEY, "framework", "year", "month").agg(
        F.count("*").alias("n_runs"), F.first("actual").alias("actual"),
        F.max(F.struct(*goodness, "model", miss.alias("miss"))).alias("chosen"),
        F.max(F.struct((-miss).alias("nearness"), *goodness, "model")).alias("closest"))
    excess = (F.col("chosen.miss") + F.col("closest.nearness")) * 100 / F.abs("actual")
    return best.select(
        KEY, "framework", "year", "month", "n_runs", "actual", F.col("chosen.run_id").alias("chosen_run_id"), F.col("chosen.model").alias("chosen_model"),
        F.col("closest.run_id").alias("closest_run_id"), F.col("closest.model").alias("closest_model"),
        F.when(F.col("actual") != 0, excess).alias("regret_pct"))


def forecast_accuracy(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """R², RMSE and MAE of promoted forecasts against actuals, per series and framework."""
    act = actuals(observations).select(KEY, "period", F.col("value").alias("actual"))
    j = _periodised(predictions).join(act, [KEY, "period"], "inner")
    return regression_metrics(j, [KEY, "framework"], "actual", "prediction")


def _history_before_latest_year(observations: DataFrame) -> DataFrame:
    act = actuals(observations)
    latest = F.max(F.year("period")).over(Window.partitionBy(KEY))
    return act.withColumn("_latest", latest).where(F.year("period") < F.col("_latest")).drop("_latest").withColumn(
        "month", F.month("period").cast("int")
    )


def seasonal_profile(observations: DataFrame) -> DataFrame:
    """Box statistics per series and calendar month over the years before each series' latest year."""
    hist = _history_before_latest_year(observations)
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = hist.groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("minimum"), q.alias("_q"), F.max("value").alias("maximum")
    )
    return agg.select(
        KEY, "month", "n", "minimum", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "maximum",
    )


def seasonal_outliers(observations: DataFrame, whisker: float = 1.5, min_values: int = 4) -> DataFrame:
    """Values strictly outside ``whisker`` interquartile ranges of their series' calendar month."""
    hist = _history_before_latest_year(observations)
    w = Window.partitionBy(KEY, "month")
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    h = hist.withColumn("_q", q).withColumn("_n", F.count(F.lit(1)).over(w))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    h = h.withColumn("lower_fence", F.col("_q")[0] - F.lit(whisker) * iqr).withColumn(
        "upper_fence", F.col("_q")[1] + F.lit(whisker) * iqr
    )
    out = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return h.where((F.col("_n") >= min_values) & out).select(KEY, "period", "value", "lower_fence", "upper_fence")


def current_year_overlay(observations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actuals and each framework's forecasts by month in every series' latest year with data.

    Actuals and forecasts are unioned first, so one window per series finds the current year
    without reading either table twice.
    """
    a = actuals(observations).select(KEY, F.lit("actual").alias("source"), "period", "value")
    p = _periodised(predictions).select(KEY, F.col("framework").alias("source"), "period",
                                        F.col("prediction").alias("value"))
    u = a.unionByName(p)
    cy = F.max(F.when(F.col("source") == "actual", F.year("period"))).over(Window.partitionBy(KEY))
    return u.withColumn("_cy", cy).where(F.year("period") == F.col("_cy")).drop("_cy")


def latest_kpis(observations: DataFrame, predictions: DataFrame, frameworks: list[str] = FRAMEWORKS) -> DataFrame:
    """Per series: the latest actual, and per framework the forecast with the latest target date."""
    act = actuals(observations).groupBy(KEY).agg(
        F.max("period").alias("latest_period"), F.max_by("value", "period").alias("_v")
    )
    order = F.struct(F.col("target_date"), F.col("run_timestamp"))
    fc_cols = []
    for fw in frameworks:
        hit = F.col("framework") == fw
        pick = F.max_by(F.when(hit, F.struct("prediction", "model", "r2")), F.when(hit, order))
        fc_cols.append(pick.alias(f"_{fw}"))
    fc = predictions.groupBy(KEY).agg(*fc_cols)
    keys = observations.select(KEY).unionByName(predictions.select(KEY)).distinct()
    j = keys.join(act, KEY, "left").join(fc, KEY, "left")
    cols = [
        KEY, "latest_period", F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("latest_value"),
        month_label(F.col("latest_period")).alias("latest_label"),
    ]
    for fw in frameworks:
        cols += [
            F.col(f"_{fw}.prediction").alias(f"{fw}_prediction"),
            F.col(f"_{fw}.model").alias(f"{fw}_model"),
            F.col(f"_{fw}.r2").alias(f"{fw}_r2"),
        ]
    return j.select(*cols)


def yoy_percent(observations: DataFrame, cutoff: str, rows_back: int = 12) -> DataFrame:
    """Change against the value ``rows_back`` observed rows earlier (not calendar months), from a cutoff."""
    act = actuals(observations)
    w = Window.partitionBy(KEY).orderBy("period")
    a = act.withColumn("base", F.lag("value", rows_back).over(w)).withColumn(
        "base_period", F.lag("period", rows_back).over(w)
    )
    pct = F.when(F.col("base") != 0, (F.col("value") / F.col("base") - F.lit(1.0)) * F.lit(100.0))
    a = a.where(F.col("base").isNotNull()).withColumn("yoy_pct", pct)
    return a.where(F.col("period") >= F.lit(cutoff).cast("date")).select(
        KEY, "period", "value", "base_period", "yoy_pct", (F.col("yoy_pct") > 0).alias("increase")
    )


def forecast_timeline(observations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Trace 'actual' plus, per framework, the last actual as anchor followed by its forecasts.

    The anchor row is generated beside each framework's first forecast, so both inputs are read
    once and the work stays inside the per-series partition.
    """
    a = actuals(observations).select(KEY, F.lit("actual").alias("trace"), "period", "value", F.lit(False).alias("_fc"))
    p = _periodised(predictions).select(KEY, F.col("framework").alias("trace"), "period",
                                        F.col("prediction").alias("value"), F.lit(True).alias("_fc"))
    ws = Window.partitionBy(KEY)
    is_act = ~F.col("_fc")
    u = (
        a.unionByName(p)
        .withColumn("_lp", F.max(F.when(is_act, F.col("period"))).over(ws))
        .withColumn("_lv", F.max_by(F.when(is_act, F.col("value")), F.when(is_act, F.col("period"))).over(ws))
        .withColumn("_rn", F.row_number().over(Window.partitionBy(KEY, "trace").orderBy("period")))
    )
    row = F.struct(F.col("period"), F.col("value"), F.lit(False).alias("anchor"))
    anchor = F.struct(F.col("_lp").alias("period"), F.col("_lv").alias("value"), F.lit(True).alias("anchor"))
    rows = F.when(F.col("_fc") & (F.col("_rn") == 1) & F.col("_lp").isNotNull(), F.array(row, anchor)).otherwise(
        F.array(row)
    )
    return u.select(KEY, "trace", F.explode(rows).alias("_r")).select(KEY, "trace", "_r.period", "_r.value", "_r.anchor")


def period_cutoff(as_of: str, preset: str):
    """Cutoff date for a preset, or None for 'all_time' (each series' first period)."""
    d = F.lit(as_of).cast("date")
    if preset == "current_year":
        return F.trunc(d, "year")
    years = {"last_1_year": 1, "last_3_years": 3, "last_5_years": 5}
    if preset in years:
        return F.add_months(F.trunc(d, "month"), -12 * years[preset])
    if preset == "all_time":
        return None
    raise ValueError(f"unknown preset {preset!r}")


def filter_period(observations: DataFrame, predictions: DataFrame, as_of: str, preset: str) -> DataFrame:
    """Actuals and forecasts on or after the preset's cutoff; there is no upper bound."""
    from panelcast.operators.series import with_period

    obs = with_period(observations).select(KEY, F.lit("actual").alias("source"), "period", "value")
    fc = predictions.select(KEY, F.col("framework").alias("source"), F.col("target_date").alias("period"),
                            F.col("prediction").alias("value"))
    cut = period_cutoff(as_of, preset)
    if cut is None:
        first = obs.groupBy(KEY).agg(F.min("period").alias("_cut"))
        both = obs.unionByName(fc).join(first, KEY, "inner")
        return both.where(F.col("period") >= F.col("_cut")).drop("_cut")
    return obs.where(F.col("period") >= cut).unionByName(fc.where(F.col("period") >= cut))
