"""Candidate runs and promoted forecasts: promotion, archiving, retention and leaderboards.

Parquet tables cannot be updated in place, so every operator returns the next state of a table
and a sink writes it to a new location.

One series (a national aggregate, say) can own a large share of all runs, so no step holds a
whole (series, framework) pair in one task: copies collapse by ``run_id``; a pair's latest run
day is a partial aggregate; the newest or best runs of a pair are ranked top-k windows, which
plan as per-partition group limits before their shuffle; and results join back by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import to_period

PAIR = ["series_id", "framework"]
RUN_COLUMNS = [
    "run_id", "series_id", "framework", "year", "month", "run_timestamp", "prediction", "model", "r2", "rmse", "mae", "status",
]
PREDICTION_COLUMNS = [
    "series_id", "framework", "year", "month", "target_date", "prediction", "model", "run_timestamp", "r2", "rmse", "mae",
]


def best_first() -> list[Column]:
    """Run order: R² descending, RMSE and MAE ascending (NULLs last), newer run, greater run_id."""
    return [
        F.col("r2").desc_nulls_last(),
        F.col("rmse").asc_nulls_last(),
        F.col("mae").asc_nulls_last(),
        F.col("run_timestamp").desc(),
        F.col("run_id").desc(),
    ]


def nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def distinct_runs(runs: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Runs once per run_id (replayed copies collapse) with a NaN R² read as NULL.

    De-duplication hashes by ``run_id`` (evenly spread; map-side partial aggregation drops local
    copies first). ``partition_by`` is accepted for callers that want to name a partitioning.
    """
    cols = [nan_to_null(c) if c == "r2" else F.col(c) for c in RUN_COLUMNS]
    return runs.select(*cols).dropDuplicates(["run_id"])


def target_period(target_month: str) -> Column:
    return F.trunc(F.lit(target_month).cast("date"), "month")


def archive_past_targets(runs: DataFrame, target_month: str) -> DataFrame:
    """Archive active runs whose target month lies before ``target_month``; others keep their status."""
    past = to_period(F.col("year"), F.col("month")) < target_period(target_month)
    return runs.withColumn(
        "status", F.when((F.col("status") == "active") & past, F.lit("archived")).otherwise(F.col("status"))
    )


def _latest_day(runs: DataFrame, keys: list[str], condition: Column) -> DataFrame:
    """Per key, the latest date of ``run_timestamp`` among rows meeting ``condition`` (partial aggregate)."""
    return runs.where(condition).groupBy(*keys).agg(F.max(F.to_date("run_timestamp")).alias("_latest"))


def cap_active_runs(runs: DataFrame, max_active: int = 5) -> DataFrame:
    """Per series and framework: keep active only the newest ``max_active`` runs of the latest run day."""
    active = F.col("status") == "active"
    r = runs.join(_latest_day(runs, PAIR, active), PAIR, "left")
    on_latest = active & (F.to_date("run_timestamp") == F.col("_latest"))
    newest = Window.partitionBy(*PAIR).orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc())
    keep = (
        r.where(on_latest).withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= max_active)
        .select("run_id", F.lit(True).alias("_keep"))
    )
    out = r.drop("_latest").join(keep, "run_id", "left")
    status = F.when(active & F.col("_keep").isNull(), F.lit("archived")).otherwise(F.col("status"))
    return out.withColumn("status", status).drop("_keep")


def append_runs(stored: DataFrame, incoming: DataFrame, max_active: int = 5) -> DataFrame:
    """Add a batch of runs as active and apply the active-run cap; returns the next run state."""
    batch = incoming.withColumn("status", F.lit("active"))
    return cap_active_runs(stored.unionByName(batch), max_active)


def promote_best(runs: DataFrame, target_month: str, target_date: str, promoted_at: str) -> DataFrame:
    """Best active run of the latest run day per series and framework for the target month.

    Returns prediction rows (``PREDICTION_COLUMNS`` plus ``run_id``) stamped with ``promoted_at``.
    """
    tp = target_period(target_month)
    cand = runs.where((F.col("status") == "active") & (to_period(F.col("year"), F.col("month")) == tp))
    cand = cand.join(_latest_day(cand, PAIR, F.lit(True)), PAIR).where(F.to_date("run_timestamp") == F.col("_latest"))
    cand = cand.withColumn("_rank", F.row_number().over(Window.partitionBy(*PAIR).orderBy(*best_first())))
    return cand.where(F.col("_rank") == 1).select(
        "series_id", "framework", "year", "month",
        F.lit(target_date).cast("date").alias("target_date"),
        "prediction", "model",
        F.lit(promoted_at).cast("timestamp_ntz").alias("run_timestamp"),
        "r2", "rmse", "mae", "run_id",
    )


def upsert_predictions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace stored forecasts by incoming ones on (series_id, framework, year, month); insert new keys."""
    key = ["series_id", "framework", "year", "month"]
    kept = stored.join(incoming.select(*key), key, "left_anti")
    return kept.select(*PREDICTION_COLUMNS).unionByName(incoming.select(*PREDICTION_COLUMNS))


def promotion_cycle(
    runs: DataFrame, predictions: DataFrame, target_month: str, target_date: str, promoted_at: str, max_active: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Promote, then archive past targets and cap active runs, for promoted pairs only.

    Returns ``(next_runs, next_predictions)``; ``next_runs`` carries a ``promoted`` flag.
    """
    winners = promote_best(runs, target_month, target_date, promoted_at)
    pairs = winners.select(*PAIR, F.col("run_id").alias("_winner"))
    r = runs.join(pairs, PAIR, "left")
    touched = r.where(F.col("_winner").isNotNull())
    untouched = r.where(F.col("_winner").isNull())
    touched = cap_active_runs(archive_past_targets(touched, target_month), max_active)
    nxt = touched.unionByName(untouched).withColumn(
        "promoted", F.coalesce(F.col("run_id") == F.col("_winner"), F.lit(False))
    ).drop("_winner")
    return nxt, upsert_predictions(predictions, winners)


def newest_runs_since(runs: DataFrame, since: str) -> DataFrame:
    """For each (series, framework, year, month) among runs made at or after ``since``, the newest run."""
    key = ["series_id", "framework", "year", "month"]
    recent = runs.where(F.col("run_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    w = Window.partitionBy(*key).orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc())
    return recent.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def runs_as_predictions(runs: DataFrame, stamped_at: str) -> DataFrame:
    """Prediction rows from runs: target date is the month's first day, stamped with ``stamped_at``."""
    return runs.select(
        "series_id", "framework", "year", "month",
        to_period(F.col("year"), F.col("month")).alias("target_date"),
        "prediction", "model",
        F.lit(stamped_at).cast("timestamp_ntz").alias("run_timestamp"),
        "r2", "rmse", "mae",
    )


def rank_models(runs: DataFrame, top: int = 10) -> DataFrame:
    """Top runs per series, framework and target month by the run order; rank 1 is the best."""
    w = Window.partitionBy("series_id", "framework", "year", "month").orderBy(*best_first())
    return (
        runs.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("series_id", "framework", "year", "month", "rank", "run_id", "model", "r2", "rmse", "mae")
    )


def all_runs(runs: DataFrame) -> DataFrame:
    """Distinct union of active and archived runs on the attribution columns."""
    return runs.select("series_id", "framework", "model", "run_timestamp", nan_to_null("r2"), "rmse").distinct()


def merge_leaderboards(runs: DataFrame) -> DataFrame:
    """One board per series over both frameworks: each model name's best run."""
    w = Window.partitionBy("series_id", "model").orderBy(*best_first())
    return (
        runs.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("series_id", "model", "run_id", "framework", "r2", "rmse", "mae")
    )
