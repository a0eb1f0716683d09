"""Run registry jobs: promotion, archiving, retention, upserts and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import registry as R
from panelcast.sources.tables import read_table

TARGET_MONTH = "2026-05-01"
TARGET_DATE = "2026-05-01"
PROMOTED_AT = "2026-05-02 06:00:00"
APPEND_CUT = "2026-04-01 00:00:00"
UPSERT_SINCE = "2026-04-01 00:00:00"


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.distinct_runs(read_table(spark, base_dir, "runs"))


def archive_past_targets(spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH) -> DataFrame:
    return R.archive_past_targets(_runs(spark, base_dir), target_month).select("run_id", "status")


def cap_active_runs(spark: SparkSession, base_dir: str, max_active: int = 5) -> DataFrame:
    return R.cap_active_runs(_runs(spark, base_dir), max_active).select("run_id", "status")


def append_run(spark: SparkSession, base_dir: str, cut: str = APPEND_CUT, max_active: int = 5) -> DataFrame:
    runs = _runs(spark, base_dir)
    before = F.col("run_timestamp") < F.lit(cut).cast("timestamp_ntz")
    return R.append_runs(runs.where(before), runs.where(~before), max_active).select("run_id", "status")


def promote_best(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, target_date: str = TARGET_DATE,
    promoted_at: str = PROMOTED_AT,
) -> DataFrame:
    return R.promote_best(_runs(spark, base_dir), target_month, target_date, promoted_at)


def promotion_cycle(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, target_date: str = TARGET_DATE,
    promoted_at: str = PROMOTED_AT,
) -> DataFrame:
    runs, _ = R.promotion_cycle(
        _runs(spark, base_dir), read_table(spark, base_dir, "predictions"), target_month, target_date, promoted_at
    )
    return runs.select("run_id", "status", "promoted")


def promotion_cycle_states(
    spark: SparkSession, base_dir: str, target_month: str = TARGET_MONTH, target_date: str = TARGET_DATE,
    promoted_at: str = PROMOTED_AT,
) -> tuple[DataFrame, DataFrame]:
    """The next runs and predictions states of one promotion cycle, ready for a sink."""
    runs, preds = R.promotion_cycle(
        _runs(spark, base_dir), read_table(spark, base_dir, "predictions"), target_month, target_date, promoted_at
    )
    return runs.select(*R.RUN_COLUMNS), preds


def upsert_prediction(
    spark: SparkSession, base_dir: str, since: str = UPSERT_SINCE, now: str = PROMOTED_AT
) -> DataFrame:
    incoming = R.runs_as_predictions(R.newest_runs_since(_runs(spark, base_dir), since), now)
    return R.upsert_predictions(read_table(spark, base_dir, "predictions"), incoming)


def rank_models(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    return R.rank_models(_runs(spark, base_dir), top)


def all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.all_runs(read_table(spark, base_dir, "runs"))


def merge_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.merge_leaderboards(_runs(spark, base_dir))


def run_promotion_cycle(spark: SparkSession, base_dir: str, out_dir: str, target_month: str = TARGET_MONTH,
                        target_date: str = TARGET_DATE, promoted_at: str = PROMOTED_AT) -> None:
    """Write the next runs and predictions states of one promotion cycle under ``out_dir``."""
    from panelcast.sources.sinks import write_next_state
    from panelcast.sources.tables import table_path

    runs, preds = promotion_cycle_states(spark, base_dir, target_month, target_date, promoted_at)
    write_next_state(runs, table_path(out_dir, "runs"), base_dir)
    write_next_state(preds, table_path(out_dir, "predictions"), base_dir)


def run_upsert_prediction(spark: SparkSession, base_dir: str, out_dir: str, since: str = UPSERT_SINCE,
                          now: str = PROMOTED_AT) -> None:
    from panelcast.sources.sinks import write_next_state
    from panelcast.sources.tables import table_path

    write_next_state(upsert_prediction(spark, base_dir, since, now), table_path(out_dir, "predictions"), base_dir)


def run_append(spark: SparkSession, base_dir: str, new_runs: DataFrame, out_dir: str, max_active: int = 5) -> str:
    """Append ``new_runs`` as active, cap active runs and write the next runs state under ``out_dir``; returns its path.

    If the cap fails, also while writing, the appended rows are written uncapped to a location of their own beside
    it, and a warning says so.
    """
    import warnings

    from py4j.protocol import Py4JError
    from pyspark.errors import PySparkException

    from panelcast.sources.sinks import write_next_state
    from panelcast.sources.tables import table_path

    appended = _runs(spark, base_dir).unionByName(new_runs.select(*R.RUN_COLUMNS).withColumn("status", F.lit("active")))
    try:
        capped = R.cap_active_runs(appended, max_active).select(*R.RUN_COLUMNS)
        return write_next_state(capped, table_path(out_dir, "runs"), base_dir)
    except (PySparkException, Py4JError) as failure:
        warnings.warn(f"active-run cap failed; runs appended without it: {failure}", stacklevel=2)
        return write_next_state(appended.select(*R.RUN_COLUMNS), table_path(out_dir, "runs_uncapped"), base_dir)
