"""Scheduler, container and log jobs over the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import containers as C
from panelcast.operators import logs as L
from panelcast.operators import scheduler as SC
from panelcast.sources.tables import read_table

NOW = "2026-06-01 00:00:00"
#: Log lines whose records share a file; a busy stream's day is split over tasks by it.
LINES_PER_FILE = 1_000_000


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.run_durations(_t(spark, base_dir, "workflow_runs"))


def recent_scheduler_runs(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    return SC.recent_runs(_t(spark, base_dir, "workflow_runs"), top)


def task_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.task_state_counts(_t(spark, base_dir, "task_runs"))


def scheduler_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.scheduler_status(_t(spark, base_dir, "workflows"), _t(spark, base_dir, "workflow_runs"))


def attribute_runs(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    return SC.attribute_runs(_t(spark, base_dir, "workflow_runs"), _t(spark, base_dir, "runs"), now)


def run_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.run_quality_trend(_t(spark, base_dir, "workflow_runs"), _t(spark, base_dir, "runs"))


def run_log_errors(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    errors = L.stitch_log_records(_t(spark, base_dir, "log_lines"), L.is_dated_error())
    return SC.run_log_errors(_t(spark, base_dir, "workflow_runs"), errors, now)


def container_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.container_usage(_t(spark, base_dir, "container_samples"), _t(spark, base_dir, "containers"))


def container_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.container_inventory(_t(spark, base_dir, "containers"))


def clean_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.clean_log_lines(_t(spark, base_dir, "log_lines")).select("stream_id", "line_no", "piece", "text")


def parse_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_log_records(_t(spark, base_dir, "log_lines")).select(
        "stream_id", "line_no", "piece", "format", "ts_text", "ts", "level", "source", "message"
    )


def stitch_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.stitch_log_records(_t(spark, base_dir, "log_lines"))


def structure_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole log job: structured records with the day used to partition them on write."""
    return L.stitch_log_records(_t(spark, base_dir, "log_lines")).withColumn("day", F.to_date("ts"))


def write_structured_logs(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write structured records partitioned by stream and day (records without a time go to day NULL)."""
    records = structure_logs(spark, base_dir)
    records = records.repartition("stream_id", "day", F.floor(F.col("line_no") / LINES_PER_FILE))
    records.write.mode("errorifexists").partitionBy("stream_id", "day").parquet(out_path)


def error_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring faults over all container logs."""
    return L.error_patterns(L.stitch_log_records(_t(spark, base_dir, "log_lines"), L.is_error()))


def tail_logs(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    return L.tail_logs(_t(spark, base_dir, "log_lines"), n)


def log_level_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per stream, hour and level. Every piece with a format opens one record, so nothing is stitched to count them."""
    return L.level_histogram(L.parse_log_records(_t(spark, base_dir, "log_lines")).where("format is not null"))
