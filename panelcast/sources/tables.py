"""Fixed-schema scans of the stored tables.

Each table is one Parquet dataset under a folder given by the caller. Declaring the
schema avoids inference and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "observations": "series_id STRING, year INT, month STRING, value BIGINT",
    "sheet_rows": "path STRING, sheet STRING, row_no BIGINT, cells ARRAY<STRING>, series_id STRING, landed_at TIMESTAMP_NTZ",
    "runs": (
        "run_id BIGINT, series_id STRING, framework STRING, year INT, month INT, run_timestamp TIMESTAMP_NTZ, "
        "prediction BIGINT, model STRING, r2 DOUBLE, rmse DOUBLE, mae DOUBLE, status STRING"
    ),
    "predictions": (
        "series_id STRING, framework STRING, year INT, month INT, target_date DATE, prediction BIGINT, model STRING, "
        "run_timestamp TIMESTAMP_NTZ, r2 DOUBLE, rmse DOUBLE, mae DOUBLE"
    ),
    "workflows": "dag_id STRING, is_active BOOLEAN, is_paused BOOLEAN, owners STRING, schedule STRING",
    "workflow_runs": (
        "run_id STRING, dag_id STRING, state STRING, run_type STRING, execution_date TIMESTAMP, "
        "start_date TIMESTAMP, end_date TIMESTAMP"
    ),
    "task_runs": (
        "dag_id STRING, run_id STRING, task_id STRING, try_number INT, state STRING, start_date TIMESTAMP, "
        "end_date TIMESTAMP, hostname STRING"
    ),
    "containers": (
        "container_id STRING, name STRING, status STRING, image_tags ARRAY<STRING>, short_id STRING, image_id STRING, "
        "ports ARRAY<STRUCT<container_port: STRING, host_bindings: ARRAY<STRUCT<host_ip: STRING, host_port: STRING>>>>"
    ),
    "container_samples": "container_id STRING, sampled_at TIMESTAMP_NTZ, stats STRING",
    "log_lines": "stream_id STRING, line_no BIGINT, line STRING, read_at TIMESTAMP_NTZ",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a stored table's schema, for stores that do not exist yet."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_or_empty(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a table, or return it empty when its folder is absent (a fresh store)."""
    path = table_path(base_dir, name)
    if os.path.exists(path) or "://" in path:
        return read_table(spark, base_dir, name)
    return empty_table(spark, name)
