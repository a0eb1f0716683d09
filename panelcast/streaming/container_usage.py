"""Each container's current usage, kept up to date as stats samples stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.containers import usage_columns
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.sinks import read_batches, write_batch

USAGE_SCHEMA = "container_id STRING, sampled_at TIMESTAMP_NTZ, cpu_pct DOUBLE, mem_mb DOUBLE, mem_pct DOUBLE"


def latest_usage(samples: DataFrame, containers: DataFrame) -> DataFrame:
    """Streaming: per container, usage of its sample with the greatest ``sampled_at``."""
    j = samples.join(containers.select("container_id", "status"), "container_id", "inner")
    u = j.select("container_id", "sampled_at", *usage_columns(F.col("stats"), F.col("status") == "running"))
    latest = F.max_by(F.struct("sampled_at", "cpu_pct", "mem_mb", "mem_pct"),
                      F.struct(F.col("sampled_at"), F.coalesce(F.col("cpu_pct"), F.lit(-1.0))))
    return u.groupBy("container_id").agg(latest.alias("u")).select("container_id", "u.*")


def start_usage_stream(spark: SparkSession, source_dir: str, containers: DataFrame, out_root: str, checkpoint: str,
                       max_files_per_trigger: int = 10, available_now: bool = True) -> StreamingQuery:
    samples = (spark.readStream.schema(SCHEMAS["container_samples"])
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = (latest_usage(samples, containers).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: write_batch(df, out_root, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_usage(spark: SparkSession, out_root: str) -> DataFrame:
    b = read_batches(spark, out_root, USAGE_SCHEMA)
    row = F.max_by(F.struct("sampled_at", "cpu_pct", "mem_mb", "mem_pct"), F.struct("sampled_at", "batch_id"))
    return b.groupBy("container_id").agg(row.alias("u")).select("container_id", "u.*")
