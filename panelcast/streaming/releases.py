"""Incremental release ingest: a log of what each landed workbook says, laid over the stored observations.

No watermark applies, so a revision of any age is accepted. A workbook may arrive in several files and batches, and a
year cell that arrives late moves the months below it; so a batch reads its workbooks again from the few files that
hold them, and logs their months anew. A workbook's latest entry counts, and per month the workbook landed last.
Neither the store nor the months of other workbooks are read or written on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import ingest as I
from panelcast.session import cut_lineage
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.sinks import committed_batches, read_batches, write_batch

FILE_SCHEMA = "path STRING, file STRING"
MONTH_SCHEMA = "path STRING, series_id STRING, year INT, month STRING, value BIGINT, landed_at TIMESTAMP_NTZ"
#: Folders that the log is split into by workbook, so that a batch looks only at those of its own workbooks.
BUCKETS = 64


def latest_entries(log: DataFrame) -> DataFrame:
    """The log without entries of a workbook that a later batch replaced."""
    last = log.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["path", "batch_id"], "left_semi")


def read_log(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame:
    """Logged months with the batch that wrote them: the last compacted log and all later batches (before a batch)."""
    parts = []
    compacted = committed_batches(spark, f"{state_root}/compacted")
    if compacted and (before is None or compacted[-1] < before):
        parts.append(read_batches(spark, f"{state_root}/compacted", f"{MONTH_SCHEMA}, entry LONG", compacted[-1:]).drop("batch_id").withColumnRenamed("entry", "batch_id"))
    first = compacted[-1] + 1 if parts else 0
    ids = [i for i in committed_batches(spark, f"{state_root}/months") if i >= first and (before is None or i < before)]
    parts.append(read_batches(spark, f"{state_root}/months", MONTH_SCHEMA, ids))
    columns = [field.split()[0] for field in MONTH_SCHEMA.split(", ")] + ["bucket", "batch_id"]
    logs = [part.withColumn("bucket", F.col("bucket") if "bucket" in part.columns else F.lit(0)).select(*columns) for part in parts]
    return logs[0] if len(logs) == 1 else logs[0].union(logs[1])


def current_state(spark: SparkSession, state_root: str, initial: DataFrame) -> DataFrame:
    """Observations after all batches: the months of all workbooks laid over the ``initial`` ones."""
    months = latest_entries(read_log(spark, state_root)).where("month IS NOT NULL")
    return I.merge_release(initial, I.latest_release_values(months)).select("series_id", "year", "month", "value")


def compact_log(spark: SparkSession, state_root: str) -> None:
    """Write the latest entry of every workbook to one place, from which later reads start; run it between batches."""
    ids = committed_batches(spark, f"{state_root}/months")
    if ids:
        rows = latest_entries(read_log(spark, state_root)).withColumnRenamed("batch_id", "entry")
        write_batch(rows.repartition("bucket"), f"{state_root}/compacted", ids[-1], partition_by=["bucket"])


def whole_workbooks(spark: SparkSession, batch: DataFrame, state_root: str, batch_id: int) -> DataFrame:
    """All rows landed so far of the workbooks in a batch, read from the files that hold them."""
    touched = batch.select("path").distinct()
    earlier = [i for i in committed_batches(spark, f"{state_root}/files") if i < batch_id]
    files = read_batches(spark, f"{state_root}/files", FILE_SCHEMA, earlier).join(touched, "path", "left_semi")
    again = [row.file for row in files.select("file").distinct().collect()]
    rows = batch.drop("file")
    if not again:
        return rows
    landed = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(*again).join(touched, "path", "left_semi")
    return rows.unionByName(landed)


def changed_workbooks(months: DataFrame, known: DataFrame) -> DataFrame:
    """Paths of workbooks whose months differ from those that the log has for them."""
    key = ["path", "series_id", "year", "month"]
    both = months.join(known.where("month IS NOT NULL").select(*key, F.col("value").alias("known")), key, "full_outer")
    return both.where(~F.col("value").eqNullSafe(F.col("known"))).select("path").distinct()


def log_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Log the months of a batch's workbooks; a batch that changes none of them adds nothing to the log."""
    spark = batch.sparkSession
    write_batch(batch.select("path", "file").distinct(), f"{state_root}/files", batch_id)
    rows = whole_workbooks(spark, batch, state_root, batch_id)
    months = cut_lineage(I.extract_monthly_values(rows))
    touched = batch.select("path", F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int").alias("bucket")).distinct()
    buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
    log = read_log(spark, state_root, before=batch_id).where(F.col("bucket").isin(buckets))
    changed = cut_lineage(changed_workbooks(months, latest_entries(log).join(touched.select("path"), "path", "left_semi")))
    if not changed.isEmpty():
        # A workbook that lost all its months keeps one row without a month, which replaces its earlier entry.
        entry = changed.join(months, "path", "left").join(touched, "path")
        write_batch(entry.select("path", "series_id", "year", "month", "value", "landed_at", "bucket"), f"{state_root}/months", batch_id, partition_by=["bucket"])


def start_release_stream(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str,
                         max_files_per_trigger: int = 10, available_now: bool = True) -> StreamingQuery:
    """Watch ``source_dir`` for files of worksheet rows and log the months of every workbook that they touch."""
    rows = (spark.readStream.schema(SCHEMAS["sheet_rows"]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir).select("*", F.col("_metadata.file_path").alias("file")))
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: log_batch(batch, batch_id, state_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
