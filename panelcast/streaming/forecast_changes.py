"""Change events per series as runs arrive: the refresh signal of a dashboard, kept as state.

State per series is the last emitted pair (newest promoted-forecast time, newest arrived run
time), held by ``applyInPandasWithState``; a batch emits an event only when the pair moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.sinks import read_batches, write_batch

EVENT_SCHEMA = "series_id STRING, last_prediction_ts TIMESTAMP_NTZ, last_run_ts TIMESTAMP_NTZ"
STATE_SCHEMA = "prediction_us LONG, run_us LONG"
_NONE = -(2 ** 62)


def _track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pred_us, run_us = state.get if state.exists else (_NONE, _NONE)
    old = (pred_us, run_us)
    for pdf in batches:
        if len(pdf):
            run_us = max(run_us, int(pdf["run_us"].max()))
            p = pdf["prediction_us"].dropna()
            if len(p):
                pred_us = int(p.max())
    if (pred_us, run_us) != old:
        state.update((pred_us, run_us))
        to_ts = lambda us: None if us == _NONE else pd.Timestamp(us, unit="us")
        yield pd.DataFrame({"series_id": [key[0]], "last_prediction_ts": [to_ts(pred_us)],
                            "last_run_ts": [to_ts(run_us)]})


def newest_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per series and input batch, so that a series with most of the runs sends few rows to its group."""
    for batch in batches:
        newest = pa.Table.from_batches([batch]).group_by("series_id").aggregate([("run_us", "max")])
        yield from newest.select(["series_id", "run_us_max"]).rename_columns(["series_id", "run_us"]).to_batches()


def change_events(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Streaming change events from arriving runs joined to the static newest forecast time per series."""
    newest = predictions.groupBy("series_id").agg(F.max("run_timestamp").alias("_p"))
    arrived = runs.select("series_id", F.unix_micros(F.col("run_timestamp").cast("timestamp")).alias("run_us"))
    r = arrived.mapInArrow(newest_of_batches, "series_id STRING, run_us LONG").join(newest, "series_id", "left").select(
        "series_id", "run_us", F.unix_micros(F.col("_p").cast("timestamp")).alias("prediction_us"))
    return r.groupBy("series_id").applyInPandasWithState(
        _track, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_change_stream(spark: SparkSession, source_dir: str, predictions: DataFrame, out_root: str,
                        checkpoint: str, max_files_per_trigger: int = 10, available_now: bool = True) -> StreamingQuery:
    runs = spark.readStream.schema(SCHEMAS["runs"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = (change_events(runs, predictions).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(lambda df, bid: write_batch(df, out_root, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_change_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The state after all events: the last event of every series."""
    b = read_batches(spark, out_root, EVENT_SCHEMA)
    last = F.max_by(F.struct("last_prediction_ts", "last_run_ts"), "batch_id")
    return b.groupBy("series_id").agg(last.alias("s")).select("series_id", "s.*")
