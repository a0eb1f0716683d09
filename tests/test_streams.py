"""Streaming jobs over made-up files that arrive one after another, each followed by a restart."""

import datetime as dt
from itertools import count

import pyarrow as pa

from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.forecast_changes import newest_of_batches
from panelcast.streaming.releases import current_state, start_release_stream

FILE = count()


def land(spark, rows, table, folder):
    """Write rows as one new file of the watched folder."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(str(folder))


def sheet(path, row_no, year, month, value, day=1):
    return path, "Zeitreihe", row_no, [year, month, value], f"series {path}", dt.datetime(2026, 5, day)


def test_a_busy_series_sends_one_row_per_input_batch():
    runs = pa.RecordBatch.from_pydict({"series_id": ["a"] * 1000 + ["b"], "run_us": [*range(1000), 5]})
    got = [row for batch in newest_of_batches(iter([runs, runs])) for row in batch.to_pylist()]
    assert sorted(map(tuple, map(dict.values, got))) == [("a", 999), ("a", 999), ("b", 5), ("b", 5)]
