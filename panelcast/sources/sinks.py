"""Set-based sinks: every job writes the next state of a table to a new location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def _norm(path: str) -> str:
    return os.path.normpath(path.replace("file:", "")).rstrip("/")


def write_next_state(df: DataFrame, out_path: str, *read_paths: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``out_path``, refusing a location that is, holds or lies inside an input.

    Parquet cannot be updated in place, and overwriting the files a plan is still reading
    would lose rows; the caller swaps locations once the write has succeeded.
    """
    out = _norm(out_path)
    for p in read_paths:
        src = _norm(p)
        if out == src or out.startswith(src + "/") or src.startswith(out + "/"):
            raise ValueError(f"refusing to write {out_path} over the input {p}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)
    return out_path
