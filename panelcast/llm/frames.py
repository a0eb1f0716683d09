"""Small helpers shared by the text operators: clash-free columns and Arrow-batched computations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows computed at a time, which bounds a task's Python objects.
SLICE_ROWS = 1000


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the corpus folder, as stored."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def named(column: str) -> Column:
    """The column of exactly this name, also when it holds dots."""
    return F.col(f"`{column}`")


def other_columns(df: DataFrame, *produced: str) -> list[str]:
    """Columns of ``df`` that an operator producing ``produced`` passes through; produced names win a clash."""
    taken = {name.lower() for name in produced}
    return [c for c in df.columns if c.lower() not in taken]


def packed(df: DataFrame, *visible: str) -> DataFrame:
    """The ``visible`` columns, and all others inside the struct ``row``, where no result's name can clash with theirs."""
    return df.select(F.struct(F.lit(0).alias("none besides"), *[named(c) for c in df.columns if c not in visible]).alias("row"), *map(named, visible))


def unpacked(df: DataFrame, columns: list[str], *visible: str) -> DataFrame:
    """The ``columns`` of a packed table in their order; results are left out."""
    return df.select(*[named(c) if c in visible else F.col("row")[c].alias(c) for c in columns])


def with_computed(df: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], fields: str) -> DataFrame:
    """Append columns that ``compute`` derives from one column, an Arrow batch at a time.

    ``fields`` is the DDL of the new columns. Input columns of the same names are replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = other_columns(df, *added.names)
    source = df.select(*map(named, kept), named(column).alias("computed from"))
    schema = T.StructType([f for f in df.schema if f.name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, SLICE_ROWS) for whole in batches for i in range(0, whole.num_rows, SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.column(len(kept)))], names=schema.names)

    return source.mapInArrow(run, schema)
