"""Hilbert-curve sharding: rows close in several metadata dimensions land in the same shard and file.

Each dimension is quantised at its own quantiles, the cell coordinates are turned into a position on
a Hilbert curve, rows are ranked along the curve, and the ranking is cut into runs of equal length.
A filter on any of the dimensions then touches few files, because every file covers a compact box.
"""

from __future__ import annotations

from functools import reduce
from operator import xor

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.frames import named, other_columns

#: Rows of one curve cell are spread over so many sub-cells, so a cell with most of the rows is no single task.
SUB_CELLS = 256


def curve_positions(dimensions: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of every cell of a grid with ``2**bits`` steps a side (Skilling's transposition).

    A cell's number packs its coordinates, the first one lowest.
    """
    positions = []
    for cell in range(1 << bits * dimensions):
        x = [cell >> bits * i & (1 << bits) - 1 for i in range(dimensions)]
        for low in [(1 << b) - 1 for b in range(bits - 1, 0, -1)]:
            for i in range(dimensions):
                if x[i] & low + 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[i]) & low
                    x[0] ^= swap
                    x[i] ^= swap
        for i in range(1, dimensions):
            x[i] ^= x[i - 1]
        turn = reduce(xor, [(1 << b) - 1 for b in range(1, bits) if x[-1] >> b & 1], 0)
        positions.append(int("".join(str((v ^ turn) >> b & 1) for b in range(bits - 1, -1, -1) for v in x), 2))
    return positions


def sort_value(df: DataFrame, column: str) -> Column:
    """A number that orders like the column: numbers, dates and times as they are, texts by their first seven bytes."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.NumericType | T.BooleanType):
        return named(column).cast("double")
    if isinstance(kind, T.DateType | T.TimestampType | T.TimestampNTZType):
        return F.unix_micros(named(column).cast("timestamp")).cast("double")
    head = F.rpad(F.hex(F.substring(F.encode(named(column).cast("string"), "UTF-8"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("double")


def curve_shards(df: DataFrame, dimensions: list[str], shards: int = 8, order_by: str | None = None, bits: int = 4) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (gapless from 0 within its shard) to every row.

    Shard sizes differ by at most one row. Rows of one cell keep the order of ``order_by``; repeated rows
    and ties are numbered in any order. Null dimension values count as the smallest. An empty table gives
    an empty result. Input columns named like the new ones are replaced.
    """
    values = [sort_value(df, d) for d in dimensions]
    grid = [i / 2**bits for i in range(1, 2**bits)]
    edges = df.select(*[F.percentile_approx(v, grid, 10_000).alias(str(i)) for i, v in enumerate(values)]).first()
    cells = [
        reduce(lambda a, b: a + b, [F.coalesce((v > F.lit(e)).cast("int"), F.lit(0)) for e in sorted(set(cut or []))], F.lit(0))
        for v, cut in zip(values, edges, strict=True)
    ]
    kept = other_columns(df, "curve_index", "shard", "slot")
    tie = named(order_by) if order_by else F.hash(*map(named, kept))
    cell = reduce(lambda total, c: total * 2**bits + c, reversed(cells))
    # One constant array for the whole grid, folded when the query is planned: 4096 cells for three dimensions.
    along_curve = F.split(F.lit(",".join(map(str, curve_positions(len(dimensions), bits)))), ",").cast("array<bigint>")
    rows = df.select(F.struct(*map(named, kept)).alias("row"), F.get(along_curve, cell).alias("curve_index"), tie.alias("tie"))
    rows = rows.withColumn("sub_cell", F.pmod(F.xxhash64("tie"), F.lit(SUB_CELLS)))

    counts = rows.groupBy("curve_index", "sub_cell").agg(F.count("*").alias("n"))

    def before(w: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    inside = counts.withColumn("earlier_sub_cells", before(Window.partitionBy("curve_index").orderBy("sub_cell"))).drop("n")
    # At most 2 ** (bits * dimensions) rows, whatever the table holds.
    along = counts.groupBy("curve_index").agg(F.sum("n").alias("n"))
    along = along.select("curve_index", before(Window.orderBy("curve_index")).alias("earlier_cells"),
                         F.sum("n").over(Window.partitionBy()).alias("total"))
    starts = inside.join(along, "curve_index").select(
        "curve_index", "sub_cell", "total", (F.col("earlier_cells") + F.col("earlier_sub_cells")).alias("start"))

    position = F.row_number().over(Window.partitionBy("curve_index", "sub_cell").orderBy("tie")) - 1
    ranked = rows.join(starts, ["curve_index", "sub_cell"]).withColumn("rank", F.col("start") + position)
    shard = F.expr(f"rank * {shards} div total")
    first_of_shard = F.expr(f"(({shards} - 1) + shard * total) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first_of_shard)
            .select("row.*", "curve_index", F.col("shard").cast("int").alias("shard"), "slot"))


def write_curve_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write the runs as Parquet, one folder a shard, rows in curve order so that file statistics prune well."""
    count = sharded.agg(F.max("shard")).first()[0] or 0
    (sharded.repartitionByRange((count + 1) * files_per_shard, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
