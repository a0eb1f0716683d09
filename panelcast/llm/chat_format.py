"""Chat formatting with cumulative-snapshot collapse.

Chat services often log a conversation again after every turn, so the log holds every prefix of it.
Rolling hashes of turn prefixes find the logged conversations that begin a longer one (or repeat an
equal one); only the maximal ones are rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and turn count of every conversation that no other one continues.

    ``turns`` has conv_id, turn, role and text. Exactly repeated rows count once; turns with equal numbers are
    ordered by role and text; null roles and texts are values of their own. Of equal conversations the one with
    the smallest id stays. Rows without conv_id belong to no conversation and are left out.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL").distinct()
    own = Window.partitionBy("conv_id")
    ordered = own.orderBy("turn", "role", "text")
    placed = rows.withColumn("length", F.row_number().over(ordered)).withColumn("turns", F.count("*").over(own))
    # A prefix hash is the exclusive or of hashes that include the position: two of them make 128 bits.
    parts = [F.xxhash64(F.lit(seed), "length", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))) for seed in (1, 2)]
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select("conv_id", "turns", "length", *[F.bit_xor(p).over(upto).alias(f"h{i}") for i, p in enumerate(parts)])
    key = ["length", "h0", "h1"]
    whole = prefixes.where("length = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("length < turns").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id", F.col("length").cast("long").alias("n_turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``<|role|>`` lines, each followed by the turn's text.

    Returns conv_id, n_turns and text. A null role is rendered as ``unknown``, a null text as nothing.
    """
    kept = maximal_conversations(turns)
    rows = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    turn = F.struct("turn", "role", "text")
    line = lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")))
    grouped = rows.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", "n_turns", F.array_join(F.transform("turns", line), "\n").alias("text"))
