"""Series repair: observed spans, the monthly grid, gap interpolation and bridging.

All operators here key on ``series_id``. The per-series work runs after one hash shuffle on
that key; a series holds one row per calendar month, so no group grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import to_period

KEY = "series_id"


def with_period(observations: DataFrame) -> DataFrame:
    """Observations as ``(series_id, period, value)`` with ``period`` the month's first day."""
    return observations.select(KEY, to_period(F.col("year"), F.col("month")).alias("period"), "value").where(
        F.col("period").isNotNull()
    )


def actuals(observations: DataFrame) -> DataFrame:
    """Observed months only: rows with a non-NULL value, without gap repair."""
    return with_period(observations).where(F.col("value").isNotNull())


def observed_span(observations: DataFrame) -> DataFrame:
    """Per series: first and last observed month, observed-month count and the known values as a map.

    The map holds at most one entry per calendar month of the series, so it is bounded by the
    span in months, not by the table size.
    """
    obs = with_period(observations)
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("period"), F.col("value")))
    return obs.groupBy(KEY).agg(
        F.min(F.when(F.col("value").isNotNull(), F.col("period"))).alias("first_period"),
        F.max(F.when(F.col("value").isNotNull(), F.col("period"))).alias("last_period"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("period"))).alias("n_observed"),
        F.map_from_entries(F.collect_set(known)).alias("known"),
    )


def regularize_months(observations: DataFrame) -> DataFrame:
    """Each series on a continuous month grid over its observed span; absent or NULL months are NULL."""
    span = observed_span(observations).where(F.col("first_period").isNotNull())
    grid = span.select(
        KEY,
        F.posexplode(F.sequence("first_period", "last_period", F.expr("INTERVAL 1 MONTH"))).alias("pos", "period"),
        "known",
    )
    return grid.select(
        KEY,
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        F.try_element_at(F.col("known"), F.col("period")).alias("value"),
        F.col("pos").cast("int").alias("pos"),
    )


def interpolate_gaps(observations: DataFrame) -> DataFrame:
    """Repaired series: the month grid with interior gaps filled linearly by month position.

    A missing month ``i`` months after a known value ``a`` and ``d`` months before the next
    known value ``b`` gets ``a + (b - a) * i / d``, rounded half to even.
    Returns ``(series_id, period, year, month, pos, value, filled)``.
    """
    grid = regularize_months(observations)
    w = Window.partitionBy(KEY).orderBy("period")
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("pos").alias("p"), F.col("value").alias("v")))
    prev_ = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    next_ = F.first(known, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    g = grid.withColumn("_prev", prev_).withColumn("_next", next_)
    step = (F.col("_next.v") - F.col("_prev.v")) * (F.col("pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p"))
    filled_value = F.bround(F.col("_prev.v") + step, 0).cast("bigint")
    return g.select(
        KEY,
        "period",
        "year",
        "month",
        "pos",
        F.coalesce(F.col("value"), filled_value).alias("value"),
        F.col("value").isNull().alias("filled"),
    )


def trim_to_observed_span(observations: DataFrame) -> DataFrame:
    """Stored rows between each series' first and last non-NULL month, interior NULLs kept."""
    obs = with_period(observations)
    w = Window.partitionBy(KEY)
    lo = F.min(F.when(F.col("value").isNotNull(), F.col("period"))).over(w)
    hi = F.max(F.when(F.col("value").isNotNull(), F.col("period"))).over(w)
    return (
        obs.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("period").between(F.col("_lo"), F.col("_hi")))
        .select(KEY, "period", "value")
    )


def gap_report(observations: DataFrame) -> DataFrame:
    """Per series: observed span, observed-month count, missing-or-NULL months inside the span, status."""
    obs = with_period(observations)
    ok = F.col("value").isNotNull()
    agg = obs.groupBy(KEY).agg(
        F.min(F.when(ok, F.col("period"))).alias("first_period"),
        F.max(F.when(ok, F.col("period"))).alias("last_period"),
        F.count_distinct(F.when(ok, F.col("period"))).alias("n_observed"),
    )
    span = (F.months_between("last_period", "first_period").cast("bigint") + 1)
    return agg.select(
        KEY,
        "first_period",
        "last_period",
        F.col("n_observed").cast("bigint").alias("n_observed"),
        F.coalesce(span - F.col("n_observed"), F.lit(0)).cast("bigint").alias("n_gaps"),
        F.when(F.col("first_period").isNull(), F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
    )


def series_needing_forecast(observations: DataFrame, target_month: str) -> DataFrame:
    """Per series: last observed month and whether it lies before the target month (compared by month)."""
    obs = with_period(observations)
    target = F.trunc(F.lit(target_month).cast("date"), "month")
    agg = obs.groupBy(KEY).agg(F.max(F.when(F.col("value").isNotNull(), F.col("period"))).alias("last_period"))
    return agg.select(KEY, "last_period", F.coalesce(F.col("last_period") < target, F.lit(False)).alias("needs_forecast"))


def same_month_last_value(observations: DataFrame, target_month: str) -> DataFrame:
    """As-of lookup: per repaired series, the latest value in the target's calendar month."""
    rep = interpolate_gaps(observations)
    tmonth = F.month(F.lit(target_month).cast("date"))
    hit = F.col("month") == tmonth
    return rep.groupBy(KEY).agg(
        F.max(F.when(hit, F.col("period"))).alias("period"),
        F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("period"))).alias("value"),
    )


def bridge_with_forecasts(
    repaired: DataFrame, predictions: DataFrame, framework: str, target_month: str
) -> DataFrame:
    """Add a framework's promoted forecasts for months before the target that a repaired series lacks.

    Actual and interpolated months always win; forecasts may land before a series' first month.
    Returns ``(series_id, period, value, origin)`` with origin actual, interpolated or forecast.
    """
    target = F.trunc(F.lit(target_month).cast("date"), "month")
    base = repaired.select(
        KEY, "period", "value", F.when(F.col("filled"), F.lit("interpolated")).otherwise(F.lit("actual")).alias("origin")
    )
    fc = (
        predictions.where(F.col("framework") == framework)
        .select(KEY, to_period(F.col("year"), F.col("month")).alias("period"), F.col("prediction").alias("value"))
        .where(F.col("period") < target)
        .groupBy(KEY, "period")
        .agg(F.max("value").alias("value"))
        .withColumn("origin", F.lit("forecast"))
    )
    # Both kinds of rows lie together by series, so neither is joined, broadcast or worked out again.
    rows = base.unionByName(fc).withColumn("_repaired", F.col("origin") != "forecast")
    known = F.max("_repaired").over(Window.partitionBy(KEY))
    taken = F.max("_repaired").over(Window.partitionBy(KEY, "period"))
    rows = rows.withColumn("_known", known).withColumn("_taken", taken)
    return rows.where(F.col("_repaired") | (F.col("_known") & ~F.col("_taken"))).select(KEY, "period", "value", "origin")
