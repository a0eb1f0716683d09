"""Features as they stood before many past target months, computed in one pass over each series.

What was known before a month is a prefix of the repaired series that ends with the last observed value: gaps are
only filled between two observed values. So training rows never change as time goes on, and a past target month
needs one more row, built from the last rows of its prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_cos, month_sin, parse_target_date
from panelcast.operators.features import FEATURES, build_features
from panelcast.operators.series import KEY


def target_months(df: DataFrame, dates: list[str]) -> list[str]:
    """First days of the months of target dates given as text; anything but a date, perhaps with seconds, is an error."""
    texts = df.sparkSession.createDataFrame([(d,) for d in dates], "text string")
    months = texts.select(F.trunc(parse_target_date(F.col("text")), "month").cast("string").alias("month"))
    return sorted({row.month for row in months.collect()})


def target_row(target: Column) -> dict[str, Column]:
    """The features of a target month that follows the current row of the frame made by ``replay_frame``."""
    recent, same_month = F.col("_recent"), F.pmod(F.month("period") - F.month(target), F.lit(12))
    back = lambda n: F.get(recent, F.lit(n - 1) if isinstance(n, int) else n)
    mean = lambda n: F.aggregate(F.filter(F.slice(recent, 1, n), lambda v: v.isNotNull()), F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")),
                                 lambda a, v: F.struct((a["sum"] + v).alias("sum"), (a["n"] + 1).alias("n")), lambda a: a["sum"] / a["n"])
    return {
        "Year": F.year(target), "Month": F.month(target), "TimeIndex": F.col("TimeIndex") + 1, "Month_sin": month_sin(F.month(target)),
        "Month_cos": month_cos(F.month(target)), "Lag1": back(1), "Lag2": back(2), "Lag3": back(3), "Lag6": back(6), "Lag12": back(same_month),
        "Rolling3": mean(3), "Rolling6": mean(6), "MoM_Change": back(1) - back(2), "YoY_Change": back(1) - back(13),
    }


def replay_frame(repaired: DataFrame, months: list[str]) -> DataFrame:
    """Feature rows of repaired series, and one row for each past target month with only earlier observations.

    Returns ``series_id``, ``period``, ``known_until`` (for target rows, the last observed month before the target;
    null for others), the features, ``label`` (a row's value) and ``observed`` (whether it was stored, not filled in).
    """
    order = Window.partitionBy(KEY).orderBy("period")
    featured = build_features(repaired).join(repaired.select(KEY, "period", "filled"), [KEY, "period"])
    known = F.when(~F.col("filled"), F.col("period"))
    frame = featured.select(
        "*", F.first(known, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_next"),
        F.array(F.col("value").cast("double"), *[F.lag(F.col("value").cast("double"), n).over(order) for n in range(1, 13)]).alias("_recent"))
    targets = F.array(*[F.lit(m).cast("date") for m in months]) if months else F.array().cast("array<date>")
    follows = lambda t: ~F.col("filled") & (t > F.col("period")) & (F.col("_next").isNull() | (t <= F.col("_next")))
    as_row = lambda columns, **ends: F.struct(*[c.cast("double").alias(name) for name, c in columns.items()], *[c.alias(name) for name, c in ends.items()])
    own = as_row({f: F.col(f) for f in FEATURES}, period=F.col("period"), known_until=F.lit(None).cast("date"), label=F.col("value"), observed=~F.col("filled"))
    past = F.transform(F.filter(targets, follows), lambda t: as_row(target_row(t), period=t, known_until=F.col("period"), label=F.lit(None).cast("bigint"), observed=F.lit(False)))
    return frame.select(KEY, F.inline(F.concat(F.array(own), past)))
