"""Lag, rolling, calendar and momentum features, the target row and the chronological split.

One window specification, ``partitionBy(series_id).orderBy(period)``, serves every feature, so
Catalyst plans a single exchange and sort for the whole feature set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_cos, month_sin
from panelcast.operators.series import KEY, bridge_with_forecasts, interpolate_gaps

# The fourteen model features, in the order models see them.
FEATURES = [
    "Year", "Month", "TimeIndex", "Month_sin", "Month_cos",
    "Lag1", "Lag2", "Lag3", "Lag6", "Lag12",
    "Rolling3", "Rolling6", "MoM_Change", "YoY_Change",
]
LAGS = [1, 2, 3, 6, 12]


def _feature_columns(with_target: bool, target_month_col=None):
    """Feature expressions over the per-series window.

    With ``with_target`` the frame carries an ``is_target`` row appended after each series;
    its rolling means use whatever earlier rows exist and its Lag12 is the latest value of the
    same calendar month.
    """
    w = Window.partitionBy(KEY).orderBy("period")
    v = F.col("value").cast("double")
    cols = [
        F.year("period").cast("int").alias("Year"),
        F.month("period").cast("int").alias("Month"),
        F.row_number().over(w).cast("int").alias("TimeIndex"),
        month_sin(F.month("period")).alias("Month_sin"),
        month_cos(F.month("period")).alias("Month_cos"),
    ]
    lag = {k: F.lag(v, k).over(w) for k in LAGS + [13]}
    roll = {}
    for n in (3, 6):
        frame = w.rowsBetween(-n, -1)
        mean = F.avg(v).over(frame)
        full = F.when(F.count(v).over(frame) == n, mean)
        roll[n] = F.when(F.col("is_target"), mean).otherwise(full) if with_target else full
    lag12 = lag[12]
    if with_target:
        same_month = F.when(F.month("period") == F.month(target_month_col), v)
        asof = F.last(same_month, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        lag12 = F.when(F.col("is_target"), asof).otherwise(lag12)
    cols += [lag[k].alias(f"Lag{k}") for k in (1, 2, 3, 6)]
    cols += [
        lag12.alias("Lag12"),
        roll[3].alias("Rolling3"),
        roll[6].alias("Rolling6"),
        (lag[1] - lag[2]).alias("MoM_Change"),
        (lag[1] - lag[13]).alias("YoY_Change"),
    ]
    return cols


def build_features(series: DataFrame) -> DataFrame:
    """The fourteen features for every row of each (repaired) series; no row is dropped."""
    return series.select(KEY, "period", "value", *_feature_columns(False))


def _with_target_rows(series: DataFrame, target_month: str, keep_observed: bool = False) -> DataFrame:
    """Append one placeholder row per series at the target month.

    Series already observed at or after the target get no placeholder and are dropped, unless
    ``keep_observed`` keeps their rows.

    The placeholder is generated next to each series' last row with ``explode``, so the input is
    scanned once and keeps its partitioning by series.
    """
    target = F.trunc(F.lit(target_month).cast("date"), "month")
    s = series.select(KEY, "period", "value").withColumn("_last", F.max("period").over(Window.partitionBy(KEY)))
    if not keep_observed:
        s = s.where(F.col("_last") < target)
    row = F.struct(F.col("period").alias("period"), F.col("value").alias("value"), F.lit(False).alias("is_target"))
    placeholder = F.struct(target.alias("period"), F.lit(None).cast("bigint").alias("value"), F.lit(True).alias("is_target"))
    last_row = (F.col("period") == F.col("_last")) & (F.col("_last") < target)
    rows = F.when(last_row, F.array(row, placeholder)).otherwise(F.array(row))
    return s.select(KEY, F.explode(rows).alias("_r")).select(KEY, "_r.*")


def feature_frame(series: DataFrame, target_month: str, keep_observed: bool = False) -> DataFrame:
    """Features for every row of each series plus its target row.

    Series whose last month is at or after the target are left out. Returns the fourteen
    features, ``is_target``, ``period`` and ``label`` (NULL on the target row).
    """
    s = _with_target_rows(series, target_month, keep_observed)
    target = F.trunc(F.lit(target_month).cast("date"), "month")
    return s.select(
        KEY, "period", "is_target", *_feature_columns(True, target), F.col("value").cast("double").alias("label")
    )


def target_features(series: DataFrame, target_month: str) -> DataFrame:
    """The single feature row for the target month, treated as the row after each series' last."""
    return feature_frame(series, target_month).where("is_target").select(KEY, *FEATURES)


def _complete(cols=FEATURES):
    cond = F.lit(True)
    for f in cols:
        cond = cond & F.col(f).isNotNull()
    return cond


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with every feature present (drops each series' first 13 months)."""
    return features.where(_complete())


def _split_column(train_share: float, target_flag=None):
    """'train' / 'test' for complete rows by running count, 'target' for the target row, else NULL."""
    complete = _complete()
    if target_flag is not None:
        complete = complete & ~target_flag
    w = Window.partitionBy(KEY).orderBy("period")
    rn = F.sum(complete.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    n = F.sum(complete.cast("int")).over(Window.partitionBy(KEY))
    cut = F.greatest(F.lit(1), F.floor(n * F.lit(train_share)))
    split = F.when(complete & (rn <= cut), F.lit("train")).when(complete, F.lit("test"))
    if target_flag is not None:
        split = F.when(target_flag, F.lit("target")).otherwise(split)
    return split


def chronological_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Label complete rows 'train' (earliest max(1, floor(share * n))) or 'test', per series."""
    return features.withColumn("split", _split_column(train_share)).where(F.col("split").isNotNull())


def model_frame(
    series: DataFrame, target_month: str, train_share: float = 0.8, impute: bool = True, require_target: bool = True
) -> DataFrame:
    """Training, test and target rows per series, the input of every model.

    Complete rows are split chronologically; with ``impute`` the target row's missing features are
    filled with the series' training means. Series without a training row are left out, and so
    are series without a target row when ``require_target``. Returns
    ``series_id, period, split, <FEATURES>, label``, computed in one pass over the series window.
    """
    ff = feature_frame(series, target_month, keep_observed=not require_target)
    rows = ff.withColumn("split", _split_column(train_share, F.col("is_target"))).where(F.col("split").isNotNull())
    ws = Window.partitionBy(KEY)
    is_train = F.col("split") == "train"
    filled = []
    for f in FEATURES:
        if f in ("Year", "Month", "TimeIndex") or not impute:
            filled.append(F.col(f))
        else:
            filled.append(F.coalesce(F.col(f), F.avg(F.when(is_train, F.col(f))).over(ws)).alias(f))
    out = rows.select(
        KEY, "period", "split", *filled, "label",
        F.max(is_train.cast("int")).over(ws).alias("_has_train"),
        F.max((F.col("split") == "target").cast("int")).over(ws).alias("_has_target"),
    )
    keep = F.col("_has_train") == 1
    if require_target:
        keep = keep & (F.col("_has_target") == 1)
    return out.where(keep).drop("_has_train", "_has_target")


def prepare_forecast_frame(
    observations: DataFrame, predictions: DataFrame, target_month: str, framework: str
) -> DataFrame:
    """Repair, skip series observed at the target, bridge with promoted forecasts, build features.

    Returns complete training rows (label = value) plus one target row per series (label NULL).
    """
    rep = interpolate_gaps(observations)
    bridged = bridge_with_forecasts(rep, predictions, framework, target_month)
    ff = feature_frame(bridged, target_month)
    return ff.where(F.col("is_target") | _complete()).select(KEY, "period", "is_target", *FEATURES, "label")


def preparation_status(observations: DataFrame, target_month: str) -> DataFrame:
    """Per series: 'empty' without values, 'observed' when already observed at the target, else 'ready'."""
    from panelcast.operators.series import series_needing_forecast

    s = series_needing_forecast(observations, target_month)
    return s.select(
        KEY,
        F.when(F.col("last_period").isNull(), F.lit("empty"))
        .when(~F.col("needs_forecast"), F.lit("observed"))
        .otherwise(F.lit("ready"))
        .alias("status"),
    )
