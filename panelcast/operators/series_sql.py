"""Expected-result SQL (DuckDB dialect) for the series and feature operators.

Each constant states, over the stored tables registered as views, what the matching operator
returns; tests compare the Spark operators with it.
"""

TARGET_MONTH = "2026-05-01"

# Observations with their month start; the repaired series on the gap-free grid.
REPAIRED_CTES = """
obs AS (
    SELECT series_id, make_date(year, CAST(month AS INTEGER), 1) AS period, value
    FROM observations WHERE TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12
),
known AS (
    SELECT series_id, period, max(value) AS value FROM obs WHERE value IS NOT NULL GROUP BY ALL
),
span AS (
    SELECT series_id, min(period) AS lo, max(period) AS hi FROM known GROUP BY ALL
),
grid AS (
    SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM span
),
grid_v AS (
    SELECT g.series_id, g.period, k.value,
           row_number() OVER (PARTITION BY g.series_id ORDER BY g.period) - 1 AS pos
    FROM grid g LEFT JOIN known k USING (series_id, period)
),
nb AS (
    SELECT *,
      last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS pp,
      last_value(value IGNORE NULLS) OVER wp AS pv,
      first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS np_,
      first_value(value IGNORE NULLS) OVER wn AS nv
    FROM grid_v
    WINDOW wp AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wn AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
repaired AS (
    SELECT series_id, period, pos,
      COALESCE(value, CAST(round_even(pv + (nv - pv) * (pos - pp) / (np_ - pp), 0) AS BIGINT)) AS value,
      value IS NULL AS filled
    FROM nb
)
"""


def feature_select(src: str) -> str:
    """Feature columns over ``src(series_id, period, value)`` as DuckDB SQL."""
    return f"""
    SELECT series_id, period, value,
      CAST(year(period) AS INTEGER) AS "Year", CAST(month(period) AS INTEGER) AS "Month",
      CAST(row_number() OVER w AS INTEGER) AS "TimeIndex",
      sin(2 * pi() * month(period) / 12) AS "Month_sin", cos(2 * pi() * month(period) / 12) AS "Month_cos",
      lag(CAST(value AS DOUBLE), 1) OVER w AS "Lag1", lag(CAST(value AS DOUBLE), 2) OVER w AS "Lag2",
      lag(CAST(value AS DOUBLE), 3) OVER w AS "Lag3", lag(CAST(value AS DOUBLE), 6) OVER w AS "Lag6",
      lag(CAST(value AS DOUBLE), 12) OVER w AS "Lag12",
      CASE WHEN count(value) OVER w3 = 3 THEN avg(CAST(value AS DOUBLE)) OVER w3 END AS "Rolling3",
      CASE WHEN count(value) OVER w6 = 6 THEN avg(CAST(value AS DOUBLE)) OVER w6 END AS "Rolling6",
      lag(CAST(value AS DOUBLE), 1) OVER w - lag(CAST(value AS DOUBLE), 2) OVER w AS "MoM_Change",
      lag(CAST(value AS DOUBLE), 1) OVER w - lag(CAST(value AS DOUBLE), 13) OVER w AS "YoY_Change"
    FROM {src}
    WINDOW w AS (PARTITION BY series_id ORDER BY period),
           w3 AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           w6 AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
    """


FEATURE_LIST = (
    '"Year", "Month", "TimeIndex", "Month_sin", "Month_cos", "Lag1", "Lag2", "Lag3", "Lag6", "Lag12", '
    '"Rolling3", "Rolling6", "MoM_Change", "YoY_Change"'
)
COMPLETE = " AND ".join(f'"{f}" IS NOT NULL' for f in FEATURE_LIST.replace('"', "").split(", "))


def target_select(src: str, target: str = TARGET_MONTH) -> str:
    """The target feature row per series of ``src(series_id, period, value)`` as DuckDB SQL."""
    return f"""
    SELECT series_id,
      CAST(year(DATE '{target}') AS INTEGER) AS "Year", CAST(month(DATE '{target}') AS INTEGER) AS "Month",
      CAST(count(*) + 1 AS INTEGER) AS "TimeIndex",
      sin(2 * pi() * month(DATE '{target}') / 12) AS "Month_sin", cos(2 * pi() * month(DATE '{target}') / 12) AS "Month_cos",
      CAST(max(value) FILTER (WHERE rd = 1) AS DOUBLE) AS "Lag1",
      CAST(max(value) FILTER (WHERE rd = 2) AS DOUBLE) AS "Lag2",
      CAST(max(value) FILTER (WHERE rd = 3) AS DOUBLE) AS "Lag3",
      CAST(max(value) FILTER (WHERE rd = 6) AS DOUBLE) AS "Lag6",
      CAST(arg_max(value, period) FILTER (WHERE month(period) = month(DATE '{target}')) AS DOUBLE) AS "Lag12",
      avg(CAST(value AS DOUBLE)) FILTER (WHERE rd <= 3) AS "Rolling3",
      avg(CAST(value AS DOUBLE)) FILTER (WHERE rd <= 6) AS "Rolling6",
      CAST(max(value) FILTER (WHERE rd = 1) AS DOUBLE) - CAST(max(value) FILTER (WHERE rd = 2) AS DOUBLE) AS "MoM_Change",
      CAST(max(value) FILTER (WHERE rd = 1) AS DOUBLE) - CAST(max(value) FILTER (WHERE rd = 13) AS DOUBLE) AS "YoY_Change"
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rd,
                 max(period) OVER (PARTITION BY series_id) AS last_p FROM {src})
    WHERE last_p < DATE '{target}'
    GROUP BY series_id
    """


GAP_REPORT_SQL = f"""
WITH {REPAIRED_CTES}
SELECT o.series_id, s.lo AS first_period, s.hi AS last_period,
  CAST(COALESCE(k.n, 0) AS BIGINT) AS n_observed,
  CAST(COALESCE(date_diff('month', s.lo, s.hi) + 1 - k.n, 0) AS BIGINT) AS n_gaps,
  CASE WHEN s.lo IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT DISTINCT series_id FROM observations) o
LEFT JOIN span s USING (series_id)
LEFT JOIN (SELECT series_id, count(*) AS n FROM known GROUP BY ALL) k USING (series_id)
"""

TRIM_TO_OBSERVED_SPAN_SQL = f"""
WITH {REPAIRED_CTES}
SELECT o.series_id, o.period, o.value FROM obs o JOIN span s USING (series_id)
WHERE o.period BETWEEN s.lo AND s.hi
"""

REGULARIZE_MONTHS_SQL = f"""
WITH {REPAIRED_CTES}
SELECT series_id, period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, value
FROM grid_v
"""

INTERPOLATE_GAPS_SQL = f"""
WITH {REPAIRED_CTES}
SELECT series_id, period, value, filled FROM repaired
"""

BUILD_FEATURES_SQL = f"""
WITH {REPAIRED_CTES}
{feature_select("repaired")}
"""

TARGET_FEATURES_SQL = f"""
WITH {REPAIRED_CTES}
{target_select("repaired")}
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {REPAIRED_CTES}, feat AS ({feature_select("repaired")}),
complete AS (
  SELECT series_id, period, row_number() OVER (PARTITION BY series_id ORDER BY period) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM feat WHERE {COMPLETE}
)
SELECT series_id, period, CASE WHEN rn <= greatest(1, floor(0.8 * n)) THEN 'train' ELSE 'test' END AS split
FROM complete
"""

SERIES_NEEDING_FORECAST_SQL = f"""
WITH {REPAIRED_CTES}
SELECT o.series_id, s.hi AS last_period, COALESCE(s.hi < DATE '{TARGET_MONTH}', false) AS needs_forecast
FROM (SELECT DISTINCT series_id FROM observations) o LEFT JOIN span s USING (series_id)
"""

SAME_MONTH_LAST_VALUE_SQL = f"""
WITH {REPAIRED_CTES}
SELECT series_id,
  max(period) FILTER (WHERE month(period) = month(DATE '{TARGET_MONTH}')) AS period,
  arg_max(value, period) FILTER (WHERE month(period) = month(DATE '{TARGET_MONTH}')) AS value
FROM repaired GROUP BY series_id
"""

BRIDGE_CTES = f"""
{REPAIRED_CTES},
fc AS (
  SELECT series_id, make_date(year, month, 1) AS period, max(prediction) AS value
  FROM predictions WHERE framework = 'automl' AND month BETWEEN 1 AND 12
    AND make_date(year, month, 1) < DATE '{TARGET_MONTH}'
  GROUP BY ALL
),
bridged AS (
  SELECT series_id, period, value, CASE WHEN filled THEN 'interpolated' ELSE 'actual' END AS origin FROM repaired
  UNION ALL
  SELECT f.series_id, f.period, f.value, 'forecast' FROM fc f
  WHERE f.series_id IN (SELECT series_id FROM span)
    AND NOT EXISTS (SELECT 1 FROM repaired r WHERE r.series_id = f.series_id AND r.period = f.period)
)
"""

BRIDGE_WITH_FORECASTS_SQL = f"""
WITH {BRIDGE_CTES}
SELECT series_id, period, value, origin FROM bridged
"""

PREPARE_FORECAST_FRAME_SQL = f"""
WITH {BRIDGE_CTES},
ready AS (SELECT * FROM bridged WHERE series_id IN (SELECT series_id FROM span WHERE hi < DATE '{TARGET_MONTH}')),
feat AS ({feature_select("ready")}),
tgt AS ({target_select("ready")})
SELECT series_id, period, false AS is_target, {FEATURE_LIST}, CAST(value AS DOUBLE) AS label
FROM feat WHERE {COMPLETE}
UNION ALL
SELECT series_id, DATE '{TARGET_MONTH}' AS period, true AS is_target, {FEATURE_LIST}, CAST(NULL AS DOUBLE) AS label
FROM tgt
"""
