"""Expected-result SQL (DuckDB dialect) for the model-input queries: imputation, z-scores, the naive baseline
and the nearest-neighbour forecast."""

from panelcast.operators.series_sql import COMPLETE, FEATURE_LIST, REPAIRED_CTES, TARGET_MONTH, feature_select, target_select

_F = [f.strip('" ') for f in FEATURE_LIST.split(",")]

# Training, test and target rows of every repaired series with a training row.
MODEL_ROWS_CTE = f"""
{REPAIRED_CTES},
feat AS ({feature_select("repaired")}),
complete AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS rn, count(*) OVER (PARTITION BY series_id) AS n
  FROM feat WHERE {COMPLETE}
),
split_rows AS (
  SELECT series_id, period, CASE WHEN rn <= greatest(1, floor(0.8 * n)) THEN 'train' ELSE 'test' END AS split,
         {FEATURE_LIST}, CAST(value AS DOUBLE) AS label FROM complete
),
tgt AS ({target_select("repaired")}),
rows_raw AS (
  SELECT * FROM split_rows
  UNION ALL
  SELECT series_id, DATE '{TARGET_MONTH}', 'target', {FEATURE_LIST}, CAST(NULL AS DOUBLE) FROM tgt
  WHERE series_id IN (SELECT series_id FROM split_rows)
),
means AS (
  SELECT series_id, {", ".join(f'avg(CAST("{f}" AS DOUBLE)) FILTER (WHERE split = \'train\') AS "m_{f}"' for f in _F)}
  FROM rows_raw GROUP BY series_id
)
"""

IMPUTE_MEAN_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT t.series_id, f.feature, f.value, f.imputed FROM (
  SELECT r.series_id, [{", ".join(f"{{'feature': '{f}', 'value': COALESCE(CAST(r.\"{f}\" AS DOUBLE), m.\"m_{f}\"), 'imputed': r.\"{f}\" IS NULL}}" for f in _F)}] AS cells
  FROM rows_raw r JOIN means m USING (series_id) WHERE r.split = 'target'
) t, LATERAL (SELECT unnest(t.cells, recursive := true)) f
"""

_IMPUTED = ", ".join(
    f'CAST(r."{f}" AS DOUBLE) AS "{f}"' if f in ("Year", "Month", "TimeIndex")
    else f'COALESCE(CAST(r."{f}" AS DOUBLE), m."m_{f}") AS "{f}"' for f in _F)

STANDARDIZE_SQL = f"""
WITH {MODEL_ROWS_CTE},
filled AS (SELECT r.series_id, r.period, r.split, {_IMPUTED} FROM rows_raw r JOIN means m USING (series_id)),
long AS (
  UNPIVOT filled ON {", ".join(f'"{f}"' for f in _F)} INTO NAME feature VALUE x
),
stats AS (
  SELECT series_id, feature, avg(x) FILTER (WHERE split = 'train') AS mu,
         stddev_pop(x) FILTER (WHERE split = 'train') AS sd
  FROM long GROUP BY ALL
)
SELECT l.series_id, l.period, l.split, l.feature, (l.x - s.mu) / CASE WHEN s.sd = 0 THEN 1.0 ELSE s.sd END AS z
FROM long l JOIN stats s USING (series_id, feature)
"""

NAIVE_SEASONAL_BASELINE_SQL = f"""
WITH {REPAIRED_CTES},
feat AS ({feature_select("repaired")}),
complete AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS rn, count(*) OVER (PARTITION BY series_id) AS n
  FROM feat WHERE {COMPLETE}
),
sp AS (SELECT *, CASE WHEN rn <= greatest(1, floor(0.8 * n)) THEN 'train' ELSE 'test' END AS split FROM complete),
tgt AS ({target_select("repaired")}),
m AS (
  SELECT series_id, count(*) FILTER (WHERE split = 'test') AS n_test,
    sum(("Lag12" - CAST(value AS DOUBLE)) ^ 2) FILTER (WHERE split = 'test') AS sse,
    var_pop(CAST(value AS DOUBLE)) FILTER (WHERE split = 'test') * count(*) FILTER (WHERE split = 'test') AS sst,
    avg(abs("Lag12" - CAST(value AS DOUBLE))) FILTER (WHERE split = 'test') AS mae
  FROM sp GROUP BY series_id
)
SELECT m.series_id, m.n_test,
  CASE WHEN m.n_test >= 2 AND m.sst <> 0 THEN round_even(100.0 * (1.0 - m.sse / m.sst), 2) END AS r2,
  CASE WHEN m.n_test >= 1 THEN round_even(sqrt(m.sse / m.n_test), 0) END AS rmse,
  round_even(m.mae, 0) AS mae,
  CAST(round_even(t."Lag12", 0) AS BIGINT) AS forecast
FROM m LEFT JOIN tgt t USING (series_id)
"""
