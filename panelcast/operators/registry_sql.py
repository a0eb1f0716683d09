"""Expected-result SQL (DuckDB dialect) for the run registry operators."""

# Runs once per run_id with NaN R² as NULL.
RUNS_CTE = """
runs_d AS (
  SELECT run_id, any_value(series_id) AS series_id, any_value(framework) AS framework, any_value(year) AS year,
         any_value(month) AS month, any_value(run_timestamp) AS run_timestamp, any_value(prediction) AS prediction,
         any_value(model) AS model, any_value(CASE WHEN isnan(r2) THEN NULL ELSE r2 END) AS r2,
         any_value(rmse) AS rmse, any_value(mae) AS mae, any_value(status) AS status
  FROM runs GROUP BY run_id
)
"""

ORDER = "r2 DESC NULLS LAST, rmse ASC NULLS LAST, mae ASC NULLS LAST, run_timestamp DESC, run_id DESC"


def _cap(src: str) -> str:
    return f"""
    SELECT *, CASE WHEN status = 'active' AND NOT (CAST(run_timestamp AS DATE) = latest AND rk <= 5)
                   THEN 'archived' ELSE status END AS next_status
    FROM (
      SELECT *, max(CASE WHEN status = 'active' THEN CAST(run_timestamp AS DATE) END)
                  OVER (PARTITION BY series_id, framework) AS latest,
                row_number() OVER (PARTITION BY series_id, framework,
                                   status = 'active' AND CAST(run_timestamp AS DATE) = latest0
                                   ORDER BY run_timestamp DESC, run_id DESC) AS rk
      FROM (SELECT *, max(CASE WHEN status = 'active' THEN CAST(run_timestamp AS DATE) END)
                        OVER (PARTITION BY series_id, framework) AS latest0 FROM {src})
    )
    """


ARCHIVE_PAST_TARGETS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, CASE WHEN status = 'active' AND make_date(year, month, 1) < DATE '2026-05-01' THEN 'archived'
                    ELSE status END AS status
FROM runs_d
"""

CAP_ACTIVE_RUNS_SQL = f"""
WITH {RUNS_CTE}
SELECT run_id, next_status AS status FROM ({_cap("runs_d")})
"""

APPEND_RUN_SQL = f"""
WITH {RUNS_CTE},
st AS (
  SELECT * REPLACE (CASE WHEN run_timestamp >= TIMESTAMP '2026-04-01 00:00:00' THEN 'active' ELSE status END AS status)
  FROM runs_d
)
SELECT run_id, next_status AS status FROM ({_cap("st")})
"""

PROMOTE_CTE = f"""
cand AS (
  SELECT * FROM runs_d WHERE status = 'active' AND year = 2026 AND month = 5
),
cand_day AS (
  SELECT * FROM (SELECT *, max(CAST(run_timestamp AS DATE)) OVER (PARTITION BY series_id, framework) AS d FROM cand)
  WHERE CAST(run_timestamp AS DATE) = d
),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, framework ORDER BY {ORDER}) AS rk FROM cand_day)
  WHERE rk = 1
)
"""

PROMOTE_BEST_SQL = f"""
WITH {RUNS_CTE}, {PROMOTE_CTE}
SELECT series_id, framework, year, month, DATE '2026-05-01' AS target_date, prediction, model,
       TIMESTAMP '2026-05-02 06:00:00' AS run_timestamp, r2, rmse, mae, run_id
FROM winners
"""

PROMOTION_CYCLE_SQL = f"""
WITH {RUNS_CTE}, {PROMOTE_CTE},
touched AS (
  SELECT r.* REPLACE (CASE WHEN r.status = 'active' AND make_date(r.year, r.month, 1) < DATE '2026-05-01'
                           THEN 'archived' ELSE r.status END AS status)
  FROM runs_d r SEMI JOIN winners w ON r.series_id = w.series_id AND r.framework = w.framework
),
capped AS (SELECT run_id, next_status AS status FROM ({_cap("touched")}))
SELECT r.run_id, COALESCE(c.status, r.status) AS status, r.run_id IN (SELECT run_id FROM winners) AS promoted
FROM runs_d r LEFT JOIN capped c USING (run_id)
"""

UPSERT_PREDICTION_SQL = f"""
WITH {RUNS_CTE},
inc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, framework, year, month
                                 ORDER BY run_timestamp DESC, run_id DESC) AS rk
    FROM runs_d WHERE run_timestamp >= TIMESTAMP '2026-04-01 00:00:00')
  WHERE rk = 1
)
SELECT series_id, framework, year, month, target_date, prediction, model, run_timestamp, r2, rmse, mae
FROM predictions p
WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i.series_id = p.series_id AND i.framework = p.framework
                  AND i.year = p.year AND i.month = p.month)
UNION ALL
SELECT series_id, framework, year, month, make_date(year, month, 1), prediction, model,
       TIMESTAMP '2026-05-02 06:00:00', r2, rmse, mae
FROM inc
"""

RANK_MODELS_SQL = f"""
WITH {RUNS_CTE}
SELECT series_id, framework, year, month, rank, run_id, model, r2, rmse, mae FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id, framework, year, month ORDER BY {ORDER}) AS INTEGER) AS rank
  FROM runs_d) WHERE rank <= 10
"""

ALL_RUNS_SQL = """
SELECT DISTINCT series_id, framework, model, run_timestamp, CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2, rmse
FROM runs
"""

MERGE_LEADERBOARDS_SQL = f"""
WITH {RUNS_CTE}
SELECT series_id, model, run_id, framework, r2, rmse, mae FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, model ORDER BY {ORDER}) AS rk FROM runs_d) WHERE rk = 1
"""
