"""Expected-result SQL (DuckDB dialect) for the dashboard analytics and store reports."""

from panelcast.operators.metrics import METRICS_SQL_TEMPLATE
from panelcast.operators.registry_sql import ORDER, RUNS_CTE

ACTUALS_CTE = """
act AS (
  SELECT series_id, make_date(year, CAST(month AS INTEGER), 1) AS period, value FROM observations
  WHERE value IS NOT NULL AND TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12
)
"""

FORECAST_ERRORS_SQL = f"""
WITH {RUNS_CTE}, {ACTUALS_CTE}
SELECT r.run_id, r.series_id, r.framework, r.model, a.period, r.run_timestamp, r.prediction, a.value AS actual,
       CASE WHEN a.value <> 0 THEN (r.prediction - a.value) / a.value * 100.0 END AS error_pct
FROM runs_d r JOIN act a ON a.series_id = r.series_id AND a.period = make_date(r.year, r.month, 1)
WHERE r.status = 'archived'
"""

SELECTION_REGRET_SQL = f"""
WITH {RUNS_CTE}, {ACTUALS_CTE},
j AS (
  SELECT r.*, a.value AS actual, abs(r.prediction - a.value) AS miss
  FROM runs_d r JOIN act a ON a.series_id = r.series_id AND a.period = make_date(r.year, r.month, 1)
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, framework, year, month ORDER BY {ORDER}) AS by_rank,
    row_number() OVER (PARTITION BY series_id, framework, year, month ORDER BY miss, {ORDER}) AS by_miss
  FROM j
)
SELECT series_id, framework, year, month, count(*) AS n_runs, max(actual) AS actual,
  max(run_id) FILTER (WHERE by_rank = 1) AS chosen_run_id, max(model) FILTER (WHERE by_rank = 1) AS chosen_model,
  max(run_id) FILTER (WHERE by_miss = 1) AS closest_run_id, max(model) FILTER (WHERE by_miss = 1) AS closest_model,
  (max(miss) FILTER (WHERE by_rank = 1) - min(miss)) / nullif(abs(max(actual)), 0) * 100 AS regret_pct
FROM k GROUP BY series_id, framework, year, month
"""

FORECAST_ACCURACY_SQL = f"""
WITH {ACTUALS_CTE}
SELECT p.series_id, p.framework, count(*) AS n,
{METRICS_SQL_TEMPLATE.format(a="a.value", p="p.prediction")}
FROM predictions p JOIN act a ON a.series_id = p.series_id AND a.period = make_date(p.year, p.month, 1)
GROUP BY p.series_id, p.framework
"""

HISTORY_CTE = f"""
{ACTUALS_CTE},
hist AS (
  SELECT series_id, period, value, CAST(month(period) AS INTEGER) AS month FROM (
    SELECT *, max(year(period)) OVER (PARTITION BY series_id) AS ly FROM act) WHERE year(period) < ly
)
"""

SEASONAL_PROFILE_SQL = f"""
WITH {HISTORY_CTE}
SELECT series_id, month, count(*) AS n, min(value) AS minimum,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
  max(value) AS maximum
FROM hist GROUP BY series_id, month
"""

SEASONAL_OUTLIERS_SQL = f"""
WITH {HISTORY_CTE},
q AS (
  SELECT series_id, month, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n
  FROM hist GROUP BY ALL
)
SELECT h.series_id, h.period, h.value, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM hist h JOIN q USING (series_id, month)
WHERE q.n >= 4 AND (h.value < q.q1 - 1.5 * (q.q3 - q.q1) OR h.value > q.q3 + 1.5 * (q.q3 - q.q1))
"""

CURRENT_YEAR_OVERLAY_SQL = f"""
WITH {ACTUALS_CTE},
cy AS (SELECT series_id, max(year(period)) AS y FROM act GROUP BY ALL)
SELECT a.series_id, 'actual' AS source, a.period, a.value FROM act a JOIN cy USING (series_id) WHERE year(a.period) = cy.y
UNION ALL
SELECT p.series_id, p.framework, make_date(p.year, p.month, 1), p.prediction
FROM predictions p JOIN cy USING (series_id) WHERE p.year = cy.y
"""

LATEST_KPIS_SQL = f"""
WITH {ACTUALS_CTE},
keys AS (SELECT series_id FROM observations UNION SELECT series_id FROM predictions),
la AS (SELECT series_id, max(period) AS lp, arg_max(value, period) AS lv FROM act GROUP BY ALL),
lf AS (
  SELECT series_id, framework, prediction, model, r2 FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, framework ORDER BY target_date DESC, run_timestamp DESC) AS rk
    FROM predictions) WHERE rk = 1
)
SELECT k.series_id, la.lp AS latest_period, CAST(COALESCE(la.lv, 0) AS BIGINT) AS latest_value,
  CASE WHEN la.lp IS NULL THEN 'N/A' ELSE strftime(la.lp, '%b %Y') END AS latest_label,
  a.prediction AS automl_prediction, a.model AS automl_model, a.r2 AS automl_r2,
  s.prediction AS autosklearn_prediction, s.model AS autosklearn_model, s.r2 AS autosklearn_r2
FROM keys k LEFT JOIN la USING (series_id)
LEFT JOIN lf a ON a.series_id = k.series_id AND a.framework = 'automl'
LEFT JOIN lf s ON s.series_id = k.series_id AND s.framework = 'autosklearn'
"""

YOY_PERCENT_SQL = f"""
WITH {ACTUALS_CTE},
b AS (
  SELECT *, lag(value, 12) OVER w AS base, lag(period, 12) OVER w AS base_period
  FROM act WINDOW w AS (PARTITION BY series_id ORDER BY period)
)
SELECT series_id, period, value, base_period,
  CASE WHEN base <> 0 THEN (value / base - 1.0) * 100.0 END AS yoy_pct,
  CASE WHEN base <> 0 THEN (value / base - 1.0) * 100.0 END > 0 AS increase
FROM b WHERE base IS NOT NULL AND period >= DATE '2021-05-01'
"""

FORECAST_TIMELINE_SQL = f"""
WITH {ACTUALS_CTE},
la AS (SELECT series_id, max(period) AS lp, arg_max(value, period) AS lv FROM act GROUP BY ALL)
SELECT series_id, 'actual' AS trace, period, value, false AS anchor FROM act
UNION ALL
SELECT f.series_id, f.framework, la.lp, la.lv, true FROM (SELECT DISTINCT series_id, framework FROM predictions) f
JOIN la USING (series_id)
UNION ALL
SELECT series_id, framework, make_date(year, month, 1), prediction, false FROM predictions
"""

FILTER_PERIOD_SQL = """
SELECT series_id, 'actual' AS source, make_date(year, CAST(month AS INTEGER), 1) AS period, value FROM observations
WHERE TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12 AND make_date(year, CAST(month AS INTEGER), 1) >= DATE '2023-05-01'
UNION ALL
SELECT series_id, framework, target_date, prediction FROM predictions WHERE target_date >= DATE '2023-05-01'
"""

TABLE_COUNTS_SQL = """
SELECT 'observations' AS table_name, count(*) AS n FROM observations
UNION ALL SELECT 'predictions', count(*) FROM predictions
UNION ALL SELECT 'active_runs', count(*) FROM runs WHERE status = 'active'
UNION ALL SELECT 'archived_runs', count(*) FROM runs WHERE status = 'archived'
"""

CHANGE_SIGNAL_SQL = """
SELECT COALESCE(p.series_id, r.series_id) AS series_id, p.ts AS last_prediction_ts, r.ts AS last_active_run_ts
FROM (SELECT series_id, max(run_timestamp) AS ts FROM predictions GROUP BY ALL) p
FULL OUTER JOIN (SELECT series_id, max(run_timestamp) AS ts FROM runs WHERE status = 'active' GROUP BY ALL) r
USING (series_id)
"""

FAMILY_CASE = """
CASE WHEN model IS NULL OR model = '' THEN 'Unknown'
     WHEN contains(model, 'StackedEnsemble') THEN 'StackedEnsemble'
     WHEN contains(model, 'DeepLearning') THEN 'DeepLearning'
     WHEN contains(model, 'XGBoost') THEN 'XGBoost'
     WHEN contains(model, 'GBM') THEN 'GBM'
     WHEN contains(model, 'DRF') THEN 'DRF'
     WHEN contains(model, 'GLM') THEN 'GLM'
     WHEN length(model) > 25 THEN substring(model, 1, 22) || '...'
     ELSE model END
"""

MODEL_FAMILY_SQL = f"""
SELECT model, {FAMILY_CASE} AS family FROM (SELECT model FROM runs UNION SELECT model FROM predictions)
"""


def _fmt_count(x: str, lang: str) -> str:
    s = f"format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT))"
    s = f"translate({s}, ',.', '.,')" if lang == "de" else s
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'N/A' ELSE {s} END"


def _fmt_pct(x: str, lang: str) -> str:
    s = f"format('{{:,.2f}}', {x})"
    s = f"translate({s}, ',.', '.,')" if lang == "de" else s
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'N/A' ELSE {s} || '%' END"


RUN_HISTORY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (run_id) * FROM runs),
l AS (SELECT *, timezone('Europe/Berlin', timezone('UTC', run_timestamp)) AS lt FROM d)
SELECT run_id, row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC) AS rank,
  {FAMILY_CASE} AS family,
  strftime(lt, '%Y-%m-%d') AS date_en, strftime(lt, '%d.%m.%Y') AS date_de, strftime(lt, '%H:%M:%S') AS time,
  {_fmt_count("CAST(prediction AS DOUBLE)", "en")} AS prediction_en, {_fmt_count("CAST(prediction AS DOUBLE)", "de")} AS prediction_de,
  {_fmt_pct("r2", "en")} AS r2_en, {_fmt_pct("r2", "de")} AS r2_de,
  {_fmt_count("rmse", "en")} AS rmse_en, {_fmt_count("rmse", "de")} AS rmse_de,
  {_fmt_count("mae", "en")} AS mae_en, {_fmt_count("mae", "de")} AS mae_de
FROM l
"""

ORDERED_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM runs),
lists AS (
  SELECT 'history' AS list, series_id, row_number() OVER (PARTITION BY series_id ORDER BY year, month) AS position,
    make_date(year, CAST(month AS INTEGER), 1) AS period, value, NULL::VARCHAR AS framework, NULL::VARCHAR AS model,
    NULL::TIMESTAMP AS run_timestamp, NULL::BIGINT AS run_id
  FROM observations
  UNION ALL
  SELECT 'forecasts_by_target', series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY target_date, framework, year, CAST(month AS INTEGER)),
    make_date(year, CAST(month AS INTEGER), 1), prediction, framework, model, run_timestamp, NULL FROM predictions
  UNION ALL
  SELECT 'forecasts_by_run', series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY run_timestamp DESC, framework, year, CAST(month AS INTEGER)),
    make_date(year, CAST(month AS INTEGER), 1), prediction, framework, model, run_timestamp, NULL FROM predictions
  UNION ALL
  SELECT status || '_runs', series_id,
    row_number() OVER (PARTITION BY series_id, status ORDER BY run_timestamp DESC, run_id DESC),
    make_date(year, CAST(month AS INTEGER), 1), prediction, framework, model, run_timestamp, run_id FROM r
)
SELECT * FROM lists
"""
