"""Expected-result SQL (DuckDB dialect) for release ingest."""

# German month names to two-digit months, in calendar order.
_MONTHS = ("Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August", "September", "Oktober",
           "November", "Dezember")
MONTH_CASE = "CASE " + " ".join(f"WHEN m = '{n}' THEN '{i:02d}'" for i, n in enumerate(_MONTHS, 1)) + " END"
STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

FFILL_CTE = f"""
r AS (
  SELECT path, row_no, series_id, landed_at, cells,
    {STRIP.format(x="cells[1]")} AS c1
  FROM sheet_rows WHERE sheet = 'Zeitreihe'
),
marked AS (
  SELECT *, CASE WHEN c1 IS NULL OR c1 = '' THEN NULL
                 WHEN regexp_full_match(c1, '[+-]?[0-9]+(\\.0*)?') THEN 1 ELSE 0 END AS kind,
            CASE WHEN regexp_full_match(c1, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(CAST(c1 AS DOUBLE) AS INTEGER) END AS y
  FROM r
),
ff AS (
  SELECT *, last_value(CASE WHEN kind IS NOT NULL THEN row_no END IGNORE NULLS)
              OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
  FROM marked
),
years AS (
  SELECT f.*, s.y AS year FROM ff f LEFT JOIN marked s ON s.path = f.path AND s.row_no = f.src
)
"""

FORWARD_FILL_YEAR_SQL = f"""
WITH {FFILL_CTE}
SELECT path, row_no, year FROM years
"""

EXTRACT_CTE = f"""
{FFILL_CTE},
vals AS (
  SELECT path, series_id, landed_at, row_no, year,
    (SELECT {MONTH_CASE} FROM (SELECT {STRIP.format(x="cells[2]")} AS m)) AS month,
    CASE WHEN regexp_full_match({STRIP.format(x="cells[3]")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round_even(CAST({STRIP.format(x="cells[3]")} AS DOUBLE), 0) AS BIGINT) END AS value
  FROM years
),
extracted AS (
  SELECT path, series_id, year, month, arg_max(value, row_no) AS value, max(landed_at) AS landed_at
  FROM vals WHERE year BETWEEN 2005 AND 2026 AND month IS NOT NULL AND value IS NOT NULL
  GROUP BY path, series_id, year, month
),
incoming AS (
  SELECT series_id, year, month, arg_max(value, (landed_at, path)) AS value FROM extracted GROUP BY ALL
),
stored AS (SELECT series_id, year, month, max(value) AS value FROM observations GROUP BY ALL),
merged AS (
  SELECT COALESCE(s.series_id, i.series_id) AS series_id, COALESCE(s.year, i.year) AS year,
         COALESCE(s.month, i.month) AS month,
         CASE WHEN i.series_id IS NOT NULL THEN i.value ELSE s.value END AS value,
         CASE WHEN i.series_id IS NULL THEN 'kept' WHEN s.value IS NULL THEN 'new'
              WHEN s.value <> i.value THEN 'revised' ELSE 'same' END AS change,
         s.value AS stored_value, i.value AS incoming_value
  FROM stored s FULL OUTER JOIN incoming i ON s.series_id = i.series_id AND s.year = i.year AND s.month = i.month
)
"""

EXTRACT_MONTHLY_VALUES_SQL = f"""
WITH {EXTRACT_CTE}
SELECT path, series_id, year, month, value FROM extracted
"""

DETECT_CHANGES_SQL = f"""
WITH {EXTRACT_CTE}
SELECT series_id, year, month, stored_value, incoming_value, change FROM merged WHERE change IN ('new', 'revised')
"""

INGEST_RELEASE_SQL = f"""
WITH {EXTRACT_CTE}
SELECT series_id, year, month, value, change FROM merged
"""

UPSERT_OBSERVATIONS_SQL = f"""
WITH {EXTRACT_CTE}
SELECT series_id, year, month, value FROM merged
"""

RELEASE_REVISIONS_SQL = f"""
WITH {EXTRACT_CTE},
l AS (SELECT path, max(landed_at) AS arrived FROM sheet_rows GROUP BY ALL),
o AS (
  SELECT e.*, l.arrived, lag(value) OVER w AS before, row_number() OVER w AS rk, count(*) OVER (PARTITION BY series_id, year, month) AS n
  FROM extracted e JOIN l USING (path) WINDOW w AS (PARTITION BY series_id, year, month ORDER BY l.arrived, path)
)
SELECT series_id, year, month, max(n) AS n_releases, count(*) FILTER (WHERE value <> before) AS n_revisions,
  max(value) FILTER (WHERE rk = 1) AS first_value, max(value) FILTER (WHERE rk = n) AS last_value,
  (last_value - first_value) / nullif(first_value, 0) * 100 AS revision_pct, min(arrived) AS first_landed_at, max(arrived) AS last_landed_at
FROM o GROUP BY series_id, year, month
"""

REJECTED_RELEASE_ROWS_SQL = f"""
WITH {EXTRACT_CTE},
judged AS (
  SELECT y.path, y.row_no, y.series_id, y.year, y.cells, v.month,
    CASE WHEN len(y.cells) < 3 THEN 'cells' WHEN y.year IS NULL OR y.year NOT BETWEEN 2005 AND 2026 THEN 'year'
         WHEN v.month IS NULL THEN 'month' WHEN v.value IS NULL THEN 'value' END AS fault
  FROM years y JOIN vals v USING (path, row_no)
  WHERE len(list_filter(y.cells, lambda c: {STRIP.format(x="c")} <> '')) > 0
)
SELECT path, row_no, series_id, year, COALESCE(fault, 'superseded') AS reason, cells FROM judged j
WHERE fault IS NOT NULL OR EXISTS (
  SELECT 1 FROM judged l WHERE l.fault IS NULL AND l.path = j.path AND l.series_id = j.series_id AND l.year = j.year AND l.month = j.month
    AND l.row_no > j.row_no)
"""
