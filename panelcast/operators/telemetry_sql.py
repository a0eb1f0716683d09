"""Expected-result SQL (DuckDB dialect) for scheduler, container and log reports."""

from panelcast.operators import log_lines as L

RUN_DURATIONS_SQL = """
SELECT dag_id, run_id,
  CASE WHEN start_date IS NULL THEN 'N/A' WHEN end_date IS NULL THEN 'Running'
       WHEN (epoch_us(end_date) - epoch_us(start_date)) // 1000000 >= 60
       THEN CAST(((epoch_us(end_date) - epoch_us(start_date)) // 1000000) // 60 AS VARCHAR) || 'm ' ||
            CAST(((epoch_us(end_date) - epoch_us(start_date)) // 1000000) % 60 AS VARCHAR) || 's'
       ELSE CAST((epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS VARCHAR) || 's' END AS label,
  CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL
       THEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6 / 60.0 END AS minutes
FROM workflow_runs
"""

RECENT_SCHEDULER_RUNS_SQL = """
SELECT 'all' AS scope, CAST(row_number() OVER (ORDER BY execution_date DESC, dag_id, run_id) AS INTEGER) AS rank,
  dag_id, run_id, state, execution_date, start_date, end_date
FROM workflow_runs QUALIFY rank <= 10
UNION ALL
SELECT dag_id, CAST(row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, dag_id, run_id) AS INTEGER),
  dag_id, run_id, state, execution_date, start_date, end_date
FROM workflow_runs QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, dag_id, run_id) <= 10
"""

TASK_STATE_COUNTS_SQL = """
SELECT s.state, count(t.state) AS n
FROM (VALUES ('success'), ('failed'), ('running'), ('queued')) s(state) LEFT JOIN task_runs t ON t.state = s.state
GROUP BY s.state
"""

SCHEDULER_STATUS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, run_id DESC) AS rn FROM workflow_runs
),
a AS (
  SELECT dag_id, bool_or(rn = 1 AND state IN ('running', 'queued')) AS lb, bool_or(state IN ('running', 'queued')) AS rb
  FROM r WHERE rn <= 10 GROUP BY ALL
)
SELECT w.dag_id, COALESCE(a.lb, false) AS latest_busy, COALESCE(a.rb, false) AS recent_busy, w.is_active, w.is_paused
FROM workflows w LEFT JOIN a USING (dag_id)
"""

MODEL_RUNS_CTE = """
mr AS (SELECT DISTINCT series_id, framework, model, run_timestamp, CASE WHEN isnan(r2) THEN NULL ELSE r2 END AS r2, rmse
       FROM runs),
iv AS (
  SELECT dag_id, run_id, timezone('UTC', start_date) AS lo,
         COALESCE(timezone('UTC', end_date), {now}) + INTERVAL 10 SECOND AS hi,
         execution_date, start_date, end_date
  FROM workflow_runs WHERE start_date IS NOT NULL {extra}
),
m AS (SELECT iv.dag_id, iv.run_id, mr.* FROM iv JOIN mr ON mr.run_timestamp BETWEEN iv.lo AND iv.hi)
"""

ATTRIBUTE_RUNS_SQL = f"""
WITH {MODEL_RUNS_CTE.format(now="TIMESTAMP '2026-06-01 00:00:00'", extra="")},
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dag_id, run_id, framework
                                              ORDER BY r2 DESC NULLS LAST, rmse ASC NULLS LAST, model) AS rk FROM m)
  WHERE rk = 1
),
cnt AS (SELECT dag_id, run_id, count(*) AS n FROM m GROUP BY ALL)
SELECT w.dag_id, w.run_id, COALESCE(c.n, 0) AS n_matched,
  a.model AS automl_model, a.r2 AS automl_r2, a.rmse AS automl_rmse,
  s.model AS autosklearn_model, s.r2 AS autosklearn_r2, s.rmse AS autosklearn_rmse
FROM workflow_runs w LEFT JOIN cnt c USING (dag_id, run_id)
LEFT JOIN best a ON a.dag_id = w.dag_id AND a.run_id = w.run_id AND a.framework = 'automl'
LEFT JOIN best s ON s.dag_id = w.dag_id AND s.run_id = w.run_id AND s.framework = 'autosklearn'
"""

RUN_QUALITY_TREND_SQL = f"""
WITH {MODEL_RUNS_CTE.format(now="NULL", extra="AND end_date IS NOT NULL")},
b AS (
  SELECT dag_id, run_id, max(r2) FILTER (WHERE framework = 'automl') AS automl_r2,
         max(r2) FILTER (WHERE framework = 'autosklearn') AS autosklearn_r2
  FROM m GROUP BY ALL
)
SELECT iv.dag_id, iv.run_id, iv.execution_date,
  row_number() OVER (ORDER BY iv.execution_date, iv.dag_id, iv.run_id) AS seq,
  (epoch_us(iv.end_date) - epoch_us(iv.start_date)) / 1e6 / 60.0 AS minutes, b.automl_r2, b.autosklearn_r2
FROM iv LEFT JOIN b USING (dag_id, run_id)
"""


def _fmt1(x: str, suffix: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'N/A' ELSE printf('%.1f', {x}) || '{suffix}' END"


CONTAINER_USAGE_SQL = f"""
WITH s AS (SELECT container_id, sampled_at, max(stats) AS stats FROM container_samples GROUP BY ALL),
j AS (
  SELECT s.container_id, s.sampled_at, c.status, TRY_CAST(s.stats AS JSON) AS js
  FROM s JOIN containers c USING (container_id)
),
v AS (
  SELECT container_id, sampled_at, status, js,
    COALESCE(TRY_CAST(js->>'$.cpu_stats.cpu_usage.total_usage' AS BIGINT), 0)
      - COALESCE(TRY_CAST(js->>'$.precpu_stats.cpu_usage.total_usage' AS BIGINT), 0) AS cd,
    COALESCE(TRY_CAST(js->>'$.cpu_stats.system_cpu_usage' AS BIGINT), 0)
      - COALESCE(TRY_CAST(js->>'$.precpu_stats.system_cpu_usage' AS BIGINT), 0) AS sd,
    COALESCE(TRY_CAST(js->>'$.cpu_stats.online_cpus' AS BIGINT), 1) AS cpus,
    COALESCE(TRY_CAST(js->>'$.memory_stats.usage' AS BIGINT), 0) AS usage,
    COALESCE(TRY_CAST(js->>'$.memory_stats.limit' AS BIGINT), 1) AS lim
  FROM j
),
u AS (
  SELECT container_id, sampled_at,
    CASE WHEN status <> 'running' THEN 0.0 WHEN js IS NOT NULL THEN
      CASE WHEN cd > 0 AND sd > 0 THEN cd / sd * cpus * 100.0 ELSE 0.0 END END AS cpu_pct,
    CASE WHEN status <> 'running' THEN 0.0 WHEN js IS NOT NULL THEN usage / 1048576.0 END AS mem_mb,
    CASE WHEN status <> 'running' THEN 0.0 WHEN js IS NOT NULL THEN
      CASE WHEN lim > 0 THEN usage / lim * 100.0 ELSE 0.0 END END AS mem_pct
  FROM v
)
SELECT *, {_fmt1("cpu_pct", "%")} AS cpu_text, {_fmt1("mem_mb", " MB")} AS mem_text,
  {_fmt1("mem_pct", "%")} AS mem_pct_text
FROM u
"""

CONTAINER_INVENTORY_SQL = """
SELECT container_id, name, upper(status) AS status,
  CASE WHEN len(image_tags) > 0 THEN image_tags[1]
       WHEN short_id IS NOT NULL THEN short_id
       WHEN starts_with(image_id, 'sha256:') THEN substring(image_id, 8, 12)
       WHEN image_id IS NOT NULL THEN image_id ELSE 'Unknown' END AS image,
  CASE WHEN ports IS NULL OR len(ports) = 0 THEN 'None'
       ELSE array_to_string(list_transform(list_filter(ports, lambda p: len(p.host_bindings) > 0),
                                            lambda p: p.container_port || '->' || p.host_bindings[1].host_port), ', ')
  END AS ports
FROM containers
"""

def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _behind(text: str, sign: str) -> str:
    """What follows the first ``sign``; empty without one."""
    return f"substring({text}, length(split_part({text}, '{sign}', 1)) + 2)"


def _trim(text: str, side: str = "") -> str:
    return f"{side}trim({text}, {_text(L.SPACE)})"


def _all(text: str, letters: str) -> str:
    return f"({text} <> '' AND ltrim({text}, '{letters}') = '')"


def _shape(text: str) -> str:
    return f"translate({text}, '{L.DIGITS}', '0000000000')"


def _stamp(text: str) -> str:
    return (f"({_shape(f'left({text}, 19)')} = '0000-00-00 00:00:00' AND (substring({text}, 20) = '' OR "
            f"(substring({text}, 20, 1) = '.' AND {_all(f'substring({text}, 21)', L.DIGITS)})))")


CLEAN_CTE = f"""
d AS (SELECT stream_id, line_no, arg_min(line, read_at) AS line FROM log_lines GROUP BY ALL),
es AS (
  SELECT stream_id, line_no, line, list_transform(string_split(line, chr(27))[2:], lambda p: {{'p': p,
    'f': ltrim(ltrim(substring(p, 2), {_text(L.characters(0x30, 0x3F))}), {_text(L.characters(0x20, 0x2F))})}}) AS parts
  FROM d
),
sp AS (
  SELECT stream_id, line_no, string_split(split_part(line, chr(27), 1) || array_to_string(list_transform(parts, lambda x:
    CASE WHEN x.p[1] = '[' AND ord(x.f) BETWEEN 64 AND 126 THEN x.f[2:] WHEN x.p[1] <> '[' AND ord(x.p) BETWEEN 64 AND 95 THEN x.p[2:]
         ELSE chr(27) || x.p END), ''), chr(10)) AS parts
  FROM es
),
pc AS (
  SELECT stream_id, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS piece, unnest(parts) AS raw FROM sp
),
cl AS (SELECT stream_id, line_no, piece, {_trim("raw")} AS text FROM pc),
pieces AS (SELECT * FROM cl WHERE text <> '')
"""

CLEAN_LOG_LINES_SQL = f"""
WITH {CLEAN_CTE}
SELECT stream_id, line_no, piece, text FROM pieces
"""


# Cuts each piece at its signs from left to right: c1, c2, ... are what remains behind each bracket, brace or quote.
PARSE_CTE = f"""
{CLEAN_CTE},
c1 AS (
  SELECT *, split_part(text, ']', 1) AS head, {_trim(_behind("text", "]"), "l")} AS c1,
    {_trim("split_part(text, '[', 1)", "r")} AS lead, {_behind("text", "[")} AS opened, {_behind("text", '"')} AS quoted
  FROM pieces
),
c2 AS (
  SELECT *, substring(split_part(c1, '}}', 1), 2) AS source1, {_behind("c1", "}")} AS c2,
    substring(split_part(c1, ']', 1), 2) AS process2, {_trim(_behind("c1", "]"), "l")} AS c3,
    {_trim("split_part(opened, ']', 1)")} AS time3, {_trim(_behind("quoted", '"'), "l")} AS counts,
    split_part(opened, ']', 1) AS process4, {_trim(_behind("opened", "]"), "l")} AS c4,
    {_trim(f"rtrim(lead, '{L.CAPITALS}')", "r")} AS unzoned,
    split_part(text, ' ', 1) || ' ' || split_part(text, ' ', 2) AS stamp5
  FROM c1
),
c3 AS (
  SELECT *, {_trim("split_part(c2, '-', 1)")} AS level1, substring(split_part(c3, ']', 1), 2) AS level2, split_part(c4, ':', 1) AS level4,
    split_part(counts, ' ', 1) AS status, {_trim(_behind("counts", " "), "l")} AS sizes
  FROM c2
),
f AS (
  SELECT *, left(sizes, length(sizes) - length(ltrim(sizes, '{L.DIGITS}'))) AS bytes, CASE
    WHEN text[1] = '[' AND length(head) > 1 AND c1[1] = '{{' AND contains(c1, '}}') AND source1 <> '' AND contains(c2, '-') AND {_all("level1", L.CAPITALS)} THEN 1
    WHEN text[1] = '[' AND {_shape("substring(head, 2)")} IN ('0000-00-00 00:00:00', '0000-00-00 00:00:00 +0000', '0000-00-00 00:00:00 -0000')
      AND c1[1] = '[' AND {_all("process2", L.DIGITS)} AND c3[1] = '[' AND contains(c3, ']') AND {_all("level2", L.CAPITALS)} THEN 2
    WHEN len(string_split(lead, ' ')) = 3 AND ends_with(lead, ' - -') AND contains(quoted, '"') AND time3 <> '' AND {_all("status", L.DIGITS)} AND bytes <> '' THEN 3
    WHEN contains(text, '[') AND ({_stamp("lead")} OR (unzoned <> rtrim(lead, '{L.CAPITALS}') AND {_stamp("unzoned")})) AND {_all("process4", L.DIGITS)}
      AND contains(c4, ':') AND {_all("level4", L.CAPITALS)} THEN 4
    WHEN {_stamp("stamp5")} AND length(text) > length(stamp5) THEN 5 END AS format
  FROM c3
),
g AS (
  SELECT *,
    CASE format WHEN 3 THEN time3 WHEN 4 THEN lead WHEN 5 THEN stamp5 ELSE CASE WHEN format IS NOT NULL THEN substring(head, 2) END END AS ts_raw,
    CASE format WHEN 1 THEN source1 WHEN 2 THEN 'PID:' || process2 WHEN 3 THEN 'Access (' || split_part(lead, ' ', 1) || ')'
      WHEN 4 THEN 'DB PID:' || process4 WHEN 5 THEN 'App Log' END AS source,
    CASE format WHEN 1 THEN {_trim(_behind("c2", "-"))} WHEN 2 THEN {_trim(_behind("c3", "]"))}
      WHEN 3 THEN '"' || split_part(quoted, '"', 1) || '" ' || status || ' ' || bytes
      WHEN 4 THEN {_trim(_behind("c4", ":"))} WHEN 5 THEN {_trim("substring(text, length(stamp5) + 1)")} END AS message
  FROM f
),
t AS (
  SELECT *,
    CASE format WHEN 1 THEN level1 WHEN 2 THEN level2
      WHEN 3 THEN CASE WHEN CAST(status AS INTEGER) >= 500 THEN 'ERROR' WHEN CAST(status AS INTEGER) >= 400 THEN 'WARNING' ELSE 'INFO' END
      WHEN 4 THEN CASE WHEN level4 = 'LOG' THEN 'INFO' ELSE level4 END
      WHEN 5 THEN CASE WHEN contains(lower(message), 'error') THEN 'ERROR' WHEN contains(lower(message), 'warn') THEN 'WARNING' ELSE 'INFO' END END AS level,
    CASE WHEN format = 3 THEN try_strptime(left(ts_raw, 20), '%d/%b/%Y:%H:%M:%S')
      ELSE try_strptime(replace(left(ts_raw, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM g
),
parsed AS (
  SELECT stream_id, line_no, piece, text, format,
    COALESCE(strftime(ts, '%Y-%m-%d %H:%M:%S'), ts_raw) AS ts_text, CAST(ts AS TIMESTAMP) AS ts, level, source, message
  FROM t
)
"""

PARSE_LOG_RECORDS_SQL = f"""
WITH {PARSE_CTE}
SELECT stream_id, line_no, piece, format, ts_text, ts, level, source, message FROM parsed
"""

STITCH_CTE = f"""
{PARSE_CTE},
h AS (
  SELECT *, format IS NOT NULL OR text[1] = '[' OR {_shape("left(text, 10)")} = '0000-00-00'
    OR starts_with(substring(text, length(split_part(text, ' ', 1)) + 1), ' - -') AS head
  FROM parsed
),
o AS (
  SELECT *,
    last_value(CASE WHEN head THEN line_no END IGNORE NULLS) OVER w AS ol,
    last_value(CASE WHEN head THEN piece END IGNORE NULLS) OVER w AS op,
    last_value(CASE WHEN head THEN format IS NOT NULL END IGNORE NULLS) OVER w AS ok
  FROM h WINDOW w AS (PARTITION BY stream_id ORDER BY line_no, piece ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
records AS (
  SELECT stream_id, ol AS line_no, op AS piece,
    arg_max(ts_text, head::INT) AS ts_text, arg_max(ts, head::INT) AS ts,
    arg_max(level, head::INT) AS level, arg_max(source, head::INT) AS source,
    string_agg(CASE WHEN head THEN message ELSE text END, chr(10) ORDER BY line_no, piece) AS message
  FROM o WHERE ok GROUP BY stream_id, ol, op
)
"""

STITCH_LOG_RECORDS_SQL = f"""
WITH {STITCH_CTE}
SELECT stream_id, line_no, piece, ts_text, ts, level, source, message FROM records
"""

LOG_LEVEL_HISTOGRAM_SQL = f"""
WITH {STITCH_CTE}
SELECT stream_id, date_trunc('hour', ts) AS bin_start, level, count(*) AS n FROM records
WHERE ts IS NOT NULL GROUP BY ALL
"""

TAIL_LOGS_SQL = """
WITH d AS (SELECT stream_id, line_no, arg_min(line, read_at) AS line FROM log_lines GROUP BY ALL)
SELECT stream_id, CAST(row_number() OVER (PARTITION BY stream_id ORDER BY line_no DESC) AS INTEGER) AS rank, line_no, line
FROM d QUALIFY rank <= 50
"""

RUN_LOG_ERRORS_SQL = f"""
WITH {STITCH_CTE},
e AS (SELECT * FROM records WHERE level IN ('ERROR', 'CRITICAL', 'FATAL', 'PANIC') AND ts IS NOT NULL),
m AS (
  SELECT w.dag_id, w.run_id, e.*, row_number() OVER (PARTITION BY w.dag_id, w.run_id ORDER BY ts, stream_id, line_no, piece) AS rk
  FROM workflow_runs w JOIN e ON e.ts BETWEEN date_trunc('second', timezone('UTC', w.start_date))
    AND COALESCE(timezone('UTC', w.end_date), TIMESTAMP '2026-06-01 00:00:00')
),
a AS (
  SELECT dag_id, run_id, count(*) AS n_errors, count(DISTINCT stream_id) AS n_streams, min(ts) AS first_error_at,
    max(stream_id) FILTER (WHERE rk = 1) AS first_stream, max(message) FILTER (WHERE rk = 1) AS first_message
  FROM m GROUP BY ALL
)
SELECT w.dag_id, w.run_id, w.state, COALESCE(n_errors, 0) AS n_errors, COALESCE(n_streams, 0) AS n_streams,
  first_error_at, first_stream, first_message
FROM workflow_runs w LEFT JOIN a USING (dag_id, run_id)
"""

ERROR_PATTERNS_SQL = f"""
WITH {STITCH_CTE},
e AS (
  SELECT *, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern
  FROM records WHERE level IN ('ERROR', 'CRITICAL', 'FATAL', 'PANIC')
),
k AS (SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY ts NULLS LAST, stream_id, line_no, piece) AS rk FROM e)
SELECT pattern, count(*) AS n, count(DISTINCT stream_id) AS n_streams, min(ts) AS first_seen, max(ts) AS last_seen,
  max(stream_id) FILTER (WHERE rk = 1) AS example_stream, max(message) FILTER (WHERE rk = 1) AS example
FROM k GROUP BY pattern
"""
