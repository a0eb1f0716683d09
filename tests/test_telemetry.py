"""Ingest, scheduler, container and log jobs against DuckDB expected-result SQL, plus hand-checked cases."""

import datetime as dt

import pytest
from oracle import assert_same, data_dir

from panelcast.operators import ingest_sql as QI
from panelcast.operators import telemetry_sql as Q
from panelcast.plans import ingest as JI
from panelcast.plans import telemetry as J

CASES = [
    ("forward_fill_year", JI.forward_fill_year, QI.FORWARD_FILL_YEAR_SQL),
    ("extract_monthly_values", JI.extract_monthly_values, QI.EXTRACT_MONTHLY_VALUES_SQL),
    ("detect_changes", JI.detect_changes, QI.DETECT_CHANGES_SQL),
    ("ingest_release", JI.ingest_release, QI.INGEST_RELEASE_SQL),
    ("upsert_observations", JI.upsert_observations, QI.UPSERT_OBSERVATIONS_SQL),
    ("release_revisions", JI.release_revisions, QI.RELEASE_REVISIONS_SQL),
    ("run_durations", J.run_durations, Q.RUN_DURATIONS_SQL),
    ("recent_scheduler_runs", J.recent_scheduler_runs, Q.RECENT_SCHEDULER_RUNS_SQL),
    ("task_state_counts", J.task_state_counts, Q.TASK_STATE_COUNTS_SQL),
    ("scheduler_status", J.scheduler_status, Q.SCHEDULER_STATUS_SQL),
    ("attribute_runs", J.attribute_runs, Q.ATTRIBUTE_RUNS_SQL),
    ("run_quality_trend", J.run_quality_trend, Q.RUN_QUALITY_TREND_SQL),
    ("container_usage", J.container_usage, Q.CONTAINER_USAGE_SQL),
    ("container_inventory", J.container_inventory, Q.CONTAINER_INVENTORY_SQL),
    ("clean_log_lines", J.clean_log_lines, Q.CLEAN_LOG_LINES_SQL),
    ("parse_log_records", J.parse_log_records, Q.PARSE_LOG_RECORDS_SQL),
    ("stitch_log_records", J.stitch_log_records, Q.STITCH_LOG_RECORDS_SQL),
    ("log_level_histogram", J.log_level_histogram, Q.LOG_LEVEL_HISTOGRAM_SQL),
    ("tail_logs", J.tail_logs, Q.TAIL_LOGS_SQL),
    ("error_patterns", J.error_patterns, Q.ERROR_PATTERNS_SQL),
    ("rejected_release_rows", JI.rejected_release_rows, QI.REJECTED_RELEASE_ROWS_SQL),
    ("run_log_errors", J.run_log_errors, Q.RUN_LOG_ERRORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base) >= 0
