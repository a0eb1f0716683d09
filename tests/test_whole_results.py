"""Results stay whole when tables outgrow one partition, one micro-batch or one file header."""

import datetime as dt

from oracle import data_dir
from panelcast.plans import analytics, telemetry
from panelcast.sources.tables import SCHEMAS, empty_table
from panelcast.streaming.releases import current_state, start_release_stream

MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August", "September", "Oktober", "November", "Dezember"]


def test_history_and_trend_number_every_row(spark):
    base = data_dir("sf0.1")
    runs = spark.read.parquet(f"{base}/runs.parquet").select("run_id").distinct().count()
    report = analytics.run_history_report(spark, base).collect()
    assert len(report) == runs and sorted(r["rank"] for r in report) == list(range(1, runs + 1))
    seq = [r["seq"] for r in telemetry.run_quality_trend(spark, base).collect()]
    assert seq and sorted(seq) == list(range(1, len(seq) + 1))


def test_a_workbook_split_over_batches_keeps_all_months(spark, tmp_path):
    # A made-up release: one workbook whose rows land in twelve files, the year only in the first.
    landed = dt.datetime(2026, 5, 1)
    for i, month in enumerate(MONTHS):
        row = ("a/2025.xlsx", "Zeitreihe", i, ["2025" if i == 0 else None, month, str(100 + i)], "s1", landed)
        spark.createDataFrame([row], SCHEMAS["sheet_rows"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    state, store = str(tmp_path / "state"), empty_table(spark, "observations")
    start_release_stream(spark, str(tmp_path / "in"), state, str(tmp_path / "ckpt"), max_files_per_trigger=5).awaitTermination()
    values = {(r.year, r.month): r.value for r in current_state(spark, state, store).collect()}
    assert values == {(2025, f"{i + 1:02d}"): 100 + i for i in range(12)}
