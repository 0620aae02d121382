"""Each job against its DuckDB statement, as multisets of rows, on the smallest scale and the odd tables."""

from __future__ import annotations

import os

import pytest

from catraca import duckdb_sql as sql
from catraca import jobs
from tests.compare import diff, duckdb_rows, same

PAIRS = {
    "clean_br_numbers": sql.CLEAN_BR_NUMBERS,
    "clean_month_names": sql.CLEAN_MONTH_NAMES,
    "clean_hour_bands": sql.CLEAN_HOUR_BANDS,
    "month_start_dates": sql.MONTH_START_DATES,
    "clean_dayfirst_timestamps": sql.CLEAN_DAYFIRST_TIMESTAMPS,
    "clean_labels": sql.CLEAN_LABELS,
    "dedupe_files": sql.DEDUPE_FILES,
    "missing_periods": sql.MISSING_PERIODS,
    "incremental_files": sql.INCREMENTAL_FILES,
    "load_daily_facts": sql.HOURLY_FACTS,
    "load_daily_facts_merged": sql.HOURLY_FACTS_MERGED,
    "load_monthly_facts": sql.MONTHLY_FACTS,
    "peak_hours": sql.PEAK_HOURS,
    "top_modals": sql.TOP_MODALS,
    "top_modal_hourly_profile": sql.TOP_MODAL_HOURLY_PROFILE,
    "ols_fit": sql.OLS_FIT,
    "holdout_metrics": sql.HOLDOUT_METRICS,
    "month_over_month_change": sql.MONTH_OVER_MONTH_CHANGE,
    "weekday_hour_profile": sql.WEEKDAY_HOUR_PROFILE,
    "peak_hour_by_day": sql.PEAK_HOUR_BY_DAY,
    "subsidy_share_by_modal": sql.SUBSIDY_SHARE_BY_MODAL,
    "prepare_monthly": sql.MONTHLY_PREPARED,
    "derive_date_hour": sql.DERIVE_DATE_HOUR,
    "default_modal_quantity": sql.DEFAULT_MODAL_QUANTITY,
    "hourly_rollup": sql.HOURLY_ROLLUP,
    "clean_facts": sql.HOURLY_FACTS,
    "union_layouts": sql.UNION_LAYOUTS,
    "daily_series_by_modal": sql.DAILY_SERIES_BY_MODAL,
    "modal_share_by_hour": sql.MODAL_SHARE_BY_HOUR,
    "describe_monthly_volume": sql.DESCRIBE_MONTHLY_VOLUME,
    "describe_hourly_volume": sql.DESCRIBE_HOURLY_VOLUME,
    "volume_by_modal": sql.VOLUME_BY_MODAL,
    "monthly_series": sql.MONTHLY_SERIES,
    "volume_by_hour": sql.VOLUME_BY_HOUR,
    "volume_by_hour_modal": sql.VOLUME_BY_HOUR_MODAL,
    "fact_counts": sql.FACT_COUNTS,
    "ordered_frequencies": sql.ORDERED_FREQUENCIES,
    "file_manifest": sql.FILE_MANIFEST,
    "classify_files": sql.CLASSIFY_FILES,
    "select_periods": sql.SELECT_PERIODS,
    "operator_presence": sql.OPERATOR_PRESENCE,
    "stale_running_loads": sql.STALE_RUNNING_LOADS,
    "current_load_status": sql.CURRENT_LOAD_STATUS,
    "load_attempt_stats": sql.LOAD_ATTEMPT_STATS,
    "row_count_reconciliation": sql.ROW_COUNT_RECONCILIATION,
    "resume_interrupted_loads": sql.RESUME_INTERRUPTED_LOADS,
    "landing_delay_by_file": sql.LANDING_DELAY_BY_FILE,
    "late_tap_report": sql.LATE_TAP_REPORT,
    "top_lines_by_taps": sql.TOP_LINES_BY_TAPS,
    "head_per_file": sql.HEAD_PER_FILE,
    "quarantine_tap_rows": sql.QUARANTINE_TAP_ROWS,
    "redelivered_files": sql.REDELIVERED_FILES,
    "validate_files": sql.VALIDATE_FILES,
    "csv_report_sink": sql.VOLUME_BY_MODAL,
    "monthly_analysis": sql.MODAL_FREQUENCIES,
    "replace_monthly_periods": sql.MONTHLY_FACTS,
    "incremental_load": sql.INCREMENTAL_LOAD,
    "stream_file_arrivals": sql.STREAM_FILE_ARRIVALS,
    "stream_dedup_taps": sql.STREAM_DEDUP_TAPS,
    "modal_transfers": sql.MODAL_TRANSFERS,
    "line_origin_destination": sql.LINE_ORIGIN_DESTINATION,
    "weekly_card_retention": sql.WEEKLY_CARD_RETENTION,
    "unusual_days": sql.UNUSUAL_DAYS,
    "map_monthly_labels": sql.MAP_MONTHLY_LABELS,
    "hourly_revenue": sql.HOURLY_REVENUE,
    "upsert_hourly_facts": sql.HOURLY_FACTS,
    "stream_hourly_facts_watermarked": sql.STREAM_HOURLY_FACTS_WATERMARKED,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    rows = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    _, expected = duckdb_rows(path, PAIRS[name])
    assert same(rows, expected), diff(rows, expected)
