"""The two fact loads: hourly facts from daily tap files, monthly facts from summary files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catraca.operators import daily, monthly, taps
from catraca.sources.landing import LandingArea


def daily_rollup(area: LandingArea) -> DataFrame:
    """Per-file hourly roll-up of every daily tap file of the landing area."""
    return daily.hourly_rollup(area.daily_records())


def load_daily_facts(area: LandingArea, max_rows_per_file: int | None = None) -> DataFrame:
    """Hourly facts (date, hour, modal, total) from all daily tap files.

    Equal per-file totals of one key, from two files or two spellings, collapse to one row. With
    ``max_rows_per_file``, only that many lines of each file count, the first ones, for a quick look.
    """
    records = area.daily_records()
    if max_rows_per_file is not None:
        first = taps.head_per_file(records.select("source_path", "line_no").distinct(), max_rows_per_file)
        records = records.join(first, ["source_path", "line_no"], "left_semi")
    return daily.clean_facts(daily.hourly_rollup(records))


def load_daily_facts_merged(area: LandingArea) -> DataFrame:
    """Hourly facts with per-file totals of one key summed instead of collapsed."""
    return daily.merged_facts(daily_rollup(area))


def prepared_monthly(area: LandingArea, check: bool = True) -> DataFrame:
    """Canonical rows of the kept monthly files; with ``check``, stop on a file that cannot load."""
    lines = area.monthly_lines()
    if check:
        monthly.check_monthly_files(lines)
    return monthly.prepare_monthly(lines)


def load_monthly_facts(area: LandingArea) -> DataFrame:
    """Monthly facts from all kept monthly summary files; fails on an unloadable kept file."""
    return monthly.monthly_facts(prepared_monthly(area))


def ordered_monthly_facts(area: LandingArea) -> DataFrame:
    """Monthly facts with each row's first input position, for last-value reports."""
    return monthly.monthly_facts_with_order(prepared_monthly(area))
