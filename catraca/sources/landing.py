"""The landing area: raw tap lines, monthly summary lines, the file inventory and the load log.

A landing folder holds four Parquet tables written by the loaders:

* ``tap_records``: one row per data line of a daily tap file, fields already split but unparsed;
* ``monthly_records``: one row per data line of a monthly summary file;
* ``landing_files``: one row per file of the landing area, with its first bytes;
* ``ingest_log``: one row per load attempt.

Rows that share ``(source_path, line_no)`` are copies of one line; the helpers here take each line once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catraca import schema
from catraca.schema import DAILY_NAME_MARK, MONTHLY_FOLDER, MONTHLY_NAME_MARK, NOT_MONTHLY_MARK


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table of ``folder`` with its declared schema (no inference)."""
    declared = {
        "tap_records": schema.TAP_RECORDS,
        "monthly_records": schema.MONTHLY_RECORDS,
        "landing_files": schema.LANDING_FILES,
        "ingest_log": schema.INGEST_LOG,
    }[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def lines(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each ``(source_path, line_no)`` once, projected on ``columns`` (default: all but ``loaded_at``).

    Copies of a line are identical, so a hash ``distinct`` over the projected columns removes
    them; projecting first keeps the shuffle narrow and the aggregation buffer-free.
    """
    if columns is None:
        columns = [c for c in records.columns if c != "loaded_at"]
    return records.select(*columns).distinct()


def lower_name(files: DataFrame) -> F.Column:
    return F.lower(F.col("file_name"))


def is_daily_file(name_lower: F.Column) -> F.Column:
    """A daily tap CSV: its lower-case name holds the daily mark and ends in ``.csv``."""
    return name_lower.contains(DAILY_NAME_MARK) & name_lower.endswith(".csv")


def is_monthly_file(name_lower: F.Column) -> F.Column:
    """A monthly summary CSV: the monthly mark without the daily folder word, ending in ``.csv``."""
    return (
        name_lower.contains(MONTHLY_NAME_MARK) & ~name_lower.contains(NOT_MONTHLY_MARK) & name_lower.endswith(".csv")
    )


@dataclass
class LandingArea:
    """The four landing tables of one folder, read lazily with their declared schemas."""

    spark: SparkSession
    folder: str

    @cached_property
    def taps(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tap_records")

    @cached_property
    def monthly(self) -> DataFrame:
        return read_table(self.spark, self.folder, "monthly_records")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landing_files")

    @cached_property
    def log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ingest_log")

    def daily_paths(self) -> DataFrame:
        """``source_path`` of every daily tap CSV in the inventory."""
        return self.files.filter(is_daily_file(F.lower("file_name"))).select("source_path").distinct()

    def monthly_paths(self) -> DataFrame:
        """``source_path`` of the monthly files kept: one per lower-case name, the monthly folder first."""
        from catraca.sources.manifest import dedupe_files

        return dedupe_files(self.files, require_content=False).select(F.col("path").alias("source_path"))

    def daily_records(self) -> DataFrame:
        """Rows of the daily tap files, copies included (a semi join against the file inventory)."""
        return self.taps.join(self.daily_paths(), "source_path", "left_semi")

    def daily_lines(self) -> DataFrame:
        """Distinct lines of the daily tap files."""
        return lines(self.daily_records())

    def monthly_lines(self) -> DataFrame:
        """Distinct lines of the kept monthly files."""
        return lines(self.monthly.join(self.monthly_paths(), "source_path", "left_semi"))


def first_monthly_folder(path: F.Column) -> F.Column:
    """0 for a copy under the monthly folder, 1 elsewhere: the preference order of duplicate names."""
    return F.when(path.startswith(MONTHLY_FOLDER), 0).otherwise(1)
