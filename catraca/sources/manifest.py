"""The file inventory: which files exist, what they are, and which period each one carries.

All jobs here work on ``landing_files`` (one row per file), so they are small and their
joins against line tables are joins against a file-sized dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.operators.ordering import with_sum_before
from catraca.schema import DAILY_NAME_MARK, MONTHLY_FOLDER, MONTHLY_NAME_MARK, NOT_MONTHLY_MARK
from catraca.sources.landing import first_monthly_folder

# A month in a monthly file name, and a day in a daily file name, followed by '_', '.' or the end.
MONTH_IN_NAME = MONTHLY_NAME_MARK + r"_([0-9]{4})_([0-9]{2})(?=[_.]|$)"
DAY_IN_NAME = DAILY_NAME_MARK + r"_([0-9]{4}_[0-9]{2}_[0-9]{2})(?=[_.]|$)"

# Periods a full run expects: January to June 2025 summaries and 1 May to 30 June 2025 tap files.
WANTED_MONTHS = (dt.date(2025, 1, 1), dt.date(2025, 6, 1))
WANTED_DAYS = (dt.date(2025, 5, 1), dt.date(2025, 6, 30))


def file_manifest(files: DataFrame) -> DataFrame:
    """Every non-empty CSV file of the landing area with its size, in lower-case name order.

    ``.csv`` is matched in any case; archives (``.csv.zip``), other files and zero-byte files
    are left out. ``position`` numbers the files by lower-case name, then path.
    """
    csv = files.filter(F.lower("file_name").endswith(".csv") & (F.col("size_bytes") > 0))
    csv = csv.select(F.col("source_path").alias("path"), "file_name", "size_bytes")
    numbered = with_sum_before(csv, [F.lower("file_name"), F.col("path")], F.lit(1), "before")
    return numbered.select("path", "file_name", "size_bytes", (F.col("before") + 1).cast("int").alias("position"))


def file_kind(file_name: F.Column) -> F.Column:
    """'monthly', 'daily' or 'other' from the file name alone (folders do not count)."""
    n = F.lower(file_name)
    return (
        F.when(n.contains(MONTHLY_NAME_MARK) & ~n.contains(NOT_MONTHLY_MARK), F.lit("monthly"))
        .when(n.contains(DAILY_NAME_MARK), F.lit("daily"))
        .otherwise(F.lit("other"))
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Tag each CSV file of the manifest as a monthly summary, a daily tap file or other."""
    csv = files.filter(F.lower("file_name").endswith(".csv") & (F.col("size_bytes") > 0))
    return csv.select(F.col("source_path").alias("path"), file_kind(F.col("file_name")).alias("kind"))


def dedupe_files(files: DataFrame, require_content: bool = True) -> DataFrame:
    """One monthly file per lower-case name: a copy under the monthly folder wins, then the smallest path.

    ``require_content`` keeps to the CSV manifest (non-empty files); the monthly load passes
    ``False`` and considers every monthly CSV name in the inventory.
    """
    n = F.lower("file_name")
    monthly = files.filter(
        n.contains(MONTHLY_NAME_MARK) & ~n.contains(NOT_MONTHLY_MARK) & n.endswith(".csv")
    )
    if require_content:
        monthly = monthly.filter(F.col("size_bytes") > 0)
    best = F.min(F.struct(first_monthly_folder(F.col("source_path")).alias("p"), F.col("source_path").alias("s")))
    return monthly.groupBy(n.alias("name_lower")).agg(best["s"].alias("path"))


def file_periods(files: DataFrame) -> DataFrame:
    """The (kind, period) a file's name carries, for every inventory row that carries one.

    Archives count: ``transacao_be_publico_2025_05_01.csv.zip`` carries 1 May 2025.
    """
    n = F.lower("file_name")
    month = F.try_to_date(F.concat(F.regexp_extract(n, MONTH_IN_NAME, 1), F.regexp_extract(n, MONTH_IN_NAME, 2)), "yyyyMM")
    day = F.try_to_date(F.regexp_extract(n, DAY_IN_NAME, 1), "yyyy_MM_dd")
    carried = F.when(n.rlike(MONTH_IN_NAME) & month.isNotNull(), F.struct(F.lit("monthly").alias("kind"), month.alias("period"))).when(
        n.rlike(DAY_IN_NAME) & day.isNotNull(), F.struct(F.lit("daily").alias("kind"), day.alias("period"))
    )
    return (
        files.select(F.col("source_path").alias("path"), "file_name", "size_bytes", carried.alias("c"))
        .filter(F.col("c").isNotNull())
        .select("path", "file_name", "size_bytes", "c.kind", "c.period")
    )


def wanted_periods(spark, months=WANTED_MONTHS, days=WANTED_DAYS) -> DataFrame:
    """The calendar of wanted periods: first days of months, and days, between the given bounds."""
    return spark.range(1).select(
        F.explode(
            F.concat(
                F.transform(
                    F.sequence(F.lit(months[0]), F.lit(months[1]), F.expr("INTERVAL 1 MONTH")),
                    lambda d: F.struct(F.lit("monthly").alias("kind"), d.alias("period")),
                ),
                F.transform(
                    F.sequence(F.lit(days[0]), F.lit(days[1]), F.expr("INTERVAL 1 DAY")),
                    lambda d: F.struct(F.lit("daily").alias("kind"), d.alias("period")),
                ),
            )
        ).alias("w")
    ).select("w.kind", "w.period")


def select_periods(files: DataFrame, months=WANTED_MONTHS, days=WANTED_DAYS) -> DataFrame:
    """For each wanted month and day that some file carries, the smallest such path."""
    spark = files.sparkSession
    carried = file_periods(files)
    chosen = carried.groupBy("kind", "period").agg(F.min("path").alias("path"))
    return chosen.join(wanted_periods(spark, months, days), ["kind", "period"], "left_semi")


def missing_periods(files: DataFrame, months=WANTED_MONTHS, days=WANTED_DAYS) -> DataFrame:
    """Wanted months and days for which no file exists."""
    spark = files.sparkSession
    present = select_periods(files, months, days).select("kind", "period")
    return wanted_periods(spark, months, days).join(present, ["kind", "period"], "left_anti")


def incremental_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """CSV files whose month or day has not been loaded successfully yet.

    A period is loaded when any file carrying it has an ``ok`` load entry; every file of a
    loaded period is then left out, unloaded copies included.
    """
    carried = file_periods(files)
    ok_paths = log.filter(F.col("status") == "ok").select(F.col("source_path").alias("path")).distinct()
    loaded = carried.join(ok_paths, "path", "left_semi").select("kind", "period").distinct()
    csv = carried.filter(F.lower("file_name").endswith(".csv") & (F.col("size_bytes") > 0))
    return csv.join(loaded, ["kind", "period"], "left_anti").select("path", "kind", "period")


__all__ = [
    "MONTHLY_FOLDER",
    "classify_files",
    "dedupe_files",
    "file_kind",
    "file_manifest",
    "file_periods",
    "incremental_files",
    "missing_periods",
    "select_periods",
    "wanted_periods",
]
