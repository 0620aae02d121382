"""The report runs: monthly analysis, daily analysis and the full run, with their written outputs.

Each run writes its fact table once as Parquet under the output folder and reads it back, so
every report of the run starts from a short lineage (a lost executor recomputes from the
written table, not from the raw taps). Reports are written with ``mode("overwrite")``: a rerun
replaces the previous output of the same folder.
"""

from __future__ import annotations

import logging
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from catraca.lineage import ensure_checkpoint_dir
from catraca.operators import demand, finance, quality, regression, stats
from catraca.plans import facts as fact_plans
from catraca.schema import HOUR, MODAL, TOTAL, VALUE
from catraca.sources.landing import LandingArea

log = logging.getLogger(__name__)

# CSV settings for reports: RFC 4180 quoting, white space and empty strings kept as written.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\x00",  # occurs in no label, so an empty one stays apart from a missing one
}
PEAK_HOURS = f"rank INT, {HOUR} INT, {MODAL} STRING, {TOTAL} DOUBLE"
METRIC_NAMES = ["variavel_x", "coef_angular", "intercepto", "r2_teste", "mae_teste", "n_observacoes"]


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared ``spark.checkpoint.dir``."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def write_csv(df: DataFrame, folder: str, **options: str) -> None:
    """Write a report, some hundred rows at most, as one headed UTF-8 comma CSV, replacing whatever the folder held."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS | options).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read a report folder written by :func:`write_csv` with its declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing the folder) and return the written table."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def csv_report_sink(report: DataFrame, folder: str) -> DataFrame:
    """Write a ``modal, total_validacoes`` report as CSV and return it read back, typed."""
    write_csv(report.select(MODAL, TOTAL), folder)
    return read_csv(report.sparkSession, folder, f"{MODAL} STRING, {TOTAL} DOUBLE")


def decimal_text(x: float) -> str:
    """Positional decimal text with the fewest digits that read back to the same double."""
    return np.format_float_positional(x, unique=True, trim="0")


@pandas_udf(T.StringType())
def _decimal_text(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else decimal_text(v) for v in values], dtype=object)


def metric_rows(metrics: DataFrame) -> DataFrame:
    """The one-row regression metrics as (metric, value) text rows, in the fixed metric order."""
    as_text = {
        "variavel_x": F.col("variavel_x").cast("string"),
        "n_observacoes": F.col("n_observacoes").cast("long").cast("string"),
    }
    pairs = [
        F.struct(F.lit(i).alias("i"), F.lit(name).alias("metric"), as_text.get(name, _decimal_text(F.col(name).cast("double"))).alias("value"))
        for i, name in enumerate(METRIC_NAMES)
    ]
    return metrics.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")


def metrics_sink(metrics: DataFrame, folder: str) -> DataFrame:
    """Write the metric rows as CSV headed ``,0`` (replacing the folder) and return them."""
    write_csv(metric_rows(metrics).toDF("", "0"), folder, emptyValue="")
    return read_csv(metrics.sparkSession, folder, "metric STRING, value STRING")


def modal_frequencies(facts: DataFrame) -> DataFrame:
    """Total volume per mode with position 1, 2, ... by total descending, then mode."""
    order = [F.col(TOTAL).desc(), F.col(MODAL).asc()]
    return demand.ranked(demand.volume_by_modal(facts), order, "position").select("position", MODAL, TOTAL)


def report_volume(name: str, facts: DataFrame) -> None:
    """Print and log the descriptive statistics of a fact table's volume."""
    described = stats.describe_volume(facts).first().asDict()
    log.info("%s volume: %s", name, described)
    print(f"{name} volume:", described)


def monthly_analysis(area: LandingArea, out: str) -> DataFrame:
    """Load monthly facts and write the modal, series, finance and value-regression reports.

    Without transaction values the regression's reports are empty and the others are written as usual.

    Returns the modal frequency report; with no monthly facts nothing is written and the
    result is empty. A kept monthly file that cannot load stops the run before any output.
    """
    spark = area.spark
    facts = write_table(fact_plans.load_monthly_facts(area), os.path.join(out, "monthly_facts"))
    frequencies = modal_frequencies(facts)
    if facts.isEmpty():
        return frequencies.limit(0)
    write_csv(frequencies, os.path.join(out, "modal_frequencies"))
    write_table(demand.monthly_series(facts), os.path.join(out, "monthly_series"))
    latest = finance.latest_by_modal(fact_plans.ordered_monthly_facts(area))
    write_csv(finance.financial_summary(latest, area.monthly_lines()).orderBy(MODAL), os.path.join(out, "financial_summary"))
    metrics_sink(regression.regress(facts, VALUE, VALUE), os.path.join(out, "value_regression_metrics"))
    write_table(regression.trained_line(facts, VALUE), os.path.join(out, "fitted_value_line"))
    report_volume("monthly", facts)
    return read_csv(spark, os.path.join(out, "modal_frequencies"), f"position INT, {MODAL} STRING, {TOTAL} DOUBLE")


def daily_analysis(area: LandingArea, out: str) -> DataFrame:
    """Load hourly facts and write the hour, peak-hour, top-mode profile and hour-regression reports.

    Returns the peak-hour report; with no hourly facts nothing is written and the result is empty.
    """
    spark = area.spark
    quality.report_unreadable_daily_files(area.daily_records(), os.path.join(out, "skipped_files"))
    facts = write_table(fact_plans.load_daily_facts(area), os.path.join(out, "hourly_facts"))
    peaks = demand.peak_hours(facts)
    if facts.isEmpty():
        return peaks.limit(0)
    write_csv(demand.volume_by_hour(facts), os.path.join(out, "hour_frequencies"))
    write_csv(peaks, os.path.join(out, "peak_hours"))
    write_table(demand.top_modal_hourly_profile(facts), os.path.join(out, "top_modal_hourly_profile"))
    metrics_sink(regression.regress(facts, HOUR, HOUR), os.path.join(out, "hour_regression_metrics"))
    report_volume("hourly", facts)
    return read_csv(spark, os.path.join(out, "peak_hours"), PEAK_HOURS)


def full_run(area: LandingArea, out: str) -> DataFrame:
    """Monthly then daily analysis into ``out``; one row per fact table with its row count."""
    if "://" not in out:
        os.makedirs(out, exist_ok=True)
    monthly_analysis(area, os.path.join(out, "monthly"))
    daily_analysis(area, os.path.join(out, "daily"))
    spark = area.spark
    m = spark.read.parquet(os.path.join(out, "monthly", "monthly_facts"))
    h = spark.read.parquet(os.path.join(out, "daily", "hourly_facts"))
    return m.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("monthly").alias("table"), "rows").unionByName(
        h.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("hourly").alias("table"), "rows")
    )
