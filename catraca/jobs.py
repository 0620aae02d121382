"""Runnable jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the landing tables of
``folder`` (see :mod:`catraca.sources.landing`) and composes the operators; nothing is
collected to the Spark driver except where a job's result is itself a decision (a load that must
stop, a bounded list of files to read).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.functions import clean_label, dayfirst_timestamp, hour_band, month_number, month_start
from catraca.operators import cards, completeness, daily, demand, finance, labels, monthly, operations, outlook, quality, regression, segments, stats, taps
from catraca.plans import facts as fact_plans
from catraca.plans import exports as export_plans
from catraca.plans import loads, runs
from catraca.streaming import landing as streams
from catraca.schema import DATE, HOUR, TOTAL, VALUE
from catraca.sources import dialect, exports, manifest
from catraca.sources.landing import LandingArea, lines

log = logging.getLogger(__name__)


def _area(spark: SparkSession, folder: str) -> LandingArea:
    return LandingArea(spark, folder)


# ---- value parsing over whole columns -------------------------------------------------------


def clean_br_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly number fields parsed from Brazilian notation, with a count of unreadable cells per line."""
    return monthly.clean_br_numbers(lines(_area(spark, folder).monthly))


def clean_month_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct month text of the summaries with its month number."""
    m = _area(spark, folder).monthly.select("mes").distinct()
    return m.select("mes", month_number("mes").alias("mes_referencia"))


def clean_hour_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-NULL hour-band text of the taps with its hour."""
    h = _area(spark, folder).taps.select("hora").filter(F.col("hora").isNotNull()).distinct()
    return h.select("hora", hour_band("hora").alias("hora_dia"))


def month_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (year, month) text pair of the summaries with the first day of that month."""
    pairs = _area(spark, folder).monthly.select("ano", "mes").distinct()
    return pairs.select("ano", "mes", month_start("ano", month_number("mes")).alias(DATE))


def clean_dayfirst_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date or date-time text of the taps with its timestamp, date and hour."""
    taps = _area(spark, folder).taps
    texts = (
        taps.select(F.explode(F.array("data", "data_hora")).alias("text"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    ts = dayfirst_timestamp("text")
    return texts.select("text", ts.alias("ts"), F.to_date(ts).alias(DATE), F.hour(ts).cast("int").alias(HOUR))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw mode label of the taps with its normalised form."""
    ops = _area(spark, folder).taps.select("operadora").distinct()
    return ops.select("operadora", clean_label("operadora").alias("modal"))


# ---- daily load and its steps ---------------------------------------------------------------


def load_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts from every daily tap file of the landing area, written as a table, and the files left out."""
    area = _area(spark, folder)
    quality.report_unreadable_daily_files(area.daily_records(), runs.work_folder(spark, "skipped_files"))
    return runs.write_table(fact_plans.load_daily_facts(area), runs.work_folder(spark, "hourly_facts"))


def load_daily_facts_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts with per-file totals of one key summed across files, written as a table."""
    return runs.write_table(fact_plans.load_daily_facts_merged(_area(spark, folder)), runs.work_folder(spark, "hourly_facts_merged"))


def derive_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Tap date and hour of every daily line."""
    return daily.derive_date_hour(_area(spark, folder).daily_records())


def default_modal_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Mode label and quantity of every daily line, with defaults and the unreadable flag."""
    return daily.default_modal_quantity(_area(spark, folder).daily_records())


def union_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every daily layout stacked by role name."""
    return daily.union_layouts(_area(spark, folder).daily_records())


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file totals by date, hour and case-sensitive modal."""
    return fact_plans.daily_rollup(_area(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up rows with fact types, not-a-number totals as NULL."""
    return daily.coerce_types(fact_plans.daily_rollup(_area(spark, folder)))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roll-up rows with lower-case modal, incomplete rows dropped."""
    return daily.drop_incomplete(daily.lower_modal(daily.coerce_types(fact_plans.daily_rollup(_area(spark, folder)))))


def distinct_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete roll-up rows with equal rows collapsed."""
    return daily.distinct_facts(drop_incomplete(spark, folder))


def non_negative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roll-up rows with a total of zero or more."""
    return daily.non_negative_volume(distinct_facts(spark, folder))


def clean_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning chain from per-file roll-ups to hourly facts."""
    return daily.clean_facts(fact_plans.daily_rollup(_area(spark, folder)))


# ---- monthly load and its steps -------------------------------------------------------------


def load_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts from every kept monthly summary file, written as a table."""
    return runs.write_table(fact_plans.load_monthly_facts(_area(spark, folder)), runs.work_folder(spark, "monthly_facts"))


def prepare_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical columns of every kept monthly line, nothing dropped."""
    return fact_plans.prepared_monthly(_area(spark, folder), check=False)


# ---- hourly reports -------------------------------------------------------------------------


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return fact_plans.load_daily_facts(_area(spark, folder))


def volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Total taps per hour of day."""
    return demand.volume_by_hour(_hourly(spark, folder))


def volume_by_hour_modal(spark: SparkSession, folder: str) -> DataFrame:
    """Total taps per hour of day and mode."""
    return demand.volume_by_hour_modal(_hourly(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 busiest (hour, mode) pairs, written as a CSV report and read back."""
    out = runs.work_folder(spark, "peak_hours")
    runs.write_csv(demand.peak_hours(_hourly(spark, folder)), out)
    return runs.read_csv(spark, out, runs.PEAK_HOURS)


def top_modals(spark: SparkSession, folder: str) -> DataFrame:
    """The four busiest modes of the hourly facts."""
    return demand.top_modals(_hourly(spark, folder))


def top_modal_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day profile of the four busiest modes."""
    return demand.top_modal_hourly_profile(_hourly(spark, folder))


def daily_series_by_modal(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per mode."""
    return demand.daily_series_by_modal(_hourly(spark, folder))


def modal_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each mode's share of each hour's taps."""
    return demand.modal_share_by_hour(_hourly(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average taps per weekday, hour and mode."""
    return demand.weekday_hour_profile(_hourly(spark, folder))


def peak_hour_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hour of every day."""
    return demand.peak_hour_by_day(_hourly(spark, folder))


def describe_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of tap volume in both fact tables, one row per table."""
    monthly = stats.describe_volume(_monthly(spark, folder)).select(F.lit("monthly").alias("table"), "*")
    hourly = stats.describe_volume(_hourly(spark, folder)).select(F.lit("hourly").alias("table"), "*")
    return monthly.unionByName(hourly)


def describe_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of hourly fact volume."""
    return stats.describe_volume(_hourly(spark, folder))


def hourly_volume_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate volume percentiles per mode."""
    return stats.hourly_volume_quantiles_approx(_hourly(spark, folder))


# ---- monthly reports ------------------------------------------------------------------------


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return fact_plans.load_monthly_facts(_area(spark, folder))


def volume_by_modal(spark: SparkSession, folder: str) -> DataFrame:
    """Total monthly volume per mode."""
    return demand.volume_by_modal(_monthly(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume per mode over time."""
    return demand.monthly_series(_monthly(spark, folder))


def describe_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of monthly volume."""
    return stats.describe_volume(_monthly(spark, folder))


def latest_by_modal(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-NULL value of every monthly column per mode."""
    return finance.latest_by_modal(fact_plans.ordered_monthly_facts(_area(spark, folder)))


def financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Latest volume and money per mode, when the files carry line value and subsidy."""
    area = _area(spark, folder)
    latest = finance.latest_by_modal(fact_plans.ordered_monthly_facts(area))
    summary = cut_lineage(finance.financial_summary(latest, area.monthly_lines()))
    runs.write_csv(summary.orderBy("modal"), runs.work_folder(spark, "financial_summary"))
    return summary


def subsidy_share_by_modal(spark: SparkSession, folder: str) -> DataFrame:
    """Money totals and subsidy share per month and mode."""
    return finance.subsidy_share_by_modal(_monthly(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per mode, each month against the previous month present."""
    return finance.month_over_month_change(demand.monthly_series(_monthly(spark, folder)))


def operator_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Months each mode label reports in and misses."""
    return finance.operator_presence(_monthly(spark, folder))


def fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two fact tables and whether each is empty."""
    m = _monthly(spark, folder).agg(F.count("*").alias("rows")).select(F.lit("monthly").alias("table"), "rows")
    h = _hourly(spark, folder).agg(F.count("*").alias("rows")).select(F.lit("hourly").alias("table"), "rows")
    return m.unionByName(h).withColumn("empty", F.col("rows") == 0)


def ordered_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Mode totals by volume rank and hour totals by hour, with positions."""
    return demand.ordered_frequencies(
        demand.volume_by_modal(_monthly(spark, folder)), demand.volume_by_hour(_hourly(spark, folder))
    )


# ---- regressions ----------------------------------------------------------------------------


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts marked as training or test rows of the hour regression."""
    return regression.holdout_split(cut_lineage(_hourly(spark, folder)), HOUR)


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of volume on hour over all hourly facts."""
    m = regression.fit(_hourly(spark, folder), HOUR)
    return m.select(F.lit(HOUR).alias("variavel_x"), "coef_angular", "intercepto", "n")


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each hourly fact with the volume the all-facts line predicts."""
    f = cut_lineage(_hourly(spark, folder))
    return regression.predict(f.filter(F.col(HOUR).isNotNull()), regression.fit(f, HOUR), HOUR)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hour regression scored on a calendar split: days 24 onwards of each month are the test rows."""
    f = _hourly(spark, folder).filter(F.col(HOUR).isNotNull() & F.col(TOTAL).isNotNull())
    split = cut_lineage(f.withColumn("is_test", F.dayofmonth(DATE) >= 24))
    return regression.holdout_metrics(split, HOUR, HOUR)


def _with_metrics_report(spark: SparkSession, metrics: DataFrame) -> DataFrame:
    """One row of metrics, also written as a CSV report."""
    metrics = cut_lineage(metrics)
    runs.metrics_sink(metrics, runs.work_folder(spark, "regression_metrics"))
    return metrics


def regress_volume_on_value(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume regressed on transaction value with a 25% holdout."""
    return _with_metrics_report(spark, regression.regress(_monthly(spark, folder), VALUE, VALUE))


def regress_volume_on_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fact volume regressed on hour of day with a 25% holdout."""
    return _with_metrics_report(spark, regression.regress(_hourly(spark, folder), HOUR, HOUR))


def fitted_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty points of the hour regression's line between the smallest and largest hour."""
    return regression.trained_line(_hourly(spark, folder), HOUR)


def fitted_value_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty points of the value regression's line, to plot monthly volume against transaction value."""
    return regression.trained_line(_monthly(spark, folder), VALUE)


def regress_hour_by_modal(spark: SparkSession, folder: str) -> DataFrame:
    """A separate volume-on-hour line for every mode."""
    return regression.per_group_fit(_hourly(spark, folder), "modal", HOUR)


# ---- file inventory -------------------------------------------------------------------------


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty CSV file with its size, in lower-case name order."""
    return manifest.file_manifest(_area(spark, folder).files)


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every CSV file: monthly, daily or other."""
    return manifest.classify_files(_area(spark, folder).files)


def dedupe_files(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly file per lower-case name."""
    return manifest.dedupe_files(_area(spark, folder).files)


def select_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The file chosen for each wanted month and day."""
    return manifest.select_periods(_area(spark, folder).files)


def missing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted months and days without a file."""
    return manifest.missing_periods(_area(spark, folder).files)


def incremental_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose period has not been loaded successfully yet."""
    area = _area(spark, folder)
    return manifest.incremental_files(area.files, area.log)


# ---- load log and operations ----------------------------------------------------------------


def stale_running_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts still running six hours after they began, by the log's own clock."""
    return operations.stale_running_loads(_area(spark, folder).log)


def current_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest attempt of every logged file."""
    return operations.current_load_status(operations.log_entries(_area(spark, folder).log))


def load_attempt_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts by outcome, files and mean duration per start date."""
    return operations.load_attempt_stats(_area(spark, folder).log)


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported against landed lines for every file whose latest attempt is ok."""
    area = _area(spark, folder)
    return operations.row_count_reconciliation(area.log, area.taps, area.monthly)


def resume_interrupted_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose latest attempt is running or failed, with the attempt number of the reload that this job makes."""
    hourly, monthly_rows, log = (runs.work_folder(spark, x) for x in ("hourly_rollups", "monthly_rows", "load_log"))
    return loads.redo_interrupted_loads(_area(spark, folder), hourly, monthly_rows, log)


# ---- tap-line reports -----------------------------------------------------------------------


def landing_delay_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between the end of each daily file's day and its first landed row."""
    area = _area(spark, folder)
    return taps.landing_delay_by_file(area.files, area.taps)


def late_tap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file, taps dated before or after the file's own day."""
    return taps.late_tap_report(_area(spark, folder).taps)


def top_lines_by_taps(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest line codes and their share of all tap lines."""
    return taps.top_lines_by_taps(_area(spark, folder).taps)


def distinct_cards_by_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards and exact lines per tap date."""
    return taps.distinct_cards_by_day_approx(_area(spark, folder).taps)


def modal_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw mode labels grouped by case-, space- and accent-folded form."""
    return taps.modal_spelling_groups(_area(spark, folder).taps)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily file names delivered under several paths, and whether the copies agree."""
    area = _area(spark, folder)
    return taps.redelivered_files(area.files, area.taps)


def head_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The first 300,000 lines of every daily file, as the capped daily load reads them."""
    area = _area(spark, folder)
    lines = area.daily_records().select("source_path", "line_no").distinct()
    return taps.head_per_file(lines)


def quarantine_tap_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lines that cannot become facts, with the first failing reason, written to a table of their own.

    The keys of all other lines are written too, for the loads that go on with them.
    """
    out = runs.work_folder(spark, "quarantine")
    quality.split_quarantine(_area(spark, folder).daily_records(), out).write.parquet(runs.work_folder(spark, "passing_lines"))
    return spark.read.parquet(out)


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and daily files with missing roles or unreadable numbers, and what the load does."""
    area = _area(spark, folder)
    problems = cut_lineage(quality.validate_files(area.files, area.taps, area.monthly))
    quality.skip_daily_files(problems.filter(F.col("kind") == "daily").select("path", "bad_values"), runs.work_folder(spark, "skipped_files"))
    return problems


def reconcile_monthly_with_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly summary volume against summed daily taps per month and mode, each re-delivered file counted once."""
    area = _area(spark, folder)
    rollup = daily.one_copy_per_delivery(cut_lineage(fact_plans.daily_rollup(area)), area.files)
    return finance.reconcile_monthly_with_daily(_monthly(spark, folder), daily.merged_facts(rollup))


def map_monthly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly mode-and-operator label with the daily mode that it names; those that name none are logged."""
    found = cut_lineage(labels.map_monthly_labels(_monthly(spark, folder), _hourly(spark, folder)))
    unnamed = found.filter("modal_diario is null").select("modal").limit(20).collect()
    if unnamed:
        log.warning("monthly labels that name no daily mode, 20 at most: %s", [r.modal for r in unnamed])
    return found


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated fares and subsidy per date, hour and mode, to see when money comes in."""
    hourly, monthly_facts = cut_lineage(_hourly(spark, folder)), cut_lineage(_monthly(spark, folder))
    return labels.hourly_revenue(hourly, monthly_facts, labels.map_monthly_labels(monthly_facts, hourly))


# ---- riders ---------------------------------------------------------------------------------


def modal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Where riders change: a card's taps within two hours of each other, per pair of modes."""
    return cards.modal_transfers(_area(spark, folder).daily_records())


def line_origin_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated trips from each line to each other one, from the order of a card's taps in a day."""
    return cards.line_origin_destination(_area(spark, folder).daily_records())


def weekly_card_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of first use, the cards that tap again in each later week."""
    return cards.weekly_card_retention(_area(spark, folder).daily_records())


def rider_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cards in up to four segments of riders who travel at similar hours; each segment's mean profile is written as a table."""
    found = segments.rider_segments(segments.hour_profiles(_area(spark, folder).daily_records()))
    found = runs.write_table(found, runs.work_folder(spark, "rider_segments"))
    runs.write_table(segments.segment_profiles(found), runs.work_folder(spark, "segment_profiles"))
    return found.select("cartao", "taps", "segment")


# ---- outlook --------------------------------------------------------------------------------


def forecast_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Taps per mode and hour of the last week, as forecast from the days before it."""
    return outlook.forecast_hourly_demand(fact_plans.load_daily_facts_merged(_area(spark, folder)))


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a mode's taps stand out from the same weekday in other weeks, missing days included."""
    return outlook.unusual_days(fact_plans.load_daily_facts_merged(_area(spark, folder)))


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's taps as known on every later landing date, and their share of what is known now: when can a day be published?"""
    area = _area(spark, folder)
    return completeness.day_completeness(area.daily_records(), area.taps.select(F.to_date("loaded_at")))


# ---- file dialects --------------------------------------------------------------------------


def csv_dialect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding, delimiter and header of every CSV file, from its first bytes."""
    return dialect.csv_dialect_profile(_area(spark, folder).files)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header names bound to canonical roles for every monthly and daily file."""
    return dialect.conform_columns(_area(spark, folder).files)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files per layout: kind, bound roles, encoding and delimiter."""
    return dialect.schema_drift_report(_area(spark, folder).files)


# ---- written reports and runs ---------------------------------------------------------------


def csv_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The mode volume report written as CSV to a fresh run folder and read back."""
    out = runs.work_folder(spark, "volume_by_modal")
    return runs.csv_report_sink(volume_by_modal(spark, folder), out)


def metrics_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The value-regression metrics as name/value rows, also written as CSV."""
    out = runs.work_folder(spark, "value_regression_metrics")
    return runs.metrics_sink(regress_volume_on_value(spark, folder), out)


def monthly_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report run into a fresh run folder; returns the modal frequency report."""
    return runs.monthly_analysis(_area(spark, folder), runs.work_folder(spark, "monthly_analysis"))


def daily_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report run into a fresh run folder; returns the peak-hour report."""
    return runs.daily_analysis(_area(spark, folder), runs.work_folder(spark, "daily_analysis"))


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly then daily analysis; row counts of the two fact tables."""
    return runs.full_run(_area(spark, folder), runs.work_folder(spark, "full_run"))


# ---- streams --------------------------------------------------------------------------------


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _tap_monitor(spark: SparkSession, folder: str) -> str:
    out = runs.work_folder(spark, "tap_monitor")
    streams.run_tap_monitor(spark, _table_path(folder, "tap_records"), out)
    return out


def stream_dedup_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Every tap line once, as kept by the landing stream's clean table."""
    return streams.clean_lines(spark, _tap_monitor(spark, folder))


def stream_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per tap file: rows and lines landed, repeats and landing times, from the landing stream."""
    return streams.file_arrivals(spark, _tap_monitor(spark, folder))


def stream_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tap totals kept current by the landing stream, late rows and bad files included."""
    return streams.hourly_facts(spark, _tap_monitor(spark, folder), _area(spark, folder).files)


def stream_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the inventory stream, profiled once when it first appears."""
    out = runs.work_folder(spark, "file_monitor")
    streams.run_file_monitor(spark, _table_path(folder, "landing_files"), out)
    return streams.new_files(spark, out)


# ---- loads that change fact tables ----------------------------------------------------------


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded by an incremental run: those without an ok entry in the load log."""
    return loads.incremental_load(_area(spark, folder), runs.work_folder(spark, "incremental_load"))


def upsert_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts after merging all daily files into a table holding the files before June 2025."""
    area = _area(spark, folder)
    table = runs.work_folder(spark, "hourly_rollups")
    files = cut_lineage(area.daily_paths())
    day = taps.name_day(F.element_at(F.split("source_path", "/"), -1))
    loads.upsert_hourly_facts(area.taps, files.filter(day < F.lit("2025-06-01").cast("date")), table)
    return loads.upsert_hourly_facts(area.taps, files, table)


def replace_monthly_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts after replacing, month by month, a table of January to March with all files."""
    area = _area(spark, folder)
    table = runs.work_folder(spark, "monthly_facts")
    loads.replace_monthly_periods(loads.monthly_facts_of_months(area, [1, 2, 3]), table)
    return loads.replace_monthly_periods(fact_plans.load_monthly_facts(area), table)


def backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts rebuilt one file day at a time, per-key totals summed across files."""
    return loads.backfill_days(_area(spark, folder), runs.work_folder(spark, "backfill"))


def stream_hourly_facts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals under a 48-hour event-time watermark, replaying rows in landing order."""
    return taps.watermarked_hourly_totals(daily.first_landings(_area(spark, folder).daily_records()))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the plain CSV exports, split by each file's own dialect."""
    return exports.scan_csv(spark.read.parquet(f"{folder}/raw_files.parquet"))


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the CSV exports inside ZIP archives; what can't be read is reported as a problem."""
    return exports.scan_zipped_csv(spark.read.parquet(f"{folder}/raw_files.parquet"))


def daily_facts_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly facts from a folder's raw daily exports, plain or zipped, written as a table."""
    facts = export_plans.daily_facts(spark.read.parquet(f"{folder}/raw_files.parquet"), runs.work_folder(spark, "skipped_exports"))
    return runs.write_table(facts, runs.work_folder(spark, "hourly_facts"))


def monthly_facts_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts from a folder's raw monthly exports, plain or zipped, written as a table."""
    facts = export_plans.monthly_facts(spark.read.parquet(f"{folder}/raw_files.parquet"))
    return runs.write_table(facts, runs.work_folder(spark, "monthly_facts"))
