"""Operations reports over the load log: stuck loaders, current state, daily outcomes, row counts.

The log holds a handful of rows per file, so these are small aggregations; identical repeated
entries (concurrent loaders write some twice) are removed with a ``distinct`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STALE_AFTER_HOURS = 6
MICROS_PER_HOUR = 3_600_000_000.0


def log_entries(log: DataFrame) -> DataFrame:
    """Each load attempt once; repeated identical entries collapse."""
    return log.distinct()


def _hours_between(start: F.Column, end: F.Column) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def stale_running_loads(log: DataFrame, limit_hours: float = STALE_AFTER_HOURS) -> DataFrame:
    """Attempts still ``running`` more than ``limit_hours`` before the log's latest timestamp.

    The log's own latest start or finish time is the clock, so a report over an old log gives
    the same answer as when it was current. ``superseded`` tells that a later attempt exists.
    """
    entries = log_entries(log)
    as_of = entries.select(F.max(F.greatest("started_at", "finished_at"))).scalar()
    later = F.max("attempt").over(Window.partitionBy("source_path")) > F.col("attempt")
    flagged = entries.select("source_path", "attempt", "started_at", "status", later.alias("superseded"))
    hours = _hours_between(F.col("started_at"), as_of)
    running = flagged.filter(F.col("status") == "running").select(
        "source_path", "attempt", "started_at", hours.alias("hours_running"), "superseded"
    )
    return running.filter(F.col("hours_running") > limit_hours)


def current_load_status(log: DataFrame) -> DataFrame:
    """Per logged file, the entry of its highest attempt and how many attempts there were.

    Works on a static or a streaming log: it is one aggregation keyed by file.
    """
    latest = F.max(F.struct("attempt", "status", "started_at", "finished_at", "rows_read"))
    return (
        log.groupBy("source_path")
        .agg(latest.alias("e"), F.count_distinct("attempt").alias("attempts"))
        .select("source_path", "e.attempt", "attempts", "e.status", "e.started_at", "e.finished_at", "e.rows_read")
    )


def load_attempt_stats(log: DataFrame) -> DataFrame:
    """Per start date: attempts by outcome, files touched and mean duration of finished attempts."""
    e = log_entries(log)
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000.0

    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, 1))

    return e.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("attempts"),
        n("ok").alias("ok"),
        n("failed").alias("failed"),
        n("running").alias("running"),
        F.count_distinct("source_path").alias("files"),
        F.avg(seconds).alias("mean_seconds"),
    )


def line_counts(records: DataFrame) -> DataFrame:
    """Distinct ``line_no`` per ``source_path``.

    ``count_distinct`` is planned as two aggregations: the first shuffles on (path, line) and so
    spreads even a file holding a third of all lines; the second only moves partial counts.
    """
    return records.groupBy("source_path").agg(F.count_distinct("line_no").alias("rows_found"))


def row_count_reconciliation(log: DataFrame, taps: DataFrame, monthly: DataFrame) -> DataFrame:
    """Files whose latest attempt is ``ok``: reported rows against the distinct lines landed."""
    latest = current_load_status(log_entries(log)).filter(F.col("status") == "ok").select("source_path", "rows_read")
    found = line_counts(taps.select("source_path", "line_no")).unionByName(
        line_counts(monthly.select("source_path", "line_no"))
    )
    found = found.groupBy("source_path").agg(F.sum("rows_found").alias("rows_found"))
    out = latest.join(found, "source_path", "left").select(
        "source_path", "rows_read", F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found")
    )
    diff = F.col("rows_found") - F.col("rows_read")
    return out.select("*", diff.alias("diff")).withColumn("matches", F.col("diff") == 0)


def interrupted_loads(log: DataFrame) -> DataFrame:
    """Files whose latest attempt is ``running`` or ``failed``: they must be redone as ``next_attempt``."""
    latest = current_load_status(log_entries(log)).filter(F.col("status").isin("running", "failed"))
    return latest.select(
        "source_path", "attempt", "status", "started_at", (F.col("attempt") + 1).cast("int").alias("next_attempt")
    )
