"""Reports over raw tap lines: delivery delays, late taps, busiest lines, cards, label spellings,
re-delivered copies, per-file caps and the quarantine of lines that cannot become facts.

Every report first narrows tap rows to the few columns it needs and removes copies of a line
with a ``distinct`` on (path, line, readings); aggregations then run with map-side partial
aggregation, so a file or a line code holding a large share of all rows never lands in one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from catraca.functions import br_number, br_number_text, dayfirst_timestamp
from catraca.lineage import cut_lineage
from catraca.operators.copies import distinct_rows
from catraca.schema import DAILY_NAME_MARK, DATE, HOUR
from catraca.sources.landing import is_daily_file

# A day in a daily file name: the daily mark followed by _YYYY_MM_DD.
DAY_IN_NAME = DAILY_NAME_MARK + r"_([0-9]{4}_[0-9]{2}_[0-9]{2})"
LATE_AFTER_HOURS = 48
HEAD_LINES = 300_000
# Lines per bucket when finding each file's first N lines; bounds every window partition.
HEAD_BUCKET = 1 << 16


def name_day(name: F.Column) -> F.Column:
    """The valid day a daily file name carries, or NULL."""
    return F.try_to_date(F.regexp_extract(F.lower(name), DAY_IN_NAME, 1), "yyyy_MM_dd")


def tap_date(data_hora: str = "data_hora", data: str = "data") -> F.Column:
    """Tap date: from the date-time text when it parses, else from the date text."""
    return F.coalesce(F.to_date(dayfirst_timestamp(data_hora)), F.to_date(dayfirst_timestamp(data)))


def landing_delay_by_file(files: DataFrame, taps: DataFrame, late_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Hours from the end of each daily file's day to its first landed row; late past ``late_hours``."""
    daily = files.filter(is_daily_file(F.lower("file_name"))).select(
        "source_path", name_day(F.col("file_name")).alias("file_day"), "modified_at"
    )
    daily = daily.filter(F.col("file_day").isNotNull())
    first = taps.groupBy("source_path").agg(F.min("loaded_at").alias("first_loaded_at"))
    day_end = F.date_add("file_day", 1).cast("timestamp")
    delay = (F.unix_micros("first_loaded_at") - F.unix_micros(day_end)) / 3_600_000_000.0
    return (
        daily.join(first, "source_path", "left")
        .select("source_path", "file_day", "modified_at", "first_loaded_at", delay.alias("delay_hours"))
        .withColumn("late", F.col("delay_hours") > late_hours)
    )


def late_tap_report(taps: DataFrame) -> DataFrame:
    """Per daily file: lines, dated lines, lines dated before or after the file's day, largest lag."""
    segment = F.element_at(F.split("source_path", "/"), -1)
    lines = (
        taps.select("source_path", "line_no", "data", "data_hora")
        .distinct()
        .select("source_path", "line_no", name_day(segment).alias("file_day"), tap_date().alias("d"))
        .filter(F.col("file_day").isNotNull())
    )
    lag = F.datediff("file_day", "d")
    return lines.groupBy("source_path", "file_day").agg(
        F.count("*").alias("lines"),
        F.count("d").alias("dated"),
        F.count(F.when(lag > 0, 1)).alias("late_lines"),
        F.max(F.when(lag > 0, lag)).cast("int").alias("max_lag_days"),
        F.count(F.when(lag < 0, 1)).alias("later_lines"),
    )


def top_lines_by_taps(taps: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` line codes with the most tap lines, ties by code, with their share of all lines."""
    lines = taps.select("source_path", "line_no", "linha").filter(F.col("linha").isNotNull()).distinct()
    per_code = lines.groupBy("linha").agg(F.count("*").alias("lines"))
    total = per_code.select(F.sum("lines")).scalar()
    top = per_code.orderBy(F.desc("lines"), F.asc("linha")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("linha")))
    return top.select(rank.cast("int").alias("rank"), "linha", "lines", (F.col("lines") / total).alias("share"))


def distinct_cards_by_day_approx(taps: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per tap date, a HyperLogLog++ estimate of distinct cards and the exact number of lines."""
    lines = (
        taps.filter(F.col("cartao").isNotNull())
        .select("source_path", "line_no", "cartao", "data", "data_hora")
        .distinct()
        .select("cartao", tap_date().alias(DATE))
        .filter(F.col(DATE).isNotNull())
    )
    return lines.groupBy(DATE).agg(
        F.approx_count_distinct("cartao", relative_error).alias("cards"), F.count("*").alias("lines")
    )


def fold_text(text: str) -> str:
    """Compatibility-decomposed, marks removed, lower-cased, white-space runs made one space, trimmed."""
    decomposed = unicodedata.normalize("NFKD", text)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(plain.lower().split())


@pandas_udf(T.StringType())
def fold_label(labels: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else fold_text(v) for v in labels], dtype=object)


def modal_spelling_groups(taps: DataFrame) -> DataFrame:
    """Raw mode labels grouped by their folded form, with line counts and the most used spelling.

    Lines are counted per raw label first (a partial aggregation over all taps); only the
    distinct labels, a small table, go through the Python folding function.
    """
    lines = taps.select("source_path", "line_no", "operadora").filter(F.col("operadora").isNotNull()).distinct()
    per_label = lines.groupBy("operadora").agg(F.count("*").alias("lines"))
    folded = per_label.select(fold_label("operadora").alias("folded"), "operadora", "lines")
    top = F.min(F.struct((-F.col("lines")).alias("neg"), F.col("operadora").alias("label")))
    return folded.groupBy("folded").agg(
        F.count("*").alias("spellings"), F.sum("lines").alias("lines"), top["label"].alias("top_spelling")
    )


def redelivered_files(files: DataFrame, taps: DataFrame) -> DataFrame:
    """Daily file names delivered under two or more paths, and whether all copies hold the same lines.

    Copies are compared exactly without pairing them: each distinct row content of a group is
    counted over the paths that hold it, and the copies agree when every content is held by all.
    """
    daily = files.filter(is_daily_file(F.lower("file_name"))).select(
        "source_path", F.lower("file_name").alias("file_name")
    )
    copies = daily.groupBy("file_name").agg(F.count_distinct("source_path").alias("copies"))
    groups = copies.filter(F.col("copies") >= 2)
    paths = daily.join(groups.select("file_name"), "file_name", "left_semi")
    content = [c for c in taps.columns if c not in ("source_path", "loaded_at")]
    rows = distinct_rows(taps.select("source_path", *content).join(F.broadcast(paths.distinct()), "source_path"))
    held = rows.groupBy("file_name", *content).agg(F.count("*").alias("held_by"))
    agree = held.join(groups, "file_name").groupBy("file_name").agg(
        F.bool_and(F.col("held_by") == F.col("copies")).alias("same_lines")
    )
    most = (
        rows.groupBy("file_name", "source_path")
        .agg(F.count_distinct("line_no").alias("lines"))
        .groupBy("file_name")
        .agg(F.max("lines").alias("lines"))
    )
    return (
        groups.join(agree, "file_name", "left")
        .join(most, "file_name", "left")
        .select(
            "file_name",
            "copies",
            F.coalesce("same_lines", F.lit(True)).alias("same_lines"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def head_per_file(lines: DataFrame, n: int = HEAD_LINES, bucket: int = HEAD_BUCKET) -> DataFrame:
    """The lines with the ``n`` smallest ``line_no`` of each file (input: distinct path and line).

    A window over a whole file would put a file holding a third of all lines into one task.
    Instead lines are counted per (file, bucket of ``bucket`` line numbers); a running sum over
    those counts finds, per file, the buckets kept whole and the one bucket cut in the middle,
    and only that bucket is ranked line by line.
    """
    b = F.floor(F.col("line_no") / bucket)
    counts = lines.groupBy("source_path", b.alias("b")).agg(F.count("*").alias("c"))
    before = F.coalesce(
        F.sum("c").over(Window.partitionBy("source_path").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    plan = counts.select("source_path", "b", "c", before.alias("before")).filter(F.col("before") < n)
    keyed = lines.withColumn("b", b).join(plan, ["source_path", "b"])
    whole = keyed.filter(F.col("before") + F.col("c") <= n).select("source_path", "line_no")
    cut = keyed.filter(F.col("before") + F.col("c") > n)
    rank = F.row_number().over(Window.partitionBy("source_path", "b").orderBy("line_no"))
    part = cut.select("source_path", "line_no", "before", rank.alias("r")).filter(F.col("before") + F.col("r") <= n)
    return whole.unionByName(part.select("source_path", "line_no"))


def quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """Each parsed daily line with the first reason it cannot become a fact, NULL when it can.

    ``parsed`` holds one row per line with the raw fields and the resolved date and hour.
    """
    text = br_number_text("qtd")
    quantity = br_number("qtd")
    reason = (
        F.when(F.col(DATE).isNull(), F.lit("no_date"))
        .when(F.col(HOUR).isNull(), F.lit("no_hour"))
        .when(text.isNotNull() & quantity.isNull(), F.lit("bad_quantity"))
        .when(quantity < 0, F.lit("negative_quantity"))
    )
    raw = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("data_hora", "data", "hora", "qtd")])
    return parsed.select("source_path", "line_no", reason.alias("reason"), raw.alias("raw"))


def watermarked_hourly_totals(lines: DataFrame, delay_hours: int = 48) -> DataFrame:
    """Hourly totals when rows arrive in ``loaded_at`` order under a ``delay_hours`` watermark.

    ``lines`` holds one row per line with ``data_referencia``, ``hora_dia``, ``modal``,
    ``quantity`` and ``loaded_at``. A row's watermark is the latest event time among rows landed
    strictly earlier, minus the delay; rows behind it are late and counted instead of summed.
    The running maximum is taken in two levels (per landing hour, then inside the hour) so no
    window spans the whole table. Lines that land together share a watermark, so they are summed first, and read only once.
    """
    lines = cut_lineage(lines.groupBy(DATE, HOUR, "modal", "loaded_at").agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines")))
    event = F.timestamp_add("HOUR", F.col(HOUR), F.col(DATE).cast("timestamp_ntz"))
    rows = lines.select("*", event.alias("event"), F.date_trunc("hour", "loaded_at").alias("bucket"))
    per_instant = rows.groupBy("bucket", "loaded_at").agg(F.max("event").alias("m"))
    per_bucket = per_instant.groupBy("bucket").agg(F.max("m").alias("bm"))
    earlier_buckets = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = per_bucket.select("bucket", F.max("bm").over(earlier_buckets).alias("before_bucket"))
    earlier_in_bucket = Window.partitionBy("bucket").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_instant.select("bucket", "loaded_at", F.max("m").over(earlier_in_bucket).alias("before_instant")).join(
        before_bucket, "bucket"
    )
    latest = F.greatest("before_bucket", "before_instant")
    # Written, so that Spark knows how small this one-row-per-instant table is and broadcasts it.
    marks = cut_lineage(marks.select("loaded_at", F.timestamp_add("HOUR", F.lit(-delay_hours), latest).alias("watermark")))
    late = F.coalesce(F.col("event") < F.col("watermark"), F.lit(False))
    scored = rows.join(marks, "loaded_at").withColumn("late", late)
    return scored.groupBy(DATE, HOUR, "modal").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("quantity"))), F.lit(0.0)).alias("total_validacoes"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("lines"))), F.lit(0)).alias("late_rows"),
    )
