"""From raw daily tap lines to hourly facts.

A daily file has one of several layouts; a field its layout lacks is NULL in every line of the
file. Which fields a file *has* (its roles) therefore decides how its lines are read: the date
may come from ``data`` or from ``data_hora``, the hour from an hour band or from the timestamp,
and a missing mode field gives every line the ``nao_informado`` label.

The roll-up avoids shuffling tap lines by file (one file may hold a third of all lines): lines
are first reduced to per-file groups of *candidate* keys with map-side partial aggregation, and
file roles are resolved over those small groups with a window partitioned by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.functions import br_number, br_number_is_bad, dayfirst_timestamp, hour_band, raw_label, ustrip
from catraca.operators.copies import distinct_lines, split_numbered_copies
from catraca.schema import BLANK_MODAL, DATE, HOUR, HOURLY_COLUMNS, MODAL, NO_MODAL, TOTAL

ROLE_FLAGS = ["has_data", "has_hora", "has_data_hora", "has_operadora", "has_qtd"]
CANDIDATES = ["d_date", "d_hour", "t_date", "t_hour", "band", "op"]


def line_fields(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every reading of a tap line that some file layout could ask for, plus the line's role flags.

    Takes tap rows with copies and returns each ``(source_path, line_no)`` once. Copies are
    removed first, over the raw fields the readings need, so each line is parsed once however often
    it landed; lines that landed once aren't shuffled. ``keep`` names raw fields to carry along
    unchanged (as ``raw_<name>``).
    """
    return read_fields(distinct_lines(_raw_fields(records, keep)), keep)


def _raw_fields(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return records.select(
        "source_path", "line_no", "data", "hora", "data_hora", "operadora", "qtd", *[F.col(k).alias("raw_" + k) for k in keep]
    )


def read_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`line_fields` of lines without copies, which may come from a stream."""
    bad = br_number_is_bad("qtd")
    parsed = raw.select(
        "*",
        dayfirst_timestamp("data").alias("ts_data"),
        dayfirst_timestamp("data_hora").alias("ts_stamp"),
    )
    return parsed.select(
        "source_path",
        "line_no",
        *["raw_" + k for k in keep],
        F.to_date("ts_data").alias("d_date"),
        F.hour("ts_data").alias("d_hour"),
        F.to_date("ts_stamp").alias("t_date"),
        F.hour("ts_stamp").alias("t_hour"),
        hour_band("hora").alias("band"),
        F.when(F.col("operadora").isNotNull(), raw_label("operadora")).alias("op"),
        F.when(bad, F.lit(None).cast("double")).otherwise(F.coalesce(br_number("qtd"), F.lit(1.0))).alias("quantity"),
        bad.alias("bad"),
        F.col("data").isNotNull().alias("has_data"),
        F.col("hora").isNotNull().alias("has_hora"),
        F.col("data_hora").isNotNull().alias("has_data_hora"),
        F.col("operadora").isNotNull().alias("has_operadora"),
        F.col("qtd").isNotNull().alias("has_qtd"),
    )


def resolved_date(f_data: Column, f_stamp: Column) -> Column:
    """Tap date by file roles: from ``data_hora`` when the file has it and no ``data``, else from ``data``."""
    return F.when(f_stamp & ~f_data, F.col("t_date")).when(f_data, F.col("d_date"))


def resolved_hour(f_data: Column, f_hora: Column, f_stamp: Column) -> Column:
    """Tap hour by file roles: the timestamp's hour, or the hour band when the file has one."""
    return (
        F.when(f_stamp & ~f_data, F.col("t_hour"))
        .when(f_data & f_hora, F.col("band"))
        .when(f_data, F.col("d_hour"))
        .when(f_hora, F.col("band"))
    )


def resolved_modal(f_op: Column, blank: str = BLANK_MODAL, absent: str = NO_MODAL) -> Column:
    """Mode label by file roles: the trimmed label, ``blank`` for an empty one, ``absent`` without the field."""
    return F.coalesce(F.col("op"), F.when(f_op, F.lit(blank)).otherwise(F.lit(absent)))


def file_roles(records: DataFrame) -> DataFrame:
    """One row per file: which raw fields carry any value, and whether any quantity is unreadable.

    Copies of a line change neither, so tap rows are reduced where they are read.
    """
    return records.groupBy("source_path").agg(
        *[F.bool_or(F.col(f.removeprefix("has_")).isNotNull()).alias("f_" + f) for f in ROLE_FLAGS],
        F.bool_or(br_number_is_bad("qtd")).alias("file_bad"),
    )


def lines_with_roles(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-line readings joined to their file's roles.

    The roles are written first: Spark then knows the size of that one-row-per-file table and broadcasts
    it, so the lines of a large file aren't gathered in one task.
    """
    return line_fields(records, keep).join(cut_lineage(file_roles(records)), "source_path")


def first_landings(records: DataFrame) -> DataFrame:
    """Date, hour, lower-case mode and quantity of each line of the readable files, with the time it first landed; lines without date or hour are left out."""
    roles = cut_lineage(file_roles(records))
    f = {k: F.col("f_" + k) for k in ROLE_FLAGS}

    def read(rows: DataFrame) -> DataFrame:
        lines = read_fields(_raw_fields(rows, ("loaded_at",)), ("loaded_at",)).join(roles, "source_path").filter(~F.col("file_bad"))
        return lines.select(
            "source_path",
            "line_no",
            resolved_date(f["has_data"], f["has_data_hora"]).alias(DATE),
            resolved_hour(f["has_data"], f["has_hora"], f["has_data_hora"]).cast("int").alias(HOUR),
            F.lower(ustrip(resolved_modal(f["has_operadora"]))).alias(MODAL),
            "quantity",
            F.col("raw_loaded_at").alias("loaded_at"),
        ).filter(F.col(DATE).isNotNull() & F.col(HOUR).isNotNull())

    alone, others = (read(rows) for rows in split_numbered_copies(records, "source_path", "line_no"))
    return alone.unionByName(others.groupBy("source_path", "line_no", DATE, HOUR, MODAL, "quantity").agg(F.min("loaded_at").alias("loaded_at")))


def derive_date_hour(records: DataFrame) -> DataFrame:
    """Tap date and hour of each daily line, read the way its file's layout dictates."""
    df = lines_with_roles(records)
    f = {k: F.col("f_" + k) for k in ROLE_FLAGS}
    return df.select(
        "source_path",
        "line_no",
        resolved_date(f["has_data"], f["has_data_hora"]).alias(DATE),
        resolved_hour(f["has_data"], f["has_hora"], f["has_data_hora"]).cast("int").alias(HOUR),
    )


def default_modal_quantity(records: DataFrame) -> DataFrame:
    """Mode label and tap quantity of each daily line, with the defaults of files lacking the fields.

    A blank or absent quantity counts one tap; an unreadable one is NULL with ``bad`` set.
    """
    df = lines_with_roles(records)
    return df.select(
        "source_path",
        "line_no",
        resolved_modal(F.col("f_has_operadora")).alias(MODAL),
        F.col("quantity"),
        F.col("bad"),
    )


def parsed_lines(records: DataFrame, keep: tuple[str, ...] = ("data_hora", "data", "hora", "qtd")) -> DataFrame:
    """Each daily line once with its resolved date and hour and the raw fields named in ``keep``."""
    df = lines_with_roles(records, keep)
    f = {k: F.col("f_" + k) for k in ROLE_FLAGS}
    return df.select(
        "source_path",
        "line_no",
        *[F.col("raw_" + k).alias(k) for k in keep],
        resolved_date(f["has_data"], f["has_data_hora"]).alias(DATE),
        resolved_hour(f["has_data"], f["has_hora"], f["has_data_hora"]).cast("int").alias(HOUR),
    )


def union_layouts(records: DataFrame) -> DataFrame:
    """Lines of all daily layouts in one table by role name; a role a file lacks stays NULL."""
    return distinct_lines(records.select("source_path", "line_no", "data", "hora", "data_hora", "operadora", "linha", "qtd", "cartao"))


def hourly_rollup(records: DataFrame) -> DataFrame:
    """Per daily file, total taps by date, hour and case-sensitive (trimmed) mode label.

    Files with any unreadable quantity are left out whole; lines without date or hour are left
    out; negative sums stay. One row per (file, date, hour, modal).
    """
    return rollup_of_fields(line_fields(records))


def rollup_of_fields(fields: DataFrame) -> DataFrame:
    """:func:`hourly_rollup` of lines that :func:`line_fields` has read."""
    return rollup_of_groups(field_groups(fields))


def field_groups(fields: DataFrame) -> DataFrame:
    """Number of lines and taps per file and reading, with what each group tells about the file's roles."""
    return fields.groupBy("source_path", *CANDIDATES).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.bool_or("bad").alias("bad"),
        *[F.bool_or(f).alias(f) for f in ROLE_FLAGS],
    )


def rollup_of_groups(groups: DataFrame) -> DataFrame:
    """:func:`hourly_rollup` of the groups that :func:`field_groups` has counted."""
    per_file = Window.partitionBy("source_path")
    f = {k: F.bool_or(k).over(per_file) for k in ROLE_FLAGS}
    resolved = groups.select(
        "source_path",
        resolved_date(f["has_data"], f["has_data_hora"]).alias(DATE),
        resolved_hour(f["has_data"], f["has_hora"], f["has_data_hora"]).cast("int").alias(HOUR),
        resolved_modal(f["has_operadora"]).alias(MODAL),
        "quantity",
        F.bool_or("bad").over(per_file).alias("file_bad"),
    )
    return (
        resolved.filter(~F.col("file_bad") & F.col(DATE).isNotNull() & F.col(HOUR).isNotNull())
        .groupBy("source_path", DATE, HOUR, MODAL)
        .agg(F.sum("quantity").alias(TOTAL))
    )


def coerce_types(rollup: DataFrame) -> DataFrame:
    """Fact types for roll-up rows; a not-a-number total becomes NULL. Nothing is dropped or merged."""
    total = F.col(TOTAL).cast("double")
    return rollup.select(
        F.col(DATE).cast("date").alias(DATE),
        F.col(HOUR).cast("int").alias(HOUR),
        F.col(MODAL).cast("string").alias(MODAL),
        F.when(~F.isnan(total), total).alias(TOTAL),
    )


def lower_modal(df: DataFrame) -> DataFrame:
    """Mode labels trimmed of Unicode white space and lower-cased."""
    return df.withColumn(MODAL, F.lower(ustrip(F.col(MODAL))))


def drop_incomplete(df: DataFrame, hour_in_use: bool | None = None) -> DataFrame:
    """Drop rows lacking date, total or modal, and hour when any row of the table has an hour.

    ``hour_in_use`` states whether the hour column is in use when the caller knows it; left
    ``None``, the rows decide. They are written first, so that what leads to them runs once.
    """
    if HOUR in df.columns and hour_in_use is None:
        df = cut_lineage(df)
    complete = df.filter(F.col(DATE).isNotNull() & F.col(TOTAL).isNotNull() & F.col(MODAL).isNotNull())
    if HOUR not in df.columns or hour_in_use is False:
        return complete
    if hour_in_use:
        return complete.filter(F.col(HOUR).isNotNull())
    in_use = df.filter(F.col(HOUR).isNotNull()).select(F.lit(1)).exists()
    return complete.filter(F.col(HOUR).isNotNull() | ~in_use)


def distinct_facts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows equal in every canonical column collapse to one."""
    return df.dropDuplicates(columns or HOURLY_COLUMNS)


def non_negative_volume(df: DataFrame) -> DataFrame:
    """Keep rows whose tap total is zero or more."""
    return df.filter(F.col(TOTAL) >= 0)


def clean_facts(rollup: DataFrame) -> DataFrame:
    """Per-file roll-ups to hourly facts: coerce, lower-case modal, drop incomplete, de-duplicate, non-negative."""
    df = coerce_types(rollup)
    df = lower_modal(df)
    # The roll-up keeps only lines with an hour, so the hour column is in use whenever rows exist.
    df = drop_incomplete(df, hour_in_use=True)
    df = distinct_facts(df)
    return non_negative_volume(df).select(*HOURLY_COLUMNS)


def one_copy_per_delivery(rollup: DataFrame, files: DataFrame) -> DataFrame:
    """Per-file roll-ups without re-delivered copies: of the files of a region that share a name, the one modified last.

    Files that gave no roll-up, such as unreadable ones, don't stand in for a good copy.
    """
    region, name = F.get(F.split("source_path", "/"), F.lit(1)), F.lower("file_name")
    named = files.select("source_path", region.alias("region"), name.alias("name"), "modified_at")
    copies = named.join(rollup.select("source_path").distinct(), "source_path", "left_semi")
    kept = copies.groupBy("region", "name").agg(F.max(F.struct("modified_at", "source_path")).alias("last"))
    return rollup.join(kept.select("last.source_path"), "source_path", "left_semi")


def merged_facts(rollup: DataFrame) -> DataFrame:
    """Hourly facts with per-file totals of one key summed across files and spellings, not collapsed."""
    df = lower_modal(coerce_types(rollup))
    df = df.filter(F.col(DATE).isNotNull() & F.col(HOUR).isNotNull())
    summed = df.groupBy(DATE, HOUR, MODAL).agg(F.sum(TOTAL).alias(TOTAL))
    return non_negative_volume(summed).select(*HOURLY_COLUMNS)
