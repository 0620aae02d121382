"""From raw monthly summary lines to monthly facts.

Monthly facts are not aggregated: one row per distinct summary line, so a (month, modal) pair
can repeat. ``hora_dia`` copies the month number, as the monthly reports expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.functions import br_number, br_number_is_bad, month_number, month_start, raw_label
from catraca.operators.daily import distinct_facts, lower_modal, non_negative_volume
from catraca.schema import DATE, HOUR, LINE_VALUE, MODAL, MONTH, MONTHLY_COLUMNS, SUBSIDY, TOTAL, VALUE

NUMBER_FIELDS = ["qtd_transacoes", "vl_transacao", "vl_linha", "vl_subsidio"]
# Required monthly roles and the raw field each one is read from.
REQUIRED_ROLES = {"modal": "modal_operadora", "quantity": "qtd_transacoes", "year": "ano", "month": "mes"}


class MonthlyLoadError(ValueError):
    """A kept monthly file lacks a required role or holds an unreadable number; the load stops."""


def prepare_monthly(lines: DataFrame) -> DataFrame:
    """One canonical row per monthly line, nothing dropped; the label keeps its case."""
    month = month_number("mes")
    return lines.select(
        "source_path",
        "line_no",
        raw_label("modal_operadora").alias(MODAL),
        br_number("qtd_transacoes").alias(TOTAL),
        month.alias(MONTH),
        month_start("ano", month).alias(DATE),
        br_number("vl_transacao").alias(VALUE),
        br_number("vl_linha").alias(LINE_VALUE),
        br_number("vl_subsidio").alias(SUBSIDY),
        month.alias(HOUR),
    )


def clean_br_numbers(lines: DataFrame) -> DataFrame:
    """The four number fields of each monthly line parsed, with the count of unreadable cells."""
    bad = sum((F.when(br_number_is_bad(c), 1).otherwise(0) for c in NUMBER_FIELDS), F.lit(0))
    return lines.select(
        "source_path", "line_no", *[br_number(c).alias(c) for c in NUMBER_FIELDS], bad.cast("int").alias("bad_values")
    )


def file_problems(lines: DataFrame) -> DataFrame:
    """Per monthly file: required roles whose field is NULL in every line, and unreadable number cells."""
    bad = sum((F.count_if(br_number_is_bad(c)) for c in NUMBER_FIELDS), F.lit(0))
    present = [F.bool_or(F.col(field).isNotNull()).alias(role) for role, field in REQUIRED_ROLES.items()]
    per_file = lines.groupBy("source_path").agg(bad.cast("long").alias("bad_values"), *present)
    missing = F.array_compact(
        F.array(*[F.when(~F.col(role), F.lit(role)) for role in sorted(REQUIRED_ROLES)])
    )
    return per_file.select("source_path", "bad_values", missing.alias("missing_roles"))


def check_monthly_files(lines: DataFrame) -> None:
    """Stop the load when a kept monthly file lacks a required role or holds an unreadable number.

    Runs one aggregate over the monthly lines (small: a few rows per operator and month) and
    brings back at most a handful of offending files.
    """
    problems = file_problems(lines).filter((F.col("bad_values") > 0) | (F.size("missing_roles") > 0))
    found = problems.orderBy("source_path").limit(5).collect()
    if found:
        detail = "; ".join(
            f"{r.source_path}: {r.bad_values} unreadable numbers, missing {list(r.missing_roles)}" for r in found
        )
        raise MonthlyLoadError(f"monthly files cannot be loaded: {detail}")


def monthly_facts(prepared: DataFrame) -> DataFrame:
    """Clean prepared monthly rows: lower-case modal, drop incomplete, de-duplicate, non-negative."""
    df = lower_modal(prepared.select(*MONTHLY_COLUMNS))
    df = df.filter(F.col(DATE).isNotNull() & F.col(TOTAL).isNotNull() & F.col(MODAL).isNotNull())
    df = distinct_facts(df, MONTHLY_COLUMNS)
    return non_negative_volume(df).select(*MONTHLY_COLUMNS)


def monthly_facts_with_order(prepared: DataFrame) -> DataFrame:
    """Monthly facts keeping, for each distinct row, its first input position (path, line)."""
    df = lower_modal(prepared)
    df = df.filter(F.col(DATE).isNotNull() & F.col(TOTAL).isNotNull() & F.col(MODAL).isNotNull())
    first = F.min(F.struct("source_path", "line_no"))
    df = df.groupBy(*MONTHLY_COLUMNS).agg(first.alias("input_order"))
    return non_negative_volume(df)
