"""Column functions and small per-file helpers on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from catraca.functions import br_number, br_number_is_bad, clean_label, dayfirst_timestamp, hour_band, month_number
from catraca.operators.taps import fold_text
from catraca.schema import DAILY_ALIASES, MONTHLY_ALIASES


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_br_number(spark):
    values = ["1.234", "1.234,56", "R$ 12,5", "-1.234", "12.5", "abc", "", "  ", None, "1,2,3", " 1.000\t"]
    got = _one_column(spark, values, br_number)
    assert got == [1234.0, 1234.56, 12.5, -1.234, 12.5, None, None, None, None, None, 1000.0]
    bad = _one_column(spark, values, br_number_is_bad)
    assert bad == [False, False, False, False, False, True, False, False, False, True, False]


def test_dayfirst_timestamp(spark):
    values = [
        "01/05/2025",
        "1-5-2025 7:05",
        "01/05/2025 07:15:00.123",
        "2025-05-01 07:15:00",
        "31/02/2025",
        "29/02/2024",
        "Total",
        "",
        None,
        "01/05/2025 25:00",
    ]
    got = _one_column(spark, values, dayfirst_timestamp)
    assert got == [
        dt.datetime(2025, 5, 1),
        dt.datetime(2025, 5, 1, 7, 5),
        dt.datetime(2025, 5, 1, 7, 15, 0, 123000),
        dt.datetime(2025, 5, 1, 7, 15),
        None,
        dt.datetime(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_dayfirst_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _one_column(spark, ["15/10/2017 00:30"], dayfirst_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2017, 10, 15, 0, 30)]


def test_dayfirst_timestamp_needs_no_datetime_pattern(spark):
    # Made-up texts that a cast alone would read, or read otherwise.
    odd = ["2025", "2025-05", "01/05/2025 ", " 01/05/2025", "01/05/2025\n", "2025-05-01T07:15", "2025-05-01 07:15Z", "2025/05/01", "01/05/2025 7", "01/05/2025 24:00"]
    assert _one_column(spark, odd, dayfirst_timestamp) == [None] * len(odd)
    plan = spark.createDataFrame([("01/05/2025",)], "v string").select(dayfirst_timestamp("v"))
    assert "gettimestamp" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_hour_band(spark):
    got = _one_column(spark, ["07:00 - 07:59", "07h às 08h", "7h", "das 7h", "sem hora", None], hour_band)
    assert got == [7, 7, 7, 7, None, None]


def test_month_number(spark):
    got = _one_column(spark, ["Janeiro", "FEV", "mar.", "04 - ABRIL", "mai/25", "06", "Março", None], month_number)
    assert got == [1, 2, 3, 4, 5, 1, 3, 1]


def test_clean_label(spark):
    got = _one_column(spark, ["  Ônibus\t", "METRO", None, "", " BRT ", "   "], clean_label)
    assert got == ["ônibus", "metro", "nan", "nan", "brt", ""]


def test_fold_text_groups_spellings():
    composed = "Ônibus"
    decomposed = unicodedata.normalize("NFD", composed)
    assert fold_text(composed) == fold_text(decomposed) == fold_text(" onibus ") == fold_text("ONIBUS") == "onibus"
    assert fold_text("Metrô\t Rio") == "metro rio"
    assert fold_text("   ") == ""
