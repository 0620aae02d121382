"""Loads that change fact tables: second runs do nothing, reruns give the same table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from catraca import schema
from catraca.operators import daily
from catraca.plans import facts as fact_plans
from catraca.plans import runs
from catraca.sources.landing import LandingArea
from tests.compare import same


def made_up_area(spark, taps, monthly=(), log=()):
    """A landing area of made-up lines: taps (path, line, timestamp, qtd), monthly (path, year, month, mode, quantity), log (path, attempt, status)."""
    area = LandingArea(spark, "")
    paths = {x[0] for x in taps} | {x[0] for x in monthly}
    when = datetime(2025, 6, 1)
    area.__dict__["taps"] = spark.createDataFrame([(p, n, None, None, t, "metro", None, q, None, when) for p, n, t, q in taps], schema.TAP_RECORDS)
    area.__dict__["monthly"] = spark.createDataFrame([(p, 1, y, m, o, q, None, None, None) for p, y, m, o, q in monthly], schema.MONTHLY_RECORDS)
    area.__dict__["files"] = spark.createDataFrame([(p, p.split("/")[-1], 9, when, b"") for p in sorted(paths)], schema.LANDING_FILES)
    area.__dict__["log"] = spark.createDataFrame([(p, a, when, when, s, 1, None) for p, a, s in log], schema.INGEST_LOG)
    return area


DAY_ONE = "publico/r0/transacao_be_publico_2025_05_01.csv"
DAY_TWO = "publico/r0/transacao_be_publico_2025_05_02.csv"
UNDATED = "publico/r0/transacao_be_publico_resto.csv"
SUMMARY = "consolidado/r0/transacoesconsolidadobe_2025_05_r0.csv"


def test_daily_load_with_a_row_limit_reads_the_first_lines(spark):
    taps = [(p, n, "01/05/2025 07:10:00", str(n * k)) for p, k in ((DAY_ONE, 1), (DAY_TWO, 10)) for n in (1, 2, 3)]
    facts = fact_plans.load_daily_facts(made_up_area(spark, taps), max_rows_per_file=2)
    assert sorted(r.total_validacoes for r in facts.collect()) == [3.0, 30.0]


def test_redelivered_files_count_once(spark):
    again = DAY_ONE.replace("r0/", "r0/reenvio/")
    elsewhere = DAY_ONE.replace("r0/", "r1/")
    area = made_up_area(spark, [(p, 1, "01/05/2025 07:10:00", q) for p, q in ((DAY_ONE, "2"), (again, "3"), (elsewhere, "4"))])
    later = F.when(F.col("source_path") == again, F.timestamp_add("DAY", F.lit(1), "modified_at")).otherwise(F.col("modified_at"))
    kept = daily.one_copy_per_delivery(fact_plans.daily_rollup(area), area.files.withColumn("modified_at", later))
    assert {r.source_path: r.total_validacoes for r in kept.collect()} == {again: 3.0, elsewhere: 4.0}


def rows_of(df):
    return [tuple(r) for r in df.collect()]
