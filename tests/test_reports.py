"""Reports checked against brute-force versions, exact laws or error bounds on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from catraca import jobs
from catraca.operators import operations, taps
from catraca.sources.landing import LandingArea


def test_head_per_file_matches_a_full_window(spark):
    # Line numbers with gaps, spread over several small buckets, plus a file below the cap.
    rows = [("a", n) for n in range(1, 200) if n % 7] + [("b", n) for n in range(5, 400, 3)] + [("c", 1), ("c", 9)]
    lines = spark.createDataFrame(rows, "source_path string, line_no long")
    got = sorted(tuple(r) for r in taps.head_per_file(lines, n=50, bucket=16).collect())
    rank = F.row_number().over(Window.partitionBy("source_path").orderBy("line_no"))
    expected = sorted(tuple(r) for r in lines.withColumn("r", rank).filter("r <= 50").drop("r").collect())
    assert got == expected


def test_redelivered_files(spark):
    # File names, tap lines and card tokens below are made up for the test.
    files = spark.createDataFrame(
        [
            ("publico/a/transacao_be_publico_2025_05_01.csv", "transacao_be_publico_2025_05_01.csv"),
            ("reenvio/transacao_be_publico_2025_05_01.csv", "TRANSACAO_BE_PUBLICO_2025_05_01.CSV"),
            ("publico/a/transacao_be_publico_2025_05_02.csv", "transacao_be_publico_2025_05_02.csv"),
            ("reenvio/transacao_be_publico_2025_05_02.csv", "transacao_be_publico_2025_05_02.csv"),
            ("publico/a/transacao_be_publico_2025_05_03.csv", "transacao_be_publico_2025_05_03.csv"),
        ],
        "source_path string, file_name string",
    )
    cols = "source_path string, line_no long, data string, hora string, data_hora string, operadora string, linha string, qtd string, cartao string, loaded_at timestamp"
    t = dt.datetime(2025, 5, 2)
    recs = []
    for path in ("publico/a/transacao_be_publico_2025_05_01.csv", "reenvio/transacao_be_publico_2025_05_01.csv"):
        recs += [(path, 1, "01/05/2025", "7h", None, "Ônibus", "100", "1", None, t), (path, 2, "01/05/2025", "8h", None, "BRT", "200", "2", None, t)]
    recs.append(recs[0])  # a repeated landing of one line does not change the content
    recs += [("publico/a/transacao_be_publico_2025_05_02.csv", 1, "02/05/2025", "7h", None, "Ônibus", "1", "1", None, t)]
    recs += [("reenvio/transacao_be_publico_2025_05_02.csv", 1, "02/05/2025", "7h", None, "Ônibus", "1", "2", None, t)]
    got = {r.file_name: (r.copies, r.same_lines, r.lines) for r in taps.redelivered_files(files, spark.createDataFrame(recs, cols)).collect()}
    assert got == {
        "transacao_be_publico_2025_05_01.csv": (2, True, 2),
        "transacao_be_publico_2025_05_02.csv": (2, False, 1),
    }


def test_stale_running_loads_and_status(spark):
    cols = "source_path string, attempt int, started_at timestamp, finished_at timestamp, status string, rows_read long, message string"
    d = dt.datetime
    # A load log made up for the test: a stuck first attempt written twice, then a later success.
    log = spark.createDataFrame(
        [
            ("f1", 1, d(2025, 5, 1, 0), None, "running", None, None),
            ("f1", 1, d(2025, 5, 1, 0), None, "running", None, None),
            ("f1", 2, d(2025, 5, 1, 1), d(2025, 5, 1, 2), "ok", 10, None),
            ("f2", 1, d(2025, 5, 1, 9), None, "running", None, None),
            ("f3", 1, d(2025, 5, 1, 3), d(2025, 5, 1, 12), "failed", None, "boom"),
        ],
        cols,
    )
    stale = {(r.source_path, r.attempt): (r.hours_running, r.superseded) for r in operations.stale_running_loads(log).collect()}
    assert stale == {("f1", 1): (12.0, True)}
    status = {r.source_path: (r.attempt, r.attempts, r.status) for r in operations.current_load_status(operations.log_entries(log)).collect()}
    assert status == {"f1": (2, 2, "ok"), "f2": (1, 1, "running"), "f3": (1, 1, "failed")}
    resume = {r.source_path: r.next_attempt for r in operations.interrupted_loads(log).collect()}
    assert resume == {"f2": 2, "f3": 2}


def test_distinct_cards_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r[0]: (r.cards, r.lines) for r in jobs.distinct_cards_by_day_approx(spark, folder).collect()}
    area = LandingArea(spark, folder)
    lines = area.taps.filter(F.col("cartao").isNotNull()).select(
        "source_path", "line_no", "cartao", taps.tap_date().alias("d")
    ).filter(F.col("d").isNotNull()).distinct()
    exact = {r.d: (r.cards, r.lines) for r in lines.groupBy("d").agg(F.count_distinct("cartao").alias("cards"), F.count("*").alias("lines")).collect()}
    assert approx.keys() == exact.keys()
    for day, (cards, n) in exact.items():
        assert approx[day][1] == n
        assert abs(approx[day][0] - cards) <= 0.05 * cards


def test_modal_spelling_groups_counts_every_line(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    groups = jobs.modal_spelling_groups(spark, folder)
    area = LandingArea(spark, folder)
    n = area.taps.filter(F.col("operadora").isNotNull()).select("source_path", "line_no", "operadora").distinct().count()
    assert groups.agg(F.sum("lines")).first()[0] == n
    assert groups.select("folded").distinct().count() == groups.count()
