"""Copies of rows are removed as ``distinct`` does it, without comparing rows that have none in full."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import functions as F

from catraca.operators.copies import distinct_lines, distinct_rows, split_copies, split_numbered_copies
from catraca.operators.daily import drop_incomplete, line_fields
from catraca.operators.taps import watermarked_hourly_totals
from catraca.schema import TAP_RECORDS


def test_only_rows_with_copies_are_compared_in_full(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("file"), F.col("id") % 5)).alias("path"), F.when(F.col("id") % 11 > 0, F.col("id")).alias("line"))
    again = rows.filter("line % 100 = 3")
    rows = rows.unionByName(again).unionByName(again)
    assert Counter(distinct_rows(rows).collect()) == Counter(rows.distinct().collect())

    alone, others = split_copies(rows, ["path", "line"])
    assert alone.count() + others.count() == rows.count()
    assert alone.join(again, ["path", "line"], "left_semi").count() == 0
    # Rows without a line number, a few hundred, are copies too.
    assert others.count() < 4 * again.count() + rows.filter("line is null").count()


def test_hashes_are_counted_in_a_set_number_of_partitions(spark):
    # Partitions that Spark may merge by size hold millions of hashes each, which take gigabytes to count.
    alone, _ = split_copies(spark.range(100).toDF("line"))
    plan = alone._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_copies_of_lines_are_found_by_number(spark):
    # Made-up lines: some land two, three, four or five times, some have no number, one a negative one, and a few differ in their text only.
    rows = spark.range(-1, 20_000).select(F.concat(F.lit("file"), F.col("id") % 3).alias("source_path"), F.when(F.col("id") % 997 > 0, F.col("id")).alias("line_no"), F.lit("x").alias("text"))
    times = F.when(F.col("line_no") % 500 < 4, F.col("line_no") % 500 + 2).when(F.col("line_no") == -1, 2).otherwise(1).cast("int")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).withColumn("text", F.when(F.col("line_no") % 1000 == 1, F.col("copy").cast("string")).otherwise(F.col("text"))).drop("copy")
    assert Counter(distinct_lines(rows).collect()) == Counter(rows.distinct().collect())

    alone, others = split_numbered_copies(rows, "source_path", "line_no")
    assert alone.count() + others.count() == rows.count()
    assert alone.filter("line_no is not null").groupBy("source_path", "line_no").count().filter("count > 1").isEmpty()
    assert others.count() < rows.count() / 3


def test_tap_lines_are_counted_in_blocks(spark):
    # A hash for each line would take a task's memory in step with the table.
    plan = line_fields(spark.createDataFrame([], TAP_RECORDS))._jdf.queryExecution().executedPlan().toString()
    assert "bit_xor" in plan and "REPARTITION_BY_NUM" not in plan


def _noted(folder):
    """A step for ``mapInArrow`` that leaves one file in ``folder`` for each row it passes on."""

    def noted(batches):
        for batch in batches:
            for _ in range(batch.num_rows):
                open(os.path.join(folder, uuid4().hex), "w").close()
            yield batch

    return noted


def test_lines_are_read_once_for_their_watermark(spark, scratch_dir):
    rows = [("a", 1, date(2025, 5, 1), 7, "metro", 2.0, datetime(2025, 5, 2)), ("a", 2, date(2025, 5, 9), 7, "metro", 3.0, datetime(2025, 5, 10)), ("b", 1, date(2025, 5, 1), 7, "metro", 4.0, datetime(2025, 5, 11))]
    schema = "source_path string, line_no long, data_referencia date, hora_dia int, modal string, quantity double, loaded_at timestamp"

    found = watermarked_hourly_totals(spark.createDataFrame(rows, schema).mapInArrow(_noted(scratch_dir), schema))
    assert sorted(map(tuple, found.collect())) == [(date(2025, 5, 1), 7, "metro", 2.0, 1), (date(2025, 5, 9), 7, "metro", 3.0, 0)]
    assert len(os.listdir(scratch_dir)) == len(rows)


def test_facts_are_computed_once_to_drop_incomplete_ones(spark, scratch_dir):
    day = date(2025, 5, 1)
    rows = [(day, 7, "metro", 2.0), (day, None, "metro", 3.0), (None, 7, "metro", 4.0), (day, 8, "metro", None)]
    schema = "data_referencia date, hora_dia int, modal string, total_validacoes double"
    found = drop_incomplete(spark.createDataFrame(rows, schema).mapInArrow(_noted(scratch_dir), schema))
    assert [tuple(r) for r in found.collect()] == rows[:1]
    assert len(os.listdir(scratch_dir)) == len(rows)
    without_hours = spark.createDataFrame([(day, None, "metro", 3.0)], schema)
    assert drop_incomplete(without_hours).count() == 1
