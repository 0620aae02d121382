"""What each quality filter of a chain removes, for every order the filters can be applied in.

Each document is read once and gets one bit for each filter it fails. How many documents share a combination of bits then answers every question about
orders: 32 counts stand for a corpus of any size. Whether an earlier document has the same text can't be seen in the document itself. A left-semi join of the
table with itself, on the text's hash, the exact text and a smaller doc_id, finds those documents; their ids are united with those that fail another filter.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage

#: The filters' names in the order of their bits. REPEATED is the one that looks at other documents.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
_SPACE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failures(text: Column) -> Column:
    """The bits of the filters that a text fails by itself.

    A: fewer than 200 words. B: fewer than half of its words are distinct. C: more than 3 % of its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACE), lambda x: x != "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, f"[^{_CAPITALS}]+", ""))
    fails = [count < 200, 100 * distinct < 50 * count, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]
    bits = F.lit(0)
    for i, fail in enumerate(fails):
        bits = bits + F.when(fail, 1 << i).otherwise(0)
    return bits


def _repeats(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """(doc_id, part, hash) of the documents whose text a smaller doc_id has too; rows that repeat one another count once.

    Only texts whose hash occurs again are compared. Of equal texts the one with the smallest doc_id stands for all
    that a document could be joined with, so a text with very many copies makes no more rows than it has copies.
    """
    again = cut_lineage(prints.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash"))
    copies = cut_lineage(docs.join(again, "hash", "left_semi"))
    first = cut_lineage(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")))
    one, two = copies.alias("one"), first.alias("two")
    same = (F.col("one.hash") == F.col("two.hash")) & (F.col("one.text") == F.col("two.text")) & (F.col("two.first_id") < F.col("one.doc_id"))
    return one.join(two, same, "left_semi").select("doc_id", "part", "hash").distinct()


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, docs, good, toxic): how many documents of a part fail exactly the filters whose bits are in ``fails``.

    ``good`` and ``toxic`` count those that ``labels`` (doc_id, quality, toxic) marks with a 1. See :func:`audit_filters`.
    """
    whole = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), whole.alias("text"), F.xxhash64(whole).alias("hash"))
    own = cut_lineage(rows.select("doc_id", "part", "hash", failures(F.col("text")).alias("fails"), F.lit(1).alias("rows")))
    repeats = _repeats(rows, own).select("doc_id", "part", "hash", F.lit(REPEATED).alias("fails"), F.lit(0).alias("rows"))
    united = own.union(repeats).groupBy("doc_id", "part", "hash").agg(F.bit_or("fails").alias("fails"), F.sum("rows").alias("rows"))
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(x) == 1).cast("int")), F.lit(0)).alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))))
    marked = united.join(marks, "doc_id", "left")
    count = lambda x: F.coalesce(F.sum(F.col("rows") * F.col(x)), F.lit(0)).alias(x)
    return marked.groupBy("part", "fails").agg(F.sum("rows").alias("docs"), count("good"), count("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for every part of ``docs`` (doc_id, text, lang, other columns ignored).

    One row for each language (``part``; a null is the empty string), order of the five filters (``filter_order``), and ``step`` from 1 to 5. Counts of
    documents of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but had gone before), ``unique_fails`` (fail its filter only),
    ``good_lost`` and ``toxic_lost`` (removed by it, with that mark in ``labels``: doc_id, quality, toxic), and ``shapley``: removed by its filter, summed over all orders.
    See :func:`failures` for filters A to D. E removes a document when a smaller doc_id has the identical text, in any part and removed or not. A null text
    is empty. Rows that repeat a doc_id count one by one, but none of them makes another one fail E; a row without a doc_id never fails it. A document without labels, or with nulls there, has no mark.
    Empty ``docs`` give no rows.
    """
    orders = ["".join(x) for x in permutations(FILTERS)]
    rows = failure_counts(docs, labels).withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn("step", F.explode(F.array(*map(F.lit, range(1, len(FILTERS) + 1)))))
    at = [(1 << i, F.instr("filter_order", x)) for i, x in enumerate(FILTERS)]
    own = sum((F.when(place == F.col("step"), bit).otherwise(0) for bit, place in at), F.lit(0))
    before = sum((F.when(place < F.col("step"), bit).otherwise(0) for bit, place in at), F.lit(0))
    rows = rows.withColumns({"fails_it": F.col("fails").bitwiseAND(own) != 0, "gone": F.col("fails").bitwiseAND(before) != 0, "alone": F.col("fails") == own})
    total = lambda what, when, name: F.sum(F.when(F.expr(when), what).otherwise(0)).cast("long").alias(name)
    # Of the orders, one in as many as a document fails filters has this one first among them.
    share = F.col("docs") * len(orders) / F.bit_count("fails")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(F.col("docs"), "not fails_it and not gone", "kept"),
        total(F.col("docs"), "fails_it and not gone", "removed"),
        total(F.col("docs"), "fails_it and gone", "redundant"),
        total(F.col("docs"), "alone", "unique_fails"),
        total(F.col("good"), "fails_it and not gone", "good_lost"),
        total(F.col("toxic"), "fails_it and not gone", "toxic_lost"),
        total(share, "fails_it", "shapley"),
    )
