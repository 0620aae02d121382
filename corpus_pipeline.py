"""A training corpus from raw documents, in stages that each write what the next one reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage, scratch_path
from catraca.llm import contamination, jaccard, languages, mixing, token_shards
from catraca.llm.queries import MIX, quality_labels


def _without(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text isn't among ``texts``, given as hashes: what is judged is a text, whatever doc_id its rows have."""
    return docs.join(texts.toDF("_text").distinct(), F.xxhash64("text") == F.col("_text"), "left_anti").select(docs.columns)


def _by_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the text's hash for a doc_id."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in a known language; profiles come from those that name theirs.

    A text without letters goes, and so does one that is less than half as like its nearest language as every document that
    names that language rightly. Rows without a doc_id and repeated ones are judged by their text; an empty table stays empty.
    """
    found = cut_lineage(languages.predict_language(_by_text(docs), languages.learn_profiles(docs)).dropDuplicates(["doc_id"]))
    named = docs.select(F.xxhash64("text").alias("doc_id"), F.col("lang").alias("lang_pred")).distinct()
    least = named.join(found, ["doc_id", "lang_pred"]).groupBy("lang_pred").agg(F.min("score").alias("least"))
    unknown = (F.col("lang_pred") == languages.UNKNOWN) | (F.col("score") < F.col("least") / 2)
    return _without(docs, found.join(least, "lang_pred", "left").where(unknown).select("doc_id"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, Jaccard similarity of 0.8 or more.

    The lowest doc_id stays. Rows are judged one by one, so a doc_id that several rows have loses only those that are copies, and of equal
    rows one stays. Texts without words, nulls included, are nobody's copies. An empty table stays empty.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = jaccard.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    placed = cut_lineage(rows.select("_row", "doc_id").join(found.select(F.col("doc_id").alias("_row"), "component_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first")
    firsts = cut_lineage(placed.groupBy("component_id").agg(first))
    gone = cut_lineage(placed.join(firsts, "component_id").where("_row <> first").select("_row"))
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, edited or not.

    Rows without a doc_id and repeated ones are judged by their text; an empty table stays empty.
    """
    found = contamination.find_contamination(_by_text(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its mixing rate says; a fraction counts as a chance, drawn from a hash of doc_id.

    Documents that share a doc_id, and those without one, have their mean rate and one chance in common.
    """
    rates = mixing.mixing_rates(docs, quality_labels(spark, folder), MIX).groupBy(F.col("doc_id").alias("of")).agg(F.avg("rate").alias("rate"))
    chance = F.pmod(F.xxhash64(F.lit("mix"), "of"), F.lit(1 << 30)) / (1 << 30)
    times = rates.select("of", F.floor(F.col("rate") + chance).cast("int").alias("times")).where("times > 0")
    repeated = docs.join(times, F.col("doc_id").eqNullSafe(F.col("of"))).withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus as token shards, read back as one row a document: its ids' place, number and checksum.

    A null text is an empty one. Repeated rows, and rows without a doc_id, have one entry each; an empty table has none.
    """
    path = scratch_path(spark)
    token_shards.write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_shards.token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
