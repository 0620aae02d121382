"""The operators applied to the tables of a folder, each over its whole table with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catraca.lineage import scratch_path
from catraca.llm import contamination, credentials, exact_copies, fill_in_middle, filter_audit, jaccard, languages, mixing, token_shards, toxicity, vectors


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its number of distinct four-word shingles and its component of near copies (85 %)."""
    return jaccard.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding with its number of neighbours at a cosine of 0.95 or more, its component, and whether it stays."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), similarity=0.95)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents written as token shards and read back: position, length and checksum of each one's ids."""
    path = scratch_path(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_shards.write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path, file, end_id=1)
    return token_shards.token_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the number of its secrets by strong kind, a digest of their places, and all places."""
    found = credentials.find_credentials(spark.read.parquet(f"{folder}/documents.parquet"))
    strong = ", ".join(f"'{x}'" for x in credentials.STRONG)
    places = lambda rows: f"array_join(transform({rows}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, x -> x.kind = '{x}')) as long)").alias(f"n_{x}") for x in credentials.STRONG),
        F.sha2(F.expr(places(f"filter(found, x -> x.kind in ({strong}))")), 256).alias("base_sha256"),
        F.expr(places("found")).alias("spans"),
    )


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents, by checksum, is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = languages.predict_language(docs, languages.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; labels of a fifth of the documents, by checksum, are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").cast("int").alias("label"))
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and benchmark item it holds, edited or not, with the alignment's score and place."""
    return contamination.find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


#: Share of all tokens that text of either quality should have in the training mix.
MIX = {"good": 0.95, "poor": 0.05}


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents, good or poor."""
    kind = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", kind.alias("label"))


def mixing_rates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be taken so that good and poor text have their target shares."""
    found = mixing.mixing_rates(spark.read.parquet(f"{folder}/documents.parquet"), quality_labels(spark, folder), MIX)
    return found.select("doc_id", "tokens", *(F.col("posteriors")[i].alias(f"p_{d}") for i, d in enumerate(MIX)), "rate")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cuts and form in fill-in-the-middle order, with digests of the new text and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of its exact copies, white space aside, and how many they are."""
    found = exact_copies.exact_copies(spark, f"{folder}/documents.parquet", scratch_path(spark))
    return found.withColumnRenamed("digest", "text_sha256")


def filter_audit_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each language, for every order of the filters."""
    return filter_audit.audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
