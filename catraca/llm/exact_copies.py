"""Exact duplicates in a folder of documents that keeps growing, found by streams that remember every text seen.

Two streams run over what has arrived since the last call. The first reads each new text once and writes its fingerprint: a digest of the
text without white space, the text's length, its doc_id, and its place (file and row). The second keeps, for each digest, the number of
documents and the doc_id and place of the best one, in a RocksDB state store on the executors' disks. That state has no watermark and never
expires, so a copy is found however late it comes. Executors count equal digests before they send them, so a text with very many copies is
no hot key.

Equal digests are only hits. The bytes of each hit are compared with those of the text at the remembered place, and texts that differ after all
are told apart.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.streaming.state import catch_up, watch

_SPACE = r"[\x20\x09-\x0D]+"


def sha256(text: Column) -> Column:
    """The lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def _with_places(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document's text without white space, with its fingerprint."""
    whole = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select("doc_id", place.alias("place"), F.length(whole).cast("long").alias("letters"), F.regexp_replace(whole, F.lit(_SPACE), F.lit("")).alias("text"))
    return rows.withColumn("digest", digest(F.col("text")))


def _best() -> Column:
    """Of several documents the longest, then the one with the smallest doc_id, then the first; one without a doc_id comes last."""
    return F.min(F.struct((-F.col("letters")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), "doc_id", "place")).alias("best")


def remember_texts(spark: SparkSession, source: str, memory: str, digest: Callable[[Column], Column] = sha256, files_at_once: int | None = None) -> None:
    """Take in the documents that have arrived in ``source`` (Parquet: doc_id, text) since the last call with this ``memory`` folder.

    A call that was broken off is finished by the next one, and counts no document twice. ``files_at_once`` bounds the files of one step, for a
    large backlog.
    """
    fields = spark.read.parquet(source).select("doc_id", "text").schema
    reader = spark.readStream.schema(fields)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    prints = _with_places(watch(reader, source), digest).drop("text")
    seen, groups = os.path.join(memory, "fingerprints"), os.path.join(memory, "groups")
    catch_up(spark, prints.writeStream.format("parquet").option("path", seen).option("checkpointLocation", os.path.join(memory, "_fingerprints")))

    def store(batch: DataFrame, number: int) -> None:
        # A step that is repeated after a stop writes over its own output.
        batch.write.mode("overwrite").parquet(os.path.join(groups, f"step={number}"))

    counted = spark.readStream.schema(prints.schema).parquet(seen).groupBy("digest").agg(F.count("*").alias("size"), _best())
    catch_up(spark, counted.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", os.path.join(memory, "_groups")))


def _unlike(hits: DataFrame) -> DataFrame:
    """The hits whose bytes aren't those of the text at the place remembered for their digest."""
    first = hits.where("place = best.place").select("digest", F.col("text").alias("remembered"))
    return hits.where("place <> best.place").join(first, "digest").where("text <> remembered").drop("remembered", "best")


def exact_copies(spark: SparkSession, source: str, memory: str, digest: Callable[[Column], Column] = sha256, files_at_once: int | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every document of ``source`` (Parquet: doc_id, text, other columns ignored).

    Documents are copies when their texts are equal without white space (blank, tab, line feed, vertical tab, form feed, carriage return); a null
    text counts as empty, and empty texts are copies of each other. Of each group the document with the longest text stays, then the smallest
    doc_id, then, of rows that repeat a doc_id, the first; ``keep_id`` is its doc_id. Rows without a doc_id are judged like others and stay only
    if no other row of the group is as long. An empty table gives no rows. ``memory`` is a shared folder of this source's own that carries what was seen from call to call: see
    :func:`remember_texts`.
    """
    remember_texts(spark, source, memory, digest, files_at_once)
    prints = spark.read.parquet(os.path.join(memory, "fingerprints"))
    steps = spark.read.schema(f"digest string, size long, best {_best_type(prints)}, step long").parquet(os.path.join(memory, "groups"))
    # A digest's count only grows, so its largest one is the latest.
    groups = cut_lineage(steps.groupBy("digest").agg(F.max(F.struct("size", "best")).alias("last")).select("digest", "last.*"))

    texts = _with_places(spark.read.parquet(source), digest)
    hits = cut_lineage(texts.join(groups.where("size > 1").select("digest", "best"), "digest"))
    unlike = cut_lineage(_unlike(hits))
    own = unlike.groupBy("digest", "text").agg(F.count("*").alias("own_size"), _best())
    own = cut_lineage(unlike.join(own.withColumnRenamed("best", "own"), ["digest", "text"]).select("place", "own", "own_size"))
    groups = groups.join(unlike.groupBy("digest").agg(F.count("*").alias("others")), "digest", "left")

    judged = prints.join(cut_lineage(groups), "digest").join(own, "place", "left").withColumn("stays", F.coalesce("own", "best"))
    size = F.coalesce("own_size", F.col("size") - F.coalesce("others", F.lit(0)))
    return judged.select("doc_id", F.col("stays.doc_id").alias("keep_id"), size.alias("group_size"), (F.col("place") == F.col("stays.place")).alias("kept"), "digest")


def _best_type(prints: DataFrame) -> str:
    return prints.select(_best()).schema["best"].dataType.simpleString()
