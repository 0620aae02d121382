"""Word and shingle hashes of UTF-8 text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Counters in one row of a partial count table.
_CHUNK = 1 << 16
#: A-Z in lower case, and ASCII punctuation as white space.
_PLAIN = bytes(32 if chr(i) in "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~" else ord(chr(i).lower()) if i < 128 else i for i in range(256))
#: Odd multipliers that give each position of a shingle its own mixing.
_STEP, _POSITION = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word: A-Z lower-cased, split at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text is one run, no words give none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    mixed = np.full(runs, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + words[i : i + runs] * _POSITION
    mixed ^= mixed >> np.uint64(32)
    return mixed * _STEP


def list_column(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=kind))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what one step holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, jobs hand Python at most ``rows`` rows at once: for rows of many megabytes."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def plain_word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word, punctuation left out."""
    words = text.translate(_PLAIN).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def bucket_counts(rows: DataFrame, buckets_of: Callable[[bytes, object], np.ndarray], size: int, kind: type = np.uint32) -> np.ndarray:
    """How often each of ``size`` buckets occurs in all ``rows`` (text, and a second column passed along, if any).

    Each task counts in an array of its own, up to the largest value of ``kind``; the arrays are added piece by piece on
    the executors, and only the sum, of a fixed size, reaches the driver.
    """
    chunk = min(_CHUNK, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in in_slices(batches, 4000):
            more = batch.column(1).to_pylist() if batch.num_columns > 1 else [None] * batch.num_rows
            found = [buckets_of(x, y) for x, y in zip(texts(batch, "text"), more)]
            counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=size)
        if counts.any():
            parts = np.minimum(counts, np.iinfo(kind).max).astype(kind).reshape(-1, chunk)
            yield pa.record_batch({"chunk": pa.array(range(len(parts)), pa.int32()), "counts": pa.array([x.tobytes() for x in parts])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in in_slices(batches, 64):
            for at, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                total[at] = total.get(at, 0) + np.frombuffer(counts, kind).astype(np.int64)
        if total:
            yield pa.record_batch({"chunk": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()])})

    schema = "chunk int, counts binary"
    sums = np.zeros((size // chunk, chunk), np.int64)
    for row in rows.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect():
        sums[row.chunk] = np.frombuffer(row.counts, np.int64)
    return sums.ravel()


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` (doc_id, text) with the label column of at most ``rows`` rows of ``labels`` (doc_id, label); null elsewhere.

    The rows are those with the lowest hashes of doc_id. Their bound makes them safe to broadcast, so no text is shuffled.
    """
    few = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    few = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(few), "doc_id", "left")
