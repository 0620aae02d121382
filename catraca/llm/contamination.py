"""Benchmark items in training text: rare n-gram seeds, then local alignment.

A test item that leaked is often edited. Its rarer word n-grams still mark where it may stand; there the document's words
are aligned with the item's by the Smith-Waterman recurrence, which allows for changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.llm.words import in_slices, plain_word_hashes, texts

GRAM = 3
#: Share of an item's n-grams, the rarest ones, that serve as seeds.
RARE = 0.75
MATCH, MISMATCH, GAP = 1, -1, -1
SCHEMA = "doc_id long, item_id long, score double, first_word long, end_word long"


def _grams(words: np.ndarray) -> np.ndarray:
    """A hash of each run of words; a shorter text is one run."""
    size = min(GRAM, len(words))
    runs = len(words) - size + 1 if size else 0
    mixed = np.zeros(runs, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + runs]
    return mixed


@dataclass
class _Items:
    """A block of items: their words, and all their n-grams sorted, with item and place."""

    ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], words: list[np.ndarray]) -> _Items:
        found = [_grams(x) for x in words]
        grams = np.concatenate(found)
        order = np.argsort(grams, kind="stable")
        item = np.repeat(np.arange(len(ids)), [len(x) for x in found])
        place = np.concatenate([np.arange(len(x)) for x in found])
        return cls(ids, words, grams[order], item[order], place[order])

    def seeds(self, documents: np.ndarray) -> _Items:
        """Only the rarest n-grams of each item, by the number of documents that hold them; ties stay together."""
        order = np.lexsort((documents, self.item))
        item, counts = self.item[order], documents[order]
        first = np.searchsorted(item, np.arange(len(self.ids)))
        size = np.diff(np.append(first, len(item)))
        last = counts[np.minimum(first + np.maximum(1, np.ceil(RARE * size)).astype(int) - 1, len(counts) - 1)]
        kept = documents <= last[self.item]
        return _Items(self.ids, self.words, self.grams[kept], self.item[kept], self.place[kept])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the document, and entries of this table, that have the same n-gram."""
        grams = _grams(words)
        low, high = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        at = np.nonzero(high > low)[0]
        sizes = (high - low)[at]
        entry = np.repeat(low[at] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        return np.repeat(at, sizes), entry


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment score of two word sequences, and the words of ``text`` it spans.

    One row of the recurrence for each word of the item; gaps along a row come from a running maximum.
    """
    width = len(text) + 1
    steps = np.arange(width) * -GAP
    row, begin = np.zeros(width, np.int64), np.arange(width)
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = row[1:] + GAP
        into = np.append(0, np.maximum(0, np.maximum(diagonal, above)))
        start = np.append(0, np.where(into[1:] == 0, np.arange(1, width), np.where(diagonal >= above, begin[:-1], begin[1:])))
        level = into + steps
        source = np.maximum.accumulate(np.where(level == np.maximum.accumulate(level), np.arange(width), 0))
        row, begin = level[source] - steps, start[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = int(row[at]), int(begin[at]), at
    return best


def _count(items: _Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(items.grams), np.int64)
        for batch in in_slices(batches):
            for text in texts(batch, "text"):
                counts[np.unique(items.hits(plain_word_hashes(text))[1])] += 1
        at = np.nonzero(counts)[0]
        yield pa.record_batch({"entry": at, "documents": counts[at]})

    return run


def _search(items: _Items, least: float, short: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def places(words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        at, entry = items.hits(words)
        item = items.item[entry]
        order = np.lexsort((at, item))
        at, item, place = at[order], item[order], items.place[entry[order]]
        size = np.array([len(items.words[i]) for i in item])
        cuts = np.nonzero((np.diff(item) != 0) | (np.diff(at) > 2 * size[1:]))[0] + 1
        best: dict[int, tuple[float, int, int]] = {}
        for group in np.split(np.arange(len(at)), cuts) if len(at) else []:
            i = int(item[group[0]])
            seeds = len(np.unique(place[group]))
            if seeds < min(2, len(items.words[i]) - GRAM + 1):
                continue
            length = len(items.words[i])
            first = max(0, int(at[group[0]]) - length)
            score, a, b = align(items.words[i], words[first : int(at[group[-1]]) + GRAM + length])
            if score >= (least if length >= short else 1) * MATCH * length and (i not in best or score / length > best[i][0]):
                best[i] = (score / MATCH / length, first + a, first + b)
        for i, (score, a, b) in best.items():
            yield items.ids[i], score, a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [(d, *x) for d, text in zip(batch.column("doc_id").to_pylist(), texts(batch, "text")) for x in places(plain_word_hashes(text))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, short_words: int = 8, block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) for each document of ``docs`` (doc_id, text) that holds an item of
    ``benchmark`` (item_id, text), edited or not; other columns are ignored.

    ``score`` is the alignment's share of a full match, ``least`` or more; the best place in a document counts. An edited item of fewer than
    ``short_words`` words can't be told from chance, so these must stand there word for word; one or two words count only as a whole text. Items without
    words are found nowhere. Repeated items are each reported. The items
    are taken in blocks of ``block_items``, so a benchmark of any size is searched for in all documents. An empty table on either
    side gives no rows; a null or empty text holds no item.
    """
    docs, spark = docs.select("doc_id", "text"), docs.sparkSession
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").orderBy("item_id", "text")
    found, ids, words = spark.createDataFrame([], SCHEMA), [], []

    def search() -> DataFrame:
        items = _Items.of(ids, words)
        counts = np.zeros(len(items.grams), np.int64)
        held = spark.sparkContext.broadcast(items)
        for row in docs.select("text").mapInArrow(lambda x: _count(held.value)(x), "entry long, documents long").groupBy("entry").agg(F.sum("documents").alias("n")).toLocalIterator():
            counts[row.entry] = row.n
        seeds = spark.sparkContext.broadcast(items.seeds(counts))
        return docs.mapInArrow(lambda x: _search(seeds.value, least, short_words)(x), SCHEMA)

    for row in rows.toLocalIterator():
        hashes = plain_word_hashes(row.text.encode())
        if len(hashes):
            ids.append(row.item_id)
            words.append(hashes)
        if len(ids) == block_items:
            found, ids, words = found.union(search()), [], []
    return found.union(search()) if ids else found
