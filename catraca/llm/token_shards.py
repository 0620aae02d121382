"""Tokenised documents in shards that stay compressed and searchable.

A shard holds the token ids of consecutive documents as a wavelet matrix: one plane of bits for each bit of an id,
highest first, where each plane is ordered by the bits above it. Counts of ones at regular steps give rank and select,
so a token can be read, counted or located without decoding the shard.
Each shard is a Parquet file of its own with one row: documents, lengths, planes, their ones' counts and their zeros.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catraca.llm.words import arrow_rows, in_slices, list_column

#: Bits between two stored counts of ones.
STEP = 4096
#: Words a worker remembers the ids of.
_REMEMBERED = 1_000_000
SCHEMA = "part int, shard int, tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ones array<binary>, zeros array<long>"


class WaveletMatrix:
    """A sequence of token ids with access, count and positions on bit planes."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes], zeros: list[int]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ones = [np.frombuffer(x, np.uint32) for x in ones]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones, zeros = [], [], []
        for shift in range(bits - 1, -1, -1):
            bit = (ids & ids.dtype.type(1 << shift)) != 0
            plane = np.packbits(bit)
            full = np.bitwise_count(plane[: len(plane) // (STEP // 8) * (STEP // 8)]).reshape(-1, STEP // 8).sum(axis=1)
            planes.append(plane.tobytes())
            ones.append(np.cumsum([0, *full], dtype=np.uint32).tobytes())
            low = ids[~bit]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bit]])
        return cls(len(ids), planes, ones, zeros)

    def _rank(self, level: int, end: int) -> int:
        """Ones before ``end``."""
        plane, block = self.planes[level], end // STEP
        count = int(self.ones[level][block]) + int(np.bitwise_count(plane[block * STEP // 8 : end // 8]).sum(dtype=np.int64))
        return count + (int(plane[end // 8]) >> (8 - end % 8)).bit_count() if end % 8 else count

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of this value, by bisection on rank."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> (7 - at % 8) & 1, self._rank(level, at)
            value = value << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences from ``start`` to ``end`` stand below the last plane."""
        for level in range(len(self.planes)):
            before, upto = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + before, self.zeros[level] + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first if token < 1 << len(self.planes) else 0

    def positions(self, token: int) -> list[int]:
        """All positions of a token, in order."""
        if token >= 1 << len(self.planes):
            return []
        found = []
        for at in range(*self._range(token, 0, self.size)):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - self.zeros[level] if bit else at)
            found.append(at)
        return found

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing one plane's order after another."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[: self.zeros[level]]
            above[bit] = ids[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


@cache
def _encoder(file: str, kind: type) -> Callable[[list[str]], list[bytes]]:
    """Ids of each text by a ``tokenizers`` file, as bytes.

    The file's model must drop white space and split at it, and between letters and punctuation, so each piece has the
    ids it has alone. A worker then encodes each distinct word once; texts with rare control characters, on which
    Python and the library disagree about white space, are encoded whole.
    """
    from tokenizers import Tokenizer

    model, width = Tokenizer.from_file(file), kind().itemsize
    known: dict[str, bytes] = {}
    suffix = getattr(model.model, "end_of_word_suffix", None) or ""
    size = np.array([len((model.id_to_token(i) or "").removesuffix(suffix)) for i in range(model.get_vocab_size())])  # in bytes

    def plain(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, kind).tobytes() for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> None:
        """Many words as one text, told apart by their tokens' sizes; words that the library may change, and any where sizes don't fit, alone."""
        same = {x for x in words if x.isascii() or (x == x.lower() and is_normalized("NFC", x))}
        alone, words = [x for x in words if x not in same], list(same)
        for start in range(0, len(words), 20_000):
            some = words[start : start + 20_000]
            ids = np.array(model.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, kind)
            wanted, upto = np.cumsum([len(x.encode()) for x in some]), np.append(0, np.cumsum(size[ids]))
            ends = np.searchsorted(upto, wanted)
            if upto[-1] != wanted[-1] or (upto[ends] != wanted).any():
                alone += some
                continue
            ends, joined = ends * width, ids.tobytes()
            known.update((w, joined[a:b]) for w, a, b in zip(some, [0, *ends.tolist()], ends.tolist()))
        known.update(zip(alone, plain(alone)))

    def learn(words: set[str]) -> None:
        parts = {x: (stem, x[len(stem) :]) for x in words if (stem := x.rstrip(".,;:!?")) != x and stem.isalpha()}
        encode_words(list((words - parts.keys()).union(*parts.values()) - known.keys()))
        known.update((x, known[a] + known[b]) for x, (a, b) in parts.items())

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > _REMEMBERED:
            known.clear()
        whole = [i for i, text in enumerate(texts) if any(x in text for x in "\x1c\x1d\x1e\x1f")]
        # The library lower-cases too; doing it first leaves fewer distinct words.
        lower = [x.lower() if x.isascii() or (is_normalized("NFC", x) and "Σ" not in x and "İ" not in x) else x for x in texts]
        for i in whole:
            lower[i] = ""
        words = pc.utf8_split_whitespace(pa.array(lower, pa.large_string()))
        pieces = words.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        coded = list(map(known.get, distinct))
        if missing := [i for i, x in enumerate(coded) if x is None]:
            learn({distinct[i] for i in missing})
            for i in missing:
                coded[i] = known[distinct[i]]
        joined = pa.array(coded, pa.large_binary()).take(pieces.indices)
        _, ends, ids = joined.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        found = [ids[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]
        for i, alone in zip(whole, plain([texts[i] for i in whole])):
            found[i] = alone
        return found

    return encode


def _write(file: str, end_id: int, shard_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        size = max(Tokenizer.from_file(file).get_vocab_size(), end_id + 1)
        bits = (size - 1).bit_length()
        kind = np.uint16 if bits <= 16 else np.uint32
        encode, end = _encoder(file, kind), kind(end_id).tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), kind)
            made = WaveletMatrix.of(ids, bits)
            one = lambda x, t: pa.array([x], t)
            return pa.RecordBatch.from_arrays(
                [one(part, pa.int32()), one(shard, pa.int32()), one(len(ids), pa.int64()), one(doc_ids, pa.list_(pa.int64())), one([len(x) // kind().itemsize for x in texts], pa.list_(pa.int64())), one([x.tobytes() for x in made.planes], pa.list_(pa.binary())), one([x.tobytes() for x in made.ones], pa.list_(pa.binary())), one(made.zeros, pa.list_(pa.int64()))],
                names=["part", "shard", "tokens", "doc_ids", "lengths", "planes", "ones", "zeros"],
            )

        for batch in in_slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode([x or "" for x in batch.column("text").to_pylist()])):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // kind().itemsize
                if held >= shard_tokens:
                    yield row()
                    doc_ids, texts, held, shard = [], [], 0, shard + 1
        if doc_ids:
            yield row()

    return run


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 1 << 21) -> None:
    """Encode ``docs`` (doc_id, text, other columns ignored) into shards under ``path``, in ascending doc_id order.

    Each document's ids are followed by ``end_id``. A shard closes with the document that fills ``shard_tokens``. A null
    text counts as empty; rows without a doc_id come first; rows that repeat one stand together, by text. An empty
    table leaves a folder without shards. ``tokenizer_file`` must be readable on every executor.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with arrow_rows(docs.sparkSession, 1000):
        shards = ordered.mapInArrow(_write(tokenizer_file, end_id, shard_tokens), SCHEMA)
        shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 1):
        row = batch.to_pylist()[0]
        ids = WaveletMatrix(row["tokens"], row["planes"], row["ones"], row["zeros"]).decode()
        ends = np.cumsum(row["lengths"])
        for first in range(0, len(ends), 1000):
            last = min(first + 1000, len(ends))
            cuts = [0 if first == 0 else ends[first - 1], *ends[first:last]]
            each = [ids[a:b].astype(np.int32) for a, b in zip(cuts, cuts[1:])]
            same = [pa.array([row[x]] * (last - first), pa.int32()) for x in ("part", "shard")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(cuts[:-1], pa.int64()), pa.array(row["doc_ids"][first:last], pa.int64()), list_column(each, pa.int32())], names=["part", "shard", "offset", "doc_id", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        ids = batch.column("ids")
        sums = [zlib.crc32(x.values.to_numpy().astype("<u4")) for x in ids]
        kept = [batch.column(x) for x in ("part", "shard", "offset", "doc_id")]
        yield pa.RecordBatch.from_arrays([*kept, ids.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())], names=["part", "shard", "offset", "doc_id", "n_tokens", "ids_crc32"])


def _with_start(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """``offset`` in the shard turned into ``start``, the ids of all documents before. No window holds more than the shards of one part, or one row a part."""
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("base"))
    starts = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("more")).join(parts, "part")
    return rows.join(starts, ["part", "shard"]).withColumn("start", F.col("base") + F.col("more") + F.col("offset")).drop("part", "shard", "offset", "base", "more")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids, start) of every document in the shards under ``path``."""
    shards = spark.read.schema(SCHEMA).parquet(path)
    rows = shards.mapInArrow(_read, "part int, shard int, offset long, doc_id long, ids array<int>")
    return _with_start(rows, shards.select("part", "shard", "tokens"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32, start) of every document, decoded from the shards under ``path``.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    rows = shards.mapInArrow(_digest, "part int, shard int, offset long, doc_id long, n_tokens long, ids_crc32 long")
    return _with_start(rows, shards.select("part", "shard", "tokens"))
