"""Near-duplicate embeddings: an epsilon grid order join on cosine similarity.

On unit vectors a cosine of at least ``similarity`` is a distance of at most epsilon. Vectors are sorted by
their grid cells of width epsilon on the leading principal axes and cut into blocks. Two blocks are
joined only if their bounding boxes come within epsilon of each other; inside a task both are halved
again and again, and halves that are provably too far apart are skipped. What remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.llm.components import connected_components
from catraca.llm.words import arrow_rows, in_slices, list_column

#: Vectors of a piece that is compared without halving it further.
_PIECE = 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as unit rows in double precision; shorter ones are padded with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that the squares of very large or small values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, rows: int, axes: int, width: int) -> np.ndarray:
    """Leading principal axes of a fixed sample of at most ``rows`` vectors. They steer the speed, not the result."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").toArrow()
    unit = np.concatenate([_matrix(x, width) for x in sample.column(0).chunks if len(x)])
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :axes]


def _cells(axes: np.ndarray, epsilon: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            cells = np.floor(_matrix(batch.column("embedding"), len(axes)) @ axes / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(list(cells), pa.int32())], names=[*batch.schema.names, "cells"])

    return run


def _blocks(axes: np.ndarray, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of at most ``size`` sorted vectors, each with its bounding box on the leading axes."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        unit = _matrix(rows.column("embedding").combine_chunks(), len(axes))
        at, ids = unit @ axes, rows.column("vec_id").to_numpy()
        box = [list_column([x], pa.float64()) for x in (at.min(axis=0), at.max(axis=0))]
        whole = [pa.array([x.tobytes()]) for x in (ids, rows.column("copies").to_numpy(), unit)]
        return pa.RecordBatch.from_arrays([pa.array(ids[:1]), *box, *whole], names=["block", "low", "high", "ids", "copies", "unit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in in_slices(batches, size):
            room = size - sum(x.num_rows for x in held)
            held.append(batch.slice(0, room))
            if batch.num_rows >= room:
                yield block(pa.Table.from_batches(held))
                held = [batch.slice(room)]
        if sum(x.num_rows for x in held):
            yield block(pa.Table.from_batches(held))

    return run


def _near(unit1: np.ndarray, unit2: np.ndarray, at1: np.ndarray, at2: np.ndarray, similarity: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that are similar enough, piece by piece."""
    open_ = [(0, len(unit1), 0, len(unit2))]
    while open_:
        a, b, c, d = open_.pop()
        gap = np.maximum(0, np.maximum(at1[a:b].min(axis=0) - at2[c:d].max(axis=0), at2[c:d].min(axis=0) - at1[a:b].max(axis=0)))
        if gap @ gap > epsilon * epsilon + 1e-9:
            continue
        if max(b - a, d - c) <= _PIECE:
            one, two = np.nonzero(unit1[a:b] @ unit2[c:d].T >= similarity)
            if len(one):
                yield one + a, two + c
        elif b - a >= d - c:
            open_ += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            open_ += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _join_blocks(axes: np.ndarray, similarity: float, epsilon: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pair of blocks: how many vectors each vector links with, and one that stands for all it is connected to here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["block1"] == row["block2"]
                ids1, ids2 = (np.frombuffer(row[f"ids{i}"], np.int64) for i in (1, 2))
                copies1, copies2 = (np.frombuffer(row[f"copies{i}"], np.int64) for i in (1, 2))
                unit1, unit2 = (np.frombuffer(row[f"unit{i}"]).reshape(-1, len(axes)) for i in (1, 2))
                ids = ids1 if same else np.concatenate([ids1, ids2])
                shift = 0 if same else len(ids1)
                links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for one, two in _near(unit1, unit2, unit1 @ axes, unit2 @ axes, similarity, epsilon):
                    if same:
                        one, two = one[one != two], two[one != two]
                    links += np.bincount(one, copies2[two], len(ids)).astype(np.int64)
                    two = two + shift
                    if not same:
                        links += np.bincount(two, copies1[one], len(ids)).astype(np.int64)
                    one, two = group[one], group[two]
                    while (one != two).any():  # each step moves whole groups into smaller ones
                        into = np.arange(len(ids))
                        np.minimum.at(into, np.maximum(one, two), np.minimum(one, two))
                        group, one, two = into[group], into[one], into[two]
                at = np.nonzero(links)[0]
                yield pa.record_batch({"vec_id": ids[at], "links": links[at], "linked_to": ids[group[at]]})

    return run


def near_vectors(vectors: DataFrame, similarity: float = 0.95, block_rows: int = 4096, axes: int = 12, sample_rows: int = 10_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, other columns ignored).

    Two vectors link when their cosine, in double precision, is at least ``similarity`` (above 0).
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest vec_id
    reachable by links, its own included; ``kept`` marks the vector that stands for its component. A vector
    that is null, empty or zero, or has a null or non-finite component, links with nothing. A vector of
    fewer dimensions counts as padded with zeros. Equal vectors are compared once and counted as often as
    they occur; rows that repeat a vec_id count as vectors of their own. An empty table gives no rows.
    """
    spark, epsilon = vectors.sparkSession, math.sqrt(2 - 2 * similarity)
    usable = "vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    keyed = vectors.select("vec_id", "embedding", F.when(F.expr(usable), F.struct(F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))).alias("key"))
    firsts = cut_lineage(keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = keyed.join(firsts.select("key", F.col("first_id").alias("vec_id"), "copies"), ["key", "vec_id"]).dropDuplicates(["key", "vec_id"])
    distinct = cut_lineage(distinct.select("vec_id", "copies", "embedding"))
    rows, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()

    own = keyed.select("vec_id", "key")
    if not rows:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    basis = _principal_axes(distinct, sample_rows, min(axes, width), width)
    schema = f"vec_id long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, cells array<int>"
    placed = distinct.mapInArrow(_cells(basis, epsilon), schema)
    placed = placed.repartitionByRange(math.ceil(rows / block_rows), "cells", "vec_id").sortWithinPartitions("cells", "vec_id")
    with arrow_rows(spark, 4096):
        blocks = cut_lineage(placed.mapInArrow(_blocks(basis, block_rows), "block long, low array<double>, high array<double>, ids binary, copies binary, unit binary"))

    # Blocks meet on the cells of the first axis, then by the distance of their boxes.
    boxes = blocks.select("block", "low", "high")
    cell = lambda x, more: f"cast(floor({x}[0] / {epsilon}) as int) + {more}"
    one = boxes.selectExpr("block block1", "low low1", "high high1", f"explode(sequence({cell('low', 0)}, {cell('high', 0)})) cell")
    two = boxes.selectExpr("block block2", "low low2", "high high2", f"explode(sequence({cell('low', -1)}, {cell('high', 1)})) cell")
    gaps = "zip_with(zip_with(low1, high2, (x, y) -> x - y), zip_with(low2, high1, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D))"
    pairs = one.join(two, "cell").where("block1 <= block2").where(f"aggregate({gaps}, 0D, (s, x) -> s + x * x) <= {epsilon * epsilon + 1e-9}")
    pairs = cut_lineage(pairs.select("block1", "block2").distinct())
    for i in (1, 2):
        pairs = pairs.join(blocks.select(*(F.col(c).alias(f"{c}{i}") for c in ("block", "ids", "copies", "unit"))), f"block{i}")
    with arrow_rows(spark, 4):
        found = cut_lineage(pairs.mapInArrow(_join_blocks(basis, similarity, epsilon), "vec_id long, links long, linked_to long"))

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    firsts = firsts.join(counts, firsts.first_id == counts.vec_id, "left").drop("vec_id").join(components, F.col("first_id") == F.col("node"), "left")
    firsts = firsts.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    result = own.join(firsts, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
