"""Near-duplicate documents: a grouped prefix join on the Jaccard similarity of word shingles.

Two documents that are similar enough share one of the first few shingles of each, whatever order
all shingles are put in. Here rare shingles come first, so passages that many documents share rarely
make a pair. Documents with one shingle set count once; those with identical prefixes and sizes form one
group, and groups are joined on prefix shingles, filtered by size and position, and only then
expanded to documents and verified.

Thousands of near copies of one text would still give millions of pairs. They are avoided without losing
a link that matters: each shingle's groups are first verified against one of them, and then only pairs
in different components, which alone can change the result, are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from catraca.lineage import cut_lineage
from catraca.llm.components import connected_components
from catraca.llm.words import bucket_counts, in_slices, list_column, shingles, texts

#: Bits of the map of wanted keys, which is broadcast: 2 ** 19 words.
_MAP_BITS = 25


def _rarity(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """For each hash bucket a class from 0 to 31 that rises with the number of documents in it.

    All documents are counted; one task's share of a bucket ends at 255. The table has ``2 ** bits`` bytes at any
    corpus size. In a large corpus each bucket holds many rare shingles, but about equally many: a bucket stands out, by standard deviations, as soon as one of its
    shingles is shared by more documents than their number varies.
    """
    counts = bucket_counts(docs.select("text"), lambda text, _: np.unique(shingles(text, size)) >> np.uint64(64 - bits), 1 << bits, np.uint8)
    usual = max(1.0, np.median(counts))
    above = np.maximum(counts - usual, 0) / np.sqrt(usual)
    return np.minimum(4 * np.log2(1 + above), 31).astype(np.uint8)


def _signatures(size: int, percent: int, bits: int, rarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = rarity.value
        for batch in in_slices(batches):
            counts, keys, prefixes, prefix_keys = [], [], [], []
            for text in texts(batch, "text"):
                found = np.unique(shingles(text, size))
                n = len(found)
                counts.append(n)
                keys.append(xxh3_128_digest(found.tobytes()) if n else None)
                order = (classes[(found >> np.uint64(64 - bits)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (found >> np.uint64(6))
                first = n + percent * -n // 100 + 1 if n else 0  # n - ceil(n * percent / 100) + 1
                prefixes.append(np.sort(np.partition(order, first - 1)[:first] if n else order).astype(np.int64))
                prefix_keys.append(xxh3_64_intdigest(prefixes[-1].tobytes(), n) >> 1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(counts, pa.int64()), "set_key": pa.array(keys, pa.binary()), "group": pa.array(prefix_keys, pa.int64()), "prefix": list_column(prefixes, pa.int64())})

    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [np.unique(shingles(x, size)) for x in texts(batch, "text")]
            odd = [np.packbits(np.bincount((x >> np.uint64(52)).astype(np.int64), minlength=4096) & 1).view(np.int64) for x in found]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array([len(x) for x in found], pa.int64()), "parity": list_column(odd, pa.int64()), "shingles": list_column([x.view(np.int64) for x in found], pa.int64())})

    return run


def _may_match(percent: int, n1: str, pos1: str, n2: str, pos2: str) -> Column:
    """Whether sizes, and positions of a common shingle that is the first one, leave room for the similarity."""
    return F.expr(
        f"100 * least({n1}, {n2}) >= {percent} * greatest({n1}, {n2}) and "
        f"{100 + percent} * (1 + least({n1} - {pos1}, {n2} - {pos2}) - 1) >= {percent} * ({n1} + {n2})"
    )


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, for an exact join to shuffle less.

    A bitmap of the wanted keys' hashes is broadcast. It has at most ``2 ** _MAP_BITS`` bits, however many keys there are; the fuller it is, the
    more rows pass.
    """
    word, bit = f"xxhash64({key}) & {(1 << _MAP_BITS - 6) - 1}", f"shiftleft(1L, cast(shiftright(xxhash64({key}), {_MAP_BITS - 6}) & 63 as int))"
    bitmap = cut_lineage(wanted.groupBy(F.expr(word).alias("word")).agg(F.expr(f"bit_or({bit})").alias("bits")))
    return rows.withColumn("word", F.expr(word)).join(F.broadcast(bitmap), "word").where(f"bits & {bit} <> 0").drop("word", "bits")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    ``parity`` has a bit for each bucket with an odd number of shingles. Two sets differ in at least as many shingles as
    parities, which rules out most pairs before whole sets are shuffled.
    """
    side = lambda i, *columns: sets.select(F.col("doc_id").alias("ab"[i - 1]), *(F.col(c).alias(f"{c}{i}") for c in columns))
    close = pairs.join(side(1, "n", "parity"), "a").join(side(2, "n", "parity"), "b")
    differ = "aggregate(zip_with(parity1, parity2, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    close = cut_lineage(close.where(f"{100 + percent} * (n1 + n2 - {differ}) >= {2 * percent} * (n1 + n2)").select("a", "b"))
    sets = _likely(sets, "doc_id", close.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = close.join(side(1, "shingles"), "a").join(side(2, "shingles"), "b")
    common = F.size(F.array_intersect("shingles1", "shingles2"))
    return both.where((100 + percent) * common >= percent * (F.size("shingles1") + F.size("shingles2"))).select("a", "b")


def _shared_postings(signed: DataFrame) -> DataFrame:
    """(token, group, n, pos, several) of the prefix shingles that more than one distinct set has, in one group or in many.

    ``several`` says whether the group itself has more than one set.

    Most shingles are one document's own, and dropped before the exact join.
    """
    postings = signed.select("group", "n", F.xxhash64("set_key").alias("set"), F.posexplode("prefix").alias("pos", "token"))
    shared = postings.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    shared = cut_lineage(shared.select("token"))
    likely = _likely(postings, "token", shared).groupBy("token", "group", "n", "pos").agg((F.min("set") < F.max("set")).alias("several"))
    return likely.join(shared, "token", "left_semi")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bucket_bits: int = 22) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, other columns ignored).

    Words are runs without ASCII white space, A-Z lower-cased. A document's set holds its distinct shingles
    of ``words`` words; one with fewer words has its whole sequence as the only one. Two documents link
    when the Jaccard similarity of their sets is at least ``percent`` / 100. ``component_id`` is the smallest
    doc_id reachable by links, the document's own included. A null text or one without words has no
    shingles and links with nothing. Rows that repeat a doc_id are each compared by their own text; a row
    without a doc_id keeps a null component. An empty table gives no rows. ``bucket_bits`` sets the size
    of the table of shingle frequencies; it affects speed only.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    rarity = spark.sparkContext.broadcast(_rarity(docs, words, bucket_bits))
    signed = docs.mapInArrow(_signatures(words, percent, bucket_bits, rarity), "doc_id long, n long, set_key binary, group long, prefix array<long>")
    signed = cut_lineage(signed)

    # One document for each shingle set; documents with the same prefix and size are a group.
    usable = signed.where("n > 0 and doc_id is not null")
    same = cut_lineage(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("group").alias("group")))
    groups = same.groupBy("group").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members"))

    # Groups with a shared shingle whose size and position, taken as classes, let another group or another of their own sets match.
    postings = cut_lineage(_shared_postings(usable))
    classes = cut_lineage(postings.groupBy("token", "n", "pos").agg((F.max("several") | (F.count("*") > 1)).alias("several")))
    other = classes.select("token", F.col("n").alias("n2"), F.col("pos").alias("pos2"))
    matched = classes.join(other, "token").where("several or n <> n2 or pos <> pos2").where(_may_match(percent, "n", "pos", "n2", "pos2"))
    postings = cut_lineage(postings.join(matched.select("token", "n", "pos").distinct(), ["token", "n", "pos"], "left_semi"))
    wanted = groups.join(postings.select("group").distinct().withColumn("matched", F.lit(True)), "group", "left")
    members = cut_lineage(same.select("doc_id", "group").join(wanted.where("matched or members > 1").select("group", "first_id"), "group"))
    # The few others that the bitmap lets through are in no pair; an exact join would shuffle all these texts.
    sets = cut_lineage(_likely(docs, "doc_id", members).select("doc_id", "text").mapInArrow(_sets(words), "doc_id long, n long, parity array<long>, shingles array<long>"))

    # First each shingle's groups against one of them, and each group's members against the first.
    lead = cut_lineage(postings.groupBy("token").agg(F.min(F.struct("pos", "group", "n")).alias("lead")))
    star = postings.join(lead, "token").where("group <> lead.group").where(_may_match(percent, "n", "pos", "lead.n", "lead.pos"))
    star = star.select("group", F.col("lead.group").alias("other")).distinct()
    firsts = members.where("doc_id = first_id").select(F.col("group").alias("other"), F.col("doc_id").alias("b"))
    star = star.join(firsts, "other").join(members, "group").select(F.col("doc_id").alias("a"), "b")
    star = cut_lineage(star.union(members.where("doc_id <> first_id").select("doc_id", "first_id")))
    links = cut_lineage(_links(star, sets, percent))

    # What is left can only join two components: look for pairs across them.
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = cut_lineage(members.join(found, "doc_id", "left").select("doc_id", "group", F.coalesce("component", "doc_id").alias("component")))
    entries = postings.join(placed.select("group", "component").distinct(), "group")
    mixed = entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    entries = cut_lineage(entries.join(mixed, "token", "left_semi"))
    classes = cut_lineage(entries.select("token", "component", "n", "pos").distinct())
    one, two = (classes.select("token", *(F.col(c).alias(f"{c}{i}") for c in ("component", "n", "pos"))) for i in (1, 2))
    across = one.join(two, "token").where("component1 < component2").where(_may_match(percent, "n1", "pos1", "n2", "pos2"))
    for i in (1, 2):
        side = entries.select("token", F.col("group").alias(f"group{i}"), *(F.col(c).alias(f"{c}{i}") for c in ("component", "n", "pos")))
        across = across.join(side, ["token", f"component{i}", f"n{i}", f"pos{i}"])
    across = cut_lineage(across.select("group1", "component1", "group2", "component2").distinct())
    for i, side in ((1, "a"), (2, "b")):
        across = across.join(placed.select(F.col("doc_id").alias(side), F.col("group").alias(f"group{i}"), F.col("component").alias(f"component{i}")), [f"group{i}", f"component{i}"])
    links = links.union(_links(across.select("a", "b"), sets, percent))

    found = same.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
    found = found.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    result = signed.select("doc_id", "n", "set_key").join(found, "set_key", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
