"""Removing copies of rows without shuffling the rows that have none.

Few lines land twice, so a plain ``distinct`` moves a whole table to find a small part of it. Here only a 64-bit hash of each row is shuffled. Hashes that
occur more than once are marked in a bitmap of at most 16 MB, whatever the table's size; rows that it marks may have copies and are compared in full.

Numbered rows, such as the lines of files, need no hash each: one bit per number tells which numbers occur, and those of a file mostly stand together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the whole bitmap, and of the part held by one of its rows.
_BITS, _PART = 1 << 27, 1 << 12


def _place(key: Column) -> tuple[Column, Column, Column]:
    """Where the bitmap holds a hash: its part, the word in the part and the bit in the word."""
    bit = F.pmod(key, F.lit(_BITS)).cast("int")
    return F.shiftright(bit, 12), F.shiftright(bit.bitwiseAND(_PART - 1), 6), bit.bitwiseAND(63)


def split_copies(rows: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those surely unlike all others in ``columns`` (default: all), and the rest, with every row that has copies."""
    key = F.xxhash64(*(columns or rows.columns))
    # Hashes are shuffled before they are counted: nearly all differ, so counting them where they are read would only take memory.
    # Their partitions are numbered, since Spark would merge others by size, and counting takes thirty times the memory that the hashes have on disk.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = rows.select(key.alias("key")).repartition(parts, "key").groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return _split(rows, key, repeated.select("key"))


def split_numbered_copies(rows: DataFrame, name: str, number: str) -> tuple[DataFrame, DataFrame]:
    """:func:`split_copies` by ``name`` and ``number``, for tables in which most numbers of a name stand together, as lines of files do.

    A group of 64 numbers is counted as a whole where it is read, so about a sixtieth of the rows is shuffled. Any order of rows gives the same parts.
    """
    owner, low = F.xxhash64(name), F.coalesce(F.col(number).bitwiseAND(63), F.lit(0)).cast("int")
    numbers = rows.select(owner.alias("owner"), F.shiftright(number, 6).alias("block"), F.lit(1).cast("long").alias("one"), low.alias("low"))
    bit = F.expr("shiftleft(one, low)")
    blocks = numbers.groupBy("owner", "block").agg(F.bit_or(bit).alias("any"), F.bit_xor(bit).alias("odd"), F.count("*").alias("n"))
    # Numbers that occur an even number of times are known by their bits. If those, taken twice, don't explain all rows, some occur three times or more.
    even = F.col("any").bitwiseAND(F.bitwise_not("odd"))
    spare = F.col("n") - F.bit_count("any")
    blocks = blocks.filter(spare > 0).withColumn("bits", F.when(spare == F.bit_count(even), even).otherwise(F.col("any")))
    again = blocks.select("owner", "block", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("low")).filter(F.getbit("bits", F.col("low")) == 1)
    repeated = again.select(F.xxhash64("owner", F.shiftleft("block", 6) + F.col("low")).alias("key"))
    return _split(rows, F.xxhash64(owner, F.col(number).cast("long")), repeated)


def _split(rows: DataFrame, key: Column, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash ``key`` is surely not among the ``repeated`` ones, and the rest."""
    part, word, bit = _place(F.col("key"))
    words = repeated.select(part.alias("part"), word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
    words = words.groupBy("part", "word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    found = words.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"))
    marks = found.select(F.col("part").alias("_part"), F.expr(f"transform(sequence(0, {_PART // 64 - 1}), i -> coalesce(found[i], 0L))").alias("_words"))

    part, word, bit = _place(key)
    marked = rows.join(F.broadcast(marks), part == F.col("_part"), "left")
    may_repeat = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return marked.filter(~may_repeat).select(*rows.columns), marked.filter(may_repeat).select(*rows.columns)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for tables in which few rows have copies."""
    alone, others = split_copies(rows)
    return alone.unionByName(others.distinct())


def distinct_lines(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for lines of files, named by ``source_path`` and ``line_no``."""
    alone, others = split_numbered_copies(rows, "source_path", "line_no")
    return alone.unionByName(others.distinct())
