"""URL filtering: host and path rules, then a list of blocked pages behind a blocked Bloom filter.

The filter is a table of blocks of eight 32-bit words. A URL's hash picks one block and one bit in each word, so a
look-up is one probe of a small broadcast table; only URLs with all bits set are joined with the list itself, which
removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name a visit, not a page.
_VISIT = r"^(utm_[a-z]+|ref|fbclid|gclid|session|sid)(=.*)?$"
_WORDS = 8


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, default port, mobile or www host label, index page,
    end slash, fragment or visit parameters, and the others sorted. Null without ``://``."""
    name = F.regexp_replace(F.regexp_replace(host(url), r":(80|443)$", ""), r"^(www|m)\.", "")
    place = F.regexp_replace(path(url), r"(/index\.html?)?/*$", "")
    asked = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    asked = F.array_join(F.array_sort(F.filter(asked, lambda x: (x != "") & ~x.rlike(_VISIT))), "&")
    return F.when(url.contains("://"), F.concat(name, place, F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise("")))


def _rule(name: Column, place: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Index of the longest rule that fits, else null."""
    fits = F.lit(None).cast("int")
    for i, (_, at, start) in sorted(enumerate(rules), key=lambda x: len(x[1][1] + x[1][2])):
        fits = F.when(((name == at) | name.endswith(f".{at}")) & place.startswith(start), i).otherwise(fits)
    return fits


def _block(page: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(page), F.lit(blocks)).alias("block")


def _bits(page: Column) -> list[Column]:
    """One bit for each word of the block, each chosen by five bits of a second hash."""
    second, one = F.xxhash64(F.lit("bits"), page), F.lit(1).cast("long")
    picks = [F.shiftrightunsigned(second, 5 * i).bitwiseAND(31).cast("int") for i in range(_WORDS)]
    return [F.call_function("shiftleft", one, pick) for pick in picks]


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]], max_blocks: int = 1 << 18) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, other columns ignored).

    ``rules`` holds (``allow`` or ``block``, host, start of the path). A rule fits its host and all subdomains; the
    longest wins and is returned as host and path. Where none fits, ``verdict`` is ``block`` if ``listed`` (url) has the
    page under any of its spellings, else ``allow``. A null url, or one without ``://``, has an empty host and path
    and is allowed. The filter has one block for 16 listed pages, ``max_blocks`` at most (20 MB); a longer list lets
    more URLs through to the exact join. Repeated rows are judged one by one.
    """
    listed = cut_lineage(listed.select(canonical(F.col("url")).alias("page")).where("page is not null").distinct())
    blocks = min(max_blocks, listed.count() // 16 + 1)
    words = [f"word{i}" for i in range(_WORDS)]
    table = listed.select(_block(F.col("page"), blocks), *(b.alias(w) for b, w in zip(_bits(F.col("page")), words)))
    table = cut_lineage(table.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in words)))

    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("page"))
    judged = judged.withColumn("fits", _rule(F.col("host"), F.col("path"), rules))
    asked = judged.withColumn("block", F.when(F.col("fits").isNull(), _block(F.col("page"), blocks)))
    probed = asked.join(F.broadcast(table), "block", "left")
    possible = F.lit(True)
    for bit, word in zip(_bits(F.col("page")), words):
        possible = possible & (F.col(word).bitwiseAND(bit) != 0)
    probed = probed.select("page_id", "host", "path", "page", "fits", F.coalesce(possible, F.lit(False)).alias("possible"))
    found = probed.where("possible").join(listed.withColumn("hit", F.lit(True)), "page", "left")
    both = found.select("page_id", "host", "path", "fits", "hit").union(probed.where("not possible").select("page_id", "host", "path", "fits", F.lit(None).cast("boolean")))

    names = F.array(*(F.lit(at + start) for _, at, start in rules)) if rules else F.array().cast("array<string>")
    says = F.array(*(F.lit(x[0]) for x in rules)) if rules else F.array().cast("array<string>")
    own = F.when(F.col("hit"), "block").otherwise("allow")
    return both.select("page_id", "host", "path", F.get(names, "fits").alias("rule"), F.coalesce(F.get(says, "fits"), own).alias("verdict"))
