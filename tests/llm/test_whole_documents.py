"""Fill-in-the-middle order, exact copies and the filter audit against plain Python, on small tables made for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from catraca.llm import exact_copies, fill_in_middle, filter_audit

#: Made-up rows that no operator may fail on: nulls, empty and blank text, repeats, line ends of all kinds, marks, characters beyond 16 bits.
ODD = [(None, "no name"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (904, "one"), (905, "lorem ipsum\n" * 60_000), (906, "!?\x1c\r\n\n\n"), (907, "\U0001f600 İΣ\nx"), (908, "a<S>b"), (909, "<"), (910, "x" * 300_000), (911, "$1\\n{2}+\n(")]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["\n".join(" ".join(rng.choices("ab Cd ef# g".split(" "), k=rng.randint(0, 60))) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    return [(i, rng.choice(texts)) for i in range(150)] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    langs = ["aa", "bb", None]
    table = [(i, t, langs[k % 3], "x", 1, 2) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, output string, n int, place int").repartition(3)


@pytest.mark.parametrize("percent", [100, 40])
def test_fill_in_middle_equals_plain_python(docs, rows, percent):
    want = Counter()
    for i, text in rows:
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest(f"7:{'' if i is None else i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
            want[i, len(units), "plain", None, None, digest(text)] += 1
        elif h[3] % 100 < 50:
            want[i, len(units), "spm", len(prefix), len(middle), digest(f"<S>{suffix}<P>{prefix}<M>{middle}")] += 1
        else:
            want[i, len(units), "psm", len(prefix), len(middle), digest(f"<P>{prefix}<S>{suffix}<M>{middle}")] += 1
    made = fill_in_middle.fill_in_middle(docs, percent=percent)
    got = made.withColumns({"output": F.sha2("output", 256), "back": F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256)}).collect()
    assert Counter(tuple(r)[:-1] for r in got) == want
    assert Counter((r.doc_id, r.back) for r in got) == Counter((i, digest(t or "")) for i, t in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def judged(rows):
    """Each row's group by brute force: (doc_id, keep_id, group_size, digest), and the number that stays."""
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    return Counter((x[3], min(g)[3], len(g), digest(t)) for t, g in groups.items() for x in g), len(groups)


def test_exact_copies_in_several_drops(spark, docs, rows, scratch_dir):
    # The third drop holds copies of texts that came in the first.
    want, kept = judged(rows * 2)
    source, memory = f"{scratch_dir}/docs", f"{scratch_dir}/memory"
    docs.where("doc_id < 80").write.parquet(source)
    exact_copies.remember_texts(spark, source, memory, files_at_once=1)
    docs.where("doc_id >= 80 or doc_id is null").write.mode("append").parquet(source)
    exact_copies.remember_texts(spark, source, memory)
    docs.write.mode("append").parquet(source)
    for _ in range(2):  # the second call finds nothing new
        got = exact_copies.exact_copies(spark, source, memory).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got) == want
        assert sum(r.kept for r in got) == kept and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_equal_digests_are_told_apart_by_their_bytes(spark, docs, rows, scratch_dir):
    want, kept = judged(rows)
    docs.coalesce(1).write.parquet(f"{scratch_dir}/docs")
    short = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    got = exact_copies.exact_copies(spark, f"{scratch_dir}/docs", f"{scratch_dir}/memory", digest=short).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter(x[:3] for x in want.elements())
    assert sum(r.kept for r in got) == kept
    docs.limit(0).write.parquet(f"{scratch_dir}/none")
    assert exact_copies.exact_copies(spark, f"{scratch_dir}/none", f"{scratch_dir}/no_memory").count() == 0


def test_filter_audit_equals_every_order_played_through(spark, docs, rows):
    marks = [(i, i % 2, i % 3 % 2 if i % 7 else None) for i in range(0, 150, 2)] + [(4, None, 1), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in marks if q == 1 and i is not None}, {i for i, _, t in marks if t == 1 and i is not None}
    first: dict[str, int] = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts: dict[str, list] = {}
    for k, (i, text) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        parts.setdefault(("aa", "bb", "")[k % 3], []).append((i, {x for x in fails if fails[x]}))
    want = {}
    for part, members in parts.items():
        by_filter = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, x in enumerate(order, 1):
                gone = [m for m in left if x in m[1]]
                before = sum(x in m[1] for m in members) - len(gone)
                left = [m for m in left if x not in m[1]]
                by_filter[x] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), before, sum(m[1] == {x} for m in members), sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(by_filter[order[step - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert len(got) == 3 * 600 and got == want
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).count() == 3 * 600
