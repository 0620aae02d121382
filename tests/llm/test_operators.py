"""The text operators against brute force, exact round trips and held-out rows, on small tables made for the tests."""

from __future__ import annotations

import os
import random
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catraca.llm import contamination, credentials, jaccard, languages, mixing, token_shards, toxicity, urls, vectors
from catraca.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu".split() for b in "ba de fi go hu len mor".split()]
#: Made-up rows that no operator may fail on: nulls, empty and blank text, repeats, and a very long text.
ODD = [(None, "no name"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (904, "one"), (905, "lorem " * 30_000), (906, "!?\x1c "), (907, "\U0001f600 İΣ")]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = prose(rng, rng.randint(3, 120))
        for _ in range(rng.randint(1, 5)):  # near copies, each with a few words changed
            copy = [rng.choice(WORDS) if rng.random() < 0.02 else x for x in words]
            rows.append((len(rows), " ".join(copy)))
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, component string, n int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def lowest(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    low = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_chains_stars_and_odd_edges(spark):
    links = [(i, i + 1) for i in range(100, 117)] + [(7, i) for i in range(8, 20)] + [(30, 19), (19, 30), (5, 5), (40, 41)]
    edges = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    want = lowest(sorted({x for link in links for x in link}), links)
    got = connected_components(edges).collect()
    assert sorted(map(tuple, got)) == sorted((x, low) for x, low in want.items() if x != low)
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets = {}
    for i, t in texts:
        words = (t or "").lower().split(" ") if i is not None and i < 900 else (t or "").lower().encode().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    alike = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    ids = [i for i in sets if i is not None]
    low = lowest(ids, [(a, b) for a, b in combinations(ids, 2) if alike(sets[a], sets[b])])
    got = jaccard.near_duplicates(docs, words=4, percent=85, bucket_bits=16).collect()
    assert len(got) == len(texts)
    assert all(r.component_id == low.get(r.doc_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert jaccard.near_duplicates(nothing, bucket_bits=16).count() == 0


def test_near_duplicates_link_past_the_first_of_a_group(spark):
    # The first text of a family is like neither of the others, which are alike; often all three have one prefix and size.
    # Few buckets make all shingles equally frequent, as rare ones are in a large corpus.
    rng = random.Random(9)
    texts = []
    for family in range(60):
        base = [f"{x}{family}" for x in prose(rng, 40)]
        change = lambda words, places: [f"{x}{rng.random()}" if i in places else x for i, x in enumerate(words)]
        first, second = change(base, (0, 39)), change(base, (13, 26))
        texts += [" ".join(x) for x in (first, second, change(second, (39,)))]
    sets = [{tuple(t.split()[k : k + 2]) for k in range(39)} for t in texts]
    low = lowest(list(range(len(texts))), [(a, b) for f in range(0, len(texts), 3) for a, b in combinations(range(f, f + 3), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])
    got = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2, percent=85, bucket_bits=8).collect()
    assert {r.doc_id: r.component_id for r in got} == low


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 8))
    rows = np.concatenate([rows, rows[:30] + rng.normal(scale=0.15, size=(30, 8)), rows[:5], rows[:5] * 2])
    rows = rows.astype(np.float32).astype(float)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low = lowest(list(range(len(rows))), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    odd = [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] * 8), (504, [None] * 8), (505, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)] + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vectors.near_vectors(table, block_rows=16).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all((got[i].n_links, got[i].component_id) == (near[i].sum() - 1, low[i]) for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_token_shards_round_trip(spark, docs, texts, scratch_dir, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    token_shards.write_shards(docs, f"{scratch_dir}/shards", file, end_id=1, shard_tokens=500)
    start = 0
    rows = sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    got = token_shards.read_tokens(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    index = {r.start: r for r in token_shards.token_index(spark, f"{scratch_dir}/shards").collect()}
    assert len(got) == len(rows) == len(index)
    for row, (i, text) in zip(got, rows):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.ids) == (i, start, ids)
        assert (index[start].n_tokens, index[start].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_shards.write_shards(nothing, f"{scratch_dir}/none", file, end_id=1)
    assert token_shards.token_index(spark, f"{scratch_dir}/none").count() == 0


def test_words_have_the_ids_that_whole_texts_give_them():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    # Made-up texts: composed and split accents, capitals with odd lower case, rare white space, marks of the tokenizer itself, control characters.
    texts = ["Été, e\u0301te\u0301! ÇA", "ΑΣ Σ İstanbul STRASSE Straße", "a\x85b\u00a0c\u3000d\u2028e \x0bf\x0c", "<P>x<s> </s>y < > <|endoftext|>", "a\x1cb \x02 c\x02", "don't we'll... 12,5 (x)", "", "   ", "\U0001f600\U0001f600, \u0301x 漢字"]
    for some in (texts, texts[::-1], texts[6:7], []):
        got = token_shards._encoder(file, np.uint16)(some)
        assert [np.frombuffer(x, np.uint16).tolist() for x in got] == [model.encode(x, add_special_tokens=False).ids for x in some]


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50, 10_000).astype(np.uint16)
    made = token_shards.WaveletMatrix.of(ids, 6)
    assert (made.decode() == ids).all()
    assert all(made[i] == ids[i] for i in range(0, 10_000, 97))
    assert all(made.count(t, 100, 9000) == (ids[100:9000] == t).sum() for t in range(64))
    assert made.positions(7) == np.nonzero(ids == 7)[0].tolist()
    assert made.count(64) == 0 and made.positions(99) == []


def test_credentials_strong_and_linked(spark):
    # All values are made up for this test.
    key, hexed = "AKIA" + "Q7" * 8, "0af3" * 5
    rows = [(1, f"é {key} x"), (2, f"PASSWORD: 'abcdefghijkl' {hexed}"), (3, "token=short1 and a@b.example"), (4, "token=short1 alone"), (5, "a@b.example alone"), (6, f"token=short1 {'z' * 500} a@b.example"), (7, None), (8, "paſſword=abcdefghijklmn"), (9, "token=abc" + " token=abcdefghijklmnop")]
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == [("access", 2, 22)]
    assert got[2] == [("assign", 0, 23), ("hex", 25, 45)]
    assert got[3] == [("short", 0, 12), ("mail", 17, 28)]
    assert got[4] == got[5] == got[6] == got[7] == got[8] == []
    assert got[9] == [("assign", 10, 32)]


def test_urls_rules_and_list(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    pages = ["http://A.Example.NET/en/1", "https://x.net/en/1", "https://x.net", "http://example.com/de/", "http://www.a.org/p/?utm_source=x#y", "http://a.org/q", None, "no address", "://", "http://notexample.com/de/"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    listed = spark.createDataFrame([("https://a.org/p",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(table, listed, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("x.net", "/en/1", "net/", "block")
    assert got[2] == ("x.net", "", None, "allow")
    assert got[3][2:] == ("example.com/de/", "block")
    assert got[4] == ("www.a.org", "/p/", None, "block")
    assert got[5][3] == "allow" and got[9][2] is None
    assert got[6] == got[7] == got[8] == ("", "", None, "allow")
    assert urls.judge(table, listed.limit(0), []).where("verdict = 'block'").count() == 0


def test_languages_on_held_out_rows(docs, spark, nothing):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(30)), k) for i in range(80) for k in letters]
    profiles = languages.learn_profiles(spark.createDataFrame(rows[:100], "doc_id long, text string, lang string"))
    held = spark.createDataFrame(rows[100:], "doc_id long, text string, want string")
    got = languages.predict_language(held, profiles).collect()
    assert sum(r.lang_pred == w for r, (_, _, w) in zip(sorted(got, key=lambda r: r.doc_id), rows[100:])) >= 0.5 * len(got)
    odd = {r.doc_id: r for r in languages.predict_language(docs, profiles).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in (900, 901, 902, 906))
    assert languages.learn_profiles(nothing.withColumn("lang", F.lit("x"))) == {}
    assert {r.lang_pred for r in languages.predict_language(docs, {}).collect()} == {"und"}


def test_maximal_segments_hold_the_best_one():
    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.integers(-5, 5, 12).astype(float)
        best = max(scores[a:b].sum() for a in range(12) for b in range(a + 1, 13))
        found = toxicity.maximal_segments(scores)
        assert max((x[2] for x in found), default=0) == max(0, best)
        # All of them: in turn the best segment of what the better ones leave, as long as it scores above zero.
        left, want = [(0, 12)], []
        while left:
            low, high = left.pop()
            value, a, b = max(((scores[a:b].sum(), a - b, a) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0)) if low < high else (0, 0, 0)
            a, b = b, b - a
            if value > 0:
                want.append((a, b, value))
                left += [(low, a), (b, high)]
        assert found == sorted(want)
    # Many words above zero, each lower than the last: the scan doesn't go back over them.
    began = time.process_time()
    assert len(toxicity.maximal_segments(np.tile([1.0, -2.0], 100_000))) == 100_000
    assert len(toxicity.maximal_segments(np.tile([2.0, -1.0], 100_000))) == 1
    assert time.process_time() - began < 5


def test_toxicity_on_held_out_rows(spark, docs):
    # "grub" stands for an insult in this made-up text.
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, 60) + ["grub"] * (3 * (i % 4 == 0)) + prose(rng, 20)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "label").where("doc_id < 300"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows[300:])
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    toxicity.learn_toxicity(table, table.select("doc_id", "label").limit(0))


def test_contamination_finds_edited_items(spark, docs, nothing):
    rng = random.Random(6)
    items = [(i, " ".join(prose(rng, 40))) for i in range(5)]
    edited = [x if k % 9 else rng.choice(WORDS) for k, x in enumerate(items[2][1].split())]
    rows = [(1, " ".join(prose(rng, 300) + items[1][1].upper().split() + prose(rng, 50))), (2, " ".join(prose(rng, 30) + edited)), (3, " ".join(prose(rng, 400)))]
    table, tests = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items, (9, None), (10, "too short")], "item_id long, text string")
    for block in (2, 100):
        got = {(r.doc_id, r.item_id): r for r in contamination.find_contamination(table, tests, block_items=block).collect()}
        assert set(got) == {(1, 1), (2, 2)}
        assert (got[1, 1].score, got[1, 1].first_word, got[1, 1].end_word) == (1.0, 300, 340)
    # Short items count word for word only; one of two words only as a whole text.
    short = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta"), (3, ""), (4, "!")], "item_id long, text string")
    holders = spark.createDataFrame([(1, "so Alpha, beta gamma delta!"), (2, "so alpha beta gamma then"), (3, "Alpha beta."), (4, ""), (5, None)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(holders, short).collect()} == {(1, 1), (3, 2)}
    assert contamination.find_contamination(docs, tests).count() == 0
    assert contamination.find_contamination(nothing, tests).count() == contamination.find_contamination(docs, tests.limit(0)).count() == 0


def test_mixing_meets_its_targets(spark, docs, nothing):
    rng = random.Random(8)
    rows = [(i, " ".join(prose(rng, 50) + (["left"] if i % 5 else ["right"]) * 20), "left" if i % 5 else "right") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = mixing.mixing_rates(table, table.select("doc_id", "label").where("doc_id < 200"), {"left": 0.6, "right": 0.4}).collect()
    tokens = np.array([[r.tokens * r.rate * p for p in r.posteriors] for r in got]).sum(axis=0)
    assert np.allclose(tokens / tokens.sum(), [0.6, 0.4], atol=2e-3) and min(r.rate for r in got) >= 0
    assert mixing.mixing_rates(docs, table.select("doc_id", "label").limit(0), {"left": 1, "right": 1}).count() == docs.count()
    # Half of all words are each domain's in every document: no rates can meet the targets, and the descent ends.
    mixed = spark.createDataFrame([(i, "left right", "left" if i % 2 else "right") for i in range(40)], "doc_id long, text string, label string")
    assert mixing.mixing_rates(mixed, mixed.select("doc_id", "label"), {"left": 0.9, "right": 0.1}).count() == 40
    assert mixing.mixing_rates(nothing, table.select("doc_id", "label").limit(0), {"left": 1}).count() == 0


def edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, x in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
