"""Toxic passages: maximum-scoring segments of word log-odds.

Each word scores how much likelier it is in toxic text, shrunk by a Dirichlet prior that follows its frequency in the
whole corpus; words without clear evidence score slightly below zero. One linear scan finds every segment whose sum can't
be raised by moving its ends. By extreme-value theory, chance gives about ``rate * n * exp(-decay * sum)`` such segments in
a text of n words; the rate is measured on clean text. What exceeds that is evidence, which is added up for the text and
turned into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catraca.llm.words import bucket_counts, in_slices, labelled_sample, list_column, plain_word_hashes, texts

#: Buckets of the word table, which bounds its size at any vocabulary.
BUCKETS = 1 << 20
#: Words of prior evidence, and the standard errors by which log-odds must differ from zero to count.
PRIOR, CLEAR = 10_000.0, 4.0
#: What a word without clear evidence costs a segment.
DRIFT = 0.25
#: Scaled sum from which segments thin out as chance has it; smaller ones are no evidence.
TAIL = 3.0
_RESULT = "doc_id long, evidence double, score double, passages array<struct<first_word:long,end_word:long,evidence:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by hash bucket, decay and rate of chance segments, and the line from evidence to log-odds."""

    scores: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    line: tuple[float, float, float] = (1.0, 0.0, -3.0)


def _inputs(evidence: np.ndarray) -> np.ndarray:
    return np.stack([np.log1p(evidence), evidence > 0, np.ones_like(evidence)], axis=1)


def _buckets(text: bytes) -> np.ndarray:
    return (plain_word_hashes(text) >> np.uint64(44)).astype(np.int64)


def word_scores(corpus: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each word between toxic and clean text with an informative Dirichlet prior."""
    prior = PRIOR * (corpus + 0.01) / (corpus + 0.01).sum()
    odds = lambda x: np.log((x + prior) / (x.sum() + PRIOR - x - prior))
    spread = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    found = odds(toxic) - odds(clean)
    return np.where((np.abs(found) > CLEAR * spread) & (toxic + clean >= 5), found, 0) - DRIFT


def chance_decay(scores: np.ndarray, corpus: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(decay * score)) = 1`` over the corpus; it sets how fast chance sums thin out."""
    share = corpus / max(1, corpus.sum())
    if not (scores[share > 0] > 0).any():
        return 1.0
    low, high = 0.0, 1.0
    while share @ np.exp(high * scores) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal-scoring segments, in order, in one pass over the words that score above zero.

    Each segment knows the nearest earlier one that begins lower. Those between are skipped for good, so the time is linear.
    """
    sums = np.cumsum(scores, dtype=np.float64)
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum at the end, start, end, nearest earlier one with a lower sum before
    for i in np.nonzero(scores > 0)[0].tolist():
        before, upto, start, lower = float(sums[i] - scores[i]), float(sums[i]), i, len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][0] >= before:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][1] >= upto:
                break
            before, _, start, _, earlier = kept[lower]
            del kept[lower:]
            lower = earlier
        kept.append((before, upto, start, i + 1, lower))
    return [(a, b, y - x) for x, y, a, b, _ in kept]


def _evidence(sums: np.ndarray, words: np.ndarray | int, decay: float, rate: float) -> np.ndarray:
    """By how much segments in the tail exceed what chance gives in so many words; 0 at least."""
    return np.where(decay * sums > TAIL, np.maximum(0, decay * sums - np.log(np.maximum(rate * words, 1e-9))), 0)


def _segment_sums(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            scores = [table.value[_buckets(x)] for x in texts(batch, "text")]
            sums = [np.array([x[2] for x in maximal_segments(each)], np.float64) for each in scores]
            yield pa.record_batch({"label": batch.column("label"), "words": pa.array([len(x) for x in scores], pa.int64()), "sums": list_column(sums, pa.float64())})

    return run


def _score(table, model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("evidence", pa.float64())]))
    decay, rate, line = model.decay, model.rate, np.array(model.line)

    def passages(text: bytes) -> list[dict]:
        scores = table.value[_buckets(text)]
        found = [(a, b, float(_evidence(x, len(scores), decay, rate))) for a, b, x in maximal_segments(scores)]
        return [{"first_word": a, "end_word": b, "evidence": x} for a, b, x in found if x > 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [passages(x) for x in texts(batch, "text")]
            total = np.array([sum(x["evidence"] for x in each) for each in found], np.float64)
            score = 1 / (1 + np.exp(-np.clip(_inputs(total) @ line, -50, 50)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "evidence": total, "score": score, "passages": pa.array(found, kind)})

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label: 1 toxic, 0 not).

    Word frequencies for the prior come from all documents, toxic and clean counts from at most ``sample_rows``
    labelled ones, chosen by a hash of doc_id. Without labels of both kinds every text scores by its offset.
    """
    rows = labelled_sample(docs.select("doc_id", "text"), labels, sample_rows)

    def buckets(text: bytes, label: object) -> np.ndarray:
        found = _buckets(text)
        return found if label is None else np.concatenate([found, found + BUCKETS * (1 if label else 2)])

    # three tables side by side: all text, toxic, clean; the fourth stays empty
    corpus, toxic, clean, _ = bucket_counts(rows.select("text", "label"), buckets, 4 * BUCKETS).reshape(4, -1).astype(np.float64)
    if not toxic.any() or not clean.any():
        return ToxicityModel(np.full(BUCKETS, -DRIFT, np.float32))
    scores = word_scores(corpus, toxic, clean)
    decay = chance_decay(scores, corpus)
    table = docs.sparkSession.sparkContext.broadcast(scores.astype(np.float32))
    known = rows.where("label is not null").select("text", "label").mapInArrow(_segment_sums(table), "label int, words long, sums array<double>").toArrow()
    label, words = known["label"].to_numpy() > 0, known["words"].to_numpy()
    sums, of = known["sums"].combine_chunks().flatten().to_numpy(), np.repeat(np.arange(len(words)), [len(x) for x in known["sums"]])
    rate = ((decay * sums[~label[of]] > TAIL).sum() + 1) * np.exp(TAIL) / words[~label].sum()

    inputs = _inputs(np.bincount(of, _evidence(sums, words[of], decay, rate), len(words)))
    line = np.zeros(3)
    for _ in range(30):  # Newton's steps of a logistic regression, held back a little so that separable data stay finite
        p = 1 / (1 + np.exp(-inputs @ line))
        line += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(3), inputs.T @ (label - p) - 1e-2 * line)
    return ToxicityModel(scores.astype(np.float32), decay, rate, tuple(line.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, evidence, score, passages) for every row of ``docs`` (doc_id, text, other columns ignored).

    ``score`` is the probability that the text is toxic; ``passages`` lists the significant segments by word positions.
    A null or empty text has no passage and the score of one without evidence. Repeated rows are scored one by one; an empty table
    gives no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(model.scores)
    return docs.select("doc_id", "text").mapInArrow(_score(table, model), _RESULT)
