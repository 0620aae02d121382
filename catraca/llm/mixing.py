"""Mixing to target weights: rates for documents whose domains are known only by probability.

A classifier learned from a labelled table gives each document a probability for each domain. The rates are those
nearest to 1 for which the expected tokens of each domain match its target. They are found by projected gradient descent
on the squared misses, each step scaled by how much the domains overlap in the documents that still have a rate. A step needs
only a few sums for each pair of domains, taken over all documents on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.llm.words import in_slices, labelled_sample, list_column, texts, word_hashes

#: Buckets of the classifier's word features.
FEATURES = 1 << 14
#: Steps without a nearer result after which the descent ends.
_PATIENCE = 5
log = logging.getLogger(__name__)


def _features(text: bytes) -> np.ndarray:
    """The distinct word buckets of a text, and one for text of any kind."""
    return np.append(np.unique((word_hashes(text) >> np.uint64(50)).astype(np.int64)), FEATURES)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int = 5_000, steps: int = 150) -> np.ndarray:
    """Weights of a softmax regression on word buckets, from at most ``sample_rows`` rows of ``labelled`` (doc_id, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.record_batch({"label": batch.column("label"), "words": list_column([_features(x) for x in texts(batch, "text")], pa.int32())})

    labelled = labelled.where(F.col("label").isin(domains))
    known = labelled_sample(docs.select("doc_id", "text"), labelled, sample_rows).where("label is not null").select("text", "label")
    known = known.mapInArrow(run, "label string, words array<int>").toArrow()
    weights = np.zeros((FEATURES + 1, len(domains)))
    if not known.num_rows:
        return weights
    sizes = np.array([len(x) for x in known["words"]])
    words, of = known["words"].combine_chunks().flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    share = 1 / np.sqrt(sizes[of])
    truth = np.array([[x == d for d in domains] for x in known["label"].to_pylist()], float)
    speed = np.zeros_like(weights)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    for _ in range(steps):  # gradient descent with momentum
        miss = (_softmax(np.add.reduceat(weights[words] * share[:, None], starts)) - truth)[of] * share[:, None]
        slope = np.stack([np.bincount(words, miss[:, k], FEATURES + 1) for k in range(len(domains))], axis=1)
        speed = 0.9 * speed - 0.5 * (slope / len(sizes) + 1e-5 * weights)
        weights = weights + speed
    return weights


def _posteriors(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            held = texts(batch, "text")
            found = [_features(x) for x in held]
            each = _softmax(np.stack([weights[x].sum(axis=0) / np.sqrt(len(x)) for x in found]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": pa.array([len(x.split()) for x in held], pa.int64()), "posteriors": list_column(list(each), pa.float64())})

    return run


def _rates(posteriors: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
    """Every document's rate after the steps so far, each projected onto rates of zero or more."""
    rates = np.ones(len(posteriors))
    for slope in slopes:
        rates = np.maximum(0, rates - posteriors @ slope)
    return rates


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tolerance: float = 1e-3) -> DataFrame:
    """(doc_id, tokens, posteriors, rate) for every row of ``docs`` (doc_id, text, other columns ignored).

    ``labelled`` (doc_id, label) names the domain of some documents; ``targets`` gives each domain's share of all tokens, words here.
    ``posteriors`` follows the order of ``targets``. ``rate`` says how often a document should be taken on average: below 1 for domains that are
    too frequent. The descent ends when each domain's expected tokens are within ``tolerance`` of its target, or when no step brings them
    nearer any more, as for targets that no rates can meet. The shares reached are logged.
    A null or empty text has no tokens and weighs nothing. Without labelled rows all domains are equally likely; the rates then come
    as near to the targets as they can. An empty table gives no rows.
    """
    domains = list(targets)
    weights = learn_domains(docs, labelled, domains)
    judged = cut_lineage(docs.select("doc_id", "text").mapInArrow(_posteriors(weights), "doc_id long, tokens long, posteriors array<double>"))

    def sums(slopes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens by domain, and the domains' overlap in documents with a rate above zero."""
        size = len(domains)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                p, tokens = _matrix(batch), batch.column("tokens").to_numpy()
                rates = _rates(p, slopes)
                total[0] += (rates * tokens) @ p
                total[1:] += (p * (tokens * (rates > 0))[:, None]).T @ p
            yield pa.record_batch({"at": pa.array(range(total.size), pa.int32()), "value": total.ravel()})

        total = np.zeros((size + 1) * size)
        for row in judged.select("tokens", "posteriors").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            total[row.at] = row.value
        return total[:size], total[size:].reshape(size, size)

    slopes: list[np.ndarray] = []
    now, overlap = sums(slopes)
    wanted = np.array([targets[d] for d in domains]) / sum(targets.values()) * now.sum()
    miss = lambda: float((np.abs(now - wanted) / np.maximum(wanted, 1)).max())
    best, idle = np.inf, 0
    while miss() > tolerance and idle < _PATIENCE:
        best, idle = (miss(), 0) if miss() < 0.99 * best else (best, idle + 1)
        slopes.append(np.linalg.pinv(overlap, rcond=1e-9) @ (now - wanted))
        now, overlap = sums(slopes)
    if now.sum():
        log.info("shares of all tokens after %d steps: %s", len(slopes), dict(zip(domains, (now / now.sum()).tolist())))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_matrix(batch), slopes))], names=[*batch.schema.names, "rate"])

    return judged.mapInArrow(rated, "doc_id long, tokens long, posteriors array<double>, rate double")
