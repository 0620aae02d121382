"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds its letters' vectors, each shifted by its
place, by multiplying them; a text's vector bundles its n-grams by adding them. Texts of one language point the same
way, so the language whose prototype has the highest cosine is predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catraca.llm.words import in_slices

DIMENSIONS = 1024
GRAM = 3
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=65536)
def _letter(code: int) -> np.ndarray:
    return (np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1).astype(np.int8)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of lower-case letters, words parted by one space, and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    runs = len(codes) - GRAM + 1
    grams = np.zeros(runs, np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(21)) | codes[i : i + runs]
    return np.unique(grams, return_counts=True)


def _vectors(grams: np.ndarray) -> np.ndarray:
    """Bound letter vectors, one row for each n-gram."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        codes, at = np.unique((grams >> np.uint64(21 * place)) & np.uint64(0x1FFFFF), return_inverse=True)
        bound *= np.stack([np.roll(_letter(int(c)), place) for c in codes])[at]
    return bound.astype(np.float32)


def _bundles(texts: list[str | None]) -> np.ndarray:
    """A unit vector for each text; zeros if it has no letter."""
    found = [_grams(x or "") for x in texts]
    known = np.unique(np.concatenate([g for g, _ in found]))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(known), 16384):  # bounds memory where texts have very many n-grams
        some = known[first : first + 16384]
        vectors = _vectors(some)
        for i, (grams, counts) in enumerate(found):
            a, b = np.searchsorted(grams, [some[0], some[-1] + np.uint64(1)])
            if a < b:
                out[i] += counts[a:b].astype(np.float32) @ vectors[np.searchsorted(some, grams[a:b])]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of texts' n-gram shares for each language, bound only once a task."""
    shares: dict[str, dict[int, float]] = {}
    for batch in in_slices(batches):
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            grams, counts = _grams(text or "")
            if len(grams):
                held.setdefault(lang, []).append((grams, counts / np.sqrt(counts @ counts)))
        for lang, each in held.items():
            grams, at = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
            mine = shares.setdefault(lang, {})
            for gram, share in zip(grams.tolist(), np.bincount(at, np.concatenate([c for _, c in each])).tolist()):
                mine[gram] = mine.get(gram, 0) + share
    for lang, mine in shares.items():
        grams, weights, total = np.array(list(mine), np.uint64), np.array(list(mine.values())), np.zeros(DIMENSIONS)
        for first in range(0, len(grams), 16384):
            total += weights[first : first + 16384] @ _vectors(grams[first : first + 16384])
        yield pa.record_batch({"lang": pa.array([lang] * DIMENSIONS), "at": pa.array(range(DIMENSIONS), pa.int32()), "value": total})


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit prototype for each language in ``docs`` (text, lang); rows without a language or letter are left out."""
    sums = docs.where("lang is not null").select("text", "lang").mapInArrow(_sum_by_language, "lang string, at int, value double")
    profiles: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang", "at").agg(F.sum("value").alias("value")).collect():
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS))[row.at] = row.value
    return {lang: x / np.linalg.norm(x) for lang, x in sorted(profiles.items()) if x.any()}


def _predict(profiles: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [*profiles, UNKNOWN]
    prototypes = np.stack([*profiles.values(), np.zeros(DIMENSIONS)]).astype(np.float32).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            cosines = _bundles(batch.column("text").to_pylist()) @ prototypes
            best = np.where(cosines.any(axis=1), cosines[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(np.float64), 0, 1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array([names[i] for i in best]), "score": score})

    return run


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, other columns ignored).

    ``score`` is the cosine with the predicted language's prototype, 0 at least. A text that is null or has no letter,
    or any text if nothing was learned, is ``und`` with score 0. On equal cosines the first language by name wins.
    """
    return docs.select("doc_id", "text").mapInArrow(_predict(profiles), "doc_id long, lang_pred string, score double")
