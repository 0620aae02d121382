"""Secrets in text: patterns that are strong on their own, and weak parts that count only together.

A password is useless without the account or machine it opens. Short passwords, logins, mail addresses,
web addresses and other opaque strings are therefore reported only if a complementary part stands within
reach in the same text: a secret next to an identifier or an endpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catraca.llm.words import in_slices

SECRET, IDENTIFIER, ENDPOINT = 1, 2, 4

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that count on their own, in the order used for ties: pattern, group measured, least length, part.
STRONG = {
    "assign": (re.compile(_ASSIGN, re.IGNORECASE | re.ASCII), 2, 12, SECRET),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18, IDENTIFIER),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16, SECRET),
}
#: Kinds that count only beside a complementary part.
WEAK = {
    "login": (re.compile(r"""\b(?:user(?:name)?|login|account)["']?\x20?[:=]\x20?["']?([\w.@-]+)""", re.IGNORECASE | re.ASCII), 1, 2, IDENTIFIER),
    "mail": (re.compile(r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+", re.ASCII), 0, 6, IDENTIFIER),
    "url": (re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", re.ASCII), 0, 8, ENDPOINT),
    "address": (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b", re.ASCII), 0, 7, ENDPOINT),
}
KINDS = [*STRONG, "short", *WEAK]
SCHEMA = "doc_id long, found array<struct<kind:string,start:long,end:long,text:string>>"


def _matches(text: str) -> list[tuple[int, int, int, int, bool]]:
    """(start, rank of the kind, end, part, strong) of all candidates, in order."""
    found = []
    for kind, (pattern, group, least, part) in STRONG.items():
        for m in pattern.finditer(text):
            long = m.end(group) - m.start(group) >= least
            if long:
                secret = kind != "hex" or not m.group().isdigit()  # a long number is as likely a card or an order
                found.append((m.start(), KINDS.index(kind), m.end(), part if secret else 0, True))
            elif kind == "assign":
                found.append((m.start(), KINDS.index("short"), m.end(), SECRET, False))
    if not any(x[3] & SECRET for x in found):
        return sorted(found)  # weak parts need a secret
    for kind, (pattern, group, least, part) in WEAK.items():
        found += [(m.start(), KINDS.index(kind), m.end(), part, False) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def _linked(found: list[tuple[int, int, int, int, bool]], reach: int) -> list[tuple[int, int, int, int, bool]]:
    """The strong candidates, and the weak ones with a complementary part within ``reach`` characters.

    An interval join on sorted bounds: a part is in reach if it starts before this one's end plus the reach
    and ends after its start minus the reach.
    """
    near = {}
    for part in (SECRET, IDENTIFIER | ENDPOINT):
        own = [x for x in found if x[3] & part]
        near[part] = np.array([x[0] for x in own]), np.sort([x[2] for x in own])

    def together(x: tuple[int, int, int, int, bool]) -> bool:
        starts, ends = near[IDENTIFIER | ENDPOINT if x[3] & SECRET else SECRET]
        begun = np.searchsorted(starts, x[2] + reach, "right")
        over = np.searchsorted(ends, x[0] - reach, "left")
        return begun > over

    return [x for x in found if x[4] or together(x)]


def _find(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = _linked(_matches(text), reach) if text else []
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "text": text[a:b]} for a, k, b, _, _ in found])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "found": pa.array(rows, kind)})

    return run


def find_credentials(docs: DataFrame, reach: int = 120) -> DataFrame:
    """(doc_id, found) for every row of ``docs`` (doc_id, text, other columns ignored).

    ``found`` lists kind, start, end (code points, end exclusive) and text of each credential by start, then by
    kind in the order of ``KINDS``. Strong kinds: ``assign`` (a value of 12 characters or more given to a name
    such as ``password``), ``access`` (access key identifiers) and ``hex`` (16 hexadecimal digits or more).
    Weak ones, a ``short`` assigned value, ``login``, ``mail``, ``url`` and ``address``, count only if a secret and an
    identifier or endpoint stand at most ``reach`` characters apart. A null or empty text has none.
    """
    return docs.select("doc_id", "text").mapInArrow(_find(reach), SCHEMA)
