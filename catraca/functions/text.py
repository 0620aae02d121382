"""Label and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catraca.schema import BLANK_MODAL

# Every character Python's str.isspace() treats as white space.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def raw_label(c: Column | str, blank: str = BLANK_MODAL) -> Column:
    """A mode label as prepared from a file: trimmed, case kept; NULL or empty text becomes ``blank``.

    Text made only of white space trims to the empty string and stays empty.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(blank)).otherwise(ustrip(c))


def clean_label(c: Column | str, blank: str = BLANK_MODAL) -> Column:
    """A mode label as the fact tables hold it: ``raw_label`` lower-cased; accents and Unicode form kept."""
    return F.lower(raw_label(c, blank))
