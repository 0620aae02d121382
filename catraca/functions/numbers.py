"""Brazilian number notation: ``R$ 1.234,56``, ``1.234.567``, ``12,5``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catraca.functions.text import _col, ustrip

# A dotted thousands grouping without a decimal comma, such as 1.234 or 12.345.678.
GROUPED_INTEGER = r"^[0-9]{1,3}(\.[0-9]{3})+$"
# What is left must be a plain decimal: sign, digits with at most one point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def br_number_text(c: Column | str) -> Column:
    """The text of a number cell with ``R$`` and outer white space removed; NULL when nothing is left."""
    s = ustrip(F.replace(_col(c), F.lit("R$"), F.lit("")))
    return F.when(s != "", s)


def _normalised(s: Column) -> Column:
    return (
        F.when(s.contains(","), F.translate(s, ",.", "."))
        .when(s.rlike(GROUPED_INTEGER), F.replace(s, F.lit("."), F.lit("")))
        .otherwise(s)
    )


def br_number(c: Column | str) -> Column:
    """Parse Brazilian number text into a double.

    With a comma, dots group thousands and the comma is the decimal point. Without one, dots
    are removed only when the text is a ``d.ddd`` grouping, so ``1.230`` is 1230 and ``0.125``
    is 125, while ``-1.234`` (a sign) and ``12.5`` keep their point. Blank text, and text that
    is not a plain decimal afterwards (``1,2,3``, ``1d``, ``inf``), give NULL.
    """
    t = _normalised(br_number_text(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def br_number_is_bad(c: Column | str) -> Column:
    """True when the cell holds non-blank text that ``br_number`` cannot read."""
    s = br_number_text(c)
    return F.coalesce(s.isNotNull() & ~_normalised(s).rlike(PLAIN_DECIMAL), F.lit(False))
