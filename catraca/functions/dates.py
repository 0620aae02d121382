"""Month names, hour bands and day-first timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catraca.functions.text import _col, ustrip
from catraca.schema import MONTH_ABBREVIATIONS, PORTUGUESE_ACCENTS, PORTUGUESE_PLAIN

# A date that starts with its day, d/M/yyyy or d-M-yyyy.
DAYFIRST = "^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})"
# Such a date or an ISO one, yyyy-M-d, with an optional H:mm, :ss and .fraction; nothing may follow, not even a line end.
TIMESTAMP = rf"(?:{DAYFIRST}|^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?: [0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?)?\z"
FOUR_DIGIT_YEAR = r"^[0-9]{4}$"


def month_number(c: Column | str, default: int | None = 1) -> Column:
    """Month 1-12 from Portuguese month text (``Março``, ``05 - MAIO``, ``dez/25``, ``fev.``).

    The text is lower-cased, Portuguese accents are folded, everything but a-z is dropped and the
    first three letters are looked up. Anything else, digits alone and NULL give ``default``.
    """
    key = F.left(
        F.regexp_replace(F.translate(F.lower(_col(c)), PORTUGUESE_ACCENTS, PORTUGUESE_PLAIN), "[^a-z]", ""),
        F.lit(3),
    )
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), key)
    found = F.when(pos > 0, pos.cast("int"))
    return found if default is None else F.coalesce(found, F.lit(default))


def hour_band(c: Column | str) -> Column:
    """Hour from hour-band text: the first run of one or two ASCII digits (``07h às 08h`` is 7).

    There is no range check, so ``730`` is 73; text without digits gives NULL.
    """
    digits = F.regexp_extract(_col(c), "[0-9]{1,2}", 0)
    return F.when(digits != "", digits.cast("int"))


def dayfirst_timestamp(c: Column | str) -> Column:
    """Timestamp without time zone from day-first text, with ISO text read as year-month-day.

    Accepted: ``01/05/2025``, ``1-5-2025 7:15``, ``01/05/2025 07:15:00.123`` and
    ``2025-05-01 07:15:00``. Anything else, or an impossible date such as ``31/02/2025``, is NULL.
    """
    c = _col(c)
    # Spark's cast reads ISO text many times faster than a datetime pattern does, and without time zones.
    return F.when(c.rlike(TIMESTAMP), F.regexp_replace(c, DAYFIRST, "$3-$2-$1").try_cast("timestamp_ntz"))


def month_start(year_text: Column | str, month: Column) -> Column:
    """First day of the month when the year text, trimmed, is exactly four digits; else NULL."""
    y = ustrip(_col(year_text))
    year = F.when(y.rlike(FOUR_DIGIT_YEAR), y.cast("int"))
    return F.when((year >= 1) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
