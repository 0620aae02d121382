"""Column expressions that parse and clean the raw text of ticketing exports.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from catraca.functions.dates import dayfirst_timestamp, hour_band, month_number, month_start
from catraca.functions.numbers import br_number, br_number_is_bad, br_number_text
from catraca.functions.text import clean_label, raw_label, ustrip

__all__ = [
    "br_number",
    "br_number_is_bad",
    "br_number_text",
    "clean_label",
    "dayfirst_timestamp",
    "hour_band",
    "month_number",
    "month_start",
    "raw_label",
    "ustrip",
]
