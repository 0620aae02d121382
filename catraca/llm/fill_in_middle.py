"""Fill-in-the-middle training text: documents cut into prefix, middle and suffix at line ends, and put in another order.

``regexp_count`` gives a text's number of lines n. Two cuts 0 <= a <= b <= n then make a pattern of the row's own, whose
counted groups take a lines, b - a lines and the rest, so that one match captures all three parts and one replacement writes them
in their new order. The counts are possessive: the regex engine steps through the lines in a loop and never goes back, whatever a text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One line with its end, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: For each form the text that replaces a match of the three parts.
_ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
#: For each form its pattern, and the parts' places in it in reading order.
_READ = {"psm": (f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2"), "spm": (f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32, the same for a doc_id wherever and whenever they are drawn."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text, other columns ignored).

    ``n`` is the number of lines. Of all documents ``percent`` % are put in another order, and of these ``suffix_first`` % with the suffix first
    (``spm``), the others with the prefix first (``psm``). Cuts and forms are drawn from ``seed`` and doc_id. The others stay as they are
    (``plain``, no part lengths), and so do empty texts and those that hold one of the three marks already, so that
    :func:`restored` always gives the text back. A null text counts as empty; rows without a doc_id share one draw; rows that
    repeat one draw alike. An empty table gives no rows.
    """
    first, second, whether, which = _draws(F.col("doc_id"), seed)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (whether % 100 >= percent)
    rows = rows.select("doc_id", "text", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"), F.when(plain, "plain").when(which % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    rows = rows.withColumns({"a": F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)), "b": F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1))})
    pattern = F.format_string(f"(?s)^((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)$", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", _ORDERS["spm"]).otherwise(_ORDERS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))

    # The marks occur once each, so they bound the parts: before the middle stand the prefix and the suffix.
    between = lambda mark, end: F.locate(end, F.col("output")) - F.locate(mark, F.col("output")) - len(mark)
    prefix = F.when(F.col("form") == "psm", between(PREFIX, SUFFIX)).when(F.col("form") == "spm", between(PREFIX, MIDDLE))
    middle = F.when(F.col("form") != "plain", F.length("output") - F.locate(MIDDLE, F.col("output")) - len(MIDDLE) + 1)
    return rows.select("doc_id", "n", "form", prefix.cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars"), "output")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    text = output
    for name, (pattern, order) in _READ.items():
        text = F.when(form == name, F.regexp_replace(output, pattern, order)).otherwise(text)
    return text
