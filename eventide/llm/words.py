"""What counts as a word or a line, shared by the text operators.

Words are maximal runs of characters other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return).  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array column."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8; bytes.split() parts at the same six characters."""
    return text.encode("utf-8", "surrogatepass").split() if text else []
