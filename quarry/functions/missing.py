"""Missing-value tests shared by filters and fills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that stand for a missing value in uploaded text.
MISSING_WORDS = ["null", "NULL"]
# Tokens that a fill treats as missing, besides NULL (no trimming).
MISSING_TOKENS = ["", "''", '""', "null", "NULL"]


def is_blank_or_null_word(col: str | Column) -> Column:
    """NULL, blank after trimming spaces (U+0020), or exactly ``null``/``NULL``."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    return c.isNull() | (F.trim(c) == F.lit("")) | c.isin(MISSING_WORDS)


def is_missing_token(col: str | Column, text: bool = True) -> Column:
    """NULL, or for text exactly one of :data:`MISSING_TOKENS`."""
    c = F.col(col) if isinstance(col, str) else col
    if not text:
        return c.isNull()
    return c.isNull() | c.cast("string").isin(MISSING_TOKENS)
