"""Column expressions that type raw export text.

Exports carry every value as text. These helpers turn missing-value tokens into
NULL and parse numbers and timestamps strictly, so that a malformed value becomes
NULL instead of failing the job or being half-parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the exports; matched exactly, untrimmed.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal literal: optional sign, digits with optional fraction (or a
# leading-dot fraction), optional exponent. No hex, no suffixes, no words, and
# nothing after it: unlike $, \z does not pass over a final line break.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Accepted timestamp layouts: a date, or a date with a time of day.
TIMESTAMP_LITERAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def na_to_null(col: Column | str, tokens=NA_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value as text."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.isin(list(tokens)), F.lit(None).cast("string")).otherwise(text)


def to_number(col: Column | str) -> Column:
    """Strict text-to-double parse.

    Leading and trailing spaces are trimmed; anything that is not a decimal
    literal becomes NULL, as do values that overflow to infinity.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    parsed = F.when(trimmed.rlike(DECIMAL_LITERAL), trimmed.try_cast("double"))
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(finite, parsed)


def to_time(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` to a zone-less timestamp.

    Other layouts and impossible dates (such as February 30th) give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_LITERAL), c.try_cast("timestamp_ntz"))
