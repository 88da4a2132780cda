"""Column expressions for review text.

``clean_text`` reduces free text to lower-case ASCII words separated by single
spaces. It runs entirely inside the JVM (three regular expressions and a trim),
so it stays in whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's ``str.isspace`` sees it: tab to carriage
# return, the four information separators, space, next-line, and every Unicode
# space, line or paragraph separator (which includes the no-break space).
_WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"

# A web address: a scheme or "www." anywhere, even inside a word, and at least
# one following non-whitespace character; it runs to the next whitespace.
URL_PATTERN = r"(?:https?://|www\.)[^" + _WHITESPACE + r"]+"

# A markup tag: the shortest "<...>" span that does not cross a line feed
# (a carriage return may be inside).
TAG_PATTERN = r"<[^\n]*?>"

# Runs of anything but lower-case ASCII letters and digits.
NON_WORD_PATTERN = r"[^a-z0-9]+"


def clean_text(col: Column | str) -> Column:
    """Normalise text: lower-case, drop URLs and tags, keep ``a-z0-9`` words.

    NULL becomes the empty string. The result matches
    ``^([a-z0-9]+( [a-z0-9]+)*)?$`` and cleaning it again changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.coalesce(c.cast("string"), F.lit("")))
    # Looking for a fixed string first spares most texts the slower patterns.
    text = F.when(text.contains("://") | text.contains("www."), F.regexp_replace(text, URL_PATTERN, " ")).otherwise(text)
    text = F.when(text.contains("<"), F.regexp_replace(text, TAG_PATTERN, " ")).otherwise(text)
    text = F.regexp_replace(text, NON_WORD_PATTERN, " ")
    return F.trim(text)


def word_count(col: Column | str) -> Column:
    """Number of space-separated words of already cleaned text (0 for '')."""
    c = F.col(col) if isinstance(col, str) else col
    spaces = F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    return F.when(c == "", 0).otherwise(spaces + 1).cast("bigint")


def first_word(col: Column | str) -> Column:
    """First word of already cleaned text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, " ", 1)


def words(col: Column | str, min_length: int = 2) -> Column:
    """Array of the words of cleaned text with at least ``min_length`` characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, " "), lambda w: F.length(w) >= min_length)


def with_bigrams(words_col: Column) -> Column:
    """Words followed by every pair of consecutive words joined by one space.

    ``words_col`` should be a column reference: the pairs are formed with
    ``zip_with`` over two slices, which evaluates the array once per row.
    """
    n = F.greatest(F.size(words_col) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words_col, 1, n), F.slice(words_col, 2, n),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words_col, pairs)
