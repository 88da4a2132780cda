"""Column-level functions: parsing, text cleaning and scoring rules."""

from .parsing import NA_TOKENS, na_to_null, to_number, to_time
from .scoring import flag_probability, negative_label, risk_flag
from .text import clean_text, first_word, with_bigrams, word_count, words

__all__ = [
    "NA_TOKENS", "na_to_null", "to_number", "to_time",
    "flag_probability", "negative_label", "risk_flag",
    "clean_text", "first_word", "with_bigrams", "word_count", "words",
]
