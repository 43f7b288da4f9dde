"""Column expressions for extracting and counting raw and normalised words."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all, translate

# The character classes list each character explicitly: Java's regex engine checks these with a
# single lookup, but tests ranges one at a time.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# A word delimited by ASCII whitespace, consistent with Python's ``bytes.split``.
RAW_WORD_PATTERN = r"[^\x20\x09\x0A\x0B\x0C\x0D]+"
# A run of ASCII letters, ASCII digits and non-ASCII characters.
NORMALISED_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(RAW_WORD_PATTERN), 0)


def extract_normalised_words(text: Column | str) -> Column:
    """Lowercase ASCII letters and split text on non-alphanumeric ASCII characters."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(NORMALISED_WORD_PATTERN), 0)


def count_words(text: Column | str, word_pattern: str = RAW_WORD_PATTERN) -> Column:
    """Count the words that match ``word_pattern``."""
    return regexp_count(text, lit(word_pattern)).cast("long")
