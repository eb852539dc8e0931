"""Select and tokenize an item's display title."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Regex character class body matching Unicode whitespace and the four information separators.
_WHITE_SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"


def has_english_title() -> Column:
    """Return whether ``title_english`` contains a non-whitespace character."""
    return col("title_english").rlike(f"[^{_WHITE_SPACE}]").eqNullSafe(True)


def display_title() -> Column:
    """Return ``title_english``, falling back to ``title`` if it is null or blank."""
    return when(has_english_title(), col("title_english")).otherwise(col("title"))


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into lowercase words of two or more letters, preserving order.

    Characters other than a-z and whitespace are removed rather than treated as delimiters, so
    "Don't" becomes ``dont``.
    """
    normalized_text = regexp_replace(lower(text), f"[^a-z{_WHITE_SPACE}]+", "")
    return regexp_extract_all(normalized_text, lit("[a-z]{2,}"), 0)
