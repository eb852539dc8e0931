"""Column expressions over texts, made of built-in functions only."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_SPACE_PATTERN}+"


def or_empty(name: str) -> Column:
    """A string column with null as the empty text, and broken UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit(""))).alias(name)


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; all other letters stay as they are."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column) -> Column:
    """The number of runs of anything but white space; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def truncate_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, with its own white space."""
    pieces = split(text, f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})")
    return array_join(F.slice(pieces, 1, count.cast("int")), "")


def extract_host(url: Column) -> Column:
    """The host in lower case, without user, port and a leading ``www.``; null if there is none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
