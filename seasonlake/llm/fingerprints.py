"""Threshold-scaled sketches of documents (FracMinHash), with built-in functions only.

A sketch keeps every shingle whose hash lies in the lowest ``1 / scale`` of the hash range. All
documents so keep the same shingles, which has two uses. The sketch of a union is the union of the
sketches, and the share of one sketch found in another estimates containment without bias, even
between a paragraph and a book, where a sketch of fixed size holds no evidence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    base64,
    coalesce,
    col,
    concat,
    conv,
    explode,
    greatest,
    lit,
    lpad,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    unbase64,
    unhex,
    when,
    xxhash64,
)

from seasonlake.llm.columns import bind_once, lower_ascii, words

SHINGLE_WORDS = 5
# A text of n distinct shingles retains none with a chance of (1 - 1 / SCALE) ** n.
DEFAULT_SCALE = 2
_MAX_HASH = 2**63 - 1
# The leading hexadecimal digits of a hash that the text of a fingerprint keeps.
_HASH_HEX_DIGITS = 10


def fingerprint(
    text: Column, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """A struct of the text's retained ``hashes``, distinct and ascending, and a ``checksum``.

    Words are split at white space, with A to Z in lower case. A text with fewer words than a
    shingle is one shingle; a null or blank one has none. The checksum covers all words, and tells
    texts apart that are too short to retain a hash.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("scale and shingle_words must be at least 1")

    def sketch(codes: Column) -> Column:
        starts = sequence(lit(1), greatest(size(codes) - (shingle_words - 1), lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(codes, start, shingle_words)), 1
            ),
        )
        retained = sort_array(array_distinct(rescale(hashes, scale)))
        return struct(
            when(size(codes) > 0, retained).otherwise(codes).alias("hashes"),
            xxhash64(codes).alias("checksum"),
        )

    spelled = words(lower_ascii(coalesce(text, lit(""))))
    return bind_once(transform(spelled, lambda word: xxhash64(word)), sketch)


def rescale(hashes: Column, scale: int) -> Column:
    """The hashes that a coarser ``scale`` would have retained; the text is not needed again."""
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def _estimate_similarity(left: Column, right: Column, whole: Column) -> Column:
    shared = size(array_intersect(left["hashes"], right["hashes"]))
    share = coalesce(try_divide(shared, size(whole)), lit(0.0))
    return when(left["checksum"] == right["checksum"], 1.0).otherwise(share)


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too, from fingerprints.

    Texts of the same words give 1. Otherwise a ``part`` that retained nothing gives 0.
    """
    return _estimate_similarity(part, whole, part["hashes"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity, with the edge cases of :func:`containment`."""
    return _estimate_similarity(
        left, right, array_union(left["hashes"], right["hashes"])
    )


def serialize_fingerprint(sketch: Column) -> Column:
    """A fingerprint as ``checksum:hashes``, with the first five bytes of each hash in base 64.

    That takes under seven characters a hash. A shingle is then mistaken for one of a text of a
    million words about once in a million times.
    """
    shift = _MAX_HASH.bit_length() - 4 * _HASH_HEX_DIGITS
    digits = transform(
        sketch["hashes"],
        lambda value: lpad(F.hex(shiftright(value, shift)), _HASH_HEX_DIGITS, "0"),
    )
    hashes = replace(base64(unhex(array_join(digits, ""))), lit("\r\n"))
    return concat(F.hex(sketch["checksum"]), lit(":"), hashes)


def deserialize_fingerprint(text: Column) -> Column:
    """The fingerprint that :func:`to_text` wrote, to compare with others that were read back."""
    shift = _MAX_HASH.bit_length() - 4 * _HASH_HEX_DIGITS
    checksum, encoded = (substring_index(text, ":", side) for side in (1, -1))
    hashes = transform(
        words(F.hex(unbase64(encoded)), "." * _HASH_HEX_DIGITS),
        lambda digits: shiftleft(conv(digits, 16, 10).cast("long"), shift),
    )
    signed = conv(checksum, 16, -10).cast("long")
    return struct(array_distinct(hashes).alias("hashes"), signed.alias("checksum"))


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """``docs`` with the :func:`fingerprint` of a column, added or replaced under ``name``.

    Rows are independent and nothing is shuffled, so repeated rows, nulls in other columns and empty
    tables pass through as they are. A text of any length is sketched whole.
    """
    return docs.withColumn(name, fingerprint(col(text), scale))


def merge(
    sketched: DataFrame, by: Sequence[str], name: str = "fingerprint"
) -> DataFrame:
    """The sketch of each group's union of shingles, as rows of ``by`` and a hash named ``name``.

    Rows, and not one array, because a group's sketch grows with the group. Their number times the
    scale estimates the group's distinct shingles. Null is a group like any other.
    """
    return sketched.select(*by, explode(col(name)["hashes"]).alias(name)).distinct()
