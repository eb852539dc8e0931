"""Detect license statements by n-gram matching and diagonal chaining, using only Spark built-ins.

Each word trigram in a text is hashed and joined to an index of template trigrams. A match at word
i of the text and word j of a template lies on diagonal i - j. All matches of a verbatim passage
share one diagonal, and each inserted or deleted word shifts later matches to an adjacent one, so
contiguous diagonal segments are chained into spans. A span is accepted if it contains enough of
the template's words in template order. This score threshold is the only limit on insertions and
deletions.

Matching is map-side. Only the matches are shuffled, once, by document.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    dense_rank,
    exists,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from seasonlake.functions.frames import create_literal_df
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm.columns import lower_ascii, or_empty, words
from seasonlake.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate

# Matches digits, a-z and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

_DOCUMENT_KEY = ["doc_id", "text_hash", "n_words"]
_CANDIDATE_KEY = [*_DOCUMENT_KEY, "template"]
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_NGRAM_SCHEMA = """gram array<string>, template_word int, template struct<
    number: int, label: string, length: int, min_score: double, required: array<int>>"""


def find_license_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row for each text span that matches a template.

    Returns ``doc_id``, ``label``, ``template`` (its index in ``templates``), ``first_word`` and
    ``last_word`` (zero-based) and ``score``: the matched word count divided by the template or
    span length, whichever is greater. A null or empty text has no spans, and rows with the same
    ``doc_id`` and ``text`` count as one document. IDs may be null, texts are never truncated, and
    other columns are ignored. Empty input yields an empty result.
    """
    spans = _spans(docs, templates).filter("is_verified")
    template_index = col("template.number").alias("template")
    return spans.select(
        "doc_id", "template.label", template_index, "first_word", "last_word", "score"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Summarize license spans in one row per document, as defined by :func:`find_license_spans`.

    Returns ``doc_id`` and ``n_words``; for ``base_templates``, the span count ``n_base``, the
    earliest and latest span start positions ``first_word`` and ``last_word`` (null if none) and
    ``base_labels``; and across all templates, ``labels``, the best ``score`` (0 if none) and
    ``n_spans``. Labels are deduplicated, sorted and comma-separated.
    """
    templates = list(dict.fromkeys([*base_templates, *templates]))
    is_verified = col("is_verified")
    is_base = is_verified & (col("template.number") < len(set(base_templates)))

    def collect_labels(condition: Column) -> Column:
        labels = collect_set(when(condition, col("template.label")))
        return array_join(sort_array(labels), ",")

    return (
        _spans(docs, templates)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("first_word"))).alias("first_word"),
            F.max(when(is_base, col("first_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_verified).alias("labels"),
            F.max(when(is_verified, col("score")).otherwise(0.0)).alias("score"),
            count_if(is_verified).alias("n_spans"),
        )
        .drop("text_hash")
    )


def _build_template_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, int]:
    """Return the template occurrences (``places``) per n-gram hash, and the total n-gram count."""
    rows = []
    for template_index, (label, text, min_score) in enumerate(templates):
        tokens, required_positions = [], []
        for part_index, part in enumerate(
            re.split(r"[{}]", text.translate(_ASCII_LOWERCASE_TABLE))
        ):
            part_tokens = re.findall(LICENSE_WORD_PATTERN, part)
            if part_index % 2:
                required_positions += range(len(tokens), len(tokens) + len(part_tokens))
            tokens += part_tokens
        if len(tokens) < NGRAM_SIZE:
            raise ValueError(f"a template needs at least {NGRAM_SIZE} words: {text!r}")
        template = dict(
            number=template_index,
            label=label,
            length=len(tokens),
            min_score=min_score,
            required=required_positions,
        )
        rows += [
            dict(
                gram=tokens[start : start + NGRAM_SIZE],
                template_word=start,
                template=template,
            )
            for start in range(len(tokens) - NGRAM_SIZE + 1)
        ]
    ngram_hash = xxhash64(*(get("gram", offset) for offset in range(NGRAM_SIZE))).alias(
        "gram_hash"
    )
    occurrences = collect_list(struct("gram", "template_word", "template")).alias(
        "places"
    )
    return create_literal_df(spark, rows, _NGRAM_SCHEMA).groupBy(ngram_hash).agg(
        occurrences
    ), len(rows)


def _match_ngrams(docs: DataFrame, templates: Sequence[LicenseTemplate]) -> DataFrame:
    """Return all n-gram matches. Every document gets a row, with a null template if necessary."""
    ngram_index, index_size = _build_template_ngram_index(docs.sparkSession, templates)
    text, position = or_empty("text"), col("word")
    ngram_tokens = [get("words", position + offset) for offset in range(NGRAM_SIZE)]
    doc_ngrams = (
        docs.select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            words(lower_ascii(text), LICENSE_WORD_PATTERN).alias("words"),
        )
        .select("*", posexplode_outer("words").alias("word", "spelling"))
        .select(
            "doc_id",
            "text_hash",
            size("words").cast("long").alias("n_words"),
            "word",
            xxhash64(*ngram_tokens).alias("gram_hash"),
            *(
                token.alias(f"run_{offset}")
                for offset, token in enumerate(ngram_tokens)
            ),
        )
    )
    ngram = array(*(f"run_{offset}" for offset in range(NGRAM_SIZE)))
    exact_matches = F.filter("places", lambda occurrence: occurrence["gram"] == ngram)
    return (
        SkewAwareLookup(ngram_index, ["gram_hash"], index_size)
        .join(doc_ngrams, "left", spread_by=["doc_id", "word"])
        .filter(col("places").isNotNull() | (coalesce(position, lit(0)) == 0))
        .select(*_DOCUMENT_KEY, "word", inline_outer(exact_matches))
        .drop("gram")
    )


def _merge_consecutive_matches(matches: DataFrame) -> DataFrame:
    """Merge consecutive matches on a diagonal into a segment (``stretch``) with its ``first_word``."""
    diagonal = (col("word") - col("template_word")).alias("diagonal")
    diagonal_window = Window.partitionBy(*_CANDIDATE_KEY, "diagonal").orderBy("word")
    segment = struct(
        F.min("word").alias("text_start"),
        F.min("template_word").alias("template_start"),
        (F.max("word") + NGRAM_SIZE).alias("text_end"),
        (F.max("template_word") + NGRAM_SIZE).alias("template_end"),
    )
    return (
        matches.select("*", diagonal)
        .withColumn("gaps", col("word") - dense_rank().over(diagonal_window))
        .groupBy(*_CANDIDATE_KEY, "diagonal", "gaps")
        .agg(segment.alias("stretch"), F.min("word").cast("long").alias("first_word"))
    )


def _max_span_length(templates: Sequence[LicenseTemplate]) -> int:
    """Return the maximum span length, in words, that can still reach a template's ``min_score``."""
    if any(template.min_score <= 0 for template in templates):
        return Window.unboundedFollowing
    lengths = [
        len(re.findall(LICENSE_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE)))
        / min_score
        for _, text, min_score in templates
    ]
    return math.ceil(max(lengths, default=0))


def _spans(docs: DataFrame, templates: Sequence[LicenseTemplate]) -> DataFrame:
    """Return the best span starting at each segment of each document, with an ``is_verified`` flag."""
    position_window = Window.partitionBy(_CANDIDATE_KEY).orderBy("first_word")
    max_length = _max_span_length(templates)
    span = col("span")
    spans = (
        _merge_consecutive_matches(
            _match_ngrams(docs, templates).repartition(*_DOCUMENT_KEY)
        )
        .withColumn(
            "ahead",
            collect_list("stretch").over(position_window.rangeBetween(1, max_length)),
        )
        .withColumn("span", _select_best_span(col("stretch"), sort_array("ahead")))
        .withColumn(
            "rivals",
            collect_list(span).over(
                position_window.rangeBetween(-max_length, max_length)
            ),
        )
    )

    # Mostly overlapping spans match the same passage: keep the best, plus every verbatim match.
    def supersedes_span(other: Column) -> Column:
        overlap = least(span["end"], other["end"]) - greatest(
            span["start"], other["start"]
        )
        shorter_length = least(
            span["end"] - span["start"], other["end"] - other["start"]
        )
        return (2 * overlap > shorter_length) & (other > span) & (span["score"] < 1)

    return spans.select(
        *_CANDIDATE_KEY,
        "first_word",
        (span["end"] - 1).cast("long").alias("last_word"),
        span["score"].alias("score"),
        (span.isNotNull() & ~exists("rivals", supersedes_span)).alias("is_verified"),
    )


def _select_best_span(first_segment: Column, later_segments: Column) -> Column:
    """Return the best span starting at ``first_segment`` that satisfies the template, or null."""
    template_length = col("template.length")
    start = first_segment["text_start"]

    def to_span(chain: Column) -> Column:
        score = chain["matched"] / greatest(template_length, chain["text_end"] - start)
        is_valid = (score >= col("template.min_score")) & _can_skip_words(
            chain["template_end"], template_length
        )
        span = struct(
            score.alias("score"), start.alias("start"), chain["text_end"].alias("end")
        )
        return when(is_valid, span)

    best_span = array_max(
        transform(_score_chains(first_segment, later_segments), to_span)
    )
    return when(_can_skip_words(lit(0), first_segment["template_start"]), best_span)


def _can_skip_words(start: Column, end: Column) -> Column:
    """Check that the template has no required words at positions ``[start, end)``."""
    return ~exists(
        "template.required", lambda position: (start <= position) & (position < end)
    )


def _score_chains(first_segment: Column, later_segments: Column) -> Column:
    """Add to each segment the ``matched`` word count of the best chain from ``first_segment``.

    The count is null if no chain reaches the segment. A chain must advance in both the text and
    the template. Each segment picks its best predecessor, so a spurious match in an inserted
    clause cannot break the alignment.
    """

    def segment_length(segment: Column) -> Column:
        return segment["text_end"] - segment["text_start"]

    def extend_chains(chains: Column, segment: Column) -> Column:
        def count_matched_words(chain: Column) -> Column:
            added_words = least(
                segment_length(segment),
                segment["text_end"] - chain["text_end"],
                segment["template_end"] - chain["template_end"],
            )
            can_extend = (added_words > 0) & _can_skip_words(
                chain["template_end"], segment["template_start"]
            )
            return when(can_extend, chain["matched"] + added_words)

        max_matched = array_max(transform(chains, count_matched_words))
        return concat(chains, array(segment.withField("matched", max_matched)))

    return aggregate(
        later_segments,
        array(first_segment.withField("matched", segment_length(first_segment))),
        extend_chains,
    )
