"""Quality filters that adapt to each language and source, using only built-in Spark functions.

Two fixed rules reject texts that are too short or too repetitive. Every other text is mapped to a
feature vector of transformed statistics. A minimum covariance determinant estimate, which is
robust to low-quality outliers, is fitted per language and source, and a text is rejected if its
Mahalanobis distance from that estimate is too large. Symbols that are common in one source can
therefore still be flagged in another.

Text statistics are computed once, during the scan, and only they are stored or shuffled. The
estimates are a plain table, so they can be fitted on a trusted corpus and reused on later crawls.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm import robust_covariance
from seasonlake.llm.columns import NON_SPACE_PATTERN, bind_once, or_empty, words
from seasonlake.llm.robust_covariance import RobustCovarianceEstimator
from seasonlake.llm.tasks import workspace
from seasonlake.storage.scratch import ScratchFolder, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# Each feature and its scale, which is the random variation expected in clean prose.
# Share features are square-root transformed to stabilise the variance of counts.
FEATURE_SCALES = {
    "log_word_length": 0.04,
    "vocabulary_growth": 0.02,
    "symbol_share": 0.05,
    "non_letter_share": 0.05,
    "capital_share": 0.05,
    "duplicate_line_share": 0.15,
    "repeated_word_share": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """A text needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated n-grams.

    ``false_alarms`` is the outlier test's false positive rate for normally distributed features.
    A source with fewer than ``min_texts`` distinct texts falls back to the estimate for its
    language. Outlier detection is skipped for languages below that minimum.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-4
    min_texts: int = 50
    estimator: RobustCovarianceEstimator = RobustCovarianceEstimator()

    def __post_init__(self):
        if not 0 < self.false_alarms < 1:
            raise ValueError("false_alarms must lie between 0 and 1")

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def is_kept(self) -> Column:
        max_distance = (
            robust_covariance.chi_square_quantile(
                1 - self.false_alarms, len(FEATURE_SCALES)
            )
            ** 0.5
        )
        return ~self.base_failed() & (zeroifnull("distance") <= max_distance)


def fit(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit the estimates :func:`judge` would use for ``docs`` and return them as a reusable table.

    There is one row per source and per language with enough texts: ``group`` (a hash of its name),
    ``n`` (distinct texts), and the ``mean``, ``precision`` and ``log_det`` of its feature vectors.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        return _fit_group_estimates(
            scratch.materialize(_compute_text_stats(docs)), rules
        )


def judge(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    estimates: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    Words are split on whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words in repeated
    trigrams. ``distance`` is the robust Mahalanobis distance, or null if a fixed rule fails or there
    is no estimate. With ``estimates`` from :func:`fit`, each row is evaluated independently.

    A null text has no words, and a null ``lang`` or ``source`` forms its own group. Duplicate texts
    and rows count once in an estimate and get the same result. The distance threshold is inclusive.
    Null ids pass through, texts are never truncated, other columns are ignored, and empty input
    gives empty output.
    """
    stats = materialize(_compute_text_stats(docs, col("doc_id").cast("long")))
    return _with_distance(stats, estimates, rules).select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        rules.base_failed().alias("base_failed"),
        rules.is_kept().alias("kept"),
        "distance",
    )


def find_rejected_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    estimates: DataFrame | None = None,
) -> DataFrame:
    """Return the ``doc_id``, ``reason`` and ``distance`` of each row that :func:`judge` rejects.

    In order of precedence, the reason is ``too_short``, ``repetitive``, or the feature in
    ``FEATURE_SCALES`` that contributes most to the distance. Ties go to the first feature.
    """
    stats = materialize(_compute_text_stats(docs, col("doc_id").cast("long")))
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(rules.base_failed(), "repetitive")
        .otherwise(get(lit(list(FEATURE_SCALES)), "farthest"))
    )
    rejected = _with_distance(stats, estimates, rules).filter(~rules.is_kept())
    return rejected.select("doc_id", reason.alias("reason"), "distance")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    estimates: DataFrame | None = None,
) -> DataFrame:
    """Filter ``docs`` to the rows :func:`judge` keeps, with all columns. No id column is required."""
    stats = materialize(_compute_text_stats(docs))
    scored = _with_distance(stats, estimates, rules)
    rejected = materialize(scored.filter(~rules.is_kept()).select("version").distinct())
    keyed_docs = docs.select(struct("*").alias("row"), _version_hash())
    # Spark cannot hash map columns, so salt duplicate texts by the row cast to a string.
    salt_cols = [col("row").cast("string")]
    return (
        SkewAwareLookup(rejected, ["version"])
        .join(keyed_docs, "left_anti", spread_by=salt_cols)
        .select("row.*")
    )


def _version_hash() -> Column:
    return xxhash64(_source_group_key(), or_empty("text")).alias("version")


def _source_group_key() -> Column:
    """Hash ``lang`` and ``source``, serialised as JSON because ``xxhash64`` skips nulls."""
    return xxhash64(to_json(array("lang", "source"))).alias("source_group")


def _compute_text_stats(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_lines": size(lines),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lang_group = xxhash64(to_json(array("lang"))).alias("lang_group")
    keyed_docs = docs.select(
        *passthrough_cols,
        _source_group_key(),
        lang_group,
        _version_hash(),
        or_empty("text"),
    )
    return keyed_docs.select(
        "*", inline(transform(array(words(text)), build_counts))
    ).drop("text")


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, avoiding quadratic work."""
    starts = sequence(lit(1), size(tokens) - (REPEAT_NGRAM_SIZE - 1))

    def build_ngram(start: Column) -> Column:
        ngram = array_join(F.slice(tokens, start, REPEAT_NGRAM_SIZE), " ")
        return struct(ngram.alias("run"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["run"].isin(
                get(ngrams, index - 1)["run"], get(ngrams, index + 1)["run"]
            )

        repeat_starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            repeat_starts,
            lambda start: sequence(start, start + (REPEAT_NGRAM_SIZE - 1)),
        )
        return size(array_distinct(flatten(positions)))

    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return when(
        size(tokens) > REPEAT_NGRAM_SIZE, bind_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def _feature_vector() -> Column:
    """Build the scaled feature vector. Text length is excluded so long texts are not penalised."""

    def sqrt_ratio(numerator: str, denominator: str) -> Column:
        return sqrt(col(numerator) / greatest(denominator, lit(1)))

    features = {
        "log_word_length": log1p("word_chars") - log1p("n_words"),
        "vocabulary_growth": log(col("n_distinct_words") + 2) / log(col("n_words") + 2),
        "symbol_share": sqrt_ratio("n_symbols", "n_words"),
        "non_letter_share": sqrt_ratio("n_non_letters", "word_chars"),
        "capital_share": sqrt_ratio("n_capitals", "word_chars"),
        "duplicate_line_share": sqrt_ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": sqrt_ratio("n_repeat_words", "n_words"),
    }
    return array(
        *(features[name] / scale for name, scale in FEATURE_SCALES.items())
    ).alias("vector")


def _fit_group_estimates(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a robust covariance estimate for each source and each language with enough texts."""
    vectors = (
        stats.filter(~rules.base_failed())
        .dropDuplicates(["version"])
        .select(
            explode(array("source_group", "lang_group")).alias("group"),
            _feature_vector(),
        )
    )
    with workspace(stats.sparkSession) as scratch:
        stored_vectors = scratch.materialize(vectors)
        eligible_groups = (
            stored_vectors.groupBy("group")
            .count()
            .filter(col("count") >= rules.min_texts)
        )
        lookup = SkewAwareLookup(
            scratch.materialize(eligible_groups.select("group")), ["group"]
        )
        eligible_vectors = scratch.materialize(
            lookup.join(stored_vectors, "left_semi", spread_by=["vector"])
        )
        return materialize(
            robust_covariance.fit(
                eligible_vectors, len(FEATURE_SCALES), scratch, rules.estimator
            )
        )


def _with_distance(
    stats: DataFrame, estimates: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Add ``distance`` and its top feature ``farthest``, by source with a fallback to language."""
    estimates = _fit_group_estimates(stats, rules) if estimates is None else estimates
    lookup = robust_covariance.build_estimate_lookup(
        estimates.select("group", "mean", "precision"), len(FEATURE_SCALES)
    )
    squared_distance = when(
        ~rules.base_failed(),
        robust_covariance.squared_mahalanobis_distance(len(FEATURE_SCALES)),
    )
    score_cols = {
        "distance": sqrt(F.abs(squared_distance)),
        "farthest": robust_covariance.farthest(len(FEATURE_SCALES)),
    }
    scored = stats.select(
        "*", _feature_vector(), *(lit(None).alias(name) for name in score_cols)
    )
    for group_col in ("source_group", "lang_group"):
        keyed = scored.withColumn("group", col(group_col))
        joined = lookup.join(keyed, "left", spread_by=stats.columns)
        coalesced_cols = (
            coalesce(name, value).alias(name) for name, value in score_cols.items()
        )
        scored = joined.select(*stats.columns, "vector", *coalesced_cols)
    return scored
