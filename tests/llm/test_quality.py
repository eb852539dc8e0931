"""Tests for quality filtering. All low-quality text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map

from seasonlake.llm import quality, robust_covariance
from seasonlake.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
    chi_square_cdf,
)
from seasonlake.storage.scratch import ScratchFolder
from tests.compare import collect_multiset
from tests.llm.corpus import (
    DOCUMENTS_WITH_LANGUAGE_SCHEMA,
    assert_built_in_only,
    collect_by_id,
    table,
    with_clashing_columns,
)

VECTOR_SCHEMA = pa.schema({"group": pa.int64(), "vector": pa.list_(pa.float64())})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_counts(text: str | None) -> tuple:
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def make_clean_text(rng: random.Random, word_suffix: str = "") -> str:
    lengths = (rng.randrange(2, 9) for _ in range(rng.randrange(60, 300)))
    return " ".join(
        "".join(rng.choices("etaoinshr", k=length)) + word_suffix for length in lengths
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(34)
    parts = [
        "a",
        "b",
        "A",
        "a b c",
        "\n",
        "\n",
        " ",
        "\r",
        "\x0b",
        "#<",
        "é ",
        "\U0001f600",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(200)]
    texts += [None, "", " \n \n", "a a a", "a a a a", "x\nx\r\nx", "y " * 100_000]
    texts += [" ".join(f"w{n % cycle}" for n in range(52)) for cycle in (38, 39, 40)]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, "a", "s", "en")
    ] * 2
    verdicts = quality.judge(
        with_clashing_columns(table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA))
    )
    assert_built_in_only(verdicts)
    assert collect_multiset(verdicts.drop("kept", "distance")) == Counter(
        (n, *reference_base_counts(text)) for n, text, *_ in rows
    )
    assert (
        verdicts.filter("base_failed AND (kept OR distance IS NOT NULL)").count() == 0
    )


def test_outliers_are_detected_per_source(spark, no_broadcast):
    rng = random.Random(35)
    uppercase_text = make_clean_text(rng).upper()
    cases = [
        *[(make_clean_text(rng), "books", "en", True) for _ in range(400)],
        *[(make_clean_text(rng, "##"), "books", "en", False) for _ in range(120)],
        *[(uppercase_text, "books", "en", False)] * 900,
        *[(make_clean_text(rng, "##"), "code", "en", True) for _ in range(60)],
        (" ".join(make_clean_text(rng) for _ in range(200)), "books", "en", True),
        (make_clean_text(rng), None, "en", True),
        (make_clean_text(rng, "##"), None, "en", False),
        (make_clean_text(rng, "##"), "en", None, True),
        ("too short", "books", "en", False),
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA))
    expected_ids = [n for n, case in enumerate(cases) if case[3]]
    assert collect_multiset(quality.drop_low_quality(docs)) == collect_multiset(
        docs.filter(docs.doc_id.isin(expected_ids))
    )


@pytest.fixture(scope="module")
def trusted(spark, tmp_path_factory):
    """Return estimates fitted on a clean corpus and round-tripped through Parquet."""
    rng = random.Random(48)
    path = str(tmp_path_factory.mktemp("quality") / "estimates")
    rows = [(n, make_clean_text(rng), "books", "en") for n in range(120)]
    quality.fit(table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA)).write.parquet(path)
    return spark.read.parquet(path)


def test_saved_estimates_filter_mostly_low_quality_crawl(spark, trusted, no_broadcast):
    rng = random.Random(49)
    rows = [
        (n, make_clean_text(rng, "##" * (n >= 5)), "books", "en") for n in range(100)
    ]
    crawl = table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA).withColumn(
        "headers", create_map("lang", "source")
    )
    filtered = quality.drop_low_quality(crawl, estimates=trusted)
    assert filtered.orderBy("doc_id").collect() == crawl.filter("doc_id < 5").collect()


def test_rejected_documents_include_reason(spark, trusted):
    rng = random.Random(50)
    cases = [
        (make_clean_text(rng), "books", "en", None),
        (make_clean_text(rng).upper(), "books", "unknown", None),
        (None, None, None, "too_short"),
        ("again " * 49, "books", "en", "too_short"),
        ("again " * 50, "books", "en", "repetitive"),
        (make_clean_text(rng).upper(), "books", "en", "capital_share"),
        (make_clean_text(rng, "#"), "unknown", "en", "symbol_share"),
        (make_clean_text(rng, "7"), "books", "en", "non_letter_share"),
        (make_clean_text(rng, "etaoinshr"), "books", "en", "log_word_length"),
    ]
    docs = with_clashing_columns(
        table(
            spark,
            [(n, *case[:3]) for n, case in enumerate(cases)],
            DOCUMENTS_WITH_LANGUAGE_SCHEMA,
        )
    )
    verdicts = collect_by_id(quality.judge(docs, estimates=trusted))
    assert [verdicts[n].kept for n in range(len(cases))] == [
        not case[3] for case in cases
    ]
    assert collect_multiset(
        quality.find_rejected_documents(docs, estimates=trusted)
    ) == {
        (n, case[3], verdicts[n].distance): 1 for n, case in enumerate(cases) if case[3]
    }
    assert (
        quality.find_rejected_documents(docs.limit(0), estimates=trusted).count() == 0
    )


def exhaustive_estimate(
    points: np.ndarray, estimator: RobustCovarianceEstimator
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the reweighted minimum covariance determinant estimate by exhaustive search."""
    dimensions = points.shape[1]

    def estimate(subset: np.ndarray, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(dimensions)

    subsets = combinations(points, int(np.ceil(estimator.support * len(points))))
    estimates = (estimate(np.array(subset), estimator.support) for subset in subsets)
    mean, covariance = min(estimates, key=lambda candidate: np.linalg.det(candidate[1]))
    squared_distances = (
        (points - mean) @ np.linalg.inv(covariance) * (points - mean)
    ).sum(axis=1)
    is_inlier = squared_distances <= chi_square_quantile(estimator.inliers, dimensions)
    return estimate(points[is_inlier], estimator.inliers)


def test_estimates_match_exhaustive_search_and_known_distribution(spark):
    rng = np.random.default_rng(36)
    estimator = RobustCovarianceEstimator(support=0.75)
    cholesky_factor = np.array([[9.0, 0, 0], [6, 4, 0], [-3, 2, 5]])

    def sample_points(num_inliers: int, num_outliers: int) -> np.ndarray:
        outliers = rng.normal([60, -90, 0], 1, (num_outliers, 3))
        return np.vstack(
            [
                rng.normal(size=(num_inliers, 3)) @ cholesky_factor.T + [1, 2, 3],
                outliers,
            ]
        )

    groups = [
        *(sample_points(9, 3) for _ in range(8)),
        np.ones((5, 3)),
        sample_points(20_000, 2_000),
    ]
    rows = [
        (group, point.tolist())
        for group, points in enumerate(groups)
        for point in points
    ]
    with ScratchFolder(spark) as scratch:
        estimates = collect_by_id(
            robust_covariance.fit(
                table(spark, rows, VECTOR_SCHEMA), 3, scratch, estimator
            )
        )
    covariances = [
        np.linalg.inv(np.reshape(estimates[n].precision, (3, 3))) for n in range(10)
    ]
    for group, points in enumerate(groups[:-1]):
        mean, covariance = exhaustive_estimate(points, estimator)
        assert estimates[group].mean == pytest.approx(mean)
        assert covariances[group] == pytest.approx(covariance)
        assert estimates[group].log_det == pytest.approx(
            np.linalg.slogdet(covariance)[1]
        )
    assert estimates[9].mean == pytest.approx([1, 2, 3], abs=0.2)
    assert covariances[9] == pytest.approx(
        cholesky_factor @ cholesky_factor.T + np.eye(3), rel=0.08
    )


@pytest.mark.parametrize(
    ("dimensions", "tabulated"), [(1, 5.024), (2, 7.378), (7, 16.013)]
)
def test_chi_square_quantiles(dimensions, tabulated):
    assert chi_square_quantile(0.975, dimensions) == pytest.approx(tabulated, abs=1e-3)


def test_empty_input(spark):
    assert quality.judge(table(spark, [], DOCUMENTS_WITH_LANGUAGE_SCHEMA)).count() == 0
