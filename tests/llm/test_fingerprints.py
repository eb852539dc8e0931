import random
from functools import reduce

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from seasonlake.llm import fingerprints
from seasonlake.llm.fingerprints import containment, fingerprint, jaccard_similarity
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_built_in_only,
    collect_by_id,
    documents,
    tokenize_lowercase,
    prose,
    with_clashing_columns,
)


def compute_similarities(spark, pairs, scale: int) -> list[tuple[float, float]]:
    """Return each pair's containment (first text in the second) and Jaccard similarity."""
    pairs_df = documents(
        spark, [(n, left, right) for n, (left, right) in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.select(
        "doc_id",
        *(fingerprint(col(name), scale).alias(name) for name in ("text", "source")),
    )
    left, right = col("text"), col("source")
    rows = fingerprints_df.select(
        "doc_id", containment(left, right), jaccard_similarity(left, right)
    ).collect()
    return [tuple(row[1:]) for row in sorted(rows)]


def reference_sketch(text: str, scale: int) -> set[tuple]:
    """Return the sampled shingles. Spark seeds each array element's hash with the previous hash."""

    def chain_hash(seed: int, word: str) -> int:
        return xxh64_intdigest(
            xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), seed
        )

    words = tokenize_lowercase(text)
    shingles = {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }
    return {
        shingle
        for shingle in shingles
        if reduce(chain_hash, shingle, 42) < 2**64 / scale
    }


@pytest.mark.parametrize("scale", [2, 5])
def test_similarity_matches_reference_before_and_after_serialization(spark, scale):
    rng = random.Random(42)
    pairs = [
        [prose(rng, rng.randrange(200), vocabulary=3) for _ in "ab"] for _ in range(200)
    ]
    expected = []
    for texts in pairs:
        left, right = (reference_sketch(text, scale) for text in texts)
        scores = (
            len(left & right) / max(len(base_set), 1)
            for base_set in (left, left | right)
        )
        expected.append((1, 1) if texts[0] == texts[1] else tuple(scores))
    assert compute_similarities(spark, pairs, scale) == expected
    left, right = (
        fingerprints.deserialize_fingerprint(
            fingerprints.serialize_fingerprint(fingerprint(col(name), scale))
        )
        for name in ("text", "source")
    )
    round_trip_df = documents(
        spark, [(n, *pair) for n, pair in enumerate(pairs)]
    ).select(left, right)
    actual = (
        round_trip_df.toDF("left", "right")
        .select(containment(col("left"), col("right")))
        .collect()
    )
    assert [row[0] for row in actual] == [score for score, _ in expected]


def test_serialized_fingerprint_is_much_shorter_than_text(spark):
    docs_df = documents(spark, [(1, text := prose(random.Random(43), 2_000))])
    [serialized] = docs_df.select(
        fingerprints.serialize_fingerprint(fingerprint(col("text")))
    ).first()
    assert len(serialized) < 0.65 * len(text) and serialized.isprintable()


def test_estimates_are_exact_at_scale_one(spark):
    pairs = [
        ("a b c d e f", "x A  b\tc d e f g"),
        ("a b c d e f", "f e d c b a"),
        ("two words", "TWO\nwords"),
        ("É", "é"),
        (None, " "),
        ("", "text"),
    ]
    assert compute_similarities(spark, pairs, 1) == [
        (1, 0.5),
        (0, 0),
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
    ]


def test_detects_passage_in_very_long_text(spark):
    rng = random.Random(2)
    passage = prose(rng, 1_000)
    unrelated_text = prose(rng, 1_000)
    long_text = f"{prose(rng, 100_000)} {passage} {prose(rng, 100_000)}"
    queries = passage, f"{passage} {unrelated_text}", unrelated_text
    full_match, half_match, no_match = compute_similarities(
        spark, [(query, long_text) for query in queries], 8
    )
    assert full_match[0] == 1 and full_match[1] < 0.01
    assert half_match[0] == pytest.approx(0.5, abs=0.1)
    assert no_match == (0, 0)


def test_detects_containment_of_short_texts(spark):
    rng = random.Random(4)
    passages = [prose(rng, 20) for _ in range(500)]
    pairs = [
        (passage, f"{prose(rng, 30)} {passage} {prose(rng, 30)}")
        for passage in passages
    ]
    assert {
        score
        for score, _ in compute_similarities(spark, pairs, fingerprints.DEFAULT_SCALE)
    } == {1}


def test_rescales_and_merges_sketches(spark):
    words = prose(random.Random(3), 8_000).split()
    texts = [(words[:5_000], "parts"), (words[4_000:], "parts"), (words, None)]
    docs_df = documents(
        spark, [(n, " ".join(part), group) for n, (part, group) in enumerate(texts)]
    )
    fingerprints_df = fingerprints.with_fingerprints(docs_df)
    merged_rows = fingerprints.merge(fingerprints_df, ["source"]).collect()
    full_text_hashes = collect_by_id(fingerprints_df)[2].fingerprint.hashes
    assert len(full_text_hashes) == pytest.approx(
        8_000 / fingerprints.DEFAULT_SCALE, rel=0.15
    )
    for group in ("parts", None):
        assert (
            sorted(row.fingerprint for row in merged_rows if row.source == group)
            == full_text_hashes
        )
    rescaled_hashes = fingerprints.rescale(col("fingerprint.hashes"), 50)
    assert (
        fingerprints_df.filter(
            rescaled_hashes == fingerprint(col("text"), 50)["hashes"]
        ).count()
        == 3
    )


def test_handles_edge_case_rows_without_a_shuffle(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(None, "a"), (None, "a"), (1, "b"), (2, None), (3, "")])
    )
    result_df = fingerprints.with_fingerprints(docs_df, name="hashes")
    serialized = [
        row[0]
        for row in result_df.select(
            fingerprints.serialize_fingerprint(col("hashes"))
        ).collect()
    ]
    assert result_df.columns == docs_df.columns
    assert (
        serialized[0]
        == serialized[1]
        != serialized[2]
        != serialized[3]
        == serialized[4]
    )
    fingerprints_df = fingerprints.with_fingerprints(
        spark.range(3).selectExpr("string(id) AS text")
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    assert_built_in_only(fingerprints_df)
    assert fingerprints.with_fingerprints(documents(spark, [])).count() == 0
