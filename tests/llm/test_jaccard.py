import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from seasonlake.llm import bitmaps, blocking, incidence, jaccard
from seasonlake.llm.similarity import SimilarityConfig
from tests.compare import collect_multiset
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import documents, tokenize_lowercase, prose, with_clashing_columns


def shingles(text: str | None, width: int) -> set:
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = prose(rng, rng.randrange(3)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build near duplicates, a transitive chain, shared passages, and threshold and edge cases."""
    rng = random.Random(6)
    base_text = prose(rng, 90)
    passage = prose(rng, 60)
    chain_words = prose(rng, 160).split()
    corpus = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
    corpus += [" ".join(chain_words[start : start + 80]) for start in range(0, 80, 8)]
    corpus += [f"{passage} {prose(rng, rng.randrange(30))}" for _ in range(60)]
    corpus += [prose(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(80)]
    boundary_words = prose(rng, 104).split()
    corpus += [" ".join(boundary_words[:length]) for length in (104, 79, 78)]
    corpus += [None, None, "", " \n", "Short  TEXT", "short\ttext", "É", "é"]
    corpus += [long_text := prose(rng, 20_000), apply_random_edits(rng, long_text, 50)]
    shared_passages = [prose(rng, rng.randrange(10, 60)) for _ in range(8)]
    corpus += [
        " ".join(rng.sample(shared_passages, rng.randrange(3, 6))) for _ in range(300)
    ]
    return dict(
        zip(rng.sample(range(-(2**40), 2**40), len(corpus)), corpus, strict=True)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(0.5, 3, block_rows=20)]
)
def test_links_and_components_match_brute_force(
    spark, texts, similarity, request, monkeypatch
):
    if similarity.block_rows == 20:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr(blocking, "_HOT_ROWS", 40)
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= similarity.exact
        )

    result_df = jaccard.near_duplicates(
        with_clashing_columns(documents(spark, texts.items())), similarity
    )
    assert collect_multiset(
        result_df, "doc_id", "n_shingles", "n_links", "component_id"
    ) == {
        (doc_id, len(shingle_sets[doc_id]), *degree_and_component): 1
        for doc_id, degree_and_component in find_connected_components(
            shingle_sets, is_near_duplicate
        ).items()
    }


def test_near_duplicate_cluster_members_are_compared_only_with_non_members(
    spark, monkeypatch
):
    rng = random.Random(24)
    base_text = prose(rng, 120)
    cluster = [f"{apply_random_edits(rng, base_text, 1)} copy{n}" for n in range(3_000)]
    original_tiles_of = blocking.tiles_of
    tile_row_counts = []

    def tiles_of_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles_of(*args)).count())
        return tiles_df

    monkeypatch.setattr(blocking, "tiles_of", tiles_of_spy)
    docs = documents(spark, enumerate([*cluster, f"{base_text} {prose(rng, 22)}"]))
    result_df = jaccard.near_duplicates(docs, SimilarityConfig(block_rows=50))
    assert collect_multiset(result_df, "n_links", "component_id") == {(3_000, 0): 3_001}
    assert tile_row_counts[0] < 1.1 * len(cluster)


def test_shingle_sets_are_shuffled_about_once_despite_shared_sentences(
    spark, monkeypatch
):
    rng = random.Random(40)
    shared_sentences = [prose(rng, 25) for _ in range(300)]
    original_multiply = jaccard._multiply
    tile_row_counts = []

    def multiply_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_multiply(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    for n_docs in (4_000, 16_000):
        texts = [" ".join(rng.sample(shared_sentences, 4)) for _ in range(n_docs)]
        jaccard.near_duplicates(documents(spark, enumerate(texts)))
    assert tile_row_counts[1] <= min(5 * tile_row_counts[0], 1.1 * 16_000)


def test_bitmap_filter_keeps_matches_and_prunes_dissimilar_sets():
    rng = np.random.default_rng(41)
    sizes = [7, 14, 28, 35, 70, 140, 280, 1_120, 5_600]
    pools = [rng.integers(-(2**63), 2**63, 2 * size) for size in sizes * 2]
    # Each pair is exactly at the threshold: the right set is shifted by 1/7 or is 1/3 larger.
    left = [pool[: len(pool) // 2] for pool in pools[:9]]
    left += [pool[: 3 * len(pool) // 14] for pool in pools[9:]]
    right = [pool[len(pool) // 14 : 8 * len(pool) // 14] for pool in pools[:9]]
    right += [pool[: 4 * len(pool) // 14] for pool in pools[9:]]
    dissimilar = [pool[len(pool) // 4 : 3 * len(pool) // 4] for pool in pools[2:9]]
    sets = left + right + dissimilar
    candidate_mask = bitmaps.compute_candidate_mask(
        pa.array(map(bitmaps.bitmap_of, sets)),
        np.array([*map(len, sets)]),
        18,
        Fraction(3, 4),
    )
    assert candidate_mask.tolist() == [True] * 36 + [False] * len(dissimilar)


def test_deduplication_keeps_one_unmodified_row_per_component(spark, no_broadcast):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (3, "c"),
        (3, "c"),
        (4, "d"),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (None, "a b")]))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [*rows[1:], (None, "a b")], 1
    )


def test_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("step_cells", [50, 1 << 21])
def test_intersection_sizes_match_brute_force(monkeypatch, step_cells):
    monkeypatch.setattr(incidence, "_STEP_CELLS", step_cells)
    rng = random.Random(7)
    sets = [
        {int(rng.paretovariate(0.3)) % 3_000 for _ in range(60)} for _ in range(150)
    ]
    list_array = pa.array(map(list, sets), pa.list_(pa.int64()))
    for left, right in [(slice(0, 70), slice(70, 150)), (slice(0, 150), slice(0, 150))]:
        expected = [
            [len(left_set & right_set) for right_set in sets[right]]
            for left_set in sets[left]
        ]
        assert (
            incidence.compute_intersection_sizes(list_array, left, right).tolist()
            == expected
        )
