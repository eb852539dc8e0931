import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif

from seasonlake.llm import embedding_dedup
from seasonlake.llm.embedding_dedup import QuantizedVectors, iter_candidate_pairs
from tests.compare import collect_multiset, get_physical_plan
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def is_link(left: np.ndarray, right: np.ndarray) -> bool:
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return len(left) == len(right) and left @ right / norm_product >= 0.95


@pytest.mark.parametrize(
    ("tile_rows", "is_readable"), [(70, True), (50, True), (70, False)]
)
def test_degrees_and_components_match_brute_force(
    spark, monkeypatch, tile_rows, is_readable
):
    """Cover odd and even tile counts, and storage that Arrow cannot open."""
    if not is_readable:
        monkeypatch.setattr(embedding_dedup, "_in_arrow", lambda directory: None)
    rng = np.random.default_rng(9)
    vectors = list(rng.normal(size=(120, 24)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.94, 1)) for _ in range(120)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.95 + (-1) ** n * 1e-9)
        for n in range(1, 40)
    ]
    vectors += [vectors[2]] * 30 + [
        vectors[2] * 1e-9,
        np.ones(3),
        np.array([1, 1, 1.1]),
    ]
    vectors_by_id = dict(
        zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True)
    )
    vectors_df = table(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors_by_id.items()],
        SCHEMA,
    )
    result_df = embedding_dedup.near_duplicates(
        with_clashing_columns(vectors_df), tile_cells=tile_rows * 24
    )
    assert collect_multiset(result_df) == {
        (vec_id, degree, component_id, vec_id == component_id): 1
        for vec_id, (degree, component_id) in find_connected_components(
            vectors_by_id, is_link
        ).items()
    }


def test_tiles_are_not_replicated_per_tile_pair(spark, monkeypatch):
    original_screened = embedding_dedup._screened
    plans = []

    def capture_plan(*args):
        plans.append(get_physical_plan(candidates_df := original_screened(*args)))
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_screened", capture_plan)
    embedding_dedup.near_duplicates(
        table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA)
    )
    assert "Generate" not in plans[0] and plans[0].count("Exchange") == 1
    assert embedding_dedup._in_arrow("unheard-of://folder") is None


def test_invalid_vectors_have_no_matches(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (20, [1e300, 1e300])]
    rows += [(21, [1e-300, 1e-300])] * 2
    assert collect_multiset(
        embedding_dedup.near_duplicates(table(spark, rows, SCHEMA))
    ) == {
        **{
            (vec_id, 0, vec_id, True): 1
            for vec_id in [*range(len(invalid_vectors)), None]
        },
        (20, 2, 20, True): 1,
        (21, 2, 20, False): 2,
    }


def test_within_cluster_search_excludes_cross_cluster_matches(spark):
    vectors_df = table(spark, [(n, [1.0, n // 2 / 100]) for n in range(4)], SCHEMA)
    clustered_df = vectors_df.withColumn("cluster", nullif(col("vec_id") % 2, lit(0)))
    result_df = embedding_dedup.near_duplicates(clustered_df, within=["cluster"])
    assert set(collect_multiset(result_df, "vec_id", "component_id")) == {
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    }


def test_empty_input(spark):
    assert embedding_dedup.near_duplicates(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("dimensions", [8, 64, 1_500])
def test_similarity_bound_keeps_all_matches_with_few_false_positives(
    dimensions, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_SQUARE_CELLS", 20_000)
    rng = np.random.default_rng(dimensions)
    left = rng.standard_t(2, size=(300, dimensions))
    right = np.array([make_vector_at_cosine(rng, vector, 0.95) for vector in left])
    combined_tile = QuantizedVectors.of(np.vstack([left, right]))
    for tiles in [
        (QuantizedVectors.of(left), QuantizedVectors.of(right)),
        (combined_tile, None),
    ]:
        pair_batches = iter_candidate_pairs(*tiles, 0.95)
        pairs = [pair for batch in pair_batches for pair in zip(*batch, strict=True)]
        assert {(row, 300 + row) for row in range(300)} <= set(pairs)
        assert len(set(pairs)) == len(pairs) < 1_000


@pytest.mark.parametrize("threshold", [0.001, 0.5, 0.95])
@pytest.mark.parametrize("side", [1, 7, 200])
def test_candidate_pairs_are_independent_of_block_size(side, threshold, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_SQUARE_CELLS", side**2)
    tile = QuantizedVectors.of(np.random.default_rng(47).standard_t(2, size=(90, 4)))
    dequantized = tile.codes * tile.scales[:, None]
    upper_bounds = (
        dequantized @ dequantized.T + np.outer(1 + tile.errors, 1 + tile.errors) - 1
    )
    expected = np.argwhere(
        np.triu(upper_bounds >= threshold - embedding_dedup._SLACK, 1)
    )
    actual = np.hstack(list(iter_candidate_pairs(tile, None, threshold))).T
    assert sorted(actual.tolist()) == expected.tolist()
