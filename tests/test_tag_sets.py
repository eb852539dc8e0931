import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from seasonlake.model import LONG, TEXT, schema
from seasonlake.operators.tag_sets import (
    generate_candidate_pairs,
    find_frequent_tag_sets,
    similar_items,
    get_stored_tag_sets,
)
from seasonlake.sources.tables import read_catalog
from tests.compare import collect_multiset


def build_tag_catalog(build, tag_sets):
    links = [(item_id, *tag) for item_id, tags in tag_sets.items() for tag in tags]
    null_key_links = [(None, "genres", 1), (0, "genres", None)]
    return build.catalog(
        anime=[(item_id,) for item_id in tag_sets],
        anime_tags=links + links[::4] + null_key_links,
    )


def random_tag_sets(num_items, largest):
    rng = random.Random(3)
    tags = [
        (kind, tag_id)
        for kind in ("genres", "themes")
        for tag_id in range(largest * 2 // 3)
    ]
    tag_sets = [
        frozenset(rng.sample(tags, rng.randint(1, largest))) for _ in range(num_items)
    ]
    return dict(enumerate(tag_sets + tag_sets[:10] + tag_sets[:1] * 40))


def wide_tag_sets(num_items):
    """Generate sets of 17 to 30 tags out of 80, in small clusters of near-duplicates."""
    rng = random.Random(4)
    tags = [("themes", tag_id) for tag_id in range(80)]
    base_sets = [rng.sample(tags, rng.randint(19, 28)) for _ in range(num_items // 4)]
    sampled_bases = rng.choices(base_sets, k=num_items)
    tag_sets = [
        {*rng.sample(base, len(base) - 2), *rng.sample(tags, 2)}
        for base in sampled_bases
    ]
    return dict(enumerate(tag_sets))


def assert_near_optimal(catalog, tag_sets):
    tags = sorted(set().union(*tag_sets.values()))
    vectors = np.array(
        [[tag in item_tags for tag in tags] for item_tags in tag_sets.values()], float
    )
    intersections = vectors @ vectors.T
    sizes = vectors.sum(axis=1)
    similarities = intersections / (sizes + sizes[:, None] - intersections) - np.eye(
        len(sizes)
    )
    optimal_total = np.sort(similarities * (similarities >= 0.6))[:, -5:].sum()

    index_by_id = {item_id: index for index, item_id in enumerate(tag_sets)}
    neighbours = defaultdict(dict)
    for row in similar_items(catalog).collect():
        assert row.neighbour_id not in (row.mal_id, *neighbours[row.mal_id])
        assert (
            row.similarity
            == similarities[index_by_id[row.mal_id], index_by_id[row.neighbour_id]]
            >= 0.6
        )
        neighbours[row.mal_id][row.neighbour_id] = row.similarity
    assert max(map(len, neighbours.values())) <= 5
    assert (
        sum(sum(scores.values()) for scores in neighbours.values())
        >= 0.97 * optimal_total
        > 0
    )


@pytest.mark.parametrize("tag_sets", [random_tag_sets(250, 9), wide_tag_sets(2_000)])
def test_neighbour_similarity_is_close_to_brute_force(build, tag_sets):
    assert_near_optimal(build_tag_catalog(build, tag_sets), tag_sets)


def test_neighbours_are_near_optimal_on_sample_catalog(spark, test_data):
    catalog = read_catalog(spark, test_data / "sf0.01")
    assert_near_optimal(catalog, dict(get_stored_tag_sets(catalog).collect()))


def test_candidate_pair_count_scales_linearly_for_wide_sets(build):
    def count_candidate_pairs(num_items):
        rows = [
            (item_id, list(map(str, tags)))
            for item_id, tags in wide_tag_sets(num_items).items()
        ]
        tag_sets_df = build.frame(schema(set_id=LONG, tags=ArrayType(TEXT)), rows)
        return generate_candidate_pairs(tag_sets_df, orderings=3).count()

    assert count_candidate_pairs(20_000) == pytest.approx(
        10 * count_candidate_pairs(2_000), rel=0.02
    )


def test_only_stored_items_are_neighbours(build):
    catalog = build.catalog(
        anime=[(1,), (2,)], anime_tags=[(n, "genres", 1) for n in (1, 2, 3)]
    )
    assert collect_multiset(similar_items(catalog)) == Counter(
        [(1, 2, 1.0), (2, 1, 1.0)]
    )


@pytest.mark.parametrize("items", [100, 650, 651])
def test_frequent_tag_sets_match_brute_force(build, items):
    tag_sets = random_tag_sets(items, largest=6)
    subset_counts = Counter(
        subset
        for tags in tag_sets.values()
        for size in range(2, len(tags) + 1)
        for subset in combinations(
            sorted(f"{kind}:{tag_id}" for kind, tag_id in tags), size
        )
    )
    assert collect_multiset(
        find_frequent_tag_sets(build_tag_catalog(build, tag_sets))
    ) == Counter(
        (",".join(subset), len(subset), count, count / len(tag_sets))
        for subset, count in subset_counts.items()
        if count >= 5 and count * 100 >= len(tag_sets)
    )
