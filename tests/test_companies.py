import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from seasonlake.operators.companies import (
    find_company_components,
    compute_company_pagerank,
    build_company_bitmasks,
    join_bitmasks,
)
from seasonlake.storage.scratch import ScratchFolder
from tests.compare import collect_multiset


def build_company_catalog(build, companies_by_anime):
    credits = [
        (anime_id, "studios", company)
        for anime_id, companies in enumerate(companies_by_anime)
        for company in companies
    ]
    null_key_credits = [
        (None, "studios", 1),
        (None, "studios", 777),
        (0, "studios", None),
    ]
    duplicate_credits = [
        (anime_id, "producers", company) for anime_id, _, company in credits[::3]
    ]
    return build.catalog(anime_companies=credits + null_key_credits + duplicate_credits)


def test_each_long_chain_forms_one_component_regardless_of_order(build):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    companies_by_anime = [
        *pairwise(range(-50, 150)),
        *pairwise(shuffled),
        [5000],
        [6002, 6001, 2**60],
    ]
    components = find_company_components(
        build_company_catalog(build, companies_by_anime)
    )
    assert collect_multiset(components) == Counter(
        (company, min(component), len(component))
        for component in (range(-50, 150), shuffled, *companies_by_anime[-2:])
        for company in component
    )


def reference_pagerank(companies_by_anime, iterations):
    weights = Counter(
        edge for companies in companies_by_anime for edge in permutations(companies, 2)
    )
    out_weights = Counter(src for src, _ in weights.elements())
    ranks = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        next_ranks = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (src, dst), weight in weights.items():
            next_ranks[dst] += 0.85 * ranks[src] * weight / out_weights[src]
        ranks = next_ranks
    return ranks, Counter(src for src, _ in weights)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pagerank_and_partner_counts_match_all_pairs_reference(
    build, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(2)
    companies = [*range(-70, 130), 2**40, 2**40 + 63]
    companies_by_anime = [
        rng.sample(companies, size) for size in [90, 90, 70, *[1, 2, 3] * 40]
    ] + [[999]]
    ranks, partner_counts = reference_pagerank(companies_by_anime, iterations=5)
    result = compute_company_pagerank(
        build_company_catalog(build, companies_by_anime), iterations=5
    ).collect()
    assert {row.company_id: row.partners for row in result} == partner_counts
    assert {row.company_id: row.influence for row in result} == pytest.approx(
        ranks, rel=1e-10
    )


def test_pagerank_handles_large_overlapping_cliques_without_enumerating_pairs(
    build, no_broadcast
):
    sparse_ids = range(0, 60_000_000, 1_000)
    companies_by_anime = [sparse_ids[:50_000], sparse_ids[10_000:], [0, -1]]
    result = compute_company_pagerank(
        build_company_catalog(build, companies_by_anime), iterations=2
    )
    assert result.groupBy().sum("influence").first()[0] == pytest.approx(1)
    assert collect_multiset(result, "partners") == {
        (59_999,): 40_000,
        (49_999,): 19_999,
        (50_000,): 1,
        (1,): 1,
    }


def test_hot_key_with_sparse_company_ids_yields_dense_masks_and_balanced_partitions(
    spark,
):
    credits = spark.range(20_000).selectExpr(
        "xxhash64(id) AS company_id", "1L AS anime_id", "20000L AS crew"
    )
    with ScratchFolder(spark) as scratch:
        credits = scratch.materialize(credits)
        masks = build_company_bitmasks(credits, scratch)
        assert masks.count() < 20_000 / 60
        partition_counts = (
            join_bitmasks(credits, masks)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    fractions = [
        row["count"] / sum(row["count"] for row in partition_counts)
        for row in partition_counts
    ]
    assert (
        len(fractions) > 3 * spark.sparkContext.defaultParallelism
        and max(fractions) < 0.2
    )
