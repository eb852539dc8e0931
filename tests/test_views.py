"""Test joins, filters and control totals on a small catalog against hand-computed results."""

from collections import Counter

import pytest

from seasonlake.operators import audits, joins, titles, totals, trends
from tests.compare import collect_multiset

FRIDAY_NIGHT = '{"day": "Fridays", "time": "23:30", "timezone": "Asia/Tokyo"}'
DATASETS = {
    "seasons": [(1, 2024, "fall"), (2, 2023, "winter")],
    "taxonomy": [
        (1, "genres", "Action"),
        (1, "themes", "Isekai"),
        (2, "themes", "Isekai"),
    ],
    "anime": [
        {
            "mal_id": 1,
            "season_id": 1,
            "title": "Star star Moon",
            "year": 2024,
            "score": 8.0,
        }
        | {"aired_json": '{"from": "2024-10-01"}', "broadcast_json": FRIDAY_NIGHT},
        {"mal_id": 2, "season_id": 9, "title": "The Moon Sun", "year": 2024}
        | {
            "aired_json": '{"from": "2024-01-01T00:30:00+09:00"}',
            "broadcast_json": FRIDAY_NIGHT,
        },
        {
            "mal_id": 3,
            "season_id": 1,
            "score": 5.0,
            "broadcast_json": '{"time": "9:00"}',
        },
    ],
    "anime_tags": [
        *[(1, "genres", 1)] * 2,
        *[(1, "themes", 1), (1, "themes", 2), (1, "demographics", 1)],
        *[(2, "themes", 2), (2, "genres", None)],
        *[(None, "genres", 1), (None, "themes", 1), (99, "themes", 1)],
    ],
    "anime_aired_schedule": [
        *[(1, "2024-10-01")] * 2,
        (2, "2024"),
        (None, "2024-10-01"),
        (99,),
    ],
    "anime_companies": [(1, "studios", None), (1, "producers", 5)],
}


@pytest.fixture(scope="module")
def catalog(build):
    return build.catalog(**DATASETS)


def test_links_join_tag_names_on_kind_and_id(catalog):
    assert collect_multiset(
        joins.get_named_links(catalog), "anime_id", "tag_id", "tag_name"
    ) == Counter(
        [(1, 1, "Action"), (1, 1, "Action"), (None, 1, "Action")]
        + [
            (item_id, tag_id, "Isekai")
            for item_id, tag_id in [(1, 1), (1, 2), (2, 2), (None, 1), (99, 1)]
        ]
    )


def test_tag_filter_deduplicates_items_with_same_named_tags(catalog):
    assert collect_multiset(
        joins.get_items_with_tag(catalog, "themes", "Isekai"), "mal_id"
    ) == {(1,): 1, (2,): 1}
    assert joins.get_items_with_tag(catalog, "genres", "Isekai").isEmpty()


def test_airing_joins_preserve_duplicates_and_fan_out_on_tag_links(catalog):
    assert collect_multiset(
        joins.join_item_airings(catalog), "mal_id", "aired_year"
    ) == {(1, 2024): 2, (2, None): 1}
    assert collect_multiset(joins.join_item_airing_tags(catalog)) == {
        (1, 2024, "genres", 1, "Action"): 4,
        (1, 2024, "themes", 1, "Isekai"): 2,
        (1, 2024, "themes", 2, "Isekai"): 2,
        (2, None, "themes", 2, "Isekai"): 1,
    }


def test_season_join_drops_items_with_unmatched_season_id(catalog):
    actual = collect_multiset(
        joins.join_season_item_tags(catalog), "year", "season", "mal_id", "tag_name"
    )
    assert actual == {(2024, "fall", 1, "Action"): 2, (2024, "fall", 1, "Isekai"): 2}


def test_genre_theme_pairs_keep_null_tags_and_drop_null_join_keys(catalog):
    assert collect_multiset(joins.join_genre_theme_pairs(catalog)) == {
        (1, 1, 1): 2,
        (1, 1, 2): 2,
        (2, None, 2): 1,
    }


def test_title_words_are_counted_per_theme_id(build, catalog):
    assert set(
        collect_multiset(
            titles.top_words_by_theme(catalog, build.stop_words("the"), limit=2)
        )
    ) == {
        (1, "star", "Isekai", 1, 2),
        (1, "moon", "Isekai", 2, 1),
        (2, "star", "Isekai", 1, 2),
        (2, "moon", "Isekai", 2, 2),
    }


def test_broadcast_slot_summary_and_item_year_comparison(catalog):
    expected_slots = {("Asia/Tokyo", "Fridays", 23, 2, 8.0), (None, None, None, 1, 5.0)}
    assert (
        set(collect_multiset(trends.summarize_broadcast_slots(catalog)))
        == expected_slots
    )
    assert set(collect_multiset(audits.compare_item_years(catalog))) == {
        (2024, 2024, 2024, 1, True),
        (None, 2024, 2023, 1, False),
        (2024, None, None, 1, False),
    }


def test_totals_per_table_item_and_season(catalog):
    table_totals = totals.compute_table_totals(catalog).collect()
    assert len(table_totals) == 14
    assert {name: counts for name, *counts in table_totals if any(counts)} == {
        "seasons": [2, 2, 0],
        "anime": [3, 3, 0],
        "genres": [1, 1, 0],
        "themes": [2, 2, 0],
        "anime_genres": [4, 2, 1],
        "anime_themes": [5, 3, 1],
        "anime_demographics": [1, 1, 0],
        "anime_aired_schedule": [5, 3, 1],
        "anime_studios": [1, 1, 0],
        "anime_producers": [1, 1, 0],
    }
    assert set(collect_multiset(totals.item_totals(catalog))) == {
        (1, 2024, "fall", "Star star Moon", 8.0, 5, 4, 2, 2),
        (2, None, None, "The Moon Sun", None, 2, 1, 1, 0),
        (3, 2024, "fall", None, 5.0, 0, 0, 0, 0),
    }
    expected_season_totals = {(2024, "fall", 2, 5, 2), (2023, "winter", 0, 0, 0)}
    assert (
        set(collect_multiset(totals.compute_season_totals(catalog)))
        == expected_season_totals
    )


def test_row_count_deltas_between_snapshots(build):
    before = build.catalog(anime_tags=[(1, "genres", 1), (None, "genres", 1)])
    after = build.catalog(
        anime=[(1,)], anime_tags=[(n, "genres", 1) for n in (1, None, 2, 2)]
    )
    changes_df = totals.compare_table_counts(before, after).filter("rows_after > 0")
    assert set(collect_multiset(changes_df)) == {
        ("anime", 0, 1, 1),
        ("anime_genres", 2, 4, 2),
    }
