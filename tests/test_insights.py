"""Tests for audits, trends and source health, using hand-computed results."""

import json
from collections import Counter
from datetime import datetime, timedelta

from seasonlake.operators import audits, feed, trends
from seasonlake.sources.listings import CollectedListings
from seasonlake.sources.tag_lists import get_latest_tag_entries
from tests.builders import NOON, batch, page, record, response, tag_list, make_tag_refs
from tests.compare import collect_multiset


def test_row_violating_two_foreign_keys_is_counted_for_each(build):
    catalog = build.catalog(
        seasons=[(1, 2024, "fall")],
        anime=[(1, 1), (2, 9)],
        taxonomy=[(5, "genres")],
        anime_tags=[(1, "genres", 5), (1, "themes", 5), (None, "demographics", 5)],
    )
    assert collect_multiset(audits.find_foreign_key_violations(catalog)) == Counter(
        [
            ("anime", "season_id", 9, 1),
            ("anime_tags", "tag_id", 5, 2),
            ("anime_tags", "anime_id", None, 1),
        ]
    )


def test_tag_drift_reports_tags_only_in_json_or_only_in_links(build):
    item = {
        "mal_id": 1,
        "genres_json": json.dumps(make_tag_refs(1, 2, 2, "3")),
        "themes_json": "[{",
    }
    links = [(1, "genres", 1), (1, "genres", 3), (1, "themes", 1), (2, "genres", 9)]
    drift = audits.find_tag_copy_drift(build.catalog(anime=[item], anime_tags=links))
    assert collect_multiset(drift, "kind", "tag_id", "found_in") == Counter(
        [("genres", 2, "json"), ("genres", 3, "links"), ("themes", 1, "links")]
    )


def test_taxonomy_drift_uses_latest_non_empty_tag_list(build):
    stored_tags = [
        (1, "genres", None),
        (2, "genres", "Old"),
        (3, "genres", "Gone"),
        (1, "themes", "T"),
    ]
    source_tags = [
        *make_tag_refs(1, 4),
        {"mal_id": 2, "name": "old"},
        {"mal_id": 1, "name": "second entry"},
    ]
    responses = build.tag_lists(
        tag_list("genres", source_tags), tag_list("genres", [], run_id=2)
    )
    taxonomy = build.catalog(taxonomy=stored_tags).taxonomy
    drift = audits.detect_taxonomy_drift(taxonomy, get_latest_tag_entries(responses))
    assert collect_multiset(drift, "tag_id", "state") == Counter(
        [(1, "same"), (2, "renamed"), (3, "dropped"), (4, "added")]
    )


def test_count_change_is_relative_to_previous_calendar_year(build):
    years = [2020, 2020, 2021, 2023, 2023]
    catalog = build.catalog(
        anime=[(n,) for n in range(5)],
        anime_aired_schedule=[(n, f"{year}-06-01") for n, year in enumerate(years)] * 2,
        anime_tags=[(n, "genres", 1) for n in range(4)] * 2,
        taxonomy=[(1, "genres")],
    )
    shares = trends.compute_tag_share_by_year(catalog)
    assert collect_multiset(shares, "aired_year", "share", "count_change") == Counter(
        [(2020, 1.0, 2), (2021, 1.0, -1), (2023, 0.5, 1)]
    )


def test_lift_counts_only_items_with_both_genre_and_theme(build):
    pairs = {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (1, None)}
    links = [
        (n, *tag) for n, ids in pairs.items() for tag in zip(("genres", "themes"), ids)
    ]
    tags = [(n, kind) for n in (1, 2) for kind in ("genres", "themes")]
    lift_df = trends.compute_genre_theme_lift(
        build.catalog(anime_tags=links * 2, taxonomy=tags)
    )
    assert collect_multiset(lift_df, "genre_id", "theme_id", "lift") == Counter(
        [(1, 1, 4 / 3), (2, 1, 2 / 3), (2, 2, 2.0)]
    )


def test_airing_period_uses_only_parseable_dates(build):
    catalog = build.catalog(
        seasons=[
            (1, 2024, "winter"),
            (2, 2024, "spring"),
            (3, 2024, "summer"),
            (4, 2024, "fall"),
        ],
        anime=[(1,), (2,)],
        anime_aired_schedule=[
            (1, "2024-04-01T00:00:00+09:00", "2024-07-01"),
            (1, "unknown", "2024-12-01"),
            (2, "2024-05-01", None),
            (3, "2024-01-01", "2024-12-31"),
        ],
        anime_tags=[(n, "themes", 1) for n in (2, 1, 1, 3)],
        taxonomy=[(1, "themes")],
    )
    assert collect_multiset(
        trends.count_on_air_per_season(catalog), "season", "on_air", "premieres"
    ) == Counter([("winter", 1, 1), ("spring", 2, 1), ("summer", 1, 0), ("fall", 0, 0)])
    assert collect_multiset(
        trends.pioneers(catalog), "place", "mal_id", "first_aired"
    ) == Counter([(1, 1, datetime(2024, 3, 31, 15)), (2, 2, datetime(2024, 5, 1))])


def test_studio_leaderboard_uses_name_on_most_items_and_vote_weighted_score(build):
    items = [(1, 9.0, 100), (2, 5.0, 300), (3, 1.0, 0)]
    names = [(1, "Loud")] * 5 + [
        (2, "Usual"),
        (3, "Usual"),
        (3, None),
        (4, "Loud"),
        (5, "Loud"),
    ]
    catalog = build.catalog(
        anime=[dict(zip(("mal_id", "score", "scored_by"), item)) for item in items],
        anime_companies=[
            (anime_id, "studios", 7, None, name) for anime_id, name in names
        ],
    )
    assert trends.build_studio_leaderboard(catalog).collect() == [
        (7, "Usual", 3, 2, 400, 6.0)
    ]


def test_cross_page_duplicates_exclude_same_page_duplicates(build):
    responses = build.responses(
        response(page([record(1), record(1), record(2), None], last=2)),
        response(page([record(2), None]), page=2),
    )
    duplicates_df = feed.find_cross_page_duplicates(CollectedListings.of(responses))
    assert collect_multiset(duplicates_df, "mal_id", "first_page", "last_page") == {
        (2, 1, 2): 1
    }


def test_churn_uses_load_order_and_staleness_uses_fetch_time(build):
    records_df = build.records(
        batch([record(1, title="Renamed"), record(2)], load_id=1),
        batch([record(1), record(3)], load_id=2, fetched_at=NOON - timedelta(days=1)),
    )
    assert feed.compute_listing_churn(records_df).collect() == [
        (2024, "fall", 2, 2, 1, 1)
    ]
    anime = build.catalog(
        anime=[{"mal_id": n, "title": f"Title {n}"} for n in (1, 2)]
    ).anime
    assert feed.find_stale_fields(records_df, anime).collect() == [
        (1, "title", "Title 1", "Renamed")
    ]
