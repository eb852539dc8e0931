"""Tests for reports, using a small catalog with hand-calculated expected results."""

import re
from collections import Counter

import pytest

from seasonlake.catalog import CatalogStore
from seasonlake.jobs import load, publish, warehouse
from seasonlake.operators import reports, titles
from tests.builders import ABSENT, batch, record, make_tag_refs
from tests.compare import collect_multiset

ACTION = 1
ADVENTURE = 2
FANTASY = 10
UNKNOWN = 99
SCHOOL = 23
ISEKAI = 62
TAGS = [
    (ACTION, "genres", "Action"),
    (ADVENTURE, "genres", "Adventure"),
    (FANTASY, "genres", "Fantasy"),
    (SCHOOL, "themes", "School"),
    (ISEKAI, "themes", "Isekai"),
]


def item(mal_id, title, aired_from, genre_ids, theme_ids, **fields):
    aired = {"from": aired_from} if aired_from else ABSENT
    return record(
        mal_id,
        title=title,
        aired=aired,
        genres=make_tag_refs(*genre_ids),
        themes=make_tag_refs(*theme_ids),
        **fields
    )


@pytest.fixture(scope="module")
def catalog(spark, build, tmp_path_factory):
    hero = item(
        1,
        "The Hero's Second World",
        "2023-10-01",
        [ACTION, FANTASY],
        [ISEKAI],
        year=2023,
    )
    hero_updated = item(1, "Changed Title", "2023-10-01", [ACTION, ADVENTURE], [ISEKAI])
    restart = item(
        2, "Re:Start World 2", "2024-01-05", [FANTASY], [ISEKAI, SCHOOL], year=2024
    )
    moon = item(
        3, "Moon　Garden", "2024-01-01T00:30:00+09:00", [ACTION, UNKNOWN], [SCHOOL]
    )
    cafe = item(4, "星の庭", None, [FANTASY], [ISEKAI], title_english="Café X World")
    garden = item(
        5, "Garden of the Moon", "2024-10-03", [], [ISEKAI], title_english=" \t"
    )
    records_df = build.records(
        batch([hero], year=2023),
        batch([hero_updated, restart, moon], season="winter"),
        batch([restart, cafe], season="spring"),
        batch(
            [item(6, "Neighbour", None, [ACTION], []), record(7, aired=None)],
            season="summer",
        ),
        batch([garden]),
    )
    store = CatalogStore(spark, tmp_path_factory.mktemp("catalog"))
    load.import_catalog(store, build.catalog(taxonomy=TAGS))
    load.load_batches(store, records_df)
    return store.catalog()


def test_standard_reports_return_expected_rows_in_order(catalog):
    actual = reports.build_standard_reports(catalog, 2024, "Isekai")
    assert {name: report_df.collect() for name, report_df in actual.items()} == {
        "agg_top_genres": [(10, "Fantasy", 3), (1, "Action", 2), (2, "Adventure", 1)],
        "agg_genres_in_year": [(10, "Fantasy", 2)],
        "agg_themes_in_year": [(62, "Isekai", 3), (23, "School", 2)],
        "agg_one_theme_in_year": [(62, "Isekai", 3)],
        "agg_items_in_year": [(3,)],
        "agg_theme_by_year": [(None, 1), ("2023", 1), ("2024", 2)],
        "agg_theme_by_season": [
            (2023, "fall", 1),
            (2024, "fall", 1),
            (2024, "spring", 1),
            (2024, "winter", 1),
        ],
        "agg_genre_cooccurrence": [("Fantasy", 3), ("Action", 1), ("Adventure", 1)],
        "topk_earliest_with_theme": [
            (1, 4, "星の庭", None),
            (2, 1, "The Hero's Second World", "2023-10-01"),
            (3, 2, "Re:Start World 2", "2024-01-05"),
            (4, 5, "Garden of the Moon", "2024-10-03"),
        ],
    }


def test_reports_on_bucketed_catalog_avoid_shuffle_on_item_id(
    catalog, tmp_path, capsys, no_broadcast
):
    bucketed_catalog = warehouse.export_bucketed(
        catalog, "worked_copy", tmp_path, buckets=3
    )
    expected = reports.build_standard_reports(catalog, 2024, "Isekai")
    for name, report_df in reports.build_standard_reports(
        bucketed_catalog, 2024, "Isekai"
    ).items():
        assert report_df.collect() == expected[name].collect()
        report_df.explain()
    assert not re.search(
        r"hashpartitioning\([^)]*(anime_id|mal_id)", capsys.readouterr().out
    )


def test_count_theme_by_declared_year(catalog):
    actual = reports.count_theme_by_declared_year(catalog, "Isekai").collect()
    assert actual == [(None, 2024, 2), (2023, 2023, 1), (2024, 2024, 1)]


def test_catalog_views_support_sql_queries(spark, catalog):
    catalog.register_views("worked_")
    theme_counts_df = spark.sql(
        """SELECT name, count(*) FROM worked_anime_themes JOIN worked_themes ON mal_id = theme_id
        GROUP BY name"""
    )
    assert dict(theme_counts_df.collect()) == {"Isekai": 4, "School": 2}
    year_counts_df = spark.sql(
        "SELECT aired_year, count(*) FROM worked_anime_airings GROUP BY 1"
    )
    assert dict(year_counts_df.collect()) == {None: 1, 2023: 3, 2024: 3}


def test_top_words_breaks_ties_by_first_occurrence(build, catalog):
    top_words_df = titles.top_words(
        catalog.anime, build.stop_words("the", "of"), limit=6
    )
    assert [(row.word, row.occurrences) for row in top_words_df.collect()] == [
        ("world", 3),
        ("moon", 2),
        ("garden", 2),
        ("heros", 1),
        ("second", 1),
        ("restart", 1),
    ]


def test_republishing_overwrites_all_reports_even_with_empty_results(catalog, tmp_path):
    publish.publish_reports(catalog, tmp_path)
    published = publish.publish_reports(catalog, tmp_path, year=1990, theme="isekai")
    assert {path.name for path in tmp_path.iterdir()} == set(published)
    assert {
        name: tuple(totals)
        for name, *totals in publish.compute_report_totals(published).collect()
    } == {
        **dict.fromkeys(published, (0, 0)),
        "agg_top_genres": (3, 6),
        "agg_items_in_year": (1, 0),
        "topk_earliest_with_theme": (0, None),
    }


def test_tags_with_same_name_are_merged_only_in_cooccurrence_report(build):
    catalog = build.catalog(
        anime=[{"mal_id": 1, "aired_json": '{"from": "2024"} cut'}],
        taxonomy=[(n, kind, "Twin") for n in (1, 2) for kind in ("genres", "themes")],
        anime_tags=[(1, kind, n) for n in (1, 2, 2) for kind in ("genres", "themes")],
    )
    assert reports.top_tags(catalog, "genres").collect() == [
        (2, "Twin", 2),
        (1, "Twin", 1),
    ]
    assert reports.count_theme_by_genre(catalog, "Twin").collect() == [("Twin", 1)]
    earliest_df = reports.earliest_with_theme(catalog, "Twin", limit=2)
    assert earliest_df.collect() == [(1, 1, None, None), (2, 1, None, None)]


def test_sampling_is_deterministic_and_uniform_with_exact_size(build):
    catalog = build.catalog(anime=[{"mal_id": n, "title": str(n)} for n in range(100)])
    samples = [
        collect_multiset(reports.sample_items(catalog, seed)) for seed in range(40)
    ]
    assert (
        samples[0] == collect_multiset(reports.sample_items(catalog, 0)) != samples[1]
    )
    assert all(
        len(sample) == 20 and sample <= collect_multiset(catalog.anime)
        for sample in samples
    )
    quartile_counts = Counter(row[0] // 25 for sample in samples for row in sample)
    assert all(160 < quartile_counts[quartile] < 240 for quartile in range(4))
    assert reports.sample_items(catalog, 0, size=500).count() == 100
