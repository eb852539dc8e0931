"""Tests for queries over raw landed rows without a catalog, using hand-computed results."""

from seasonlake import model
from seasonlake.operators import feed
from seasonlake.plans import projections, reports
from tests.builders import batch, page, record, response, make_tag_refs
from tests.compare import collect_multiset


def test_counts_pages_by_first_successful_attempt(build):
    retried_responses = [
        response("<html>"),
        response(page(), attempt=2),
        response(page(), attempt=3),
    ]
    responses = build.responses(
        *retried_responses * 2,
        response("null", page=2, attempt=2),
        response(page(), page=3, attempt=6),
        response(page(), page=4, status=None),
    )
    expected = {("tv", 2, 2, True), ("tv", 6, 1, False), ("tv", None, 1, False)}
    assert (
        set(collect_multiset(feed.count_pages_by_successful_attempt(responses)))
        == expected
    )


def test_schema_profile_has_one_row_per_key_and_type(build):
    first_batch = batch([{"year": 2024, "note": None}, "[]", None])
    records_df = build.records(
        first_batch, first_batch, batch([{"year": 1}, {"year": "2024"}], load_id=7)
    )
    assert set(collect_multiset(feed.profile_record_schema(records_df))) == {
        ("year", "integer", 2, 1, 7),
        ("year", "string", 1, 7, 7),
        ("note", "null", 1, 1, 1),
    }


def test_row_sets_include_each_valid_occurrence_once(spark, build, tmp_path):
    item = record(1, genres=make_tag_refs(1, 1), studios=[{}])
    rows = batch([item, item, record(2), record(None, genres=make_tag_refs(5))])
    build.records(rows, rows).write.parquet(str(tmp_path / "listing_records.parquet"))
    assert set(collect_multiset(projections.stage_all_row_sets(spark, tmp_path))) == {
        *[
            (1, name, 3, 2)
            for name in ("anime", "anime_aired_schedule", "anime_broadcast")
        ],
        (1, "anime_genres", 4, 1),
        (1, "anime_studios", 2, 1),
    }


def test_genres_from_pages_groups_by_name_and_skips_invalid_listings(
    spark, build, tmp_path
):
    tags = [(1, "genres", "Action"), (2, "genres", "Action"), (3, "genres", "Drama")]
    taxonomy = build.frame(model.TAXONOMY, [*tags, (1, "themes", "Isekai")])
    valid_response = response(
        page([record(1, themes=make_tag_refs(1)), record(2, genres=make_tag_refs(1))])
    )
    responses = build.responses(
        *[valid_response] * 2,
        response(page([record(1, genres=make_tag_refs(1, 2, 99))]), media_type="ova"),
        response(
            page([record(3, genres=make_tag_refs(3), themes=make_tag_refs(1)), None]),
            "winter",
        ),
    )
    taxonomy.write.parquet(str(tmp_path / "taxonomy.parquet"))
    responses.write.parquet(str(tmp_path / "listing_responses.parquet"))
    assert collect_multiset(reports.genres_with_theme_from_pages(spark, tmp_path)) == {
        ("Action", 1): 1
    }
