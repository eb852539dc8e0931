"""Tests for error ledgers and replay of failed fetches. Corrupt files are synthetic."""

import json
from collections import Counter

from seasonlake.catalog import open_catalog
from seasonlake.jobs.collect import collect_and_load
from seasonlake.jobs.replay import replay_failed_fetches
from seasonlake.operators.replay import (
    Replay,
    get_replay_targets,
    parse_fetch_errors,
    get_parse_failures,
)
from seasonlake.sources import listings
from seasonlake.sources.ledgers import (
    LedgerFolder,
    get_error_entries,
    read_error_files,
    get_unreadable_files,
)
from seasonlake.sources.saved_files import read_saved_files
from tests.builders import (
    ABSENT,
    page,
    page_error,
    record,
    response,
    saved,
    season_error,
    make_tag_refs,
)
from tests.compare import (
    collect_multiset,
    read_json_lines,
    get_physical_plan,
    write_file,
)


def test_error_file_round_trip_preserves_all_keys(spark, tmp_path):
    entries = [
        {"year": 2024, "error": "満杯\n", "path": "", "extra": [1]},
        {"data": {"a": 1}},
        None,
    ]
    text = json.dumps(entries, indent=4, ensure_ascii=False)
    write_file(tmp_path / "files/1/year_errors.json", text)
    write_file(tmp_path / "files/1/notes.json", "[{}]")
    write_file(tmp_path / "files/2/fetch_errors.json", '[{"type": "pa')
    write_file(tmp_path / "files/3/replay_errors.json", "{}")
    write_file(tmp_path / "files/4/fetch_errors.json", "[]")
    error_files_df = read_error_files(read_saved_files(spark, tmp_path / "files"))

    written_df = LedgerFolder(spark, tmp_path).write(
        "all", get_error_entries(error_files_df)
    )
    assert collect_multiset(
        written_df, "pos", "year", "error", "path", "has_data"
    ) == Counter(
        [
            (0, "2024", "満杯\n", "", False),
            (1, None, None, None, True),
            (2, None, None, None, False),
        ]
    )
    assert [line["entry"] for line in read_json_lines(tmp_path / "all")] == entries
    assert dict(get_unreadable_files(error_files_df).collect()) == {
        2: "fetch_errors",
        3: "replay_errors",
    }


def test_error_entries_map_to_distinct_page_and_season_targets(build):
    root = "https://api.example/v4/seasons"
    entries = [
        page_error("winter", 3),
        page_error("winter", 3),
        {
            "type": "paginate",
            "url": f"{root}/2024/winter?filter=tv&subpage=9&page=4#top",
        },
        page_error("spring", 1),
        page_error("spring", 2),
        {"type": "paginate", "url": f"{root}/2024/summer?page=two"},
        {"type": None, "path": "/seasons/2024/fall", "url": f"{root}/1999/fall?page=2"},
        {"type": "paginate", "url": "https://api.example/seasons/2024/fall?page=2"},
        {"type": "paginate", "url": "", "path": "/seasons/2024/fall"},
        season_error("Fall"),
        season_error("fall", year="24"),
        {},
        "text",
    ]
    files_df = build.files(
        saved("fetch_errors", entries),
        saved("fetch_errors", [page_error("spring", 2)], run_id=2),
        saved("fetch_errors", None, run_id=3),
    )
    parsed_errors_df = parse_fetch_errors(read_error_files(files_df))
    assert collect_multiset(
        get_replay_targets(parsed_errors_df), "run_id", "season", "page", "scope"
    ) == Counter(
        [
            (1, "winter", 3, "page"),
            (1, "winter", 4, "page"),
            (1, "spring", 0, "season"),
            (1, "summer", 0, "season"),
            (1, "fall", 0, "season"),
            (2, "spring", 2, "page"),
        ]
    )
    failure_counts = collect_multiset(get_parse_failures(parsed_errors_df), "problem")
    assert failure_counts == {("unreadable_entry",): 6, ("unreadable_file",): 1}


def test_replay_loads_recovered_records_and_logs_remaining_errors(
    spark, build, tmp_path
):
    entries = [
        *[page_error("winter", page_number) for page_number in (2, 3, 4, 5)],
        season_error("spring"),
        season_error("summer"),
        page_error("summer", 2),
        season_error("fall"),
        season_error("monsoon"),
    ]
    write_file(tmp_path / "ledgers/1/fetch_errors.json", json.dumps(entries, indent=4))
    responses_df = build.responses(
        response(page([record(1)], pagination=ABSENT), "winter", page=2),
        response(page(ABSENT), "winter", page=3),
        response(page(None), "winter", page=4),
        response(page([record(90)]), "winter", page=5, media_type="movie"),
        response(page([record(91)]), "winter", page=6),
        response(page([record(2)], last=2), "spring"),
        response(page([record(92)]), "summer", page=2),
        response(page([record(93), record(None)], last=2), "fall"),
    )
    folders = tmp_path / "ledgers", tmp_path / "catalog"
    first_run_errors = collect_multiset(
        replay_failed_fetches(responses_df, *folders).residual
    )
    result = replay_failed_fetches(responses_df, *folders)
    catalog = open_catalog(spark, tmp_path / "catalog")
    assert (
        collect_multiset(catalog.anime, "mal_id")
        == collect_multiset(catalog.schedule, "anime_id")
        == {(1,): 1, (2,): 1}
    )
    assert collect_multiset(result.residual) == first_run_errors
    assert collect_multiset(result.residual, "problem", "season", "page") == Counter(
        [
            ("page", "winter", 4),
            ("page", "winter", 5),
            ("page", "spring", 2),
            ("season", "summer", 0),
            ("page", "fall", 2),
            ("rejected", "fall", 0),
            ("unreadable", None, 0),
        ]
    )


def test_replay_parses_only_targeted_responses(build, monkeypatch):
    captured_dfs = []
    original_materialize = listings.materialize

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(listings, "materialize", capture_and_materialize)
    files_df = build.files(
        saved("fetch_errors", [page_error("winter", 2), season_error("fall")])
    )
    page_keys = [
        (season, page_number)
        for season in ("winter", "spring", "fall")
        for page_number in (1, 2)
    ]
    responses_df = build.responses(
        *[response(page(), *page_key) for page_key in page_keys]
    )
    Replay.of(read_error_files(files_df), responses_df, "tv")
    assert set(collect_multiset(captured_dfs[0], "season", "page")) == {
        ("winter", 2),
        ("fall", 1),
        ("fall", 2),
    }
    plan = get_physical_plan(captured_dfs[0])
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_missing_ledger_folder_is_treated_as_empty(build, tmp_path):
    responses_df = build.responses(response(page([record()])))
    result = replay_failed_fetches(
        responses_df, tmp_path / "none", tmp_path / "catalog"
    )
    assert result.recovered.accepted().isEmpty()
    assert read_json_lines(tmp_path / "none/replay_errors") == []


def test_replaying_collector_ledger_restores_missing_catalog_rows(
    spark, build, tmp_path
):
    def make_response(season, page_number, **fields):
        items = [
            record(page_number, genres=make_tag_refs(len(season))),
            record(len(season) * 10 + page_number),
        ]
        return response(page(items, last=3), season, page_number, **fields)

    requests = [
        (season, page_number)
        for season in ("winter", "fall")
        for page_number in (1, 2, 3)
    ]
    successful_df = build.responses(*[make_response(*request) for request in requests])
    failed_requests = {("winter", 2), ("fall", 1)}
    flaky_df = build.responses(
        *[
            make_response(*r, status=429 if r in failed_requests else 200)
            for r in requests
        ]
    )

    expected = collect_and_load(
        build.tag_lists(), successful_df, tmp_path / "a", tmp_path / "b"
    ).catalog()
    collect_and_load(
        build.tag_lists(), flaky_df, tmp_path / "catalog", tmp_path / "ledgers"
    )
    result = replay_failed_fetches(
        successful_df, tmp_path / "ledgers", tmp_path / "catalog"
    )

    repaired = open_catalog(spark, tmp_path / "catalog")
    assert result.residual.isEmpty()
    assert collect_multiset(repaired.anime, "mal_id") == collect_multiset(
        expected.anime, "mal_id"
    )
    assert collect_multiset(repaired.links) == collect_multiset(expected.links)
    assert collect_multiset(repaired.schedule) == collect_multiset(expected.schedule)
