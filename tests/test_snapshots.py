"""Tests for snapshots and archives. Corrupt files and records are synthetic."""

import json
from collections import Counter

from pyspark.sql.functions import col, concat, lit, repeat

from seasonlake.jobs import archive, snapshots
from seasonlake.operators.records import item_id
from seasonlake.sources.ledgers import read_error_files
from seasonlake.sources.saved_files import read_saved_files
from seasonlake.sources.snapshots import (
    read_snapshots,
    snapshot_problems,
    snapshot_records,
)
from tests.builders import batch, page, record, response, saved
from tests.compare import collect_multiset, read_json_lines, write_file


def test_invalid_entries_are_reported_without_dropping_valid_entries(spark, tmp_path):
    listing = {"data": [record(1, title="星の庭")]}
    content = {
        "2024": {
            "fall": {"data": [record(1, title="星の庭"), None, "text"]},
            "winter": {"data": []},
            "spring": {"data": None},
            "summer": json.dumps(listing),
            "Fall": listing,
        },
        "2023": json.dumps({"fall": listing}),
        "2022": {},
        "upcoming": {"fall": listing},
    }
    write_file(
        tmp_path / "1/snapshot.json", json.dumps(content, indent=2, ensure_ascii=False)
    )
    write_file(
        tmp_path / "2/snapshot.json", json.dumps({"2024": {"fall": listing}})[:-1]
    )
    write_file(tmp_path / "3/snapshot.json", "[]")
    write_file(tmp_path / "4/snapshot.json", "{}")
    snapshots_df = read_snapshots(read_saved_files(spark, tmp_path))

    records = snapshot_records(snapshots_df).orderBy("season", "pos").collect()
    assert [json.loads(row.record) for row in records[:3]] == content["2024"]["fall"][
        "data"
    ]
    assert records[3:] == [(1, 2024, "winter", None, None)]
    assert collect_multiset(snapshot_problems(snapshots_df), "problem") == {
        ("corrupt_file",): 2,
        ("bad_year",): 2,
        ("bad_season",): 1,
        ("no_data_array",): 2,
    }


def test_snapshots_are_reusable_immutable_and_loadable(spark, build, tmp_path):
    files_df = build.files(
        saved("snapshot", {"2024": {"fall": {"data": [record(1)]}}}, run_id=1),
        saved("snapshot", '{"cut', run_id=2),
    )
    folders = tmp_path / "snapshots", tmp_path / "ledgers"

    def run_snapshot_job(first_id):
        responses_df = build.responses(
            response(page([record(90)]), run_id=1),
            response(page([record(91)]), run_id=2),
            response(page([record(first_id), record(3)], last=3), run_id=3),
            response(page([record(4)]), page=3, run_id=3),
            response(page([]), "winter", run_id=3),
            response(None, status=500, run_id=4),
        )
        records_df = snapshots.collect_or_reuse(files_df, responses_df, *folders)
        return collect_multiset(records_df.select("origin", "pos", item_id()))

    expected = [
        ("cached", 0, 1),
        ("collected", 0, 2),
        ("collected", 1, 3),
        ("collected", 2, 4),
    ]
    assert (
        run_snapshot_job(first_id=2)
        == run_snapshot_job(first_id=99)
        == Counter(expected)
    )
    store = snapshots.open_snapshots(spark, folders[0])
    assert store.current().number == 1
    assert dict(
        store.read("listings").select("season", "pagination_info").collect()
    ) == {
        "fall": '{"last_visible_page":3}',
        "winter": '{"last_visible_page":1}',
    }
    assert {
        entry["run_id"] for entry in read_json_lines(folders[1] / "fetch_errors")
    } == {3, 4}
    assert read_json_lines(folders[1] / "snapshot_errors") == [
        {"run_id": 2, "problem": "corrupt_file"}
    ]

    catalog_store = snapshots.load_snapshots(
        files_df, tmp_path / "catalog", folders[1], folders[0]
    )
    assert sorted(row.mal_id for row in catalog_store.read("anime").collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert catalog_store.read("seasons").count() == 2


def test_json_like_strings_round_trip_unchanged(build):
    texts = ["{a}", "[b]", "~", "~~{", '\\:"~', 'say :"{', "é", ""]
    records = [
        {f"key:{n}": text, "~": [text, {"deep": text}]} for n, text in enumerate(texts)
    ]
    content = {"2024": {"fall": {"data": records + texts}, "winter": {"data": "[1]"}}}
    rows = read_snapshots(build.files(saved("snapshot", content))).collect()
    assert [json.loads(row.record) for row in rows[:-1]] == records + texts
    assert rows[-1].problem == "no_data_array"


def test_files_exceeding_variant_size_limit_are_fully_read(spark):
    element = json.dumps({"mal_id": 1, "error": "x" * 2**20})

    def make_large_file_df(kind, prefix, suffix):
        elements = repeat(lit(f"{element},"), col("id").cast("int") + 130)
        content = concat(lit(prefix), elements, lit(element + suffix))
        return (
            spark.range(1)
            .select("id", lit(kind), content)
            .toDF("run_id", "kind", "content")
        )

    snapshot_df = read_snapshots(
        make_large_file_df("snapshot", '{"2024":{"fall":{"data":[', "]}}}")
    )
    assert collect_multiset(snapshot_df.select("problem", item_id())) == {
        (None, 1): 131
    }
    errors_df = read_error_files(make_large_file_df("year_errors", "[", "]"))
    assert collect_multiset(errors_df, "unreadable") == {(False,): 131}


def test_snapshot_is_reused_only_for_matching_media_type_and_years(build, tmp_path):
    responses_df = build.responses(
        response(page([record(1)])),
        response(page([record(2)]), year=2020),
        response(page([record(3)]), media_type="movie"),
    )
    late_file_df = build.files(
        saved("snapshot", {"2024": {"winter": {"data": [record(4)]}}})
    )
    folders = tmp_path / "snapshots", tmp_path / "ledgers"

    def run_snapshot_job(files_df, **options):
        records_df = snapshots.collect_or_reuse(
            files_df, responses_df, *folders, **options
        )
        return sorted(records_df.select("origin", item_id()).collect())

    assert run_snapshot_job(build.files()) == [("collected", 1)]
    assert run_snapshot_job(build.files(), years=(2020, 2020)) == [("collected", 2)]
    assert run_snapshot_job(late_file_df, media_type="movie") == [("collected", 3)]
    assert run_snapshot_job(late_file_df) == [("cached", 4)]
    for _ in range(2):
        catalog_store = snapshots.load_snapshots(
            late_file_df, tmp_path / "catalog", folders[1], folders[0]
        )
        assert collect_multiset(
            catalog_store.read("anime_aired_schedule"), "anime_id"
        ) == {(4,): 1}


def test_newer_batch_overwrites_only_its_season_partition(build, tmp_path):
    def archive_and_collect(*batches):
        return collect_multiset(
            archive.archive_batches(build.records(*batches), tmp_path).records(),
            "record",
        )

    raw_record = ' {"cut": "é\n \\'
    initial_batches = [
        batch(["old"], 1),
        batch([raw_record, ""], 2),
        batch(["spring"], 2, season="spring"),
    ]
    assert (
        archive_and_collect(*initial_batches, *initial_batches)
        == archive_and_collect(*initial_batches)
        == Counter([(raw_record,), ("",), ("spring",)])
    )
    assert archive_and_collect(
        batch(["late"], 1, season="spring"), batch([None], 3)
    ) == {("spring",): 1}
    assert {path.name for path in tmp_path.glob("year=2024/*")} == {
        "season=fall",
        "season=spring",
    }


def test_backfill_uses_latest_usable_run_and_reports_coverage_gaps(build, tmp_path):
    responses_df = build.responses(
        response(page([record(1)] * 3), run_id=1),
        response(page([record(2), None], last=4), run_id=2),
        response(page([]), page=3, run_id=2),
        response(page(None), run_id=3),
        response(page([]), "winter"),
        response(None, "spring", status=503),
    )
    for _ in range(2):
        coverage_df = archive.backfill(
            responses_df, tmp_path / "raw", tmp_path, (2024, 2024), ["tv"]
        )
        assert collect_multiset(
            coverage_df, "season", "run_id", "records", "skipped_pages", "state"
        ) == Counter(
            [
                ("fall", 2, 2, 2, "incomplete"),
                ("winter", 1, 0, 0, "complete"),
                ("spring", None, 0, 0, "missing"),
                ("summer", None, 0, 0, "missing"),
            ]
        )
        assert len(read_json_lines(tmp_path / "fetch_errors")) == 4
