"""Tests for reruns and partial failures of the collect job. All failures are simulated."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from seasonlake.catalog import CatalogStore
from seasonlake.jobs import drill
from seasonlake.jobs.collect import collect_and_load, recover_failed_years
from seasonlake.jobs.load import LoadOptions
from seasonlake.plans import loads
from seasonlake.storage.store import Transaction
from tests.builders import batch, page, record, response, make_tag_refs
from tests.compare import collect_multiset, read_json_lines


@pytest.fixture
def collect(build, tmp_path):
    def run_job(*responses, **kwargs) -> CatalogStore:
        inputs = build.tag_lists(), build.responses(*responses)
        return collect_and_load(
            *inputs, tmp_path / "catalog", tmp_path / "ledgers", **kwargs
        )

    return run_job


@contextmanager
def failing_writes(fails: Callable[[set[int]], bool]) -> Iterator[None]:
    """Make a write raise ``OSError`` when ``fails`` returns True for its listing years."""
    original_write = Transaction.write

    def write_or_fail(transaction, tables, replace=()):
        if "batch_log" in tables and fails(
            {row.year for row in tables["batch_log"].collect()}
        ):
            raise OSError("disk full")
        original_write(transaction, tables, replace)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Transaction, "write", write_or_fail)
        yield


def one_item_in_three_years() -> list:
    """Return responses that list the same item in three years, in run order 2024, 2025, 2023."""
    return [
        response(page([record(1, title=f"of {year}")]), year=year, run_id=run_id)
        for run_id, year in enumerate([2024, 2025, 2023], 1)
    ]


def test_rerun_loads_only_new_runs_and_late_pages(collect, tmp_path):
    first_run = [
        response(page([record(1)], last=2)),
        response(page([record(2), None]), "winter"),
        response(page([record(3)], last=10**15), "spring"),
    ]
    collect(*first_run)
    errors = read_json_lines(tmp_path / "ledgers/fetch_errors")
    assert {(e["season"], e["type"]) for e in errors} == {
        ("fall", "paginate"),
        ("spring", "path"),
    }

    new_responses = [
        response(page([record(4)]), page=2),
        response(page([record(1), record(5)]), run_id=2),
    ]
    store = collect(*first_run, *new_responses)
    assert collect_multiset(store.read("anime_broadcast"), "anime_id") == {
        (1,): 2,
        (4,): 1,
        (5,): 1,
    }
    assert store.read("quarantine").count() == 2
    assert [e["season"] for e in read_json_lines(tmp_path / "ledgers/load_errors")] == [
        "winter",
        "all",
    ]


def test_write_failure_is_isolated_to_its_year_and_recoverable(collect, tmp_path):
    ledger_dir = tmp_path / "ledgers"
    with failing_writes(lambda years: 2024 in years):
        store = collect(
            response(page([record(1, title="星"), record(2)])),
            response(page([]), "winter"),
            response(page([None]), "spring"),
            response(page([record(2)]), year=2025),
        )
        assert recover_failed_years(store, ledger_dir) == {2024: "OSError: disk full"}
    assert collect_multiset(store.read("seasons"), "year") == {(2025,): 1}
    assert read_json_lines(ledger_dir / "year_errors/tv") == [
        {"year": 2024, "error": "OSError: disk full"}
    ]
    assert len(read_json_lines(ledger_dir / "failed_batches/tv/2024")) == 4
    assert [e["season"] for e in read_json_lines(ledger_dir / "load_errors")] == [
        "spring",
        "all",
    ]

    assert recover_failed_years(store, ledger_dir) == {}
    assert read_json_lines(ledger_dir / "year_errors/tv") == []
    assert collect_multiset(store.read("seasons"), "year") == {(2024,): 3, (2025,): 1}
    assert collect_multiset(store.read("anime"), "title") == {
        ("星",): 1,
        ("Title 2",): 1,
    }
    assert collect_multiset(store.read("quarantine"), "record") == {("null",): 1}


def test_transient_failure_is_logged_and_does_not_affect_results(collect, tmp_path):
    outcomes = iter([True])
    with failing_writes(lambda years: next(outcomes, False)):
        store = collect(*one_item_in_three_years())
    assert collect_multiset(store.read("anime"), "title") == {("of 2024",): 1}
    assert store.read("anime_broadcast").count() == 3 and store.unused_folders() == []
    assert read_json_lines(tmp_path / "ledgers/year_errors/tv") == []
    [entry] = read_json_lines(tmp_path / "ledgers/write_errors/tv")
    assert (entry["years"], entry["error"]) == (
        [2023, 2024, 2025],
        "OSError: disk full",
    )


def test_year_error_ledger_reflects_latest_job_run_per_media_type(collect, tmp_path):
    ledger_dir = tmp_path / "ledgers"
    with failing_writes(lambda years: 2024 in years):
        store = collect(*one_item_in_three_years())
    assert collect_multiset(store.read("anime"), "title") == {("of 2025",): 1}
    assert recover_failed_years(store, ledger_dir, "movie") == {}
    collect(media_type="movie")
    assert [
        entry["year"] for entry in read_json_lines(ledger_dir / "year_errors/tv")
    ] == [2024]

    collect(response(page([record(2)]), run_id=4))
    assert read_json_lines(ledger_dir / "year_errors/tv") == []
    assert len(read_json_lines(ledger_dir / "write_errors/tv")) == 2
    for _ in range(2):
        assert recover_failed_years(store, ledger_dir) == {}
        assert collect_multiset(store.read("anime_broadcast"), "anime_id") == {
            (1,): 3,
            (2,): 1,
        }


def test_all_years_are_marked_failed_when_combined_write_keeps_failing(
    collect, tmp_path
):
    with failing_writes(lambda years: len(years) > 1):
        store = collect(*one_item_in_three_years()[1:], options=LoadOptions(["anime"]))
    assert store.read("seasons").count() == 0
    assert [
        e["year"] for e in read_json_lines(tmp_path / "ledgers/year_errors/tv")
    ] == [2023, 2025]
    assert recover_failed_years(store, tmp_path / "ledgers") == {}
    assert collect_multiset(store.read("anime"), "title") == {("of 2025",): 1}


def test_failure_drill_reports_each_season_before_and_after_recovery(build, tmp_path):
    responses = build.responses(
        response(
            page(
                [
                    record(1, genres=make_tag_refs(1)),
                    record(2, genres=make_tag_refs(1, 2)),
                ]
            )
        ),
        response(page([record(3), None]), "winter"),
        response(page([record(2, genres=make_tag_refs(2))]), "spring", year=2025),
    )
    paths = tmp_path / "catalog", tmp_path / "ledgers"
    states = drill.fail_and_recover(
        build.tag_lists(), responses, *paths, 2024
    ).collect()
    assert len(states) == 24
    assert {row[:2] for row in states if row.year_logged} == {("failed", 2024)}
    assert {
        (*row[:4], *row[5:]) for row in states if row.has_season or row.saved_records
    } == {
        ("failed", 2024, "fall", False, 2, 0, 0, 0),
        ("failed", 2024, "winter", False, 2, 0, 0, 0),
        ("failed", 2025, "spring", True, 0, 1, 1, 1),
        ("recovered", 2024, "fall", True, 2, 1, 1, 1),
        ("recovered", 2024, "winter", True, 2, 0, 0, 0),
        ("recovered", 2025, "spring", True, 0, 1, 2, 2),
    }


def test_resumed_load_commits_each_year_exactly_once(
    spark, build, tmp_path, monkeypatch
):
    years = [2021, 2023, 2024, 2025]
    records = build.records(
        *[batch([record(year), record(1)], year=year) for year in years * 2]
    )
    records.write.parquet(str(tmp_path / "listing_records.parquet"))
    original_commit = Transaction.commit
    committed_years = []

    def record_and_commit(transaction):
        committed_years.append(
            {row.year for row in transaction.written("batch_log").collect()}
        )
        original_commit(transaction)

    monkeypatch.setattr(Transaction, "commit", record_and_commit)
    counts = loads.resume_interrupted_load(spark, tmp_path).filter("row_count > 0")
    assert committed_years == [{year} for year in years]
    tables = ["seasons", "anime", "anime_aired_schedule", "anime_broadcast"]
    assert collect_multiset(counts) == Counter(
        (phase, *table_and_count)
        for phase, row_counts in {
            "stopped": [2, 3, 4, 4],
            "resumed": [4, 5, 8, 8],
        }.items()
        for table_and_count in zip(tables, row_counts, strict=True)
    )
