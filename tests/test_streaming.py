from collections import Counter
from datetime import timedelta

import pytest

from seasonlake import model
from seasonlake.catalog import CatalogStore
from seasonlake.storage.store import Transaction
from seasonlake.streaming import monitors
from seasonlake.streaming.landing import LandingZone
from seasonlake.streaming.loader import start_catalog_load
from seasonlake.streaming.progress import read_progress, update_progress
from tests.builders import NOON, batch, page, record, response, make_tag_refs
from tests.compare import collect_multiset


@pytest.fixture
def fail_once_after_commit(monkeypatch):
    """Fail once between the output and checkpoint commits, so Spark replays the micro-batch."""
    original_commit = Transaction.commit

    def commit_and_fail(transaction):
        original_commit(transaction)
        monkeypatch.undo()
        raise OSError("connection lost")

    monkeypatch.setattr(Transaction, "commit", commit_and_fail)


def test_each_batch_is_applied_exactly_once(
    spark, build, tmp_path, fail_once_after_commit
):
    landing = LandingZone(spark, tmp_path / "landing", model.LISTING_RECORDS)
    store = CatalogStore(spark, tmp_path / "catalog")
    first = batch(
        [record(1, title="First", genres=make_tag_refs(1))], load_id=1, year=2025
    )
    rejected = batch([record(2), record(None)], load_id=1)
    second = batch(
        [record(1, title="Second", genres=make_tag_refs(1, 2)), record(3)], 2, year=1998
    )

    def run_catalog_load(checkpoint="checkpoint"):
        query = start_catalog_load(
            landing.stream(), tmp_path / "catalog", tmp_path / checkpoint
        )
        query.awaitTermination()

    landing.add(build.records(first, rejected).repartition(3))
    with pytest.raises(Exception, match="connection lost"):
        run_catalog_load()
    landing.add(build.records(second, first))
    run_catalog_load()
    run_catalog_load("checkpoint after the first was lost")

    assert collect_multiset(store.read("anime"), "mal_id", "title") == {
        (1, "First"): 1,
        (3, "Title 3"): 1,
    }
    assert collect_multiset(store.read("anime_tags"), "tag_id") == {(1,): 1, (2,): 1}
    assert collect_multiset(store.read("anime_aired_schedule"), "anime_id") == {
        (1,): 2,
        (3,): 1,
    }
    assert store.read("quarantine").count() == 2
    assert store.current().number == 2


def run_stream_increments(spark, tmp_path, start_query, table_name, *increments):
    """Yield the contents of ``table_name`` after each increment, restarting the query each time."""
    landing = LandingZone(spark, tmp_path / "landing", increments[0].schema)
    for increment_df in increments:
        landing.add(increment_df)
        start_query(
            landing.stream(), tmp_path / "output", tmp_path / "checkpoint"
        ).awaitTermination()
        yield monitors.read_monitor(spark, tmp_path / "output", table_name)


def test_fetch_health_includes_late_rows_without_double_counting(
    spark, build, tmp_path, fail_once_after_commit
):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    initial_responses = [
        response("<html>"),
        response(None, attempt=2, status=429, fetched_at=NOON + hour - microsecond),
        response(None, attempt=6, status=None, fetched_at=NOON + 2000 * hour),
    ]
    late_response = response(None, page=2, status=203)
    stream_args = spark, tmp_path, monitors.start_fetch_health, "fetch_health"
    with pytest.raises(Exception, match="connection lost"):
        list(run_stream_increments(*stream_args, build.responses(*initial_responses)))
    (health_df,) = run_stream_increments(
        *stream_args, build.responses(*initial_responses, late_response)
    )
    assert collect_multiset(health_df) == Counter(
        [(NOON, "tv", 3, 1, 1, 0, 1, 1), (NOON + 2000 * hour, "tv", 1, 0, 0, 1, 0, 1)]
    )


def test_progress_handles_out_of_order_pages_and_attempts(spark, build, tmp_path):
    snapshots = run_stream_increments(
        spark,
        tmp_path,
        monitors.start_listing_progress,
        "listing_progress",
        build.responses(
            response(page(None), page=2, attempt=3), response(page(), "winter")
        ),
        build.responses(response(page(last=2), attempt=2)),
        build.responses(response(page(last=3), attempt=1), response("null", page=2)),
    )
    winter_row = ("winter", 1, 1, True)
    assert [sorted(row[3:] for row in df.collect()) for df in snapshots] == [
        [("fall", None, 0, False), winter_row],
        [("fall", 2, 2, True), winter_row],
        [("fall", 3, 1, False), winter_row],
    ]


def test_progress_reads_and_rewrites_only_affected_runs(spark, build, tmp_path):
    update_progress(
        build.responses(*[response(page(last=2), run_id=n) for n in (1, 2)]), tmp_path
    )
    # Corrupt the files for run 1 so that any attempt to read them as Parquet fails.
    unaffected_files = sorted(tmp_path.glob("*/run_id=1/*.parquet"))
    for path in unaffected_files:
        path.write_text("no table")
    update_progress(build.responses(response(page(), page=2, run_id=2)), tmp_path)
    assert [path.read_text() for path in sorted(tmp_path.glob("*/run_id=1/p*"))] == [
        "no table"
    ] * 2
    assert collect_multiset(
        read_progress(spark, tmp_path).filter("run_id = 2"), "complete"
    ) == {(True,): 1}


def test_progress_range_partitions_backlog_to_limit_file_count(spark, build, tmp_path):
    run_ids = range(100, 260)
    update_progress(
        build.responses(*[response(page(last=2), run_id=n) for n in run_ids]), tmp_path
    )
    initial_files = set(tmp_path.glob("*/*/*.parquet"))
    assert len(initial_files) == 32

    update_progress(build.responses(response(page(), page=2, run_id=123)), tmp_path)
    changed_files = initial_files ^ set(tmp_path.glob("*/*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"run_id=120_to_129"}
    progress = collect_multiset(read_progress(spark, tmp_path), "run_id", "complete")
    assert progress == Counter((n, n == 123) for n in run_ids)


def test_progress_merges_runs_within_between_and_outside_existing_partitions(
    spark, build, tmp_path
):
    boundary_ids = [-(2**63), 2**63 - 2, 2**63 - 1]
    runs_by_page = {
        3: [7, 45],
        1: [*range(0, 200, 5), *boundary_ids],
        2: [*range(-9, 300), *boundary_ids],
    }
    for page_number in (3, 1, 2, 1):
        rows = [
            response(page(last=3), page=page_number, run_id=n)
            for n in runs_by_page[page_number]
        ]
        update_progress(build.responses(*rows), tmp_path)
    page_counts = Counter(n for run_ids in runs_by_page.values() for n in run_ids)
    progress = collect_multiset(
        read_progress(spark, tmp_path), "run_id", "answered_pages"
    )
    assert progress == Counter(
        (n, page_counts[n] if n in runs_by_page[1] else 0) for n in page_counts
    )


def test_progress_rejects_null_run_id(build, tmp_path):
    with pytest.raises(Exception, match="no run_id"):
        update_progress(
            build.responses(response(page()), response(page(), run_id=None)), tmp_path
        )


def test_backlog_can_be_processed_in_small_micro_batches(spark, build, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", model.LISTING_RESPONSES)
    for attempt in (1, 2, 1):
        landing.add(build.responses(response(page(), attempt=attempt)).coalesce(1))
    stream_df = landing.stream(max_bytes=1)
    query_dirs = tmp_path / "out", tmp_path / "checkpoint"
    monitors.start_fetch_health(
        stream_df, *query_dirs, state_partitions=2
    ).awaitTermination()
    assert {path.name for path in query_dirs[1].glob("state/0/[0-9]*")} == {"0", "1"}
    store = monitors.open_monitor(spark, tmp_path / "out")
    assert (store.current().number, store.read("fetch_health").first().attempts) == (
        3,
        2,
    )


def test_tag_counts_deduplicate_items_per_year_and_known_tag(spark, build, tmp_path):
    catalog = build.catalog(taxonomy=[(1, "genres", "Action"), (2, "themes", None)])
    item = record(1, genres=make_tag_refs(1, 1, 2), themes=make_tag_refs(2))
    *_, counts_df = run_stream_increments(
        spark,
        tmp_path,
        lambda records_df, *query_dirs: monitors.start_tag_counts(
            records_df, catalog, *query_dirs
        ),
        "tag_counts",
        build.records(batch([item, record(None, genres=make_tag_refs(1))])),
        build.records(
            batch([item, record(2, genres=make_tag_refs(1))], 2),
            batch([item], 2, year=1999),
        ),
    )
    assert collect_multiset(counts_df, "year", "tag_name", "anime_count") == Counter(
        [(2024, "Action", 2), (2024, None, 1), (1999, "Action", 1), (1999, None, 1)]
    )
