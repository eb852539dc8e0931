import re
from collections import Counter
from datetime import timedelta

import pytest

from seasonlake.catalog import DATASETS, CatalogStore
from seasonlake.jobs import load, maintenance
from seasonlake.jobs.collect import collect_and_load
from seasonlake.jobs.staging import validate_and_stage_batches
from seasonlake.operators import joins
from seasonlake.operators.batches import load_errors
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.storage.scratch import ScratchFolder
from seasonlake.storage.store import Transaction
from tests.builders import NOON, batch, page, record, response, tag_list, make_tag_refs
from tests.compare import collect_multiset, read_json_lines, get_physical_plan

STUDIO = [{"mal_id": 7, "name": "Studio A"}]
BATCHES = [
    batch(
        [
            record(
                1, title="Later", score=9.9, genres=make_tag_refs(1, 2), studios=STUDIO
            )
        ]
    ),
    batch(
        [
            record(1, title="First", genres=make_tag_refs(1, 99), studios=STUDIO),
            record(2),
        ],
        season="winter",
        fetched_at=NOON + timedelta(days=9),
    ),
    batch(
        [record(3, genres=make_tag_refs(1)), record(4, broadcast=None)], season="summer"
    ),
    batch([None], year=2023),
    batch([record(5)], year=2025),
]


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, tmp_path / "catalog")


@pytest.fixture
def rows(build):
    return build.records(*BATCHES, BATCHES[0], BATCHES[2])


def sizes(store):
    return {name: store.read(name).count() for name in [*DATASETS, "quarantine"]}


SINGLE_LOAD_ROW_COUNTS = {
    "seasons": 5,
    "anime": 3,
    "taxonomy": 0,
    "anime_tags": 3,
    "anime_companies": 2,
    "anime_aired_schedule": 4,
    "anime_broadcast": 4,
    "quarantine": 2,
}


def test_load_keeps_first_occurrence_and_adds_child_rows_from_all_occurrences(
    store, rows
):
    batch_log = load.load_batches(store, rows)
    catalog = store.catalog()
    item = (
        joins.with_listing_season(catalog.anime, catalog).filter("mal_id = 1").first()
    )
    assert (item.title, item.score, item.listing_season) == ("First", None, "winter")
    assert collect_multiset(catalog.table("anime_genres")) == Counter(
        [(1, 1), (1, 2), (1, 99)]
    )
    assert collect_multiset(store.read("quarantine"), "pos", "reason") == Counter(
        [(0, None), (1, "bad_object")]
    )
    assert sizes(store) == SINGLE_LOAD_ROW_COUNTS
    assert collect_multiset(load_errors(batch_log)) == Counter(
        [
            ("DB_HANDLER", 1, 2024, "summer", 2, 1, "bad_object"),
            ("YEAR", 1, 2024, "all", 2, 1, "bad_object"),
        ]
    )


def test_row_counts_match_without_broadcast_joins(store, rows, no_broadcast):
    load.load_by_year(store, rows.repartition(5), years_per_commit=2)
    assert sizes(store) == SINGLE_LOAD_ROW_COUNTS


def test_reload_duplicates_only_detail_rows(store, rows):
    load.load_batches(store, rows)
    keyed_tables = {
        name: collect_multiset(store.read(name))
        for name in ("seasons", "anime", "anime_tags")
    }
    load.load_batches(store, rows)
    assert {
        name: collect_multiset(store.read(name)) for name in keyed_tables
    } == keyed_tables
    assert store.read("anime_aired_schedule").count() == 8


def test_distinct_details_makes_reload_idempotent(store, rows):
    for _ in range(2):
        load.load_batches(store, rows, load.LoadOptions(distinct_details=True))
        assert store.read("anime_aired_schedule").count() == 3
        assert store.read("anime_companies").count() == 1


def test_record_level_rejection_loads_valid_records_in_same_batch(store, rows):
    load.load_batches(store, rows, load.LoadOptions(reject_whole_batches=False))
    assert sorted(row.mal_id for row in store.read("anime").collect()) == [1, 2, 3, 5]
    assert collect_multiset(store.read("quarantine"), "reason") == {("bad_object",): 1}


def test_rejects_unknown_targets():
    with pytest.raises(ValueError, match="anime_genre"):
        load.LoadOptions(["anime_genre"])


def test_new_seasons_do_not_reuse_existing_ids(build, store):
    load.import_catalog(
        store, build.catalog(seasons=[(40, 2024, "fall"), (2, 2023, "fall")])
    )
    records_df = build.records(
        *[batch([None], season=name) for name in ("fall", "spring", "winter")]
    )
    for _ in range(2):
        load.load_seasons(store, records_df)
        assert collect_multiset(
            store.read("seasons").filter("year = 2024"), "season", "id"
        ) == Counter([("fall", 40), ("winter", 41), ("spring", 42)])


def test_load_tags_preserves_existing_tags_and_inserts_first_entry_of_new_tags(
    spark, build, store, tmp_path
):
    load.import_catalog(store, build.catalog(taxonomy=[(1, "genres", None)]))
    responses = build.tag_lists(
        tag_list("genres", [{"mal_id": 2, "name": "later run"}], run_id=2),
        tag_list(
            "genres", [{"mal_id": n, "name": name} for n, name in zip([1, 2, 2], "xab")]
        ),
        tag_list("themes", [{"mal_id": 1, "name": "other kind"}, {"name": "no id"}]),
    )
    load.load_tags(store, load.collect_tags(responses, LedgerFolder(spark, tmp_path)))
    assert collect_multiset(
        store.read("taxonomy"), "kind", "mal_id", "name"
    ) == Counter([("genres", 1, None), ("genres", 2, "a"), ("themes", 1, "other kind")])
    assert [
        entry["name"] for entry in read_json_lines(tmp_path / "tag_list_errors")
    ] == ["no id"]


def test_interrupted_load_resumes_after_last_committed_year(
    spark, store, rows, tmp_path, monkeypatch
):
    original_write = Transaction.write

    def fail_during_second_commit(transaction, tables, replace=()):
        if transaction.base.number == 1:
            original_write(
                transaction, {name: tables[name] for name in ("anime", "batch_log")}
            )
            raise SystemExit("killed")
        original_write(transaction, tables, replace)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Transaction, "write", fail_during_second_commit)
        load.load_by_year(store, rows)
    assert sizes(store) == {**dict.fromkeys(SINGLE_LOAD_ROW_COUNTS, 0), "seasons": 1}

    reopened_store = CatalogStore(spark, tmp_path / "catalog")
    for _ in range(2):
        load.load_by_year(reopened_store, rows)
        assert reopened_store.current().number == 3
    assert sizes(reopened_store) == SINGLE_LOAD_ROW_COUNTS


def test_reprocess_quarantine_loads_valid_records_once(store, rows):
    load.load_batches(store, rows)
    for _ in range(2):
        maintenance.reprocess_quarantine(store)
        assert store.read("anime_aired_schedule").filter("anime_id = 3").count() == 1
        assert collect_multiset(store.read("quarantine"), "reason") == {
            ("bad_object",): 1
        }
    assert store.read("anime_tags").filter("anime_id = 3").count() == 1


def test_run_and_load_with_same_id_are_distinct_batches(build, store):
    load.load_batches(
        store, build.records(batch([record(1), "null"])), origin="tv listings"
    )
    load.load_batches(
        store, load.get_unloaded_rows(store, build.records(batch([record(2), "null"])))
    )
    maintenance.reprocess_quarantine(store)
    assert collect_multiset(store.read("anime"), "mal_id") == {(1,): 1, (2,): 1}


def test_small_load_filters_existing_links_to_avoid_shuffle(spark, build, rows):
    existing_links = build.catalog(
        anime_tags=[(1, "genres", 1), (1000, "genres", 1)]
    ).links
    with ScratchFolder(spark) as scratch:
        assert load.validate(rows, scratch).narrow(existing_links).collect() == [
            (1, "genres", 1)
        ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_load_plan_avoids_raw_record_sorts_and_cartesian_joins(
    spark, build, rows, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    with ScratchFolder(spark) as scratch:
        batches = load.validate(rows, scratch)
        new_rows = load.compute_new_rows(build.catalog(anime=[(1,)]), batches)
        plan_nodes = [
            new_rows["anime"]._jdf.queryExecution().executedPlan().initialPlan()
        ]
        for node in plan_nodes:
            plan_nodes += [
                node.children().apply(n) for n in range(node.children().size())
            ]
            if node.nodeName() == "Sort" or (
                broadcasts and node.nodeName() == "Exchange"
            ):
                assert "record" not in node.schema().fieldNames()
        for df in new_rows.values():
            assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(df))


def test_late_arriving_rows_are_loaded_once(build, store, no_broadcast):
    first_page = batch([record(n) for n in range(70)])
    second_page = batch([record(100), "null"], page=2)
    for landed in (
        [first_page[:3], first_page[4:69]],
        [first_page],
        [first_page, second_page],
        [first_page, second_page],
    ):
        load.load_batches(store, load.get_unloaded_rows(store, build.records(*landed)))
    assert collect_multiset(store.read("anime_aired_schedule"), "anime_id") == {
        (n,): 1 for n in range(70)
    }
    assert collect_multiset(store.read("quarantine"), "page", "pos") == {
        (2, 0): 1,
        (2, 1): 1,
    }
    assert store.current().number == 3


def test_deduplication_is_null_safe_and_case_sensitive(build, store):
    credits = [(None, "studios", None)] * 3 + [
        (1, "studios", 7, None, name) for name in ("A", "A", "a")
    ]
    load.import_catalog(store, build.catalog(anime_companies=credits))
    maintenance.deduplicate_details(store)
    assert collect_multiset(
        store.read("anime_companies"), "anime_id", "name"
    ) == Counter([(None, None), (1, "A"), (1, "a")])


def test_staging_preserves_raw_records(rows, tmp_path):
    staged = validate_and_stage_batches(rows, tmp_path)
    assert collect_multiset(staged["quarantine"], "record") == Counter(
        (r["record"],) for r in BATCHES[2]
    )
    assert staged["accepted"].count() == 4


def test_collect_and_load_stores_valid_batches_and_logs_errors(build, tmp_path):
    store = collect_and_load(
        build.tag_lists(tag_list("genres", [{"mal_id": 1, "name": "Action"}])),
        build.responses(
            response(page([record(1, genres=make_tag_refs(1))], last=2), "winter"),
            response(page([]), "spring"),
            response(page([record(2), None]), "summer"),
            response(page([record(3)], pagination=[]), "fall"),
            response(page([record(4)]), year=2022),
            response(page([record(5)]), media_type="movie"),
        ),
        tmp_path / "catalog",
        tmp_path / "ledgers",
    )
    assert collect_multiset(store.read("anime"), "mal_id") == {(1,): 1}
    assert collect_multiset(store.catalog().table("genres"), "name") == {("Action",): 1}
    assert {row.season for row in store.read("seasons").collect()} == {
        "winter",
        "spring",
        "summer",
    }
    assert store.read("quarantine").count() == 2
    ledgers = {
        path.name: read_json_lines(path) for path in (tmp_path / "ledgers").iterdir()
    }
    assert {e["season"]: e["page"] for e in ledgers["fetch_errors"]} == {
        "winter": 2,
        "fall": 0,
    }
    assert {entry["season"] for entry in ledgers["load_errors"]} == {"summer", "all"}
    assert ledgers["tag_list_errors"] == []
