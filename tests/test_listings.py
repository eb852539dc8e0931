"""Tests for assembling listings from request attempts. The malformed bodies are synthetic."""

import json
from collections import Counter

import pytest

from seasonlake.model import PAGE_KEY
from seasonlake.operators.records import item_id
from seasonlake.sources import listings
from seasonlake.sources.attempts import get_first_successful_responses
from seasonlake.sources.tag_lists import read_tag_lists, tag_entries, tag_list_problems
from tests.builders import ABSENT, page, record, response, tag_list
from tests.compare import collect_multiset

FAILED = None

# Case name -> (response bodies by page, expected retained pages, expected error ledger pages).
CASES = {
    "complete": ({1: page([{}], last=2), 2: page([{}], last=9)}, [1, 2], []),
    "later page fails": (
        {1: page([{}], last=3), 2: FAILED, 3: page([{}])},
        [1, 3],
        [2],
    ),
    "later page never lands": ({1: page([{}], last=2)}, [1], [2]),
    "later page is null": ({1: page([{}], last=2), 2: "null"}, [1], [2]),
    "pages past the last": ({1: page([{}]), 2: page([{}]), 3: page(None)}, [1], []),
    "no page count means one": ({1: page([{}], last=ABSENT), 2: page([{}])}, [1], []),
    "page count below one": ({1: page([{}], last=0)}, [1], []),
    "empty": ({1: page([])}, [1], []),
    "first page fails": ({1: FAILED, 2: page([{}])}, [], [1]),
    "first page never lands": ({2: page([{}])}, [], [1]),
    "first page is null": ({1: "null"}, [], [0]),
    "no pagination": ({1: page([{}], pagination=ABSENT)}, [], [0]),
    "pagination is no object": ({1: page([{}], pagination=[])}, [], [0]),
    "null page count": ({1: page([{}], last=None)}, [], [0]),
    "quoted page count": ({1: page([{}], last="1")}, [], [0]),
    "first page without data": ({1: page(ABSENT, last=2)}, [], [0]),
    "later page without data": ({1: page([{}], last=3), 3: page(None)}, [], [0, 2]),
    "later page is an array": ({1: page([{}], last=2), 2: "[]"}, [], [0]),
}


@pytest.fixture(scope="module")
def outcome(build):
    rows = [
        response(
            body, page=page_number, run_id=run_id, status=500 if body is FAILED else 200
        )
        for run_id, (bodies, _, _) in enumerate(CASES.values())
        for page_number, body in bodies.items()
    ]
    collected = listings.CollectedListings.of(build.responses(*rows, *rows))
    return collected.records().collect(), collected.failures().collect()


@pytest.mark.parametrize("case", CASES)
def test_retains_expected_pages_and_logs_failures(outcome, case):
    run_id = list(CASES).index(case)
    records, failures = (
        [row for row in rows if row.run_id == run_id] for rows in outcome
    )
    _, retained_pages, failed_pages = CASES[case]
    assert sorted(row.page for row in records) == retained_pages
    assert sorted(row.page for row in failures) == failed_pages
    for row in failures:
        url = f"https://api.example/v4/seasons/2024/fall?page={row.page}&filter=tv"
        expected = (
            ("paginate", "", url) if row.page else ("path", "/seasons/2024/fall", "")
        )
        assert (row.type, row.path, row.url) == expected
        assert row.error


def test_selects_first_valid_response_within_five_attempts(build):
    responses = build.responses(
        response("[4]", attempt=4),
        response("[3]", attempt=3),
        response('{"cut', attempt=2),
        response("[1]", attempt=1, status=203),
        response("[6]", page=2, attempt=6),
        response(None, page=2, status=None),
        response("null", page=3, attempt=5),
    )
    assert collect_multiset(
        get_first_successful_responses(responses, PAGE_KEY),
        "page",
        "outcome",
        "attempt",
        "body",
    ) == Counter(
        [
            (1, "answered", 3, "[3]"),
            (2, "exhausted", None, None),
            (3, "answered", 5, "null"),
        ]
    )


def test_preserves_malformed_null_and_duplicate_elements(build):
    elements = [
        record(5),
        None,
        record(5),
        record("6"),
        [record(7)],
        json.dumps(record(8)),
    ]
    records = listings.CollectedListings.of(
        build.responses(response(page(elements)))
    ).records()
    rows = records.orderBy("pos").select(item_id(), "record").collect()
    assert [row.mal_id for row in rows] == [5, None, 5, None, None, None]
    assert [json.loads(row.record) for row in rows] == elements


def test_expected_pages_ignore_data_and_later_pages(build):
    responses = build.responses(
        response(page(None, last=3)),
        response(page(last=7), page=2),
        response(page(last=None), season="winter"),
    )
    pages = listings.expected_pages(responses)
    assert collect_multiset(pages, "season", "page") == Counter(
        [("fall", 1), ("fall", 2), ("fall", 3)]
    )


def test_coverage_includes_seasons_without_responses(build):
    responses = build.responses(
        response(None, status=500),
        response(None, status=500),
        response(page(), attempt=2),
        response(page(), run_id=2, year=1999),
        response(page(), run_id=3, media_type="movie"),
    )
    coverage = listings.season_coverage(responses, "tv", (2024, 2024))
    assert collect_multiset(coverage, "run_id", "landed_pages", "attempts") == {
        (1, 1, 2): 1,
        (1, 0, 0): 3,
        (2, 0, 0): 4,
    }


def test_invalid_tag_list_is_reported_and_not_replaced_by_later_attempt(build):
    tag_lists = read_tag_lists(
        build.tag_lists(
            tag_list(
                "genres",
                [{"mal_id": 1, "name": " A", "count": "9"}, {"name": "B"}, None],
            ),
            tag_list("themes", None),
            tag_list("themes", [{"mal_id": 2}], attempt=2),
            tag_list("demographics", "<html>"),
            tag_list("explicit_genres", []),
        )
    )
    assert collect_multiset(
        tag_entries(tag_lists), "pos", "mal_id", "name", "count"
    ) == Counter([(0, 1, " A", None), (1, None, "B", None), (2, None, None, None)])
    assert collect_multiset(tag_list_problems(tag_lists), "kind", "problem") == {
        ("genres", "entry_without_id"): 2,
        ("themes", "no_data_array"): 1,
        ("demographics", "unanswered"): 1,
    }
