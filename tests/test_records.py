"""Tests for record validation and flattening. Malformed records are synthetic."""

import json
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seasonlake.model import COMPANY_KINDS, TAG_KINDS
from seasonlake.operators import normalize
from seasonlake.operators.records import (
    KNOWN_KEYS,
    project_json_fields,
    parse_records,
    get_distinct_well_formed_records,
)
from tests.builders import ABSENT, batch, record, make_tag_refs
from tests.compare import collect_multiset

CASES = [
    (record(), None),
    (record(aired=ABSENT, broadcast=ABSENT), None),
    (record(score=7, year=None, scored_by=2**40, approved=False, title=5), None),
    (record(year=2**40, score=1e-3), None),
    (record(studios=[{}, {"mal_id": "seven"}], unknown={"mal_id": None}), None),
    (json.dumps(record())[:-1] + ', "title": "twice"}', None),
    ('{"mal_id": "overruled", ' + json.dumps(record())[1:], None),
    (None, None),
    ("", "not_object"),
    ("null", "not_object"),
    (json.dumps([record()]), "not_object"),
    (json.dumps(json.dumps(record())), "not_object"),
    (json.dumps(record())[:-1], "not_object"),
    (json.dumps(record()) + "}", "not_object"),
    (record(ABSENT), "bad_id"),
    (record(None), "bad_id"),
    (record("1"), "bad_id"),
    (record(1.0), "bad_id"),
    (record(True, genres=None), "bad_id"),
    (record(themes=ABSENT), "bad_array"),
    (record(studios=None), "bad_array"),
    (record(producers={}), "bad_array"),
    (record(demographics="[]"), "bad_array"),
    (record(producers=[{}, None]), "bad_array"),
    (record(genres=[{}], studios=[[]]), "bad_array"),
    (record(genres=[{}]), "bad_tag"),
    (record(themes=make_tag_refs(1, None)), "bad_tag"),
    (record(explicit_genres=make_tag_refs("1"), aired=None), "bad_tag"),
    (record(aired=None), "bad_object"),
    (record(broadcast="Mondays", score="7"), "bad_object"),
    (record(broadcast=[]), "bad_object"),
    (record(score="7.5"), "bad_type"),
    (record(score="NaN"), "bad_type"),
    (record(year=2024.0), "bad_type"),
    (record(scored_by=""), "bad_type"),
    (record(approved=1), "bad_type"),
]


def collect_rejection_reasons(build, records, *fields):
    parsed_df = parse_records(build.records(batch(records)), *fields)
    return [row.reason for row in parsed_df.orderBy("pos").select("reason").collect()]


def test_rejection_reason_is_first_failed_rule_regardless_of_selected_fields(build):
    records, expected = map(list, zip(*CASES))
    assert collect_rejection_reasons(build, records) == expected
    assert (
        collect_rejection_reasons(build, records, "title", *normalize.CHILD_FIELDS)
        == expected
    )


def test_each_well_formed_record_produces_item_row(build):
    valid_records = [item for item, reason in CASES if item and not reason]
    items_df = normalize.build_item_rows(
        get_distinct_well_formed_records(build.records(batch(valid_records)))
    )
    assert collect_multiset(items_df, "mal_id") == {(1,): len(valid_records)}


def reference_rejection_reason(item: dict) -> str | None:
    arrays = [item.get(kind) for kind in TAG_KINDS + COMPANY_KINDS]
    scalar_types = {
        "approved": [bool],
        "score": [int, float],
        "year": [int],
        "scored_by": [int],
    }
    if type(item.get("mal_id")) is not int:
        return "bad_id"
    if not all(
        type(array) is list and all(type(x) is dict for x in array) for array in arrays
    ):
        return "bad_array"
    if any(
        type(tag.get("mal_id")) is not int for kind in TAG_KINDS for tag in item[kind]
    ):
        return "bad_tag"
    if any(type(item.get(key, {})) is not dict for key in ("aired", "broadcast")):
        return "bad_object"
    if any(
        type(item.get(key)) not in (*types, type(None))
        for key, types in scalar_types.items()
    ):
        return "bad_type"
    return None


JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, -5, 2**50, 7.0, 1e30, "", "7", "{}", "é"]),
    lambda children: (
        st.lists(children, max_size=2)
        | st.dictionaries(st.sampled_from(["mal_id", "from"]), children)
    ),
    max_leaves=4,
)
CHANGES = st.dictionaries(
    st.sampled_from(KNOWN_KEYS), JSON_VALUES | st.just(ABSENT), max_size=2
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(CHANGES, min_size=100, max_size=100))
def test_validation_matches_python_reference(build, changes):
    records = [record(**change) for change in changes]
    actual = collect_rejection_reasons(build, records, *normalize.CHILD_FIELDS)
    assert actual == [reference_rejection_reason(item) for item in records]


def test_fuzzed_json_validation_matches_python_parser(build):
    rng = random.Random(8)
    valid_json = json.dumps(
        record(score=7.5, genres=make_tag_refs(1), studios=[{"name": 'a"b'}], x=[None])
    )
    tokens = ["", *"{}[]\",:\\ \t\n0-.e'/", "null", "[]", "\\u12"]

    def mutate_json() -> str:
        offset = rng.randint(0, len(valid_json))
        return (
            valid_json[:offset]
            + rng.choice(tokens)
            + valid_json[offset + rng.choice([0, 1, 2, 9]) :]
        )

    def get_expected_reason(text: str) -> str | None:
        try:
            return reference_rejection_reason(json.loads(text))
        except json.JSONDecodeError:
            return "not_object"

    texts = [mutate_json() for _ in range(5_000)]
    assert collect_rejection_reasons(build, texts, *normalize.CHILD_FIELDS) == [
        get_expected_reason(text) for text in texts
    ]


def test_item_row_preserves_nested_json_and_whitespace(build):
    genres = [{"mal_id": 2, "name": None, "extra": [1.5]}, {"mal_id": 1}]
    item = record(
        2**40,
        title=' "Café" 🌸 ',
        approved=True,
        score=8,
        genres=genres,
        broadcast=ABSENT,
    ) | {"related": {"title": "other", "year": 1999}}
    row = normalize.build_item_rows(
        get_distinct_well_formed_records(build.records(batch([item])))
    ).first()
    assert (row.mal_id, row.title, row.approved, row.score) == (
        2**40,
        ' "Café" 🌸 ',
        1,
        8.0,
    )
    assert (row.year, row.broadcast_json, row.themes_json) == (None, "{}", "[]")
    assert json.loads(row.genres_json) == genres


def test_child_rows_deduplicate_only_repeated_source_rows(build):
    studios = [{"mal_id": 7, "name": "A"}, {"mal_id": "7", "name": "B"}, {}]
    rows = batch(
        [
            record(
                genres=make_tag_refs(5, 5),
                themes=make_tag_refs(5),
                studios=studios,
                aired=ABSENT,
            )
        ]
    )
    records_df = get_distinct_well_formed_records(
        build.records(rows, rows), *normalize.CHILD_FIELDS
    )
    assert collect_multiset(normalize.link_rows(records_df)) == {
        ("genres", 1, 5): 2,
        ("themes", 1, 5): 1,
    }
    assert collect_multiset(
        normalize.company_rows(records_df), "kind", "company_id", "name"
    ) == Counter([("studios", 7, "A"), ("studios", None, "B"), ("studios", None, None)])
    assert normalize.schedule_rows(records_df).collect() == [(1, None, None, None)]
    assert normalize.broadcast_rows(records_df).collect() == [
        (1, "Mondays", None, None, None)
    ]


def test_json_projection_preserves_selected_values(build):
    expected_fields = {
        "aired": "{}",
        "genres": [None],
        "mal_id": "7",
        "title": None,
        "year": 2024.0,
    }
    records = [
        {**expected_fields, "Title": 1, "nested": {"url": "x"}},
        {},
        "[]",
        '{"cut": ',
        None,
    ]
    projected_rows = (
        project_json_fields(build.records(batch(records))).orderBy("pos").collect()
    )
    assert [(row.kept_keys, row.dropped_keys) for row in projected_rows] == [
        (",".join(expected_fields), 2),
        ("", 0),
    ]
    assert repr([json.loads(row.record) for row in projected_rows]) == repr(
        [expected_fields, {}]
    )
