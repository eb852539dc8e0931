"""Generate a small synthetic dataset of mostly edge-case rows from a fixed seed."""

import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from seasonlake import model
from seasonlake.catalog import DATASETS
from tests import builders
from tests.builders import ABSENT, NOON

SCHEMAS = {
    "listing_responses": model.LISTING_RESPONSES,
    "replay_responses": model.LISTING_RESPONSES,
    "taxonomy_responses": model.TAXONOMY_RESPONSES,
    "listing_records": model.LISTING_RECORDS,
    "saved_files": model.SAVED_FILES,
    "stop_words": model.STOP_WORDS,
    **{
        name: table.schema
        for name, table in DATASETS.items()
        if name != "anime_broadcast"
    },
    "followup_responses": model.LISTING_RESPONSES,
}

RUNS = [3, 20, 2**40]
YEARS = [1999, 2023, 2024, 2025]
ITEMS = [*range(-2, 30), 2**53 + 1]
HOT_ITEM = 7
TAGS = range(6)
NAMES = ["Isekai", "Isekai", "isekai", "Isekai ", None, ""]
TITLES = [
    None,
    "",
    " ",
    "Don't Stop",
    "The Star, the STAR",
    'Étoile "Moon"\\',
    "星 a-b moon",
]
SCORES = [None, 7, 7.0, 8.25]
TIMES = ["23:30", "9:00"]
DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-06-01",
    "2023-03-31T23:59:59Z",
    "2024-01-01T00:30:00+09:00",
    "2023-12-31T21:00:00-05:00",
    "2025-10-01T00:00:00",
]
DEFECTS = [
    {"mal_id": "7"},
    {"themes": None},
    {"producers": [None]},
    {"genres": [{}]},
    {"aired": None},
    {"year": 2024.5},
]


class EdgeCaseTables(random.Random):
    """Random edge-case data generator. Each method named after a table returns that table's rows."""

    def some(self, values, most=3):
        return self.choices(values, k=self.randint(0, most))

    def with_copies(self, rows):
        rows = list(rows)
        return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def item_id(self):
        return HOT_ITEM if self.random() < 1 / 3 else self.choice(ITEMS)

    def moment(self):
        return NOON + timedelta(minutes=20 * self.randrange(12))

    def record(self):
        if self.random() < 0.02:
            return self.choice([None, [], "text", 5])
        companies = [
            {},
            {"mal_id": None},
            {"mal_id": 1, "name": "A"},
            {"mal_id": "1", "url": "u"},
        ]
        fields = {
            "mal_id": self.item_id(),
            "title": self.choice(TITLES),
            "title_english": self.choice([*TITLES, ABSENT]),
            "approved": self.choice([True, False, None]),
            "score": self.choice([*SCORES, ABSENT]),
            "scored_by": self.choice([None, 0, 10]),
            "aired": self.choice(
                [ABSENT, {}, {"from": self.choice(DATES), "to": None}]
            ),
            "broadcast": self.choice([ABSENT, {"day": "Mondays", "time": "25:00"}]),
            "related": self.choice([ABSENT, {"mal_id": 0, "title": "other"}]),
            **{
                kind: builders.make_tag_refs(*self.some(TAGS))
                for kind in model.TAG_KINDS
            },
            **{kind: self.some(companies) for kind in model.COMPANY_KINDS},
        }
        return builders.record(
            **fields | (self.choice(DEFECTS) if self.random() < 0.06 else {})
        )

    def records(self):
        return [self.record() for _ in range(self.randint(0, 3))]

    def body(self):
        if self.random() < 0.15:
            return self.choice(
                [None, "", "null", "[]", "{}", "<html>", '{"data": []} x']
            )
        data = (
            self.records() if self.random() < 0.9 else self.choice([None, ABSENT, {}])
        )
        return builders.page(
            data, self.choice([1, 2, 2, 3, 3, 4, 0, ABSENT, None, "2"])
        )

    def listing_responses(self):
        attempt_keys = product(
            RUNS, ["tv", "ova"], YEARS, model.SEASONS, [1, 2, 3], [1, 5, 6]
        )
        return self.with_copies(
            builders.response(
                self.body(),
                status=self.choice([200, 200, 200, 200, 429, 500, None]),
                fetched_at=self.moment(),
                **dict(zip(model.ATTEMPT_KEY, key)),
            )
            for key in attempt_keys
            if self.random() < 0.85
        )

    replay_responses = followup_responses = listing_responses

    def taxonomy_responses(self):
        def make_entries():
            return [
                {
                    "mal_id": tag_id,
                    "name": self.choice(NAMES),
                    "count": self.choice(SCORES),
                }
                for tag_id in self.some([*range(8), None, "1"], most=6)
            ]

        return self.with_copies(
            builders.tag_list(
                kind,
                self.choice([make_entries(), make_entries(), None, "{"]),
                run_id,
                attempt,
            )
            for run_id, kind, attempt in product(RUNS, model.TAG_KINDS, [1, 2])
        )

    def listing_records(self):
        rows = []
        for key in self.sample(list(product(RUNS, YEARS, model.SEASONS, [1, 2])), 80):
            json_records = [json.dumps(record) for record in self.records()]
            rows += builders.batch(
                json_records or [None], *key, fetched_at=self.moment()
            )
        return self.with_copies(rows)

    def saved_files(self):
        def make_snapshot():
            seasons = [*model.SEASONS, "monsoon"]
            return {
                str(year): {name: {"data": self.records() or None} for name in seasons}
                for year in [*YEARS, 24]
            }

        def make_error_ledger():
            season_keys = list(product(model.SEASONS, YEARS))
            page_errors = [
                builders.page_error(s, self.randint(1, 4), y)
                for s, y in season_keys + season_keys
            ]
            season_errors = [
                builders.season_error(*key) for key in self.sample(season_keys, 3)
            ]
            return [
                *page_errors,
                *season_errors,
                {},
                {},
                None,
                builders.season_error("monsoon"),
            ]

        return [
            builders.saved("snapshot", make_snapshot(), RUNS[0]),
            builders.saved("snapshot", make_snapshot(), 1),
            builders.saved("snapshot", None, RUNS[1]),
            *[
                builders.saved("fetch_errors", make_error_ledger(), run_id)
                for run_id in RUNS
            ],
            builders.saved("fetch_errors", "[{", 1),
            builders.saved("year_errors", [{"year": "2024", "error": ""}]),
            builders.saved(
                "replay_errors", [{"data": {}}, {"data": None, "message": "m"}]
            ),
        ]

    def stop_words(self):
        return [("the",), ("the",), ("don't",)]

    def seasons(self):
        season_keys = list(product(YEARS[1:], model.SEASONS))[:-1]
        return [
            (season_id, *key)
            for season_id, key in zip(self.sample(range(14), 11), season_keys)
        ]

    def taxonomy(self):
        return [
            (tag_id, kind, NAMES[tag_id])
            for kind in model.TAG_KINDS
            for tag_id in TAGS[:-1]
        ]

    def anime(self):
        def to_fuzzed_json(value):
            return self.choice(
                [json.dumps(value)] * 6 + [None, "{}", json.dumps(value) + "]"]
            )

        return [
            {
                "mal_id": mal_id,
                "season_id": self.randrange(14),
                "title": self.choice(TITLES),
                "title_english": self.choice(TITLES),
                "year": self.choice([*YEARS, None]),
                "score": self.choice(SCORES),
                "scored_by": self.choice([None, 0, 10, 300]),
                "aired_json": to_fuzzed_json({"from": self.choice(DATES)}),
                "broadcast_json": to_fuzzed_json(
                    {"day": "Mondays", "time": self.choice(TIMES)}
                ),
                **{
                    f"{kind}_json": to_fuzzed_json(
                        builders.make_tag_refs(*self.some([*TAGS, None, "1"]))
                    )
                    for kind in model.TAG_KINDS
                },
            }
            for mal_id in ITEMS[8:]
        ]

    def child_rows(self, count, *column_choices):
        anime_ids = [self.item_id() for _ in range(count)] + [None] * 4
        return self.with_copies(
            (anime_id, *map(self.choice, column_choices)) for anime_id in anime_ids
        )

    def anime_tags(self):
        links = self.child_rows(
            400, [*model.TAG_KINDS, "genres", "themes"], [*TAGS, None]
        )
        return links + [
            (ITEMS[-1], *tag) for anime_id, *tag in links if anime_id == HOT_ITEM
        ]

    def anime_aired_schedule(self):
        return self.child_rows(80, DATES, DATES, [None, "text"])

    def anime_companies(self):
        return self.child_rows(
            60, model.COMPANY_KINDS, [*range(40), None], [None], NAMES
        )


def write_edge_case_tables(output_dir: Path, seed: int | None) -> Path:
    """Write every table with edge-case rows, or with no rows if ``seed`` is None."""
    tables = EdgeCaseTables(seed)
    for name, schema in SCHEMAS.items():
        rows = [] if seed is None else getattr(tables, name)()
        pq.write_table(
            builders.arrow_table(schema, rows), output_dir / f"{name}.parquet"
        )
    return output_dir
