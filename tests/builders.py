"""Test data builders. All titles, names, IDs and malformed strings are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonlake import model
from seasonlake.catalog import DATASETS, Catalog

ABSENT = object()
NOON = datetime(2025, 8, 1, 12)


def drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_tag_refs(*ids) -> list[dict]:
    return [{"mal_id": tag_id} for tag_id in ids]


def record(mal_id=1, **overrides) -> dict:
    """Build a record from valid defaults and any field ``overrides``."""
    defaults = {
        "mal_id": mal_id,
        "title": f"Title {mal_id}",
        "aired": {"from": "2024-04-01T00:00:00+00:00"},
        "broadcast": {"day": "Mondays"},
        **{kind: [] for kind in model.TAG_KINDS + model.COMPANY_KINDS},
    }
    return drop_absent_fields({**defaults, **overrides})


def page(data=(), last=1, pagination=None) -> str:
    if pagination is None:
        pagination = drop_absent_fields({"last_visible_page": last})
    return json.dumps(drop_absent_fields({"pagination": pagination, "data": data}))


def response(body, season="fall", page=1, attempt=1, status=200, **overrides) -> dict:
    return {
        "run_id": 1,
        "url": "https://api.example/",
        "year": 2024,
        "season": season,
        "media_type": "tv",
        "page": page,
        "attempt": attempt,
        "fetched_at": NOON,
        "status": status,
        "body": body,
        **overrides,
    }


def tag_list(kind, entries, run_id=1, attempt=1, status=200) -> dict:
    body = entries if isinstance(entries, str) else json.dumps({"data": entries})
    return {
        "run_id": run_id,
        "kind": kind,
        "attempt": attempt,
        "fetched_at": NOON,
        "status": status,
        "body": body,
    }


def batch(
    records, load_id=1, year=2024, season="fall", page=1, fetched_at=NOON
) -> list[dict]:
    """Build listing rows from ``records``: dicts, raw strings, or None to mark an empty page."""
    page_key = {"load_id": load_id, "year": year, "season": season, "page": page}
    payloads = [
        json.dumps(item) if isinstance(item, dict) else item for item in records
    ]
    return [
        {**page_key, "pos": pos, "fetched_at": fetched_at, "record": payload}
        for pos, payload in enumerate(payloads)
    ]


def saved(kind, content, run_id=1) -> dict:
    text = (
        json.dumps(content, indent=4) if isinstance(content, list | dict) else content
    )
    return {"run_id": run_id, "kind": kind, "content": text}


def page_error(season, page_number, year=2024) -> dict:
    url = f"https://api.example/v4/seasons/{year}/{season}?page={page_number}&filter=tv"
    return {"type": "paginate", "url": url, "path": "", "error": "no answer"}


def season_error(season, year=2024) -> dict:
    return {
        "type": "path",
        "url": "",
        "path": f"/seasons/{year}/{season}",
        "error": "unusable",
    }


def arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


class DataFrameBuilder:
    """Builds DataFrames from lists of rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(self, schema: StructType, rows: Iterable) -> DataFrame:
        return self.spark.createDataFrame(arrow_table(schema, rows), schema)

    def responses(self, *rows: dict) -> DataFrame:
        return self.frame(model.LISTING_RESPONSES, rows)

    def tag_lists(self, *rows: dict) -> DataFrame:
        return self.frame(model.TAXONOMY_RESPONSES, rows)

    def records(self, *batches: list[dict]) -> DataFrame:
        return self.frame(
            model.LISTING_RECORDS, [row for rows in batches for row in rows]
        )

    def files(self, *rows: dict) -> DataFrame:
        return self.frame(model.SAVED_FILES, rows)

    def stop_words(self, *words: str) -> DataFrame:
        return self.frame(model.STOP_WORDS, [(word,) for word in words])

    def catalog(self, **datasets: Iterable) -> Catalog:
        return Catalog(
            lambda name: self.frame(DATASETS[name].schema, datasets.get(name, []))
        )
