"""Normalize well-formed records into catalog rows, without merging or shuffling.

Each function takes the output of :func:`seasonlake.operators.records.parse_records` and passes
through the columns listed in ``keep``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, from_json, inline, lit

from seasonlake.model import ANIME, BOOLEAN, schema

_JSON_SUFFIX = "_json"
_ITEM_FIELDS = [field for field in ANIME if field.name != "season_id"]


def _anime_id() -> Column:
    return col("mal_id").alias("anime_id")


def build_item_rows(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Parse the raw ``record`` into the ``anime`` columns, except ``season_id``.

    Nested fields remain JSON strings with all their keys; a missing object defaults to ``{}``.
    """
    types = {
        field.name.removesuffix(_JSON_SUFFIX): field.dataType for field in _ITEM_FIELDS
    }
    item = col("_item")

    def build_column(name: str) -> Column:
        value = item[name.removesuffix(_JSON_SUFFIX)]
        if name.endswith(_JSON_SUFFIX):
            return coalesce(value, lit("{}"))
        return value.cast(ANIME[name].dataType)

    return records.withColumn(
        "_item", from_json("record", schema(**{**types, "approved": BOOLEAN}))
    ).select(
        *keep, *[build_column(field.name).alias(field.name) for field in _ITEM_FIELDS]
    )


def link_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Explode the four tag arrays into one row per element. Requires the ``tags`` field."""
    return records.select(
        *keep, explode("tags").alias("kind", "ids"), _anime_id()
    ).select(*keep, "kind", "anime_id", explode("ids").alias("tag_id"))


def company_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row per studio or producer entry, even without an id. Requires ``companies``."""
    return (
        records.select(
            *keep, _anime_id(), explode("companies").alias("kind", "credits")
        )
        .select(*keep, "anime_id", "kind", inline("credits"))
        .select(*keep, "anime_id", "kind", "company_id", "type", "name", "url")
    )


def schedule_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Return exactly one row per record, keeping dates as raw strings. Requires ``aired``."""
    aired = col("aired")
    return records.select(
        *keep,
        _anime_id(),
        aired["from"].alias("aired_from"),
        aired["to"].alias("aired_to"),
        aired["string"].alias("string_text"),
    )


def broadcast_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Return exactly one row per record, with nulls for a missing slot. Requires ``broadcast``."""
    return records.select(*keep, _anime_id(), "broadcast.*").withColumnRenamed(
        "string", "string_text"
    )


# Maps each child dataset of ``anime`` to its source field and row builder.
CHILD_DATASETS = {
    "anime_tags": ("tags", link_rows),
    "anime_companies": ("companies", company_rows),
    "anime_aired_schedule": ("aired", schedule_rows),
    "anime_broadcast": ("broadcast", broadcast_rows),
}
CHILD_FIELDS = tuple(field for field, _ in CHILD_DATASETS.values())


def normalize_records(records: DataFrame, *keep: str) -> dict[str, DataFrame]:
    """Return the normalized rows keyed by dataset name. Requires all ``CHILD_FIELDS``.

    Split by kind, these are the nine row sets that a load inserts.
    """
    children = {
        name: build_rows(records, *keep)
        for name, (_, build_rows) in CHILD_DATASETS.items()
    }
    return {"anime": build_item_rows(records, *keep), **children}
