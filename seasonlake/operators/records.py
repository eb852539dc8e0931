"""Validate raw records and extract their fields.

JSON parsing dominates the cost of a load, so each record is parsed once against its schema, which
is enough to validate nearly all of them. A record is only parsed again and checked rule by rule if
it does not match the schema, or if it is ambiguous whether a key is null or missing.
"""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from seasonlake.functions.json import (
    JsonNode,
    restore_json_text,
    document_root,
    parse_document,
    parse_typed,
    quoted,
)
from seasonlake.model import (
    BOOLEAN,
    COMPANY_KINDS,
    DOUBLE,
    LONG,
    OCCURRENCE_KEY,
    TAG_KINDS,
    TEXT,
    schema,
)

# The top-level keys of a record that the catalog stores.
KNOWN_KEYS = (
    "mal_id",
    "url",
    "approved",
    "title",
    "title_english",
    "title_japanese",
    "rating",
    "season",
    "year",
    "score",
    "scored_by",
    "source",
    "aired",
    "broadcast",
    *TAG_KINDS,
    *COMPANY_KINDS,
)

# Fields needed for validation. An empty struct lets the parser skip an object without decoding it.
_CHECKED_TYPES = {
    "mal_id": LONG,
    "approved": BOOLEAN,
    "year": LONG,
    "score": DOUBLE,
    "scored_by": LONG,
    "aired": schema(),
    "broadcast": schema(),
    **dict.fromkeys(TAG_KINDS, ArrayType(schema(mal_id=LONG))),
    **dict.fromkeys(COMPANY_KINDS, ArrayType(schema())),
}
_COMPANY_SCHEMA = schema(mal_id=VariantType(), type=TEXT, name=TEXT, url=TEXT)

# Additions and overrides to the validation schema for each requested field.
_FIELD_TYPES = {
    "title": {"title": TEXT},
    "title_english": {"title_english": TEXT},
    "aired": {"aired": schema(**{"from": TEXT, "to": TEXT, "string": TEXT})},
    "broadcast": {"broadcast": schema(day=TEXT, time=TEXT, timezone=TEXT, string=TEXT)},
    "companies": dict.fromkeys(COMPANY_KINDS, ArrayType(_COMPANY_SCHEMA)),
}


def _build_record_schema(fields: Iterable[str]) -> StructType:
    types = dict(_CHECKED_TYPES)
    for name in fields:
        types.update(_FIELD_TYPES.get(name, {}))
    return schema(**types)


def _extract_field(record: Column, name: str) -> Column:
    """Extract a top-level or derived field from a parsed record.

    The derived fields are maps keyed by kind: ``tags`` holds ids and ``companies`` holds credits.
    """

    def normalize_company(company: Column) -> Column:
        company_id = JsonNode(company["mal_id"]).integer()
        return company.withField("company_id", company_id).dropFields("mal_id")

    if name == "tags":
        tag_ids = [record[kind]["mal_id"] for kind in TAG_KINDS]
        return map_from_arrays(lit(list(TAG_KINDS)), F.array(*tag_ids))
    if name == "companies":
        companies = [
            transform(record[kind], normalize_company) for kind in COMPANY_KINDS
        ]
        return map_from_arrays(lit(list(COMPANY_KINDS)), F.array(*companies))
    return record[name]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def _has_required_fields(record: Column) -> Column:
    """Check that a record matching its schema has no nulls that could indicate malformed data."""
    arrays = [record[kind]["mal_id"] for kind in TAG_KINDS] + [
        record[k] for k in COMPANY_KINDS
    ]
    return _all_of(
        [record[key].isNotNull() for key in ("mal_id", "aired", "broadcast")]
        + [forall(array, isnotnull) for array in arrays]
    )


@cache
def _first_validation_error() -> Column:
    """Return the first validation rule that the parsed record fails, or null if well-formed."""
    record = document_root()

    def tags_have_ids(kind: str) -> Column:
        tags = record[kind].cast("array<struct<mal_id: variant>>")
        return forall(tags, lambda tag: JsonNode(tag["mal_id"]).is_integer())

    def is_object_or_absent(key: str) -> Column:
        return record[key].is_object() | ~record[key].exists()

    rules = {
        "not_object": record.is_object(),
        "bad_id": record["mal_id"].is_integer(),
        "bad_array": _all_of(
            record[key].is_array_of_objects() for key in TAG_KINDS + COMPANY_KINDS
        ),
        "bad_tag": _all_of(map(tags_have_ids, TAG_KINDS)),
        "bad_object": is_object_or_absent("aired") & is_object_or_absent("broadcast"),
        "bad_type": (
            record["approved"].is_optional("BOOLEAN")
            & record["score"].is_optional("BIGINT", "DECIMAL", "DOUBLE")
            & record["year"].is_optional("BIGINT")
            & record["scored_by"].is_optional("BIGINT")
        ),
    }
    return coalesce(*[when(~is_valid, reason) for reason, is_valid in rules.items()])


def parse_records(df: DataFrame, *fields: str) -> DataFrame:
    """Parse ``record``, adding a validation error ``reason``, ``mal_id`` and the requested fields.

    ``reason`` is null for well-formed records and for the null record that marks an empty page.
    Field values are only meaningful for well-formed records. Supported fields: ``title``,
    ``title_english``, ``score``, ``scored_by``, ``aired``, ``broadcast``, ``tags``, ``companies``.
    """
    parsed = parse_typed(
        df, col("record"), _build_record_schema(fields), _has_required_fields
    )
    return parsed.rows.select(
        *df.columns,
        when(~parsed.settled & isnotnull("record"), _first_validation_error()).alias(
            "reason"
        ),
        *[
            _extract_field(parsed.value, name).alias(name)
            for name in ("mal_id", *fields)
        ],
    )


def is_well_formed() -> Column:
    """Return a predicate matching well-formed records in the output of :func:`parse_records`."""
    return isnull("reason") & isnotnull("mal_id")


def get_well_formed_records(df: DataFrame, *fields: str) -> DataFrame:
    """Return the rows with a well-formed record, adding ``mal_id`` and the requested fields.

    Duplicates are kept, which avoids a shuffle when they cannot affect the result.
    """
    return parse_records(df, *fields).filter(is_well_formed()).drop("reason")


def get_distinct_well_formed_records(df: DataFrame, *fields: str) -> DataFrame:
    """Return the output of :func:`get_well_formed_records`, deduplicated by occurrence key.

    Records are parsed first, so only the columns used downstream are shuffled.
    """
    return get_well_formed_records(df, *fields).dropDuplicates(OCCURRENCE_KEY)


def item_id() -> Column:
    """Extract ``mal_id`` from a valid JSON ``record`` if it is an object with an integer id."""
    return from_json("record", "mal_id bigint")["mal_id"].alias("mal_id")


def project_json_fields(df: DataFrame, keys: Sequence[str] = KNOWN_KEYS) -> DataFrame:
    """Project each occurrence that is a JSON object to the given top-level ``keys``.

    Explicit nulls are preserved and missing keys are not added. ``kept_keys`` lists the retained
    keys and ``dropped_keys`` counts the rest.
    """
    parsed, record = parse_document(df.dropDuplicates(OCCURRENCE_KEY), "record")
    keys = list(dict.fromkeys(keys))
    text_by_key = map_from_arrays(
        lit(keys), F.array(*[col("texts")[key] for key in keys])
    )

    def serialize_member(key: Column, value: Column) -> Column:
        text = col("texts")[key]
        return concat(quoted(key), lit(":"), restore_json_text(text, JsonNode(value)))

    members = array_join(map_values(transform_values("kept", serialize_member)), ",")
    return (
        parsed.filter(record.is_object())
        .withColumn("texts", from_json("record", schema(**dict.fromkeys(keys, TEXT))))
        .select(
            *OCCURRENCE_KEY, text_by_key.alias("texts"), record.members().alias("all")
        )
        .withColumn("kept", map_filter("all", lambda key, _: key.isin(keys)))
        .select(
            *OCCURRENCE_KEY,
            array_join(sort_array(map_keys("kept")), ",").alias("kept_keys"),
            (size("all") - size("kept")).alias("dropped_keys"),
            concat(lit("{"), members, lit("}")).alias("record"),
        )
    )
