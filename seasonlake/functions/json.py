"""Column expressions for strict JSON parsing and access.

Spark's parsers alone are too permissive for validation: they ignore text after the first value,
and ``from_json`` cannot distinguish a missing key from a null. :func:`parse_typed` is the fast path
for documents that match a schema, while :func:`parse_document` handles arbitrary documents.
Fragments that must remain JSON *text* are extracted from valid documents with ``from_json``, which
is several times faster than serializing a variant and preserves key order and number formatting.
Variants are limited to 128 MiB, so whole files are parsed with :func:`file_members` and
:func:`file_elements` instead.

Each parse is wrapped in a generator expression to stop the optimizer from inlining it into every
filter that uses its result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    inline,
    inline_outer,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    nvl,
    posexplode_outer,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from seasonlake.model import BOOLEAN, TEXT, schema

# In ``[<text>, <marker>]``, the marker is the second element only if the text is a single value.
_END_MARKER = "end_of_document_5f0c9b1e"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_EMPTY_STRUCT_SCHEMA = "struct<>"
_MEMBERS_SCHEMA = "map<string, string>"


@dataclass(frozen=True)
class JsonNode:
    """A path into a parsed JSON document. Accessors never fail on missing or mistyped values."""

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str) -> JsonNode:
        return JsonNode(self.variant, f'{self.path}["{key}"]')

    def cast(self, data_type: str) -> Column:
        """Cast the value to ``data_type``, with null for any part that cannot be cast."""
        return try_variant_get(self.variant, self.path, data_type)

    def text(self) -> Column:
        """Return strings decoded, JSON null as SQL null, and other values as JSON text."""
        return self.cast("string")

    def integer(self) -> Column:
        """Return the value if it is a 64-bit integer literal; ``"1"`` and ``1.0`` yield null."""
        return when(self.is_integer(), self.cast("bigint"))

    def elements(self) -> Column:
        return self.cast("array<variant>")

    def members(self) -> Column:
        return self.cast("map<string, variant>")

    def size(self) -> Column:
        """Return the array length, or null if the value is not an array."""
        return array_size(self.cast(f"array<{_EMPTY_STRUCT_SCHEMA}>"))

    def exists(self) -> Column:
        """Check whether a value is present, including JSON null. Avoids copying objects."""
        return self.is_object() | self.cast("variant").isNotNull()

    def is_null(self) -> Column:
        return is_variant_null(self.cast("variant"))

    def is_object(self) -> Column:
        return self.cast(_EMPTY_STRUCT_SCHEMA).isNotNull()

    def is_array(self) -> Column:
        return self.size().isNotNull()

    def is_array_of_objects(self) -> Column:
        return forall(
            self.cast(f"array<{_EMPTY_STRUCT_SCHEMA}>"), isnotnull
        ).eqNullSafe(True)

    def is_integer(self) -> Column:
        return self._type_name().eqNullSafe("BIGINT")

    def is_text(self) -> Column:
        """Check for a string. Excludes containers first, as type inference reads them in full."""
        return (
            ~self.is_object()
            & ~self.is_array()
            & self._type_name().eqNullSafe("STRING")
        )

    def is_optional(self, *type_names: str) -> Column:
        """Check whether the value is missing, null or of a given SQL type (ignoring precision)."""
        type_name = substring_index(self._type_name(), "(", 1)
        return coalesce(type_name.isin("VOID", *type_names), lit(True))

    def json_type(self) -> Column:
        """Return the JSON type name: object, array, string, integer, number, boolean or null."""
        scalar_types = {
            "STRING": "string",
            "BIGINT": "integer",
            "BOOLEAN": "boolean",
            "VOID": "null",
        }
        type_map = map_from_arrays(
            lit(list(scalar_types)), lit(list(scalar_types.values()))
        )
        scalar_type = nvl(try_element_at(type_map, self._type_name()), lit("number"))
        return (
            when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .otherwise(scalar_type)
        )

    def _type_name(self) -> Column:
        return schema_of_variant(self.cast("variant"))


def _allow_duplicate_keys(rows: DataFrame) -> None:
    """Allow duplicate JSON keys, keeping the last. Variants support this only by session config."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(rows: DataFrame, text: Column | str) -> tuple[DataFrame, JsonNode]:
    """Parse ``text`` once per row and return the DataFrame and the document's root node.

    The root exists only if the entire text is a single valid JSON value.
    """
    _allow_duplicate_keys(rows)
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    validated = F.filter(
        array(parsed), lambda pair: JsonNode(pair, "$[1]").text() == _END_MARKER
    )
    parsed_df = rows.withColumn("_document", explode_outer(validated))
    return parsed_df, document_root()


def document_root() -> JsonNode:
    """Return the root node of :func:`parse_document` output, for building reusable expressions."""
    return JsonNode(col("_document"), "$[0]")


@dataclass(frozen=True)
class TypedParseResult:
    """The result of :func:`parse_typed`. Its column expressions resolve against ``rows``."""

    rows: DataFrame
    value: Column
    settled: Column
    document: JsonNode


def parse_typed(
    rows: DataFrame,
    text: Column,
    object_schema: StructType,
    is_complete: Callable[[Column], Column] = isnotnull,
) -> TypedParseResult:
    """Parse ``text`` into a typed ``value``, with a variant ``document`` as the fallback.

    A row is ``settled`` if its entire text is valid JSON, all types match the schema and the value
    passes ``is_complete``. The slower variant parse runs only for the remaining rows.
    """
    marked_schema = StructType([*object_schema, *schema(**{_END_MARKER: BOOLEAN})])
    wrapper_schema = schema(**{_END_MARKER: ArrayType(marked_schema)}, corrupt=TEXT)
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['), text, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    parsed = inline(
        array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS))
    ).alias("_pair", "_corrupt")
    value = get("_pair", 0)
    settled = col("_settled")
    is_valid = isnull("_corrupt") & get("_pair", 1)[_END_MARKER] & is_complete(value)
    typed_df = rows.select("*", parsed).withColumn(
        "_settled", is_valid.eqNullSafe(True)
    )
    parsed_df, document = parse_document(typed_df, when(~settled, text))
    return TypedParseResult(parsed_df, value, settled, document)


def _with_strict_json_column(
    rows: DataFrame,
    name: str,
    text: Column,
    data_type: str,
    marker_json: str,
    extract_marker: Callable[[Column], Column],
) -> DataFrame:
    """Add column ``name`` with ``text`` parsed as ``data_type``, or null if invalid.

    ``marker_json`` must be a JSON value of that type containing the end marker.
    """
    wrapped = concat(lit(f'{{"{_END_MARKER}":['), text, lit(f",{marker_json}]}}"))
    parsed = from_json(
        wrapped,
        f"{_END_MARKER} array<{data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = isnull("_corrupt") & (
        extract_marker(get("_pair", 1)).cast("string") == _END_MARKER
    )
    return rows.select("*", inline(array(parsed)).alias("_pair", "_corrupt")).select(
        *rows.columns, when(is_valid, get("_pair", 0)).alias(name)
    )


def file_elements(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Strictly parse ``text``, a JSON array of any size, into the variant array column ``name``."""
    _allow_duplicate_keys(rows)
    marker_json = f'["{_END_MARKER}"]'
    return _with_strict_json_column(
        rows, name, col(text), "array<variant>", marker_json, lambda x: get(x, 0)
    )


def file_members(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Strictly parse ``text``, a JSON object of any size, into the map column ``name``.

    ``from_json`` unquotes strings, so a string containing JSON would be mistaken for an object or
    array. Such string members are therefore prefixed with a tilde, at any depth. Use
    :func:`strip_string_markers` to remove the prefixes from an extracted fragment.
    """
    # These characters cannot follow a closing quote, so only opening quotes match.
    marked_text = regexp_replace(text, r':\s*+"(?=[{\[\\~])', ':"~')
    marker_json = f'{{"key":"{_END_MARKER}"}}'
    return _with_strict_json_column(
        rows, name, marked_text, _MEMBERS_SCHEMA, marker_json, lambda x: x["key"]
    )


def parse_members(fragment: Column) -> Column:
    """Parse a fragment from :func:`file_members` into a map, or null if it is not an object."""
    return when(fragment.startswith("{"), from_json(fragment, _MEMBERS_SCHEMA))


def strip_string_markers(fragment: Column | str) -> Column:
    return replace(fragment, lit(':"~'), lit(':"'))


def quoted(text: Column) -> Column:
    """Encode ``text`` as a JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def restore_json_text(text: Column, node: JsonNode) -> Column:
    """Rebuild ``node``'s JSON from ``text``, restoring quotes and nulls lost by ``from_json``."""
    return when(node.is_text(), quoted(text)).otherwise(nvl(text, lit("null")))


def get_member_json(object_col: Column | str, key: str) -> Column:
    """Extract the object or array under ``key`` from a valid JSON object, as JSON text."""
    return from_json(object_col, f"`{key}` string")[key]


def explode_members(rows: DataFrame, map_col: str, key: str, value: str) -> DataFrame:
    """Explode ``map_col`` into one row per member, or one row of nulls if it has none.

    ``value`` holds JSON text for objects and arrays. Duplicate keys keep their last value.
    """
    entries = col(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        later_keys = F.slice(entries["key"], index + 2, array_size(entries))
        return ~array_contains(later_keys, entry["key"])

    return (
        rows.withColumn(map_col, map_entries(entries))
        .select(
            "*", inline_outer(F.filter(entries, is_last_occurrence)).alias(key, value)
        )
        .drop(map_col)
    )


def explode_records(
    rows: DataFrame, object_col: str, all_objects_col: str
) -> DataFrame:
    """Explode each valid JSON object's ``data`` array into ``pos`` and JSON ``record`` columns.

    An empty array yields one row of nulls. ``from_json`` unquotes string elements, so a second
    parse detects them unless ``all_objects_col`` indicates that every element is an object.
    """

    def parse_data_array(element_type: str) -> Column:
        return from_json(object_col, f"data array<{element_type}>")["data"]

    _allow_duplicate_keys(rows)
    records = when(col(all_objects_col), parse_data_array("string")).otherwise(
        zip_with(
            parse_data_array("string"),
            parse_data_array("variant"),
            lambda text, variant: restore_json_text(text, JsonNode(variant)),
        )
    )
    passthrough_cols = [
        name for name in rows.columns if name not in (object_col, all_objects_col)
    ]
    return rows.select(
        *passthrough_cols, posexplode_outer(records).alias("pos", "record")
    )
