"""Parse the four tag lists that every collector run fetches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode_outer, when

from seasonlake.functions.frames import last_by
from seasonlake.functions.json import JsonNode, parse_document
from seasonlake.sources.attempts import get_first_successful_responses

_REQUEST_KEY = ["run_id", "kind"]
# Read numeric fields as variants so that quoted numbers are not coerced to integers.
_BODY_SCHEMA = "struct<data: array<struct<mal_id: variant, name: string, url: string, count: variant>>>"


def _parse_tag_entries(responses: DataFrame) -> DataFrame:
    parsed, body = parse_document(responses, "body")
    list_error = when(isnull("body"), "unanswered").when(
        isnull("entries"), "no_data_array"
    )
    entries = parsed.withColumn("entries", body.cast(_BODY_SCHEMA)["data"]).select(
        *_REQUEST_KEY, list_error.alias("problem"), "entries"
    )
    tag_id = JsonNode(col("entry.mal_id"))
    is_missing_id = isnotnull("pos") & ~tag_id.is_integer()
    return entries.select(
        "*", posexplode_outer("entries").alias("pos", "entry")
    ).select(
        *_REQUEST_KEY,
        "pos",
        tag_id.integer().alias("mal_id"),
        "entry.name",
        "entry.url",
        JsonNode(col("entry.count")).integer().alias("count"),
        when(is_missing_id, "entry_without_id")
        .otherwise(col("problem"))
        .alias("problem"),
    )


def read_tag_lists(responses: DataFrame) -> DataFrame:
    """Return one row per tag entry for each run and kind, or one with null ``pos`` if it has none.

    ``problem`` flags failed requests, responses without a ``data`` array and entries without an
    integer id. The first successful response with valid JSON is used even if its content is
    unusable; there is no fallback to later attempts.
    """
    return _parse_tag_entries(get_first_successful_responses(responses, _REQUEST_KEY))


def tag_entries(tag_lists: DataFrame) -> DataFrame:
    """Return the entries from :func:`read_tag_lists`, including duplicates and those with no id."""
    return tag_lists.filter(isnotnull("pos")).drop("problem")


def tag_list_problems(tag_lists: DataFrame) -> DataFrame:
    return tag_lists.filter(isnotnull("problem")).select(
        *_REQUEST_KEY, "pos", "name", "problem"
    )


def get_latest_tag_entries(responses: DataFrame) -> DataFrame:
    """Return each kind's entries from the latest run with a non-empty list."""
    parsed, body = parse_document(
        get_first_successful_responses(responses, _REQUEST_KEY), "body"
    )
    non_empty = parsed.filter(body["data"].size() > 0)
    return tag_entries(
        _parse_tag_entries(
            last_by(non_empty, ["kind"], col("run_id"), "run_id", "body")
        )
    )
