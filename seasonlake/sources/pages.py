"""Summarize listing page responses and extract the records of selected pages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, forall, isnotnull, lit, struct, when
from pyspark.sql.types import ArrayType

from seasonlake.functions.frames import first_by
from seasonlake.functions.json import document_root, explode_records, parse_typed
from seasonlake.model import ATTEMPT_KEY, LONG, PAGE_KEY, schema
from seasonlake.sources.attempts import is_ok_response

# Schema of a valid body. Record fields are omitted and only parsed for pages that pass validation.
_BODY_SCHEMA = schema(
    pagination=schema(last_visible_page=LONG), data=ArrayType(schema())
)
_MAX_PAGE = 2**31 - 1


class PayloadType:
    """Classification of a page's response body."""

    RECORDS = "records"
    NULL = "null"
    NO_DATA_KEY = "no_data_key"
    OTHER = "other"


def _build_summary(
    payload: Column, page_count: Column, record_count: Column, all_objects: Column
) -> Column:
    return struct(
        "attempt",
        payload.alias("payload"),
        when(page_count < 1, 1)
        .when(page_count <= _MAX_PAGE, page_count)
        .alias("page_count"),
        record_count.alias("records"),
        all_objects.alias("all_objects"),
    )


@cache
def _summarize_irregular_body() -> Column:
    body = document_root()
    pagination = body["pagination"]
    data = body["data"]
    last_page = pagination["last_visible_page"]
    payload = (
        when(data.is_array(), PayloadType.RECORDS)
        .when(body.is_object() & ~data.exists(), PayloadType.NO_DATA_KEY)
        .when(body.is_null(), PayloadType.NULL)
        .otherwise(PayloadType.OTHER)
    )
    page_count = when(last_page.exists(), last_page.integer()).when(
        pagination.is_object(), 1
    )
    return _build_summary(payload, page_count, data.size(), data.is_array_of_objects())


def summarize_attempts(responses: DataFrame) -> DataFrame:
    """Summarize each body as its ``payload`` type, reported ``page_count`` and ``records`` count.

    ``all_objects`` is true if every record is a JSON object. The page count is at least 1, or null
    if it cannot be parsed or is too large to be a page number. For a failed attempt, all of these
    columns and ``attempt`` are null.
    """

    def get_page_count(body: Column) -> Column:
        return body["pagination"]["last_visible_page"]

    def is_valid(body: Column) -> Column:
        return get_page_count(body).isNotNull() & forall(body["data"], isnotnull)

    body = parse_typed(
        responses, when(is_ok_response(), col("body")), _BODY_SCHEMA, is_valid
    )
    record_count = array_size(body.value["data"])
    valid_summary = _build_summary(
        lit(PayloadType.RECORDS), get_page_count(body.value), record_count, lit(True)
    )
    summary = when(body.settled, valid_summary).when(
        body.document.exists(), _summarize_irregular_body()
    )
    return body.rows.select(*PAGE_KEY, summary.alias("outline")).select(
        *PAGE_KEY, "outline.*"
    )


def get_first_page_summaries(attempts: DataFrame) -> DataFrame:
    """Return the summary of each page's first successful attempt, or nulls if there is none.

    This function can safely be reapplied to its own output.
    """
    value_cols = [name for name in attempts.columns if name not in PAGE_KEY]
    return first_by(attempts, PAGE_KEY, col("attempt"), *value_cols)


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one row per requested page, summarizing its first successful response."""
    return get_first_page_summaries(summarize_attempts(responses))


def is_delivered() -> Column:
    """Return whether a summarized page has a successful response other than JSON null."""
    return (col("payload") != PayloadType.NULL).eqNullSafe(True)


def join_page_bodies(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Join the response ``body`` onto ``pages`` by page key and attempt.

    The join reuses the deduplication shuffle. The hint prevents Spark from broadcasting the
    bodies, which are many times larger than their compressed file size suggests.
    """
    bodies = (
        responses.filter(is_ok_response())
        .select(*ATTEMPT_KEY, "body")
        .dropDuplicates(ATTEMPT_KEY)
    )
    return bodies.join(pages.hint("shuffle_hash"), ATTEMPT_KEY)


def page_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode summarized ``pages`` into ``record`` and ``pos`` rows; an empty page yields nulls."""
    return explode_records(
        join_page_bodies(responses, pages).drop("attempt"), "body", "all_objects"
    )
