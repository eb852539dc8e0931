"""Source feed diagnostics: retries, unstable pagination, listing churn and record drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from seasonlake.functions.dates import arrival_order
from seasonlake.functions.frames import last_by
from seasonlake.functions.json import JsonNode, parse_document
from seasonlake.model import LISTING_KEY, OCCURRENCE_KEY, PAGE_KEY, SEASON_KEY
from seasonlake.operators.normalize import build_item_rows
from seasonlake.operators.records import item_id, get_well_formed_records
from seasonlake.sources.attempts import MAX_ATTEMPTS, with_valid_attempt
from seasonlake.sources.listings import CollectedListings

# Scalar columns of ``anime`` that are not expected to change, unlike score and votes.
_DESCRIPTIVE_COLUMNS = (
    "url",
    "approved",
    "title",
    "title_english",
    "title_japanese",
    "rating",
    "season",
    "year",
    "source",
)


def count_pages_by_successful_attempt(responses: DataFrame) -> DataFrame:
    """Count pages by first successful ``attempt`` (null if none), to help tune the retry limit.

    Attempts beyond the limit are also counted; ``in_time`` flags those within the limit.
    """
    return (
        with_valid_attempt(responses, col("status") == 200)
        .groupBy(PAGE_KEY)
        .agg(F.min("valid_attempt").alias("attempt"))
        .groupBy("media_type", "attempt")
        .agg(count("*").alias("pages"))
        .withColumn("in_time", (col("attempt") <= MAX_ATTEMPTS).eqNullSafe(True))
    )


def find_cross_page_duplicates(listings: CollectedListings) -> DataFrame:
    """Find items that appear on multiple pages of a usable listing.

    This happens when the source reorders a listing between two requests, in which case another item
    was probably skipped.
    """
    return (
        listings.records()
        .select(*PAGE_KEY, item_id())
        .groupBy(*LISTING_KEY, "mal_id")
        .agg(
            count("mal_id").alias("occurrences"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter((col("occurrences") > 1) & (col("first_page") < col("last_page")))
    )


def compute_listing_churn(occurrences: DataFrame) -> DataFrame:
    """Count the items ``listed``, ``added`` and ``dropped`` as of each season's latest load."""
    latest_loads = occurrences.groupBy(SEASON_KEY).agg(
        F.max("load_id").alias("load_id")
    )
    last_seen_counts = (
        get_well_formed_records(occurrences)
        .groupBy(*SEASON_KEY, "mal_id")
        .agg(
            F.max("load_id").alias("last_load"),
            (F.min("load_id") == F.max("load_id")).alias("in_one_load"),
        )
        .groupBy(*SEASON_KEY, "last_load", "in_one_load")
        .count()
    )

    def count_items(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_listed = col("last_load") == col("load_id")
    return (
        latest_loads.join(last_seen_counts, SEASON_KEY, "left")
        .groupBy(*SEASON_KEY, "load_id")
        .agg(
            count_items(is_listed).alias("listed"),
            count_items(is_listed & col("in_one_load")).alias("added"),
            count_items(~is_listed).alias("dropped"),
        )
    )


def profile_record_schema(occurrences: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last load for each top-level key and JSON type.

    This reveals schema drift (added, removed or retyped keys) before many batches are rejected.
    """
    parsed, record = parse_document(
        occurrences.dropDuplicates(OCCURRENCE_KEY), "record"
    )
    return (
        parsed.select("load_id", explode(record.members()))
        .groupBy("key", JsonNode(col("value")).json_type().alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
    )


def find_stale_fields(occurrences: DataFrame, anime: DataFrame) -> DataFrame:
    """Find descriptive fields whose stored value differs from the item's latest fetched record."""

    def to_string_array(items: DataFrame, output_col: str) -> DataFrame:
        values = [col(column).cast("string") for column in _DESCRIPTIVE_COLUMNS]
        return items.select("mal_id", array(*values).alias(output_col))

    recency = struct("fetched_at", arrival_order())
    latest = build_item_rows(
        last_by(get_well_formed_records(occurrences), ["mal_id"], recency, "record")
    )
    fields = arrays_zip(
        lit(list(_DESCRIPTIVE_COLUMNS)).alias("field"), "stored", "latest"
    )
    return (
        to_string_array(anime, "stored")
        .join(to_string_array(latest, "latest"), "mal_id")
        .select("mal_id", inline(fields))
        .filter(~col("stored").eqNullSafe(col("latest")))
    )
