"""Source feed health checks over the landed responses and records."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.operators import feed
from seasonlake.sources.listings import CollectedListings
from seasonlake.sources.tables import DataFolder


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by their first successful attempt, including pages that never succeeded."""
    return feed.count_pages_by_successful_attempt(
        DataFolder(spark, data_dir).listing_responses
    )


def shifted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items duplicated across a listing's pages, a sign that it changed during pagination."""
    return feed.find_cross_page_duplicates(
        CollectedListings.of(DataFolder(spark, data_dir).listing_responses)
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items listed, added and removed in each season's latest load."""
    return feed.compute_listing_churn(DataFolder(spark, data_dir).listing_records)


def record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types of raw records to detect schema drift."""
    return feed.profile_record_schema(DataFolder(spark, data_dir).listing_records)


def stale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog titles and other descriptive fields that have since changed in the source."""
    data = DataFolder(spark, data_dir)
    return feed.find_stale_fields(data.listing_records, data.catalog.anime)
