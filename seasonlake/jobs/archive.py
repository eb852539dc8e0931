"""Archive raw records so that a catalog can be rebuilt after the responses are deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from seasonlake.functions.frames import create_values_df
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.model import BATCH_KEY, HISTORY_YEARS, MEDIA_TYPES, OCCURRENCE_KEY
from seasonlake.operators.batches import batch_partition_columns
from seasonlake.session import run_concurrently
from seasonlake.sources.archive import Archive, open_batch_archive, open_listing_archive
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.listings import (
    CollectedListings,
    select_listings,
    explode_seasons,
)


def archive_batches(df: DataFrame, archive_dir: str) -> Archive:
    """Archive the latest raw batch for each year and season, including malformed records."""
    archive = open_batch_archive(df.sparkSession, archive_dir)
    batch_lookup = SkewAwareLookup(archive.editions_to_write(df), BATCH_KEY)
    latest_df = batch_lookup.join(df, "left_semi", spread_by=batch_partition_columns())
    archive.overwrite(latest_df.dropDuplicates(OCCURRENCE_KEY))
    return archive


def backfill(
    responses_df: DataFrame,
    archive_dir: str,
    ledger_dir: str,
    years: tuple[int, int] = HISTORY_YEARS,
    media_types: Sequence[str] = MEDIA_TYPES,
) -> DataFrame:
    """Archive the latest usable listing for each media type and season, and return the coverage.

    Runs are never mixed within a season. Failed listings go to the ``fetch_errors`` ledger.
    """
    spark = responses_df.sparkSession
    archive = open_listing_archive(spark, archive_dir)
    listings = CollectedListings.of(select_listings(responses_df, media_types, years))

    def write_archive() -> None:
        latest_listings = listings.only(
            archive.editions_to_write(listings.usable_listings())
        )
        archive.overwrite(latest_listings.records())

    def write_ledger() -> None:
        LedgerFolder(spark, ledger_dir).write("fetch_errors", listings.failures())

    run_concurrently(spark, [write_archive, write_ledger])
    return get_archive_coverage(archive, years, media_types)


def get_archive_coverage(
    archive: Archive, years: tuple[int, int], media_types: Sequence[str]
) -> DataFrame:
    """Report whether each season is complete, incomplete or missing in the listing archive."""
    skipped_pages = F.max("page_count") - count_if(isnull("pos") | (col("pos") == 0))
    archive_stats_df = (
        archive.rows()
        .groupBy(archive.folder_key)
        .agg(
            F.max("run_id").alias("run_id"),
            count("pos").alias("records"),
            skipped_pages.alias("skipped_pages"),
        )
    )
    media_types_df = create_values_df(
        archive.spark, "media_type", dict.fromkeys(media_types)
    )
    state = (
        when(isnull("run_id"), "missing")
        .when(col("skipped_pages") > 0, "incomplete")
        .otherwise("complete")
    )
    return (
        explode_seasons(media_types_df, years)
        .join(archive_stats_df, archive.folder_key, "left")
        .fillna(0, ["records", "skipped_pages"])
        .withColumn("state", state)
    )
