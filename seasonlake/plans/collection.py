"""Queries over landed data: request attempts, pages, tag lists, snapshots and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from seasonlake.jobs import archive, snapshots
from seasonlake.model import DEFAULT_MEDIA_TYPE, DEFAULT_YEARS, PAGE_KEY
from seasonlake.operators.records import item_id
from seasonlake.sources import listings
from seasonlake.sources.attempts import get_first_successful_responses
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.tables import DataFolder
from seasonlake.sources.tag_lists import read_tag_lists, tag_entries
from seasonlake.storage.scratch import ScratchFolder


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed pages and attempts for every season a run was expected to collect."""
    responses = DataFolder(spark, data_dir).listing_responses
    return listings.season_coverage(responses, DEFAULT_MEDIA_TYPE, DEFAULT_YEARS)


def expected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests each listing requires, based on its first page's pagination."""
    return listings.expected_pages(DataFolder(spark, data_dir).listing_responses)


def page_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful response for each requested page, or mark it as exhausted."""
    return get_first_successful_responses(
        DataFolder(spark, data_dir).listing_responses, PAGE_KEY
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all usable listings with their page and position."""
    responses = DataFolder(spark, data_dir).listing_responses
    records = listings.CollectedListings.of(responses).records()
    return records.filter(isnotnull("pos")).select(
        *PAGE_KEY, "pos", item_id(), "record"
    )


def tag_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the four tag lists for each run."""
    return tag_entries(read_tag_lists(DataFolder(spark, data_dir).taxonomy_responses))


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from saved snapshot files, logging invalid sections to a ledger."""
    ledgers = LedgerFolder(spark, ScratchFolder(spark).path("ledgers"))
    records = snapshots.unpack_snapshot_files(
        DataFolder(spark, data_dir).saved_files, ledgers
    )
    return records.filter(isnotnull("pos")).select(
        "run_id", "year", "season", "pos", item_id(), "record"
    )


def collect_or_reuse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's items from its saved snapshot, collecting a new one if none exists."""
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    records = snapshots.collect_or_reuse(
        data.saved_files,
        data.listing_responses,
        scratch.path("snapshots"),
        scratch.path("ledgers"),
    )
    return records.select("run_id", "year", "season", "pos", "origin", item_id())


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest batch of each season as JSON and return the archived records."""
    records = DataFolder(spark, data_dir).listing_records
    return archive.archive_batches(
        records, ScratchFolder(spark).path("archive")
    ).records()


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with the full history of all media types and report gaps per season."""
    responses = DataFolder(spark, data_dir).listing_responses
    scratch = ScratchFolder(spark)
    return archive.backfill(responses, scratch.path("archive"), scratch.path("ledgers"))
