"""Error ledger generation and replay of failed fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from seasonlake.catalog import Catalog
from seasonlake.jobs import replay as replay_job
from seasonlake.jobs.staging import validate_and_stage_batches
from seasonlake.model import DEFAULT_MEDIA_TYPE
from seasonlake.operators import replay, totals
from seasonlake.operators.batches import ValidatedBatches, to_occurrences, load_errors
from seasonlake.operators.records import item_id
from seasonlake.session import run_concurrently
from seasonlake.sources.ledgers import (
    LedgerFolder,
    get_error_entries,
    read_error_files,
    get_unreadable_files,
)
from seasonlake.sources.listings import CollectedListings
from seasonlake.sources.tables import DataFolder
from seasonlake.storage.scratch import ScratchFolder, materialize


def _create_scratch_ledgers(spark: SparkSession) -> LedgerFolder:
    return LedgerFolder(spark, ScratchFolder(spark).path("ledgers"))


def _read_saved_fetch_errors(data: DataFolder) -> DataFrame:
    return read_error_files(data.saved_files, ["fetch_errors"])


def _replay_saved_errors(
    spark: SparkSession, data_dir: str, *scopes: str
) -> replay.Replay:
    data = DataFolder(spark, data_dir)
    errors_df = _read_saved_fetch_errors(data)
    return replay.Replay.of(
        errors_df, data.replay_responses, DEFAULT_MEDIA_TYPE, scopes
    )


def _select_recovered_records(replay_result: replay.Replay) -> DataFrame:
    records_df = replay_result.records().filter(isnotnull("pos"))
    return records_df.select(
        "run_id", "year", "season", "page", "pos", "scope", item_id(), "record"
    )


def saved_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all saved error files into one ledger and return its entries."""
    error_files_df = read_error_files(DataFolder(spark, data_dir).saved_files)
    ledgers = _create_scratch_ledgers(spark)
    entries_df, _ = run_concurrently(
        spark,
        [
            lambda: ledgers.write("all_errors", get_error_entries(error_files_df)),
            lambda: ledgers.write(
                "unreadable_ledgers", get_unreadable_files(error_files_df)
            ),
        ],
    )
    return entries_df.drop("entry")


def fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of missing pages and unusable listings, and read it back."""
    listings = CollectedListings.of(DataFolder(spark, data_dir).listing_responses)
    return _create_scratch_ledgers(spark).write("fetch_errors", listings.failures())


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected batches, write their ledger and read it back."""
    records_df = DataFolder(spark, data_dir).listing_records
    staged = validate_and_stage_batches(
        records_df, ScratchFolder(spark).path("screened"), deliver_accepted=False
    )
    return _create_scratch_ledgers(spark).write(
        "load_errors", load_errors(staged["batch_log"])
    )


def replay_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pages and seasons to refetch, based on the saved fetch ledgers."""
    parsed_errors_df = materialize(
        replay.parse_fetch_errors(_read_saved_fetch_errors(DataFolder(spark, data_dir)))
    )
    _create_scratch_ledgers(spark).write(
        "unreadable_ledgers", replay.get_parse_failures(parsed_errors_df)
    )
    return replay.get_replay_targets(parsed_errors_df)


def recovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records recovered by season-level and page-level replays."""
    return _select_recovered_records(
        _replay_saved_errors(spark, data_dir, "page", "season")
    )


def recovered_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records recovered by page-level replays."""
    return _select_recovered_records(
        _replay_saved_errors(spark, data_dir, "page")
    ).drop("scope")


def replay_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of failures remaining after the replay, and read it back."""
    replay_result = _replay_saved_errors(spark, data_dir, "page", "season")
    batches = ValidatedBatches.validate(
        to_occurrences(replay_result.records()),
        ScratchFolder(spark),
        keep_raw=False,
        may_repeat=False,
    )
    log_df = replay_job.write_replay_log(
        replay_result, batches.log, _create_scratch_ledgers(spark)
    )
    return log_df.select("run_id", "problem", "year", "season", "page")


def replay_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recovered records into a copy of the catalog and return those items as stored."""
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    store = data.copy_catalog(scratch.path("catalog"))
    result = replay_job.replay_failed_fetches(
        data.replay_responses,
        ledger_dir=data.table_path("saved_files"),
        catalog_dir=scratch.path("catalog"),
        log_dir=scratch.path("ledgers"),
    )
    current_version = store.current()
    catalog = Catalog(current_version.read)
    counts_df = totals.count_per_item(
        recovered=result.recovered.accepted().select("mal_id"),
        inserted=current_version.added_since(store.version(0), "anime").select(
            "mal_id"
        ),
        tag_links=catalog.links.select("anime_id"),
        schedule_rows=catalog.schedule.select("anime_id"),
    )
    is_new = (col("inserted") > 0).alias("is_new")
    return (
        counts_df.filter(col("recovered") > 0)
        .join(catalog.anime, "mal_id")
        .select("mal_id", is_new, "title", "score", "tag_links", "schedule_rows")
    )


def collect_then_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog, replay its fetch ledger, and report the rows the replay added per item."""
    data = DataFolder(spark, data_dir)
    scratch = ScratchFolder(spark)
    return replay_job.collect_then_replay(
        data.taxonomy_responses,
        data.listing_responses,
        data.followup_responses,
        scratch.path("catalog"),
        scratch.path("ledgers"),
    )
