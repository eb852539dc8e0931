"""Main ingestion job: load landed responses into a catalog and write its error ledgers."""

from pyspark.sql import DataFrame

from seasonlake.catalog import CatalogStore
from seasonlake.jobs import load
from seasonlake.jobs.failed_years import FailedYearLedger, YearWriter
from seasonlake.jobs.load import FULL_LOAD, LoadOptions
from seasonlake.model import DEFAULT_MEDIA_TYPE, DEFAULT_YEARS
from seasonlake.operators.batches import ValidatedBatches, to_occurrences, load_errors
from seasonlake.session import run_concurrently
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.sources.listings import CollectedListings, select_listings
from seasonlake.storage.scratch import ScratchFolder


def _origin(media_type: str) -> str:
    return f"{media_type} listings"


def _log_rejections(
    ledgers: LedgerFolder,
    store: CatalogStore,
    origin: str,
    uncommitted_batches: ValidatedBatches,
) -> None:
    batch_log_df = load.get_batch_log(store, origin).unionByName(
        uncommitted_batches.log
    )
    ledgers.write("load_errors", load_errors(batch_log_df))


def collect_and_load(
    taxonomy_responses: DataFrame,
    listing_responses: DataFrame,
    catalog: CatalogStore | str,
    ledger_dir: str,
    years: tuple[int, int] = DEFAULT_YEARS,
    media_type: str = DEFAULT_MEDIA_TYPE,
    options: LoadOptions = FULL_LOAD,
    *,
    by_year: bool = False,
) -> CatalogStore:
    """Load the four tag lists, then all usable listings for ``years``, into a catalog directory.

    The load is incremental, so the job can run after every collector run. Empty and rejected
    batches still create a season row, and rejected records are quarantined.

    By default, all years are written in one commit and each item keeps its record from the earliest
    run. With ``by_year``, each year is committed separately and the earliest year takes precedence.
    If a year fails to write, nothing is committed for it and its batches are saved for
    :func:`recover_failed_years`; the other years load as if it had no batches.

    Each job run overwrites the ``fetch_errors``, ``load_errors``, ``year_errors`` and
    ``tag_list_errors`` ledgers, even without errors, and appends failed writes to ``write_errors``.
    """
    spark = listing_responses.sparkSession
    store = (
        catalog if isinstance(catalog, CatalogStore) else CatalogStore(spark, catalog)
    )
    ledgers = LedgerFolder(spark, ledger_dir)
    origin = _origin(media_type)
    failure_ledger = FailedYearLedger(ledgers, media_type)

    _, listings = run_concurrently(
        spark,
        [
            lambda: load.load_tags(
                store, load.collect_tags(taxonomy_responses, ledgers)
            ),
            lambda: CollectedListings.of(
                select_listings(listing_responses, [media_type], years)
            ),
        ],
    )

    def load_listings(scratch: ScratchFolder) -> None:
        unloaded_df = load.get_unloaded_rows(
            store, to_occurrences(listings.records()), origin
        )
        batches = load.validate(
            unloaded_df, scratch, options, may_repeat=False, by_year=by_year
        )
        writer = YearWriter(store, batches, options, origin)
        errors = writer.commit_each() if by_year else writer.commit_together()
        for year in errors:
            failure_ledger.save(year, unloaded_df)
        run_concurrently(
            spark,
            [
                lambda: failure_ledger.log(errors, writer.failed_writes),
                lambda: _log_rejections(
                    ledgers, store, origin, batches.of_years(errors)
                ),
            ],
        )

    with ScratchFolder(spark) as scratch:
        run_concurrently(
            spark,
            [
                lambda: load_listings(scratch),
                lambda: ledgers.write("fetch_errors", listings.failures()),
            ],
        )
    return store


def recover_failed_years(
    store: CatalogStore,
    ledger_dir: str,
    media_type: str = DEFAULT_MEDIA_TYPE,
    options: LoadOptions = FULL_LOAD,
) -> dict[int, str]:
    """Reload failed years from their saved batches in one commit, without the original responses.

    This includes years saved by earlier job runs that no longer appear in ``year_errors``. Rows
    loaded in the meantime are skipped, and the saved batches are retained. Years that fail again
    stay in the ledger and are returned with their errors.
    """
    ledgers = LedgerFolder(store.spark, ledger_dir)
    origin = _origin(media_type)
    failure_ledger = FailedYearLedger(ledgers, media_type)
    if not (years := {*failure_ledger.errors(), *failure_ledger.saved_years()}):
        return {}
    with ScratchFolder(store.spark) as scratch:
        unloaded_df = load.get_unloaded_rows(
            store, failure_ledger.saved(*years), origin
        )
        batches = load.validate(unloaded_df, scratch, options)
        writer = YearWriter(store, batches, options, origin)
        errors = writer.commit_together()
        _log_rejections(ledgers, store, origin, batches.of_years(errors))
    failure_ledger.log(errors, writer.failed_writes)
    return errors
