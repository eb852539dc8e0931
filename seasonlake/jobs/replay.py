"""Recovery job: merge records recovered by fetch retries and log the remaining failures."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from seasonlake.catalog import Catalog, CatalogStore
from seasonlake.jobs import load
from seasonlake.jobs.collect import collect_and_load
from seasonlake.jobs.load import FULL_LOAD, LoadOptions
from seasonlake.model import DEFAULT_MEDIA_TYPE, DEFAULT_YEARS
from seasonlake.operators import totals
from seasonlake.operators.batches import ValidatedBatches, to_occurrences
from seasonlake.operators.replay import Replay, get_parse_failures
from seasonlake.session import run_concurrently
from seasonlake.sources.ledgers import LedgerFolder
from seasonlake.storage.scratch import ScratchFolder


@dataclass(frozen=True)
class ReplayResult:
    """The batches this job run passed to the loader, and all remaining failures."""

    recovered: ValidatedBatches
    residual: DataFrame


def write_replay_log(
    replay: Replay, batch_log_df: DataFrame, ledgers: LedgerFolder
) -> DataFrame:
    """Overwrite ``replay_errors`` and ``unreadable_ledgers``, and return the former as written."""
    replay_errors_df, _ = run_concurrently(
        batch_log_df.sparkSession,
        [
            lambda: ledgers.write("replay_errors", replay.residual(batch_log_df)),
            lambda: ledgers.write(
                "unreadable_ledgers", get_parse_failures(replay.routed)
            ),
        ],
    )
    return replay_errors_df


def replay_failed_fetches(
    retry_responses: DataFrame,
    ledger_dir: str,
    catalog_dir: str,
    log_dir: str | None = None,
    media_type: str = DEFAULT_MEDIA_TYPE,
    options: LoadOptions = FULL_LOAD,
) -> ReplayResult:
    """Replay the fetch errors in ``ledger_dir`` against the landed ``retry_responses``.

    Recovered records form one batch per run and season and are loaded like any other batch. The
    load is idempotent. Missing and unreadable ledgers are treated as empty. The log is written to
    ``log_dir``, which defaults to ``ledger_dir``.
    """
    spark = retry_responses.sparkSession
    store = CatalogStore(spark, catalog_dir)
    origin = f"{media_type} replay"
    fetch_errors = LedgerFolder(spark, ledger_dir).fetch_errors(media_type)
    replay = Replay.of(fetch_errors, retry_responses, media_type)
    unloaded_df = load.get_unloaded_rows(
        store, to_occurrences(replay.records()), origin
    )
    batches = load.validate(
        unloaded_df, ScratchFolder(spark), options, may_repeat=False
    )
    with store.transaction() as transaction:
        load.merge_batches(transaction, batches, options, origin=origin)
    output_ledgers = LedgerFolder(spark, log_dir or ledger_dir)
    return ReplayResult(
        batches,
        write_replay_log(replay, load.get_batch_log(store, origin), output_ledgers),
    )


def collect_then_replay(
    taxonomy_responses: DataFrame,
    listing_responses: DataFrame,
    retry_responses: DataFrame,
    catalog_dir: str,
    ledger_dir: str,
    years: tuple[int, int] = DEFAULT_YEARS,
    media_type: str = DEFAULT_MEDIA_TYPE,
    options: LoadOptions = FULL_LOAD,
) -> DataFrame:
    """Run the main ingestion job, then replay the fetch errors it logged.

    Returns the row counts for each stored item, along with how many rows the replay added.
    """
    store = collect_and_load(
        taxonomy_responses,
        listing_responses,
        catalog_dir,
        ledger_dir,
        years,
        media_type,
        options,
    )
    version_before = store.current()
    replay_failed_fetches(
        retry_responses, ledger_dir, catalog_dir, None, media_type, options
    )
    version_after = store.current()
    return totals.compute_item_deltas(
        Catalog(version_after.read),
        Catalog(partial(version_after.added_since, version_before)),
    )
