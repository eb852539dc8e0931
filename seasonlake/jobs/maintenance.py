"""Catalog maintenance: compaction, quarantine reprocessing and score upserts."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from seasonlake.catalog import DETAIL_DATASETS, Catalog, CatalogStore
from seasonlake.functions.frames import union_all
from seasonlake.jobs.load import RECORD_TARGETS, LoadOptions, compute_new_rows, validate
from seasonlake.operators.batches import ValidatedBatches
from seasonlake.operators.scores import SCORES, upsert_latest_scores
from seasonlake.storage.scratch import ScratchFolder
from seasonlake.storage.store import Table, TableStore


def deduplicate_details(
    store: CatalogStore, datasets: Collection[str] = DETAIL_DATASETS
) -> None:
    """Remove duplicate detail rows. Readers use the old files until the rewrite is committed."""
    with store.transaction() as transaction:
        transaction.replace(
            {name: transaction.base.read(name).distinct() for name in datasets}
        )


def consolidate(store: TableStore, min_writes: int = 2) -> None:
    """Compact each table with at least ``min_writes`` writes into one write of well-sized files.

    Every commit adds a directory that readers must list, so a catalog loaded by streaming needs
    periodic compaction. The data is unchanged.
    """
    with store.transaction() as transaction:
        base_version = transaction.base
        transaction.replace(
            {
                name: base_version.read(name).hint("rebalance", *table.partition_by)
                for name, table in store.tables.items()
                if len(base_version.writes.get(name, [])) >= min_writes
            }
        )


def reprocess_quarantine(
    store: CatalogStore, targets: Collection[str] = RECORD_TARGETS
) -> ValidatedBatches:
    """Load well-formed records from the quarantine, leaving only malformed records in it.

    Both changes commit atomically, so no record is loaded twice. Returns the revalidated batches.
    """
    options = LoadOptions({*targets, "quarantine"}, reject_whole_batches=False)
    with store.transaction() as transaction:
        # Rows from different origins can share an occurrence key, so deduplicate on all columns.
        quarantined_df = transaction.base.read("quarantine").distinct()
        batches = validate(
            quarantined_df, ScratchFolder(store.spark), options, may_repeat=False
        )
        new_rows_by_table = compute_new_rows(
            Catalog(transaction.base.read), batches, options
        )
        transaction.write(new_rows_by_table, replace=["quarantine"])
    return batches


def upsert_scores(df: DataFrame, catalog: Catalog, score_dir: str) -> DataFrame:
    """Upsert the latest scores from ``df`` into the table at ``score_dir`` and return the table.

    Catalog items that have not yet appeared in any input record keep their catalog values.
    """
    store = TableStore(df.sparkSession, score_dir, {"scores": Table(SCORES)})
    with store.transaction() as transaction:
        initial_scores_df = catalog.anime.select("mal_id", "score", "scored_by")
        current_scores_df = union_all(
            [transaction.base.read("scores"), initial_scores_df]
        )
        transaction.replace({"scores": upsert_latest_scores(current_scores_df, df)})
    return transaction.written("scores")
