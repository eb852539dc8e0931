"""Incremental catalog loading from a stream of landed batches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seasonlake.catalog import CatalogStore
from seasonlake.jobs.load import FULL_LOAD, LoadOptions, load_batches, get_unloaded_rows
from seasonlake.streaming.landing import start_foreach_batch


def start_catalog_load(
    records: DataFrame,
    catalog_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    options: LoadOptions = FULL_LOAD,
) -> StreamingQuery:
    """Merge each micro-batch of ``records`` into the catalog in a single commit.

    Records must arrive in complete batches. There is no watermark, because deduplication covers
    all history and late batches are always accepted; the catalog itself serves as the state.
    Batches already in the catalog's log are skipped, so the load is idempotent when Spark replays
    a micro-batch after a failure, a producer delivers a batch twice or the checkpoint is lost.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        store = CatalogStore(batch_df.sparkSession, catalog_dir)
        load_batches(store, get_unloaded_rows(store, batch_df), options)

    return start_foreach_batch(records, merge_batch, checkpoint_dir, interval)
