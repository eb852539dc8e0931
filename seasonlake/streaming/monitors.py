"""Small monitoring tables maintained by streams: fetch health, listing progress and tag counts.

Late data is always accepted, so the queries have no watermark and their state never expires.
Every micro-batch writes totals rather than deltas, so replays after a failure are idempotent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import upsert
from seasonlake.functions.skew import deduplicate_within_batches
from seasonlake.model import (
    ATTEMPT_KEY,
    TIMESTAMP_NTZ,
    INT,
    LONG,
    TAG_KEY,
    TEXT,
    schema,
)
from seasonlake.operators import joins
from seasonlake.operators.normalize import link_rows
from seasonlake.operators.records import get_well_formed_records
from seasonlake.storage.store import Table, TableStore
from seasonlake.streaming.landing import start_foreach_batch
from seasonlake.streaming.progress import read_progress, update_progress

_TABLES = {
    "fetch_health": schema(
        hour_start=TIMESTAMP_NTZ,
        media_type=TEXT,
        attempts=LONG,
        ok=LONG,
        throttled=LONG,
        no_response=LONG,
        failed=LONG,
        retries=LONG,
    ),
    "tag_counts": schema(
        year=INT, kind=TEXT, tag_id=LONG, tag_name=TEXT, anime_count=LONG
    ),
}


def open_monitor(spark: SparkSession, output_dir: str) -> TableStore:
    """Open a monitoring stream's table store. Each stream needs its own output directory."""
    return TableStore(
        spark,
        output_dir,
        {name: Table(row_schema) for name, row_schema in _TABLES.items()},
    )


def read_monitor(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the current ``fetch_health``, ``tag_counts`` or ``listing_progress`` table."""
    if table_name == "listing_progress":
        return read_progress(spark, output_dir)
    return open_monitor(spark, output_dir).read(table_name)


def _make_upsert_writer(
    output_dir: str, table_name: str, key_columns: Sequence[str]
) -> Callable[[DataFrame], None]:
    def upsert_batch(batch_df: DataFrame) -> None:
        with open_monitor(
            batch_df.sparkSession, output_dir
        ).transaction() as transaction:
            transaction.replace(
                {
                    table_name: upsert(
                        transaction.base.read(table_name), batch_df, key_columns
                    )
                }
            )

    return upsert_batch


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count distinct attempts by outcome per clock hour and media type (batch or streaming)."""
    fetched_at = col("fetched_at")
    status = col("status")
    hour_start = fetched_at.cast("date").cast(TIMESTAMP_NTZ) + make_dt_interval(
        hours=hour(fetched_at)
    )
    return (
        responses.select(*ATTEMPT_KEY, "status", hour_start.alias("hour_start"))
        .dropDuplicates(ATTEMPT_KEY)
        .groupBy("hour_start", "media_type")
        .agg(
            count("*").alias("attempts"),
            count_if(status == 200).alias("ok"),
            count_if(status == 429).alias("throttled"),
            count_if(status.isNull()).alias("no_response"),
            count_if(~status.isin(200, 429)).alias("failed"),
            count_if(col("attempt") > 1).alias("retries"),
        )
    )


def aggregate_yearly_tag_counts(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Count distinct items per listing year and known tag (batch or streaming)."""
    return (
        deduplicate_within_batches(
            link_rows(get_well_formed_records(records, "tags"), "year")
        )
        .dropDuplicates()
        .groupBy("year", *TAG_KEY)
        .agg(count("*").alias("anime_count"))
        .join(joins.tags(catalog), TAG_KEY)
    )


def start_fetch_health(
    responses: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts :func:`aggregate_hourly_health` results into ``fetch_health``."""
    upsert_batch = _make_upsert_writer(
        output_dir, "fetch_health", ["hour_start", "media_type"]
    )
    return start_foreach_batch(
        aggregate_hourly_health(responses),
        upsert_batch,
        checkpoint_dir,
        interval,
        state_partitions,
    )


def start_tag_counts(
    records: DataFrame,
    catalog: Catalog,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts :func:`aggregate_yearly_tag_counts` results into ``tag_counts``."""
    upsert_batch = _make_upsert_writer(output_dir, "tag_counts", ["year", *TAG_KEY])
    counts_df = aggregate_yearly_tag_counts(records, catalog)
    return start_foreach_batch(
        counts_df, upsert_batch, checkpoint_dir, interval, state_partitions
    )


def start_listing_progress(
    responses: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that tracks fetched vs. required pages per listing in ``listing_progress``."""
    process_batch = partial(update_progress, output_dir=output_dir)
    return start_foreach_batch(
        responses, process_batch, checkpoint_dir, interval, state_partitions
    )
