"""Run the streaming jobs over a table written to the landing zone in increments.

The query starts and stops once per increment, as it would under a scheduler, so every increment
after the first is processed using only persisted state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from seasonlake.catalog import CatalogStore
from seasonlake.operators.totals import item_totals
from seasonlake.sources.tables import DataFolder
from seasonlake.storage.scratch import ScratchFolder
from seasonlake.streaming import monitors
from seasonlake.streaming.landing import LandingZone
from seasonlake.streaming.loader import start_catalog_load


def _split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` ranges of ``column`` with similar row counts."""
    fractions = [i / num_splits for i in range(1, num_splits + 1)]
    quantiles = df.agg(percentile_approx(column, fractions)).first()[0] or []
    split_dfs, remaining_df = [], df
    for quantile in sorted(set(quantiles))[:-1]:
        upper_bound = lit(str(quantile)).cast(df.schema[column].dataType)
        split_dfs.append(remaining_df.filter(col(column) <= upper_bound))
        remaining_df = df.filter(col(column) > upper_bound)
    return [*split_dfs, remaining_df]


def _process_increments(
    increment_dfs: list[DataFrame],
    start_query: Callable[[DataFrame, str, str], StreamingQuery],
) -> str:
    """Land each increment and run the streaming query on it. Return the output directory."""
    spark = increment_dfs[0].sparkSession
    scratch = ScratchFolder(spark)
    landing = LandingZone(spark, scratch.path("landing"), increment_dfs[0].schema)
    for increment_df in increment_dfs:
        landing.add(increment_df)
        query = start_query(
            landing.stream(), scratch.path("output"), scratch.path("checkpoint")
        )
        query.awaitTermination()
    return scratch.path("output")


def incremental_load(
    spark: SparkSession, data_dir: str, num_increments: int = 3
) -> DataFrame:
    """Stream complete loads into an empty catalog and return row counts per item."""
    records_df = DataFolder(spark, data_dir).listing_records
    output_dir = _process_increments(
        _split_by_range(records_df, "load_id", num_increments), start_catalog_load
    )
    return item_totals(CatalogStore(spark, output_dir).catalog()).drop("known_links")


def fetch_health(
    spark: SparkSession, data_dir: str, num_increments: int = 2
) -> DataFrame:
    """Count total, throttled and failed attempts per hour and media type."""
    responses_df = DataFolder(spark, data_dir).listing_responses.drop("url", "body")
    increment_dfs = _split_by_range(responses_df, "fetched_at", num_increments)
    output_dir = _process_increments(increment_dfs, monitors.start_fetch_health)
    return monitors.read_monitor(spark, output_dir, "fetch_health")


def listing_progress(
    spark: SparkSession, data_dir: str, num_increments: int = 2
) -> DataFrame:
    """Compare successfully fetched and expected page counts for each listing."""
    responses_df = DataFolder(spark, data_dir).listing_responses
    increment_dfs = _split_by_range(responses_df, "fetched_at", num_increments)
    output_dir = _process_increments(increment_dfs, monitors.start_listing_progress)
    return monitors.read_monitor(spark, output_dir, "listing_progress")


def tag_counts(
    spark: SparkSession, data_dir: str, num_increments: int = 2
) -> DataFrame:
    """Count distinct items per listing year and known tag."""
    data = DataFolder(spark, data_dir)
    output_dir = _process_increments(
        _split_by_range(data.listing_records, "load_id", num_increments),
        lambda records_df, *dirs: monitors.start_tag_counts(
            records_df, data.catalog, *dirs
        ),
    )
    return monitors.read_monitor(spark, output_dir, "tag_counts")
