"""Fetched vs. required page counts for each listing, updated incrementally by run.

A late-arriving attempt with a lower number can change the response selected for any page, including
page 1, so every page summary is retained. Summaries and counts share the same partitioning by run.
Partitions affected by new responses are recomputed; no others are read or written.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.functions.frames import create_empty_df
from seasonlake.model import BOOLEAN, INT, LONG, TEXT, schema
from seasonlake.sources.listings import listing_progress
from seasonlake.sources.pages import get_first_page_summaries, summarize_pages
from seasonlake.storage.run_folders import RunTable

_LISTING_FIELDS = {"run_id": LONG, "media_type": TEXT, "year": INT, "season": TEXT}
_PROGRESS_SCHEMA = schema(
    **_LISTING_FIELDS, needed_pages=INT, answered_pages=INT, complete=BOOLEAN
)
_PAGE_SUMMARY_SCHEMA = schema(
    **_LISTING_FIELDS, page=INT, attempt=INT, payload=TEXT, page_count=LONG
)


def _open_progress_table(spark: SparkSession, output_dir: str) -> RunTable:
    return RunTable(spark, f"{output_dir}/listing_progress", _PROGRESS_SCHEMA)


def update_progress(responses: DataFrame, output_dir: str) -> None:
    """Update listing progress from new responses. Idempotent and safe to retry after a failure."""
    spark = responses.sparkSession
    summary_table = RunTable(spark, f"{output_dir}/page_outlines", _PAGE_SUMMARY_SCHEMA)
    # Persist so that the response bodies are read and parsed only once.
    new_summaries_df = (
        summarize_pages(responses).select(_PAGE_SUMMARY_SCHEMA.names).persist()
    )
    try:
        partitions = summary_table.folders_for(new_summaries_df)
        if not partitions:
            return
        summary_table.append(new_summaries_df, partitions)
    finally:
        new_summaries_df.unpersist()
    progress_df = listing_progress(
        get_first_page_summaries(summary_table.read(partitions))
    )
    _open_progress_table(spark, output_dir).replace(progress_df, partitions)


def read_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    table = _open_progress_table(spark, output_dir)
    return table.read() if table.exists() else create_empty_df(spark, _PROGRESS_SCHEMA)
