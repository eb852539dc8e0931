"""Projections of raw records into rows, before batch rejection and merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from seasonlake.catalog import TABLES
from seasonlake.jobs.staging import stage_row_sets
from seasonlake.operators import normalize
from seasonlake.operators.records import (
    project_json_fields,
    get_distinct_well_formed_records,
)
from seasonlake.operators.totals import extract_row_keys
from seasonlake.sources.tables import DataFolder
from seasonlake.storage.scratch import ScratchFolder


def _read_well_formed_occurrences(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return get_distinct_well_formed_records(
        DataFolder(spark, data_dir).listing_records, *fields
    )


def item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each well-formed occurrence into an item row, with nested fields as JSON strings."""
    listing_cols = [col(name).alias(f"listing_{name}") for name in ("year", "season")]
    return normalize.build_item_rows(
        _read_well_formed_occurrences(spark, data_dir),
        "load_id",
        *listing_cols,
        "page",
        "pos",
    )


def slim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence that is a JSON object, keeping only the keys the catalog stores."""
    return project_json_fields(DataFolder(spark, data_dir).listing_records)


def link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag of each well-formed occurrence."""
    return normalize.link_rows(
        _read_well_formed_occurrences(spark, data_dir, "tags"), "load_id"
    )


def broadcast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broadcast slot of each well-formed occurrence."""
    return normalize.broadcast_rows(
        _read_well_formed_occurrences(spark, data_dir, "broadcast"), "load_id"
    )


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airing period of each well-formed occurrence."""
    return normalize.schedule_rows(
        _read_well_formed_occurrences(spark, data_dir, "aired"), "load_id"
    )


def studio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per studio of each well-formed occurrence."""
    credits = normalize.company_rows(
        _read_well_formed_occurrences(spark, data_dir, "companies"), "load_id"
    )
    return TABLES["anime_studios"].select_from(credits)


def producer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per producer of each well-formed occurrence."""
    credits = normalize.company_rows(
        _read_well_formed_occurrences(spark, data_dir, "companies"), "load_id"
    )
    return TABLES["anime_producers"].select_from(credits)


def stage_all_row_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all nine row sets and return their row and distinct item counts per load."""
    records = DataFolder(spark, data_dir).listing_records
    return (
        extract_row_keys(
            stage_row_sets(records, ScratchFolder(spark).path("staged")), "load_id"
        )
        .groupBy("load_id", col("table_name").alias("row_set"))
        .agg(count("*").alias("row_count"), count_distinct("key").alias("anime_count"))
    )
