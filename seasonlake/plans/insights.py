"""Data quality audits of the stored catalog, and exact analyses beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.operators import audits, companies, scores, tag_sets, trends
from seasonlake.sources.tables import DataFolder, read_catalog
from seasonlake.sources.tag_lists import get_latest_tag_entries


def broken_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and orphaned values in the catalog's unenforced foreign keys."""
    return audits.find_foreign_key_violations(read_catalog(spark, data_dir))


def tag_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag mismatches between each item's JSON columns and the link tables."""
    return audits.find_tag_copy_drift(read_catalog(spark, data_dir))


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored tags against the latest landed lists as added, dropped, renamed or same."""
    data = DataFolder(spark, data_dir)
    return audits.detect_taxonomy_drift(
        data.catalog.taxonomy, get_latest_tag_entries(data.taxonomy_responses)
    )


def year_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by listing year, item year and aired year to reconcile the yearly reports."""
    return audits.compare_item_years(read_catalog(spark, data_dir))


def tag_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's share of items per aired year and its year-over-year count change."""
    return trends.compute_tag_share_by_year(read_catalog(spark, data_dir))


def genre_theme_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of each genre-theme pair."""
    return trends.compute_genre_theme_lift(read_catalog(spark, data_dir))


def pioneers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest items per theme by actual air date."""
    return trends.pioneers(read_catalog(spark, data_dir))


def on_air_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-air items and premieres per season."""
    return trends.count_on_air_per_season(read_catalog(spark, data_dir))


def studio_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each studio's item count and vote-weighted score."""
    return trends.build_studio_leaderboard(read_catalog(spark, data_dir))


def broadcast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count and mean score per time zone, weekday and broadcast hour."""
    return trends.summarize_broadcast_slots(read_catalog(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's score history from the raw records, with validity intervals (SCD Type 2)."""
    return scores.build_score_history(DataFolder(spark, data_dir).listing_records)


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by shared items."""
    return companies.find_company_components(read_catalog(spark, data_dir))


def company_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's PageRank in the graph of shared credits."""
    return companies.compute_company_pagerank(read_catalog(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of tags with at least 1% support."""
    return tag_sets.find_frequent_tag_sets(read_catalog(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five items with highly similar tag sets for each item."""
    return tag_sets.similar_items(read_catalog(spark, data_dir))
