"""Tokenization and word frequencies for titles in the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.operators import titles
from seasonlake.sources.tables import DataFolder, read_catalog


def effective_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's English title, falling back to its default title if blank."""
    return titles.get_display_titles(read_catalog(spark, data_dir).anime)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title tokens that remain after filtering, with their item ID and position."""
    data = DataFolder(spark, data_dir)
    return titles.title_tokens(data.catalog.anime, data.stop_words)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all titles."""
    data = DataFolder(spark, data_dir)
    return titles.count_title_words(data.catalog.anime, data.stop_words)


def top_words(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Return the most common title words."""
    data = DataFolder(spark, data_dir)
    return titles.top_words(data.catalog.anime, data.stop_words, limit)


def top_words_by_theme(
    spark: SparkSession, data_dir: str, limit: int = 30
) -> DataFrame:
    """Return the most common title words for each theme."""
    data = DataFolder(spark, data_dir)
    return titles.top_words_by_theme(data.catalog, data.stop_words, limit)
