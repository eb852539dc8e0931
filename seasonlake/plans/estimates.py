"""Sketch and ML model queries, whose results are bounded estimates rather than exact values."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.learning import clusters, predictions, topics
from seasonlake.model import DEFAULT_THEME
from seasonlake.operators import sketches
from seasonlake.sources.tables import DataFolder, read_catalog


def listed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listed items per season, per year and overall."""
    return sketches.approx_count_listed_items(
        DataFolder(spark, data_dir).listing_records
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score quantiles for each tag."""
    return sketches.approx_score_quantiles(read_catalog(spark, data_dir))


def frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent title words in the raw records, before they are loaded."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_frequent_title_words(data.listing_records, data.stop_words)


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's score from its tags, companies and source."""
    return predictions.predict_scores(read_catalog(spark, data_dir))


def predict_theme(
    spark: SparkSession, data_dir: str, theme: str = DEFAULT_THEME
) -> DataFrame:
    """Predict each item's probability of having ``theme`` from its title words and genres."""
    data = DataFolder(spark, data_dir)
    return predictions.predict_theme(data.catalog, data.stop_words, theme)


def cluster_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tagged items into eight clusters by similarity."""
    return clusters.cluster_items(read_catalog(spark, data_dir))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the titles and return each topic's share per aired year."""
    data = DataFolder(spark, data_dir)
    return topics.compute_title_topic_trends(data.catalog, data.stop_words)
