"""Standard reports on the stored catalog, and their underlying joins and filters."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.catalog import Catalog
from seasonlake.jobs import publish
from seasonlake.model import DEFAULT_REPORT_YEAR as YEAR
from seasonlake.model import DEFAULT_THEME as THEME
from seasonlake.operators import joins, reports
from seasonlake.operators.batches import get_valid_listing_records
from seasonlake.operators.normalize import link_rows
from seasonlake.sources.listings import CollectedListings
from seasonlake.sources.tables import DataFolder, read_catalog
from seasonlake.storage.scratch import ScratchFolder


def schedule_in_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the schedule rows that start in the given year (UTC)."""
    return joins.schedule_in_year(read_catalog(spark, data_dir), year)


def items_with_theme(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Return the items tagged with the given theme."""
    items_df = joins.get_items_with_tag(read_catalog(spark, data_dir), "themes", theme)
    return items_df.select("mal_id", "title", "title_english", "score")


def named_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tag links to the taxonomy to add tag names, dropping links to unknown tags."""
    return joins.get_named_links(read_catalog(spark, data_dir))


def item_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their airing periods."""
    return joins.join_item_airings(read_catalog(spark, data_dir))


def item_airing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items, airing periods and tags into the rows that the yearly reports aggregate."""
    return joins.join_item_airing_tags(read_catalog(spark, data_dir))


def season_item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its tags and the season in which it was first listed."""
    return joins.join_season_item_tags(read_catalog(spark, data_dir))


def genre_theme_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (genre, theme) pairs for each item."""
    return joins.join_genre_theme_pairs(read_catalog(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by link count across the whole catalog."""
    return reports.top_tags(read_catalog(spark, data_dir), "genres")


def genres_in_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Rank genres by the number of entries that started airing in the given year."""
    return reports.top_tags_in_year(read_catalog(spark, data_dir), "genres", year)


def themes_in_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Rank themes by the number of entries that started airing in the given year."""
    return reports.top_tags_in_year(read_catalog(spark, data_dir), "themes", year)


def one_theme_in_year(
    spark: SparkSession, data_dir: str, year: int = YEAR, theme: str = THEME
) -> DataFrame:
    """Count a theme's entries that started airing in ``year``; return no row if there are none."""
    return reports.top_tags_in_year(
        read_catalog(spark, data_dir), "themes", year, theme
    )


def entries_in_year(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Count all entries that started airing in the given year, as a baseline for theme counts."""
    return reports.count_entries_in_year(read_catalog(spark, data_dir), year)


def theme_by_year(spark: SparkSession, data_dir: str, theme: str = THEME) -> DataFrame:
    """Count distinct items with the given theme per aired year."""
    return reports.count_theme_by_aired_year(read_catalog(spark, data_dir), theme)


def theme_by_own_year(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Count items with the given theme, grouped by the year declared in their record."""
    return reports.count_theme_by_declared_year(read_catalog(spark, data_dir), theme)


def theme_by_season(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Count distinct items with the given theme per listing season."""
    return reports.count_theme_by_season(read_catalog(spark, data_dir), theme)


def genres_with_theme(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Rank genres by co-occurrence with the given theme."""
    return reports.count_theme_by_genre(read_catalog(spark, data_dir), theme)


def genres_with_theme_from_pages(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Compute :func:`genres_with_theme` directly from the raw pages, without loading a catalog."""
    data = DataFolder(spark, data_dir)
    listings = CollectedListings.of(data.listing_responses)
    records_df = get_valid_listing_records(listings.records(), "tags")
    datasets = {"anime_tags": link_rows(records_df), "taxonomy": data.catalog.taxonomy}
    return reports.count_theme_by_genre(Catalog(datasets.__getitem__), theme)


def earliest_with_theme(
    spark: SparkSession, data_dir: str, theme: str = THEME
) -> DataFrame:
    """Return the first ten entries with the given theme, sorted lexicographically by air date."""
    return reports.earliest_with_theme(read_catalog(spark, data_dir), theme)


def sample_items(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample twenty random items for a spot check."""
    return reports.sample_items(read_catalog(spark, data_dir), seed)


def publish_reports(
    spark: SparkSession, data_dir: str, year: int = YEAR, theme: str = THEME
) -> DataFrame:
    """Write the nine standard reports and return the row count and total of each as written."""
    catalog = read_catalog(spark, data_dir)
    output_dir = ScratchFolder(spark).path("reports")
    return publish.compute_report_totals(
        publish.publish_reports(catalog, output_dir, year, theme)
    )
