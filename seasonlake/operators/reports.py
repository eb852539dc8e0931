"""Standard catalog reports.

Yearly totals count rows, not items: an item that was loaded twice has two schedule rows and is
counted twice. :func:`seasonlake.jobs.maintenance.deduplicate_details` removes these duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    lpad,
    sequence,
    xxhash64,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import top_rows
from seasonlake.operators import joins


def _rank_tags(totals: DataFrame, catalog: Catalog, kind: str) -> DataFrame:
    """Add tag names, sort by descending total and name columns by kind, e.g. ``genre_id``."""
    prefix = kind.removesuffix("s")
    return (
        totals.join(joins.tags(catalog, kind), "tag_id")
        .orderBy(desc("total"), "tag_id")
        .select(
            col("tag_id").alias(f"{prefix}_id"),
            col("tag_name").alias(f"{prefix}_name"),
            "total",
        )
    )


def _count_airings_in_year(catalog: Catalog, year: int) -> DataFrame:
    return (
        joins.schedule_in_year(catalog, year)
        .groupBy("anime_id")
        .agg(count("*").alias("airings"))
        .join(catalog.items(), "anime_id", "left_semi")
    )


def top_tags(catalog: Catalog, kind: str) -> DataFrame:
    """Rank the tags of a kind by link row count."""
    links = catalog.links.filter(col("kind") == kind)
    return _rank_tags(
        links.groupBy("tag_id").agg(count("*").alias("total")), catalog, kind
    )


def top_tags_in_year(
    catalog: Catalog, kind: str, year: int, name: str | None = None
) -> DataFrame:
    """Rank the tags of a kind by entries that started in ``year``, optionally filtered by name."""
    link_counts = (
        joins.known_links(catalog, kind, name)
        .groupBy("anime_id", "tag_id")
        .agg(count("*").alias("links"))
    )
    totals = (
        link_counts.join(_count_airings_in_year(catalog, year), "anime_id")
        .groupBy("tag_id")
        .agg(F.sum(col("links") * col("airings")).alias("total"))
    )
    return _rank_tags(totals, catalog, kind)


def count_entries_in_year(catalog: Catalog, year: int) -> DataFrame:
    """Count catalog items' schedule rows that started in ``year``, as a single ``total`` row."""
    return _count_airings_in_year(catalog, year).agg(
        coalesce(F.sum("airings"), lit(0)).alias("total")
    )


def count_theme_by_aired_year(catalog: Catalog, theme: str) -> DataFrame:
    """Count distinct items with a theme per aired year; undated schedule rows get a null year."""
    return (
        joins.get_item_aired_years(catalog)
        .join(
            joins.get_tagged_item_ids(catalog, "themes", theme), "anime_id", "left_semi"
        )
        .groupBy(lpad(col("aired_year").cast("string"), 4, "0").alias("aired_year"))
        .agg(count("*").alias("anime_count"))
        .orderBy("aired_year")
    )


def count_theme_by_declared_year(catalog: Catalog, theme: str) -> DataFrame:
    """Count scheduled items with a theme by their ``year`` field, with the earliest aired year.

    Each item is counted once, whereas :func:`count_theme_by_aired_year` counts it in each of its
    aired years.
    """
    first_aired_years = (
        joins.get_item_aired_years(catalog)
        .groupBy(col("anime_id").alias("mal_id"))
        .agg(F.min("aired_year").alias("aired_year"))
    )
    return (
        joins.get_items_with_tag(catalog, "themes", theme)
        .join(first_aired_years, "mal_id")
        .groupBy(col("year").alias("own_year"))
        .agg(
            F.min("aired_year").alias("first_aired_year"),
            count("*").alias("anime_count"),
        )
        .orderBy("own_year")
    )


def count_theme_by_season(catalog: Catalog, theme: str) -> DataFrame:
    """Count items with a theme by first listing season, sorted by year, then alphabetically."""
    season_counts = (
        joins.get_items_with_tag(catalog, "themes", theme).groupBy("season_id").count()
    )
    return (
        joins.with_listing_season(season_counts, catalog)
        .groupBy(
            col("listing_year").alias("year"), col("listing_season").alias("season")
        )
        .agg(F.sum("count").alias("anime_count"))
        .orderBy("year", "season")
    )


def count_theme_by_genre(catalog: Catalog, theme: str) -> DataFrame:
    """Count distinct items with a theme per genre *name*, sorted by descending count."""
    genres = (
        joins.get_named_links(catalog, "genres")
        .select("anime_id", "tag_name")
        .distinct()
    )
    return (
        genres.join(
            joins.get_tagged_item_ids(catalog, "themes", theme), "anime_id", "left_semi"
        )
        .groupBy(col("tag_name").alias("genre_name"))
        .agg(count("*").alias("anime_count"))
        .orderBy(desc("anime_count"), "genre_name")
    )


def earliest_with_theme(catalog: Catalog, theme: str, limit: int = 10) -> DataFrame:
    """Return a theme's first ``limit`` link rows, sorted by item air date *string*, nulls first.

    See :func:`seasonlake.operators.trends.pioneers` for ordering by parsed dates.
    """
    items = catalog.items("title", "aired_json").join(
        joins.get_tagged_item_ids(catalog, "themes", theme), "anime_id"
    )
    # Cap duplicate links at the limit, since any more cannot appear in the result.
    copy_ids = sequence(lit(1), least("links", lit(limit)))
    candidates = joins.with_first_air_date(items).select(
        col("anime_id").alias("mal_id"),
        "title",
        "aired_from",
        explode(copy_ids).alias("repeat"),
    )
    return top_rows(candidates.drop("repeat"), ["aired_from", "mal_id"], limit)


def sample_items(catalog: Catalog, seed: int, size: int = 20) -> DataFrame:
    """Return a uniform sample without replacement, determined only by the seed and item ids."""
    return catalog.anime.orderBy(xxhash64(lit(seed), "mal_id"), "mal_id").limit(size)


def build_standard_reports(
    catalog: Catalog, year: int, theme: str
) -> dict[str, DataFrame]:
    """Build the nine reports that are published together, keyed by name."""
    return {
        "agg_top_genres": top_tags(catalog, "genres"),
        "agg_genres_in_year": top_tags_in_year(catalog, "genres", year),
        "agg_themes_in_year": top_tags_in_year(catalog, "themes", year),
        "agg_one_theme_in_year": top_tags_in_year(catalog, "themes", year, theme),
        "agg_items_in_year": count_entries_in_year(catalog, year),
        "agg_theme_by_year": count_theme_by_aired_year(catalog, theme),
        "agg_theme_by_season": count_theme_by_season(catalog, theme),
        "agg_genre_cooccurrence": count_theme_by_genre(catalog, theme),
        "topk_earliest_with_theme": earliest_with_theme(catalog, theme),
    }
