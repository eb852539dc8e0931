"""Reusable joins and filters for building reports.

The catalog does not enforce foreign keys, so these inner joins drop rows with a null or unmatched
id. When both tables have duplicate rows, each is pre-aggregated to counts before the join, so an
item that was loaded a million times is still one row on each side.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from seasonlake.catalog import Catalog
from seasonlake.functions.dates import in_utc_year, utc_time, utc_year
from seasonlake.functions.json import parse_document
from seasonlake.functions.skew import broadcast_if_small, repeat_rows
from seasonlake.model import TAG_KEY


def tags(
    catalog: Catalog, kind: str | None = None, name: str | None = None
) -> DataFrame:
    """Return ``kind``, ``tag_id`` and ``tag_name``, optionally filtered by kind and exact name."""
    tags_df = broadcast_if_small(catalog.taxonomy).select(
        "kind", col("mal_id").alias("tag_id"), col("name").alias("tag_name")
    )
    if kind is not None:
        tags_df = tags_df.filter(col("kind") == kind)
    if name is not None:
        tags_df = tags_df.filter(col("tag_name") == name)
    return tags_df


def known_links(
    catalog: Catalog, kind: str | None = None, name: str | None = None
) -> DataFrame:
    """Return the link rows that reference a tag returned by :func:`tags`."""
    return catalog.links.join(tags(catalog, kind, name), TAG_KEY, "left_semi")


def get_named_links(catalog: Catalog, kind: str | None = None) -> DataFrame:
    """Return the link rows that reference a known tag, with the tag name added."""
    return catalog.links.join(tags(catalog, kind), TAG_KEY).select(
        "anime_id", *TAG_KEY, "tag_name"
    )


def get_distinct_links(catalog: Catalog, kind: str | None = None) -> DataFrame:
    """Return distinct links with non-null ids, whether or not the item and tag exist."""
    links = catalog.links if kind is None else catalog.links.filter(col("kind") == kind)
    return links.filter(isnotnull("anime_id") & isnotnull("tag_id")).distinct()


def get_tagged_item_ids(catalog: Catalog, kind: str, name: str) -> DataFrame:
    """Return each ``anime_id`` linked to a tag with this name, with its link count as ``links``."""
    return (
        known_links(catalog, kind, name)
        .filter(isnotnull("anime_id"))
        .groupBy("anime_id")
        .agg(count("*").alias("links"))
    )


def get_items_with_tag(catalog: Catalog, kind: str, name: str) -> DataFrame:
    """Filter ``anime`` to items with a tag of this kind and exact name, without join fan-out."""
    item_ids = get_tagged_item_ids(catalog, kind, name).select(
        col("anime_id").alias("mal_id")
    )
    return catalog.anime.join(item_ids, "mal_id", "left_semi")


def schedule_in_year(catalog: Catalog, year: int) -> DataFrame:
    """Return the schedule rows that start in a UTC year, with the start date as ``aired_date``."""
    aired_from = col("aired_from")
    return catalog.schedule.filter(in_utc_year(aired_from, year)).withColumn(
        "aired_date", utc_time(aired_from).cast("date")
    )


def get_item_aired_years(catalog: Catalog) -> DataFrame:
    """Count ``airings`` per catalog item and aired year, including null years."""
    return (
        catalog.schedule.groupBy(
            "anime_id", utc_year(col("aired_from")).alias("aired_year")
        )
        .agg(count("*").alias("airings"))
        .join(catalog.items(), "anime_id", "left_semi")
    )


def with_listing_season(
    df: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Replace ``season_id`` with the corresponding ``listing_year`` and ``listing_season``."""
    seasons = broadcast_if_small(catalog.seasons).withColumnsRenamed(
        {"id": "season_id", "year": "listing_year", "season": "listing_season"}
    )
    return df.join(seasons, "season_id", how).drop("season_id")


def with_first_air_date(items: DataFrame) -> DataFrame:
    """Add ``aired_from``, the ``from`` field of ``aired_json`` as text; null for invalid JSON."""
    parsed, aired = parse_document(items, "aired_json")
    return parsed.select(*items.columns, aired["from"].text().alias("aired_from"))


def join_item_airings(catalog: Catalog) -> DataFrame:
    """Join schedule rows to catalog items, adding the item title and aired year."""
    return catalog.schedule.join(catalog.items("title"), "anime_id").select(
        col("anime_id").alias("mal_id"),
        "title",
        "aired_from",
        "aired_to",
        utc_year(col("aired_from")).alias("aired_year"),
    )


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("anime_id", *TAG_KEY).agg(count("*").alias("links"))


def join_item_airing_tags(catalog: Catalog) -> DataFrame:
    """Pair each schedule row of a catalog item with each of its link rows to a known tag."""
    combinations = (
        get_item_aired_years(catalog)
        .join(_count_links(catalog.links), "anime_id")
        .join(tags(catalog), TAG_KEY)
        .select(
            col("anime_id").alias("mal_id"),
            "aired_year",
            *TAG_KEY,
            "tag_name",
            (col("airings") * col("links")).alias("copies"),
        )
    )
    return repeat_rows(combinations, "copies")


def join_season_item_tags(catalog: Catalog) -> DataFrame:
    """Join each link row with a known tag to its item and the season that first listed the item."""
    item_tags = get_named_links(catalog).join(
        catalog.items("title", "season_id"), "anime_id"
    )
    return with_listing_season(item_tags, catalog).select(
        col("listing_year").alias("year"),
        col("listing_season").alias("season"),
        col("anime_id").alias("mal_id"),
        "title",
        *TAG_KEY,
        "tag_name",
    )


def join_genre_theme_pairs(catalog: Catalog) -> DataFrame:
    """Pair each genre link row with each theme link row of the same item."""

    def count_links_of_kind(kind: str, id_column: str) -> DataFrame:
        return _count_links(catalog.links.filter(col("kind") == kind)).select(
            "anime_id", col("tag_id").alias(id_column), col("links").alias(kind)
        )

    pairs = count_links_of_kind("genres", "genre_id").join(
        count_links_of_kind("themes", "theme_id"), "anime_id"
    )
    copies = (col("genres") * col("themes")).alias("copies")
    return repeat_rows(
        pairs.select("anime_id", "genre_id", "theme_id", copies), "copies"
    )
