"""Analyses of tags, studios and air times. Unlike the yearly reports they count distinct items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    quarter,
    sequence,
    struct,
    when,
    year,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.dates import clock_hour, season_index, utc_time
from seasonlake.functions.frames import first_by, top_rows_per_group
from seasonlake.functions.json import parse_document
from seasonlake.model import SEASON_KEY, TAG_KEY
from seasonlake.operators import joins


def compute_tag_share_by_year(catalog: Catalog) -> DataFrame:
    """Return the item count, share and year-over-year count change per tag and aired year."""
    item_years = (
        joins.get_item_aired_years(catalog)
        .filter(isnotnull("aired_year"))
        .drop("airings")
    )
    year_counts = item_years.groupBy("aired_year").agg(F.count("*").alias("year_count"))
    tag_counts = (
        item_years.join(joins.get_distinct_links(catalog), "anime_id")
        .groupBy(*TAG_KEY, "aired_year")
        .agg(F.count("*").alias("anime_count"))
    )
    count = col("anime_count")
    previous_year = (
        Window.partitionBy(TAG_KEY).orderBy("aired_year").rangeBetween(-1, -1)
    )
    return (
        tag_counts.join(joins.tags(catalog), TAG_KEY)
        .join(year_counts, "aired_year")
        .select(
            *TAG_KEY,
            "aired_year",
            "tag_name",
            "anime_count",
            "year_count",
            (count / col("year_count")).alias("share"),
            (count - coalesce(F.sum(count).over(previous_year), lit(0))).alias(
                "count_change"
            ),
        )
    )


def compute_genre_theme_lift(catalog: Catalog) -> DataFrame:
    """Compute the lift of each genre-theme pair over items with a known genre and a known theme.

    Appending a null sentinel to each item's genres and themes lets one aggregation produce the
    contingency table and its marginal totals. The taxonomy size bounds the table and both arrays.
    """

    def collect_tag_ids(kind: str) -> Column:
        return collect_set(when(col("kind") == kind, col("tag_id"))).alias(kind)

    def explode_with_sentinel(ids_col: str) -> Column:
        return explode(array_append(ids_col, lit(None).cast("long")))

    def get_marginal_total(column: str, partition_by: str) -> Column:
        return F.max(column).over(Window.partitionBy(partition_by))

    def get_tag_names(kind: str, prefix: str) -> DataFrame:
        return (
            joins.tags(catalog, kind)
            .drop("kind")
            .toDF(f"{prefix}_id", f"{prefix}_name")
        )

    population = (
        joins.known_links(catalog)
        .filter(isnotnull("anime_id") & col("kind").isin("genres", "themes"))
        .groupBy("anime_id")
        .agg(collect_tag_ids("genres"), collect_tag_ids("themes"))
        .filter((array_size("genres") > 0) & (array_size("themes") > 0))
    )
    contingency_table = (
        population.withColumn("genre_id", explode_with_sentinel("genres"))
        .withColumn("theme_id", explode_with_sentinel("themes"))
        .groupBy("genre_id", "theme_id")
        .agg(F.count("*").alias("both_count"))
        .withColumn(
            "genre_count", get_marginal_total("both_count", partition_by="genre_id")
        )
        .withColumn(
            "theme_count", get_marginal_total("both_count", partition_by="theme_id")
        )
        .withColumn("items", get_marginal_total("genre_count", partition_by="theme_id"))
    )
    marginal_product = col("genre_count").cast("double") * col("theme_count")
    return (
        contingency_table.join(get_tag_names("genres", "genre"), "genre_id")
        .join(get_tag_names("themes", "theme"), "theme_id")
        .select(
            "genre_id",
            "theme_id",
            "genre_name",
            "theme_name",
            "both_count",
            "genre_count",
            "theme_count",
            (col("both_count").cast("double") * col("items") / marginal_product).alias(
                "lift"
            ),
        )
    )


def _get_airing_periods(catalog: Catalog) -> DataFrame:
    """Return ``first_aired`` and ``last_aired`` per item from schedule rows with a valid start."""
    return (
        catalog.schedule.select(
            "anime_id",
            utc_time(col("aired_from")).alias("start"),
            utc_time(col("aired_to")).alias("end"),
        )
        .groupBy("anime_id")
        .agg(
            F.min("start").alias("first_aired"),
            F.max(when(isnotnull("start"), greatest("start", "end"))).alias(
                "last_aired"
            ),
        )
        .filter(isnotnull("first_aired"))
    )


def pioneers(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Return the earliest ``limit`` items per theme by actual air date, excluding undated items."""
    candidates = (
        _get_airing_periods(catalog)
        .join(catalog.items("title"), "anime_id")
        .join(joins.get_distinct_links(catalog, "themes"), "anime_id")
    )
    return (
        top_rows_per_group(candidates, ["tag_id"], ["first_aired", "anime_id"], limit)
        .join(joins.tags(catalog, "themes"), "tag_id")
        .select(
            col("tag_id").alias("theme_id"),
            "place",
            col("tag_name").alias("theme_name"),
            col("anime_id").alias("mal_id"),
            "title",
            "first_aired",
        )
    )


def count_on_air_per_season(catalog: Catalog) -> DataFrame:
    """Count on-air items and premieres for each stored season (a calendar quarter).

    Items are pre-aggregated by first and last quarter before the ranges are exploded.
    """

    def to_quarter_index(timestamp_col: str) -> Column:
        return (year(timestamp_col) * 4 + quarter(timestamp_col) - 1).alias(
            timestamp_col
        )

    range_counts = (
        _get_airing_periods(catalog)
        .join(catalog.items(), "anime_id", "left_semi")
        .groupBy(to_quarter_index("first_aired"), to_quarter_index("last_aired"))
        .count()
    )
    is_premiere = col("quarter") == col("first_aired")
    quarter_counts = (
        range_counts.withColumn(
            "quarter", explode(sequence("first_aired", "last_aired"))
        )
        .groupBy("quarter")
        .agg(
            F.sum("count").alias("on_air"),
            F.sum(when(is_premiere, col("count"))).alias("premieres"),
        )
    )
    quarter_index = col("year").cast("long") * 4 + season_index("season")
    return (
        catalog.seasons.withColumn("quarter", quarter_index)
        .join(quarter_counts, "quarter", "left")
        .select(*SEASON_KEY, "on_air", "premieres")
        .fillna(0, ["on_air", "premieres"])
    )


def build_studio_leaderboard(catalog: Catalog) -> DataFrame:
    """Return each studio's most frequent name, stored item count and vote-weighted score."""
    credits = catalog.companies.filter(
        (col("kind") == "studios") & isnotnull("company_id")
    ).select(
        "anime_id",
        col("company_id").alias("studio_id"),
        col("name").alias("studio_name"),
    )
    name_counts = (
        credits.filter(isnotnull("studio_name"))
        .distinct()
        .join(catalog.items(), "anime_id", "left_semi")
        .groupBy("studio_id", "studio_name")
        .count()
    )
    canonical_names = first_by(
        name_counts, ["studio_id"], struct(-col("count"), "studio_name"), "studio_name"
    )
    votes = when(isnotnull("score") & (col("scored_by") > 0), col("scored_by"))
    studio_stats = (
        credits.drop("studio_name")
        .distinct()
        .join(catalog.items("score", "scored_by"), "anime_id")
        .groupBy("studio_id")
        .agg(
            F.count("*").alias("anime_count"),
            F.count(votes).alias("rated_count"),
            coalesce(F.sum(votes), lit(0)).alias("votes"),
            (F.sum(votes * col("score")) / F.sum(votes)).alias("weighted_score"),
        )
    )
    return canonical_names.join(studio_stats, "studio_id", "right")


def summarize_broadcast_slots(catalog: Catalog) -> DataFrame:
    """Return the item count and mean score per time zone, weekday and hour, in local time."""
    items, slot = parse_document(catalog.anime, "broadcast_json")
    return (
        items.select(
            "score",
            *[slot[key].text().alias(key) for key in ("timezone", "day", "time")],
        )
        .groupBy("timezone", "day", clock_hour(col("time")).alias("slot_hour"))
        .agg(F.count("*").alias("anime_count"), avg("score").alias("mean_score"))
    )
