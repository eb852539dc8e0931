"""Data quality checks for a catalog's internal consistency and drift from its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.dates import utc_year
from seasonlake.functions.frames import first_by, union_all
from seasonlake.functions.json import JsonNode, parse_document
from seasonlake.functions.skew import repartition_for_parsing
from seasonlake.model import TAG_KEY, TAG_KINDS
from seasonlake.operators import joins
from seasonlake.storage.scratch import materialize

_ITEM_CHILD_TABLES = ("anime_tags", "anime_aired_schedule", "anime_companies")


def find_foreign_key_violations(catalog: Catalog) -> DataFrame:
    """Count the rows for each null or orphaned foreign key value."""

    def count_orphans(
        table_names: tuple[str, ...], join_key: list[str], parent_df: DataFrame
    ) -> DataFrame:
        foreign_keys = union_all(
            catalog.dataset(name).select(lit(name).alias("table_name"), *join_key)
            for name in table_names
        )
        return (
            foreign_keys.groupBy("table_name", *join_key)
            .count()
            .join(parent_df, join_key, "left_anti")
            .select(
                "table_name",
                lit(join_key[-1]).alias("column_name"),
                col(join_key[-1]).alias("bad_id"),
                "count",
            )
        )

    season_ids = catalog.seasons.select(col("id").alias("season_id"))
    violations = [
        count_orphans(("anime",), ["season_id"], season_ids),
        count_orphans(_ITEM_CHILD_TABLES, ["anime_id"], catalog.items()),
        count_orphans(("anime_tags",), TAG_KEY, joins.tags(catalog)),
    ]
    return (
        union_all(violations)
        .groupBy("table_name", "column_name", "bad_id")
        .agg(F.sum("count").alias("row_count"))
    )


def find_tag_copy_drift(catalog: Catalog) -> DataFrame:
    """Find tags that appear only in an item's JSON columns or only in the link tables.

    The JSON comes from the item's first occurrence, while later occurrences keep adding links.
    """
    tag_json = catalog.items(*[f"{kind}_json" for kind in TAG_KINDS]).toDF(
        "anime_id", *TAG_KINDS
    )
    arrays = repartition_for_parsing(tag_json, ["anime_id"]).unpivot(
        "anime_id", TAG_KINDS, "kind", "json"
    )
    parsed, array = parse_document(arrays.filter(col("json") != "[]"), "json")
    embedded_tags = (
        parsed.select(
            "anime_id", "kind", inline(array.cast("array<struct<mal_id: variant>>"))
        )
        .select("anime_id", "kind", JsonNode(col("mal_id")).integer().alias("tag_id"))
        .withColumn("in_json", lit(True))
    )
    tag_presence = (
        embedded_tags.unionByName(catalog.links.withColumn("in_json", lit(False)))
        .filter(isnotnull("tag_id"))
        .groupBy("anime_id", *TAG_KEY)
        .agg(
            bool_and("in_json").alias("json_only"),
            (~bool_or("in_json")).alias("links_only"),
        )
    )
    return (
        tag_presence.filter(col("json_only") | col("links_only"))
        .join(catalog.items(), "anime_id", "left_semi")
        .select(
            col("anime_id").alias("mal_id"),
            *TAG_KEY,
            when(col("json_only"), "json").otherwise("links").alias("found_in"),
        )
    )


def detect_taxonomy_drift(
    stored_tags: DataFrame, latest_entries: DataFrame
) -> DataFrame:
    """Compare each tag's stored and latest name and count, for the kinds in ``latest_entries``."""
    entries = materialize(latest_entries)
    join_key = ["kind", "mal_id"]

    def nest_fields(tags: DataFrame, prefix: str) -> DataFrame:
        return tags.select(*join_key, struct("name", "count").alias(prefix))

    def flatten_field(prefix: str, field: str) -> Column:
        return col(prefix)[field].alias(f"{prefix}_{field}")

    latest_tags = first_by(
        entries.filter(isnotnull("mal_id")), join_key, col("pos"), "name", "count"
    )
    comparable_tags = stored_tags.join(
        entries.select("kind").distinct(), "kind", "left_semi"
    )
    state = (
        when(isnull("stored"), "added")
        .when(isnull("newest"), "dropped")
        .when(col("stored.name").eqNullSafe(col("newest.name")), "same")
        .otherwise("renamed")
    )
    return (
        nest_fields(comparable_tags, "stored")
        .join(nest_fields(latest_tags, "newest"), join_key, "full")
        .select(
            "kind",
            col("mal_id").alias("tag_id"),
            flatten_field("stored", "name"),
            flatten_field("newest", "name"),
            flatten_field("stored", "count"),
            flatten_field("newest", "count"),
            state.alias("state"),
        )
    )


def compare_item_years(catalog: Catalog) -> DataFrame:
    """Count items by first listing year, ``year`` column and first air year."""
    counts = (
        joins.with_first_air_date(catalog.anime)
        .groupBy(
            "season_id",
            col("year").alias("own_year"),
            utc_year(col("aired_from")).alias("aired_year"),
        )
        .count()
    )
    own_year = col("own_year")
    years_match = (col("listing_year") == own_year) & (own_year == col("aired_year"))
    return (
        joins.with_listing_season(counts, catalog, "left")
        .groupBy("listing_year", "own_year", "aired_year")
        .agg(F.sum("count").alias("anime_count"))
        .withColumn("agree", years_match.eqNullSafe(True))
    )
