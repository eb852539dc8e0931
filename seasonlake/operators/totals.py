"""Control totals per table and per item, used to reconcile catalog loads."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from seasonlake.catalog import DATASETS, TABLES, Catalog
from seasonlake.functions.frames import create_values_df, explode_values, union_all
from seasonlake.model import SEASON_KEY
from seasonlake.operators import joins

_KEY_COLUMNS = {"seasons": "id", "anime": "mal_id", "taxonomy": "mal_id"}


def _table_name(dataset: str) -> Column:
    """Return an expression that maps each row of ``dataset`` to one of the 14 table names."""
    names = {
        table.kind: name for name, table in TABLES.items() if table.dataset == dataset
    }
    if None in names:
        return lit(names[None])
    return coalesce(*[when(col("kind") == kind, name) for kind, name in names.items()])


def extract_row_keys(
    datasets: Mapping[str, DataFrame], *extra_cols: Column | str
) -> DataFrame:
    """Return each row's ``table_name`` and ``key`` (its own id if it has one, else its item id)."""
    return union_all(
        df.select(
            *extra_cols,
            _table_name(name).alias("table_name"),
            col(_KEY_COLUMNS.get(name, "anime_id")).alias("key"),
        )
        for name, df in datasets.items()
    )


def _union_keys_by_state(
    states: Mapping[str, Catalog], datasets: Collection[str]
) -> DataFrame:
    return union_all(
        extract_row_keys(
            {name: catalog.dataset(name) for name in datasets},
            lit(state).alias("state"),
        )
        for state, catalog in states.items()
    )


def _build_placeholder_rows(
    spark: SparkSession, datasets: Collection[str]
) -> DataFrame:
    """Build one placeholder row per table so that empty tables are reported with a zero count."""
    names = [name for name, table in TABLES.items() if table.dataset in datasets]
    return create_values_df(spark, "table_name", names)


def count_table_rows(
    states: Mapping[str, Catalog], datasets: Collection[str]
) -> DataFrame:
    """Return the ``row_count`` of each table in ``datasets`` for each named catalog ``state``."""
    keys = _union_keys_by_state(states, datasets).withColumn("is_row", lit(True))
    placeholders = _build_placeholder_rows(keys.sparkSession, datasets).withColumn(
        "state", explode_values(states)
    )
    return (
        union_all([keys, placeholders])
        .groupBy("state", "table_name")
        .agg(count("is_row").alias("row_count"))
    )


def compute_table_totals(catalog: Catalog) -> DataFrame:
    """Return ``row_count``, ``distinct_keys`` and ``null_keys`` for each of the 14 tables."""
    keys = _union_keys_by_state({"stored": catalog}, DATASETS)
    return (
        union_all([keys, _build_placeholder_rows(keys.sparkSession, DATASETS)])
        .groupBy("table_name")
        .agg(
            count("state").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
            (count("state") - count("key")).alias("null_keys"),
        )
    )


def _count_rows_in_state(state: str) -> Column:
    return count_if(col("state") == state).alias(f"rows_{state}")


def compare_table_counts(before: Catalog, after: Catalog) -> DataFrame:
    """Return before and after row counts for all 14 tables, plus ``distinct_keys`` in ``after``."""
    keys = _union_keys_by_state({"before": before, "after": after}, DATASETS)
    key_after = when(col("state") == "after", col("key"))
    return (
        union_all(
            [
                keys.withColumn("key", key_after),
                _build_placeholder_rows(keys.sparkSession, DATASETS),
            ]
        )
        .groupBy("table_name")
        .agg(
            _count_rows_in_state("before"),
            _count_rows_in_state("after"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def compare_item_row_counts(
    before: Catalog, after: Catalog, datasets: Collection[str]
) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` per table and item; null ids form one group."""
    return (
        _union_keys_by_state({"before": before, "after": after}, datasets)
        .groupBy("table_name", col("key").alias("anime_id"))
        .agg(_count_rows_in_state("before"), _count_rows_in_state("after"))
    )


def count_per_item(**item_ids: DataFrame) -> DataFrame:
    """Count the rows per ``mal_id`` in each single-column DataFrame, using one shuffle."""
    labelled = union_all(
        ids.toDF("mal_id").withColumn("origin", lit(name))
        for name, ids in item_ids.items()
    )
    counts = [count_if(col("origin") == name).alias(name) for name in item_ids]
    return labelled.groupBy("mal_id").agg(*counts)


def _items_with_counts(catalog: Catalog, **child_tables: DataFrame) -> DataFrame:
    counts = count_per_item(
        **{name: df.select("anime_id") for name, df in child_tables.items()}
    )
    items = catalog.anime.join(counts, "mal_id", "left").fillna(0, list(child_tables))
    return joins.with_listing_season(items, catalog, "left").select(
        "mal_id", "listing_year", "listing_season", "title", "score", *child_tables
    )


def item_totals(catalog: Catalog) -> DataFrame:
    """Return each item's listing season, title, score and child table row counts.

    ``known_links`` counts the ``tag_links`` whose tag exists in the taxonomy.
    """
    return _items_with_counts(
        catalog,
        tag_links=catalog.links,
        known_links=joins.known_links(catalog),
        schedule_rows=catalog.schedule,
        company_rows=catalog.companies,
    )


def compute_item_deltas(catalog: Catalog, added: Catalog) -> DataFrame:
    """Return totals like :func:`item_totals`, with separate counts for the ``added`` rows."""
    item_counts = _items_with_counts(
        catalog,
        tag_links=catalog.links,
        schedule_rows=catalog.schedule,
        company_rows=catalog.companies,
        links_gained=added.links,
        schedule_gained=added.schedule,
        company_gained=added.companies,
        inserted=added.items(),
    )
    is_new = (col("inserted") > 0).alias("is_new")
    return item_counts.select(
        "mal_id", is_new, *item_counts.drop("mal_id", "inserted").columns
    )


def compute_season_totals(catalog: Catalog) -> DataFrame:
    """Count the ``items`` first listed in each stored season, and all their links and airings."""
    items = _items_with_counts(
        catalog, tag_links=catalog.links, schedule_rows=catalog.schedule
    )
    season_items = items.withColumnsRenamed(
        {"listing_year": "year", "listing_season": "season"}
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in ("tag_links", "schedule_rows")
    ]
    return (
        union_all([season_items.filter(isnotnull("year")), catalog.seasons])
        .groupBy(SEASON_KEY)
        .agg(count("mal_id").alias("items"), *sums)
    )
