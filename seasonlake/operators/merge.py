"""Insert-only merges: each function returns the rows to insert. Existing rows are never updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from seasonlake.functions.dates import arrival_order, season_index
from seasonlake.functions.frames import first_by, union_all
from seasonlake.functions.skew import broadcast_if_small
from seasonlake.model import SEASON_KEY
from seasonlake.operators.normalize import build_item_rows


def find_new_seasons(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new seasons in ``incoming``, with sequential ids after the highest existing id.

    Collecting into one row is safe: seasons are deduplicated first, and there are four per year.
    """
    seasons = (
        union_all([existing, incoming.select(SEASON_KEY)])
        .groupBy(SEASON_KEY)
        .agg(F.max("id").alias("id"))
    )
    sort_key = struct("year", season_index("season").alias("index"), "season")
    return (
        seasons.agg(
            coalesce(F.max("id"), lit(0)).alias("last_id"),
            sort_array(collect_list(when(isnull("id"), sort_key))).alias("unstored"),
        )
        .select("last_id", posexplode("unstored").alias("number", "new"))
        .select(
            (col("last_id") + col("number") + 1).alias("id"), "new.year", "new.season"
        )
    )


def find_new_tags(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each new tag's first entry by run and position, ignoring entries with a null id."""
    key = ["kind", "mal_id"]
    first_entries = first_by(
        entries.filter(isnotnull("mal_id")),
        key,
        struct("run_id", "pos"),
        "name",
        "url",
        "count",
    )
    return first_entries.join(existing, key, "left_anti")


def find_new_item_row_ids(existing_ids: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each new item's first occurrence, without reading raw records."""
    earliest = first_by(occurrences, ["mal_id"], arrival_order(), "row_id")
    return earliest.join(existing_ids.toDF("mal_id"), "mal_id", "left_anti").select(
        "row_id"
    )


def new_items(new_records: DataFrame, seasons: DataFrame) -> DataFrame:
    """Build item rows from the records selected by :func:`find_new_item_row_ids`.

    ``seasons`` must include the season of every batch.
    """
    season_ids = seasons.groupBy(SEASON_KEY).agg(F.min("id").alias("season_id"))
    return build_item_rows(
        new_records.join(broadcast_if_small(season_ids), SEASON_KEY), "season_id"
    )


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in ``existing``, using null-safe equality on all columns.

    A single aggregation deduplicates both sides before the shuffle and avoids a sort.
    """
    combined = union_all([existing.withColumn("_stored", lit(True)), incoming])
    return (
        combined.groupBy(existing.columns)
        .agg(count("_stored").alias("_stored"))
        .filter(col("_stored") == 0)
        .drop("_stored")
    )
