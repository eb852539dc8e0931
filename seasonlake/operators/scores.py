"""Track scores over time. The catalog stores each item as first seen, but scores keep changing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_diff,
    when,
)

from seasonlake.functions.dates import arrival_order
from seasonlake.functions.frames import last_by, union_all
from seasonlake.model import TIMESTAMP_NTZ, DOUBLE, INT, LONG, TEXT, schema
from seasonlake.operators.records import get_well_formed_records
from seasonlake.storage.scratch import materialize

# An item's score values and source occurrence. The occurrence is null for values from the catalog.
SCORES = schema(
    mal_id=LONG,
    score=DOUBLE,
    scored_by=LONG,
    fetched_at=TIMESTAMP_NTZ,
    load_id=LONG,
    year=INT,
    season=TEXT,
    page=INT,
    pos=INT,
)


def upsert_latest_scores(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert scores from ``incoming`` into ``existing``, keeping the latest fetch per item.

    Existing rows are compared by their own fetch time, so a late-arriving older page never
    overwrites newer values, in this call or a later one.
    """
    observations = get_well_formed_records(incoming, "score", "scored_by").select(
        SCORES.names
    )
    sort_key = struct("fetched_at", arrival_order())
    return last_by(
        union_all([observations, existing]), ["mal_id"], sort_key, *SCORES.names[1:]
    )


def classify_score_changes(scores: DataFrame, anime: DataFrame) -> DataFrame:
    """Compare each score with the catalog and set ``action`` to inserted, updated or unchanged."""
    values = struct("score", "scored_by")
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == values, "unchanged")
        .otherwise("updated")
    )
    return scores.join(
        anime.select("mal_id", values.alias("stored")), "mal_id", "left"
    ).select("mal_id", "score", "scored_by", action.alias("action"))


def _group_consecutive_scores(observations: DataFrame, period: timedelta) -> DataFrame:
    """Group consecutive equal scores into islands (gaps and islands) per item and time period.

    ``number`` is the island's 1-based index in the period, ``skipped`` counts the period's earlier
    observations, and ``next`` holds the start time and ``skipped`` of the period's next island.
    """
    epoch_seconds = timestamp_diff(
        "SECOND", lit("1970-01-01").cast(TIMESTAMP_NTZ), "fetched_at"
    )
    period_window = Window.partitionBy("mal_id", "period")
    ordered_window = period_window.orderBy("fetched_at")
    score_changed = ~col("score").eqNullSafe(lag("score").over(ordered_window))
    return (
        observations.withColumn("period", floor(epoch_seconds / period.total_seconds()))
        .withColumns(
            {
                "skipped": row_number().over(ordered_window) - 1,
                "differs": score_changed,
                "period_sightings": count("*").over(period_window),
            }
        )
        .filter((col("skipped") == 0) | col("differs"))
        .withColumns(
            {
                "number": row_number().over(ordered_window),
                "next": lead(struct("fetched_at", "skipped")).over(ordered_window),
            }
        )
        .drop("differs")
    )


def _compute_period_context(islands: DataFrame) -> DataFrame:
    """Compute the context for merging islands across periods, using one row per item and period.

    ``carried`` is 1 if the period's first island continues the previous version. ``later`` holds
    the start time and observation offset of the first version that starts after the period.
    """
    island_number = col("number")

    def get_island_start(number: int) -> Column:
        return F.min(when(island_number == number, struct("fetched_at", "skipped")))

    periods = islands.groupBy("mal_id", "period").agg(
        min_by("score", island_number).alias("first_score"),
        max_by("score", island_number).alias("last_score"),
        F.max(island_number).alias("stretches"),
        F.max("period_sightings").alias("sightings"),
        get_island_start(1).alias("first_start"),
        get_island_start(2).alias("second_start"),
    )
    item_window = Window.partitionBy("mal_id")
    ordered_window = item_window.orderBy("period")
    lookahead_window = item_window.orderBy(desc("period")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return F.sum(value).over(ordered_window) - value

    is_continuation = (row_number().over(ordered_window) > 1) & col(
        "first_score"
    ).eqNullSafe(lag("last_score").over(ordered_window))
    local_start = when(col("carried") == 1, col("second_start")).otherwise(
        col("first_start")
    )
    version_start = local_start.withField(
        "skipped", col("sightings_before") + local_start["skipped"]
    )
    return periods.withColumns(
        {
            "carried": is_continuation.cast("int"),
            "sightings_before": sum_preceding(col("sightings")),
        }
    ).select(
        "mal_id",
        "period",
        "carried",
        "sightings_before",
        sum_preceding(col("stretches") - col("carried")).alias("versions_before"),
        F.sum("sightings").over(item_window).alias("all_sightings"),
        last(version_start, ignorenulls=True).over(lookahead_window).alias("later"),
    )


def build_score_history(
    df: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build an SCD Type 2 score history, with each version's validity range and observation count.

    If an item has several records with the same fetch time, the last to arrive is used. A
    long-running item can heavily skew the data, so no window spans all its observations: changes
    are detected within each ``period``, then merged across periods. The result does not depend on
    ``period``.
    """
    observations = last_by(
        get_well_formed_records(df, "score"),
        ["mal_id", "fetched_at"],
        arrival_order(),
        "score",
    )
    islands = materialize(_group_consecutive_scores(observations, period))
    period_offset = col("sightings_before")
    end_offset = coalesce(
        period_offset + col("next.skipped"), "later.skipped", "all_sightings"
    )
    version = col("versions_before") + col("number") - col("carried")
    return (
        islands.join(_compute_period_context(islands), ["mal_id", "period"])
        .filter(col("number") > col("carried"))
        .select(
            "mal_id",
            version.cast("int").alias("version"),
            "score",
            col("fetched_at").alias("valid_from"),
            coalesce("next.fetched_at", "later.fetched_at").alias("valid_to"),
            (end_offset - period_offset - col("skipped")).alias("sightings"),
        )
    )
