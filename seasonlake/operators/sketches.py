"""Single-pass approximations using mergeable sketches. Shuffle size does not grow with input."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import union_all
from seasonlake.model import SEASON_KEY, TAG_KEY
from seasonlake.operators import joins
from seasonlake.operators.records import (
    get_distinct_well_formed_records,
    get_well_formed_records,
)
from seasonlake.operators.titles import tokenize_titles

# 2^15 registers give a standard error of 0.6 percent.
_HLL_LOG_REGISTERS = 15
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000
_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def approx_count_listed_items(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct items per listing season, per year and overall.

    HyperLogLog sketches are built once per season, then merged for the higher rollup levels.
    """

    def build_level(name: str, year, season):
        return struct(
            lit(name).alias("level"), year.alias("year"), season.alias("season")
        )

    overall = build_level("all", lit(0), lit("all"))
    levels = array(
        build_level("season", col("year"), col("season")),
        build_level("year", col("year"), lit("all")),
        overall,
    )
    sketches = (
        get_well_formed_records(df)
        .groupBy(SEASON_KEY)
        .agg(hll_sketch_agg("mal_id", _HLL_LOG_REGISTERS).alias("sketch"))
        .select(inline(levels), "sketch")
    )
    default_total = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(overall))
    )
    estimate = coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0))
    return (
        union_all([sketches, default_total])
        .groupBy("level", *SEASON_KEY)
        .agg(estimate.alias("approx_items"))
    )


def approx_score_quantiles(catalog: Catalog) -> DataFrame:
    """Return the exact count of scored items and approximate score percentiles for each tag."""
    scored_items = catalog.items("score").filter(isnotnull("score"))
    percentiles = percentile_approx(
        "score", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return (
        joins.get_distinct_links(catalog)
        .join(scored_items, "anime_id")
        .groupBy(TAG_KEY)
        .agg(count("*").alias("scored_count"), percentiles.alias("percentiles"))
        .join(joins.tags(catalog), TAG_KEY)
        .select(
            *TAG_KEY,
            "tag_name",
            "scored_count",
            *[
                col("percentiles")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def approx_frequent_title_words(
    df: DataFrame,
    stop_words: DataFrame,
    min_support: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the words that make up at least ``min_support`` of all title words in raw records.

    There are no false negatives, no word below ``min_support - tolerance`` is returned, and each
    count's error is at most ``tolerance`` times the total. The frequent-items sketch has a maximum
    error of 3.5 / its size and is sized to keep that under half the tolerance. The filter threshold
    is the midpoint of the tolerance interval.
    """
    words = tokenize_titles(
        get_distinct_well_formed_records(df, "title", "title_english"), stop_words
    )
    max_results = ceil(1 / (min_support - tolerance))
    sketch_size = max(ceil(7 / tolerance), max_results)
    top_k = call_function(
        "approx_top_k", col("word"), lit(max_results), lit(sketch_size)
    )
    return (
        words.agg(top_k.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders").alias("word", "approx_occurrences"), "total")
        .filter(
            col("approx_occurrences") >= col("total") * (min_support - tolerance / 2)
        )
        .drop("total")
    )
