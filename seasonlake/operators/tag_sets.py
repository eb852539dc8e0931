"""Frequent itemset mining and similarity search over item tag sets.

Tags are deduplicated per item, so set size is bounded by the vocabulary despite duplicate links.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import create_empty_df, top_rows_per_group
from seasonlake.model import DOUBLE, INT, LONG, TAG_KEY, TEXT, schema
from seasonlake.storage.scratch import ScratchFolder, materialize

# Number of following sets that each set is compared with in each ordering.
_NEIGHBOUR_WINDOW_SIZE = 4
# Number of orderings added each time the distinct set count doubles.
ORDERINGS_PER_DOUBLING = 3.0

_FREQUENT_SETS_SCHEMA = schema(
    tag_set=TEXT, set_size=INT, anime_count=LONG, support=DOUBLE
)


def tag_sets(links: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``tags`` per linked ``anime_id``, formatted as ``genres:301``."""
    return (
        links.filter(isnotnull("anime_id") & isnotnull("tag_id"))
        .groupBy("anime_id")
        .agg(sort_array(collect_set(concat_ws(":", *TAG_KEY))).alias("tags"))
    )


def get_stored_tag_sets(catalog: Catalog) -> DataFrame:
    """Return :func:`tag_sets` for the items that exist in ``anime``."""
    return tag_sets(catalog.links).join(catalog.items(), "anime_id", "left_semi")


def find_frequent_tag_sets(
    catalog: Catalog, min_items: int = 5, support_divisor: int = 100
) -> DataFrame:
    """Find all frequent sets of two or more tags using FP-growth.

    A set must occur in at least ``min_items`` items, with support of at least
    ``1 / support_divisor``.
    """
    baskets = materialize(tag_sets(catalog.links).select("tags"))
    item_count = baskets.count()
    min_count = max(min_items, -(-item_count // support_divisor))
    if min_count > item_count:
        return create_empty_df(baskets.sparkSession, _FREQUENT_SETS_SCHEMA)
    # FP-growth uses ceil(minSupport * item_count); subtract 0.5 so it rounds to exactly min_count.
    model = FPGrowth(itemsCol="tags", minSupport=(min_count - 0.5) / item_count).fit(
        baskets
    )
    return model.freqItemsets.select(
        array_join(sort_array("items"), ",").alias("tag_set"),
        array_size("items").alias("set_size"),
        col("freq").alias("anime_count"),
        (col("freq") / item_count).alias("support"),
    ).filter(col("set_size") >= 2)


def _jaccard(tags: Column | str, other_tags: Column | str) -> Column:
    intersection_size = array_size(array_intersect(tags, other_tags))
    return intersection_size / (
        array_size(tags) + array_size(other_tags) - intersection_size
    )


def generate_candidate_pairs(sets: DataFrame, orderings: int) -> DataFrame:
    """Return ``set_id``, ``other_id`` and ``similarity`` for sorted-neighbourhood candidate pairs.

    Each ordering sorts the sets by MinHash signature (their tag hashes in ascending order). More
    similar sets tend to share a longer signature prefix and so sort closer together. Each set is
    compared with a fixed number of neighbours, regardless of its size or how many sets share a
    prefix.
    """
    tags = col("tags")
    signature = sort_array(transform(tags, lambda tag: F.hash(col("ordering"), tag)))
    window = Window.partitionBy("ordering", "stretch").orderBy("signature", "set_id")
    lead_cols = [
        lead(struct(col("set_id").alias("other_id"), tags.alias("other_tags")), offset)
        for offset in range(1, _NEIGHBOUR_WINDOW_SIZE + 1)
    ]
    return (
        sets.select("set_id", transform(tags, lambda tag: xxhash64(tag)).alias("tags"))
        .repartition(sets.sparkSession.sparkContext.defaultParallelism, "set_id")
        .withColumn("ordering", explode(sequence(lit(1), lit(orderings))))
        .withColumn("signature", signature)
        .repartitionByRange("ordering", "signature")
        .withColumn("stretch", spark_partition_id())
        .withColumn(
            "followers", array(*(lead_col.over(window) for lead_col in lead_cols))
        )
        .select("set_id", tags, inline(array_compact("followers")))
        .select("set_id", "other_id", _jaccard(tags, "other_tags").alias("similarity"))
    )


def _find_most_similar_pairs(
    sets: DataFrame, threshold: float, limit: int, orderings_per_doubling: float
) -> DataFrame:
    """Return the ``limit`` most similar candidates for each set."""
    orderings = math.ceil(orderings_per_doubling * math.log2(sets.count() + 2))
    symmetric_pairs = array(
        struct("set_id", "other_id"),
        struct(col("other_id").alias("set_id"), col("set_id").alias("other_id")),
    )
    matches = (
        generate_candidate_pairs(sets, orderings)
        .filter(col("similarity") >= threshold)
        .select(inline(symmetric_pairs), "similarity")
        .distinct()
    )
    top_pairs = top_rows_per_group(
        matches, ["set_id"], [desc("similarity"), "other_id"], limit
    )
    return top_pairs.select("set_id", "other_id")


def similar_items(
    catalog: Catalog,
    threshold: float = 0.6,
    limit: int = 5,
    orderings_per_doubling: float = ORDERINGS_PER_DOUBLING,
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours per item with Jaccard similarity >= ``threshold``.

    Similarities are exact, but the search can miss neighbours; raising ``orderings_per_doubling``
    improves recall. Identical tag sets are deduplicated before the search. Each keeps only its
    ``limit + 1`` lowest item ids, since no item's result can need more.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scratch = ScratchFolder(catalog.links.sparkSession)
    items = scratch.materialize(get_stored_tag_sets(catalog))
    sets = scratch.materialize(
        top_rows_per_group(items, ["tags"], ["anime_id"], limit + 1)
        .groupBy("tags")
        .agg(
            F.min("anime_id").alias("set_id"), collect_list("anime_id").alias("members")
        )
    )
    pairs = _find_most_similar_pairs(
        sets, threshold, limit, orderings_per_doubling
    ).unionByName(sets.select("set_id", col("set_id").alias("other_id")))
    other_sets = sets.toDF("other_tags", "other_id", "other_members")
    neighbours = (
        pairs.join(sets, "set_id")
        .join(other_sets, "other_id")
        .withColumn("similarity", _jaccard("tags", "other_tags"))
        .filter(col("similarity") >= threshold)
        .select("tags", "similarity", explode("other_members").alias("neighbour_id"))
    )
    ranked = sort_array(collect_list(struct("place", "neighbour_id", "similarity")))
    top_neighbours = scratch.materialize(
        top_rows_per_group(
            neighbours, ["tags"], [desc("similarity"), "neighbour_id"], limit + 1
        )
        .groupBy("tags")
        .agg(ranked.alias("shortlist"))
    )
    # Both join sides are read from files, so AQE can split partitions skewed by a common tag set.
    without_self = F.filter(
        "shortlist", lambda entry: entry["neighbour_id"] != col("anime_id")
    )
    return (
        items.join(top_neighbours, "tags")
        .select(
            col("anime_id").alias("mal_id"), inline(F.slice(without_self, 1, limit))
        )
        .drop("place")
    )
