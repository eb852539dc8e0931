"""Partition the rows of an incidence matrix into blocks, and select the block pairs to multiply.

``rows`` has the columns ``item``, ``node``, ``copies``, ``n_shingles`` and ``shingles``.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seasonlake.functions.frames import create_empty_df, last_by
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm.similarity import (
    SimilarityConfig,
    max_unshared_elements,
    meets_ratio_threshold,
)
from seasonlake.model import LONG, schema
from seasonlake.storage.scratch import ScratchFolder

# A shingle is hot if it occurs in more rows than this. The threshold is raised as needed so that at
# most _MAX_HOT_GRAMS shingles qualify.
_HOT_ROWS = 1_000
_MAX_HOT_GRAMS = 500_000
# Number of smallest hashes kept per row (its bottom-k sketch, ``marks``) to group similar rows.
_MARKS = 8
# Groups that fill less than this fraction of a block are packed into shared blocks.
_SMALL_PILE = 1 / 8
# Number of families that one task joins against all other families with the same shingle.
_SLICE_FAMILIES = 128

_CLIQUES = schema(item=LONG, node=LONG, parent=LONG, links=LONG)


def compute_prefixes(
    rows: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Compute each row's ``prefix`` (rarest shingles) and ``leader`` (key grouping similar rows).

    Prefix filtering: under any fixed shingle order, the prefixes of two matching rows overlap. The
    overlap even includes the shorter head of the smaller row's prefix, since that row must share a
    larger fraction of its shingles. The ``anchor`` is the most frequent shingle in the head, and so
    generates the most candidates. Shingles unique to one row count towards the prefix and head
    lengths, and are then dropped.
    """
    n_shingles = col("n_shingles")
    n_shared = size("shared")

    def prefix_length(threshold: Fraction) -> Column:
        return (
            max_unshared_elements(n_shingles, threshold) + 1 - (n_shingles - n_shared)
        ).cast("int")

    suffix = F.slice(
        "shared", least(prefix_length(similarity.exact) + 1, n_shared), n_shared
    )
    head = F.slice(
        "shared", 1, greatest(prefix_length(similarity.of_mean_size), lit(1))
    )
    anchor_position = array_position(head["rows"], array_max(head["rows"]))
    anchor = element_at("shared", anchor_position.cast("int"))["shingle"]
    prefixes = scratch.materialize(
        _rank_shared_shingles(rows, scratch)
        .join(rows.select("item", n_shingles), "item")
        .filter(prefix_length(similarity.exact) > 0)
        .select(
            "item",
            n_shingles,
            n_shared.alias("n_shared"),
            F.slice("shared.shingle", 1, prefix_length(similarity.exact)).alias(
                "prefix"
            ),
            anchor.alias("anchor"),
            F.slice(sort_array(suffix["shingle"]), 1, _MARKS).alias("marks"),
        )
    )
    return _with_group_leaders(prefixes, similarity, scratch)


def _rank_shared_shingles(rows: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Collect each item's ``shared`` shingles as (``rows``, ``shingle``) structs, rarest first."""
    entries = rows.select("item", explode("shingles").alias("shingle"))
    n_entries = rows.agg(F.sum("n_shingles")).first()[0] or 0
    hot_shingles = scratch.materialize(
        entries.groupBy("shingle")
        .agg(count("*").alias("hot_rows"))
        .filter(col("hot_rows") > max(_HOT_ROWS, n_entries // _MAX_HOT_GRAMS))
    )
    # Hot shingles get their count from the broadcast join, so salt them to avoid a skewed window.
    salt = when(col("hot_rows").isNotNull(), col("item"))
    frequency = coalesce(
        "hot_rows", count("*").over(Window.partitionBy("shingle", salt))
    )
    return (
        entries.join(broadcast(hot_shingles), "shingle", "left")
        .select("item", struct(frequency.alias("rows"), "shingle").alias("entry"))
        .filter(col("entry.rows") > 1)
        .repartition("item")
        .groupBy("item")
        .agg(sort_array(collect_list("entry")).alias("shared"))
    )


def _estimate_block_count(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the fractional number of blocks a group's rows fill."""
    entries = greatest(
        "n_shingles", lit(similarity.block_entries // similarity.block_rows)
    )
    return F.sum(entries) / similarity.block_entries


def _with_group_leaders(
    prefixes: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Add ``leader``: the row's minimum hash, unless a large group with that hash has a lower one.

    This keeps near-duplicates together even if an edit removed their minimum hash.
    """
    min_hash = col("marks")[0]
    large_groups = (
        prefixes.select(
            "n_shingles", min_hash.alias("leader"), explode("marks").alias("mark")
        )
        .groupBy("mark", "leader")
        .agg(_estimate_block_count(similarity).alias("blocks"))
        .filter(col("blocks") > 0.5)
    )
    leader_by_hash = scratch.materialize(
        last_by(large_groups, ["mark"], struct("blocks", "leader"), "leader")
    )
    return (
        SkewAwareLookup(leader_by_hash, ["mark"])
        .join(prefixes.withColumn("mark", min_hash), "left", spread_by=["item"])
        .withColumn("leader", coalesce("leader", "mark"))
    )


def find_cliques(
    rows: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Find cliques in large groups without a matrix product, and return their link counts.

    Let C be the shingles present in most rows with the same leader. Two rows containing a and b of
    them share at least a + b - |C|. So all rows for which 2a - |C| meets the required overlap match
    each other.
    """
    large_groups = scratch.materialize(
        prefixes.groupBy("leader")
        .agg(
            ceil(_estimate_block_count(similarity)).alias("parts"),
            count("*").alias("members"),
        )
        .filter(col("parts") > 1)
    )
    if not (n_groups := large_groups.count()):
        return create_empty_df(rows.sparkSession, _CLIQUES)
    group_members = (
        SkewAwareLookup(large_groups, ["leader"], n_groups)
        .join(prefixes.select("item", "leader"), spread_by=["item"])
        .join(rows, "item")
    )
    majority_shingles = (
        group_members.withColumn("shingle", explode("shingles"))
        .groupBy("leader", "parts", "members", "shingle")
        .count()
        .filter(2 * col("count") > col("members"))
        .groupBy("leader", "parts")
        .agg(collect_list("shingle").alias("usual"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    min_overlap = 2 * size(array_intersect("shingles", "usual")) - size("usual")
    clique_members = scratch.materialize(
        group_members.withColumn("part", pmod(xxhash64("item"), "parts"))
        .join(majority_shingles, ["leader", "part"])
        .filter(
            meets_ratio_threshold(
                min_overlap, similarity.of_mean_size, col("n_shingles")
            )
        )
        .select("leader", "item", "node", "copies")
    )
    clique_totals = clique_members.groupBy("leader").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("all_copies")
    )
    return (
        SkewAwareLookup(clique_totals, ["leader"], n_groups)
        .join(clique_members, spread_by=["item"])
        .withColumn("links", col("all_copies") - col("copies"))
        .select(_CLIQUES.names)
    )


def tiles_of(
    prefixes: DataFrame,
    cliques: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the candidate block pairs (``low``, ``high``), with one row per ``item`` they need.

    The blocks of one clique form a *family*, which needs no further internal comparisons. Every
    other block is its own family. Only ids are shuffled here.
    """
    prefix_index = scratch.materialize(
        _build_prefix_index(_blocks(prefixes, cliques, similarity, scratch), similarity)
    )
    block = col("block")
    other_block = col("other_block")
    intra_block = (
        prefix_index.filter((col("family") == block) & (size("items") > 1))
        .filter(col("smallest") <= col("reach"))
        .select(block, block.alias("other_block"), explode("items").alias("item"))
        .distinct()
    )
    candidates = scratch.materialize(_find_candidate_groups(prefix_index, scratch))
    join_keys = ["family", "other_family"]
    reverse_candidates = (
        candidates.select(*reversed(join_keys), block)
        .toDF(*join_keys, "other_block")
        .distinct()
    )
    cross_block = candidates.join(reverse_candidates, join_keys).select(
        intra_block.columns
    )
    block_pair = least(block, other_block).alias("low"), greatest(
        block, other_block
    ).alias("high")
    return scratch.materialize(
        intra_block.union(cross_block).select(*block_pair, block, "item")
    )


def _find_candidate_groups(
    prefix_index: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Pair each ``item`` with every ``other_family`` sharing a prefix shingle within size bounds."""
    families = prefix_index.groupBy("shingle", col("family").alias("other_family")).agg(
        F.min("smallest").alias("other_smallest"), F.max("reach").alias("other_reach")
    )
    slice_counts = (
        families.groupBy("shingle")
        .count()
        .filter(col("count") > 1)
        .select("shingle", ceil(col("count") / _SLICE_FAMILIES).alias("slices"))
    )
    slice_counts = scratch.materialize(slice_counts)
    slice_ids = explode(sequence(lit(0), col("slices") - 1))
    replicated_families = families.join(slice_counts, "shingle").withColumn(
        "slice", slice_ids
    )
    return (
        prefix_index.join(slice_counts, "shingle")
        .withColumn("slice", pmod("block", "slices"))
        .join(replicated_families, ["shingle", "slice"])
        .filter(col("family") != col("other_family"))
        .filter("smallest <= other_reach AND other_smallest <= reach")
        .select("family", "block", "other_family", explode("items").alias("item"))
        .distinct()
    )


def _blocks(
    prefixes: DataFrame,
    cliques: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Assign each row a ``block`` and ``family``, so that most candidate pairs are co-located.

    Rows are grouped by leader. If no single leader dominates an anchor, its rows share only
    boilerplate and each would be compared with all the others' groups, so they are grouped by
    anchor instead. Large groups are then split into blocks, and small ones packed together.
    """
    boilerplate_anchors = scratch.materialize(
        prefixes.groupBy("anchor", "leader")
        .count()
        .groupBy("anchor")
        .agg((2 * F.max("count") < F.sum("count")).alias("is_scattered"))
        .filter("is_scattered")
    )
    in_clique = col("parent").isNotNull()
    group_key = when(col("is_scattered") & ~in_clique, col("anchor")).otherwise(
        col("leader")
    )
    grouped_rows = scratch.materialize(
        SkewAwareLookup(boilerplate_anchors, ["anchor"])
        .join(prefixes, "left", spread_by=["item"])
        .join(cliques.select("item", "parent"), "item", "left")
        .withColumn("pile", xxhash64(group_key, in_clique))
        .select("item", "n_shingles", "n_shared", "prefix", "parent", "pile")
    )
    large_groups = scratch.materialize(
        grouped_rows.groupBy("pile")
        .agg(
            _estimate_block_count(similarity).alias("blocks"),
            F.max(in_clique).alias("is_clique"),
        )
        .filter((col("blocks") > _SMALL_PILE) | col("is_clique"))
    )
    n_shared_blocks = math.ceil(
        2 * (grouped_rows.agg(_estimate_block_count(similarity)).first()[0] or 1)
    )
    block = when(isnull("blocks"), xxhash64(pmod("pile", n_shared_blocks))).otherwise(
        xxhash64("pile", pmod(xxhash64("item"), ceil("blocks")))
    )
    with_block_counts = SkewAwareLookup(large_groups, ["pile"]).join(
        grouped_rows, "left", spread_by=["item"]
    )
    family = when(in_clique, col("pile")).otherwise(block)
    return with_block_counts.withColumns({"block": block, "family": family})


def _build_prefix_index(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index from ``block`` and prefix ``shingle`` to the ``items`` containing it.

    Positional filtering: the overlap of two rows cannot exceed what remains of either from their
    first common shingle on. This bounds the size of any match whose first common shingle is this
    one. ``reach`` is the largest such bound in the index entry.
    """
    n_remaining = col("n_shared").cast("long") - col("rank")
    factor = 2 / similarity.of_mean_size
    max_match_size = floor(n_remaining * factor.numerator / factor.denominator) - col(
        "n_shingles"
    )
    return (
        blocks.select("*", posexplode("prefix").alias("rank", "shingle"))
        .withColumn("reach", max_match_size)
        .repartition("block", "shingle")
        .groupBy("family", "block", "shingle")
        .agg(
            collect_list("item").alias("items"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
        )
    )
