"""Graph analysis of studios and producers that are credited on the same items.

An item with k companies implies k * (k - 1) directed edges, which are never materialized. Connected
components and PageRank are computed directly on the credits, and partners are counted with bitmasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seasonlake.catalog import Catalog
from seasonlake.functions.skew import (
    SkewAwareLookup,
    join_skewed_groups,
    can_broadcast,
    get_num_partitions,
)
from seasonlake.session import use_default_settings, run_concurrently
from seasonlake.storage.scratch import ScratchFolder, materialize

# A credit is expanded to its item's bitmasks only if the item has at most this many companies.
_SMALL_ITEM_MAX_COMPANIES = 64
# Approximate number of credits per salt bucket (``slice``) when joining a large item to its bitmasks.
_CREDITS_PER_SLICE = 256
_ITERATIONS_PER_PLAN = 4
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _get_distinct_credits(catalog: Catalog) -> DataFrame:
    return catalog.companies.select("anime_id", "company_id").dropna().distinct()


def _contract_to_stars(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Rewire edges from a ``high`` to a ``low`` id until each points to its component's lowest id.

    A node's parent is its lowest neighbour. Each iteration redirects parent edges to the
    grandparent, and all other edges to the parents of their endpoints. This preserves components
    and halves path lengths, so the number of iterations is logarithmic in the path length.
    Parents are materialized before the join so that adaptive query execution can split a hot key.
    """
    high = col("high")
    low = col("low")
    high_parent = col("high_parent")
    new_src = when(low == high_parent, high).otherwise(high_parent)
    new_dst = coalesce("low_parent", low)
    while True:
        parents = scratch.materialize(
            edges.groupBy("high").agg(F.min("low").alias("low"))
        )
        rewired = scratch.materialize(
            edges.join(parents.toDF("high", "high_parent"), "high", "left")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .groupBy(
                greatest(new_src, new_dst).alias("high"),
                least(new_src, new_dst).alias("low"),
            )
            .agg(bool_or((new_src != high) | (new_dst != low)).alias("moved"))
        )
        edges = rewired.filter(high != low).drop("moved")
        if rewired.filter("moved").isEmpty():
            return edges


def find_company_components(catalog: Catalog) -> DataFrame:
    """Return the id (lowest company id) and size of each company's connected component."""
    scratch = ScratchFolder(catalog.companies.sparkSession)
    credits = _get_distinct_credits(catalog)
    min_ids = scratch.materialize(
        credits.groupBy("anime_id").agg(F.min("company_id").alias("low"))
    )
    with_min_id = SkewAwareLookup(min_ids, ["anime_id"]).join(
        credits, spread_by=["company_id"]
    )
    edges = scratch.materialize(
        with_min_id.select(col("company_id").alias("high"), "low").distinct()
    )
    stars = _contract_to_stars(edges.filter(col("high") != col("low")), scratch)
    members = (
        edges.unionByName(stars)
        .groupBy(col("high").alias("company_id"))
        .agg(F.min("low").alias("group_id"))
    )
    sizes = scratch.materialize(
        members.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    with_sizes = SkewAwareLookup(sizes, ["group_id"]).join(
        members, spread_by=["company_id"]
    )
    return with_sizes.select("company_id", "group_id", "group_size")


def build_company_bitmasks(credits: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Encode each item's companies as one bitmask (``members``) per ``block`` of 64 company indices.

    Companies are indexed densely, ordered by their largest item, so that an item with many
    companies gets dense bitmasks regardless of the company ids.
    """
    largest_items = credits.groupBy("company_id").agg(
        F.max(struct("crew", "anime_id")).alias("home")
    )
    company_indices = scratch.materialize(
        largest_items.orderBy("home", "company_id").select(
            "company_id", monotonically_increasing_id().alias("number")
        )
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("number", 64).cast("int")
    )
    return scratch.materialize(
        SkewAwareLookup(company_indices, ["company_id"])
        .join(credits, spread_by=["anime_id"])
        .groupBy("anime_id", "crew", shiftright("number", 6).alias("block"))
        .agg(bit_or(bit).alias("members"))
    )


def join_bitmasks(credits: DataFrame, masks: DataFrame) -> DataFrame:
    """Join each credit to every bitmask of its item, salting large items across many tasks.

    The partition count is fixed because adaptive query execution sees only the join's small input.
    """
    num_partitions = get_num_partitions(credits.sparkSession)
    num_salts = ceil(col("crew") / _CREDITS_PER_SLICE)
    join_key = ["anime_id", "slice"]
    salted = credits.withColumn("slice", pmod(xxhash64("company_id"), num_salts))
    replicated = masks.withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    ).drop("crew")
    return salted.repartition(num_partitions, *join_key).join(
        replicated.repartition(num_partitions, *join_key).hint("merge"), join_key
    )


def _count_partners(credits: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute the exact number of distinct ``partners`` of each company.

    Item bitmasks are merged with bitwise OR. Companies with the same large items share a fingerprint
    (``circle``), so those items are merged once per fingerprint. Each company then adds its small items.
    """
    masks = build_company_bitmasks(credits, scratch)

    def merge_bitmasks(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
        return (
            join_bitmasks(df, masks)
            .groupBy(group_col, "block")
            .agg(bit_or("members").alias(output_col))
        )

    large_item_credits = credits.filter(col("crew") > _SMALL_ITEM_MAX_COMPANIES)
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "anime_id")) for seed in (1, 2)])
    company_groups = scratch.materialize(
        large_item_credits.groupBy("company_id").agg(fingerprint.alias("circle"))
    )
    representatives = company_groups.groupBy("circle").agg(
        F.min("company_id").alias("company_id")
    )
    group_masks = scratch.materialize(
        merge_bitmasks(
            large_item_credits.join(representatives, "company_id"), "circle", "known"
        )
    )
    group_counts = group_masks.groupBy("circle").agg(
        F.sum(bit_count("known")).alias("met")
    )
    large_item_partners = SkewAwareLookup(group_counts, ["circle"]).join(
        company_groups, spread_by=["company_id"]
    )

    uncounted_bits = col("members").bitwiseAND(bitwise_not(zeroifnull("known")))
    small_item_partners = (
        merge_bitmasks(
            credits.filter(col("crew") <= _SMALL_ITEM_MAX_COMPANIES),
            "company_id",
            "members",
        )
        .join(company_groups, "company_id", "left")
        .join(group_masks, ["circle", "block"], "left")
        .select("company_id", bit_count(uncounted_bits).alias("met"))
    )
    return (
        small_item_partners.unionByName(large_item_partners.drop("circle"))
        .groupBy("company_id")
        .agg((F.sum("met") - 1).alias("partners"))
    )


def _get_shared_credits(
    catalog: Catalog, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the credits on items with two or more companies (``crew``), and the companies involved.

    Both DataFrames include the company's number of such ``items`` and its total edge ``weight``.
    """
    credits = _get_distinct_credits(catalog)
    company_counts = (
        credits.groupBy("anime_id")
        .agg(count("*").alias("crew"))
        .filter(col("crew") > 1)
    )
    count_lookup = SkewAwareLookup(scratch.materialize(company_counts), ["anime_id"])
    shared_credits = scratch.materialize(
        count_lookup.join(credits, spread_by=["company_id"])
    )
    companies = scratch.materialize(
        shared_credits.groupBy("company_id").agg(
            count("*").alias("items"), F.sum(col("crew") - 1).alias("weight")
        )
    )
    enriched = SkewAwareLookup(companies, ["company_id"]).join(
        shared_credits, spread_by=["anime_id"]
    )
    return scratch.materialize(enriched), companies


def _rank_contribution() -> Column:
    return col("influence") / col("weight")


@dataclass(frozen=True)
class _PageRank:
    """PageRank over ``credits``, with two execution strategies that produce the same ranks.

    A company contributes the same amount to each of its items and receives the item's total
    (``pool``) minus its own contribution. This equals the weighted sum over its partners.
    """

    credits: DataFrame
    base: float
    damping: float
    scratch: ScratchFolder

    def with_broadcasts(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Broadcast the ranks and keep credits partitioned by item, shuffling only partial sums.

        No item has more credits than there are ranks, so the broadcast limit also bounds the windows.
        """
        credits_by_item = (
            self.credits.select("anime_id", "company_id", "weight")
            .repartition("anime_id")
            .sortWithinPartitions("anime_id")
        )
        with use_default_settings(ranks.sparkSession, _CACHE_COALESCE_CONF):
            credits_by_item.persist().count()
        try:
            for iteration in range(1, iterations + 1):
                contributions = credits_by_item.join(broadcast(ranks), "company_id")
                ranks = self._draw(
                    contributions,
                    F.sum(_rank_contribution()).over(Window.partitionBy("anime_id")),
                )
                if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                    ranks = self.scratch.materialize(ranks)
            return ranks
        finally:
            credits_by_item.unpersist()

    def with_joins(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Materialize and join the ranks and per-item totals. Works for any data size and skew."""
        for _ in range(iterations):
            contributions = self.scratch.materialize(
                join_skewed_groups(
                    self.credits, ranks, "company_id", "items", "anime_id"
                )
            )
            item_totals = contributions.groupBy("anime_id", "crew").agg(
                F.sum(_rank_contribution()).alias("pool")
            )
            with_totals = join_skewed_groups(
                contributions, item_totals, "anime_id", "crew", "company_id"
            )
            ranks = self.scratch.materialize(
                self._draw(with_totals, col("pool"), "items")
            )
        return ranks

    def _draw(
        self, contributions: DataFrame, item_total: Column, *extra_cols: str
    ) -> DataFrame:
        incoming = contributions.select(
            "company_id",
            *extra_cols,
            (item_total - _rank_contribution()).alias("drawn")
        )
        influence = self.base + self.damping * F.sum("drawn")
        return incoming.groupBy("company_id", *extra_cols).agg(
            influence.alias("influence")
        )


def compute_company_pagerank(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``partners`` count and weighted PageRank (``influence``) of companies with partners.

    The edge weight between two companies is the number of items they share.
    """
    spark = catalog.companies.sparkSession
    with ScratchFolder(spark) as scratch:
        credits, companies = _get_shared_credits(catalog, scratch)
        num_companies = max(companies.count(), 1)
        page_rank = _PageRank(credits, (1 - damping) / num_companies, damping, scratch)
        iterate = (
            page_rank.with_broadcasts
            if can_broadcast(spark, num_companies)
            else page_rank.with_joins
        )
        initial_ranks = companies.select(
            "company_id", "items", lit(1 / num_companies).alias("influence")
        )
        ranks, partners = run_concurrently(
            spark,
            [
                lambda: iterate(initial_ranks, iterations),
                lambda: scratch.materialize(_count_partners(credits, scratch)),
            ],
        )
        return materialize(partners.join(ranks, "company_id"))
