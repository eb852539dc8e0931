"""Mix sources according to target weights, using only Spark built-ins.

Each document gets a hash-based sampling key, which orders its source pseudorandomly. A source's
word budget covers a number of full passes (epochs) plus a partial one that ends at an exact word,
the cutoff. Prefix sums over key ranges locate the cutoff, so no task sorts a whole source. Texts
need no shuffle, because the cutoff is enough to sample each document within its partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm.columns import WORD_PATTERN, truncate_words, word_count
from seasonlake.storage.scratch import ScratchFolder, materialize

# Each source is split into 2 ** _RANGE_BITS key ranges. Keys are uniform, so ranges are balanced.
_RANGE_BITS = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size`` in words.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name, using ``default_weight`` for unlisted and null sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights)).cast("array<string>")
        values = lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        named_weight = try_element_at(map_from_arrays(names, values), "source")
        return sources.withColumn(
            "weight", coalesce(named_weight, lit(float(default_weight)))
        )

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = col("source").asc_nulls_last()
        partitioned = materialize(
            sources.repartitionByRange(sort_order).withColumn(
                "part", spark_partition_id()
            )
        )
        preceding_count = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = (
            partitioned.groupBy("part")
            .count()
            .select("part", preceding_count.alias("start"))
        )
        rank = (
            col("start")
            + row_number().over(Window.partitionBy("part").orderBy(sort_order))
            - 1
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (rank % len(weights)).cast("int"),
        )
        # Safe to broadcast: ``offsets`` has one row per partition.
        with_offsets = partitioned.join(broadcast(offsets), "part")
        return with_offsets.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    The total budget is ``volume`` times the corpus word count, split across sources by ``weights``.
    Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed
    to the others by weight. Sources with a null or non-positive weight contribute nothing.
    Changing ``seed`` samples different documents.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs <= 0:
            raise ValueError(
                "volume must not be negative, and max_epochs must be positive"
            )


def allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words each row contributes to the mix. ``docs`` also needs a ``source`` column.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (including
    repeats) and ``source``. Per source, ``taken`` sums to the target rounded to whole words.

    A null text has size 0, and a null source is treated like any other. Duplicate rows share a
    sampling key and get equal allocations, so a cutoff among n duplicates can leave up to n - 1
    words unallocated. IDs may be null, texts of any length are counted in full, other columns are
    ignored, and empty input yields an empty result.
    """
    doc_sizes = materialize(_compute_document_sizes(docs, config.seed))
    with_cutoffs = _join_cutoffs(doc_sizes, _compute_source_cutoffs(doc_sizes, config))
    partial_words = when(
        col("key") == col("cut_key"), least("cut_words", "size")
    ).otherwise(0)
    allocated_words = col("copies") * col("size") + partial_words
    return with_cutoffs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "origin.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by sampling and repeating rows of ``docs`` according to :func:`allocate_words`.

    Each copy gets a zero-based ``epoch``, overwriting any existing column with that name. The copy
    that exhausts a source's budget has its ``text`` truncated after the last allocated word.
    Documents without words are dropped, and other columns pass through regardless of their names.
    Other edge cases are handled as in :func:`allocate_words`.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        cutoffs = _compute_source_cutoffs(
            scratch.materialize(_compute_document_sizes(docs, config.seed)), config
        )
    keyed_docs = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        struct("*").alias("row"), *_source_and_sampling_keys(config.seed)
    )
    has_partial_copy = col("key").eqNullSafe(col("cut_key")) & (col("cut_words") > 0)
    epoch_slots = array_repeat(
        lit(0), (col("copies") + has_partial_copy.cast("long")).cast("int")
    )
    copies = _join_cutoffs(keyed_docs, cutoffs).select(
        "*", posexplode(epoch_slots).alias("epoch", "zero")
    )
    text = when(col("epoch") < col("copies"), col("row.text")).otherwise(
        truncate_words(col("row.text"), col("cut_words"))
    )
    output_row = col("row").withField("text", text).withField("epoch", col("epoch"))
    return copies.select(output_row.alias("row")).select("row.*")


def _source_and_sampling_keys(seed: int) -> list[Column]:
    """Return the source wrapped in a struct as a null-safe join key, and the row's sampling key."""
    sampling_key = xxhash64(lit(seed), col("doc_id").cast("long"), "text")
    return [
        struct(col("source").alias("source")).alias("origin"),
        sampling_key.alias("key"),
    ]


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        *_source_and_sampling_keys(seed),
        word_count(col("text")).alias("size")
    )


def _join_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join each row to its source's cutoff and add the row's number of full ``copies``."""
    is_before_cutoff = coalesce(col("key") < col("cut_key"), lit(False))
    with_cutoffs = SkewAwareLookup(cutoffs, ["origin"]).join(df, spread_by=["key"])
    return with_cutoffs.withColumn(
        "copies", col("epochs") + is_before_cutoff.cast("long")
    )


def _compute_source_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs``, and the key and word offset ending its partial epoch.

    Per-range totals identify the range containing the cutoff, so only that range's keys are sorted.
    """

    def exclusive_prefix_sum(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("origin").orderBy(order_by)) - col(
            "size"
        )

    with ScratchFolder(doc_sizes.sparkSession) as scratch:
        with_ranges = doc_sizes.withColumn("range", shiftright("key", 64 - _RANGE_BITS))
        range_sizes = scratch.materialize(
            with_ranges.groupBy("origin", "range").agg(F.sum("size").alias("size"))
        )
        sources = range_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        budgets = _compute_source_budgets(
            scratch.materialize(config.weights(sources)), config
        )
        contains_cutoff = (col("wanted") >= 0) & (col("wanted") < col("size"))
        cutoff_ranges = scratch.materialize(
            range_sizes.withColumn("start", exclusive_prefix_sum("range"))
            .join(budgets.select("origin", "rest"), "origin")
            .withColumn("wanted", col("rest") - col("start"))
            .filter(contains_cutoff)
            .select("origin", "range", "wanted")
        )
        cutoffs = (
            SkewAwareLookup(cutoff_ranges, ["origin", "range"])
            .join(with_ranges, spread_by=[])
            .groupBy("origin", "wanted", "key")
            .agg(F.sum("size").alias("size"), count("*").alias("ties"))
            .withColumn("wanted", col("wanted") - exclusive_prefix_sum("key"))
            .filter(contains_cutoff)
            .selectExpr("origin", "key AS cut_key", "wanted DIV ties AS cut_words")
        )
        return materialize(budgets.drop("rest").join(cutoffs, "origin", "left"))


def _compute_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, and its budget as full ``epochs`` plus ``rest`` words.

    Uses water-filling: each target is the source's weight times ``words_per_weight``, up to its
    cap. The excess from capped sources is redistributed until no further source reaches its cap.
    """
    source_size = col("source_size")
    weight = when(col("weight") > 0, col("weight").cast("double")).otherwise(0.0)
    max_words = source_size * float(config.max_epochs)
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_size = F.sum(when(is_capped, source_size).otherwise(0))
        totals = sources.agg(
            (
                F.sum(source_size) * config.volume - capped_size * config.max_epochs
            ).alias("words"),
            F.sum(when(~is_capped, weight)).alias("weight"),
            count_if(is_capped).alias("full"),
        ).first()
        if totals.full == prev_capped_count or not totals.weight:
            break
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        prev_capped_count = totals.full
    target = least(max_words, weight * words_per_weight)
    budget = least(F.round(target).cast("long"), floor(max_words))
    remainder = budget % greatest(source_size, lit(1))
    return sources.select(
        struct("source").alias("origin"),
        source_size,
        target.alias("target"),
        F.round((budget - remainder) / greatest(source_size, lit(1)))
        .cast("long")
        .alias("epochs"),
        remainder.alias("rest"),
    )
