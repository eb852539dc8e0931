"""Exact Jaccard similarity self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A times its transpose gives all pairwise overlaps.
Bounds derived from the set sizes prune the parts of that product that cannot contain a link (a pair
that meets the similarity threshold):

1. Deduplication and pruning. Identical rows are merged. A row is dropped if it has too many n-grams
   unique to it to meet the threshold. For most rows, counting a fixed column range proves this.
2. Blocking and prefix filtering. The remaining rows are partitioned into blocks of bounded size,
   with similar rows together. Two rows can only be linked if they share one of their rarest few
   n-grams, so only such block pairs (tiles) are multiplied, each with just the rows it needs. Near
   duplicates close enough to their common text to provably form a clique are not compared pairwise.
3. Bitmap filtering. For cross-block tiles, a bitmap with a few bits per n-gram is shuffled first.
   The full row is shuffled only if the bitmaps show a candidate match in the other block.
4. Verification. A task accumulates a tile's overlap counts and keeps those that reach the bound for
   the two set sizes. It emits link counts and a spanning forest, never the pairs themselves.

All steps are exact, except that n-grams are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from seasonlake.functions.skew import SkewAwareLookup, get_num_partitions
from seasonlake.llm import arrays, bitmaps, blocking, components, incidence
from seasonlake.llm.columns import or_empty
from seasonlake.llm.similarity import SimilarityConfig, max_unshared_elements
from seasonlake.llm.tasks import map_batches, workspace
from seasonlake.storage.scratch import ScratchFolder, materialize

# The sampled fraction of the hash range, as a multiple of the maximum unshared fraction of a linked row.
_COUNTED_MARGIN = 1.6
_CHUNK_BYTES = 3 << 20
_TILES_PER_BATCH = 512


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row of ``docs``.
    Texts are ASCII-lowercased and split on whitespace; a text shorter than the shingle size has one
    shingle. ``component_id`` is the smallest id in the component, including the row's own.

    A null or blank text has no shingles or links. A row with a null id has no links and a null
    component. Duplicate rows are linked as exact copies, and linked rows with the same id share a
    component. The threshold is inclusive. Long texts are never truncated, other columns are
    ignored, and empty input yields empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), or_empty("text"))
    with workspace(docs.sparkSession) as scratch:
        doc_digests, items = _deduplicate_shingle_sets(texts, similarity, scratch)
        candidates = scratch.materialize(_get_candidate_rows(texts, items, similarity))
        prefixes = blocking.compute_prefixes(candidates, similarity, scratch)
        cliques = blocking.find_cliques(candidates, prefixes, similarity, scratch)
        tiles = blocking.tiles_of(prefixes, cliques, similarity, scratch)
        tiles = scratch.materialize(_screened(tiles, candidates, similarity))
        link_counts = scratch.materialize(
            _multiply(tiles, candidates, similarity).unionByName(cliques)
        )
        result = components.assign_components(doc_digests, items, link_counts, "doc_id")
    return result.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per connected component.

    Rows are returned unchanged, and unlinked rows are always kept. See :func:`near_duplicates` for
    edge cases.
    """
    duplicate_ids = materialize(
        near_duplicates(docs, similarity)
        .filter(col("n_links") > 0)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("is_first"),
            count("*").alias("n"),
        )
        .filter(~col("is_first") | (col("n") > 1))
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    flagged = SkewAwareLookup(duplicate_ids, ["doc_id"]).join(
        rows, "left", spread_by=[]
    )
    deduplicated = flagged.filter(col("is_first").isNull()).select("row")
    if not duplicate_ids.filter("is_first").isEmpty():
        tied_rows = flagged.filter("is_first").groupBy("doc_id")
        deduplicated = deduplicated.union(
            tied_rows.agg(min_by("row", "row.text").alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _compute_shingles(texts: DataFrame, words: int, share: float) -> DataFrame:
    """Compute each row's ``n_shingles``, set ``digest`` and hashes in the lowest ``share`` of the range.

    ``bitmap`` is populated only for full sets, i.e. when ``share`` is 1.
    """
    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>, bitmap binary"
    return map_batches(texts, partial(_shingle_batches, words, share), schema)


def _shingle_batches(
    words: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63
    for chunk in arrays.iter_text_chunks(batches, limit=_CHUNK_BYTES):
        shingle_sets = incidence.compute_shingle_sets(chunk["text"], words)
        digests = [
            xxh3_128_digest(hashes) if len(hashes) and has_id else None
            for hashes, has_id in zip(
                shingle_sets, chunk["doc_id"].is_valid().to_pylist(), strict=True
            )
        ]
        sampled_sets = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "shingles": arrays.build_list_array(
                    np.concatenate(sampled_sets), list(map(len, sampled_sets))
                ),
                "bitmap": [
                    bitmaps.bitmap_of(hashes) if share == 1 else None
                    for hashes in shingle_sets
                ],
            }
        )


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest, and one item per distinct digest with a ``may_link`` flag."""
    sample_fraction = _COUNTED_MARGIN * (1 - similarity.threshold)
    with ScratchFolder(texts.sparkSession) as temp_scratch:
        shingled = temp_scratch.materialize(
            _compute_shingles(texts, similarity.words, sample_fraction)
        )
        doc_digests = materialize(shingled.drop("shingles", "bitmap"))
        tagged = shingled.dropna(subset="digest").withColumn("tag", xxhash64("digest"))
        unshared_counts = (
            tagged.select("tag", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
            .filter(col("tag") == col("last_tag"))
            .groupBy("tag")
            .agg(count("*").alias("alone"))
        )
        max_unshared = max_unshared_elements(col("n_shingles"), similarity.exact)
        items = (
            tagged.groupBy("tag", "digest", "n_shingles")
            .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
            .join(unshared_counts, "tag", "left")
            .withColumn("may_link", coalesce("alone", lit(0)) <= max_unshared)
            .select("digest", "node", "copies", "may_link")
        )
        items_with_ids = temp_scratch.materialize(items).withColumn(
            "item", monotonically_increasing_id()
        )
        return doc_digests, scratch.materialize(items_with_ids)


def _get_candidate_rows(
    texts: DataFrame, items: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the full incidence matrix row for each item that may have a link."""
    candidates = items.filter("may_link")
    candidate_lookup = SkewAwareLookup(
        candidates.select(col("node").alias("doc_id")), ["doc_id"]
    )
    candidate_texts = candidate_lookup.join(texts, "left_semi", spread_by=[]).distinct()
    return (
        _compute_shingles(candidate_texts, similarity.words, 1.0)
        .withColumnRenamed("doc_id", "node")
        .dropDuplicates(["digest", "node"])
        .join(candidates, ["digest", "node"])
        .select("item", "node", "copies", "n_shingles", "shingles", "bitmap")
    )


def _screened(
    tiles: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the bitmap filter to cross-block tiles only, as a row is needed just once in its own block."""
    is_cross_block = col("low") != col("high")
    with_bitmaps = tiles.filter(is_cross_block).join(
        rows.select("item", "n_shingles", "bitmap"), "item"
    )
    candidates = _apply_per_tile(
        with_bitmaps,
        partial(_screen_candidates, similarity.exact),
        tiles.schema.toDDL(),
    )
    return tiles.filter(~is_cross_block).union(candidates)


def _multiply(
    tiles: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_shingles = tiles.join(rows.drop("n_shingles", "bitmap"), "item")
    return _apply_per_tile(
        with_shingles,
        partial(_count_tile_links, similarity.exact),
        components.LINK_COUNTS_SCHEMA,
    )


def _apply_per_tile(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile.

    The partition count is fixed because adaptive query execution (AQE) sizes partitions by bytes
    rather than by multiplication cost.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = map(
            pa.concat_batches, arrays.group_batches_by_key(batches, ["low", "high"])
        )
        return map(pa.concat_batches, batched(map(func, tiles), _TILES_PER_BATCH))

    partitioned = rows.repartition(get_num_partitions(rows.sparkSession), "low", "high")
    return map_batches(
        partitioned.sortWithinPartitions("low", "high", "block"),
        process_partition,
        schema,
    )


def _count_low_block_rows(tile: pa.RecordBatch) -> int:
    return int((tile["block"].to_numpy() == tile["low"].to_numpy()).sum())


def _screen_candidates(threshold: Fraction, tile: pa.RecordBatch) -> pa.RecordBatch:
    sizes = tile["n_shingles"].to_numpy()
    is_candidate = bitmaps.compute_candidate_mask(
        tile["bitmap"], sizes, _count_low_block_rows(tile), threshold
    )
    return tile.drop_columns("bitmap").filter(is_candidate)


def _count_tile_links(threshold: Fraction, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Count the links between a tile's two blocks, or within the block of a single-block tile."""
    split_index = _count_low_block_rows(tile)
    left = slice(0, split_index)
    right = slice(split_index % len(tile), len(tile))
    overlaps = incidence.compute_intersection_sizes(tile["shingles"], left, right)
    # Evaluate overlap / (a + b - overlap) >= p / q in integer arithmetic.
    scaled_sizes = (
        tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        * threshold.numerator
    )
    overlaps *= threshold.numerator + threshold.denominator
    overlaps -= scaled_sizes[left, None]
    src, dst = np.nonzero(overlaps >= scaled_sizes[right])
    dst += right.start
    accumulator = components.LinkAccumulator(tile)
    accumulator.add(src[src < dst], dst[src < dst])
    return accumulator.result()
