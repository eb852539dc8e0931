"""Exact near-duplicate search over embeddings, using tiled int8 matrix multiplication.

Each unit vector u is quantized as s q + e, where q is int8 and the norm of the error e is known.
Then |u.v - s_u s_v (q_u.q_v)| <= |e_u| + |e_v| + |e_u| |e_v|, so an integer dot product rules out
nearly every pair. The int8 tiles are written to shared storage once; each task holds one in memory
and reads the tiles to compare it with one at a time. Full vectors are shuffled only for rows in a
candidate pair, and only candidate pairs are recomputed.

Identical vectors are deduplicated first, and tasks emit counts and spanning forests, never pairs.
As in any exact search, compute is still quadratic in the number of distinct vectors. Beyond a few
hundred million of them, pass a cluster column as ``within`` to restrict the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from seasonlake.functions.skew import SkewAwareLookup, get_num_partitions
from seasonlake.llm import components
from seasonlake.llm.batched import iter_rows
from seasonlake.llm.tasks import map_batches, map_groups, workspace
from seasonlake.storage.paths import SharedPath
from seasonlake.storage.scratch import ScratchFolder, materialize

THRESHOLD = 0.95
# Upper bound on the average number of vector components per tile.
TILE_CELLS = 1 << 22

_TILES_PER_CORE = 2
_MIN_TILE_ROWS = 1_024
# Tiles are multiplied in square blocks that fit in the CPU cache.
_SQUARE_CELLS = 1 << 18
# Tolerance for floating-point rounding after the exact integer dot product.
_SLACK = 1e-5
_PAIR = ["space", "low", "high"]


def near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    tile_cells: int = TILE_CELLS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. Two vectors are
    linked if their double-precision cosine similarity is at least ``threshold``. ``component_id``
    is the smallest id in the component, and the row with that id is marked ``kept``.

    Tiles are as large as ``tile_cells`` allows while keeping all cores busy; their size does not
    affect the result. If Arrow cannot open the shared storage, tiles are replicated and paired
    through a shuffle instead.

    A vector that is null, empty or zero, has a null or non-finite component, or has a null id gets
    no links and is kept. Vectors that differ in dimension or in a ``within`` column are never
    linked. Duplicate rows are linked like any identical vectors, and other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    space = xxhash64(size(vector), *within).alias("space")
    digest = when(is_valid, array(xxhash64(vector), xxhash64(space, vector)))
    hashed = vectors.select(
        col("vec_id").cast("long"), digest.alias("digest"), space, vector
    )
    with workspace(vectors.sparkSession) as scratch:
        deduplicated = (
            hashed.dropna(subset="digest")
            .groupBy("digest", "space", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        items = scratch.materialize(
            scratch.materialize(deduplicated).withColumn(
                "item", monotonically_increasing_id()
            )
        )
        candidates = scratch.materialize(
            _screened(_build_quantized_tiles(items, tile_cells), threshold, scratch)
        )
        link_counts = map_groups(
            candidates.join(items.drop("digest", "space"), "item"),
            _PAIR,
            partial(_verify_candidates, threshold),
            components.LINK_COUNTS_SCHEMA,
        )
        members = materialize(hashed.select("vec_id", "digest"))
        result = components.assign_components(
            members, items, scratch.materialize(link_counts), "vec_id"
        )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return result.select("vec_id", "n_links", "component_id", is_kept.alias("kept"))


class QuantizedVectors(NamedTuple):
    """Unit vectors approximated by ``scales * codes``, with their L2 quantization ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(normalized).max(axis=1, keepdims=True) / 127
        codes = np.rint(normalized / scales).astype(np.int8)
        return cls(
            codes, scales.ravel(), np.linalg.norm(normalized - scales * codes, axis=1)
        )


def iter_candidate_pairs(
    left: QuantizedVectors, right: QuantizedVectors | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, block by block, the index pairs whose cosine similarity may reach ``threshold``.

    Rows are indexed through ``left`` and then ``right``, and the lower index comes first. If
    ``right`` is None, yields each candidate pair within ``left`` once.
    """
    if right:
        block_pairs = product(
            _iter_row_blocks(left, 0), _iter_row_blocks(right, len(left.codes))
        )
    else:
        block_pairs = combinations_with_replacement(_iter_row_blocks(left, 0), 2)
    for (rows, left_block), (columns, right_block) in block_pairs:
        left_idx, right_idx = _find_block_candidates(left_block, right_block, threshold)
        if left_block is right_block:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        if len(left_idx):
            yield np.minimum(rows[left_idx], columns[right_idx]), np.maximum(
                rows[left_idx], columns[right_idx]
            )


def _iter_row_blocks(
    tile: QuantizedVectors, row_offset: int
) -> Iterator[tuple[np.ndarray, QuantizedVectors]]:
    """Sort a tile's rows by scale and yield the row indices and vectors of each block."""
    # Sums of int8 products are exact in single precision while they stay below 2 ** 24.
    dtype = np.float32 if tile.codes.shape[1] * 127**2 < 2**24 else np.float64
    order = np.argsort(tile.scales)
    block_size = math.isqrt(_SQUARE_CELLS)
    for rows in np.split(order, range(block_size, len(order), block_size)):
        codes = tile.codes[rows].astype(dtype)
        yield row_offset + rows, QuantizedVectors(
            codes, tile.scales[rows], tile.errors[rows]
        )


def _find_block_candidates(
    left: QuantizedVectors, right: QuantizedVectors, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the candidate pairs between two blocks.

    Scales within a block are nearly equal, so a single upper bound on each row's largest dot
    product prunes most rows.
    """
    products = left.codes @ right.codes.T
    cutoffs = threshold - _SLACK - left.errors
    max_cosines = products.max(axis=1, initial=0) * left.scales * right.scales.max()
    rows = np.flatnonzero(
        max_cosines + (1 + left.errors) * right.errors.max() >= cutoffs
    )
    cosines = products[rows] * left.scales[rows, None] * right.scales
    bounds = cosines + (1 + left.errors[rows, None]) * right.errors
    left_idx, right_idx = np.nonzero(bounds >= cutoffs[rows, None])
    return rows[left_idx], right_idx


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix, scaled by powers of two so squares stay finite."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(rows), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _build_quantized_tiles(items: DataFrame, tile_cells: int) -> DataFrame:
    """Hash-partition the vectors of each ``space`` into quantized tiles, one row per tile."""
    tiles_for_parallelism = lit(
        _TILES_PER_CORE * items.sparkSession.sparkContext.defaultParallelism
    )
    tiles_for_memory = F.sum(size("embedding")) / tile_cells
    n_tiles = greatest(
        tiles_for_memory, least(count("*") / _MIN_TILE_ROWS, tiles_for_parallelism)
    )
    tile_counts = items.groupBy("space").agg(ceil(n_tiles).alias("tiles"))
    tiled_items = (
        SkewAwareLookup(tile_counts, ["space"])
        .join(items.select("space", "item", "embedding"), spread_by=["item"])
        .withColumn("tile", pmod(xxhash64("item"), "tiles"))
    )
    schema = """space long, tiles long, tile long, items array<long>,
        codes binary, scales array<double>, errors array<double>"""
    return map_groups(tiled_items, ["space", "tile"], _quantize_tile, schema)


def _screened(tiles: DataFrame, threshold: float, scratch: ScratchFolder) -> DataFrame:
    """Return the items that belong to a candidate pair, for each pair of tiles.

    The partition count is fixed because adaptive query execution sizes partitions by bytes, not by
    compute cost.
    """
    spark = tiles.sparkSession
    schema = "space long, low long, high long, tile long, item long"
    folder = SharedPath(spark, scratch.path("tiles")).absolute()
    tiles.write.parquet(folder, partitionBy=["space", "tile"])
    stored_tiles = spark.read.schema(tiles.schema).parquet(folder)
    if _in_arrow(folder):
        partitioned = stored_tiles.repartition(get_num_partitions(spark))
        return map_batches(
            partitioned, partial(_screen_tile_pairs, threshold, folder), schema
        )
    pairs = (
        stored_tiles.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .repartition(get_num_partitions(spark), *_PAIR)
    )
    return map_groups(pairs, _PAIR, partial(_screen_candidates, threshold), schema)


def _in_arrow(folder: str) -> tuple[fs.FileSystem, str] | None:
    """Resolve a Spark output folder to an Arrow filesystem and path, or None if inaccessible."""
    try:
        filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        return (
            (filesystem, path)
            if filesystem.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _screen_tile_pairs(
    threshold: float, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Screen each tile against itself and the next half of the other tiles, wrapping around."""
    filesystem, path = _in_arrow(folder)
    for tile in map(pa.table, iter_rows(batches)):
        space, tile_id, n_tiles = (
            tile[name][0].as_py() for name in ("space", "tile", "tiles")
        )
        yield _screen_candidates(threshold, tile)
        for offset in range(1, (n_tiles + (2 * tile_id < n_tiles) + 1) // 2):
            other_id = (tile_id + offset) % n_tiles
            partition_path = f"{path}/space={space}/tile={other_id}"
            partition = pq.read_table(
                partition_path,
                filesystem=filesystem,
                partitioning=None,
                use_threads=False,
            )
            other_tile = partition.append_column("space", [[space]]).append_column(
                "tile", [[other_id]]
            )
            other_tile = other_tile.select(tile.column_names).cast(tile.schema)
            yield _screen_candidates(threshold, pa.concat_tables([tile, other_tile]))


def _quantize_tile(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("item")
    codes, scales, errors = QuantizedVectors.of(_to_scaled_matrix(rows))
    return pa.table(
        {
            **{name: rows[name][:1] for name in ("space", "tiles", "tile")},
            "items": [rows["item"].to_numpy()],
            "codes": [codes.tobytes()],
            "scales": [scales],
            "errors": [errors],
        }
    )


def _screen_candidates(threshold: float, tiles: pa.Table) -> pa.Table:
    """Return the items that belong to a candidate pair between two tiles, or within one."""
    tiles = tiles.sort_by("tile")

    def deserialize_tile(index: int) -> QuantizedVectors:
        scales, errors = (
            tiles[name][index].values.to_numpy() for name in ("scales", "errors")
        )
        codes = np.frombuffer(tiles["codes"][index].as_buffer(), np.int8)
        return QuantizedVectors(codes.reshape(len(scales), -1), scales, errors)

    items = tiles["items"].combine_chunks()
    is_candidate = np.zeros(len(items.flatten()), bool)
    left = deserialize_tile(0)
    right = deserialize_tile(1) if len(tiles) > 1 else None
    for left_idx, right_idx in iter_candidate_pairs(left, right, threshold):
        is_candidate[left_idx] = is_candidate[right_idx] = True
    tile_idx = items.value_parent_indices().to_numpy()[is_candidate]
    return pa.table(
        {
            "space": tiles["space"].take(tile_idx),
            "low": tiles["tile"].take(np.zeros_like(tile_idx)),
            "high": tiles["tile"].take(np.full_like(tile_idx, len(tiles) - 1)),
            "tile": tiles["tile"].take(tile_idx),
            "item": items.flatten().filter(is_candidate),
        }
    )


def _verify_candidates(threshold: float, rows: pa.Table) -> pa.RecordBatch:
    """Verify one tile pair's candidates by recomputing cosine similarity in double precision."""
    rows = rows.sort_by("tile")
    n_low = int((rows["tile"].to_numpy() == rows["low"].to_numpy()).sum())
    vectors = _to_scaled_matrix(rows)
    norms = np.linalg.norm(vectors, axis=1)
    right = QuantizedVectors.of(vectors[n_low:]) if n_low < len(rows) else None
    accumulator = components.LinkAccumulator(rows)
    batch_size = max(1, _SQUARE_CELLS // vectors.shape[1])
    for left_candidates, right_candidates in iter_candidate_pairs(
        QuantizedVectors.of(vectors[:n_low]), right, threshold
    ):
        for start in range(0, len(left_candidates), batch_size):
            left_idx = left_candidates[start : start + batch_size]
            right_idx = right_candidates[start : start + batch_size]
            products = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
            is_link = products / (norms[left_idx] * norms[right_idx]) >= threshold
            accumulator.add(left_idx[is_link], right_idx[is_link])
    return accumulator.result()
