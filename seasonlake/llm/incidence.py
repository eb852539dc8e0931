"""Row construction and block multiplication for the document-by-n-gram incidence matrix."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from seasonlake.llm import arrays

# An odd multiplier for the rolling hash: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Approximate cost of one non-zero term in a sparse product, relative to one cell in a dense product.
_DENSE_ADVANTAGE = 256
# Maximum number of dense cells or sparse terms held in memory at once.
_STEP_CELLS = 1 << 21


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    A shorter text produces a single hash of all its words, and a text without words produces none.
    """
    word_hashes, word_counts = arrays.hash_words(texts)
    # Zero-pad each text to complete a short text's only shingle and to separate adjacent texts.
    offsets = arrays.lengths_to_offsets(word_counts + shingle_words - 1)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _MULTIPLIER
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    spans = zip(offsets.tolist(), shingle_counts.tolist(), strict=False)
    return [
        _sorted_unique(shingles[start : start + count].view(np.int64))
        for start, count in spans
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return values[np.append(True, ~is_duplicate)] if is_duplicate.any() else values


def compute_intersection_sizes(
    sets: pa.ListArray, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    This is the product of two row blocks of the incidence matrix, accumulated over column chunks.
    Columns present in many rows use dense multiplication, and the rest use sparse multiplication.
    """
    elements, columns = arrays.distinct(sets.flatten().to_numpy())
    sizes = sets.value_lengths().to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    left_block, right_block = (
        _ColumnMajorBlock(
            sizes[rows],
            columns[offsets[rows.start] : offsets[rows.stop]],
            len(elements),
        )
        for rows in (left, right)
    )
    overlaps = np.zeros((left_block.height, right_block.height), np.int64)
    term_counts = left_block.counts * right_block.counts
    is_dense = term_counts * _DENSE_ADVANTAGE >= overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    chunk_size = max(1, _STEP_CELLS // max(overlaps.shape))
    for chunk in (
        dense_cols[start : start + chunk_size]
        for start in range(0, len(dense_cols), chunk_size)
    ):
        overlaps += (left_block.dense(chunk) @ right_block.dense(chunk).T).astype(
            np.int32
        )

    sparse_cols = np.flatnonzero(~is_dense & (term_counts > 0))
    chunk_ids = np.cumsum(term_counts[sparse_cols]) // _STEP_CELLS
    for start, stop in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-2))
    ):
        chunk = sparse_cols[start:stop]
        right_cols = np.repeat(chunk, left_block.counts[chunk])
        left_rows = np.repeat(left_block.rows_of(chunk), right_block.counts[right_cols])
        np.add.at(
            overlaps.ravel(),
            left_rows * right_block.height + right_block.rows_of(right_cols),
            1,
        )
    return overlaps


class _ColumnMajorBlock:
    """A block of rows stored in compressed sparse column (CSC) format."""

    def __init__(self, row_sizes: np.ndarray, columns: np.ndarray, num_columns: int):
        self.height = len(row_sizes)
        self.counts = np.bincount(columns, minlength=num_columns)
        self._starts = arrays.lengths_to_offsets(self.counts)
        self._rows = arrays.lengths_to_parent_indices(row_sizes)[
            np.argsort(columns)
        ].astype(np.int64)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[
            arrays.concat_ranges(self._starts[columns], self.counts[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows_of(columns),
            arrays.lengths_to_parent_indices(self.counts[columns]),
        ] = 1
        return matrix
