"""Bitmap filter that prunes most dissimilar pairs in a set similarity join (Sandes et al., 2020).

Each element toggles one bit, so the Hamming distance between two bitmaps is a lower bound on the
size of the sets' symmetric difference. For a matching pair, that difference is limited to a fraction
of the combined set sizes. A bitmap uses two to four bits per element, versus 64 for the set itself.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa


def bitmap_of(hashes: np.ndarray) -> bytes:
    """Build a set's bitmap. Its width is a power of two, so it can be XOR-folded to a smaller one."""
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    return np.packbits(
        np.bincount((hashes >> 24) & (width - 1), minlength=width) & 1
    ).tobytes()


def compute_candidate_mask(
    bitmaps: pa.BinaryArray, sizes: np.ndarray, n_left: int, threshold: Fraction
) -> np.ndarray:
    """Flag the sets that may match a set on the other side. The first ``n_left`` are the left side."""
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    widths = np.array(list(map(len, words)))
    is_left = np.arange(len(words)) < n_left
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    is_candidate = np.zeros(len(words), bool)
    # Compare each pair at the narrower of its two widths.
    for width in np.unique(widths):
        max_size = (
            sizes[widths == width].max() * threshold.denominator // threshold.numerator
        )
        is_eligible = (widths >= width) & (sizes <= max_size)
        left, right = np.flatnonzero(is_eligible & is_left), np.flatnonzero(
            is_eligible & ~is_left
        )
        if not len(right):
            continue
        right_bitmaps = np.column_stack(
            [_xor_fold_bitmap(words[row], width) for row in right]
        )
        right_sizes = sizes[right]
        is_native_width = widths[right] == width
        for row in left:
            diff_bits = np.bitwise_count(
                right_bitmaps ^ _xor_fold_bitmap(words[row], width)[:, None]
            )
            min_diff = np.maximum(
                diff_bits.sum(axis=0, dtype=np.int64), abs(right_sizes - sizes[row])
            )
            allowed_diff = (
                (right_sizes + sizes[row])
                * max_diff_ratio.numerator
                // max_diff_ratio.denominator
            )
            may_match = (min_diff <= allowed_diff) & (
                is_native_width | (widths[row] == width)
            )
            is_candidate[row] |= may_match.any()
            is_candidate[right[may_match]] = True
    return is_candidate


def _xor_fold_bitmap(words: np.ndarray, width: int) -> np.ndarray:
    return (
        words
        if len(words) == width
        else np.bitwise_xor.reduce(words.reshape(-1, width))
    )
