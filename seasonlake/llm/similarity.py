"""Similarity thresholds and set-size bounds for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import floor


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of word n-grams (n = ``words``) meet the Jaccard ``threshold``.

    A block holds about ``block_rows`` rows or ``block_entries`` n-grams, whichever limit is reached
    first. These limits bound memory per task and do not affect the result.
    """

    threshold: float = 0.75
    words: int = 5
    block_rows: int = 1_500
    block_entries: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and words at least 1"
            )

    @property
    def exact(self) -> Fraction:
        """The threshold as a fraction; also the minimum containment of a set in any match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def of_mean_size(self) -> Fraction:
        """The equivalent Dice threshold: the required overlap as a fraction of mean set size."""
        return 2 * self.exact / (1 + self.exact)


def meets_ratio_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Return whether ``count`` is at least ``min_ratio`` of ``total``, using integer arithmetic."""
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def max_unshared_elements(size: Column, min_overlap_ratio: Fraction) -> Column:
    """Return how many of ``size`` elements can be unshared while meeting ``min_overlap_ratio``."""
    unshared_ratio = 1 - min_overlap_ratio
    return floor(size * unshared_ratio.numerator / unshared_ratio.denominator)
