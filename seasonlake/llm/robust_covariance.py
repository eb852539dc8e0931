"""Minimum covariance determinant (MCD) estimates for many groups at once, in built-in functions.

The MCD of a group is the mean and the covariance of that share of its vectors whose covariance has
the lowest determinant (Rousseeuw and Van Driessen, 1999). It is approached by concentration steps:
the vectors nearest to one estimate give the next, whose determinant is lower. Steps run from two
deterministic starts, the medians and the plain covariance, and the better end is reweighted.

A step is one aggregation. Moments are summed in narrow rings of distance before anything is
shuffled, and rings are then taken from the inside. The last one is taken in part, as if its vectors
were tied. So no group is sorted or gathered, and a group of any size leaves a task in a few
thousand rows at most.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    ceil,
    col,
    collect_list,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    log2,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from seasonlake.functions.frames import first_by, union_all
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.storage.scratch import ScratchFolder

# Squared distances that differ by a factor of two lie this many rings apart.
_BINS_PER_OCTAVE = 64
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
_ESTIMATE_COLUMNS = ["n", "mean", "precision", "log_det"]


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """The estimate rests on the tightest ``support`` of a group, so the rest may be anything.

    Components are to be given in units in which a difference of 1 does not matter, and 1 is added
    to each variance. That keeps a covariance invertible if most vectors agree in a component.
    A group's steps end when its log determinant falls by less than ``tolerance``, or after
    ``max_steps``. Reweighting then takes all vectors within the normal quantile ``inliers``.
    """

    support: float = 0.6
    inliers: float = 0.975
    tolerance: float = 0.01
    max_steps: int = 25

    def __post_init__(self):
        if (
            not 0.5 <= self.support < 1
            or not 0 < self.inliers < 1
            or self.max_steps < 1
        ):
            raise ValueError(
                "support lies in [0.5, 1), inliers in (0, 1), and max_steps from 1"
            )


def chi_square_cdf(value: float, dimensions: int) -> float:
    """The share of normal vectors whose squared distance is at most ``value``."""
    half, is_odd = value / 2, dimensions % 2
    powers = (step + is_odd / 2 for step in range(dimensions // 2))
    terms = sum(half**power / math.gamma(power + 1) for power in powers)
    return (math.erf(math.sqrt(half)) if is_odd else 1) - math.exp(-half) * terms


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The inverse of :func:`chi_square_share`, by bisection."""
    value = step = 50.0 + 5 * dimensions
    while (step := step / 2) > 1e-10:
        value += step if chi_square_cdf(value, dimensions) < share else -step
    return value


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of a row's ``vector`` under the estimate joined to it."""
    gaps = [col("vector")[index] - col("mean")[index] for index in range(dimensions)]
    return sum(
        col("precision")[one * dimensions + other]
        * gaps[one]
        * gaps[other]
        * (1 + (one < other))
        for one, other in combinations_with_replacement(range(dimensions), 2)
    )


def farthest(dimensions: int) -> Column:
    """The first component, from 0, whose row of the precision adds most to the squared distance."""
    gaps = zip_with("vector", "mean", lambda value, mean: value - mean)

    def part(gap: Column, row: Column) -> Column:
        weights = F.slice("precision", row * dimensions + 1, dimensions)
        terms = zip_with(weights, gaps, lambda weight, other: gap * weight * other)
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    parts = transform(gaps, part)
    return (array_position(parts, array_max(parts)) - 1).cast("int")


def build_estimate_lookup(
    estimates: DataFrame, dimensions: int, size: int | None = None
) -> SkewAwareLookup:
    """Estimates to join to vectors. Their cells, and not their number, decide on a broadcast."""
    size = estimates.count() if size is None else size
    return SkewAwareLookup(estimates, ["group"], size * dimensions**2)


def fit(
    vectors: DataFrame,
    dimensions: int,
    scratch: ScratchFolder,
    estimator: RobustCovarianceEstimator = RobustCovarianceEstimator(),
) -> DataFrame:
    """The size ``n``, ``mean``, ``precision`` and ``log_det`` of each ``group`` of ``vector``.

    The precision is the inverse of the covariance, row by row. Vectors must be finite, and should
    be stored, as each step reads them. Steps are written to ``scratch``, which the result needs.
    """
    moments = _Moments(dimensions)
    starts = _init_from_median(vectors, moments).unionByName(
        _init_from_mean(vectors, moments)
    )
    moving = scratch.materialize(starts.withColumn("log_det", lit(math.inf)))
    steps, count = [], moving.count()
    while not steps or (count and len(steps) < estimator.max_steps):
        joined = build_estimate_lookup(moving, dimensions, count).join(
            vectors, spread_by=["vector"]
        )
        steps.append(
            scratch.materialize(
                _run_concentration_step(joined, moments, estimator.support)
            )
        )
        moving = steps[-1].filter(col("fall") >= estimator.tolerance).drop("fall")
        count = moving.count()
    best = first_by(
        union_all(steps), ["group"], struct("log_det", "mean"), *_ESTIMATE_COLUMNS
    )
    return (
        build_estimate_lookup(scratch.materialize(best), dimensions)
        .join(vectors, spread_by=["vector"])
        .filter(
            squared_mahalanobis_distance(dimensions)
            <= chi_square_quantile(estimator.inliers, dimensions)
        )
        .groupBy("group", "n")
        .agg(*moments.sums())
        .transform(moments.estimates, ["group", "n"], estimator.inliers)
    )


class _Moments:
    """The sums from which a mean and a covariance follow, each named by the components in it."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._factors = [
            factors
            for degree in range(3)
            for factors in combinations_with_replacement(range(dimensions), degree)
        ]
        self.names = [self._name(factors) for factors in self._factors]

    @staticmethod
    def _name(factors: Sequence[int]) -> str:
        return "_".join(["sum", *map(str, sorted(factors))])

    def sums(self) -> list[Column]:
        return [
            F.sum(
                math.prod((col("vector")[at] for at in factors), start=lit(1.0))
            ).alias(name)
            for factors, name in zip(self._factors, self.names, strict=True)
        ]

    def estimates(
        self, sums: DataFrame, kept: Sequence[str], share: float = 1
    ) -> DataFrame:
        """From the sums over the nearest ``share`` of each group, widened for what was cut off."""
        size, widening = self.dimensions, 1.0
        if share < 1:
            widening = share / chi_square_cdf(
                chi_square_quantile(share, size), size + 2
            )

        def average(*factors: int) -> Column:
            return col(self._name(factors)) / col("sum")

        mean = array(*map(average, range(size)))
        products = array(*(average(*cell) for cell in product(range(size), repeat=2)))
        return self.inverted(
            sums.select(*kept, mean.alias("mean"), products.alias("cells")),
            lambda it, row, column: widening
            * (it - get("mean", row) * get("mean", column)),
        )

    def inverted(self, rows: DataFrame, covariance: Callable[..., Column]) -> DataFrame:
        """Replace ``cells`` by the ``precision`` and ``log_det`` of the covariance that they give.

        Gauss-Jordan elimination needs no row exchanges, because the matrix is positive definite.
        """
        size = self.dimensions

        def each_cell(matrix: Column, value: Callable[..., Column]) -> Column:
            return transform(
                matrix, lambda it, at: value(it, (at / size).cast("int"), at % size)
            )

        def eliminate(state: Column, step: Column) -> Column:
            matrix = state["precision"]
            pivot = matrix[step * size + step]

            def reduced(cell: Column, row: Column, column: Column) -> Column:
                across = matrix[row * size + step] * matrix[step * size + column]
                return (
                    when((row == step) & (column == step), 1 / pivot)
                    .when(row == step, cell / pivot)
                    .when(column == step, -cell / pivot)
                    .otherwise(cell - across / pivot)
                )

            return with_log_det(
                each_cell(matrix, reduced), state["log_det"] + log(pivot)
            )

        def with_log_det(matrix: Column, log_det: Column) -> Column:
            return struct(matrix.alias("precision"), log_det.alias("log_det"))

        def regularised(cell: Column, row: Column, column: Column) -> Column:
            return covariance(cell, row, column) + (row == column).cast("double")

        start = with_log_det(each_cell(col("cells"), regularised), lit(0.0))
        inverse = aggregate(lit(list(range(size))), start, eliminate)
        return rows.select("*", inline(array(inverse))).drop("cells")


def _init_from_mean(vectors: DataFrame, moments: _Moments) -> DataFrame:
    sums = vectors.groupBy("group").agg(F.count("*").alias("n"), *moments.sums())
    return moments.estimates(sums, ["group", "n"]).withColumn("start", lit("plain"))


def _init_from_median(vectors: DataFrame, moments: _Moments) -> DataFrame:
    """Each component's median and interquartile spread, from counts of its values in quarters."""
    quartiles = percentile("value", lit([0.25, 0.5, 0.75]), col("count")).alias(
        "quartiles"
    )
    components = sort_array(collect_list(struct("component", "quartiles")))["quartiles"]
    variances = transform(
        components, lambda it: F.pow((it[2] - it[0]) / _NORMAL_IQR, 2)
    )
    spreads = (
        vectors.select("group", posexplode("vector").alias("component", "value"))
        .groupBy("group", "component", (rint(4 * col("value")) / 4).alias("value"))
        .count()
        .repartition("group")
        .groupBy("group", "component")
        .agg(F.sum("count").alias("n"), quartiles)
        .groupBy("group", "n")
        .agg(
            transform(components, lambda it: it[1]).alias("mean"),
            flatten(array_repeat(variances, moments.dimensions)).alias("cells"),
        )
    )
    diagonal = moments.inverted(
        spreads, lambda it, row, column: it * (row == column).cast("int")
    )
    return diagonal.withColumn("start", lit("median"))


def _run_concentration_step(
    joined: DataFrame, moments: _Moments, support: float
) -> DataFrame:
    """The estimate of each group's nearest vectors, and the ``fall`` of its log determinant."""
    run = ["group", "start", "n", "before"]
    ring = floor(
        _BINS_PER_OCTAVE * log2(1 + squared_mahalanobis_distance(moments.dimensions))
    )
    inside = F.sum("sum").over(Window.partitionBy(run).orderBy("ring")) - col("sum")
    taken = least((ceil(support * col("n")) - inside) / col("sum"), lit(1.0))
    return (
        joined.withColumnRenamed("log_det", "before")
        .groupBy(*run, ring.alias("ring"))
        .agg(*moments.sums())
        .withColumn("taken", taken)
        .filter(col("taken") > 0)
        .groupBy(run)
        .agg(*(F.sum(col("taken") * col(name)).alias(name) for name in moments.names))
        .transform(moments.estimates, run, support)
        .select(
            "group",
            "start",
            *_ESTIMATE_COLUMNS,
            (col("before") - col("log_det")).alias("fall"),
        )
    )
