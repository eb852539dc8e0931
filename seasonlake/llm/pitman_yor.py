"""Gibbs sampling step for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. With table
sizes marginalised out, the c customers of one dish occupy t tables with probability proportional
to S(c, t) x^t, where S is the generalised Stirling number for the discount (Buntine and Hutter,
2012). The *table weight* x is the dish's parent probability times a per-restaurant auxiliary gamma
variable. Given the weights, all dishes in all restaurants are independent and resampled at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Maximum customer count for exact sampling. Larger counts use an asymptotic approximation.
MAX_EXACT_CUSTOMERS = 256
# Below this success probability, a binomial is treated as indistinguishable from a Poisson.
_POISSON_APPROX_THRESHOLD = 1e-4


@dataclass(frozen=True)
class PitmanYorParams:
    """The discount and concentration shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.concentration <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and concentration be positive"
            )

    def parent_mass(self, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised weight of backing off to the parent, given the table count."""
        return self.concentration + self.discount * tables

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised weight of seating a new customer at a dish's existing tables."""
        return customers - self.discount * tables

    def draw_openness(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's gamma factor of the table weight, given its table count."""
        return self.discount * rng.standard_gamma(
            self.parent_mass(tables) / self.discount
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
        max_exact_customers: int | None = MAX_EXACT_CUSTOMERS,
    ) -> np.ndarray:
        """Resample the table count of each dish.

        Sampling is exact up to ``max_exact_customers`` customers, or for any count if that is None.
        """
        tables = customers.astype(np.int64)
        weights = np.maximum(weights, np.finfo(np.float32).tiny, dtype=np.float64)
        exact_limit = int(min(tables.max(initial=1), max_exact_customers or np.inf))
        capped_counts = np.minimum(tables, exact_limit + 1).astype(
            np.min_scalar_type(exact_limit + 1)
        )
        order = np.argsort(capped_counts, kind="stable")
        bounds = np.searchsorted(capped_counts[order], np.arange(2, exact_limit + 2))
        for (start, stop), log_stirling in zip(
            pairwise(bounds), self._log_stirling(), strict=False
        ):
            if len(dishes := order[start:stop]):
                logits = (
                    np.outer(np.arange(len(log_stirling)), np.log(weights[dishes]))
                    + log_stirling[:, None]
                )
                cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                tables[dishes] = 1 + (
                    cumulative < cumulative[-1] * rng.random(len(dishes))
                ).sum(axis=0)
        approx_dishes = order[bounds[-1] :]
        tables[approx_dishes] = 1 + self._draw_further(
            tables[approx_dishes] - 1, weights[approx_dishes], rng
        )
        return tables

    def _log_stirling(self) -> Iterator[np.ndarray]:
        """Yield rows of log S from c = 2, using S(c + 1, t) = S(c, t - 1) + (c - t d) S(c, t)."""
        row = np.zeros(1)
        while True:
            existing_table_term = row + np.log(
                len(row) - self.discount * np.arange(1, len(row) + 1)
            )
            yield (
                row := np.logaddexp(
                    np.append(-np.inf, row), np.append(existing_table_term, -np.inf)
                )
            )

    def _draw_further(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample tables beyond the first from a binomial with the saddle-point mean and variance.

        The saddle point y solves x (1 - y) y^(d - 1) = c and is found by bisection on log y.
        """
        one_minus_d = 1 - self.discount
        log_y = np.full(len(customers), -128.0)
        for step in 64 / 2.0 ** np.arange(40):
            is_below_root = np.log(
                -weights * np.expm1(log_y)
            ) - one_minus_d * log_y > np.log(customers)
            log_y += np.where(is_below_root, step, -step)
        y = np.exp(log_y)
        mean = -weights / self.discount * np.expm1(self.discount * log_y)
        success_prob = np.maximum(
            customers * y / ((y + one_minus_d * (1 - y)) * mean),
            _POISSON_APPROX_THRESHOLD,
        )
        trials = np.maximum(np.rint(mean / success_prob), np.ceil(mean)).astype(
            np.int64
        )
        return np.minimum(rng.binomial(trials, mean / trials), customers)
