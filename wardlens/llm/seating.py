"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorised over dishes.

Predictions depend on the seating arrangement only through per-dish table counts, so only those are sampled.
With the discount fixed at 1/2, the weight of seating ``c`` customers at ``t`` tables has the closed form
``(2c - t - 1)! / ((t - 1)! (c - t)! 4^(c - t))``, making the cost of a step independent of the customer count.
"""

import math

import numpy as np

DISCOUNT = 0.5
# Candidate strength (concentration) values for each level of the hierarchy, with a uniform prior.
STRENGTH_GRID = 2.0 ** np.arange(-2, 20, 0.5)
# Each step reduces the dependence on the initial state by a factor of about six.
RESAMPLING_STEPS = 3


def sample_auxiliary_variables(
    rng: np.random.Generator, strength: float, total_tables: np.ndarray
) -> np.ndarray:
    """Sample one auxiliary variable per restaurant that makes its per-dish seatings conditionally independent."""
    return DISCOUNT * rng.gamma(strength / DISCOUNT + total_tables)


def sample_table_counts(
    rng: np.random.Generator, customers: np.ndarray, table_weight: np.ndarray
) -> np.ndarray:
    """Sample table counts for dishes with at least one customer.

    ``table_weight`` is the restaurant's auxiliary variable times the dish's parent probability. The probability of
    ``t`` tables is proportional to the seating weight times ``table_weight ** t``. Conditioned on a gamma variable
    that replaces the factorial in the numerator, each customer after the first opens a table independently.
    """
    tables = 1 + np.floor(
        2 * (np.sqrt(table_weight * (table_weight + customers - 1)) - table_weight)
    ).astype(np.int64)
    for _ in range(RESAMPLING_STEPS):
        tables = 1 + rng.binomial(
            customers - 1,
            4 * table_weight / (4 * table_weight + rng.gamma(2 * customers - tables)),
        )
    return tables


def strength_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each ``STRENGTH_GRID`` value from restaurant totals. Additive over restaurants."""
    return _sum_log_rising_factorials(
        STRENGTH_GRID / DISCOUNT, tables
    ) - _sum_log_rising_factorials(STRENGTH_GRID, customers)


def sample_strength(rng: np.random.Generator, log_likelihood: np.ndarray) -> float:
    """Sample a strength from the posterior over ``STRENGTH_GRID``."""
    return float(
        STRENGTH_GRID[(log_likelihood + rng.gumbel(size=len(STRENGTH_GRID))).argmax()]
    )


def existing_table_probability(
    customers: np.ndarray,
    tables: np.ndarray,
    total_customers: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Return the probability that the next customer joins one of a dish's existing tables."""
    return (customers - DISCOUNT * tables) / (strength + total_customers)


def new_table_probability(
    total_customers: np.ndarray, total_tables: np.ndarray, strength: float
) -> np.ndarray:
    """Return the probability that the next customer opens a table, with its dish drawn from the parent restaurant."""
    return (strength + DISCOUNT * total_tables) / (strength + total_customers)


def _sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    lengths, counts = np.unique(lengths, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (log_gamma(bases[:, None] + lengths) - log_gamma(bases)[:, None]) @ counts
