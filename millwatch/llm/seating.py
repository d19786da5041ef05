"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

With the rest of the model held fixed, the c customers of a dish occupy t tables with probability
proportional to S(c, t) * rate^t. S is the generalised Stirling number for the discount, which sums
over all seating arrangements with t tables (Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney", 2006). A single sample therefore updates all customers of a dish at once.
"""

from itertools import pairwise

import numpy as np

from millwatch.llm.arrays import run_offsets

MAX_TABULATED_CUSTOMERS = 128

_CELLS_PER_BATCH = 2**20
_BISECTION_STEPS = 32


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a lookup table of log S(c, t), indexed by c and t, up to `max_customers`."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, max_customers):
        t = np.arange(1, c + 1)
        log_stirling[c + 1, t] = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t + 1] = np.logaddexp(
            log_stirling[c + 1, t + 1], log_stirling[c, t]
        )
    return log_stirling


def _estimate_table_count_mode(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the most likely table count using the saddle-point approximation of S.

    S(c, t + 1) / S(c, t) is close to f(z) / (discount * t), where f(z) = 1 - (1 - z)^discount and
    z f'(z) / f(z) = c / t. The mode is found by bisection on log(1 - z).
    """
    low = np.full(len(customers), -200.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        f_z = -np.expm1(discount * middle)
        tables_per_customer = (
            f_z * np.exp((1 - discount) * middle) / (-np.expm1(middle) * discount)
        )
        tables = 1 + rates * f_z / discount
        is_overestimate = tables > customers * tables_per_customer
        low = np.where(is_overestimate, middle, low)
        high = np.where(is_overestimate, high, middle)
    return np.minimum(tables, customers)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish.

    Sampling is exact up to `MAX_TABULATED_CUSTOMERS`. Larger counts use a binomial approximation
    around the mode, so the cost stays constant even for billions of customers.
    """
    tables = np.ones(len(customers), np.int64)
    log_stirling = log_stirling_numbers(discount, MAX_TABULATED_CUSTOMERS)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    batch_ids = np.cumsum(customers[exact_idx]) // _CELLS_PER_BATCH
    for start, stop in pairwise(run_offsets(customers[exact_idx], batch_ids)):
        dishes = exact_idx[start:stop]
        n_customers = customers[exact_idx[start]]
        candidates = np.arange(1, n_customers + 1)[:, None]
        log_weights = log_stirling[n_customers, candidates] + candidates * np.log(
            rates[dishes]
        )
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] += (cum_weights < rng.random(len(dishes)) * cum_weights[-1]).sum(
            axis=0
        )

    approx_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    extra_tables = (
        _estimate_table_count_mode(customers[approx_idx], rates[approx_idx], discount)
        - 1
    )
    tables[approx_idx] += rng.binomial(
        customers[approx_idx] - 1, extra_tables / (customers[approx_idx] - 1)
    )
    return tables
