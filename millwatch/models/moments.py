"""Means and covariances of bounded columns, from sums that support partial aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from millwatch.functions.literals import number
from millwatch.operators.frames import aggregate


def compute_moment_sums(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the row count (`size`), column `sums` and sums of pairwise `products` per key."""
    values = [f"double({name})" for name in columns]
    products = (f"sum({a} * {b})" for a, b in combinations_with_replacement(values, 2))
    return aggregate(
        df,
        keys,
        size="count(*)",
        sums=f"array({', '.join(f'sum({value})' for value in values)})",
        products=f"array({', '.join(products)})",
    )


def compute_mean_and_scatter(
    count: int, sums: Sequence[float], products: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and scatter matrix (the summed outer products of the deviations)."""
    mean = np.asarray(sums) / count
    upper = np.zeros((len(mean), len(mean)))
    upper[np.triu_indices(len(mean))] = products
    return mean, upper + np.triu(upper, 1).T - count * np.outer(mean, mean)


def linear_combination_sql(
    intercept: float, weights: Sequence[float], columns: Sequence[str]
) -> str:
    """Build SQL for the intercept plus the weighted sum of the columns."""
    terms = (
        f"{number(weight)} * {name}"
        for weight, name in zip(weights, columns, strict=True)
    )
    return f"({' + '.join([number(intercept), *terms])})"
