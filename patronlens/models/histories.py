"""The model input of a single Spark task, as NumPy arrays."""

import copy

import numpy as np
import pyarrow as pa


class Histories:
    """Purchase histories: order count, weeks from first to last order, age in weeks, mean order value and weight."""

    COLUMNS = ("orders", "active", "age", "value", "weight")

    def __init__(self, table: pa.Table | pa.RecordBatch):
        self.orders, self.active, self.age, self.value, self.weight = (
            table[name].to_numpy(zero_copy_only=False) for name in self.COLUMNS
        )
        # Gamma functions are expensive, and the models apply them only to order counts, which have low cardinality.
        self.counts, self.count_of_row = np.unique(self.orders, return_inverse=True)
        self.count_weight = np.bincount(self.count_of_row, self.weight)

    def weighted(self, weight: np.ndarray) -> "Histories":
        """Return a copy with the given weights, dropping rows whose weight is 0."""
        nonzero_idx = np.flatnonzero(weight)
        reweighted = copy.copy(self)
        for name in (*self.COLUMNS[:-1], "count_of_row"):
            setattr(reweighted, name, getattr(self, name)[nonzero_idx])
        reweighted.weight = weight[nonzero_idx]
        reweighted.count_weight = np.bincount(
            reweighted.count_of_row, reweighted.weight, len(self.counts)
        )
        return reweighted


def log_gamma(z: np.ndarray | float) -> np.ndarray:
    """Return ln Gamma(z) and its first two derivatives (digamma and trigamma) for positive z, as three rows.

    Spark has no gamma function. This evaluates Stirling's series at z + 12, where it is accurate to double
    precision, then shifts back to z with the recurrence Gamma(z + 1) = z Gamma(z).
    """
    z = np.atleast_1d(z)
    factors = z + np.arange(12.0)[:, None]
    shifted = z + 12
    w = 1 / shifted**2
    lgamma = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi)
    lgamma += (
        1 / 12 - w * (1 / 360 - w * (1 / 1260 - w * (1 / 1680 - w / 1188)))
    ) / shifted
    digamma = (
        np.log(shifted)
        - 0.5 / shifted
        - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w * (1 / 240 - w / 132))))
    )
    trigamma = (
        0.5 * w + (1 + w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w / 30)))) / shifted
    )
    return np.array(
        [
            lgamma - np.log(factors).sum(0),
            digamma - (1 / factors).sum(0),
            trigamma + (1 / factors**2).sum(0),
        ]
    )
