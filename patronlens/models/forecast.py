"""Column expressions that score each row of a feature table with the fitted models.

Closed-form results are native Spark expressions. Spark has no built-in for the hypergeometric series or the gamma
function, so these run as vectorised Arrow UDFs. The series is more than ten times slower as an interpreted
higher-order expression.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.models.fitting import history_columns
from patronlens.models.histories import Histories
from patronlens.models.purchase import PurchaseModel
from patronlens.models.spend import SpendModel


class Models(NamedTuple):
    purchase: PurchaseModel
    spend: SpendModel


class Horizon(NamedTuple):
    """Forecast horizon and monthly discount rate for customer lifetime value."""

    months: int = 6
    monthly_discount: float = 0.01
    weeks_per_month: float = 4.345

    def schedule(self) -> dict[float, float]:
        """Return ``{weeks: weight}`` for converting cumulative month-end purchases into total discounted purchases."""
        if self.months < 1:
            raise ValueError("the horizon must be at least one month")
        discount_factors = [
            (1 + self.monthly_discount) ** -month for month in range(1, self.months + 1)
        ]
        monthly_weights = enumerate(
            np.subtract(discount_factors, [*discount_factors[1:], 0]).tolist(), start=1
        )
        return {
            month * self.weeks_per_month: weight
            for month, weight in monthly_weights
            if weight
        }


def alive_probability(model: Sequence[float | Column]) -> Column:
    """Return the probability that the customer is still active, which is 1 if they have no repeat purchases."""
    r, alpha, a, b = model
    orders = F.col("frequency")
    inactivity_factor = F.pow(
        (F.col("t_weekly") + alpha) / (F.col("recency_cltv_weekly") + alpha), orders + r
    )
    return F.when(
        orders > 0, 1 / (1 + a / (orders - 1 + b) * inactivity_factor)
    ).otherwise(1.0)


def expected_order_value(model: Sequence[float | Column]) -> Column:
    """Return the customer's mean order value shrunk toward the population mean, or null if it has no finite mean."""
    p, q, v = model
    orders = F.col("frequency")
    denominator = orders * p + q - 1
    return F.when(
        denominator > 0, (orders * F.col("monetary_cltv_avg") + v) * p / denominator
    )


def purchases_if_alive(
    requests: Sequence[tuple[PurchaseModel, Mapping[float, float]]],
) -> Column:
    """Return an array with one weighted sum of expected purchases per request (a model and ``{weeks: weight}``).

    Multiply by :func:`alive_probability` to get the forecast. Each (model, weeks) pair is cached across requests.
    """

    @F.arrow_udf("array<double>")
    def purchases_if_alive(orders: pa.Array, age: pa.Array) -> pa.Array:
        unique_pairs, inverse_indices = np.unique(
            np.asarray(orders) + 1j * np.asarray(age), return_inverse=True
        )
        orders = unique_pairs.real.copy()
        age = unique_pairs.imag.copy()
        sums = np.zeros((len(requests), len(unique_pairs)))
        cache = {}
        for total, (model, schedule) in zip(sums, requests):
            for weeks, weight in schedule.items():
                if (model, weeks) not in cache:
                    cache[model, weeks] = model.purchases_if_alive(orders, age, weeks)
                total += weight * cache[model, weeks]
        values = sums.T[inverse_indices].ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(requests), dtype=np.int32), values
        )

    return purchases_if_alive("frequency", "t_weekly")


def log_likelihood(model: PurchaseModel | SpendModel) -> Column:
    """Return each row's log-likelihood under the model. It stays finite where the likelihood would underflow."""

    @F.arrow_udf("double")
    def log_likelihood(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(dict(zip(Histories.COLUMNS, columns)))
        return pa.array(model.log_likelihood(Histories(batch)))

    return log_likelihood(*history_columns())
