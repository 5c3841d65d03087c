"""BG/NBD model: each customer purchases at a constant individual rate and may churn after any purchase."""

from itertools import count
from typing import NamedTuple

import numpy as np

from patronlens.models.histories import Histories, log_gamma

# When the first 2F1 argument is below this, the transformed series alternates and suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = -16


class PurchaseModel(NamedTuple):
    """Weekly purchase rates follow Gamma(r, alpha), and dropout probabilities follow Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float

    @staticmethod
    def units(max_age: float) -> np.ndarray:
        """Return the per-parameter divisors that make the penalty independent of the time unit."""
        return np.array([1, max_age, 1, 1])

    def log_likelihood(self, histories: Histories) -> np.ndarray:
        r, alpha, _, _ = self
        rising_r, rising_b, rising_ab = self._rising(histories.counts)
        ll_alive = (rising_r + rising_b - rising_ab)[0][
            histories.count_of_row
        ] + r * np.log(alpha)
        ll_alive -= (r + histories.orders) * np.log(alpha + histories.age)
        return ll_alive + np.logaddexp(0, self._log_odds_gone(histories))

    def derivatives(self, histories: Histories) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of the weighted sum of the log-likelihoods."""
        r, alpha, a, b = self
        weight = histories.weight
        shape = r + histories.orders
        inv_age = 1 / (alpha + histories.age)
        inv_active = 1 / (alpha + histories.active)
        inv_b = 1 / (b + np.maximum(histories.orders - 1, 0))
        rising_r, rising_b, rising_ab = (
            terms @ histories.count_weight for terms in self._rising(histories.counts)
        )

        p_churned = np.exp(-np.logaddexp(0, -self._log_odds_gone(histories)))
        churn_weight = weight * p_churned
        log_odds_grad = np.array(
            [
                np.log(inv_active / inv_age),
                shape * (inv_age - inv_active),
                np.full_like(shape, 1 / a),
                -inv_b,
            ]
        )
        gradient = log_odds_grad @ churn_weight + [
            rising_r[1] + weight @ np.log(alpha * inv_age),
            weight @ (r / alpha - shape * inv_age),
            -rising_ab[1],
            rising_b[1] - rising_ab[1],
        ]
        hess_r_alpha = weight @ (1 / alpha - inv_age) + churn_weight @ (
            inv_age - inv_active
        )
        hess_alpha_alpha = weight @ (shape * inv_age**2 - r / alpha**2)
        hess_alpha_alpha += churn_weight @ (shape * (inv_active**2 - inv_age**2))
        hessian = (
            log_odds_grad * (churn_weight * (1 - p_churned))
        ) @ log_odds_grad.T + [
            [rising_r[2], hess_r_alpha, 0, 0],
            [hess_r_alpha, hess_alpha_alpha, 0, 0],
            [0, 0, -rising_ab[2] - churn_weight.sum() / a**2, -rising_ab[2]],
            [0, 0, -rising_ab[2], rising_b[2] - rising_ab[2] + churn_weight @ inv_b**2],
        ]
        return gradient, hessian

    def purchases_if_alive(
        self, orders: np.ndarray, age: np.ndarray, weeks: float
    ) -> np.ndarray:
        """Return the expected purchases over the next ``weeks``, conditional on the customer not having churned.

        Applies Euler's transformation of 2F1 to the published formula so that its terms do not grow with the
        order count, and cancels the factor 1 / (a - 1) to remove the singularity at a = 1.
        """
        r, alpha, a, b = self
        u = a + b - 1 - r
        c = a + b + orders - 1
        z = weeks / (alpha + age + weeks)
        if u < _CANCELLATION_THRESHOLD:
            return self._purchases_by_counting(orders, z)
        log1m_z = -np.log1p(weeks / (alpha + age))
        leading_term = -log1m_z if a == 1 else -np.expm1((a - 1) * log1m_z) / (a - 1)
        return c * leading_term - np.exp((a - 1) * log1m_z) * _hypergeometric_tail(
            u, a, c, z
        )

    def _purchases_by_counting(self, orders: np.ndarray, z: np.ndarray) -> np.ndarray:
        """Sum P(n purchase opportunities) times the expected purchases before dropout, over all n.

        Slower than the transformed series, but numerically stable because all terms are positive.
        """
        r, _, a, b = self
        log_prob = (r + orders) * np.log1p(-z)
        survival_prob = 1.0
        expected_purchases = 0.0
        total = 0.0
        for n in count():
            ratio = (r + orders + n) / (n + 1) * z
            log_prob = log_prob + np.log(ratio)
            expected_purchases = expected_purchases + survival_prob
            survival_prob = survival_prob * (b + orders + n) / (a + b + orders + n)
            term = np.exp(log_prob) * expected_purchases
            total = total + term
            if not ((ratio >= 1) | (term > 1e-17 * total)).any():
                return total

    def _rising(self, counts: np.ndarray) -> list[np.ndarray]:
        return [
            log_gamma(base + counts) - log_gamma(base)
            for base in (self.r, self.b, self.a + self.b)
        ]

    def _log_odds_gone(self, histories: Histories) -> np.ndarray:
        r, alpha, a, b = self
        inactivity = (r + histories.orders) * np.log(
            (alpha + histories.age) / (alpha + histories.active)
        )
        return np.where(
            histories.orders > 0,
            np.log(a / (b + np.maximum(histories.orders - 1, 0))) + inactivity,
            -np.inf,
        )


def _hypergeometric_tail(
    u: float, a: float, c: np.ndarray, z: np.ndarray
) -> np.ndarray:
    """Compute c / (a - 1) * (2F1(u, a - 1; c; z) - 1), summing each row's series until that row converges."""
    result = np.empty_like(z)
    row_idx, term, total, block_start = np.arange(len(z)), u * z, u * z, 1
    while len(row_idx):
        for j in range(block_start, block_start + 6):
            term *= z * ((u + j) * (a + j - 1) / (j + 1)) / (c + j)
            total += term
        block_start += 6
        result[row_idx] = total
        unconverged = np.flatnonzero(np.abs(term) > 1e-16 * (1 - z) * np.abs(total))
        row_idx, term, total, c, z = (
            values[unconverged] for values in (row_idx, term, total, c, z)
        )
    return result
