"""Gamma-Gamma model: each customer's order values vary around a customer-specific mean."""

from typing import NamedTuple

import numpy as np

from patronlens.models.histories import Histories, log_gamma


class SpendModel(NamedTuple):
    """Order values follow Gamma(p, rate), and the customers' rates follow Gamma(q, v)."""

    p: float
    q: float
    v: float

    @staticmethod
    def units(max_age: float) -> np.ndarray:
        """Return the per-parameter divisors for the penalty: all 1, since no parameter has a time unit."""
        return np.ones(3)

    def log_likelihood(self, histories: Histories) -> np.ndarray:
        p, q, v = self
        total_spend = histories.orders * histories.value
        gamma_terms = (
            log_gamma(p * histories.counts + q)
            - log_gamma(p * histories.counts)
            - log_gamma(q)
        )
        spend_terms = p * histories.orders * np.log1p(v / total_spend) + q * np.log1p(
            total_spend / v
        )
        return (
            gamma_terms[0][histories.count_of_row]
            - spend_terms
            - np.log(histories.value)
        )

    def derivatives(self, histories: Histories) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of the weighted sum of the log-likelihoods."""
        p, q, v = self
        weight = histories.weight
        orders = histories.orders
        counts = histories.counts
        total_spend = orders * histories.value
        shape = p * orders + q
        inv_scale = 1 / (v + total_spend)
        lgamma_shape = log_gamma(p * counts + q)
        log_ratio_p = lgamma_shape - log_gamma(p * counts)
        log_ratio_q = lgamma_shape - log_gamma(q)

        gradient = [
            histories.count_weight @ (counts * log_ratio_p[1])
            - weight @ (orders * np.log1p(v / total_spend)),
            histories.count_weight @ log_ratio_q[1]
            - weight @ np.log1p(total_spend / v),
            weight @ (q / v - shape * inv_scale),
        ]
        hess_p_q = histories.count_weight @ (counts * lgamma_shape[2])
        hess_p_v = -weight @ (orders * inv_scale)
        hess_q_v = weight @ (1 / v - inv_scale)
        hessian = [
            [histories.count_weight @ (counts**2 * log_ratio_p[2]), hess_p_q, hess_p_v],
            [hess_p_q, histories.count_weight @ log_ratio_q[2], hess_q_v],
            [hess_p_v, hess_q_v, weight @ (shape * inv_scale**2 - q / v**2)],
        ]
        return np.array(gradient), np.array(hessian)
