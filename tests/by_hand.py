"""Unoptimized single-machine reference implementations of the lifetime models, following the published formulas."""

import math

import numpy as np

_vectorized_lgamma = np.vectorize(math.lgamma, otypes=[float])


def extract_feature_arrays(features) -> tuple[np.ndarray, ...]:
    """Return frequency, recency (weeks), age (weeks) and mean order value arrays from an Arrow feature table."""
    columns = ("frequency", "recency_cltv_weekly", "t_weekly", "monetary_cltv_avg")
    return tuple(np.asarray(features[name], dtype=float) for name in columns)


def log_gamma(z) -> np.ndarray:
    unique_values, inverse_indices = np.unique(z, return_inverse=True)
    return _vectorized_lgamma(unique_values)[inverse_indices]


def purchase_ll(model, x, active, age, _) -> np.ndarray:
    r, alpha, a, b = model
    alive_term = -(r + x) * np.log(alpha + age)
    churned_term = np.where(
        x > 0,
        np.log(a / np.maximum(b + x - 1, b)) - (r + x) * np.log(alpha + active),
        -np.inf,
    )
    rate_term = log_gamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    dropout_term = (
        math.lgamma(a + b) + log_gamma(b + x) - math.lgamma(b) - log_gamma(a + b + x)
    )
    return rate_term + dropout_term + np.logaddexp(alive_term, churned_term)


def spend_ll(model, x, _active, _age, m) -> np.ndarray:
    p, q, v = model
    gamma_terms = log_gamma(p * x + q) - log_gamma(p * x) - math.lgamma(q)
    return (
        gamma_terms
        + q * math.log(v)
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(v + x * m)
    )


def purchase_objective(model, rows, penalizer: float = 0.001) -> float:
    scaled_params = np.divide(model, [1, rows[2].max(), 1, 1])
    return penalizer * (scaled_params**2).sum() - purchase_ll(model, *rows).mean()


def spend_objective(model, rows, penalizer: float = 0.01) -> float:
    return penalizer * np.square(model).sum() - spend_ll(model, *rows).mean()


def fit_purchases(rows, penalizer: float = 0.001) -> np.ndarray:
    return _minimise(
        lambda model: purchase_objective(model, rows, penalizer), [1, 20, 1, 1]
    )


def fit_spend(rows, penalizer: float = 0.01) -> np.ndarray:
    return _minimise(lambda model: spend_objective(model, rows, penalizer), [1, 1, 1])


def alive(model, x, active, age) -> np.ndarray:
    r, alpha, a, b = model
    with np.errstate(over="ignore"):
        return 1 / (
            1
            + (x > 0)
            * a
            / np.maximum(b + x - 1, b)
            * ((alpha + age) / (alpha + active)) ** (r + x)
        )


def expected_purchases(model, x, active, age, weeks: float) -> np.ndarray:
    """Compute from first principles: sum over n of P(n purchase opportunities) * E[purchases before dropout | n]."""
    r, alpha, a, b = model
    z = weeks / (alpha + age + weeks)
    log_prob = (r + x) * np.log1p(-z)
    survival_prob = np.ones_like(z)
    conditional_purchases = np.zeros_like(z)
    total = np.zeros_like(z)
    for n in range(int(np.max((3 * (r + x) * z + 60) / (1 - z)))):
        log_prob = log_prob + np.log((r + x + n) / (n + 1) * z)
        conditional_purchases += survival_prob
        survival_prob *= (b + x + n) / (a + b + x + n)
        total += np.exp(log_prob) * conditional_purchases
    return alive(model, x, active, age) * total


def compute_predictions(
    purchase_model, spend_model, rows, months: int = 6
) -> dict[str, np.ndarray]:
    x, active, age, m = rows
    p, q, v = spend_model
    order_value = p * (v + x * m) / (p * x + q - 1)
    cumulative_purchases = [
        0,
        *(
            expected_purchases(purchase_model, x, active, age, 4.345 * i)
            for i in range(1, months + 1)
        ),
    ]
    return {
        "exp_sales_3_month": expected_purchases(purchase_model, x, active, age, 12),
        "exp_sales_6_month": expected_purchases(purchase_model, x, active, age, 24),
        "exp_average_value": order_value,
        "cltv": sum(
            order_value
            * (cumulative_purchases[i] - cumulative_purchases[i - 1])
            / 1.01**i
            for i in range(1, months + 1)
        ),
    }


def quantile_bins(values, n_bins: int) -> np.ndarray:
    n_smaller = np.searchsorted(np.sort(values), values)
    return np.maximum(1, -(-n_bins * n_smaller // max(len(values) - 1, 1)))


def _minimise(objective, initial_params) -> np.ndarray:
    """Minimise with Nelder-Mead in log space. It is derivative-free, so it is independent of the library's optimizer."""

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        return objective(np.exp(point)), point

    initial_point = np.log(initial_params)
    simplex = [
        evaluate(initial_point + offset) for offset in (0, *np.eye(len(initial_params)))
    ]
    for _ in range(3000):
        simplex.sort(key=lambda vertex: vertex[0])
        best, worst = simplex[0], simplex[-1]
        if worst[0] - best[0] < 1e-13:
            break
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        reflected = evaluate(2 * centroid - worst[1])
        if reflected[0] < best[0]:
            simplex[-1] = min(
                reflected,
                evaluate(3 * centroid - 2 * worst[1]),
                key=lambda vertex: vertex[0],
            )
        elif reflected[0] < simplex[-2][0]:
            simplex[-1] = reflected
        elif (contracted := evaluate((centroid + worst[1]) / 2))[0] < worst[0]:
            simplex[-1] = contracted
        else:
            simplex = [evaluate((best[1] + point) / 2) for _, point in simplex]
    return np.exp(simplex[0][1])
