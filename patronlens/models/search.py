"""Newton optimizer that computes the next trial parameters from the likelihood sums of one pass over the data."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from patronlens.models.histories import Histories
from patronlens.models.purchase import PurchaseModel
from patronlens.models.spend import SpendModel

_TOLERANCE = 5e-5
_MAX_STEP_SIZE = 2.0
_DIVERGENCE_LIMIT = 100.0


class Objective(NamedTuple):
    """Minimise -mean(log-likelihood) + penalizer * sum(parameter ** 2) over one family of models."""

    family: type[PurchaseModel] | type[SpendModel]
    penalizer: float


class FitResult(NamedTuple):
    """A model and its goodness-of-fit metrics on the rows it was evaluated on."""

    model: PurchaseModel | SpendModel
    n_rows: int
    mean_ll: float
    objective: float
    converged: bool


def likelihood_sums(
    model: PurchaseModel | SpendModel, histories: Histories
) -> np.ndarray:
    """Return total weight, log-likelihood, gradient and Hessian as one vector, additive across partitions."""
    with np.errstate(all="ignore"):
        gradient, hessian = model.derivatives(histories)
        return np.r_[
            histories.weight.sum(),
            histories.weight @ model.log_likelihood(histories),
            gradient,
            hessian.ravel(),
        ]


class Search:
    """Newton's method on the logarithms of the parameters, which keeps them positive.

    The caller evaluates ``model`` and passes the sums to ``advance``, so many searches can share one pass.
    """

    def __init__(self, objective: Objective, max_age: float, start: Sequence[float]):
        self._family = objective.family
        self._penalty = objective.penalizer / objective.family.units(max_age) ** 2
        self._point = np.log(start)
        self._step = np.zeros(len(start))
        self.best: FitResult | None = None
        self.finished = False

    @property
    def model(self) -> PurchaseModel | SpendModel:
        return self._family(*np.exp(self._point + self._step).tolist())

    def state(self) -> list[float]:
        """Serialize the search state to a list of floats that can be stored in a table between passes."""
        best_fit = [*self.best.model, *self.best[1:]] if self.best else []
        return [
            float(value)
            for value in (self.finished, *self._point, *self._step, *best_fit)
        ]

    @classmethod
    def resumed(
        cls, objective: Objective, max_age: float, state: Sequence[float]
    ) -> "Search":
        size = len(objective.family._fields)
        [finished], point, step, params, metrics = np.split(
            np.array(state), [1, 1 + size, 1 + 2 * size, 1 + 3 * size]
        )
        search = cls(objective, max_age, np.exp(point))
        search.finished, search._point, search._step = bool(finished), point, step
        if len(params):
            n_rows, mean_ll, loss, converged = metrics.tolist()
            search.best = FitResult(
                objective.family(*params.tolist()),
                round(n_rows),
                mean_ll,
                loss,
                bool(converged),
            )
        return search

    def advance(self, sums: np.ndarray) -> None:
        theta = np.array(self.model)
        size = len(self._point)
        means = sums / sums[0]
        loss = float(self._penalty @ theta**2 - means[1])
        candidate = FitResult(
            self.model, round(sums[0]), float(means[1]), loss, converged=False
        )
        self.best = self.best or candidate
        if not (np.isfinite(sums).all() and loss <= self.best.objective + 1e-12):
            self._step /= 2
            self.finished = np.abs(self._step).max() < 1e-9
            return

        gradient = theta * (2 * self._penalty * theta - means[2 : 2 + size])
        hessian = np.diag(2 * self._penalty) - means[2 + size :].reshape(size, size)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.outer(theta, theta) * hessian + np.diag(gradient)
        )
        # Using absolute eigenvalues gives a descent direction even where the objective is not convex.
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-14)
        )
        self._point = self._point + self._step
        self._step = step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)

        # A parameter may also drift toward 0 or infinity with negligible improvement, e.g. when there is no dropout.
        drifting = (step * self._point > 0) & (abs(gradient @ step) < 1e-10)
        converged = bool(
            ((np.abs(step) < _TOLERANCE) | drifting).all()
            or abs(gradient @ step) < 1e-15
        )
        self.best = candidate._replace(converged=converged)
        # If most customers placed all their orders on one day, the likelihood is unbounded as alpha approaches 0.
        self.finished = converged or np.abs(self._point).max() > _DIVERGENCE_LIMIT
