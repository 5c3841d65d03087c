"""A skip-chain conditional random field (Sutton and McCallum, 2004): loopy belief propagation and training.

Each node is a token that takes one label, where 0 is the background. Chain edges connect adjacent tokens, skip edges
connect distant mentions of the same entity, and each edge type has one table of pairwise weights. Together the two
types form cycles. Arrays over nodes or edges have one row per label.

Cycles can amplify weak evidence into high confidence, so any word repeated often enough would be labelled a name.
To prevent this, a gating classifier runs first: messages are passed only in connected components where at least one
node is positive on its own features. All other components, nearly all of a corpus, keep the background label.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from patronlens.llm.batches import find_run_starts

_MAX_SWEEPS = 200
_CONVERGENCE_TOLERANCE = 1e-3
_TRAINING_SWEEPS = 3
_GATE_STEPS, _FIELD_STEPS = 100, 40
_L2_PENALTY = 0.2
_MAX_LOG_ODDS = 30
# Adam's learning rate, and its decay rate for both the first and second moment estimates.
_STEP, _DECAY = 0.5, 0.8


@dataclass(frozen=True)
class Graph:
    """A CRF graph. ``features`` holds feature indices, with one row per template and one column per node.

    ``edges`` holds the head and tail nodes for each edge type. The edges of one type form paths, and are listed
    path by path from one end to the other.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]

    def components(self) -> np.ndarray:
        """Return each node's component id: the smallest node index in its connected component."""
        component_ids = np.arange(self.features.shape[1])
        id_sum = None
        while id_sum != (id_sum := component_ids.sum()):
            for heads, tails in self.edges:
                path_ids = np.cumsum(heads != np.roll(tails, 1)) - 1
                min_ids = np.minimum.reduceat(
                    np.minimum(component_ids[heads], component_ids[tails]),
                    find_run_starts(path_ids),
                )
                component_ids[heads] = component_ids[tails] = min_ids[path_ids]
        return component_ids

    def part(self, mask: np.ndarray) -> "Graph":
        """Return the subgraph of the nodes selected by ``mask``. No edge may connect them to an unselected node."""
        new_indices = np.cumsum(mask) - 1
        edges = tuple(
            (new_indices[heads[mask[heads]]], new_indices[tails[mask[heads]]])
            for heads, tails in self.edges
        )
        return Graph(self.features[:, mask], edges)


@dataclass(frozen=True)
class Weights:
    """Model weights: ``gate`` is indexed by feature, ``unary`` by (label, feature), ``pairwise`` by (edge type, label, label)."""

    gate: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray


def decode(graph: Graph, weights: Weights, min_evidence: float) -> np.ndarray:
    """Return each node's most probable label, or 0 if no gate probability in its component reaches ``min_evidence``."""
    components = graph.components()
    active = np.isin(
        components, components[_gate_probabilities(graph, weights.gate) >= min_evidence]
    )
    labels = np.zeros(len(active), int)
    labels[active] = compute_marginals(
        graph.part(active), weights.unary, weights.pairwise
    ).argmax(axis=0)
    return labels


def compute_marginals(
    graph: Graph, unary: np.ndarray, pairwise: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each node. The result is exact where the graph is acyclic."""
    return _run_belief_propagation(
        graph, _local_beliefs(graph, unary), np.exp(pairwise), _MAX_SWEEPS
    )[0]


def fit(graph: Graph, labels: np.ndarray, n_features: int, n_labels: int) -> Weights:
    """Fit the gate on all connected components, and the CRF on those that contain a non-background label."""
    components = graph.components()
    in_labelled_component = np.isin(components, components[labels > 0])
    gate = _fit_gate(graph, components, in_labelled_component, n_features)
    return Weights(
        gate,
        *_fit_crf(
            graph.part(in_labelled_component),
            labels[in_labelled_component],
            n_features,
            n_labels,
        ),
    )


def _fit_gate(
    graph: Graph,
    components: np.ndarray,
    in_labelled_component: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit a noisy-OR logistic regression: a component is labelled if at least one of its nodes is positive."""

    def gradient(gate: np.ndarray) -> np.ndarray:
        node_probs = _gate_probabilities(graph, gate)
        component_probs = -np.expm1(
            np.bincount(components, np.log1p(-node_probs))[components]
        )
        errors = node_probs * (in_labelled_component / component_probs - 1)
        return np.bincount(
            graph.features.ravel(), np.tile(errors, len(graph.features)), n_features
        )

    return _maximise_with_adam(gradient, n_features, _GATE_STEPS)


def _fit_crf(
    graph: Graph, labels: np.ndarray, n_features: int, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the conditional likelihood, approximating the exact marginals with beliefs."""
    one_hot = np.eye(n_labels)[:, labels]
    observed_pairs = np.stack(
        [one_hot[:, heads] @ one_hot[:, tails].T for heads, tails in graph.edges]
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[observed_pairs.size :].reshape(n_labels, -1), params[
            : observed_pairs.size
        ].reshape(observed_pairs.shape)

    def gradient(params: np.ndarray) -> np.ndarray:
        unary, pairwise = unpack(params)
        beliefs, cavity_beliefs = _run_belief_propagation(
            graph, _local_beliefs(graph, unary), np.exp(pairwise), _TRAINING_SWEEPS
        )
        errors = np.tile(one_hot - beliefs, len(graph.features))
        unary_grads = [
            np.bincount(graph.features.ravel(), error, n_features) for error in errors
        ]
        expected_pairs = [
            _expected_pair_counts(*endpoints, potential)
            for endpoints, potential in zip(cavity_beliefs, np.exp(pairwise))
        ]
        return np.concatenate([(observed_pairs - expected_pairs).ravel(), *unary_grads])

    return unpack(
        _maximise_with_adam(
            gradient, observed_pairs.size + n_labels * n_features, _FIELD_STEPS
        )
    )


def _maximise_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], n_weights: int, n_steps: int
) -> np.ndarray:
    """Maximise an L2-regularised log-likelihood using Adam with a linearly decaying learning rate."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(n_steps):
        grad = gradient(weights) - _L2_PENALTY * weights
        first_moment += (1 - _DECAY) * (grad - first_moment)
        second_moment += (1 - _DECAY) * (grad**2 - second_moment)
        weights += (
            _STEP
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return weights


def _gate_probabilities(graph: Graph, gate: np.ndarray) -> np.ndarray:
    return 1 / (
        1
        + np.exp(-gate[graph.features].sum(axis=0).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )


def _local_beliefs(graph: Graph, unary: np.ndarray) -> np.ndarray:
    scores = sum(unary.take(template, axis=1) for template in graph.features)
    return _normalise_columns(np.exp(scores - scores.max(axis=0)))


def _run_belief_propagation(
    graph: Graph, local_beliefs: np.ndarray, potentials: np.ndarray, max_sweeps: int
) -> tuple[np.ndarray, list]:
    """Run sum-product until the messages converge, for at most ``max_sweeps``.

    Return the node beliefs and the cavity beliefs: those at both endpoints of each edge, excluding that edge's message.
    """
    beliefs, messages = local_beliefs, [(1.0, 1.0)] * len(potentials)
    for _ in range(max_sweeps):
        cavity_beliefs = [
            (
                beliefs.take(heads, axis=1) / to_heads,
                beliefs.take(tails, axis=1) / to_tails,
            )
            for (heads, tails), (to_heads, to_tails) in zip(graph.edges, messages)
        ]
        prev_messages = messages
        messages = [
            (
                _normalise_columns(potential @ tail_beliefs),
                _normalise_columns(potential.T @ head_beliefs),
            )
            for (head_beliefs, tail_beliefs), potential in zip(
                cavity_beliefs, potentials
            )
        ]
        beliefs = local_beliefs.copy()
        for (heads, tails), (to_heads, to_tails) in zip(graph.edges, messages):
            for label, row in enumerate(beliefs):
                row[heads] *= to_heads[label]
                row[tails] *= to_tails[label]
        deltas = (
            np.abs(new - old).max(initial=0)
            for pair in zip(messages, prev_messages)
            for new, old in zip(*pair)
        )
        if all(delta < _CONVERGENCE_TOLERANCE for delta in deltas):
            break
    return _normalise_columns(beliefs), cavity_beliefs


def _expected_pair_counts(
    head_beliefs: np.ndarray, tail_beliefs: np.ndarray, potential: np.ndarray
) -> np.ndarray:
    """Return the expected number of edges with each pair of labels."""
    normalisers = (potential.T @ head_beliefs * tail_beliefs).sum(axis=0)
    return potential * (head_beliefs / normalisers @ tail_beliefs.T)


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(axis=0)
