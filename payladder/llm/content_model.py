"""A conditional random field over a page's DOM tree that classifies each node as content or boilerplate.

Each text block has a unary potential: a weighted sum of its features plus a weight for its element name. Each node
also has a pairwise potential, weighted by node kind, that rewards having the same label as its parent. A single link
among paragraphs is therefore kept as content, while a list of links outweighs its one edge to the article.
Sum-product message passing, with one upward and one downward pass, gives exact marginals. All weights are learned
from labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from payladder.llm.dom import NAME_BUCKETS, DomForest, NodeKind
from payladder.llm.page_features import text_features

_MAX_LOG_ODDS = 50.0
# With zero coupling between neighbours, unobserved elements would stay at even odds and no gradient could separate them.
_INITIAL_AGREEMENT = 1.0


class TrainingSample(NamedTuple):
    """Pages, their text features, and one label per text block: 1 content, -1 boilerplate or 0 unlabelled."""

    forest: DomForest
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, forest: DomForest, labels: Sequence[int]) -> TrainingSample:
        return cls(forest, _build_feature_matrix(forest), np.array(labels, int))


class ContentModel(NamedTuple):
    """CRF weights: content log-odds per feature and per element name, and a parent-agreement weight per node kind."""

    features: np.ndarray
    agreement: np.ndarray
    names: np.ndarray

    @classmethod
    def neutral(cls) -> ContentModel:
        """Return an untrained model that gives every text block a content probability of 0.5."""
        num_features = _build_feature_matrix(DomForest([""])).shape[1]
        return cls(
            np.zeros(num_features),
            np.full(len(NodeKind), _INITIAL_AGREEMENT),
            np.zeros(NAME_BUCKETS),
        )

    def fitted(
        self,
        samples: Sequence[TrainingSample],
        steps: int,
        l2_penalties: tuple = (0.001, 0.003, 0.02),
    ) -> ContentModel:
        """Return the model after ``steps`` iterations of AdaGrad with momentum on the log-likelihood of the labels.

        Samples are weighted equally, regardless of page count. ``l2_penalties`` sets the regularization strength
        for each of the three weight groups. Agreement weights are clipped at zero, so a node is never rewarded for
        differing from its parent.
        """
        model = self
        squared_grad_sums = [0.01] * len(self)
        velocities = [0.0] * len(self)
        for _ in range(steps):
            grads_by_group = zip(*map(model.gradient, samples), strict=True)
            for group, (sample_grads, weights, penalty) in enumerate(
                zip(grads_by_group, model, l2_penalties, strict=True)
            ):
                gradient = sum(sample_grads) - penalty * weights
                squared_grad_sums[group] += gradient**2
                velocities[group] = 0.85 * velocities[group] + 0.4 * gradient / np.sqrt(
                    squared_grad_sums[group]
                )
            features, agreement, names = map(np.add, model, velocities)
            model = ContentModel(features, np.maximum(agreement, 0), names)
        return model

    def marginals(self, forest: DomForest) -> np.ndarray:
        """Return the probability that each text block is content."""
        evidence = self._evidence(forest, _build_feature_matrix(forest))
        return sum_product(forest, evidence, self.agreement[forest.kind])[0][
            forest.leaves
        ]

    def gradient(self, sample: TrainingSample) -> list[np.ndarray]:
        """Return the mean log-likelihood gradient per page: expected counts given the labels minus those without."""
        forest, features, labels = sample
        evidence = self._evidence(forest, features)
        agreement = self.agreement[forest.kind]
        clamped_marginals = sum_product(
            forest, np.where(labels == 0, evidence, _MAX_LOG_ODDS * labels), agreement
        )
        node_grad, edge_grad = np.subtract(
            clamped_marginals, sum_product(forest, evidence, agreement)
        ) / len(forest.roots)
        node_grad = node_grad[forest.leaves]
        name_grad = np.bincount(
            forest.name[forest.parent[forest.leaves]], node_grad, NAME_BUCKETS
        )
        return [
            np.einsum("i,ij->j", node_grad, features),
            np.bincount(forest.kind, edge_grad, len(NodeKind)),
            name_grad,
        ]

    def _evidence(self, forest: DomForest, features: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,j->i", features, self.features)
            + self.names[forest.name[forest.parent[forest.leaves]]]
        )


def sum_product(
    forest: DomForest, evidence: np.ndarray, agreement: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, the probability that it is content and the probability that it agrees with its parent.

    ``evidence`` holds the unary log-odds of each text block, and ``agreement`` the log-potential of each node's edge
    to its parent. The variables are binary, so each message is a scalar, also passed as log-odds.
    """
    subtree_log_odds, upward_messages, agreement_probs = np.zeros(
        (3, len(forest.parent))
    )
    subtree_log_odds[forest.leaves] = evidence
    for level in reversed(forest.levels):
        upward_messages[level] = _compute_message(
            subtree_log_odds[level], agreement[level]
        )
        np.add.at(subtree_log_odds, forest.parent[level], upward_messages[level])
    belief = subtree_log_odds.copy()
    for level in forest.levels:
        outside_log_odds = belief[forest.parent[level]] - upward_messages[level]
        belief[level] += _compute_message(outside_log_odds, agreement[level])
        log_odds = (
            agreement[level]
            + np.logaddexp(0, outside_log_odds + subtree_log_odds[level])
            - np.logaddexp(outside_log_odds, subtree_log_odds[level])
        )
        agreement_probs[level] = _sigmoid(log_odds)
    return _sigmoid(belief), agreement_probs


def _build_feature_matrix(forest: DomForest) -> np.ndarray:
    return np.column_stack(
        [values[forest.leaves] for values in text_features(forest).values()]
    )


def _compute_message(log_odds: np.ndarray, agreement: np.ndarray) -> np.ndarray:
    return np.logaddexp(log_odds + agreement, 0) - np.logaddexp(log_odds, agreement)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
