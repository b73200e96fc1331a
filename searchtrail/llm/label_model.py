"""A generative model of noisy, correlated labeling functions (LFs).

Based on Ratner et al., "Data Programming", 2016. The probability that an LF fires depends on a
latent class and on at most one other LF. These dependencies form a Chow-Liu forest, so correlated
LFs aren't counted as independent evidence. Expectation maximization learns the forest and the
probabilities from the count of each vote pattern, a table whose size doesn't grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 100

# Prune weaker dependencies: without labels, they could absorb the signal of the latent class.
_MIN_CORRELATION = 0.3

# Pseudo-counts that keep every probability away from 0 and 1.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LabelModel:
    prior: np.ndarray
    """P(class), for the classes 0 and 1."""
    pairs: np.ndarray
    """Joint probabilities P(LF i = a, LF j = b | class), indexed by class, i, a, j and b."""
    parents: np.ndarray
    """The parent of each LF in the dependency forest. An independent LF is its own parent."""

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(class 1) for each row of votes, where a vote of 1 means that the LF fired."""
        lf_ids = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.pairs[:, lf_ids, votes, self.parents, parent_votes]
        parent_probs = np.where(
            lf_ids == self.parents, 1, self._singles()[:, self.parents, parent_votes]
        )
        log_joint = np.log(self.prior)[:, None] + np.log(
            joint_probs / parent_probs
        ).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self, lf_classes: np.ndarray) -> np.ndarray:
        """Return the probability that each LF votes for the correct class, given that it fires."""
        fire_probs = self.prior[:, None] * self._singles()[:, :, 1]
        return np.choose(lf_classes, fire_probs) / fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of the LFs, conditioned on the class."""
        fire_rates = self._singles()[:, :, 1]
        class_covariances = (
            self.pairs[:, :, 1, :, 1] - fire_rates[:, :, None] * fire_rates[:, None, :]
        )
        covariance = np.tensordot(self.prior, class_covariances, 1)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def _singles(self) -> np.ndarray:
        return np.einsum("ciaia->cia", self.pairs)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, lf_classes: np.ndarray
) -> LabelModel:
    """Fit a label model to the rows of ``votes``, weighted by ``counts``.

    ``labels`` holds each row's class, or NaN if unlabeled; all rows may be unlabeled.
    ``lf_classes`` holds the class that each LF votes for. The fit is initialized by majority vote.
    """
    positive_votes = votes @ lf_classes
    total_votes = votes.sum(axis=1)
    posterior = (positive_votes + _SMOOTHING) / (total_votes + 2 * _SMOOTHING)
    for _ in range(_ITERATIONS):
        posterior = np.where(np.isnan(labels), posterior, labels)
        model = _estimate_model(votes, np.array([1 - posterior, posterior]) * counts)
        posterior = model.posterior(votes)
    return model


def _estimate_model(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the maximum-likelihood model from each row's per-class document counts (M-step)."""
    num_lfs = votes.shape[1]
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * num_lfs)
    pseudo_counts = np.kron(1 - np.eye(num_lfs), np.ones((2, 2))) + 2 * np.eye(
        2 * num_lfs
    )
    class_totals = weights.sum(axis=1) + 4 * _SMOOTHING
    joint_counts = (
        one_hot.T * weights[:, None, :]
    ) @ one_hot + _SMOOTHING * pseudo_counts
    joint_probs = (joint_counts / class_totals[:, None, None]).reshape(
        2, num_lfs, 2, num_lfs, 2
    )

    prior = class_totals / class_totals.sum()
    marginals = np.einsum("ciaia->cia", joint_probs)
    lift = joint_probs / np.einsum("cia,cjb->ciajb", marginals, marginals)
    mutual_info = np.einsum(
        "c,ciajb->ij", prior, joint_probs * np.log(np.where(joint_probs > 0, lift, 1))
    )
    tree = LabelModel(prior, joint_probs, _build_max_spanning_tree(mutual_info))
    lf_ids = np.arange(num_lfs)
    is_correlated = abs(tree.correlations()[lf_ids, tree.parents]) >= _MIN_CORRELATION
    return LabelModel(prior, joint_probs, np.where(is_correlated, tree.parents, lf_ids))


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
