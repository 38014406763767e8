"""Estimate labeller accuracy from agreement between labellers alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from farecraft.llm.arrays import sigmoid

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9
# Pseudo-counts for a prior in which each labeller favours its own class. They matter only when the
# corpus has no evidence, such as when a labeller never fires or one class is absent.
_PRIOR_ROWS = 4.0
_PRIOR_RATE_IN_OWN_CLASS = 0.5
_PRIOR_RATE_IN_OTHER_CLASS = 0.01


@dataclass(frozen=True)
class LabelModel:
    """A model of labellers that each vote for one class or abstain, independently given the class.

    ``rates[c, j]`` is the probability that labeller ``j`` fires on a row of true class ``c``.
    """

    classes: np.ndarray
    share: float
    rates: np.ndarray
    converged: bool = False

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a boolean matrix of labeller votes."""
        log_likelihood = votes @ np.log(self.rates).T + ~votes @ np.log1p(-self.rates).T
        return sigmoid(
            log_likelihood[:, 1]
            - log_likelihood[:, 0]
            + np.log(self.share / (1 - self.share))
        )

    def accuracies(self) -> np.ndarray:
        """Return the probability that each labeller is correct when it fires."""
        joint_probs = self.rates * [[1 - self.share], [self.share]]
        return np.choose(self.classes, joint_probs) / joint_probs.sum(axis=0)


def fit_label_model(
    classes: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit vote patterns and their counts by expectation-maximisation, starting from majority vote."""
    is_own_class = np.array([classes == 0, classes == 1])
    pseudo_counts = _PRIOR_ROWS * np.where(
        is_own_class, _PRIOR_RATE_IN_OWN_CLASS, _PRIOR_RATE_IN_OTHER_CLASS
    )
    posterior = (votes @ classes + 0.01) / (votes.sum(axis=1) + 0.02)
    for _ in range(MAX_ITERATIONS):
        weights = np.array([1 - posterior, posterior]) * counts
        class_totals = weights.sum(axis=1, keepdims=True) + _PRIOR_ROWS
        model = LabelModel(
            classes,
            class_totals[1, 0] / class_totals.sum(),
            (weights @ votes + pseudo_counts) / class_totals,
        )
        posterior, previous_posterior = model.posterior(votes), posterior
        if np.abs(posterior - previous_posterior).max(initial=0) < TOLERANCE:
            return LabelModel(classes, model.share, model.rates, converged=True)
    return model
