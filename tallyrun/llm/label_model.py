"""Combine the votes of noisy labelling rules into a probability, without labelled data.

Each rule votes ``GOOD`` or ``BAD`` on a row, or abstains. Rules are assumed to be conditionally
independent given the row's true class, each with its own distribution over the three outcomes
(Dawid and Skene, 1979). Expectation-maximisation estimates these from the agreement between rules.

Spark counts the occurrences of each vote pattern. These counts are sufficient statistics for the
fit, and there are at most ``3 ** MAX_RULES`` of them regardless of the number of rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12

# Prior probabilities of a rule voting BAD, ABSTAIN and GOOD on a bad row and on a good row. Rows
# can be bad for different reasons, so each rule detects only some of them.
_PRIOR_VOTE_PROBABILITIES = np.array([[0.45, 0.15, 0.40], [0.01, 0.09, 0.90]])
_CLASS_PRIORS = np.array([0.2, 0.8])
# Weight of the priors in the fit. This prevents label switching, even in a single-class corpus,
# and keeps a rule that rarely votes BAD from being ignored.
_PRIOR_WEIGHT = 0.1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a Dawid-Skene model, where class 0 is bad and class 1 is good.

    ``shares[class]`` holds the class probabilities, and ``chances[rule, class, vote - BAD]`` holds
    the conditional vote probabilities.
    """

    rules: tuple[str, ...]
    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, -1]
        incorrect = joint[:, 0, -1] + joint[:, 1, 0]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    def probability_good(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_likelihood_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_odds = F.lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule, weights in zip(self.rules, log_likelihood_ratios.tolist()):
            log_odds += F.get(F.lit(weights), _vote_to_index(votes[rule]))
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate each rule's vote probabilities from all rows. Null votes count as abstentions.

    If ``df`` is empty, the model falls back to the priors.
    """
    if not 1 <= len(votes) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    pattern = F.array(*map(_vote_to_index, votes.values())).alias("pattern")
    pattern_counts = sorted(df.groupBy(pattern).count().collect())
    class_probs = _CLASS_PRIORS
    vote_probs = np.tile(_PRIOR_VOTE_PROBABILITIES, (len(votes), 1, 1))
    if pattern_counts:
        patterns, counts = map(np.array, zip(*pattern_counts))
        class_probs, vote_probs = _run_em(
            np.eye(3)[patterns], counts / counts.sum(), class_probs, vote_probs
        )
    return LabelModel(tuple(votes), class_probs, vote_probs)


def _vote_to_index(vote: Column) -> Column:
    return F.coalesce(vote, F.lit(ABSTAIN)) - BAD


def _run_em(
    one_hot_votes: np.ndarray,
    frequencies: np.ndarray,
    class_probs: np.ndarray,
    vote_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the class and vote probabilities to ``one_hot_votes[pattern, rule, outcome]``."""
    prior_mass = _PRIOR_WEIGHT * _CLASS_PRIORS
    for _ in range(_MAX_ITERATIONS):
        joint = class_probs * np.exp(
            np.einsum("pro,rco->pc", one_hot_votes, np.log(vote_probs))
        )
        weighted_posteriors = (
            frequencies[:, None] * joint / joint.sum(axis=1, keepdims=True)
        )
        class_mass = weighted_posteriors.sum(axis=0) + prior_mass
        vote_mass = (
            np.einsum("pc,pro->rco", weighted_posteriors, one_hot_votes)
            + prior_mass[:, None] * _PRIOR_VOTE_PROBABILITIES
        )
        previous = vote_probs
        vote_probs = vote_mass / class_mass[:, None]
        class_probs = class_mass / class_mass.sum()
        if np.abs(vote_probs - previous).max() < _TOLERANCE:
            break
    return class_probs, vote_probs
