"""Weak-supervision label model that estimates rule accuracies from their agreement, without ground-truth labels.

Each document has a latent label, good or bad, and the rules' votes are conditionally independent given that label
(Dawid and Skene, 1979). The likelihood depends only on the count of each vote pattern, so expectation-maximisation
(EM) runs on those counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# Prior pseudocounts for each rule, keyed by whether the vote is correct (1), incorrect (-1) or an abstention (0).
# They bias the model towards trusting the rules on a tiny corpus and are negligible on a large one.
_VOTE_PSEUDOCOUNTS = {1: 4.0, 0: 1.0, -1: 1.0}
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters. `behaviour[rule][label][vote]` is the rule's P(vote | true label)."""

    good_share: float
    behaviour: list[dict[int, dict[int, float]]]

    def accuracies(self) -> list[float]:
        """Return each rule's probability of being correct when it does not abstain."""
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return [
            sum(prior * rule[label][label] for label, prior in class_priors.items())
            / sum(
                prior * (1 - rule[label][ABSTAIN])
                for label, prior in class_priors.items()
            )
            for rule in self.behaviour
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_ratios = [
            lit([*weights.values()])[votes[i] - BAD]
            for i, weights in enumerate(self._weights())
        ]
        return 0.5 + 0.5 * tanh(sum(log_ratios, lit(self._prior_log_odds())) / 2)

    def posteriors(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        weights = self._weights()
        prior = self._prior_log_odds()
        return [
            0.5 + 0.5 * math.tanh(sum(map(dict.get, weights, votes), prior) / 2)
            for votes in patterns
        ]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        return [
            {vote: math.log(rule[GOOD][vote] / rule[BAD][vote]) for vote in VOTES}
            for rule in self.behaviour
        ]


def fit(pattern_counts: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
    """Run EM until the posteriors converge, initially labelling a document good if no rule votes it bad."""
    patterns = sorted(pattern_counts)
    counts = [pattern_counts[votes] for votes in patterns]
    posteriors = [float(BAD not in votes) for votes in patterns]
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(patterns, counts, posteriors, n_rules)
        previous, posteriors = posteriors, model.posteriors(patterns)
        if all(
            abs(new - old) < _TOLERANCE
            for new, old in zip(posteriors, previous, strict=True)
        ):
            break
    return model


def _maximization_step(
    patterns: list[tuple[int, ...]],
    counts: list[int],
    posteriors: list[float],
    n_rules: int,
) -> LabelModel:
    expected_counts = [
        {
            label: {vote: _VOTE_PSEUDOCOUNTS[vote * label] for vote in VOTES}
            for label in (GOOD, BAD)
        }
        for _ in range(n_rules)
    ]
    for votes, count, posterior in zip(patterns, counts, posteriors, strict=True):
        for rule_counts, vote in zip(expected_counts, votes, strict=True):
            rule_counts[GOOD][vote] += count * posterior
            rule_counts[BAD][vote] += count * (1 - posterior)
    vote_probs = [
        {label: _shares(vote_counts) for label, vote_counts in rule_counts.items()}
        for rule_counts in expected_counts
    ]
    return LabelModel(
        (math.sumprod(counts, posteriors) + 1) / (sum(counts) + 2), vote_probs
    )


def _shares(counts: dict[int, float]) -> dict[int, float]:
    return {key: count / sum(counts.values()) for key, count in counts.items()}
