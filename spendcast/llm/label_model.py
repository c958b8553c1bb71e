"""Estimate the accuracy of labeling rules from their agreement alone, using expectation-maximization (EM).

Implements the two-class Dawid-Skene (1979) model: votes are conditionally independent given the document's class,
and each rule has separate accuracies on good and bad documents. Abstentions provide no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

VotePattern = tuple[int, ...]

# Priors, and their strength as a document pseudocount. They break the symmetry between the good and bad classes
# and prevent a corpus with no bad documents from being split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 20

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the proportion of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero weight."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when every rule abstains."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule, weight in enumerate(self.weights()):
            log_odds += (
                F.when(votes[rule] == GOOD, weight[GOOD])
                .when(votes[rule] == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[VotePattern, int], num_rules: int
) -> LabelModel:
    """Fit the model from document counts per vote pattern, which are its sufficient statistics."""
    sorted_counts = sorted(pattern_counts.items())
    model = _m_step([], num_rules)
    for _ in range(_MAX_ITERATIONS):
        prev_model, model = model, _m_step(_e_step(model, sorted_counts), num_rules)
        if (
            max(
                abs(old - new)
                for old, new in zip(
                    _flatten_parameters(prev_model),
                    _flatten_parameters(model),
                    strict=True,
                )
            )
            < _TOLERANCE
        ):
            break
    return model


def _e_step(
    model: LabelModel, pattern_counts: Sequence[tuple[VotePattern, int]]
) -> list[tuple[VotePattern, float, float]]:
    """Return each vote pattern with its expected counts of good and bad documents."""
    weights = model.weights()
    prior = model.prior_log_odds()
    expected_counts = []
    for pattern, count in pattern_counts:
        log_odds = prior + sum(
            weight[vote] for weight, vote in zip(weights, pattern, strict=True)
        )
        good = count / (1 + math.exp(-log_odds))
        expected_counts.append((pattern, good, count - good))
    return expected_counts


def _m_step(
    expected_counts: Sequence[tuple[VotePattern, float, float]], num_rules: int
) -> LabelModel:
    votes_on_good = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(num_rules)]
    votes_on_bad = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(num_rules)]
    for pattern, good, bad in expected_counts:
        for rule, vote in enumerate(pattern):
            votes_on_good[rule][vote] += good
            votes_on_bad[rule][vote] += bad
    return LabelModel(
        _smoothed_proportion(
            sum(good for _, good, _ in expected_counts),
            sum(bad for _, _, bad in expected_counts),
            _PRIOR_GOOD_SHARE,
        ),
        [
            _smoothed_proportion(votes[GOOD], votes[BAD], _PRIOR_ACCURACY_ON_GOOD)
            for votes in votes_on_good
        ],
        [
            _smoothed_proportion(votes[BAD], votes[GOOD], _PRIOR_ACCURACY_ON_BAD)
            for votes in votes_on_bad
        ],
    )


def _smoothed_proportion(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )


def _flatten_parameters(model: LabelModel) -> list[float]:
    return [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
