"""Quality filtering by weak supervision (Dawid and Skene 1979; Ratner et al. 2016).

Each rule is a labelling function that votes for a text, against it, or abstains. Expectation-
maximisation (EM) estimates each rule's vote distribution on good and bad text without labelled
data, and the votes are weighted accordingly. Unlike a filter that requires all rules to pass, this
prevents a single unreliable rule from rejecting a text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal

AGAINST, ABSTAIN, FOR = range(3)
# Only distinct vote combinations are collected to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 13

# Pseudocounts for each vote on bad and good text. The prior assumes a rule is better than chance.
_PRIOR_VOTE_COUNTS = np.array([[2.0, 2.0, 0.5], [0.5, 2.0, 2.0]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class Rule(NamedTuple):
    """SQL predicates for voting against or for a text. ``against`` takes precedence."""

    against: str
    support: str = "false"

    def vote(self) -> Column:
        """Return a column of ``AGAINST``, ``FOR`` or ``ABSTAIN``. Null predicates are treated as false."""
        return (
            F.when(F.expr(self.against), AGAINST)
            .when(F.expr(self.support), FOR)
            .otherwise(ABSTAIN)
        )


# Heuristics over the ``text_signals`` columns, based on Rae et al. (2021).
RULES = {
    "length": Rule("n_words < 20"),
    "word_length": Rule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "letterless_words": Rule("n_letterless_words > 0.2 * n_words"),
    "shouting": Rule("n_capital_words > 0.5 * n_words"),
    "repeated_lines": Rule("n_dup_lines > 0.03 * n_words"),
    "repeated_windows": Rule("n_repeat_words > 0.3 * n_words"),
    "echoes": Rule("n_echo_words > 0.2 * n_words"),
    "variety": Rule(
        "n_distinct_words < 2 * sqrt(n_words)", "n_distinct_words > 0.6 * n_words"
    ),
    "prose": Rule(
        "n_plain_words < 0.7 * n_words",
        "n_plain_words > 0.85 * n_words AND n_echo_words < 0.1 * n_words",
    ),
    "sentences": Rule(
        "n_words > 100 * (n_sentence_ends + 1) OR n_words < 2 * n_sentence_ends",
        "n_sentence_ends > 0 AND n_words BETWEEN 5 * n_sentence_ends AND 30 * n_sentence_ends",
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``shares[label]`` (0 = bad, 1 = good) and vote likelihoods ``chances[rule, label, vote]``."""

    rules: Mapping[str, Rule]
    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame, rules: Mapping[str, Rule] = RULES) -> LabelModel:
        """Fit the model to the votes on every row using EM. Duplicate rows are each counted.

        Texts with no ``AGAINST`` vote are treated as good during training. This makes the classes
        identifiable and prevents a clean corpus from being split in two. Empty input returns the prior.
        """
        if not 1 <= len(rules) <= MAX_RULES:
            raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
        votes_df = signals.select(
            *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules.values()))
        )
        pattern_counts = votes_df.groupBy(*votes_df.columns).count().toArrow()
        *votes, counts = pattern_counts.sort_by(
            [(name, "ascending") for name in votes_df.columns]
        ).columns
        votes, counts = (
            np.array([column.to_numpy() for column in votes]),
            counts.to_numpy(),
        )

        n_against = (votes == AGAINST).sum(axis=0)
        p_good = np.where(
            n_against, 1 / (1 + np.exp(n_against - (votes == FOR).sum(axis=0))), 1.0
        )
        for _ in range(_MAX_ITERATIONS):
            model = cls._of_weights(
                rules, votes, counts * np.array([1 - p_good, p_good])
            )
            prev_p_good = p_good
            log_ratio = np.take_along_axis(model._vote_weights(), votes, axis=1).sum(
                axis=0
            )
            p_good = np.where(
                n_against, 1 / (1 + np.exp(-model._prior_weight() - log_ratio)), 1.0
            )
            if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
                break
        return model

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        coverage = joint[:, :, [AGAINST, FOR]].sum(axis=(1, 2))
        return dict(zip(self.rules, (correct / coverage).tolist()))

    def transform(self, signals: DataFrame) -> DataFrame:
        """Add ``p_good``, the posterior probability that a row's text is good."""
        rule_weights = zip(self.rules.values(), self._vote_weights().tolist())
        log_ratio = sum(
            F.get(array_literal(weights, "double"), rule.vote())
            for rule, weights in rule_weights
        )
        return signals.withColumn(
            "p_good", 1 / (1 + F.exp(-self._prior_weight() - log_ratio))
        )

    @classmethod
    def _of_weights(
        cls, rules: Mapping[str, Rule], votes: np.ndarray, weights: np.ndarray
    ) -> LabelModel:
        """Estimate the model from the expected bad and good counts of each vote combination (M-step)."""
        vote_counts = _PRIOR_VOTE_COUNTS + [
            [np.bincount(rule_votes, w, 3) for w in weights] for rule_votes in votes
        ]
        class_counts = weights.sum(axis=1) + 1
        return cls(
            rules,
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

    def _prior_weight(self) -> float:
        return float(np.log(self.shares[1] / self.shares[0]))

    def _vote_weights(self) -> np.ndarray:
        return np.log(self.chances[:, 1] / self.chances[:, 0])
