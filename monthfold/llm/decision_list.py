"""Decision lists: ordered conjunctions of threshold conditions, learned by sequential covering.

Each rule is grown on two thirds of the uncovered examples by greedily adding the condition with the highest
FOIL gain, then pruned on the remaining third, as in Cohen's "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthfold.functions.sql import all_of

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def test(self, features: Mapping[str, Column] | Examples) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. The first matching rule applies, and the default is negative."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        """Return each rule as a SQL predicate."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the description of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(
                all_of(condition.test(features) for condition in rule), description
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 5,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for the examples whose ``target`` is true, stopping at the first rule that fails validation.

    A rule must cover at least ``min_support`` previously uncovered examples, and reach ``min_precision`` both on
    those and on the held-out pruning set.
    """
    uncovered = np.ones(len(target), bool)
    pruning_mask = np.arange(len(target)) % 3 == 2
    rules = []
    while unpruned_rule := _grow_rule(
        examples, target, uncovered & ~pruning_mask, max_conditions
    ):
        rule = _prune_rule(unpruned_rule, examples, target, uncovered & pruning_mask)
        covered = _coverage_mask(rule, examples, uncovered)
        eval_sets = target[covered], target[covered & pruning_mask]
        if covered.sum() < min_support or any(
            not len(labels) or labels.mean() < min_precision for labels in eval_sets
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.test(examples) for condition in rule)]
    )


def _grow_rule(
    examples: Examples, target: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < target[mask].sum() < mask.sum():
        splits = [
            _find_best_split(name, values[mask], target[mask])
            for name, values in examples.items()
        ]
        gain, _, condition = max(filter(None, splits), default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.test(examples)
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, target: np.ndarray
) -> tuple[float, float, Condition] | None:
    """Find the feature's split with the highest FOIL gain. Return its gain, normalized gap width and condition."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return None
    cum_positives = np.bincount(level_indices, target).cumsum()
    cum_sizes = np.bincount(level_indices).cumsum()
    side_positives, side_sizes = (
        np.stack([counts[:-1], counts[-1] - counts[:-1]])
        for counts in (cum_positives, cum_sizes)
    )
    gains = side_positives * np.log2(
        np.maximum(side_positives, 1) / side_sizes / target.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low = float(levels[split_index])
    high = float(levels[split_index + 1])
    condition = Condition(feature, bool(above), _choose_round_threshold(low, high))
    return (
        float(gains[above, split_index]),
        (high - low) / float(values.std()),
        condition,
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value near the midpoint with the fewest significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 8
    )


def _prune_rule(
    rule: Rule, examples: Examples, target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest accuracy, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        labels = target[_coverage_mask(prefix, examples, mask)]
        return 2 * int(labels.sum()) - len(labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
