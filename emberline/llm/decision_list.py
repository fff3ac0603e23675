"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Feature values by name: NumPy arrays for training, or a struct column for inference in Spark.
Features = dict[str, np.ndarray] | Column


@dataclass(frozen=True)
class Threshold:
    feature: str
    is_above: bool
    value: float

    def holds(self, features: Features):
        values = features[self.feature]
        return values > self.value if self.is_above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Threshold, ...]
    verdict: bool

    def holds(self, features: Features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts with the first matching rule, or the default if none matches."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Column) -> Column:
        return self._case(features, lambda rule: rule.verdict, self.default)

    def reason(self, features: Column) -> Column:
        """Return the text of the first matching rule, or "default" if none matches."""
        return self._case(features, str, "default")

    def _case(
        self, features: Column, get_result: Callable[[Rule], object], default: object
    ) -> Column:
        if not self.rules:
            return lit(default)
        first_rule, *other_rules = self.rules
        case_expr = when(first_rule.holds(features), get_result(first_rule))
        for rule in other_rules:
            case_expr = case_expr.when(rule.holds(features), get_result(rule))
        return case_expr.otherwise(default)

    def __str__(self) -> str:
        cases = [f"if {rule}: {rule.verdict}" for rule in self.rules]
        return "\n".join([*cases, f"otherwise: {self.default}"])


def learn_decision_list(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_gain: float = 0.001,
) -> DecisionList:
    """Learn rules one at a time, each for the minority class among the uncovered examples.

    Each rule is grown on two thirds of those examples and pruned on the rest. Training stops at the
    first rule whose net gain in correct predictions is below two examples or below the fraction
    `min_gain` of all examples. The default label is True on ties or when there are no examples.
    """
    rules, uncovered = [], np.ones(len(labels), bool)
    rng = np.random.default_rng(0)
    while True:
        default = bool(2 * labels[uncovered].sum() >= uncovered.sum())
        is_target = labels != default
        grow_mask = rng.random(len(labels)) < 2 / 3
        conditions = _grow_rule(
            features, is_target, uncovered & grow_mask, max_conditions
        )
        if not conditions or len(rules) == max_rules:
            break
        rule = _prune_rule(
            conditions, not default, features, labels, uncovered & ~grow_mask
        )
        if _score_rule(rule, features, labels, uncovered) < max(
            2, min_gain * len(labels)
        ):
            break
        rules.append(rule)
        uncovered &= ~rule.holds(features)
    return DecisionList(tuple(rules), default)


def _grow_rule(
    features: dict[str, np.ndarray],
    is_target: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Threshold]:
    """Greedily add up to `max_conditions` thresholds by FOIL gain, while the gain is positive."""
    conditions = []
    while len(conditions) < max_conditions and is_target[covered].any():
        candidates = [
            _find_best_threshold(name, is_above, values[covered], is_target[covered])
            for name, values in features.items()
            for is_above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_threshold(
    feature: str, is_above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the best FOIL gain and threshold among midpoints of adjacent distinct values."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(unique_values) < 2:
        return 0.0, None
    num_covered = np.cumsum(counts)[:-1]
    true_positives = np.cumsum(np.bincount(inverse, is_target))[:-1]
    if is_above:
        num_covered = len(values) - num_covered
        true_positives = is_target.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / is_target.mean()
    )
    best = gains.argmax()
    return gains[best], Threshold(
        feature, is_above, float(unique_values[best : best + 2].mean())
    )


def _prune_rule(
    conditions: Sequence[Threshold],
    prediction: bool,
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out pruning set."""
    prefixes = [
        Rule(tuple(conditions[: n + 1]), prediction) for n in range(len(conditions))
    ]
    return max(
        prefixes, key=lambda rule: _score_rule(rule, features, labels, prune_mask)
    )


def _score_rule(
    rule: Rule, features: dict[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> int:
    covered_labels = labels[mask & rule.holds(features)]
    return int(2 * (covered_labels == rule.verdict).sum() - len(covered_labels))
