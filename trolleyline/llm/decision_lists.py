"""Decision lists learnt by sequential covering with reduced-error pruning (Fürnkranz and Widmer 1994, Cohen 1995).

A rule is a conjunction of threshold conditions on numeric columns. It is grown greedily by information gain on two
thirds of the examples, then pruned against the held-out third. The examples it covers are removed, and the next rule
is learnt from the remainder. The resulting list is human-readable, editable and serialisable, and it compiles to a
single CASE expression.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CONDITIONS = 4
# Minimum number of examples a rule must classify correctly, so that one or two noisy labels cannot produce a rule.
MIN_SUPPORT = 3
# Minimum margin, in standard errors, by which a rule's correct predictions must outnumber its incorrect ones.
MIN_SIGNIFICANCE = 1.7

# An unlucky grow/prune split can reject a good rule, so training only stops after this many consecutive failures.
_MAX_ATTEMPTS = 3


class Condition(NamedTuple):
    """The predicate `column > threshold` if `above` is true, otherwise `column <= threshold`."""

    column: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A rule that predicts `verdict` when all conditions hold. `right` and `wrong` count its training outcomes."""

    conditions: tuple[Condition, ...]
    verdict: bool
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def applies(self) -> Column:
        return reduce(
            lambda acc, x: acc & x,
            (cond.holds(F.col(cond.column)) for cond in self.conditions),
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match wins, with a default prediction. Nulls never satisfy a condition."""

    rules: tuple[Rule, ...]
    default: bool

    @classmethod
    def learn(
        cls, examples: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> "DecisionList":
        """Learn rules for the minority class from a record array with one field per column.

        The default prediction is the majority class, or true if the classes are tied or there are no examples.
        """
        default = bool(2 * labels.sum() >= len(labels))
        rules = []
        failures = 0
        is_target = labels != default
        rng = np.random.default_rng(seed)
        while failures < _MAX_ATTEMPTS and is_target.sum() >= MIN_SUPPORT:
            grow_mask = _stratified_split(is_target, rng)
            conditions = _prune_conditions(
                list(_grow_conditions(examples[grow_mask], is_target[grow_mask])),
                examples[~grow_mask],
                is_target[~grow_mask],
            )
            covered = _coverage_mask(conditions, examples)
            true_pos = int(np.sum(covered & is_target))
            false_pos = int(np.sum(covered & ~is_target))
            if (
                conditions
                and true_pos >= MIN_SUPPORT
                and true_pos - false_pos
                >= MIN_SIGNIFICANCE * math.sqrt(true_pos + false_pos)
            ):
                rules.append(Rule(conditions, not default, true_pos, false_pos))
                examples = examples[~covered]
                is_target = is_target[~covered]
                failures = 0
            else:
                failures += 1
        return cls(tuple(rules), default)

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        payload = json.loads(text)
        rules = (
            Rule(tuple(map(Condition._make, rule.pop("conditions"))), **rule)
            for rule in payload["rules"]
        )
        return cls(tuple(rules), payload["default"])

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    def verdict(self) -> Column:
        """Return the predicted label for each row."""
        return self._first_of(
            [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self) -> Column:
        """Return the first matching rule as a SQL string, or null if no rule matches."""
        return self._first_of(
            [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def place(self) -> Column:
        """Return the 1-based index of the first matching rule, or `len(rules) + 1` if no rule matches."""
        return self._first_of(range(1, len(self.rules) + 1), F.lit(len(self.rules) + 1))

    def _first_of(self, values: Sequence[object], otherwise: Column) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, value in zip(self.rules, values):
            case_expr = case_expr.when(rule.applies(), value)
        return case_expr.otherwise(otherwise)


def _stratified_split(is_target: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a mask that selects a random two thirds of the examples in each class."""
    grow_mask = np.ones(len(is_target), bool)
    for label in (False, True):
        grow_mask[rng.permutation(np.flatnonzero(is_target == label))[2::3]] = False
    return grow_mask


def _coverage_mask(conditions: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    masks = (condition.holds(examples[condition.column]) for condition in conditions)
    return reduce(np.logical_and, masks, np.ones(len(examples), bool))


def _grow_conditions(
    examples: np.ndarray, is_target: np.ndarray
) -> Iterator[Condition]:
    """Greedily yield the best condition on the examples still covered, until they are pure or there is no gain."""
    for _ in range(MAX_CONDITIONS):
        candidates = [
            split
            for column in examples.dtype.names
            for split in _find_best_splits(column, examples[column], is_target)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            return
        yield condition
        covered = condition.holds(examples[condition.column])
        examples, is_target = examples[covered], is_target[covered]


def _find_best_splits(
    column: str, values: np.ndarray, is_target: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (gain, normalised gap width, condition) for the best split of a column in each direction.

    A single sort evaluates every threshold. Splits are scored by FOIL information gain on the target class.
    """
    order = np.argsort(values)
    values = values[order]
    cum_targets = np.cumsum(is_target[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits) or not cum_targets[-1]:
        return
    side_counts = {
        False: (cum_targets[splits], splits + 1),
        True: (cum_targets[-1] - cum_targets[splits], len(values) - splits - 1),
    }
    for above, (n_targets, n_covered) in side_counts.items():
        gains = n_targets * (
            np.log2(np.maximum(n_targets, 1) / n_covered)
            - np.log2(cum_targets[-1] / len(values))
        )
        low, high = values[splits[gains.argmax()] :][:2].tolist()
        yield float(gains.max()), (high - low) / values.std(), Condition(
            column, above, _pick_round_threshold(low, high)
        )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the range from `low` to `high`."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_conditions(
    conditions: list[Condition], examples: np.ndarray, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Drop conditions, later ones first on ties, as long as the rule's score on held-out examples does not decrease.

    The score is true positives minus false positives. Return an empty tuple if the final score is not positive.
    """

    def score(subset: list[Condition]) -> int:
        return int(np.sum(np.where(is_target, 1, -1)[_coverage_mask(subset, examples)]))

    while len(conditions) > 1:
        pruned = max(
            (
                conditions[:i] + conditions[i + 1 :]
                for i in reversed(range(len(conditions)))
            ),
            key=score,
        )
        if score(pruned) < score(conditions):
            break
        conditions = pruned
    return tuple(conditions) if score(conditions) > 0 else ()
