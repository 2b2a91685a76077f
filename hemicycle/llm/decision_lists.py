"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Training runs on a bounded sample. Row sets are represented as integer bitsets, one bit per row.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from math import log
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SUPPORT = 3


class Condition(NamedTuple):
    """A threshold test on a feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return the condition as a Spark expression."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """A rule that predicts ``verdict`` for rows satisfying all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "otherwise"


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression returning the ``verdict`` and ``rule`` text of the first match."""
    case_expr = F
    for rule in rules:
        matches = reduce(
            and_,
            (condition.holds(features) for condition in rule.conditions),
            F.lit(True),
        )
        outcome = F.struct(
            F.lit(rule.verdict).alias("verdict"), F.lit(str(rule)).alias("rule")
        )
        case_expr = case_expr.when(matches, outcome)
    return case_expr


def fit_decision_list(
    features: Mapping[str, Sequence[float]],
    labels: Sequence[bool],
    min_support: int = MIN_SUPPORT,
) -> list[Rule]:
    """Learn minority-class rules in discovery order, followed by a majority-class default rule.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. Training stops
    when no fold yields a rule that correctly classifies most of the rows it covers, and at least
    ``min_support`` of them. Each rule is then optimised against the others. If the classes are tied
    or the sample is empty, the default rule predicts True.
    """
    default_label = 2 * sum(labels) >= len(labels)
    targets = _to_bitset([label != default_label for label in labels])
    all_rows = (1 << len(labels)) - 1
    coverage = {}
    for name, values in features.items():
        for threshold, rows_below in _candidate_splits(values, labels):
            coverage[Condition(name, False, threshold)] = rows_below
            coverage[Condition(name, True, threshold)] = all_rows ^ rows_below
    folds = [
        _to_bitset([row % 3 == fold for row in range(len(labels))]) for fold in range(3)
    ]

    def get_covered_rows(conditions: Sequence[Condition], rows: int) -> int:
        return reduce(and_, (coverage[condition] for condition in conditions), rows)

    def learn_next_rule(rows: int) -> tuple[Condition, ...]:
        for held_out in folds:
            grown = _grow_rule(coverage, rows & ~held_out, targets)
            # Longest first, so a condition is pruned only if that improves the held-out score.
            prefixes = [grown[:length] for length in range(len(grown), 0, -1)]
            pruned = max(
                prefixes,
                key=lambda rule: _coverage_margin(
                    get_covered_rows(rule, rows & held_out), targets
                ),
                default=(),
            )
            matched = get_covered_rows(pruned, rows)
            has_min_support = (matched & targets).bit_count() >= min_support
            if pruned and has_min_support and _coverage_margin(matched, targets) > 0:
                return pruned
        return ()

    rules, uncovered = [], all_rows
    while conditions := learn_next_rule(uncovered):
        rules.append(conditions)
        uncovered &= ~get_covered_rows(conditions, uncovered)
    optimized = _optimize_rules(
        rules, features, [label != default_label for label in labels]
    )
    return [
        *(Rule(conditions, not default_label) for conditions in optimized),
        Rule((), default_label),
    ]


def _optimize_rules(
    rules: list[tuple[Condition, ...]],
    features: Mapping[str, Sequence[float]],
    is_target: Sequence[bool],
) -> list[tuple[Condition, ...]]:
    """Drop redundant rules and centre each threshold in its margin.

    A greedily grown rule overextends to target outliers near the other class, even though later
    rules cover them.
    """

    def matches(row: int, conditions: Sequence[Condition]) -> bool:
        return all(
            (features[name][row] > threshold) == above
            for name, above, threshold in conditions
        )

    optimized = []
    for rule_index, rule in enumerate(map(list, rules)):
        other_rules = [*optimized, *rules[rule_index + 1 :]]
        uncovered = [
            row
            for row in range(len(is_target))
            if not any(matches(row, other) for other in other_rules)
        ]
        true_positives = [
            row for row in uncovered if is_target[row] and matches(row, rule)
        ]
        if not true_positives:
            continue
        for i, (name, above, threshold) in enumerate(rule):
            other_conditions, values = rule[:i] + rule[i + 1 :], features[name]
            negatives = (
                row
                for row in uncovered
                if not is_target[row] and not matches(row, rule)
            )
            negatives = [
                values[row] for row in negatives if matches(row, other_conditions)
            ] or [threshold]
            positive_bound, negative_bound = (min, max) if above else (max, min)
            midpoint = (
                positive_bound(values[row] for row in true_positives)
                + negative_bound(negatives)
            ) / 2
            rule[i] = Condition(name, above, midpoint)
        optimized.append(tuple(rule))
    return optimized


def _grow_rule(
    coverage: Mapping[Condition, int], rows: int, targets: int
) -> tuple[Condition, ...]:
    """Greedily add conditions by information gain until only targets are covered or none helps."""

    def information_gain(condition: Condition) -> float:
        covered = rows & coverage[condition]
        num_positives = (covered & targets).bit_count()
        return num_positives and num_positives * log(
            num_positives / covered.bit_count() / precision
        )

    conditions = []
    while coverage and rows & targets and rows & ~targets:
        precision = (rows & targets).bit_count() / rows.bit_count()
        best = max(coverage, key=information_gain)
        if information_gain(best) <= 0:
            break
        conditions.append(best)
        rows &= coverage[best]
    return tuple(conditions)


def _candidate_splits(
    values: Sequence[float], labels: Sequence[bool]
) -> Iterator[tuple[float, int]]:
    """Yield each midpoint between adjacent values with differing labels, and the rows below it."""
    rows_by_value: dict[float, list[int]] = {}
    for row, value in enumerate(values):
        rows_by_value.setdefault(value, []).append(row)
    sorted_values = sorted(rows_by_value)
    class_boundaries = {
        low: high
        for low, high in zip(sorted_values, sorted_values[1:])
        if len({labels[row] for row in rows_by_value[low] + rows_by_value[high]}) > 1
    }
    rows_below = 0
    for value in sorted_values:
        rows_below |= sum(1 << row for row in rows_by_value[value])
        if value in class_boundaries:
            yield (value + class_boundaries[value]) / 2, rows_below


def _to_bitset(mask: Sequence[bool]) -> int:
    return sum(1 << row for row, is_set in enumerate(mask) if is_set)


def _coverage_margin(rows: int, targets: int) -> int:
    return (rows & targets).bit_count() - (rows & ~targets).bit_count()
