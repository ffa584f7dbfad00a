"""Learning an ordered list of threshold rules by sequential covering.

A rule is a conjunction of thresholds that picks out rows to reject.  It is
grown on two thirds of the rows, one condition at a time, by information
gain, and pruned on the rest.  The rows it covers are set aside and the next
rule is grown, until no rule is precise enough.  The list becomes one Spark
conditional expression that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLDS = 48
MOST_CONDITIONS = 4
MOST_RULES = 24
# Share of rightly rejected rows that a rule must reach on the pruning rows.
PRECISION = 0.95
FEWEST_REJECTED = 5


@dataclass(frozen=True)
class Condition:
    """``column >= threshold``, or ``column < threshold`` if ``above`` is false."""

    column: int
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, self.column]
        return values >= self.threshold if self.above else values < self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    mask = np.ones(len(rows), bool)
    for condition in rule:
        mask &= condition.holds(rows)
    return mask


def best_condition(rows: np.ndarray, rejected: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain over rows to reject."""
    best: tuple[float, Condition | None] = (0.0, None)
    hits, misses = rejected.sum(), (~rejected).sum()
    before = np.log2(hits / (hits + misses))
    for column in range(rows.shape[1]):
        values = rows[:, column]
        thresholds = np.unique(np.quantile(values, np.arange(1, THRESHOLDS) / THRESHOLDS, method="nearest"))
        places = np.searchsorted(thresholds, values, side="right")
        size = len(thresholds) + 1
        below = np.cumsum([np.bincount(places[rejected], minlength=size), np.bincount(places[~rejected], minlength=size)], 1)
        for above in (False, True):
            good, bad = (below[:, -1:] - below if above else below)[:, :-1]
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = np.where(good > 0, good * (np.log2(good / (good + bad)) - before), 0.0)
            at = int(np.argmax(gains))
            if gains[at] > best[0]:
                best = (float(gains[at]), Condition(column, above, float(thresholds[at])))
    return best


def grow(rows: np.ndarray, rejected: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and rejected.any() and not rejected.all():
        _, condition = best_condition(rows, rejected)
        if condition is None:
            break
        kept = condition.holds(rows)
        rule, rows, rejected = (*rule, condition), rows[kept], rejected[kept]
    return rule


def precision(rule: Rule, rows: np.ndarray, rejected: np.ndarray) -> tuple[float, int]:
    """Smoothed share of rightly rejected rows, and their number."""
    mask = covered(rule, rows)
    hits = int(rejected[mask].sum())
    return (hits + 1) / (int(mask.sum()) + 2), hits


def prune(rule: Rule, rows: np.ndarray, rejected: np.ndarray) -> Rule:
    """The shortest start of the rule that no longer one beats in precision."""
    starts = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(starts, key=lambda start: precision(start, rows, rejected)[0], default=())


def learn_rules(rows: np.ndarray, rejected: np.ndarray) -> list[Rule]:
    """Ordered rules that reject; no rows, or none to reject, give no rules."""
    pruning = np.arange(len(rows)) % 3 == 2
    grown, held = (rows[~pruning], rejected[~pruning]), (rows[pruning], rejected[pruning])
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and grown[1].sum() >= FEWEST_REJECTED:
        rule = prune(grow(*grown), *held)
        share, hits = precision(rule, *held)
        if not rule or share < PRECISION * (hits + 1) / (hits + 2) or hits < FEWEST_REJECTED:
            break
        rules.append(rule)
        grown, held = (
            tuple(part[~covered(rule, own[0])] for part in own) for own in (grown, held)
        )
    return rules


def accepted(rules: list[Rule], columns: list[Column]) -> Column:
    """True unless a rule rejects the row; the first rule that fits decides."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        fits = F.lit(True)
        for condition in rule:
            value = columns[condition.column]
            fits &= value >= condition.threshold if condition.above else value < condition.threshold
        verdict = F.when(fits, F.lit(False)).otherwise(verdict)
    return verdict
