"""A sparse rule ensemble: boosted trees generate rules, and lasso logistic regression selects and weights a subset.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Values = TypeVar("Values", Column, np.ndarray)

_LEARNING_RATE = 0.15
_LEAF_SMOOTHING = 1.0
_ROWS_PER_TREE = 8192
_MAX_EQUIVALENT_RULES = 4
_TOLERANCE = 1e-4
_NEWTON_STEPS, _SWEEPS = 30, 100


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> Values:
        """Evaluate the condition on a NumPy array or Spark column of the statistic's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all satisfied rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Compile the ensemble into a column expression over a struct of statistics."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            is_satisfied = reduce(
                operator.and_, (cond.holds(statistics[cond.statistic]) for cond in rule)
            )
            terms.append(when(is_satisfied, weight).otherwise(0.0))
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Fit an ensemble to a sample with 0/1 labels. A higher ``penalty`` per condition selects fewer rules.

    Training is deterministic. If either class is missing, the model has no rules and predicts the smoothed class prior.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    groups = _group_equivalent_rules(
        _iter_boosted_tree_paths(statistics, labels, prior, n_trees, max_depth),
        statistics,
    )
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rules[0], statistics) for rules in groups),
        ]
    )
    penalties = (
        np.array([0, *(len(rules[0]) for rules in groups)])
        * penalty
        / np.sqrt(len(labels))
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, penalties).tolist()
    rule_weights = {
        rule: weight / len(rules)
        for rules, weight in zip(groups, weights)
        if weight
        for rule in rules
    }
    return RuleEnsemble(intercept, rule_weights)


def _evaluate_rule(rule: Rule, statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.all([cond.holds(statistics[cond.statistic]) for cond in rule], axis=0)


def _group_equivalent_rules(
    paths: Iterable[Rule], statistics: dict[str, np.ndarray]
) -> list[list[Rule]]:
    """Group rules that match the same sample rows, so that each group can share one weight.

    Each group keeps only its shortest rules, one per combination of statistics. A rule that matches the exact
    complement of an existing group's rows is redundant and is dropped.
    """
    groups_by_mask: dict[bytes, dict[tuple, Rule]] = {}
    for rule in sorted(dict.fromkeys(paths), key=len):
        mask = _evaluate_rule(rule, statistics)
        if np.packbits(~mask).tobytes() not in groups_by_mask:
            group = groups_by_mask.setdefault(np.packbits(mask).tobytes(), {})
            if len(group) < _MAX_EQUIVALENT_RULES and all(
                len(key) == len(rule) for key in group
            ):
                group.setdefault(tuple(cond.statistic for cond in rule), rule)
    return [list(group.values()) for group in groups_by_mask.values()]


def _iter_boosted_tree_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        features = rng.choice(
            list(statistics), (len(statistics) + 2) // 3, replace=False
        ).tolist()
        nodes = [((), rng.permutation(len(labels))[:_ROWS_PER_TREE])]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(statistics, features, rows, residuals, hessians)
                if len(path) < max_depth
                else None
            )
            if split is not None:
                for branch in (split, split._replace(above=False)):
                    nodes.append(
                        (
                            (*path, branch),
                            rows[branch.holds(statistics[branch.statistic][rows])],
                        )
                    )
            elif path:
                leaf_value = residuals[rows].sum() / (
                    hessians[rows].sum() + _LEAF_SMOOTHING
                )
                log_odds[_evaluate_rule(path, statistics)] += (
                    _LEARNING_RATE * leaf_value
                )
            if path:
                # Keep the last condition for each statistic and direction, since it is always the tightest.
                yield tuple(sorted({cond[:2]: cond for cond in path}.values()))


def _find_best_split(
    statistics: dict[str, np.ndarray],
    features: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the highest-gain split, at the midpoint of two adjacent values, or None if no split reduces the loss."""
    best_split, best_gain = None, _TOLERANCE
    for name in features:
        order = rows[np.argsort(statistics[name][rows], kind="stable")]
        values = statistics[name][order]
        cum_resid = np.cumsum(residuals[order])
        cum_hess = np.cumsum(hessians[order])
        left_scores = cum_resid**2 / (cum_hess + _LEAF_SMOOTHING)
        right_scores = (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + _LEAF_SMOOTHING
        )
        gains = np.where(
            np.diff(values, append=values[-1]) > 0,
            left_scores + right_scores - left_scores[-1],
            0,
        )
        i = gains.argmax()
        if gains[i] > best_gain:
            best_split = Condition(name, True, float(values[i] + values[i + 1]) / 2)
            best_gain = gains[i]
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the mean logistic loss plus a per-column L1 penalty on the weights.

    Each Newton step is solved by coordinate descent, as in Friedman, Hastie and Tibshirani (2010). Identical rows of
    the design matrix are deduplicated and weighted by frequency.
    """
    _, first_indices, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    unique_rows = design[first_indices].astype(np.float64)
    freqs = np.bincount(inverse.ravel()) / len(labels)
    pos_freqs = np.bincount(inverse.ravel(), labels) / len(labels)

    def loss(trial_weights: np.ndarray) -> float:
        log_odds = unique_rows @ trial_weights
        return (
            freqs @ np.logaddexp(0, log_odds)
            - pos_freqs @ log_odds
            + penalties @ np.abs(trial_weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(unique_rows @ weights)
        gradient = unique_rows.T @ (freqs * probs - pos_freqs)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            unique_rows[:, active]
            * np.sqrt(freqs * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while loss(weights + step) > loss(weights) and np.abs(step).max() >= _TOLERANCE:
            step /= 2
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the step from ``start`` that minimises a quadratic approximation of the loss plus the L1 penalty."""
    weights = start.copy()
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for i, row in enumerate(hessian):
            rho = row[i] * weights[i] - gradient[i]
            new_weight = (rho - max(-penalties[i], min(rho, penalties[i]))) / row[i]
            if new_weight != weights[i]:
                gradient = gradient + row * (new_weight - weights[i])
                weights[i] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights - start


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
