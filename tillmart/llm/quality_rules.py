"""Quality filtering with a learned decision list.

Rejection rules are learned by sequential covering, as in IREP (Fuernkranz and Widmer, ICML 1994; Cohen, ICML 1995):
grow a conjunction of thresholds on two thirds of the examples, prune it on the remaining third, remove the covered
examples, and repeat. The list is translated into a single human-readable ``CASE`` expression that Spark can compile.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillmart.llm.text_statistics import (
    SIGNALS,
    collect_labelled_signals,
    signal,
    with_text_counts,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Threshold:
    """A threshold predicate on one of the ``SIGNALS``."""

    name: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.value:.4g}"

    def holds(self, values):
        """Evaluate the predicate on an array or column of signal values."""
        return values > self.value if self.above else values <= self.value


Rule = tuple[Threshold, ...]


def fit_decision_list(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from at most ``max_examples`` documents that have a ``quality`` in ``labels``."""
    signals, is_good = collect_labelled_signals(docs, labels, max_examples)
    return learn_covering_rules(signals, ~is_good)


def learn_covering_rules(signals: np.ndarray, is_bad: np.ndarray) -> list[Rule]:
    """Learn rules covering the bad examples while their precision exceeds 0.5. Single-class input yields no rules."""
    rules = []
    while is_bad.any() and not is_bad.all():
        prune_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        rule = _prune_rule(
            _grow_rule(signals[~prune_mask], is_bad[~prune_mask]),
            signals[prune_mask],
            is_bad[prune_mask],
        )
        covered = _coverage_mask(rule, signals)
        eval_labels = (
            is_bad[covered & prune_mask]
            if (covered & prune_mask).any()
            else is_bad[covered]
        )
        if not rule or (covered & is_bad).sum() < 2 or eval_labels.mean() <= 0.5:
            break
        rules.append(rule)
        signals = signals[~covered]
        is_bad = is_bad[~covered]
    return rules


def first_matching_rule(rules: list[Rule]) -> Column:
    """Return a column describing the first rule that matches each row's text counts, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        condition = lit(True)
        for threshold in rule:
            condition &= threshold.holds(signal(threshold.name))
        case_expr = case_expr.when(condition, " and ".join(map(str, rule)))
    return case_expr


def with_rule_verdicts(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the text counts, ``base_failed``, the learned ``rule`` that rejects the text, if any, and ``kept``.

    The baseline filter needs no labels. It rejects texts with fewer than 50 words (including null and empty texts)
    or with over half their words in repeated phrases. Duplicate rows are preserved and existing output columns are
    overwritten.
    """
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    evaluated_df = with_text_counts(docs).withColumns(
        {"base_failed": base_failed, "rule": first_matching_rule(rules)}
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _coverage_mask(rule: Rule, signals: np.ndarray) -> np.ndarray:
    covered = np.ones(len(signals), bool)
    for threshold in rule:
        covered &= threshold.holds(signals[:, list(SIGNALS).index(threshold.name)])
    return covered


def _grow_rule(signals: np.ndarray, is_bad: np.ndarray) -> Rule:
    rule = ()
    while not is_bad.all() and (threshold := _find_best_threshold(signals, is_bad)):
        rule += (threshold,)
        covered = _coverage_mask((threshold,), signals)
        signals = signals[covered]
        is_bad = is_bad[covered]
    return rule


def _find_best_threshold(signals: np.ndarray, is_bad: np.ndarray) -> Threshold | None:
    """Return the threshold with the highest FOIL gain, breaking ties by the widest relative gap between values."""
    best_threshold, best_score = None, (0.0, np.inf)
    for name, column in zip(SIGNALS, signals.T):
        values, ranks = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        num_below = np.cumsum(np.bincount(ranks))[:-1]
        num_bad_below = np.cumsum(np.bincount(ranks, is_bad))[:-1]
        for above, num_covered, true_positives in (
            (False, num_below, num_bad_below),
            (True, len(is_bad) - num_below, is_bad.sum() - num_bad_below),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / num_covered / is_bad.mean()
            )
            split_index = gains.argmax()
            score = (
                round(gains[split_index], 9),
                (values[split_index + 1] - values[split_index]) / np.ptp(values),
            )
            if score > best_score:
                midpoint = min(
                    values[split_index : split_index + 2].mean(),
                    np.nextafter(values[split_index + 1], -np.inf),
                )
                best_threshold = Threshold(name, above, float(midpoint))
                best_score = score
    return best_threshold


def _prune_rule(rule: Rule, signals: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that maximizes accuracy on the held-out pruning set."""

    def score_prefix(length: int) -> int:
        covered = _coverage_mask(rule[:length], signals)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
