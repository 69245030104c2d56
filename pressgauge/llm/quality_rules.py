"""Quality filtering with a learned decision list: the first matching rule rejects a text and is reported as the reason.

Rules are learned by sequential covering with reduced-error pruning (Cohen, 1995) on a bounded sample of labelled
statistics. The list is applied as one CASE expression, in a single scan with no Python UDF or shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.names import quoted
from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.columns import make_struct, with_struct_fields
from pressgauge.llm.conditions import Condition, Rule
from pressgauge.llm.statistics import FEATURES, labelled_statistics, text_statistics


@dataclass(frozen=True)
class BaselineThresholds:
    """Fixed thresholds checked before any learned rule. A text exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30

    def failure(self, stats: Column) -> Column:
        """Return a description of the first violated threshold, or null if the text passes."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return F.when(
            stats.n_words < self.min_words, f"n_words < {self.min_words}"
        ).when(is_repetitive, f"repeat_word_share > {self.max_repeat_percent / 100}")


@dataclass(frozen=True)
class SequentialCoveringSettings:
    """Training settings. Statistics for at most ``max_rows`` labelled documents are collected to the driver.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the rest. Training stops
    at the first rule whose precision on the pruning set is at most ``min_precision``, or that covers fewer than
    ``min_support`` bad documents across both sets.
    """

    max_rows: int = 50_000
    min_precision: float = 0.7
    min_support: int = 4
    seed: int = 42


@dataclass(frozen=True)
class DecisionList:
    """Rejection ``rules`` in evaluation order."""

    rules: tuple[Rule, ...]

    def __str__(self) -> str:
        return "\n".join([*(f"reject if {rule}" for rule in self.rules), "else keep"])

    def first_match(self, stats_col: str) -> Column:
        """Return a description of the first rule matching a :func:`text_statistics` column, or null if none match."""
        branches = " ".join(
            f"WHEN {rule.sql(quoted(stats_col))} THEN '{rule}'" for rule in self.rules
        )
        return (
            F.expr(f"CASE {branches} END") if branches else F.lit(None).cast("string")
        )

    def judge(
        self,
        docs: DataFrame,
        text: ColumnOrName = "text",
        thresholds: BaselineThresholds = BaselineThresholds(),
    ) -> DataFrame:
        """Add full-text ``statistics``, ``base_failed``, ``rejected_by`` (null if not rejected) and ``kept`` columns.

        Null and empty texts have no words, so they fail the baseline thresholds.
        """
        stats_df = with_struct_fields(
            docs, make_struct(statistics=text_statistics(text))
        )
        baseline_failure = thresholds.failure(F.col("statistics"))
        reason = F.coalesce(baseline_failure, self.first_match("statistics"))
        result_cols = {
            "base_failed": baseline_failure.isNotNull(),
            "rejected_by": reason,
            "kept": reason.isNull(),
        }
        return stats_df.withColumns(result_cols)


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: SequentialCoveringSettings = SequentialCoveringSettings(),
) -> DecisionList:
    """Learn rules from ``docs`` (doc_id, text) and ``labels`` (doc_id, and 1 for good or 0 for bad in ``label_col``).

    Null labels are ignored. Unless both classes are present, the list is empty and only the baseline thresholds apply.
    Ties in gain are broken in favor of the condition with the widest margin around its threshold.
    """
    sample = labelled_statistics(
        docs, labels, label_col, settings.max_rows, settings.seed
    )
    train_data = np.array(sorted(sample.select("label", *FEATURES).collect())).reshape(
        -1, len(FEATURES) + 1
    )
    return DecisionList(
        tuple(learn_covering_rules(train_data[:, 1:], train_data[:, 0] == 0, settings))
    )


def learn_covering_rules(
    features: np.ndarray, is_bad: np.ndarray, settings: SequentialCoveringSettings
) -> list[Rule]:
    """Repeatedly learn a rule for the bad rows in ``features`` (rows by ``FEATURES``) and remove the rows it covers."""
    rng = np.random.default_rng(settings.seed)
    rules = []
    while is_bad.any():
        grow_mask = _stratified_grow_mask(is_bad, rng)
        unpruned_conditions = _grow_rule(features[grow_mask], is_bad[grow_mask])
        if not unpruned_conditions:
            break
        conditions = _prune_rule(
            unpruned_conditions, features[~grow_mask], is_bad[~grow_mask]
        )
        covered = _evaluate_conditions(features, conditions)
        holdout_is_bad = is_bad[covered & ~grow_mask]
        if (
            holdout_is_bad.sum() <= settings.min_precision * len(holdout_is_bad)
            or is_bad[covered].sum() < settings.min_support
        ):
            break
        rules.append(Rule.of(conditions))
        features = features[~covered]
        is_bad = is_bad[~covered]
    return rules


def _stratified_grow_mask(is_bad: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    mask = np.ones(len(is_bad), dtype=bool)
    mask[np.lexsort((rng.random(len(is_bad)), is_bad))[::3]] = False
    return mask


def _evaluate_conditions(
    features: np.ndarray, conditions: list[Condition]
) -> np.ndarray:
    masks = (
        (features[:, FEATURES.index(cond.feature)] > cond.threshold) == cond.above
        for cond in conditions
    )
    return np.logical_and.reduce(list(masks))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only bad rows remain or no gain is positive."""
    conditions = []
    while is_bad.any() and not is_bad.all():
        splits = [
            split
            for name, values in zip(FEATURES, features.T)
            for split in _find_best_splits(name, values, is_bad)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = _evaluate_conditions(features, [condition])
        features, is_bad = features[covered], is_bad[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, margin, condition) for the midpoint threshold with the highest FOIL gain in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.bincount(inverse).cumsum()[:-1]
    bad_below = np.bincount(inverse, is_bad).cumsum()[:-1]
    splits = []
    for above, num_covered, num_bad in (
        (False, rows_below, bad_below),
        (True, len(is_bad) - rows_below, is_bad.sum() - bad_below),
    ):
        gains = num_bad * np.log2(np.maximum(num_bad, 1) / num_covered / is_bad.mean())
        low = unique_values[gains.argmax()]
        high = unique_values[gains.argmax() + 1]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition], features: np.ndarray, is_bad: np.ndarray
) -> list[Condition]:
    """Return the shortest rule prefix that maximizes covered bad rows minus covered good rows on the pruning set."""

    def score_prefix(prefix: list[Condition]) -> int:
        covered_is_bad = is_bad[_evaluate_conditions(features, prefix)]
        return covered_is_bad.sum() - (~covered_is_bad).sum()

    return max(
        (conditions[:length] for length in range(1, len(conditions) + 1)),
        key=score_prefix,
    )
