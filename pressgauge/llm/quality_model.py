"""Score document quality with a sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees generates one candidate rule per path, and a lasso selects a small subset. The fitted
model is a single column expression, so scoring a corpus takes one scan with no Python UDF or shuffle.
"""

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import TaskRowLimits, cached, repartition_and_sort
from pressgauge.functions.names import quoted, unique_column_name
from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.columns import with_expensive_column
from pressgauge.llm.conditions import Rule, parse_trees, iter_tree_rules
from pressgauge.llm.statistics import FEATURES, labelled_statistics, text_statistics

EXAMPLES_PER_TASK = TaskRowLimits(fewest=12_500, most=12_500)


@dataclass(frozen=True)
class EnsembleSettings:
    """Training settings. ``max_rows`` caps the labelled sample; a higher lasso ``penalty`` selects fewer rules."""

    max_rows: int = 50_000
    trees: int = 16
    depth: int = 3
    penalty: float = 0.002
    max_iterations: int = 40
    seed: int = 42


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(f"{weight:+.3f} if {rule}" for rule, weight in by_magnitude),
            ]
        )

    def probability(self, stats_col: str) -> Column:
        """Return the probability of good quality as an expression over a :func:`text_statistics` column."""
        terms = [
            f"if({rule.sql(quoted(stats_col))}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 based on the full text. Null and empty texts are scored as all-zero statistics."""
        stats_col = unique_column_name(docs, "statistics")
        stats_df = with_expensive_column(docs, stats_col, text_statistics(text))
        return stats_df.withColumn("score", self.probability(stats_col)).drop(stats_col)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit an ensemble on ``docs`` (doc_id, text) and ``labels`` (doc_id, and 1 for good or 0 for bad in ``label_col``).

    Null labels are ignored. If no rules are found, e.g. for single-class or empty input, the model predicts a
    constant: the fraction of good labels with add-one smoothing, which is 0.5 when there are no labels.
    """
    sample = labelled_statistics(
        docs, labels, label_col, settings.max_rows, settings.seed
    )
    num_rows, num_good = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    constant_model = RuleEnsemble(log((num_good + 1) / (num_rows - num_good + 1)), {})
    if num_good in (0, num_rows):
        return constant_model
    with cached(
        repartition_and_sort(
            sample, EXAMPLES_PER_TASK.partitions(docs.sparkSession, num_rows), "doc_id"
        )
    ) as train_df:
        rules = _generate_candidate_rules(train_df, settings)
        return _fit_lasso(train_df, rules, settings) if rules else constant_model


def _generate_candidate_rules(
    train_df: DataFrame, settings: EnsembleSettings
) -> list[Rule]:
    """Extract rules from regression trees, since MLlib merges classification leaves with the same majority class."""
    forest = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=settings.seed,
    )
    model = forest.fit(
        train_df.select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
    )
    return sorted(
        {
            rule
            for tree in parse_trees(model, FEATURES)
            for rule in iter_tree_rules(tree)
        }
    )


def _fit_lasso(
    train_df: DataFrame, rules: list[Rule], settings: EnsembleSettings
) -> RuleEnsemble:
    """Fit rule weights with an L1 penalty. Indicators are not standardized, so low-support rules are penalized more."""
    indicators = F.expr(
        "array(" + ", ".join(f"double{rule.sql('statistics')}" for rule in rules) + ")"
    )
    stats_df = train_df.select("label", F.struct(*FEATURES).alias("statistics"))
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=settings.penalty,
        standardization=False,
        maxIter=settings.max_iterations,
    )
    model = lasso.fit(
        stats_df.select("label", array_to_vector(indicators).alias("features"))
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )
