"""Evaluation of the sentiment classifier: holdout metrics and cross-validation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently, repartition_and_sort
from pressgauge.functions.values import ColumnOrName
from pressgauge.ml.classifier import ROWS_PER_TASK, ForestSettings, SentimentClassifier
from pressgauge.ml.features import LABEL, ROW_ID, SENTIMENT_CLASSES
from pressgauge.ml.forest import CACHED_ROWS_PER_CORE
from pressgauge.ml.sampling import DEFAULT_FOLDS, stratified_folds, stratified_split
from pressgauge.sources.scratch import materialize

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


@dataclass(frozen=True)
class Holdout:
    """Prepared ``rows`` with their ``split`` column, and a ``classifier`` fitted on the training split only."""

    rows: DataFrame
    classifier: SentimentClassifier

    @classmethod
    def fit(
        cls,
        prepared_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
        key: str = ROW_ID,
    ) -> Self:
        """Make a stratified 80/20 train/test split and fit on the training rows."""
        split_df = stratified_split(prepared_df, key)
        classifier = SentimentClassifier.fit(
            split_df.filter("split = 'train'"), settings, key
        )
        # Prediction costs far more than reading, so repartition even a table that one task could scan.
        nb_partitions = ROWS_PER_TASK.partitions(
            prepared_df.sparkSession, prepared_df.count()
        )
        return cls(repartition_and_sort(split_df, nb_partitions, key), classifier)

    def outcomes(self) -> DataFrame:
        """Return :func:`count_outcomes` for the test split."""
        return count_outcomes(
            self.classifier.predict(self.rows.filter("split = 'test'"))
        )


def count_outcomes(predictions: DataFrame) -> DataFrame:
    """Return ``nb_rows`` per ``actual`` and ``predicted`` class, materialised so that prediction runs only once."""
    counts = predictions.groupBy(F.col(LABEL).alias("actual"), "predicted").agg(
        F.count("*").alias("nb_rows")
    )
    return materialize(counts, "outcomes")


def classification_report(outcomes: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    Division by zero gives 0. The macro average excludes classes with no actual or predicted rows.
    """
    stacked_df = outcomes.selectExpr(
        "stack(2, actual, nb_rows, 0L, if(actual = predicted, nb_rows, 0L), predicted, 0L, nb_rows, 0L)"
        " AS (item, support, claimed, correct)"
    )
    classes_df = outcomes.sparkSession.tvf.explode(
        F.lit(list(classes)).cast("array<string>")
    ).toDF("item")
    class_counts = (
        stacked_df.unionByName(classes_df, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("support", "claimed", "correct")
            )
        )
    )
    class_metrics = class_counts.withColumns(
        {
            "precision_score": _safe_divide("correct", "claimed"),
            "recall_score": _safe_divide("correct", "support"),
            "f1_score": _safe_divide(
                2 * F.col("correct"), F.col("claimed") + F.col("support")
            ),
            "accuracy": _safe_divide(
                *(
                    F.sum(name).over(Window.partitionBy())
                    for name in ("correct", "support")
                )
            ),
        }
    )

    def average_metrics(label: str, weight: Column) -> DataFrame:
        return class_metrics.agg(
            F.lit(label),
            F.zeroifnull(F.sum("support")),
            *(
                _safe_divide(F.sum(F.col(name) * weight), F.sum(weight))
                for name in SCORE_COLUMNS
            ),
            F.zeroifnull(F.max("accuracy")),
        )

    return (
        class_metrics.select("item", "support", *SCORE_COLUMNS, "accuracy")
        .union(
            average_metrics("macro avg", F.signum(F.col("support") + F.col("claimed")))
        )
        .union(average_metrics("weighted avg", F.col("support")))
    )


def confusion_matrix(
    outcomes: DataFrame, classes: Sequence[str] = SENTIMENT_CLASSES
) -> DataFrame:
    """Count rows for each (actual, predicted) pair of ``classes``, including zeros, with the actual class's support."""

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("nb_rows"))))

    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            count_where(
                (F.col("actual") == actual) & (F.col("predicted") == predicted)
            ).alias("nb_rows"),
            count_where(F.col("actual") == actual).alias("support"),
        )
        for actual in classes
        for predicted in classes
    ]
    return outcomes.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def cross_validation(
    prepared_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    nb_folds: int = DEFAULT_FOLDS,
    key: str = ROW_ID,
    fits_at_once: int | None = None,
) -> DataFrame:
    """Return the accuracy of each stratified fold (null if empty), with the mean and population standard deviation.

    See :func:`run_fits` for ``fits_at_once``.
    """
    fits = build_fold_fits(prepared_df, settings, nb_folds, key)
    return fold_summary(run_fits(prepared_df, fits, fits_at_once, CACHED_ROWS_PER_CORE))


def run_fits(
    prepared_df: DataFrame,
    fits: Sequence[Callable],
    fits_at_once: int | None = None,
    rows_per_core: int = ROWS_PER_TASK.most,
) -> list:
    """Run independent fits on ``prepared_df``, at most ``fits_at_once`` at a time. Concurrency does not affect results.

    Each running fit caches its rows. By default, concurrency is limited to about ``rows_per_core`` cached rows
    per core, so a table that fills the cluster by itself is never cached twice.
    """
    spark = prepared_df.sparkSession
    if fits_at_once is None:
        fits_at_once = max(
            1,
            spark.sparkContext.defaultParallelism
            * rows_per_core
            // max(prepared_df.count(), 1),
        )
    return run_concurrently(spark, *fits, at_once=fits_at_once)


def build_fold_fits(
    prepared_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    nb_folds: int = DEFAULT_FOLDS,
    key: str = ROW_ID,
) -> list[Callable[[], DataFrame]]:
    """Return one scoring callable per fold. Each refits the encoding, class weights and forest on the other folds."""
    folds_df = stratified_folds(prepared_df, key, nb_folds)

    def score_fold(fold: int) -> DataFrame:
        classifier = SentimentClassifier.fit(
            folds_df.filter(F.col("fold") != fold), settings, key, siblings=nb_folds
        )
        outcomes = count_outcomes(
            classifier.predict(folds_df.filter(F.col("fold") == fold))
        )
        return outcomes.agg(
            F.lit(fold).alias("fold"),
            F.zeroifnull(F.sum("nb_rows")).alias("test_rows"),
            F.expr("sum(if(actual = predicted, nb_rows, 0)) / sum(nb_rows)").alias(
                "accuracy"
            ),
        )

    return [partial(score_fold, fold) for fold in range(1, nb_folds + 1)]


def fold_summary(fold_scores: Sequence[DataFrame]) -> DataFrame:
    """Combine the per-fold scores from :func:`build_fold_fits` into one DataFrame with summary statistics."""
    scores = reduce(DataFrame.union, fold_scores)
    global_window = Window.partitionBy()
    return scores.select(
        "fold",
        F.sum("test_rows").over(global_window).alias("total_rows"),
        "test_rows",
        "accuracy",
        F.avg("accuracy").over(global_window).alias("cv_mean"),
        F.stddev_pop("accuracy").over(global_window).alias("cv_std"),
    )


def _safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
