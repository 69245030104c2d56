"""A random forest that predicts the sentiment of coverage from what happened, where and when."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import TaskRowLimits, cached, repartition_and_sort
from pressgauge.ml.encoding import ENCODED_COLUMNS, Vocabulary
from pressgauge.ml.features import FEATURES, LABEL, ROW_ID
from pressgauge.ml.forest import BinnedForest, ForestSettings
from pressgauge.ml.sampling import class_weights
from pressgauge.ml.storage import load_model, save_model
from pressgauge.operators.ranking import top_n

# Fewer partitions are better, as each sends statistics for every tree node, but training needs about 1 KB per row.
ROWS_PER_TASK = TaskRowLimits(fewest=600, most=250_000)

# Above this row count, the same kind of forest is trained on binned rows, in a fraction of MLlib's time and memory.
MAX_ROWS_FOR_MLLIB = 100_000


@dataclass(frozen=True)
class SentimentClassifier:
    """A fitted random forest and its encoding. If fitted on empty input, it has no ``forest`` and predicts null."""

    vocabulary: Vocabulary
    classes: list[str]
    forest: RandomForestClassificationModel | BinnedForest | None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: ForestSettings = ForestSettings(),
        key: str = ROW_ID,
        siblings: int = 1,
    ) -> Self:
        """Fit the encoding, class weights and forest on ``rows`` only, as one of ``siblings`` fits sharing the cores."""
        class_stats = sorted(class_weights(rows, test_share=0).collect())
        vocabulary = Vocabulary.fit(rows)
        classes = [row[LABEL] for row in class_stats]
        if not classes:
            return cls(vocabulary, classes, None)

        nb_rows = sum(row.class_rows for row in class_stats)
        weights = [row.class_weight for row in class_stats]
        encoded_df = vocabulary.encode(rows)
        class_position = F.array_position(F.lit(classes), F.col(LABEL)).cast("int")
        if nb_rows > MAX_ROWS_FOR_MLLIB:
            forest = BinnedForest.fit(
                encoded_df,
                nb_rows,
                key,
                ENCODED_COLUMNS,
                class_position - 1,
                weights,
                settings,
            )
            return cls(vocabulary, classes, forest)

        nb_partitions = ROWS_PER_TASK.partitions(rows.sparkSession, nb_rows, siblings)
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}
        }
        train_df = repartition_and_sort(encoded_df, nb_partitions, key).select(
            _feature_vector(),
            (class_position - 1.0).alias("label", metadata=label_metadata),
            F.element_at(F.lit(weights), class_position).alias("weight"),
        )
        with cached(train_df):
            return cls(vocabulary, classes, settings.estimator().fit(train_df))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, which depends only on the ten features."""
        if self.forest is None:
            return rows.withColumn("predicted", F.lit(None).cast("string"))
        encoded_df = self.vocabulary.encode(rows)
        if isinstance(self.forest, BinnedForest):
            scored_df = encoded_df.withColumn(
                "_class", self.forest.predicted_class(ENCODED_COLUMNS)
            )
        else:
            scored_df = self.forest.transform(
                encoded_df.select(*rows.columns, _feature_vector())
            )
        return scored_df.select(
            *rows.columns,
            F.get(F.lit(self.classes), F.col("_class").cast("int")).alias("predicted"),
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by their share of the decrease in Gini impurity and flag the top three."""
        if isinstance(self.forest, BinnedForest):
            importances = self.forest.importances()
        else:
            importances = (
                self.forest.featureImportances.toArray().tolist()
                if self.forest
                else [0.0] * len(FEATURES)
            )
        importance_map = F.map_from_arrays(F.lit(list(FEATURES)), F.lit(importances))
        importance_df = self.vocabulary.table.sparkSession.tvf.explode(
            importance_map
        ).toDF("feature", "importance")
        ranked_df = top_n(importance_df, len(FEATURES), F.desc("importance"), "feature")
        return ranked_df.select(
            "feature", "importance", "ranking", (F.col("ranking") <= 3).alias("is_top3")
        )

    def save(self, path: str) -> None:
        """Save the classifier and its encoding, overwriting any model at ``path``."""
        bin_params = (
            {"edges": self.forest.edges}
            if isinstance(self.forest, BinnedForest)
            else {}
        )

        def save_forest() -> None:
            if bin_params:
                self.forest.save_trees(
                    self.vocabulary.table.sparkSession, f"{path}/forest"
                )
            elif self.forest:
                self.forest.write().overwrite().save(f"{path}/forest")

        save_model(
            path, self.vocabulary, {"classes": self.classes} | bin_params, save_forest
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the classifier saved at ``path``."""
        vocabulary, parameters = load_model(spark, path)
        if "edges" in parameters:
            forest = BinnedForest.load(spark, f"{path}/forest", parameters["edges"])
        else:
            forest = (
                RandomForestClassificationModel.load(f"{path}/forest")
                if parameters["classes"]
                else None
            )
        return cls(vocabulary, parameters["classes"], forest)


def _feature_vector() -> Column:
    """Assemble the feature vector. Codes are treated as ordinal because trees only support low-cardinality categories."""
    return array_to_vector(F.array(*ENCODED_COLUMNS).cast("array<double>")).alias(
        "_features"
    )
