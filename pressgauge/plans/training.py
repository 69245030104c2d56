"""Train, evaluate and save the classifier and clustering models, and score events with the saved models."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.ml import clustering, evaluation, features, sampling
from pressgauge.ml.classifier import ForestSettings, SentimentClassifier
from pressgauge.ml.clustering import EventClustering
from pressgauge.ml.encoding import join_vocabularies
from pressgauge.ml.features import LABEL, ROW_ID, SENTIMENT_CLASSES
from pressgauge.ml.forest import CACHED_ROWS_PER_CORE
from pressgauge.ml.kmeans import KMeansSettings
from pressgauge.plans.publishing import publish
from pressgauge.sources import training_files
from pressgauge.sources.schemas import EVENT_ID
from pressgauge.sources.scratch import materialize, temporary_tables

CLASS_SHARE_COLUMNS = dict(
    zip(("pct_negatif", "pct_neutre", "pct_positif"), SENTIMENT_CLASSES)
)


@dataclass(frozen=True)
class ModelStore:
    """Storage for the fitted classifier and clustering models under a ``root`` directory."""

    spark: SparkSession
    root: str

    @property
    def classifier_path(self) -> str:
        """Path to the saved sentiment classifier."""
        return f"{self.root}/models/classifier"

    @property
    def clustering_path(self) -> str:
        """Path to the saved event clustering model."""
        return f"{self.root}/models/clustering"

    def score(self, gold: DataFrame) -> DataFrame:
        """Return each Gold event's actual sentiment, predicted sentiment and cluster, using only the saved models."""
        classifier = SentimentClassifier.load(self.spark, self.classifier_path)
        cluster_model = EventClustering.load(self.spark, self.clustering_path)
        events = features.gold_training_set(gold)
        events, (classifier_vocab, cluster_vocab) = join_vocabularies(
            events, classifier.vocabulary, cluster_model.space.vocabulary
        )
        classifier = replace(classifier, vocabulary=classifier_vocab)
        cluster_model = replace(
            cluster_model, space=replace(cluster_model.space, vocabulary=cluster_vocab)
        )
        scored = classifier.predict(cluster_model.assign(events))
        return scored.select(EVENT_ID, LABEL, "predicted", "cluster_id")


@temporary_tables()
def run_training(
    spark: SparkSession,
    input_path: str,
    output: str,
    clusters: int = clustering.DEFAULT_CLUSTERS,
    input_format: str = "csv",
    forest: ForestSettings = ForestSettings(),
    kmeans: KMeansSettings = KMeansSettings(),
    fits_at_once: int | None = None,
) -> DataFrame:
    """Train on the labelled events at ``input_path``, write reports and models to ``output``, and return a summary.

    ``input_format`` is one of ``training_files.FORMATS``. The clustering, holdout and cross-validation fits are
    independent. ``fits_at_once`` limits how many of them run and cache their data concurrently; see ``run_fits``.
    """
    if clusters < 1 or (fits_at_once is not None and fits_at_once < 1):
        raise ValueError("the numbers of clusters and of fits at once must be positive")
    records = materialize(
        training_files.read_labelled_events(spark, input_path, input_format), "records"
    )
    prepared = features.training_set(records)
    fits = [
        partial(train_clustering, prepared, output, clusters, kmeans),
        partial(train_classifier, prepared, output, forest),
        *evaluation.build_fold_fits(prepared, forest),
    ]
    clustering_tables, classifier_tables, *fold_scores = evaluation.run_fits(
        prepared, fits, fits_at_once, CACHED_ROWS_PER_CORE
    )
    cv_tables = publish(
        {"cross_validation": evaluation.fold_summary(fold_scores)}, output
    )
    return _build_training_summary(
        records.count(), clustering_tables | classifier_tables | cv_tables, clusters
    )


def train_classifier(
    prepared: DataFrame, output: str, settings: ForestSettings
) -> dict[str, DataFrame]:
    """Fit and save the classifier, and publish the class weights and holdout evaluation reports."""
    holdout = evaluation.Holdout.fit(prepared, settings)
    holdout.classifier.save(ModelStore(prepared.sparkSession, output).classifier_path)
    outcomes = holdout.outcomes()
    tables = {
        "class_weights": sampling.class_weights(prepared),
        "classification_report": evaluation.classification_report(
            outcomes, holdout.classifier.classes
        ),
        "confusion_matrix": evaluation.confusion_matrix(outcomes),
        "feature_importance": holdout.classifier.feature_importance(),
    }
    return publish(tables, output)


def train_clustering(
    prepared: DataFrame, output: str, clusters: int, settings: KMeansSettings
) -> dict[str, DataFrame]:
    """Fit and save the clustering model, and publish its assignments, profiles, PCA projection and elbow curve."""
    spark = prepared.sparkSession
    row_count = prepared.count()
    models_by_k = EventClustering.fit_each(
        prepared, [clusters, *clustering.elbow_range(row_count)], settings
    )
    models_by_k[clusters].save(ModelStore(spark, output).clustering_path)
    assignments = models_by_k[clusters].assign(prepared)
    diagnostics = {
        "elbow_curve": clustering.elbow_curve(spark, models_by_k, row_count),
        "pca_projection": clustering.pca_projection(assignments),
    }
    return publish(build_cluster_tables(assignments) | diagnostics, output)


def build_cluster_tables(assignments: DataFrame) -> dict[str, DataFrame]:
    """Build the cluster assignment and cluster profile tables."""
    return {
        "event_clusters": assignments.select(ROW_ID, "cluster_id", "sq_distance"),
        "cluster_profiles": clustering.cluster_profiles(assignments),
    }


def _build_training_summary(
    rows_read: int, tables: dict[str, DataFrame], clusters: int
) -> DataFrame:
    """Build a one-row summary from the published tables, so it is always consistent with them."""

    def sum_or_zero(name: str, condition: Column | None = None) -> Column:
        return F.zeroifnull(
            F.sum(name if condition is None else F.when(condition, F.col(name)))
        )

    metrics_by_table = {
        "class_weights": [
            sum_or_zero("class_rows").alias("rows_prepared"),
            sum_or_zero("train_rows").alias("train_rows"),
            (sum_or_zero("class_rows") - sum_or_zero("train_rows")).alias("test_rows"),
            *(
                sum_or_zero("class_pct", F.col(LABEL) == label).alias(name)
                for name, label in CLASS_SHARE_COLUMNS.items()
            ),
            F.lit(clusters).alias("nb_clusters"),
        ],
        "classification_report": [
            F.max("accuracy").alias("accuracy"),
            (
                sum_or_zero("recall_score", F.col("item").isin(*SENTIMENT_CLASSES)) / 3
            ).alias("macro_recall"),
        ],
        "cross_validation": [
            F.max("cv_mean").alias("cv_mean"),
            F.max("cv_std").alias("cv_std"),
        ],
        "event_clusters": [sum_or_zero("sq_distance").alias("inertia")],
    }
    subqueries = {
        name: tables[name].agg(F.struct(*columns)).scalar()
        for name, columns in metrics_by_table.items()
    }
    summary = (
        tables["class_weights"]
        .sparkSession.range(1)
        .select(F.lit(rows_read).cast("bigint").alias("rows_read"))
    )
    return summary.withColumns(subqueries).select(
        "rows_read", *(f"{name}.*" for name in subqueries)
    )
