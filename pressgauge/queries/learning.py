"""Queries that prepare training data and fit, evaluate and apply the classification and clustering models."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.execution import run_concurrently
from pressgauge.ml import clustering, evaluation, features, sampling
from pressgauge.ml.clustering import EventClustering
from pressgauge.ml.encoding import (
    CODE_COLUMNS,
    STANDARDIZED_COLUMNS,
    FeatureSpace,
    Vocabulary,
)
from pressgauge.ml.evaluation import Holdout
from pressgauge.ml.features import LABEL, ROW_ID
from pressgauge.plans import training
from pressgauge.plans.publishing import publish
from pressgauge.queries.inputs import (
    read_clean_events,
    resolve_output_folder,
    table_path,
)
from pressgauge.sources import files, schemas, training_files
from pressgauge.sources.schemas import EVENT_ID


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training CSV lines into typed records, flagging malformed ones."""
    lines_df = files.read_parquet_with_schema(
        spark, table_path(data_dir, "training_csv"), schemas.TRAINING_LINES
    )
    return training_files.parse_lines(lines_df)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled events with their ten features, dropping incomplete rows."""
    labeled_df = files.read_parquet_with_schema(
        spark, table_path(data_dir, "training_events"), schemas.TRAINING_EVENTS
    )
    return features.training_set(labeled_df)


def gold_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the training features and label for every Gold event."""
    return features.gold_training_set(
        read_clean_events(spark, data_dir, "pilier_label")
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode Gold events with a vocabulary fitted on the labeled events; unseen categories map to -1."""
    vocabulary = Vocabulary.fit(training_set(spark, data_dir))
    return vocabulary.encode(gold_training_set(spark, data_dir)).select(
        EVENT_ID, *CODE_COLUMNS.values()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labeled rows to an 80/20 train/test split, stratified by class."""
    return sampling.stratified_split(
        training_set(spark, data_dir).select(ROW_ID, LABEL)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the balanced class weights for the training split."""
    return sampling.class_weights(training_set(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ten features and scale them to zero mean and unit variance."""
    features_df = training_set(spark, data_dir)
    return (
        FeatureSpace.fit(features_df)
        .standardize(features_df)
        .select(ROW_ID, *STANDARDIZED_COLUMNS)
    )


def sentiment_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the training split and return predictions for both splits."""
    holdout = Holdout.fit(training_set(spark, data_dir))
    return holdout.classifier.predict(holdout.rows).select(
        ROW_ID, LABEL, "split", "predicted"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's precision, recall and F1 on the holdout set."""
    holdout = Holdout.fit(training_set(spark, data_dir))
    return evaluation.classification_report(
        holdout.outcomes(), holdout.classifier.classes
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's confusion matrix on the holdout set."""
    return evaluation.confusion_matrix(
        Holdout.fit(training_set(spark, data_dir)).outcomes()
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance."""
    return Holdout.fit(training_set(spark, data_dir)).classifier.feature_importance()


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate classifier accuracy with stratified 5-fold cross-validation."""
    return evaluation.cross_validation(training_set(spark, data_dir))


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled row to one of four clusters, with its squared distance to the centroid."""
    return _assign_clusters(spark, data_dir).select(ROW_ID, "cluster_id", "sq_distance")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia for k = 2 to 8 to help choose the number of clusters."""
    features_df = training_set(spark, data_dir)
    num_rows = features_df.count()
    return clustering.elbow_curve(
        spark,
        EventClustering.fit_each(features_df, clustering.elbow_range(num_rows)),
        num_rows,
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labeled row onto the first two principal components, with its cluster assignment."""
    return clustering.pca_projection(_assign_clusters(spark, data_dir))


def cluster_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cluster assignments and return a profile of each cluster."""
    tables = training.build_cluster_tables(_assign_clusters(spark, data_dir))
    return publish(tables, resolve_output_folder(spark, output))["cluster_profiles"]


def score_with_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save both models, reload them, and score every Gold event."""
    features_df = training_set(spark, data_dir)
    model_store = training.ModelStore(spark, resolve_output_folder(spark, output))
    run_concurrently(
        spark,
        lambda: Holdout.fit(features_df).classifier.save(model_store.classifier_path),
        lambda: EventClustering.fit(features_df).save(model_store.clustering_path),
    )
    return model_store.score(read_clean_events(spark, data_dir, "pilier_label"))


def run_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = clustering.DEFAULT_CLUSTERS,
) -> DataFrame:
    """Run the full training job on the training CSV lines and return a one-row summary."""
    lines_path = table_path(data_dir, "training_csv")
    return training.run_training(
        spark,
        lines_path,
        resolve_output_folder(spark, output),
        clusters,
        input_format="lines",
    )


def _assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = training_set(spark, data_dir)
    return EventClustering.fit(features_df).assign(features_df)
