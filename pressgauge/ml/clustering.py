"""K-means clustering of events, with an elbow curve for choosing k, a 2D PCA projection and cluster profiles."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressgauge.ml.encoding import STANDARDIZED_COLUMNS, FeatureSpace
from pressgauge.ml.features import ROW_ID
from pressgauge.ml.kmeans import KMeansSettings, fit_best_solutions, nearest_centre
from pressgauge.ml.storage import load_model, save_model
from pressgauge.operators.grouping import profile_groups

DEFAULT_CLUSTERS = 4
MAX_ELBOW_CLUSTERS = 8


@dataclass(frozen=True)
class EventClustering:
    """A fitted k-means model: its feature ``space``, cluster ``centres`` and ``inertia`` on the training data."""

    space: FeatureSpace
    centres: np.ndarray
    inertia: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        k: int = DEFAULT_CLUSTERS,
        settings: KMeansSettings = KMeansSettings(),
        key: str = ROW_ID,
    ) -> Self:
        """Standardise the prepared rows and fit k-means, keeping the best of several initialisations."""
        return cls.fit_each(df, [k], settings, key)[k]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        k_values: Iterable[int],
        settings: KMeansSettings = KMeansSettings(),
        key: str = ROW_ID,
    ) -> dict[int, Self]:
        """Fit one model for each k in ``k_values``, sharing the same passes over the data."""
        space = FeatureSpace.fit(df)
        solutions = fit_best_solutions(
            space.standardize(df),
            space.nb_rows,
            key,
            STANDARDIZED_COLUMNS,
            k_values,
            settings,
        )
        return {
            k: cls(space, solution.centres, solution.inertia)
            for k, solution in solutions.items()
        }

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the standardised features, the ``cluster_id`` of the nearest centre and the ``sq_distance`` to it."""
        scaled_df = self.space.standardize(df)
        clustered_df = scaled_df.withColumn(
            "_nearest", nearest_centre(STANDARDIZED_COLUMNS, self.centres)
        )
        return clustered_df.select(
            *scaled_df.columns, "_nearest.cluster_id", "_nearest.sq_distance"
        )

    def save(self, path: str) -> None:
        """Save the model with its encoding and scaling, overwriting any model at ``path``."""
        scaling = {
            "means": self.space.means,
            "deviations": self.space.deviations,
            "nb_rows": self.space.nb_rows,
        }
        parameters = {
            "scaling": scaling,
            "centres": self.centres.tolist(),
            "inertia": self.inertia,
        }
        save_model(path, self.space.vocabulary, parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""
        vocabulary, parameters = load_model(spark, path)
        return cls(
            FeatureSpace(vocabulary, **parameters["scaling"]),
            np.array(parameters["centres"]),
            parameters["inertia"],
        )


def elbow_range(nb_rows: int) -> range:
    """Return the candidate values of k: 2 to 8 but below the row count, or just 2 for two rows."""
    return (
        range(2, 3)
        if nb_rows == 2
        else range(2, min(MAX_ELBOW_CLUSTERS, nb_rows - 1) + 1)
    )


def elbow_curve(
    spark: SparkSession, models_by_k: Mapping[int, EventClustering], nb_rows: int
) -> DataFrame:
    """Return the inertia for each k in :func:`elbow_range`. A good k is where the curve starts to flatten."""
    k_values = list(elbow_range(nb_rows))
    inertias = F.lit([models_by_k[k].inertia for k in k_values]).cast("array<double>")
    curve_df = spark.tvf.explode(
        F.map_from_arrays(F.lit(k_values).cast("array<int>"), inertias)
    ).toDF("k", "inertia")
    return curve_df.select(
        "k", F.lit(nb_rows).cast("bigint").alias("nb_rows"), "inertia"
    )


def pca_projection(clustered_df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Project clustered events onto the first two principal components, with each component's explained variance ratio.

    If the data has no variance, every event is projected to the origin and the ratios are null.
    """
    features = F.array(*STANDARDIZED_COLUMNS)
    axes, explained_variance = np.zeros((2, len(STANDARDIZED_COLUMNS))), [None, None]
    if not clustered_df.filter(
        features != F.array_repeat(F.lit(0.0), len(STANDARDIZED_COLUMNS))
    ).isEmpty():
        model = PCA(k=2, inputCol="point").fit(
            clustered_df.select(array_to_vector(features).alias("point"))
        )
        axes, explained_variance = (
            model.pc.toArray().T,
            model.explainedVariance.toArray().tolist(),
        )
    pc1, pc2 = (
        sum(F.col(name) * loading for name, loading in zip(STANDARDIZED_COLUMNS, axis))
        for axis in axes.tolist()
    )
    return clustered_df.select(
        key,
        pc1.alias("pc1"),
        pc2.alias("pc2"),
        F.lit(explained_variance[0]).cast("double").alias("explained_1"),
        F.lit(explained_variance[1]).cast("double").alias("explained_2"),
        "cluster_id",
    )


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Summarise each cluster: size, mean tone, coverage and impact to two decimals, and modal category and department."""
    mean_columns = {
        "avg_tone": "avgtone",
        "avg_articles": "numarticles",
        "avg_goldstein": "goldsteinscale",
    }
    mode_columns = {"top_event": "event_category", "top_dept": "department"}
    return profile_groups(
        clustered_df, ["cluster_id"], mode_columns, mean_columns
    ).select(
        "cluster_id",
        F.sum("nb_events").over(Window.partitionBy()).alias("total_events"),
        "nb_events",
        *(F.bround(name, 2).alias(name) for name in mean_columns),
        *mode_columns,
    )
