"""A scalable, histogram-based random forest, trained with one full pass over the data per tree level.

MLlib stores a bootstrap count and a node ID per row and tree, about a kilobyte per row. Here a row is stored as one byte
per feature, its label and a hash, from which each pass recomputes both. Each task builds histograms by open node, bin
and class, a shuffle sums them per tree, and only the updated trees are collected to the driver. Counts are integers and
sampling is hash-based, so the result is independent of partitioning and cluster size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil, sqrt
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import TaskRowLimits, cached
from pressgauge.ml import trees
from pressgauge.ml.sampling import SEED
from pressgauge.sources import files

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(trees)

BINNED_ROWS_PER_TASK = TaskRowLimits(fewest=50_000, most=1_000_000)

# This many binned rows use as much memory as one full MLlib task.
CACHED_ROWS_PER_CORE = 12_000_000

# As in MLlib, bin edges are computed from a random sample of this size. The trees are trained on all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000

# Arrow batches are scored in groups of this size, because each prediction call has a fixed cost per tree.
BATCHES_PER_PREDICTION = 16

TREE_SCHEMA = (
    "number long, depth long, nb_open long,"
    " feature array<long>, cut array<long>, left array<long>, weights array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Two rows per leaf is MLlib's closest equivalent to requiring five rows to split."""

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 2
    seed: int = SEED

    def estimator(self) -> RandomForestClassifier:
        """Build the MLlib estimator. Caching node IDs avoids traversing every tree from its root at each level."""
        return RandomForestClassifier(
            featuresCol="_features",
            weightCol="weight",
            predictionCol="_class",
            probabilityCol="",
            rawPredictionCol="",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,
        )


@dataclass(frozen=True)
class BinnedForest:
    """A fitted forest: the bin ``edges`` of each feature, and the trees (``members``) that split on those bins."""

    edges: list[list[float]]
    members: list[trees.Tree]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        nb_rows: int,
        key: str,
        features: Sequence[str],
        label: Column,
        class_weights: list[float],
        settings: ForestSettings = ForestSettings(),
    ) -> Self:
        """Fit a forest using Gini impurity. ``label`` indexes ``class_weights``; ``key`` seeds each row's sampling."""
        row_hash = F.xxhash64(F.lit("bootstrap"), F.lit(settings.seed), key)
        examples = rows.select(
            row_hash.alias("draw"), label.alias("label"), *_feature_columns(features)
        )
        sample = (
            examples.orderBy(*examples.columns).limit(BIN_EDGE_SAMPLE_ROWS).toArrow()
        )
        edges = [trees.bin_edges(column.to_numpy()) for column in sample.columns[2:]]
        with cached(
            _pack_examples(
                examples.repartition(
                    _partition_count(rows.sparkSession, nb_rows), "draw"
                ),
                edges,
            )
        ) as blocks:
            return cls(
                edges, _grow_trees(blocks, len(features), class_weights, settings)
            )

    def predicted_class(self, features: Sequence[str]) -> Column:
        """Return a column with the predicted class index."""
        edges, members = self.edges, self.members

        @F.pandas_udf("long")
        def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            binned = (
                trees.bin_features(
                    [column.to_numpy() for _, column in batch.items()], edges
                )
                for batch in batches
            )
            for group in batched(binned, BATCHES_PER_PREDICTION):
                yield pd.Series(trees.predict_classes(members, np.concatenate(group)))

        return predict_batches(F.struct(*_feature_columns(features)))

    def importances(self) -> list[float]:
        """Return each feature's normalised impurity decrease, averaged over the trees with at least one split."""
        return trees.to_proportions(
            sum(trees.importances(tree, len(self.edges)) for tree in self.members)
        ).tolist()

    def save_trees(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with one row per tree."""
        rows = [
            pa.record_batch(trees.tree_to_columns(tree_id, tree))
            for tree_id, tree in enumerate(self.members)
        ]
        files.write_table(
            spark.createDataFrame(pa.Table.from_batches(rows), TREE_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, edges: list[list[float]]) -> Self:
        """Load a forest from the trees stored at ``path`` and the given bin ``edges``."""
        trees_by_id = _collect_trees(spark.read.schema(TREE_SCHEMA).parquet(path))
        return cls(edges, [trees_by_id[tree_id] for tree_id in range(len(trees_by_id))])


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [
        F.col(name).cast("double").alias(f"value{index}")
        for index, name in enumerate(features)
    ]


def _partition_count(spark: SparkSession, nb_rows: int) -> int:
    """Return the partition count. Tasks take equally long, so counts above the core count round up to full waves."""
    partitions = BINNED_ROWS_PER_TASK.partitions(spark, nb_rows)
    cores = spark.sparkContext.defaultParallelism
    return partitions if partitions <= cores else ceil(partitions / cores) * cores


def _pack_examples(examples: DataFrame, edges: list[list[float]]) -> DataFrame:
    """Bin and pack each Arrow batch into one row of binary columns, avoiding per-value conversion on each pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, labels, *values = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            arrays = (
                trees.bin_features(values, edges),
                labels.astype(np.int32),
                hashes.astype(np.uint32),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "labels", "hashes"]
            )

    return examples.mapInArrow(
        pack_batches, "bins binary, labels binary, hashes binary"
    )


def _grow_trees(
    blocks: DataFrame,
    nb_features: int,
    class_weights: list[float],
    settings: ForestSettings,
) -> list[trees.Tree]:
    """Grow each tree on its own bootstrap sample, with ceil(sqrt(nb_features)) random candidate features per node."""
    rng = np.random.default_rng(settings.seed % 2**64)
    multipliers = rng.integers(2**32, size=settings.trees, dtype=np.uint32) | 1
    trees_by_id = dict.fromkeys(range(settings.trees), trees.root(len(class_weights)))
    nb_candidates = ceil(sqrt(nb_features))
    for _ in range(settings.max_depth):
        active_trees = {
            tree_id: (
                tree,
                rng.random((nb_features, tree.nb_open)).argsort(axis=0)[:nb_candidates],
                multipliers[tree_id],
            )
            for tree_id, tree in trees_by_id.items()
            if tree.nb_open
        }
        if active_trees:
            trees_by_id |= _grow_level(
                blocks, active_trees, nb_features, class_weights, settings.min_leaf_rows
            )
    return list(trees_by_id.values())


def _grow_level(
    blocks: DataFrame,
    active_trees: dict[int, tuple],
    nb_features: int,
    class_weights: list[float],
    min_leaf_rows: int,
) -> dict[int, trees.Tree]:
    """Add one level to each tree in ``active_trees`` in a single pass over the data."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = [row for batch in batches for row in batch.to_pylist()]
        bins, labels, hashes = (
            np.frombuffer(b"".join(row[name] for row in packed_rows), dtype)
            for name, dtype in (
                ("bins", np.uint8),
                ("labels", np.int32),
                ("hashes", np.uint32),
            )
        )
        bins = bins.reshape(-1, nb_features)
        split_masks = trees.compute_split_masks(bins)
        for tree_id, (tree, candidate_features, multiplier) in active_trees.items():
            counts = trees.compute_histograms(
                tree, candidate_features, multiplier, bins, labels, hashes, split_masks
            )
            yield pa.record_batch({"number": [tree_id], "counts": [counts.tobytes()]})

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(np.int64)
        for batch in batches:
            for tree_id, counts in zip(batch["number"].to_pylist(), batch["counts"]):
                histograms[tree_id] += np.frombuffer(counts.as_buffer(), np.int32)
        for tree_id, counts in histograms.items():
            tree, candidate_features, _ = active_trees[tree_id]
            updated_tree = trees.split_open_nodes(
                tree, candidate_features, counts, class_weights, min_leaf_rows
            )
            yield pa.record_batch(trees.tree_to_columns(tree_id, updated_tree))

    histograms_df = blocks.mapInArrow(build_histograms, "number long, counts binary")
    # Use as many reduce tasks as map tasks (at most one per tree), so a reducer's input does not grow with the table.
    by_tree = histograms_df.repartitionById(
        min(len(active_trees), blocks.rdd.getNumPartitions()),
        F.col("number").cast("int"),
    )
    return _collect_trees(by_tree.mapInArrow(split_nodes, TREE_SCHEMA))


def _collect_trees(table: DataFrame) -> dict[int, trees.Tree]:
    trees_by_id = {}
    for tree_id, depth, nb_open, *arrays in zip(*table.toArrow().columns):
        feature, cut, left, weights = (array.values.to_numpy() for array in arrays)
        nodes = (feature, cut.astype(np.uint8), left, weights.reshape(len(left), -1))
        trees_by_id[tree_id.as_py()] = trees.Tree(
            depth.as_py(), nb_open.as_py(), *nodes
        )
    return trees_by_id
