"""K-means that fits multiple initialisations (starts) and values of k in shared passes over the data.

MLlib fits one start at a time, so ten starts for seven values of k would scan the data about two
thousand times. Here one scan updates them all: each task computes partial cluster sums for every start
that has not converged, and only those fixed-size aggregates leave the executors. Initial centres are
sampled from the full dataset in the same way.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from pressgauge.execution import TaskRowLimits, cached, repartition_and_sort
from pressgauge.ml import centroids
from pressgauge.ml.sampling import SEED

# Pickle the helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(centroids)

# Below this mean squared distance every point coincides with a centre, so an empty cluster cannot be reseeded.
EPSILON = 1e-12

# When centres keep moving in the same direction, the update is scaled by this factor, which saves about
# a third of the passes. Any factor below 2 still lowers the inertia at every step.
OVER_RELAXATION_FACTOR = 1.9

POINTS_PER_TASK = TaskRowLimits(fewest=5000, most=2_000_000)

# Partial sums from up to this many tasks are collected directly; above that, a shuffle aggregates them first.
MOST_TALLIES_FETCHED = 64


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. A start converges when its squared centre shifts sum to at most ``tolerance``."""

    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = SEED


@dataclass
class KMeansSolution:
    """Cluster centres and their inertia, the sum of squared distances from each point to its nearest centre."""

    centres: np.ndarray
    inertia: float = float("inf")
    last_move: np.ndarray | float = 0.0


def fit_best_solutions(
    rows: DataFrame,
    nb_rows: int,
    key: str,
    columns: Sequence[str],
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, KMeansSolution]:
    """Fit all starts and return the lowest-inertia solution for each k. ``columns`` are standardised coordinates."""
    k_values = sorted(set(k_values))
    if not nb_rows or not k_values:
        return {k: KMeansSolution(np.zeros((k, len(columns))), 0.0) for k in k_values}
    partitions = POINTS_PER_TASK.partitions(rows.sparkSession, nb_rows)
    with cached(
        _pack_points(repartition_and_sort(rows.select(key, *columns), partitions, key))
    ) as blocks:
        init_centres = np.empty((settings.starts, 0, len(columns)))
        for _ in range(k_values[-1]):
            init_centres = np.concatenate(
                [
                    init_centres,
                    _draw_next_centres(blocks, init_centres, settings.seed)[:, None],
                ],
                axis=1,
            )
        starts = {
            k: [KMeansSolution(centres[:k]) for centres in init_centres]
            for k in k_values
        }
        _run_lloyd_iterations(
            rows.select(*columns),
            blocks,
            partitions,
            list(chain.from_iterable(starts.values())),
            settings,
        )
    return {
        k: min(solutions, key=lambda solution: solution.inertia)
        for k, solutions in starts.items()
    }


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's ``sq_distance`` and ``cluster_id``, breaking ties by the lowest ID."""
    candidates = []
    for cluster_id, centre in enumerate(centres.tolist()):
        distance_sql = " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)" for name, value in zip(columns, centre)
        )
        candidates.append(
            F.struct(
                F.expr(distance_sql).alias("sq_distance"),
                F.lit(cluster_id).alias("cluster_id"),
            )
        )
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def _draw_next_centres(
    blocks: DataFrame, init_centres: np.ndarray, seed: int
) -> np.ndarray:
    """Sample each start's next centre with one k-means++ step (Arthur and Vassilvitskii, 2007) over all points.

    The first k centres of a start are a valid initialisation for k clusters, so every k reuses the same steps.
    """
    nb_starts, step, dimensions = init_centres.shape

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, *hash_lists in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            points = centroids.unpack_moments(block.as_buffer(), dimensions)[
                :, centroids.SUMS
            ].T.copy()
            hash_arrays = (hash_list.values.to_numpy() for hash_list in hash_lists)
            sampling_keys = np.array(
                [
                    centroids.kmeans_pp_sampling_keys(points, hashes, centres)
                    for hashes, centres in zip(hash_arrays, init_centres)
                ]
            )
            candidates = points.T[sampling_keys.argmin(axis=1)].tolist()
            yield pa.record_batch(
                {
                    "start": np.arange(nb_starts),
                    "time": sampling_keys.min(axis=1),
                    "point": candidates,
                }
            )

    def hash_keys(start: int) -> Column:
        salts = [F.lit([seed, start, step])[index] for index in range(3)]
        return F.transform("keys", lambda key: F.xxhash64(*salts, key)).alias(
            f"hashes{start}"
        )

    hashed_df = blocks.select("moments", *map(hash_keys, range(nb_starts)))
    candidates_df = hashed_df.mapInArrow(
        sample_candidates, "start long, time double, point array<double>"
    )
    selected_df = candidates_df.groupBy("start").agg(
        F.min(F.struct("time", "point"))["point"]
    )
    return np.array([point for _, point in sorted(selected_df.collect())])


def _pack_points(keyed_points: DataFrame) -> DataFrame:
    """Pack each Arrow batch into one row of keys and binary moments, avoiding conversion on each pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *coordinates = batch.columns
            moments = centroids.moments(np.column_stack(coordinates)).tobytes()
            yield pa.record_batch(
                {
                    "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                    "moments": [moments],
                }
            )

    schema = (
        StructType()
        .add("keys", ArrayType(keyed_points.schema[0].dataType))
        .add("moments", BinaryType())
    )
    return keyed_points.mapInArrow(pack_batches, schema)


def _run_lloyd_iterations(
    points: DataFrame,
    blocks: DataFrame,
    partitions: int,
    moving: list[KMeansSolution],
    settings: KMeansSettings,
) -> None:
    """Run Lloyd's algorithm on all solutions at once, in place. Each final inertia matches the final centres."""
    for iteration in range(1, settings.max_iterations + 1):
        if not moving:
            return
        solution_sums = list(
            zip(
                moving,
                _tally_all(
                    blocks, partitions, [solution.centres for solution in moving]
                ),
            )
        )
        for solution, sums in solution_sums:
            solution.inertia = centroids.inertia(solution.centres, sums)
        if iteration < settings.max_iterations:
            moving = [
                solution
                for solution, sums in solution_sums
                if _update_centres(solution, sums, points, settings)
            ]


def _update_centres(
    solution: KMeansSolution,
    cluster_sums: np.ndarray,
    points: DataFrame,
    settings: KMeansSettings,
) -> bool:
    """Update the centres unless they have converged, and return whether they changed."""
    means = centroids.means(solution.centres, cluster_sums)
    sizes = cluster_sums[:, centroids.WEIGHT]
    if sizes.min() == 0 and solution.inertia > EPSILON * sizes.sum():
        means[sizes.argmin()] = _farthest_point(points, means[sizes > 0])
        solution.centres, solution.last_move = means, 0.0
        return True
    shift = means - solution.centres
    if (shift**2).sum() <= settings.tolerance:
        return False
    same_direction = (shift * solution.last_move).sum() > 0
    solution.centres, solution.last_move = (
        solution.centres + (OVER_RELAXATION_FACTOR if same_direction else 1) * shift,
        shift,
    )
    return True


def _tally_all(
    blocks: DataFrame, partitions: int, solutions: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute the cluster sums of every solution in a single pass over the packed points."""
    k_values = [len(centres) for centres in solutions]
    dimensions = solutions[0].shape[1]
    shape = (sum(k_values), dimensions + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in chain.from_iterable(batch["moments"] for batch in batches):
            sums += centroids.compute_cluster_sums(
                centroids.unpack_moments(block.as_buffer(), dimensions), solutions
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    sums_df = blocks.mapInArrow(aggregate_partition, "cell bigint, amount double")
    if partitions > MOST_TALLIES_FETCHED:
        sums_df = sums_df.groupBy("cell").sum("amount")
    cells, amounts = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.split(
        np.bincount(cells, amounts).reshape(shape), np.cumsum(k_values)[:-1]
    )


def _farthest_point(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    distance = nearest_centre(points.columns, centres)["sq_distance"]
    return np.array(points.orderBy(distance.desc(), *points.columns).first())
