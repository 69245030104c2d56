"""Spark execution utilities for caching, concurrency and partition sizing."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_STEPS = 8

# Events are about 10x larger in memory than in Parquet, so this input size gives partitions of roughly 600 MB.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is preserved, so losing an executor only causes recomputation.

    The cache is materialized eagerly so that downstream query plans know its size and partitioning.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = MAX_CONCURRENT_STEPS
) -> list:
    """Run independent steps concurrently, so stragglers do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count if the input size requires it. AQE coalesces small partitions."""
    required_partitions = ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_CONF, required_partitions)


@dataclass(frozen=True)
class TaskRowLimits:
    """Target minimum (``fewest``) and maximum (``most``) rows per task for an iterative workload."""

    fewest: int
    most: int

    def partitions(
        self, spark: SparkSession, row_count: int, concurrent_jobs: int = 1
    ) -> int:
        """Return the partition count: one per core available to the job, adjusted to fit the row limits."""
        cores_per_job = ceil(spark.sparkContext.defaultParallelism / concurrent_jobs)
        return max(
            2,
            min(cores_per_job, ceil(row_count / self.fewest)),
            ceil(row_count / self.most),
        )


def repartition_and_sort(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` and sort within partitions, so the result does not depend on the input layout."""
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def create_non_adaptive_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Create a session with AQE disabled, to avoid replanning after each stage in a long chain of identical stages.

    It shares the SparkContext and cache with ``spark``, whose configuration is unchanged.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
