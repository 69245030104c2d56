"""Test that multi-step jobs return the same results when all executor state is lost between steps."""

import pytest

from pressgauge.ml import kmeans
from pressgauge.operators import network
from pressgauge.queries import learning, learning_sql, media, media_sql
from pressgauge.sources import files
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.samples import table


@pytest.fixture(autouse=True)
def losing_executors(spark, monkeypatch, many_partitions):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks after each write and k-means pass."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def inject_executor_loss(func):
        def wrapper(*args):
            result = func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    monkeypatch.setattr(files, "write_table", inject_executor_loss(files.write_table))
    monkeypatch.setattr(kmeans, "_tally_all", inject_executor_loss(kmeans._tally_all))


def test_box_stats_and_ordinal_encoding_tolerate_executor_loss(spark, awkward_dir):
    assert_same_rows(
        media.tone_box_stats(spark, awkward_dir),
        run_sql(media_sql.TONE_BOX_STATS, awkward_dir),
    )
    assert_same_rows(
        learning.ordinal_encode(spark, awkward_dir),
        run_sql(learning_sql.ORDINAL_CODES, awkward_dir),
    )


def test_graph_algorithms_tolerate_executor_loss(spark):
    ring_df = table(
        spark,
        "actor1name string, actor2name string",
        *((f"A{n}", f"A{(n + 1) % 20}") for n in range(20)),
    )
    assert set(
        collect_sorted_rows(network.actor_components(ring_df).drop("actor"))
    ) == {(2, "A0", 20)}
    influence = collect_sorted_rows(network.actor_influence_rank(ring_df, damping=0.7))
    assert [score for _, score in influence] == pytest.approx([0.05] * 20)


def test_kmeans_tolerates_executor_loss(spark):
    df = spark.range(10_000).selectExpr("id", "id / 1000 AS x")
    solution = kmeans.fit_best_solutions(
        df, 10_000, "id", ["x"], [2], kmeans.KMeansSettings(starts=2)
    )[2]
    assert sorted(solution.centres.ravel()) == pytest.approx([2.5, 7.5], abs=0.02)
