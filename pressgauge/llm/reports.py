"""Flat reports of corpus operator results with validation metrics, for auditing and comparing pipeline runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.llm.exact_deviations import exact_vector_sum, squared_deviation
from pressgauge.llm.periodic_runs import find_periodic_runs, longest_run
from pressgauge.llm.whitening import fit_whitening

REPORTED_COMPONENTS = 8


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its longest run, and digests of all runs and the collapsed text.

    ``exponent_milli`` is the number of times the longest run repeats its period, in thousandths.
    """
    runs_df = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "longest", longest_run()
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def build_whitening_report(
    quantized_df: DataFrame, num_components: int = REPORTED_COMPONENTS
) -> DataFrame:
    """Whiten integer vectors (``vec_id``, ``embedding``) and return one row per valid vector and ``component``.

    Each row has the ``whitened`` value, the component's ``explained`` variance ratio, the number of fitted vectors
    ``n`` and the fit's ``identity_error``. ``deviation`` is the vector's squared distance from the mean, scaled by n
    squared to keep it exact. It is null on 64-bit overflow, but ``wide_deviation`` always holds the full value.
    """
    model = fit_whitening(quantized_df, components=num_components)
    vectors = quantized_df.select("vec_id", "embedding")
    embedding = F.col("embedding")
    deviation = squared_deviation(
        embedding, exact_vector_sum(vectors, embedding, len(model.mean)), model.nb_rows
    )
    whitened_df = model.transform(vectors).withColumn("squares", deviation)

    # A non-outer explode would make Spark filter on ``whitened`` first, whitening every vector twice.
    exploded_df = whitened_df.select(
        "vec_id", "squares", F.posexplode_outer("whitened").alias("axis", "whitened")
    )
    return exploded_df.filter(F.isnotnull("axis")).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.nb_rows).cast("bigint").alias("n"),
        F.col("squares").try_cast("bigint").alias("deviation"),
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("axis")]
        .alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
        F.col("squares").alias("wide_deviation"),
    )
