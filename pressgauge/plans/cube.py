"""Pre-aggregate additive measures by day, pillar and sentiment to serve dashboard metrics for any selection.

The dashboard filters only on those three keys, and the other dimensions have low cardinality. The cube therefore has
at most about 200 rows per day regardless of event volume, and changing the selection does not rescan the events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.functions.dates import to_calendar_date
from pressgauge.functions.tallies import ROLLUP_AGGREGATOR
from pressgauge.operators import (
    enrichment,
    geography,
    media,
    overview,
    signals,
    stability,
)
from pressgauge.operators.selection import Selection
from pressgauge.sources import files

CUBE_KEYS = ["added_day", "pilier", "sentiment_proxy"]

# Each event is counted once per dimension. The total dimension has the single item ``all``.
TOTAL_DIMENSION = "total"
DIMENSIONS = [
    TOTAL_DIMENSION,
    "quad_class_label",
    "macro_zone",
    "source_type",
    "media_lang_group",
]

# Derived serving-view columns required to build the cube.
CUBE_INPUT_COLUMNS = (*CUBE_KEYS[1:], *DIMENSIONS[1:], "stability_index")

# Maps each metric to the function that computes it and the dimension it reads.
CUBE_METRICS = {
    "headline_kpis": (overview.headline_kpis, TOTAL_DIMENSION),
    "weekly_anomalies": (signals.weekly_anomalies, TOTAL_DIMENSION),
    "monthly_stability": (stability.monthly_stability, TOTAL_DIMENSION),
    "monthly_quad_counts": (overview.monthly_quad_counts, "quad_class_label"),
    "zone_stats": (geography.zone_stats, "macro_zone"),
    "source_tone_gap": (media.source_tone_gap, "source_type"),
    "tone_by_language": (media.tone_by_language, "media_lang_group"),
}


def build_cube(events: DataFrame) -> DataFrame:
    """Aggregate serving-view events by day added, pillar, sentiment, ``dimension`` and ``item``.

    Events are aggregated once over all dimensions, so only the aggregated rows are unpivoted.
    """
    measures = ROLLUP_AGGREGATOR.totals()
    keyed = events.withColumns(
        {"added_day": to_calendar_date("event_date"), TOTAL_DIMENSION: F.lit("all")}
    )
    aggregated = keyed.groupBy(*CUBE_KEYS, *DIMENSIONS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    unpivoted = aggregated.unpivot(
        [*CUBE_KEYS, *measures], DIMENSIONS, "dimension", "item"
    )
    return unpivoted.groupBy(*CUBE_KEYS, "dimension", "item").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def publish_cube(events: DataFrame, output: str) -> DataFrame:
    """Overwrite the cube under ``output`` and return the stored table."""
    return files.store_table(build_cube(events), _cube_path(output))


def query_cube_metrics(
    spark: SparkSession, output: str, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    """Compute ``CUBE_METRICS`` for a selection using only the cube under ``output``.

    The results match those computed directly from the events.
    """
    if not files.is_complete(spark, _cube_path(output)):
        raise FileNotFoundError(f"no complete cube at {_cube_path(output)}")
    cube = spark.read.parquet(_cube_path(output)).withColumn(
        "event_date", F.col("added_day").cast("timestamp_ntz")
    )
    selected = enrichment.derive_columns(
        cube.filter(selection.matches()), "mois", "semaine"
    )
    return {
        name: metric_fn(_slice_cube(selected, dimension), tally=ROLLUP_AGGREGATOR)
        for name, (metric_fn, dimension) in CUBE_METRICS.items()
    }


def _slice_cube(cube: DataFrame, dimension: str) -> DataFrame:
    return cube.filter(F.col("dimension") == dimension).withColumnRenamed(
        "item", dimension
    )


def _cube_path(output: str) -> str:
    return f"{output}/dashboard_cube"
