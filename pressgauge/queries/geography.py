"""Geographic queries on zones, map points and tension in the home country."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators import geography
from pressgauge.queries.inputs import read_dated_events, read_serving_events


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, tone, stability and conflict metrics for the four latitude zones."""
    return geography.zone_stats(
        read_serving_events(
            spark, data_dir, "macro_zone", "stability_index", "sentiment_proxy"
        )
    )


def zone_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with the highest and lowest conflict share."""
    return geography.zone_extremes(zone_stats(spark, data_dir))


def zone_monthly_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tone per latitude zone and month."""
    return geography.zone_monthly_tone(
        read_serving_events(spark, data_dir, "mois", "macro_zone")
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 geolocated events for the map."""
    return geography.map_points(
        read_serving_events(spark, data_dir, "macro_zone", "pilier")
    )


def tension_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geolocated event's tension index, scaled from 0 to 100."""
    return geography.tension_index(read_dated_events(spark, data_dir))


def zone_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the north, centre and south zones by mean tension."""
    return geography.zone_tension(read_dated_events(spark, data_dir))


def tension_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tension on a quarter-degree grid for a heat map."""
    return geography.tension_grid(read_dated_events(spark, data_dir))
