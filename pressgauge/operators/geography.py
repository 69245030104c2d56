"""Geographic distribution of events and tension: zone statistics, map points and the heat-map grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions import labels, places, scores
from pressgauge.functions.places import LATITUDE_COL, LONGITUDE_COL
from pressgauge.functions.tallies import EVENT_AGGREGATOR, EventAggregator
from pressgauge.operators.grouping import group_by_period
from pressgauge.operators.ranking import nth_smallest
from pressgauge.operators.scaling import minmax_scale, scaled_means
from pressgauge.sources.schemas import INGEST_SEQ, EVENT_ID

MAP_COLUMNS = (
    EVENT_ID,
    LATITUDE_COL,
    LONGITUDE_COL,
    "macro_zone",
    "actiongeo_fullname",
    "pilier",
    "avgtone",
    "event_date",
    "actor1name",
)


def with_country(events: DataFrame) -> DataFrame:
    """Add ``country`` from the location's raw country code, dropping events where it is null or empty."""
    return events.withColumn("country", F.col("actiongeo_countrycode")).filter(
        F.col("country") != ""
    )


def filter_geolocated(events: DataFrame) -> DataFrame:
    """Keep events with a non-null latitude and longitude, even if the values are out of range."""
    return events.filter(F.isnotnull(LATITUDE_COL) & F.isnotnull(LONGITUDE_COL))


def zone_stats(
    events: DataFrame,
    zones: labels.ThresholdScale = places.MACRO_ZONE_SCALE,
    tally: EventAggregator = EVENT_AGGREGATOR,
) -> DataFrame:
    """Aggregate volume, tone, impact, stability, conflict and negative coverage rates, and tension by latitude zone."""
    conflict_pct = tally.percent(tally.conflicts())
    return (
        _filter_known_zone(events, zones)
        .groupBy("macro_zone")
        .agg(
            places.zone_order("macro_zone", zones).alias("zone_order"),
            tally.count().alias("nb_events"),
            tally.mean("avgtone").alias("tone_moyen"),
            tally.mean("goldsteinscale").alias("goldstein_moyen"),
            tally.mean("stability_index").alias("stability_moyen"),
            conflict_pct.alias("pct_conflit"),
            tally.percent(tally.count(scores.is_negative())).alias("pct_negatif"),
            labels.ZONE_CONFLICT_SCALE(conflict_pct).alias("tension"),
        )
    )


def zone_extremes(zones: DataFrame) -> DataFrame:
    """Return the highest- and lowest-conflict zones from :func:`zone_stats`. Ties go to the southernmost zone."""

    def first_by(extreme: str, conflict_order: Column) -> Column:
        stats = F.struct(
            F.lit(extreme).alias("extreme"),
            "macro_zone",
            "pct_conflit",
            "tone_moyen",
            "stability_moyen",
        )
        return F.min_by(stats, F.struct(conflict_order, "zone_order"))

    conflict_pct = F.col("pct_conflit")
    extremes = F.array_compact(
        F.array(first_by("highest", -conflict_pct), first_by("lowest", conflict_pct))
    )
    return zones.agg(extremes.alias("both")).select(F.inline("both"))


def zone_monthly_tone(events: DataFrame) -> DataFrame:
    """Compute mean tone per month and latitude zone."""
    return group_by_period(_filter_known_zone(events), "mois", "macro_zone").agg(
        F.avg("avgtone").alias("tone_moyen")
    )


def map_points(events: DataFrame, limit: int = 5000) -> DataFrame:
    """Return the map columns of the first ``limit`` geolocated events, by ingest sequence if present, else by id.

    The cutoff is computed from the sort column alone, so full rows are merged only for the selected points.
    """
    sort_col = INGEST_SEQ if INGEST_SEQ in events.columns else EVENT_ID
    points = filter_geolocated(events).filter(
        F.col(sort_col) <= nth_smallest(filter_geolocated(events), sort_col, limit)
    )
    return points.orderBy(sort_col).limit(limit).select(*MAP_COLUMNS)


def tension_index(
    events: DataFrame, zones: labels.ThresholdScale = places.LATITUDE_ZONE_SCALE
) -> DataFrame:
    """Return geolocated events as points weighted by tension, min-max scaled to 0-100 over those events."""
    points = filter_geolocated(events).select(
        EVENT_ID,
        LATITUDE_COL,
        LONGITUDE_COL,
        zones(LATITUDE_COL).alias("lat_zone"),
        scores.raw_tension().alias("tension_raw"),
    )
    return minmax_scale(points, "tension_raw", "tension_index")


def zone_tension(
    events: DataFrame, zones: labels.ThresholdScale = places.LATITUDE_ZONE_SCALE
) -> DataFrame:
    """Compute volume, size relative to the largest zone, mean tension, tension level and centroid per latitude zone."""
    stats = scaled_means(
        filter_geolocated(events),
        [zones(LATITUDE_COL).alias("lat_zone")],
        scores.raw_tension(),
        "tension_index",
        F.count("*").alias("nb_events"),
        F.avg("avgtone").alias("avg_tone"),
        F.avg("goldsteinscale").alias("avg_goldstein"),
        F.avg(LATITUDE_COL).alias("lat"),
        F.avg(LONGITUDE_COL).alias("lon"),
    )
    return stats.select(
        "lat_zone",
        "nb_events",
        (F.col("nb_events") / F.max("nb_events").over(Window.partitionBy())).alias(
            "relative_size"
        ),
        "tension_index",
        "avg_tone",
        "avg_goldstein",
        "lat",
        "lon",
        labels.TENSION_LEVEL_SCALE("tension_index").alias("tension_level"),
    )


def tension_grid(events: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Compute the event count and the total and mean tension per grid cell.

    Events with out-of-range coordinates are included in the scaling but excluded from the grid.
    """
    return (
        tension_index(events)
        .filter(places.valid_coordinates())
        .groupBy(
            F.floor(F.col(LATITUDE_COL) / cell_degrees).alias("cell_lat"),
            F.floor(F.col(LONGITUDE_COL) / cell_degrees).alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("nb_events"),
            F.sum("tension_index").alias("tension_sum"),
            F.avg("tension_index").alias("tension_mean"),
        )
    )


def _filter_known_zone(
    events: DataFrame, zones: labels.ThresholdScale = places.MACRO_ZONE_SCALE
) -> DataFrame:
    return events.filter(
        F.isnotnull("macro_zone") & ~F.col("macro_zone").eqNullSafe(zones.missing)
    )
