"""Coordinates and latitude zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.labels import ThresholdScale
from pressgauge.functions.values import ColumnOrName, as_column

LATITUDE_COL = "actiongeo_lat"
LONGITUDE_COL = "actiongeo_long"

# The home country's latitude bands from north to south: four for the dashboard, three for exploration.
MACRO_ZONE_SCALE = ThresholdScale(
    (
        (">=", 10, "Nord . Zone frontaliere"),
        (">=", 8, "Centre . Borgou / Collines"),
        (">=", 6.8, "Sud . Plateau / Zou"),
    ),
    rest="Littoral . Cotonou / Porto-Novo",
    missing="Non localisé",
)
LATITUDE_ZONE_SCALE = ThresholdScale(
    ((">=", 10, "Nord"), (">=", 7.5, "Centre")), rest="Sud"
)


def valid_coordinates(
    latitude: ColumnOrName = LATITUDE_COL, longitude: ColumnOrName = LONGITUDE_COL
) -> Column:
    """Check whether both coordinates are non-null and within range. Never returns null."""
    return F.coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), F.lit(False))


def zone_order(zone: ColumnOrName, scale: ThresholdScale = MACRO_ZONE_SCALE) -> Column:
    """Return the 1-based position of a zone from south to north."""
    return F.array_position(F.lit(scale.labels[::-1]), as_column(zone)).cast("int")
