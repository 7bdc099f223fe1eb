"""Validation and repair of coordinates in degrees, and spherical and planar distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemart.functions.values import column

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ("latitude", "longitude")


def is_swapped(latitude: Column | str, longitude: Column | str) -> Column:
    """Check whether the latitude is out of range while the longitude would be a valid latitude."""
    return (F.abs(latitude) > 90) & (F.abs(longitude) <= 90)


def fix_swapped_coordinates(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column]:
    """Return (latitude, longitude), swapping the values back where they appear to be swapped."""
    latitude = column(latitude)
    longitude = column(longitude)
    swapped = is_swapped(latitude, longitude)
    return F.when(swapped, longitude).otherwise(latitude), F.when(
        swapped, latitude
    ).otherwise(longitude)


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that the coordinates are within ±90 and ±180. Return false, never null, if either is missing."""
    return ((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)).eqNullSafe(True)


def make_point(latitude: Column | str, longitude: Column | str) -> Column:
    """Build a planar point struct with the longitude as ``x`` and the latitude as ``y``."""
    return F.struct(column(longitude).alias("x"), column(latitude).alias("y"))


def grid_cell_origin(degrees: Column | str, cell_size: int, limit: int) -> Column:
    """Return the lower edge of the grid cell containing a coordinate. ``limit`` itself falls in the last cell."""
    degrees = column(degrees)
    return F.least(
        F.floor(F.floor(degrees) / cell_size) * cell_size,
        F.lit((limit - 1) // cell_size * cell_size),
    ).cast("int")


def great_circle_km(
    latitude: Column | str,
    longitude: Column | str,
    to_latitude: Column | str,
    to_longitude: Column | str,
) -> Column:
    """Return the haversine distance between two positions in kilometres."""
    lat_term = F.sin(F.radians(column(to_latitude) - column(latitude)) / 2)
    lon_term = F.sin(F.radians(column(to_longitude) - column(longitude)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(to_latitude))
        * lon_term
        * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(haversine), F.sqrt(F.greatest(1 - haversine, F.lit(0.0))))
    )


def to_ecef_km(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) coordinates, which need no special handling at the poles or the antimeridian."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return (
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    )


def side_of_edge(point: Column, start: Column, end: Column) -> Column:
    """Return the cross product: positive if the point is left of the line from ``start`` to ``end``, zero if on it."""
    return (end.x - start.x) * (point.y - start.y) - (end.y - start.y) * (
        point.x - start.x
    )


def distance_to_edge(point: Column, start: Column, end: Column) -> Column:
    """Return the shortest planar distance from a point to a line segment."""
    edge_dx = end.x - start.x
    edge_dy = end.y - start.y
    point_dx = point.x - start.x
    point_dy = point.y - start.y
    projection = F.try_divide(
        point_dx * edge_dx + point_dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
    )
    clamped = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(point_dx - clamped * edge_dx, point_dy - clamped * edge_dy)
