"""Spherical and planar geometry expressions.

Distances are computed between positions: earth-centred Cartesian (x, y, z) structs in metres. Once
points are converted, comparisons need no trigonometry, and the poles and the antimeridian need no
special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    conv,
    cos,
    exists,
    floor,
    greatest,
    least,
    radians,
    sin,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lauter.functions.columns import ColumnOrName, to_column, let

EARTH_RADIUS_M = 6_371_000.0
AXES = "xyz"


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude and longitude are in range; never true if either is null."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert latitude and longitude in degrees to an earth-centred Cartesian position."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def chord_distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two positions, a cheap lower bound on ``distance_m``."""
    dx, dy, dz = (to_column(a)[axis] - to_column(b)[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two positions."""
    sin_half_angle = chord_distance_m(a, b) / (2 * EARTH_RADIUS_M)
    return asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle)) * (
        2 * EARTH_RADIUS_M
    )


def grid_cell_key(point: ColumnOrName, cell_size_m: Column) -> Column:
    """Return the hash key of the 3D grid cell containing a position."""
    return xxhash64(
        cell_size_m, *[floor(to_column(point)[axis] / cell_size_m) for axis in AXES]
    )


def grid_cells_within_radius(
    point: ColumnOrName, radius_m: Column, cell_size_m: Column
) -> Column:
    """Return the keys of the 1 to 8 grid cells covering a search radius. Cell size must exceed twice the radius."""
    xs, ys, zs = (
        [
            floor((to_column(point)[axis] + sign * radius_m) / cell_size_m)
            for sign in (-1, 1)
        ]
        for axis in AXES
    )
    return array_distinct(
        array(*[xxhash64(cell_size_m, x, y, z) for x in xs for y in ys for z in zs])
    )


def grid_index(degrees: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid column index for a longitude, or the row index for a latitude."""
    return floor(to_column(degrees) * cells_per_degree).cast("int")


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return a point's Z-order (Morton) code, at a resolution of about two centimetres."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        quantised = floor((to_column(degrees) + 180) * ((2**31 - 1) / 360))
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(quantised), 4, 10).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)


def box_contains(box: Column, latitude: Column, longitude: Column) -> Column:
    """Check whether a bounding box contains a point, inclusive. ``min_lon > max_lon`` crosses the antimeridian."""
    east_of_min = longitude >= box["min_lon"]
    west_of_max = longitude <= box["max_lon"]
    in_lon_range = when(
        box["min_lon"] > box["max_lon"], east_of_min | west_of_max
    ).otherwise(east_of_min & west_of_max)
    return (
        latitude.between(box["min_lat"], box["max_lat"])
        & (F.abs(longitude) <= 180)
        & in_lon_range
    )


def any_box_contains(
    boxes: ColumnOrName, latitude: Column, longitude: Column
) -> Column:
    """Check whether any bounding box in an array contains a point."""
    return exists(boxes, lambda box: box_contains(box, latitude, longitude))


def polygon_contains(edges: Column, latitude: Column, longitude: Column) -> Column:
    """Check whether a polygon contains a point, boundary included, using ray casting (the even-odd rule).

    ``edges`` are structs (lon1, lat1, lon2, lat2) with lat1 <= lat2. Edges that do not span the
    point's latitude are ignored and may be omitted.
    """

    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is west of the edge's line, or zero if collinear."""
        delta_lon = edge["lon2"] - edge["lon1"]
        delta_lat = edge["lat2"] - edge["lat1"]
        return delta_lon * (latitude - edge["lat1"]) - delta_lat * (
            longitude - edge["lon1"]
        )

    def is_on_edge(edge: Column) -> Column:
        endpoint_lons = edge["lon1"], edge["lon2"]
        return longitude.between(least(*endpoint_lons), greatest(*endpoint_lons)) & (
            cross_product(edge) == 0
        )

    def crosses_ray(edge: Column) -> Column:
        return (latitude < edge["lat2"]) & (cross_product(edge) > 0)

    spanning_edges = F.filter(
        edges, lambda edge: latitude.between(edge["lat1"], edge["lat2"])
    )
    return let(
        spanning_edges,
        lambda candidates: (size(F.filter(candidates, crosses_ray)) % 2 == 1)
        | exists(candidates, is_on_edge),
    )
