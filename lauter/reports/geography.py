"""Coordinate validation against boundaries, outlier detection, and spatial aggregation for maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    struct,
    when,
)

from lauter.functions.columns import weighted_mode
from lauter.functions.geo import (
    any_box_contains,
    distance_m,
    grid_index,
    is_valid_coordinate,
    position,
)
from lauter.model import COORDINATES, COUNT_COL, PLACE_FIELDS
from lauter.operators.clean import (
    clean_records,
    clean_geolocated_records,
    drop_missing_ids,
)
from lauter.operators.components import connected_components
from lauter.operators.joins import broadcast_if_small, join_null_safe
from lauter.operators.ranking import exact_percentiles
from lauter.operators.regions import (
    filter_valid_outlines,
    with_country_boxes,
    with_containing_country,
    with_containing_outlines,
)
from lauter.operators.rollup import count_by
from lauter.sources.files import materialize

_CELL_KEYS = ["cell_x", "cell_y"]


def validate_country_coordinates(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Check whether each point is in a bounding box of its country and, if not, which country contains it."""
    latitude, longitude = map(col, COORDINATES)
    verdict = (
        when(latitude.isNull() | longitude.isNull(), "no_point")
        .when(~is_valid_coordinate(), "out_of_range")
        .when(col("boxes").isNull(), "no_bounds")
        .when(any_box_contains("boxes", latitude, longitude), "inside")
        .otherwise("outside")
    )
    validated = with_country_boxes(clean_records(records), bounds, "left").withColumn(
        "verdict", verdict
    )
    found_in = when(
        col("verdict").isin("outside", "no_bounds"), col("enclosing_country")
    )
    return with_containing_country(validated, bounds).select(
        "record_no", "country", "verdict", found_in.alias("found_in")
    )


def filter_outside_country(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return cleaned records outside all of their country's ``boxes``. Supports batch and streaming input."""
    points = with_country_boxes(clean_records(records), bounds).dropna(
        subset=COORDINATES
    )
    return points.where(~any_box_contains("boxes", *map(col, COORDINATES)))


def suggest_coordinate_repairs(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Suggest the first coordinate swap or sign flip that moves each out-of-country record into its country."""
    repaired = filter_outside_country(records, bounds).select(
        "record_no", _first_valid_repair().alias("fix")
    )
    return repaired.select("record_no", "fix.*").fillna({"repair": "none"})


def with_repaired_coordinates(cleaned: DataFrame, bounds: DataFrame) -> DataFrame:
    """Repair invalid or out-of-country coordinates in cleaned records, or set them to null if no repair applies."""
    is_plausible = is_valid_coordinate() & (
        col("boxes").isNull() | any_box_contains("boxes", *map(col, COORDINATES))
    )
    point = when(is_plausible, struct(COORDINATES)).otherwise(
        _first_valid_repair().dropFields("repair")
    )
    repaired = with_country_boxes(cleaned, bounds, "left").withColumn("point", point)
    return repaired.withColumns(
        {name: col("point")[name] for name in COORDINATES}
    ).drop("boxes", "point")


def _first_valid_repair() -> Column:
    """Return the first (repair, latitude, longitude) struct that puts a point in one of its ``boxes``, or null."""
    latitude, longitude = map(col, COORDINATES)
    candidates = {
        "swap": (longitude, latitude),
        "negate_longitude": (latitude, -longitude),
        "negate_latitude": (-latitude, longitude),
    }
    repairs = [
        when(
            any_box_contains("boxes", new_lat, new_lon),
            struct(
                lit(name).alias("repair"),
                new_lat.alias("latitude"),
                new_lon.alias("longitude"),
            ),
        )
        for name, (new_lat, new_lon) in candidates.items()
    ]
    return coalesce(*repairs)


def validate_state_coordinates(records: DataFrame, outlines: DataFrame) -> DataFrame:
    """Check whether each valid point is within its declared state, and report the outline that contains it."""
    state_keys = ["country", "state"]
    outlined_states = (
        filter_valid_outlines(outlines)
        .select(*state_keys, lit(True).alias("outlined"))
        .distinct()
    )
    points = join_null_safe(
        clean_geolocated_records(records),
        broadcast_if_small(outlined_states),
        state_keys,
        "left",
    )
    state_matches = F.filter(
        "enclosing",
        lambda ring: (ring["country"] == col("country"))
        & (ring["state"] == col("state")),
    )
    joined = with_containing_outlines(points, outlines).withColumn(
        "own", get(state_matches, 0)
    )
    has_outline = col("outlined").isNotNull()
    verdict = (
        when(~has_outline, "no_outline")
        .when(col("own").isNull(), "outside")
        .otherwise("inside")
    )
    outline = coalesce("own", get("enclosing", 0))
    return joined.select(
        "record_no", verdict.alias("verdict"), outline["outline_id"].alias("outline_id")
    )


def find_city_outliers(
    records: DataFrame, min_points: int = 5, max_km: float = 100.0
) -> DataFrame:
    """Find points more than ``max_km`` from their city's exact median latitude and longitude."""
    points = clean_geolocated_records(records).where(col("city").isNotNull())
    unpivoted = points.unpivot(PLACE_FIELDS, COORDINATES, "axis", "degrees")
    medians = exact_percentiles(
        unpivoted,
        [*PLACE_FIELDS, "axis"],
        "degrees",
        {"median": 50},
        band_widths=[2**-8, 2**-26],
    )
    centres = (
        medians.where(col("n") >= min_points)
        .groupBy(PLACE_FIELDS)
        .agg(
            *[
                F.max(when(col("axis") == axis, col("median"))).alias(f"city_{axis}")
                for axis in COORDINATES
            ]
        )
    )
    distance_km = (
        distance_m(position(), position("city_latitude", "city_longitude")) / 1000
    )
    outliers = join_null_safe(
        points, broadcast_if_small(materialize(centres)), PLACE_FIELDS
    ).where(distance_km > max_km)
    return outliers.select(
        "record_no", "city_latitude", "city_longitude", distance_km.alias("distance_km")
    )


def count_by_grid_cell(
    records: DataFrame, resolutions: tuple[int, ...] = (1, 4, 16, 64)
) -> DataFrame:
    """Return the brewery count and most frequent type per grid cell at each resolution.

    Resolutions are in cells per degree and must be powers of two. Records are counted only at the highest
    resolution, and those counts are rolled up to the coarser grids.
    """
    max_resolution = max(resolutions)
    indexes = {
        "cell_x": grid_index("longitude", max_resolution),
        "cell_y": grid_index("latitude", max_resolution),
    }
    base_counts = count_by(
        clean_geolocated_records(drop_missing_ids(records)).withColumns(indexes),
        [*_CELL_KEYS, "brewery_type"],
    )
    rescaled = base_counts.withColumn(
        "cells_per_degree", explode(lit(list(resolutions)))
    )
    rescaled = rescaled.withColumns(
        {
            name: grid_index(name, col("cells_per_degree") / max_resolution)
            for name in _CELL_KEYS
        }
    )
    group_keys = ["cells_per_degree", *_CELL_KEYS]
    type_counts = rescaled.groupBy(*group_keys, "brewery_type").agg(
        F.sum(COUNT_COL).alias(COUNT_COL)
    )
    return type_counts.groupBy(group_keys).agg(
        F.sum(COUNT_COL).alias(COUNT_COL),
        weighted_mode("brewery_type", COUNT_COL).alias("top_type"),
    )


def find_districts(records: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Find connected components of occupied cells sharing a side or corner, each labelled by its minimum cell."""
    grid_width = 360 * cells_per_degree

    def wrap_cell_x(x: Column) -> Column:
        return pmod(x + grid_width // 2, lit(grid_width)) - grid_width // 2

    def get_node_id(dx: int, dy: int) -> Column:
        """Return the node id of the cell ``dx`` cells east and ``dy`` cells north of the current one."""
        return (
            wrap_cell_x(col("cell_x") + dx).cast("bigint") * grid_width
            + col("cell_y")
            + dy
        )

    indexes = {
        "cell_x": wrap_cell_x(grid_index("longitude", cells_per_degree)),
        "cell_y": grid_index("latitude", cells_per_degree),
    }
    cells = materialize(
        count_by(
            clean_geolocated_records(drop_missing_ids(records)).withColumns(indexes),
            _CELL_KEYS,
        ).withColumn("node", get_node_id(0, 0))
    )
    forward_neighbours = explode(
        array(
            get_node_id(0, 1), get_node_id(1, -1), get_node_id(1, 0), get_node_id(1, 1)
        )
    )
    edges = cells.select(col("node").alias("a"), forward_neighbours.alias("b"))
    edges = edges.join(cells.select(col("node").alias("b")), "b", "left_semi")

    labelled = cells.join(connected_components(edges), "node", "left")
    districts = labelled.groupBy(coalesce("component", "node")).agg(
        F.min(struct(_CELL_KEYS)).alias("first"),
        count("*").alias("cells"),
        F.sum(COUNT_COL).alias(COUNT_COL),
    )
    return districts.select("first.*", "cells", COUNT_COL)
