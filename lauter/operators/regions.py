"""Spatial joins of points with bounding boxes and polygon outlines.

Shapes are indexed by grid cell, one row per cell, and joined on the cell key. Each point is therefore tested only
against nearby shapes and is never duplicated. A small index is broadcast to avoid shuffling the points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lauter.functions.columns import ColumnOrName
from lauter.functions.geo import (
    box_contains,
    grid_index,
    is_valid_coordinate,
    polygon_contains,
)
from lauter.operators.joins import broadcast_if_small, join_null_safe
from lauter.sources.files import materialize

_BOX_FIELDS = ["box_id", "country", "min_lat", "max_lat", "min_lon", "max_lon"]
_CELL_KEYS = ["cell_x", "cell_y"]
_BOX_CELLS_PER_DEGREE = 1 / 8
_OUTLINE_CELLS_PER_DEGREE = 2


def with_country_boxes(
    points: DataFrame, bounds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the bounding ``boxes`` of each point's ``country``. An inner join drops points whose country has none."""
    boxes = bounds.groupBy("country").agg(
        collect_list(struct(_BOX_FIELDS)).alias("boxes")
    )
    return join_null_safe(
        points, broadcast_if_small(boxes, size("boxes")), ["country"], how
    )


def with_containing_country(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``enclosing_country`` from the lowest-id bounding box containing the point, or null if there is none."""

    def lon_index_range(west: ColumnOrName, east: ColumnOrName) -> Column:
        return _cell_index_range(west, east, 180, _BOX_CELLS_PER_DEGREE)

    antimeridian_indexes = array_union(
        lon_index_range("min_lon", lit(180)), lon_index_range(lit(-180), "max_lon")
    )
    lon_indexes = when(col("min_lon") > col("max_lon"), antimeridian_indexes).otherwise(
        lon_index_range("min_lon", "max_lon")
    )
    cells = (
        bounds.withColumn("cell_x", explode(lon_indexes))
        .withColumn(
            "cell_y",
            explode(_cell_index_range("min_lat", "max_lat", 90, _BOX_CELLS_PER_DEGREE)),
        )
        .groupBy(_CELL_KEYS)
        .agg(sort_array(collect_list(struct(_BOX_FIELDS))).alias("near"))
    )
    joined = _join_by_cell(
        points, broadcast_if_small(cells, size("near")), _BOX_CELLS_PER_DEGREE
    )
    containing_boxes = F.filter(
        "near", lambda box: box_contains(box, col("latitude"), col("longitude"))
    )
    return joined.withColumn(
        "enclosing_country", get(containing_boxes, 0)["country"]
    ).drop("near")


def filter_valid_outlines(outlines: DataFrame) -> DataFrame:
    """Keep the outlines whose ring has at least three vertices and no null coordinates."""
    has_no_nulls = forall(
        "ring", lambda vertex: vertex["lon"].isNotNull() & vertex["lat"].isNotNull()
    )
    return outlines.where((size("ring") >= 3) & has_no_nulls)


def with_containing_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add ``enclosing``: structs (outline_id, country, state) of the outlines containing the point, sorted by id."""
    cells = materialize(_index_outlines_by_cell(filter_valid_outlines(outlines)))
    edge_count = size(flatten("near.edges"))
    joined = _join_by_cell(
        points, broadcast_if_small(cells, edge_count), _OUTLINE_CELLS_PER_DEGREE
    )
    containing_strips = F.filter(
        "near",
        lambda strip: polygon_contains(
            strip["edges"], col("latitude"), col("longitude")
        ),
    )
    return joined.withColumn(
        "enclosing", transform(containing_strips, lambda strip: strip["outline"])
    ).drop("near")


def _index_outlines_by_cell(outlines: DataFrame) -> DataFrame:
    """Collect each cell's candidate outlines in ``near``, keeping only the edges that cross the cell's grid row."""
    next_vertices = concat(F.slice("ring", 2, size("ring")), F.slice("ring", 1, 1))

    def orient_northward(p: Column, q: Column) -> Column:
        def build_edge(start: Column, end: Column) -> Column:
            endpoints = {
                "lon1": start["lon"],
                "lat1": start["lat"],
                "lon2": end["lon"],
                "lat2": end["lat"],
            }
            return struct([value.alias(name) for name, value in endpoints.items()])

        return when(p["lat"] <= q["lat"], build_edge(p, q)).otherwise(build_edge(q, p))

    edges = outlines.select(
        struct("outline_id", "country", "state").alias("outline"),
        explode(zip_with("ring", next_vertices, orient_northward)).alias("edge"),
    )
    strips = (
        edges.withColumn(
            "cell_y",
            explode(
                _cell_index_range(
                    "edge.lat1", "edge.lat2", 90, _OUTLINE_CELLS_PER_DEGREE
                )
            ),
        )
        .groupBy("outline", "cell_y")
        .agg(
            collect_list("edge").alias("edges"),
            F.min(least("edge.lon1", "edge.lon2")).alias("west"),
            F.max(greatest("edge.lon1", "edge.lon2")).alias("east"),
        )
    )
    return (
        strips.withColumn(
            "cell_x",
            explode(_cell_index_range("west", "east", 180, _OUTLINE_CELLS_PER_DEGREE)),
        )
        .groupBy(_CELL_KEYS)
        .agg(sort_array(collect_list(struct("outline", "edges"))).alias("near"))
    )


def _cell_index_range(
    low: ColumnOrName, high: ColumnOrName, max_degrees: int, cells_per_degree: float
) -> Column:
    clamped = (
        greatest(least(bound, lit(max_degrees)), lit(-max_degrees))
        for bound in (low, high)
    )
    return sequence(*[grid_index(bound, cells_per_degree) for bound in clamped])


def _join_by_cell(
    points: DataFrame, cells: DataFrame, cells_per_degree: float
) -> DataFrame:
    indexes = [
        when(is_valid_coordinate(), grid_index(degrees, cells_per_degree))
        for degrees in ("longitude", "latitude")
    ]
    return join_null_safe(
        points.withColumns(dict(zip(_CELL_KEYS, indexes))), cells, _CELL_KEYS, "left"
    ).drop(*_CELL_KEYS)
