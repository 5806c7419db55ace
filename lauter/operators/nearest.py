"""Exact nearest-neighbour search on the sphere, with cost linear in the number of points.

A fixed grid would compare all pairs in a dense city. Instead, each point derives a search radius from
its neighbours on a space-filling curve (Z-order), then searches a grid with a matching cell size.
"""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    lag,
    least,
    lit,
    struct,
    when,
)

from lauter.functions.geo import (
    chord_distance_m,
    grid_cell_key,
    grid_cells_within_radius,
    distance_m,
    position,
    z_order,
)
from lauter.model import COORDINATES
from lauter.operators.joins import join_null_safe, join_salted
from lauter.operators.keyed import top_per_group
from lauter.sources.files import materialize

# Cell size ratio between consecutive grid resolutions.
_GRID_STEP = 16

# Row offsets along the Z-order curve of the neighbours used to bound a point's search radius.
_CURVE_OFFSETS = (-2, -1, 1, 2)

# Added to every radius so that rounding error cannot exclude the point that determined it.
_FLOAT_TOLERANCE_M = 1e-6

# Grid cells with more points than this, such as a coarse cell covering a city, are salted across several tasks.
POINTS_PER_TASK = 2_000


def nearest_neighbours(
    points: DataFrame, max_distance_m: float, tie_tolerance_m: float = 0.001
) -> DataFrame:
    """Return ``nearest_id`` and ``distance_m`` for each point (id, latitude, longitude), or nulls if none is in range.

    Candidates within ``tie_tolerance_m`` of the minimum distance tie, and ties go to the smallest id. Among co-located
    points, only the two smallest ids can therefore be a nearest neighbour, and the rest reuse the second one's result.
    """
    representatives = top_per_group(
        points, COORDINATES, ["id"], 2, "head_no"
    ).withColumn("position", position())
    candidates = _within_radius(
        build_candidate_pairs(representatives, max_distance_m, tie_tolerance_m)
    ).where(col("distance_m") <= max_distance_m)

    neighbour = struct("nearest_id", "distance_m")
    nearest_by_location = (
        _filter_nearest_candidates(candidates, tie_tolerance_m)
        .groupBy(COORDINATES)
        .agg(
            F.min("id").alias("first_id"),
            F.min(when(col("head_no") == 1, neighbour)).alias("for_first"),
            F.min(when(col("head_no") == 2, neighbour)).alias("for_others"),
        )
    )
    nearest = when(col("id") == col("first_id"), col("for_first")).otherwise(
        col("for_others")
    )
    return (
        join_null_safe(points, nearest_by_location, COORDINATES, "left")
        .select("id", nearest.alias("own"))
        .select("id", "own.*")
    )


def _with_search_radius(
    points: DataFrame, max_distance_m: float, tie_tolerance_m: float
) -> DataFrame:
    """Add a search ``radius`` guaranteed to include the result, and the cell ``side`` of the finest grid that fits it."""
    curve = materialize(points.withColumn("z", z_order()))
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = curve.approxQuantile(
        "z", [i / num_partitions for i in range(num_partitions)], 0.1 / num_partitions
    )
    curve = Bucketizer(
        splits=sorted({-inf, 0.0, *quantiles, inf}), inputCol="z", outputCol="stretch"
    ).transform(curve)
    curve_window = Window.partitionBy("stretch").orderBy("z", *COORDINATES)
    neighbour_cols = {
        f"beside_{i}": lag("position", offset).over(curve_window)
        for i, offset in enumerate(_CURVE_OFFSETS)
    }
    upper_bound = least(*[distance_m("position", name) for name in neighbour_cols])
    radius = (
        least(upper_bound + tie_tolerance_m, lit(max_distance_m)) + _FLOAT_TOLERANCE_M
    )

    cell_sizes = [2.5 * max_distance_m]
    while cell_sizes[-1] / _GRID_STEP > 2 * tie_tolerance_m:
        cell_sizes.append(cell_sizes[-1] / _GRID_STEP)
    cell_size = coalesce(
        *[when(2 * col("radius") < size, size) for size in reversed(cell_sizes)]
    )
    return (
        curve.withColumns(neighbour_cols)
        .select(*points.columns, radius.alias("radius"))
        .withColumn("side", cell_size)
    )


def build_candidate_pairs(
    points: DataFrame, max_distance_m: float, tie_tolerance_m: float
) -> DataFrame:
    """Pair each point with those in the cells around its ``position``. All points are indexed in every grid in use."""
    queries = materialize(_with_search_radius(points, max_distance_m, tie_tolerance_m))
    cell_sizes = queries.select("side").distinct().agg(collect_list("side")).scalar()
    index_entries = queries.withColumn("sides", cell_sizes).select(
        "id", "position", explode("sides").alias("side")
    )
    targets = index_entries.select(
        col("id").alias("nearest_id"),
        col("position").alias("target"),
        grid_cell_key("position", col("side")).alias("cube"),
    )
    probes = queries.withColumn(
        "cube",
        explode(grid_cells_within_radius("position", col("radius"), col("side"))),
    )
    return join_salted(
        targets, probes, "cube", spread_by="nearest_id", rows_per_salt=POINTS_PER_TASK
    )


def _within_radius(pairs: DataFrame) -> DataFrame:
    is_neighbour = (chord_distance_m("position", "target") <= col("radius")) & (
        col("id") != col("nearest_id")
    )
    neighbours = pairs.where(is_neighbour).withColumn(
        "distance_m", distance_m("position", "target")
    )
    return neighbours.select("id", *COORDINATES, "head_no", "nearest_id", "distance_m")


def _filter_nearest_candidates(
    candidates: DataFrame, tie_tolerance_m: float
) -> DataFrame:
    """Keep the candidates within ``tie_tolerance_m`` of each id's minimum distance.

    With distances bucketed by ``tie_tolerance_m``, ties fall in the three nearest non-empty buckets. Spark applies
    that limit before the shuffle, so few rows are shuffled even when a dense city lies at the edge of a point's radius.
    """
    id_window = Window.partitionBy("id")
    distance = col("distance_m")
    ranked = candidates.withColumn(
        "step", dense_rank().over(id_window.orderBy(floor(distance / tie_tolerance_m)))
    )
    ranked = ranked.where(col("step") <= 3).withColumn(
        "least", F.min(distance).over(id_window)
    )
    return ranked.where(distance <= col("least") + tie_tolerance_m)
