"""Clustering points into geographic hubs with spherical k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    explode,
    get,
    lit,
)

from lauter.functions.geo import AXES, distance_m, grid_index, position
from lauter.model import COORDINATES
from lauter.sources.files import materialize

Centre = tuple[float, float, float]

# Spark's k-means initialisation ignores weights, so high-weight cells are replicated into about this many rows in total.
_SHARES = 100_000


def fit_hubs(points: DataFrame, num_hubs: int = 20, seed: int = 1) -> list[Centre]:
    """Cluster ``points`` (latitude, longitude) and return up to ``num_hubs`` centres as unit vectors.

    Points are pre-aggregated into one-degree cells in a single pass. K-means then runs on the weighted
    cells, so the cost of each iteration is bounded by the grid size.
    """
    cells = points.withColumn("position", position()).groupBy(
        [grid_index(degrees, 1) for degrees in COORDINATES]
    )
    mean = array([avg(col("position")[axis]) for axis in AXES])
    cells = materialize(
        cells.agg(mean.alias("mean"), count("*").alias("points")).select(
            "mean", "points"
        )
    )
    total_points = cells.agg(F.sum("points")).first()[0]
    if not total_points:
        return []
    num_replicas = ceil(col("points") * min(1.0, _SHARES / total_points)).cast("int")
    weighted_cells = cells.select(
        array_to_vector("mean").alias("features"),
        explode(array_repeat(col("points") / num_replicas, num_replicas)).alias(
            "weight"
        ),
    )
    model = KMeans(
        k=num_hubs, weightCol="weight", distanceMeasure="cosine", seed=seed
    ).fit(weighted_cells)
    return [
        tuple(float(component) / math.hypot(*centre) for component in centre)
        for centre in model.clusterCenters()
    ]


def assign_hubs(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add each point's nearest ``hub``, the hub's coordinates and ``distance_km``, without a shuffle."""
    pos = col("position")
    dot_products = array(
        [pos["x"] * x + pos["y"] * y + pos["z"] * z for x, y, z in centres]
    ).cast("array<double>")
    nearest_hub = (array_position("closeness", array_max("closeness")) - 1).cast("int")
    hub_coords = {
        "hub_latitude": [
            math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres
        ],
        "hub_longitude": [math.degrees(math.atan2(y, x)) for x, y, _ in centres],
    }
    return (
        points.withColumn("position", position())
        .withColumn("closeness", dot_products)
        .withColumn("hub", nearest_hub)
        .withColumns(
            {
                name: get(lit(values).cast("array<double>"), "hub")
                for name, values in hub_coords.items()
            }
        )
        .withColumn("distance_km", distance_m(pos, position(*hub_coords)) / 1000)
        .drop("position", "closeness")
    )
