"""Predict a point's state without boundary data, using a weighted vote of nearby labelled points.

Votes are counted in grid cells that double in size per zoom level, with smaller cells weighted higher. The
model is a lookup table of cells, bounded by the grid size and applied with a regular join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from lauter.functions.columns import weighted_mode
from lauter.functions.geo import grid_index
from lauter.learning.roles import role
from lauter.operators.clean import clean_geolocated_records
from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

_CELLS_PER_DEGREE = 16
_CELL_KEYS = ["country", "x", "y"]
_AREA_KEYS = ["country", "zoom", "area_x", "area_y"]

# An area is 2^zoom cells wide. The last level spans the whole grid, so any country with training data gets a prediction.
_ZOOM_LEVELS = [0, 1, 2, 3, 4, 5, 6, 7, 13]
_WEIGHT_PER_ZOOM = 1 / 8


def _explode_zoom_levels(cells: DataFrame) -> DataFrame:
    exploded = cells.withColumn("zoom", explode(lit(_ZOOM_LEVELS)))
    return exploded.withColumns(
        {f"area_{axis}": expr(f"shiftright({axis}, zoom)") for axis in "xy"}
    )


def suggest_states(records: DataFrame) -> DataFrame:
    """Return each geolocated record that has a country, with its role and the state predicted from its location."""
    cell_cols = {
        "x": grid_index(col("longitude") + 180, _CELLS_PER_DEGREE),
        "y": grid_index(col("latitude") + 90, _CELLS_PER_DEGREE),
    }
    points = (
        clean_geolocated_records(records)
        .where(col("country").isNotNull())
        .withColumns(cell_cols | {"role": role("state")})
    )
    label = when(col("role") == "train", col("state")).alias("label")
    cell_votes = materialize(
        points.groupBy(*_CELL_KEYS, label).agg(count("*").alias("votes"))
    )

    # Keep only the top state per area, so a cell joins to at most one row per zoom level however many states there are.
    area_votes = (
        _explode_zoom_levels(cell_votes.dropna())
        .groupBy(*_AREA_KEYS, "label")
        .agg(F.sum("votes").alias("votes"))
    )
    top_states = area_votes.groupBy(_AREA_KEYS).agg(
        weighted_mode("label", "votes").alias("label"), F.max("votes").alias("votes")
    )
    candidates = join_null_safe(
        _explode_zoom_levels(cell_votes.select(_CELL_KEYS).distinct()),
        top_states,
        _AREA_KEYS,
    )
    scores = candidates.groupBy(*_CELL_KEYS, "label").agg(
        F.sum(col("votes") * F.pow(_WEIGHT_PER_ZOOM, "zoom")).alias("score")
    )
    predictions = scores.groupBy(_CELL_KEYS).agg(
        weighted_mode("label", "score").alias("predicted_state")
    )
    points_with_predictions = join_null_safe(points, predictions, _CELL_KEYS, "left")
    return points_with_predictions.select(
        "record_no", "role", "country", "state", "predicted_state"
    )
