"""Partition vectors into cells by cosine similarity, so a search only probes the cells nearest to its query.

Centroids are fitted with spherical k-means on a bounded sample. A cell larger than one shard is hash-partitioned
across several, so dense clusters cannot cause task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    lit,
    mode,
    pmod,
    xxhash64,
)

from lauter.llm.batches import as_list_array, as_matrix, sizes_to_offsets, slice_by_size

MAX_CELLS = 1_024
SAMPLE_PER_CELL = 64

_FITTING_PASSES = 8


@dataclass(frozen=True)
class Cells:
    """The centroid and shard count of each cell. Shards are numbered consecutively from 0, in cell order."""

    centres: np.ndarray
    shards: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    @classmethod
    def fit(
        cls, nodes: DataFrame, shard_size: int, max_cells: int = MAX_CELLS
    ) -> "Cells":
        """Fit about one cell per ``shard_size`` rows of ``node`` and ``vector``, up to ``max_cells``.

        Centroids are fitted on a deterministic sample of about ``SAMPLE_PER_CELL`` rows per cell. Shard counts are
        computed from all rows. Empty input produces a single cell.
        """
        num_rows, dim = nodes.agg(
            count("*"), mode(F.size("vector"), deterministic=True)
        ).first()
        num_cells = min(num_rows // shard_size + 1, max_cells)
        dim = dim or 1
        sample_df = nodes.where(
            pmod(xxhash64("node"), lit(max(num_rows, 1))) < num_cells * SAMPLE_PER_CELL
        )
        sample = (
            sample_df.select(
                "node", _pad_or_truncate(col("vector"), dim).alias("vector")
            )
            .toArrow()
            .sort_by("node")
        )
        centres = (
            _fit_k_means(_normalise_rows(as_matrix(sample["vector"])), num_cells)
            if len(sample)
            else np.zeros((1, dim))
        )

        sizes = np.zeros(len(centres), np.int64)
        cell_id = cls(centres, np.ones_like(sizes)).nearest(col("vector"), 1)[0][
            "first_shard"
        ]
        for cell, size in (
            nodes.select(cell_id.alias("cell"))
            .groupBy("cell")
            .count()
            .head(len(centres))
        ):
            sizes[cell] = size
        return cls(centres, sizes // shard_size + 1)

    def nearest(self, vector: Column, k: int) -> Column:
        """Return the ``first_shard`` and number of ``shards`` of the ``k`` cells nearest to a vector, nearest first."""
        centres = self.centres
        shards = self.shards
        first_shards = sizes_to_offsets(self.shards)
        k = min(k, len(centres))

        @arrow_udf("array<struct<first_shard: bigint, shards: bigint>>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            chunks = slice_by_size(vectors, np.full(len(vectors), shards.nbytes))
            chunk_scores = (
                _normalise_rows(as_matrix(chunk)) @ centres.T for chunk in chunks
            )
            top_k = np.concatenate(
                [
                    np.argsort(-scores, kind="stable")[:, :k].flatten()
                    for scores in chunk_scores
                ]
            )
            cells = pa.StructArray.from_arrays(
                [first_shards[top_k], shards[top_k]], ["first_shard", "shards"]
            )
            return as_list_array(cells, np.arange(len(vectors) + 1) * k)

        return find_nearest_cells(_pad_or_truncate(vector, centres.shape[1]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per cell to a new Parquet directory."""
        table = pa.table(
            {
                "cell": np.arange(len(self)),
                "centre": list(self.centres),
                "shards": self.shards,
            }
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Cells":
        """Load cells written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("cell")
        return cls(as_matrix(table["centre"]), table["shards"].to_numpy())


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids. An empty cluster keeps its previous centroid."""
    centres = np.random.default_rng(0).choice(
        points, min(k, len(points)), replace=False
    )
    for _ in range(_FITTING_PASSES):
        sums = np.zeros_like(centres)
        for chunk in np.array_split(points, SAMPLE_PER_CELL):
            np.add.at(sums, (chunk @ centres.T).argmax(axis=1), chunk)
        centres = np.where(
            sums.any(axis=1, keepdims=True), _normalise_rows(sums), centres
        )
    return centres


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow when squaring. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


def _pad_or_truncate(vector: Column, dim: int) -> Column:
    """Zero-pad or truncate a vector to the centroid dimension, so vectors of any length can be assigned a cell."""
    return F.slice(
        concat(vector.cast("array<double>"), array_repeat(lit(0.0), dim)), 1, dim
    )
