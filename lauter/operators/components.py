"""Connected components by iterative graph contraction, and clustering of ids that share a key."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from lauter.operators.joins import join_null_safe
from lauter.sources.files import materialize

# Number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` connected to another in ``edges`` (a, b) with its ``component``, an arbitrary member node.

    In each iteration, tasks merge the nodes connected within each local chunk of edges, and the graph
    is contracted to the edges between merged nodes. Edges can be partitioned arbitrarily, so high-degree
    nodes do not cause skew. Representatives are chosen at random in each iteration, so even the longest
    chain takes only logarithmically many iterations (Bögeholz, Brand and Todor, 2020). Edges are
    coalesced into full chunks, so the graph is finished in one iteration once it fits in a single chunk.
    """
    remaining_edges = materialize(edges.where(col("a") != col("b")).select("a", "b"))
    mappings = []
    for seed in count():
        n_chunks = remaining_edges.count() // edges_per_chunk + 1
        mappings.append(
            materialize(
                _merge_locally(
                    remaining_edges.coalesce(n_chunks), seed, edges_per_chunk
                )
            )
        )
        if n_chunks == 1:
            break
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    # Compose the per-iteration mappings in reverse order, which keeps all but the last join small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = mapping.join(final_labels, "component", "left")
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_locally(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` to a ``component``, choosing the lowest-hash representative across all its chunks."""

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield from _local_components(chunk).to_batches()

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.select(
        "a", "b", *[xxhash64(lit(seed), side).alias(f"draw_{side}") for side in "ab"]
    )
    candidates = hashed_edges.mapInArrow(
        merge_chunks, f"node {node_type}, component {node_type}, draw bigint"
    )
    return candidates.groupBy("node").agg(
        min_by("component", "draw").alias("component")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        buffer = table.to_batches() if table.num_rows else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _local_components(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-hash node in its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[codes] = np.concatenate(
        [edges["draw_a"].to_numpy(), edges["draw_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    a, b = np.split(np.argsort(hash_order)[codes], 2)

    # Union-find on nodes numbered by hash rank: attach each root to its lowest adjacent root, then compress paths.
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    root_codes = hash_order[root]
    return pa.table(
        {
            "node": nodes.take(hash_order),
            "component": nodes.take(root_codes),
            "draw": hashes[root_codes],
        }
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel endpoints with their components, then drop self-loops and duplicate edges.

    High-degree nodes should be in column ``a``. It is relabelled first, while their edges are still distinct
    and so produce shuffle partitions large enough for Spark to split as skewed.
    """
    for side in "ab":
        labels = mapping.select(col("node").alias(side), "component")
        edges = edges.join(labels, side).drop(side).withColumnRenamed("component", side)
    cross_edges = edges.where(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def cluster_by_shared_keys(ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to ``ids``, clustering ids that share a key in ``keys``.

    ``keys`` has ``id`` and any key columns. Each id is linked only to the smallest id with the same key,
    so the edge count is linear in the ids per key. ``cluster_id`` is the smallest id in the cluster.
    """
    key_cols = [name for name in keys.columns if name != "id"]
    key_stats = keys.groupBy(key_cols).agg(
        F.min("id").alias("a"), F.count("*").alias("holders")
    )
    edges = join_null_safe(
        keys, key_stats.where(col("holders") > 1), key_cols
    ).withColumnRenamed("id", "b")

    members = connected_components(edges).withColumnRenamed("node", "id")
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = join_null_safe(members, clusters, ["component"]).drop("component")
    singleton_defaults = {
        "cluster_id": coalesce("cluster_id", "id"),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return ids.join(assignments, "id", "left").withColumns(singleton_defaults)
