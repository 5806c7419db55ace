"""Approximate nearest neighbours by inner product, over a graph built by NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one node. Nodes are clustered by direction into cells, and each cell is hash
partitioned into shards of bounded size. Edges never cross shards, so graph traversal needs no shuffle per step. The
graph is initialised randomly, and each pass self-joins it to generate neighbours of neighbours as candidates, of which
each node keeps the nearest.

A query searches only the shards of its nearest cells. The number of cells to probe is estimated from the data: few for
clustered vectors, and most of them for uniformly distributed vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from lauter.functions.columns import quoted_col
from lauter.llm.batches import as_list_array, as_matrix, sizes_to_offsets
from lauter.llm.cells import MAX_CELLS, Cells
from lauter.llm.graph_walks import (
    select_entry_points,
    exact_top_k,
    greedy_search,
    nearest_candidates,
    pad_segments,
)
from lauter.operators.joins import join_null_safe, union_all
from lauter.operators.keyed import top_per_group
from lauter.sources.files import materialize, read_json_file, write_json_file

SHARD_SIZE = 16_384
DEGREE = 20
BEAM_WIDTH = 200
COVERAGE = 0.99
TRIAL_QUERIES = 256

# Number of nodes or queries that a task processes at a time.
_BATCH_SIZE = 64


@dataclass(frozen=True)
class GraphIndex:
    """A sharded nearest-neighbour graph index.

    ``nodes`` holds shard, slot, node, vector and ``links`` (adjacent slots). ``members`` maps each node to its row ids.
    """

    nodes: DataFrame
    members: DataFrame
    cells: Cells

    @property
    def shards(self) -> int:
        """The number of shards for each vector length."""
        return int(self.cells.shards.sum())

    def save(self, path: str) -> None:
        """Write the index to a new directory so that later sessions can load it."""
        self.nodes.write.parquet(f"{path}/nodes")
        self.members.write.parquet(f"{path}/members")
        self.cells.save(self.nodes.sparkSession, f"{path}/cells")
        write_json_file(
            self.nodes.sparkSession, f"{path}/index.json", {"shards": self.shards}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        """Load an index written by ``save``."""
        if not read_json_file(spark, f"{path}/index.json"):
            raise FileNotFoundError(f"{path} holds no finished index")
        nodes, members = (
            spark.read.parquet(f"{path}/{name}") for name in ("nodes", "members")
        )
        return cls(nodes, members, Cells.load(spark, f"{path}/cells"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None = BEAM_WIDTH,
        probes: int | None = None,
        exclude_self: bool = True,
        queries_per_block: int = SHARD_SIZE,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query, as ``query_id``, 1-based ``rank``, id and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. A wider ``beam``
        improves recall, and None runs a brute-force search. Each query searches ``probes`` cells (by default
        ``probes_needed``) and falls back to all cells if those contain too few rows. ``exclude_self`` omits the row
        with the query's own id. Queries are validated and deduplicated like indexed rows, and are compared only with
        vectors of the same length.
        """
        valid_queries = materialize(
            _filter_valid_embeddings(queries, id_col, vector_col)
        )
        fetch_k = k + exclude_self
        n_cells = len(self.cells)
        if beam is None:
            probes = n_cells
        probes = probes or self.probes_needed(
            valid_queries, fetch_k, beam, id_col="id", vector_col="vector"
        )
        matches = self._nearest_nodes(
            valid_queries, fetch_k, beam, probes, queries_per_block
        )
        if probes < n_cells:
            matches = materialize(matches)
            complete_query_ids = matches.where(col("rank") == fetch_k).select(
                "query_id"
            )
            incomplete_queries = valid_queries.join(
                complete_query_ids.toDF("id"), "id", "left_anti"
            )
            fallback_matches = self._nearest_nodes(
                incomplete_queries, fetch_k, beam, n_cells, queries_per_block
            )
            matches = union_all(
                matches.join(complete_query_ids, "query_id", "left_semi"),
                fallback_matches,
            )

        smallest_ids = top_per_group(
            self.members, ["node"], ["id"], fetch_k, "rank"
        ).drop("rank")
        candidates = join_null_safe(
            matches.select("query_id", "node", "score"), smallest_ids, ["node"]
        )
        if exclude_self:
            candidates = candidates.where(col("id") != col("query_id"))
        ranked = top_per_group(
            candidates, ["query_id"], [desc("score"), "id"], k, "rank"
        )
        return ranked.select("query_id", "rank", col("id").alias(id_col), "score")

    def recall(
        self, queries: DataFrame, k: int, beam: int = BEAM_WIDTH, **columns: str
    ) -> float:
        """Return the recall@k of ``search`` against brute-force search, or 1 if there are no true neighbours."""
        approximate, exact = (
            self.search(queries, k, width, **columns).drop("rank", "score")
            for width in (beam, None)
        )
        hits = exact.join(
            approximate.withColumn("hit", lit(1)), exact.columns, "left"
        ).fillna({"hit": 0})
        return hits.agg(coalesce(avg("hit"), lit(1.0))).first()[0]

    def probes_needed(
        self,
        queries: DataFrame,
        k: int,
        beam: int = BEAM_WIDTH,
        coverage: float = COVERAGE,
        trial_queries: int = TRIAL_QUERIES,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> int:
        """Estimate the fewest cells to probe to retrieve a ``coverage`` fraction of the results from all cells.

        The estimate comes from searching all cells for a deterministic sample of about ``trial_queries`` queries.
        """
        if len(self.cells) == 1:
            return 1
        is_sampled = (
            pmod(xxhash64(quoted_col(id_col)), lit(max(queries.count(), 1)))
            < trial_queries
        )
        matches = self._nearest_nodes(
            _filter_valid_embeddings(queries.where(is_sampled), id_col, vector_col),
            k,
            beam,
            len(self.cells),
        )
        return matches.agg(ceil(percentile("probe", coverage)) + 1).first()[0] or len(
            self.cells
        )

    def _nearest_nodes(
        self,
        queries: DataFrame,
        k: int,
        beam: int | None,
        probes: int,
        queries_per_block: int = SHARD_SIZE,
    ) -> DataFrame:
        """Return each query's top ``k`` nodes in its nearest ``probes`` cells, with ``rank`` and source ``probe``.

        Queries routed to a shard are split into blocks and the shard is replicated once per block, so a hot shard is
        spread over many tasks and a shard with no queries is skipped.
        """
        routed = materialize(
            queries.withColumn("cells", self.cells.nearest(col("vector"), probes))
        )
        query_probes = routed.select(
            "id", "vector", posexplode("cells").alias("probe", "cell")
        )
        first_shard = _first_shard(self.cells)
        shard = explode(sequence(first_shard, first_shard + col("cell.shards") - 1))
        query_probes = query_probes.select(
            "id", "vector", "probe", shard.alias("shard")
        )
        block_counts = query_probes.groupBy("shard").agg(
            ceil(count("*") / queries_per_block).alias("blocks")
        )
        query_probes = join_null_safe(query_probes, block_counts, ["shard"]).withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        nodes = join_null_safe(self.nodes, block_counts, ["shard"]).withColumn(
            "block", block_ids
        )

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, k, beam and max(beam, 2 * k))

        cogrouped = _repartition_and_group(nodes, "shard", "block").cogroup(
            _repartition_and_group(query_probes, "shard", "block")
        )
        matches = cogrouped.applyInArrow(
            search_block, "query_id bigint, probe int, node bigint, score double"
        )
        return top_per_group(matches, ["query_id"], [desc("score"), "node"], k, "rank")


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_passes: int = 6,
    min_change: float = 0.05,
    shard_size: int = SHARD_SIZE,
    max_cells: int = MAX_CELLS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> GraphIndex:
    """Index all valid rows, linking each node to ``degree`` near neighbours and up to as many reverse neighbours.

    NN-descent stops early once a pass replaces at most a ``min_change`` fraction of the edges. A row is dropped if its
    id is null, or if its vector is null, empty, all zero or contains a null or non-finite value. Rows are deduplicated
    by id, keeping the maximum vector. Other columns are ignored, and empty input gives an empty index.
    ``max_cells`` limits the number of centroids sent to every task, and hence the size of their training sample.
    """
    valid_df = materialize(_filter_valid_embeddings(embeddings, id_col, vector_col))
    distinct_vectors = materialize(
        valid_df.groupBy("vector").agg(F.min("id").alias("node"))
    )
    members = join_null_safe(valid_df, distinct_vectors, ["vector"]).select(
        "node", "id"
    )
    n_nodes = distinct_vectors.count()
    cells = Cells.fit(distinct_vectors, shard_size, max_cells)
    cell_assignments = distinct_vectors.withColumn(
        "cell", cells.nearest(col("vector"), 1)[0]
    )
    shard = _first_shard(cells) + pmod(xxhash64("node"), "cell.shards")
    shard_window = Window.partitionBy("shard")
    window_cols = {
        "slot": row_number().over(shard_window.orderBy("node")) - 1,
        "size": count("*").over(shard_window),
    }
    nodes = materialize(
        cell_assignments.withColumn("shard", shard)
        .drop("cell")
        .withColumns(window_cols)
    )

    random_slots = [
        pmod(xxhash64("node", lit(i)), col("size")).cast("int") for i in range(degree)
    ]
    graph = nodes.select(
        "shard",
        "slot",
        array(random_slots).alias("near"),
        array(random_slots).alias("fresh"),
    )
    for seed in range(max_passes):
        graph = materialize(_run_nn_descent_pass(nodes, graph, degree, seed))
        if (
            graph.agg(F.sum(size("fresh"))).first()[0] or 0
        ) <= min_change * n_nodes * degree:
            break
    links = _sample_neighbourhoods(_edges(graph), degree, max_passes).select(
        "shard", "slot", col("circle").alias("links")
    )
    return GraphIndex(
        materialize(nodes.drop("size").join(links, ["shard", "slot"], "left")),
        members,
        cells,
    )


def _first_shard(cells: Cells) -> Column:
    """Return the first shard id of a row's ``cell``. Each ``vector`` length has its own range of shard ids."""
    return size("vector").cast("bigint") * int(cells.shards.sum()) + col(
        "cell.first_shard"
    )


def _filter_valid_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, deduplicated by id."""
    df = embeddings.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _edges(graph: DataFrame) -> DataFrame:
    """Return the edges from ``slot`` to ``other``, with ``is_fresh`` flagging those added by the last pass."""
    edges = graph.withColumn("other", explode("near")).where(
        col("other") != col("slot")
    )
    return edges.select(
        "shard",
        "slot",
        "other",
        array_contains("fresh", col("other")).alias("is_fresh"),
    )


def _sample_neighbourhoods(edges: DataFrame, degree: int, seed: int) -> DataFrame:
    """Collect each node's neighbours and sampled reverse neighbours as ``circle``, and new ones as ``newcomers``."""
    reverse_edges = edges.select(
        "shard", col("other").alias("slot"), col("slot").alias("other"), "is_fresh"
    )
    sampled_edges = top_per_group(
        reverse_edges,
        ["shard", "slot"],
        [xxhash64("slot", "other", lit(seed))],
        degree,
        "draw",
    )
    neighbours = collect_set("other")
    new_neighbours = collect_set(when(col("is_fresh"), col("other")))
    return (
        union_all(edges, sampled_edges)
        .groupBy("shard", "slot")
        .agg(neighbours.alias("circle"), new_neighbours.alias("newcomers"))
    )


def _run_nn_descent_pass(
    nodes: DataFrame, graph: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Run one NN-descent pass. Only paths with a new edge yield candidates, as the others were already evaluated."""
    edges = _edges(graph)
    neighbourhoods = materialize(_sample_neighbourhoods(edges, degree, seed))
    two_hop_paths = edges.join(
        neighbourhoods.withColumnRenamed("slot", "other"), ["shard", "other"]
    )
    new_candidates = when(col("is_fresh"), col("circle")).otherwise(col("newcomers"))
    proposals = union_all(
        two_hop_paths.select("shard", "slot", new_candidates.alias("proposed")),
        neighbourhoods.select("shard", "slot", col("newcomers").alias("proposed")),
    )
    current_graph = nodes.join(graph, ["shard", "slot"]).select(
        "shard", "slot", "vector", "near"
    )
    cogrouped = _repartition_and_group(current_graph, "shard").cogroup(
        _repartition_and_group(proposals, "shard")
    )
    return cogrouped.applyInArrow(
        _keep_nearest, "shard bigint, slot int, near array<int>, fresh array<int>"
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, so Spark does not coalesce small but CPU-heavy groups."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
    )  # Re-alias: cogroup sides cannot share column references.


def _keep_nearest(shard: pa.Table, proposals: pa.Table) -> pa.Table:
    """Select the nearest of the current and proposed neighbours for each node in a shard."""
    shard = shard.sort_by("slot")
    proposals = proposals.sort_by("slot")
    vectors = _vector_matrix(shard)
    old_neighbours = as_matrix(shard["near"])
    slots = shard["slot"].to_numpy()
    proposed = proposals["proposed"].combine_chunks()
    offsets = proposed.offsets.to_numpy()[
        np.searchsorted(proposals["slot"].to_numpy(), np.arange(len(slots) + 1))
    ]
    neighbours = np.empty_like(old_neighbours)
    for start in range(0, len(slots), _BATCH_SIZE):
        batch = slots[start : start + _BATCH_SIZE]
        candidates = pad_segments(
            proposed.values.to_numpy(), offsets[start : start + _BATCH_SIZE + 1], batch
        )
        neighbours[batch] = nearest_candidates(
            vectors,
            batch,
            np.hstack([old_neighbours[batch], candidates]),
            old_neighbours.shape[1],
        )
    is_fresh = (neighbours[:, :, None] != old_neighbours[:, None, :]).all(axis=2) & (
        neighbours != slots[:, None]
    )
    neighbour_cols = {
        "near": pa.array(list(neighbours)),
        "fresh": as_list_array(
            neighbours[is_fresh], sizes_to_offsets(is_fresh.sum(axis=1))
        ),
    }
    return pa.table({"shard": shard["shard"], "slot": shard["slot"], **neighbour_cols})


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Search a shard for the top ``k`` nodes of each query in a block."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "probe": pa.int32(),
            "node": pa.int64(),
            "score": pa.float64(),
        }
    )
    if not len(shard) or not len(query_block):
        return schema.empty_table()
    shard = shard.sort_by("slot")
    vectors = _vector_matrix(shard)
    slots = shard["slot"].to_numpy()
    adjacency_lists = shard["links"].combine_chunks()
    links = pad_segments(
        adjacency_lists.values.to_numpy(), adjacency_lists.offsets.to_numpy(), slots
    )
    entry_points = select_entry_points(links, at_least=beam or 0)
    results = []
    for start in range(0, len(query_block), _BATCH_SIZE):
        queries = _vector_matrix(query_block[start : start + _BATCH_SIZE])
        if beam is None:
            candidates = np.tile(slots, (len(queries), 1))
        else:
            candidates = greedy_search(vectors, links, entry_points, queries, beam)
        top_slots, scores = exact_top_k(vectors, queries, candidates, k)
        query_keys = query_block.select(["id", "probe"]).take(
            start + np.arange(len(queries)).repeat(top_slots.shape[1])
        )
        results.append(
            pa.table(
                [
                    *query_keys.columns,
                    shard["node"].take(top_slots.ravel()),
                    scores.ravel(),
                ],
                schema,
            )
        )
    return pa.concat_tables(results)


def _vector_matrix(table: pa.Table) -> np.ndarray:
    return as_matrix(table["vector"]).astype(np.float64)
