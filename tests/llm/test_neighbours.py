"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from lauter.llm import queries
from lauter.llm.neighbours import GraphIndex, build_index
from lauter.llm.tables import read_table
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_query_reaches_90_percent_recall_with_exact_sorted_scores(spark, sample_dir):
    vectors = dict(
        rows(read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    )
    expected = list(
        find_exact_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = rows(queries.nearest_embeddings(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(math.sumprod(vectors[a], vectors[b]), abs=1e-14)
        for a, _, b, score in actual
    )


def test_nn_descent_and_search_handle_shards_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6_000, 24)) * rng.uniform(0.5, 1.5, (6_000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index = build_index(embeddings_df, shard_size=2_500)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    assert (index.shards, index.nodes.count(), index.members.count()) == (
        2,
        4_001,
        6_000,
    )

    shard = rows(index.nodes.where("shard % 2 = 0"), "slot", "vector", "links")
    expected_edges = list(
        find_exact_neighbours(
            {slot: vector for slot, vector, _ in shard}, range(100), 10
        )
    )
    assert (
        np.mean(
            [neighbour in shard[slot][2] for slot, _, neighbour, _ in expected_edges]
        )
        >= 0.9
    )

    actual = rows(index.search(queries_df, 10, beam=40))
    expected = list(find_exact_neighbours(vectors, range(0, 6_000, 50), 10))
    assert recall(actual, expected) >= 0.9
    assert index.recall(queries_df, 10, beam=40) == pytest.approx(
        recall(actual, expected)
    )
    assert_same_rows(
        rows(index.search(queries_df, 10, beam=None, queries_per_block=50)), expected
    )


def test_saved_index_finds_neighbours_in_tight_disconnected_clusters(spark, tmp_path):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(150, 32)), 30, axis=0) + 1e-4 * rng.normal(
        size=(4_500, 32)
    )
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    build_index(embeddings_df).save(str(tmp_path))
    result_df = GraphIndex.load(spark, str(tmp_path)).search(
        embeddings_df.where("vec_id % 20 = 0"), 10, beam=30
    )
    assert (
        recall(
            rows(result_df),
            list(find_exact_neighbours(vectors, range(0, 4_500, 20), 10)),
        )
        >= 0.98
    )


def test_clustered_search_probes_few_cells_and_falls_back_to_all_on_too_few_results(
    spark,
):
    rng = np.random.default_rng(3)
    cluster_ids = np.where(np.arange(6_000) % 3, rng.integers(80, size=6_000), 0)
    matrix = rng.normal(size=(80, 32))[cluster_ids] + 0.2 * rng.normal(size=(6_000, 32))
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    lower_dim_vectors = dict(enumerate(rng.normal(size=(8, 31)).tolist(), 7_001))
    embeddings_df = make_df(
        spark, EMBEDDING_SCHEMA, (vectors | lower_dim_vectors).items()
    )
    index = build_index(embeddings_df, shard_size=400)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert max(size for _, size in rows(index.nodes.groupBy("shard").count())) < 500
    assert index.probes_needed(queries_df, 10) <= len(index.cells) / 3
    assert (
        recall(
            rows(index.search(queries_df, 10)),
            list(find_exact_neighbours(vectors, range(0, 6_000, 20), 10)),
        )
        >= 0.97
    )
    result_df = index.search(embeddings_df.where("vec_id > 7000"), 10, probes=1)
    assert_same_rows(
        rows(result_df),
        list(find_exact_neighbours(lower_dim_vectors, lower_dim_vectors, 10)),
    )


def test_handles_edge_case_rows(spark):
    valid = {
        -5: [1, 0],
        0: [1, 0],
        1: [1, -0.0],
        2: [1, 5],
        3: [-1, 0],
        4: [3e38, 3e38],
        5: [1e-40, 0],
        6: [2, 2],
    }
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    higher_dim = {7: [1, 1, 1], 8: [0, 1, 2]}
    embeddings = [
        *valid.items(),
        *higher_dim.items(),
        *enumerate(invalid, 10),
        (None, [1, 1]),
        (6, [2, 2]),
        (6, [1, 9]),
    ]
    embeddings = with_conflicting_columns(make_df(spark, EMBEDDING_SCHEMA, embeddings))
    index = build_index(embeddings)
    for k in (1, 20):
        expected = [
            *find_exact_neighbours(valid, valid, k),
            *find_exact_neighbours(higher_dim, higher_dim, k),
        ]
        assert_same_rows(rows(index.search(embeddings, k)), expected)


@pytest.mark.parametrize("table", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, table):
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, table)
    assert rows(build_index(embeddings_df).search(embeddings_df, 5)) == []
