"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from tests.llm.support import with_extra_columns, write_corpus
from tests.support import rows_of
from tillhouse.llm import jobs, neighbours
from tillhouse.llm.neighbours import VoronoiJoin, top_inner_products


def make_vectors_df(spark, matrix):
    rows = list(enumerate(matrix.astype(float).tolist()))
    return spark.createDataFrame(rows, "vec_id bigint, vector array<double>")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    return centroids[rng.integers(12, size=count)] + rng.integers(-9, 10, (count, 6))


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("kind", ["clustered", "ties", "lengths", "copies"])
def test_matches_brute_force_across_tiles(spark, kind):
    rng = np.random.default_rng(2)
    matrix = {
        "clustered": generate_clustered_vectors(900),
        "ties": rng.integers(-1, 2, (900, 3)),
        "lengths": rng.integers(-5, 6, (900, 2)) * rng.integers(1, 300, (900, 1)),
        "copies": np.where(
            rng.random((900, 1)) < 0.4, 7, rng.integers(-9, 9, (900, 4))
        ),
    }[kind]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, matrix), "cell", "group", "rank"
    )
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, tile_values=300
    )
    assert rows_of(actual_df) == list(brute_force_top_k(matrix, range(0, 900, 2), 4))


def test_clustered_vectors_are_replicated_to_few_groups(spark):
    vectors_df = make_vectors_df(spark, generate_clustered_vectors(3000))
    tables = neighbours._materialize_valid_vectors(
        vectors_df
    ), neighbours._materialize_valid_vectors(vectors_df)
    replicas = VoronoiJoin(*tables, k=3, max_pivots=100, tile_values=600).replicas()
    assert replicas.select("group").distinct().count() == 30
    assert replicas.count() < 30 * 3000 / 4


def test_handles_edge_case_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5]),
        (3, []),
        (50, None),
    ]
    rows += [(100, [nan, 1.0]), (4, [1.0, None]), (5, [inf, 0.0]), (None, [9.0, 9.0])]
    actual_df = jobs.top_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert rows_of(actual_df) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 1, 255 * 128),
        (0, 3, 3, 0),
    ]
    assert (
        rows_of(jobs.top_neighbours(spark, write_corpus(tmp_path, embeddings=rows[:1])))
        == []
    )


def test_scores_are_exact_beyond_double_precision(spark, tmp_path):
    rows = [
        (n, [2.0**22, last_component / 256])
        for n, last_component in enumerate([1, 1, 2])
    ]
    actual_df = jobs.top_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert rows_of(actual_df) == [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)]
