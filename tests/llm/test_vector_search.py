import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendmill.llm import queries
from spendmill.llm.vector_search import (
    IndexSettings,
    _distance_fraction_threshold,
    nearest_neighbors,
    compute_recall,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(
    vectors: np.ndarray, query_stride: int, k: int = 20
) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def assert_high_recall(
    actual: list[tuple], vectors: np.ndarray, query_stride: int
) -> None:
    expected = brute_force_search(vectors, query_stride)
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        a != b and math.isclose(score, vectors[a] @ vectors[b], rel_tol=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def search(spark, vectors: np.ndarray, query_stride: int, **settings) -> list[tuple]:
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    return collect_tuples(
        nearest_neighbors(
            vectors_df,
            vectors_df.filter(f"vec_id % {query_stride} = 0"),
            IndexSettings(**settings),
        )
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_recall_on_embeddings_table(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert_high_recall(
        collect_tuples(queries.nearest_embeddings(spark, data_dir)), vectors, 20
    )


def test_recall_with_clusters_varying_norms_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.7 * rng.normal(
        size=(3000, 40)
    )
    vectors *= rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    assert_high_recall(
        search(spark, vectors, 10, sample_rows=1500, cell_values=40 * 200), vectors, 10
    )


def test_search_without_pruning_is_exact_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(1).choice([-1.0, 1.0, 2.0], (400, 20))
    actual = search(
        spark,
        vectors,
        7,
        target_recall=1.0,
        significance=0,
        max_lists=2,
        cell_values=20 * 50,
    )
    assert sorted(actual) == brute_force_search(vectors, 7)


def test_recall_is_measured_against_all_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 20))
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbors_df = make_df(
        spark,
        "query_id bigint, rank int, vec_id bigint, score double",
        brute_force_search(vectors, 10, k=15),
    )
    assert (
        compute_recall(neighbors_df, vectors_df, vectors_df.filter("vec_id % 10 = 0"))
        == 0.75
    )


def test_hypothesis_test_rejection_rate_matches_significance_level():
    squares = np.random.default_rng(2).normal(size=(100_000, 64)) ** 2
    for scanned_dims in (16, 48):
        fractions = squares[:, :scanned_dims].sum(axis=1) / squares.sum(axis=1)
        assert (
            fractions > _distance_fraction_threshold(scanned_dims, 64, 0.01)
        ).mean() == pytest.approx(0.01, rel=0.15)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [-1.0, 5.0]),
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, *enumerate(invalid_embeddings, 10)]),
        "score",
        "list",
        "cell",
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id != 3")
    )
    assert_same_rows(
        collect_tuples(neighbors_df),
        [(1, 1, 2, 3.0), (1, 2, 3, -1.0), (2, 1, 1, 3.0), (2, 2, 3, 2.0)],
    )

    empty_df = make_df(spark, SCHEMA, [])
    single_row_df = vectors_df.filter("vec_id = 1")
    for indexed_df, query_df in (
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result = nearest_neighbors(indexed_df, query_df)
        assert result.dtypes == neighbors_df.dtypes and result.count() == 0
