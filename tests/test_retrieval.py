"""Test similarity search against brute-force results and text models against held-out labels."""

import numpy as np
import pytest
from spendmill.models.routing import QuestionRouter
from spendmill.plans.answering_sql import QUESTION_INTENT
from spendmill.plans.shared_sql import strip, utc_day
from spendmill.sources.datasets import read_table
from tests.support import make_df, fetch_sql_rows, collect_tuples

VECTORS_SCHEMA = "question_id bigint, embedding array<float>"
LABELLED_SCHEMA = "question string, template_id bigint"


def directions(rows) -> dict[int, np.ndarray]:
    vectors = {key: np.array(embedding or [], float) for key, embedding in rows}
    norms = {
        key: np.linalg.norm(vector)
        for key, vector in vectors.items()
        if len(vector) == 48
    }
    return {
        key: vectors[key] / norm for key, norm in norms.items() if 0 < norm < np.inf
    }


def read_normalized_embeddings(data_dir: str) -> dict[int, np.ndarray]:
    return directions(
        fetch_sql_rows(data_dir, "SELECT question_id, embedding FROM questions")
    )


def validate_and_compute_recall(
    result_df, vectors: dict[int, np.ndarray], tolerance: float = 0.01
) -> float:
    """Validate a nearest-neighbour result and return recall@5, allowing `tolerance` below the exact similarity cutoff."""
    rows = sorted(collect_tuples(result_df))
    k = min(5, len(vectors) - 1)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in sorted(vectors) for rank in range(k)
    ]
    matrix, hits = np.array(list(vectors.values())), 0
    for start in range(0, len(rows), k):
        (query_id, *_), _, neighbour_ids, similarities = zip(*rows[start : start + k])
        assert len({query_id, *neighbour_ids}) == k + 1 and list(
            similarities
        ) == sorted(similarities, reverse=True)
        assert (
            np.abs(
                [
                    vectors[neighbour_id] @ vectors[query_id]
                    for neighbour_id in neighbour_ids
                ]
                - np.array(similarities)
            ).max()
            < 1e-5
        )
        kth_similarity = np.partition(matrix @ vectors[query_id], -k - 1)[-k - 1]
        hits += sum(
            similarity >= kth_similarity - tolerance for similarity in similarities
        )
    return hits / len(rows)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], [None, None, None, None]),
        ([("weekly roas", 7)], [7, 7, None, None]),
        (
            [("weekly roas", 7), ("lunch menu", None), (None, 3), ("\u3000", 3)] * 3,
            [7, None, None, None],
        ),
    ],
)
def test_router_with_minimal_training_data(spark, examples, expected):
    questions_df = make_df(
        spark,
        "question string",
        [("WEEKLY ROAS?",), ("lunch menu",), (" \t",), (None,)],
    )
    routed_df = QuestionRouter.train(make_df(spark, LABELLED_SCHEMA, examples)).route(
        questions_df
    )
    assert [template_id for _, template_id in collect_tuples(routed_df)] == expected
