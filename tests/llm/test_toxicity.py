"""The toxic words in this module are synthetic test data."""

import random
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from spendmill.llm import queries
from spendmill.llm.toxicity import find_maximal_segments, train_toxicity
from tests.llm.corpus import (
    make_docs_df,
    make_random_text,
    make_docs_df_from_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["blaggard", "blaggart", "blaggish", "dafthead", "cadface"]


def brute_force_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find maximal segments by taking the shortest highest-scoring segment and recursing on both sides."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a, len(scores))
    ]
    score, _, first, last = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = brute_force_maximal_segments(scores[:first], offset)
    right = brute_force_maximal_segments(scores[last + 1 :], offset + last + 1)
    return [*left, (offset + first, offset + last, score), *right]


def make_non_toxic_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            make_random_text("vocabulary", 300).split(), k=n_words
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_non_toxic_text(n, 40) for n in range(300)]
    texts += [
        " ".join(
            [
                make_non_toxic_text(n, 20),
                *random.Random(n).sample(TOXIC_WORDS, 3),
                make_non_toxic_text(-n, 20),
            ]
        )
        for n in range(60)
    ]
    labels = [(n, int(n >= 300)) for n in range(361)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 1),
        (300, 1),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*texts, None]), "toxic", "fold"
    )
    return train_toxicity(
        docs, with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels), "text")
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(2000):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(20))]
        prefix_sums, positive_indices = list(accumulate(scores, initial=0)), [
            n for n, score in enumerate(scores) if score > 0
        ]
        actual = find_maximal_segments(
            positive_indices,
            [prefix_sums[n] for n in positive_indices],
            [prefix_sums[n + 1] for n in positive_indices],
        )
        assert actual == brute_force_maximal_segments(scores)


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(
        collect_tuples(
            pq.read_table(f"{large_dir}/labels.parquet", columns=["doc_id", "toxic"])
        )
    )
    rows = collect_tuples(queries.toxicity_scores(spark, large_dir).drop("passages"))
    assert len(rows) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1
        )
        assert predicted == (score >= 0.5)
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    spark.read.parquet(f"{medium_dir}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").withColumn(
        "held_out", queries.is_held_out()
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_scores, retrained_scores = (
        dict(collect_tuples(queries.toxicity_scores(spark, d)["doc_id", "score"]))
        for d in (medium_dir, tmp_path)
    )
    assert baseline_scores == pytest.approx(retrained_scores)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = ["BLAGGARD, dafthead cadface", "blaggiest cadface! Dafthead"]
    text = f"é😀 {make_non_toxic_text(1, 60_000)} {passages[0]} {make_non_toxic_text(2, 60_000)} «{passages[1]}»"
    single_batch_df = make_docs_df(spark, ["語 first", text]).coalesce(1).sort("doc_id")
    non_toxic, toxic = (row.toxicity for row in model.score(single_batch_df).collect())
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert toxic.score > 0.5 > non_toxic.score and not non_toxic.passages


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_non_toxic_text(3, 50)),
        (4, "cadface dafthead"),
        (4, "cadface dafthead"),
        (5, "!"),
    ]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows), "toxicity", "row"
    )
    scores = {row.doc_id: row.toxicity.score for row in model.score(docs).collect()}
    assert (
        scores[1] == scores[2] == scores[5] < 0.5 < scores[4]
        and model.score(docs).count() == 6
    )
    assert set(collect_tuples(model.drop_toxic(docs))) == {
        (*row, "extra", "extra") for row in rows if row[0] != 4
    }
    assert model.score(make_docs_df_from_rows(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_no_documents_without_toxic_training_examples(spark, labels):
    docs = make_docs_df(spark, ["one text", "cadface", None])
    assert (
        train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
        .drop_toxic(docs)
        .count()
        == 3
    )
