import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from spendmill.llm import bm25_search
from spendmill.llm.bm25_search import (
    NO_HIT,
    _TopKHits,
    _SeedBlock,
    _Shard,
    best_hits,
    build_index_columns,
)


def build_postings(weights: np.ndarray) -> pa.Array:
    """Build inverted index postings from a document-term weight matrix."""
    doc_ids, term_ids = weights.nonzero()
    return build_index_columns(
        doc_ids, term_ids, weights[doc_ids, term_ids], len(weights)
    )["postings"]


def make_seed_block(query_matrix: np.ndarray, depth: int) -> _SeedBlock:
    terms = pa.array(
        [np.flatnonzero(row).astype("<i4").tobytes() for row in query_matrix]
    )
    return _SeedBlock(
        pa.StructArray.from_arrays(
            [np.arange(len(query_matrix)), terms], ["seed", "terms"]
        ),
        depth,
    )


def brute_force_search(
    query_matrix: np.ndarray, weights: np.ndarray, depth: int
) -> list[list[int]]:
    scores = query_matrix @ weights.T.astype(float)
    top_docs = np.argsort(-scores, kind="stable")[:, :depth]
    return np.where(np.take_along_axis(scores, top_docs, 1), top_docs, NO_HIT).tolist()


def test_hits_match_brute_force_with_ties_broken_by_lowest_doc_id():
    rng = np.random.default_rng(0)
    term_probs = 2 / np.arange(4, 404)
    weights = rng.integers(1, 3, (1500, 400)) * (rng.random((1500, 400)) < term_probs)
    weights[590:900] = 0
    query_matrix = weights[::10] > 0
    is_candidate = (rng.random(1500) < 0.8) & (np.arange(1500) < 1200)
    block = make_seed_block(query_matrix, 12)
    for offset in (900, 1200, 300, 600, 0):
        block.search(
            _Shard(
                build_postings(weights[offset : offset + 300])[0], offset, is_candidate
            )
        )

    scores = query_matrix @ weights.T * is_candidate
    top_docs = np.argsort(-scores, kind="stable")[:, :12]
    assert (
        block.hits()["hits"].to_pylist()
        == np.where(np.take_along_axis(scores, top_docs, 1), top_docs, NO_HIT).tolist()
    )


def test_scoring_long_seeds_uses_bounded_memory():
    weights = (np.random.default_rng(0).random((1000, 6000)) < 0.04) * 1.0
    postings = build_postings(weights)
    block = make_seed_block(np.ones((64, 6000)), 1)
    assert postings.nbytes < 9 * np.count_nonzero(weights)
    tracemalloc.start()
    try:
        block.search(_Shard(postings[0], 0, np.ones(1000, bool)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 2**20
    assert block.hits()["hits"].to_pylist() == [[weights.sum(axis=1).argmax()]] * 64


def test_skips_scoring_documents_with_disjoint_vocabularies(monkeypatch):
    rng = np.random.default_rng(0)
    term_ids = np.arange(400)
    doc_ids = np.arange(1200)[:, None]
    weights = (
        rng.integers(1, 9, (1200, 400))
        * (rng.random((1200, 400)) < 4 / (term_ids + 1))
        * (term_ids % 4 == doc_ids % 4)
    )
    score_counts, original_add = [], _TopKHits.add

    def counting_add(self, scores, docs):
        score_counts.append(scores.size)
        original_add(self, scores, docs)

    monkeypatch.setattr(_TopKHits, "add", counting_add)
    block = make_seed_block(weights > 0, 12)
    block.search(_Shard(build_postings(weights)[0], 0, np.ones(1200, bool)))
    assert block.hits()["hits"].to_pylist() == brute_force_search(
        weights > 0, weights, 12
    )
    assert sum(score_counts) == 4 * 300 * 300


@pytest.mark.parametrize("depth", [1, 5, 256])
def test_ranking_matches_brute_force_with_duplicate_and_empty_documents(depth):
    rng = np.random.default_rng(depth)
    weights = rng.integers(1, 3, (1200, 1500)) * (
        rng.random((1200, 1500)) < 8 / np.arange(10, 1510)
    )
    weights[::3], weights[1::6] = weights[0], 0
    block = make_seed_block(weights > 0, depth)
    for offset in (800, 0, 400):
        block.search(
            _Shard(
                build_postings(weights[offset : offset + 400])[0],
                offset,
                np.ones(1200, bool),
            )
        )
    assert block.hits()["hits"].to_pylist() == brute_force_search(
        weights > 0, weights, depth
    )


def test_seeds_per_task_are_limited_by_term_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    weights = np.random.default_rng(0).integers(1, 9, (12 * cores, 500))
    shard_offsets = {shard: shard * 4 * cores for shard in range(3)}
    indexes = (
        build_index_columns(*chunk.nonzero(), chunk.ravel(), len(chunk))
        for chunk in np.split(weights, 3)
    )
    shards = pa.concat_tables(
        pa.table({"shard": [shard], **index}) for shard, index in enumerate(indexes)
    )
    monkeypatch.setattr(bm25_search, "_TERMS_PER_TASK", 2000, raising=False)
    seeds = np.arange(len(weights))
    batches = list(
        best_hits(
            spark.createDataFrame(shards).repartition(3),
            shard_offsets,
            seeds,
            seeds >= 0,
            5,
        )
    )
    hits = {
        seed: doc_ids
        for seed_batch, rows in batches
        for seed, doc_ids in zip(seed_batch.tolist(), rows.tolist())
    }
    assert hits == dict(enumerate(brute_force_search(weights > 0, weights, 5)))
    assert max(len(seed_batch) for seed_batch, _ in batches) <= 4


def test_index_stores_document_terms_once():
    doc_ids, term_ids = (np.random.default_rng(0).random((1000, 6000)) < 0.04).nonzero()
    assert pa.table(
        build_index_columns(doc_ids, term_ids, np.ones(len(term_ids)), 1000)
    ).nbytes < 9 * len(term_ids)


def test_indexing_and_searching_full_seed_block_uses_bounded_memory():
    rng = np.random.default_rng(0)
    query_matrix = rng.integers(0, 10, (8192, 5000), np.uint8) == 0
    weights = rng.integers(1, 9, (300, 5000)) * query_matrix[:300]
    postings = build_postings(weights)
    tracemalloc.start()
    try:
        block = make_seed_block(query_matrix, 256)
        block.search(_Shard(postings[0], 0, np.ones(300, bool)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 144 * 2**20
    assert block.hits()["hits"][::50].to_pylist() == brute_force_search(
        query_matrix[::50], weights, 256
    )
