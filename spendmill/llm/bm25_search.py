"""Exact BM25 search of a sharded index, with whole documents as the queries.

Each task indexes a block of seed documents once, streams over all shards, and keeps the top-k hits per seed. Memory
per task is bounded, but the total cost is O(seeds * documents).
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    compress_array,
    decompress_array,
    lists,
    offsets_to_parent_indices,
    concat_ranges,
    get_binary_buffers,
    release_memory,
    find_run_offsets,
)
from spendmill.sources.scratch import small_footprint

INDEX_SCHEMA = (
    "postings struct<terms: binary, sizes: binary, codes: binary, weights: binary>"
)
NO_HIT = -1

# Layout: the distinct terms, the posting count per document, then the postings ordered by document.
# Terms and codes are mostly ascending, so they are delta-encoded for better compression.
_POSTING_TYPES = {"terms": "<i4", "sizes": "<i4", "codes": "<i4", "weights": "<f4"}
# Weights are quantized to multiples of this, so sums are exact in any order and identical documents tie.
_WEIGHT_UNIT = 2.0**-30
# Each task scans the whole index, so it takes as many seeds as fit in memory.
_SEEDS_PER_TASK = 8192
_TERMS_PER_TASK = 2**22
# Minimum fraction of that capacity that justifies launching a task.
_SMALLEST_LOAD = 1 / 16
# The hits of a wave (a batch of seeds) are collected at once, so additional cores split it into smaller blocks.
_BLOCKS_PER_WAVE = 32
_SMALLEST_GROUP = 128
_ROWS_PER_STEP = 128
_TERMS_PER_STEP = 2**16
# Posting lists are padded to runs of this many entries, since fetching a run is as fast as fetching one entry.
_RUN_ENTRIES = 4
_RUNS_PER_STEP = 8192
# Maximum number of terms scored by dense matrix multiplication. The rest are scored from their posting lists.
_DENSE_TERMS = 1024
# The matrix is stored as uint8 and cast to float this many columns at a time for the multiplication.
_COLUMNS_PER_PRODUCT = 256
# Approximate cost of processing one run, measured in scalar multiplications of a matrix product.
_RUN_COST = 450


def build_index_columns(
    doc_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray, doc_count: int
) -> dict[str, pa.Array]:
    """Build a shard's single INDEX_SCHEMA row from each document's distinct terms, ordered by document."""
    (terms, codes), sizes = np.unique_inverse(term_ids), np.bincount(
        doc_indices, minlength=doc_count
    )
    arrays = (
        np.diff(terms, prepend=0),
        sizes,
        np.diff(codes, prepend=0),
        np.ceil(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT,
    )
    fields = [
        pa.array([compress_array(array.astype(dtype))])
        for array, dtype in zip(arrays, _POSTING_TYPES.values())
    ]
    return {"postings": pa.StructArray.from_arrays(fields, list(_POSTING_TYPES))}


def best_hits(
    shards: DataFrame,
    shard_offsets: dict[int, int],
    seeds: np.ndarray,
    is_candidate: np.ndarray,
    top_k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (seeds, hits) batches, with one row per seed holding its `top_k` candidates across all shards.

    `shards` has a `shard` column plus INDEX_SCHEMA. A shard's documents are numbered from its entry in
    `shard_offsets`. Both `shard_offsets` and `seeds` must be ascending. Ties go to the lower document index. Rows are
    padded with NO_HIT when too few candidates share a term with the seed.
    """
    sc = shards.sparkSession.sparkContext
    cores = sc.defaultParallelism
    candidate_broadcast = sc.broadcast(is_candidate)
    shard_ids = list(shard_offsets)
    starts = np.array(list(shard_offsets.values()))
    loads = _estimate_seed_loads(shards)

    def search_partition(batches) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for shard, postings, block, queries in zip(*batch.columns):
                if block.as_py() not in blocks:
                    release_memory()
                    blocks[block.as_py()] = _SeedBlock(queries.values, top_k)
                blocks[block.as_py()].search(
                    _Shard(
                        postings,
                        shard_offsets[shard.as_py()],
                        candidate_broadcast.value,
                    )
                )
        while blocks:
            yield blocks.popitem()[1].hits()
        release_memory()

    def build_query_blocks(seed_batch: np.ndarray) -> DataFrame:
        def extract_seed_terms(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, postings in zip(*batch.columns):
                    first, (terms, sizes, codes) = shard_offsets[
                        shard.as_py()
                    ], _decode_postings(postings)
                    doc_terms = to_binary_array(
                        terms[codes], sizes_to_offsets(sizes)
                    ).cast(pa.binary())
                    indices = np.arange(
                        *seed_batch.searchsorted([first, first + len(sizes)]),
                        dtype=np.int32
                    )
                    columns = [
                        indices % task_count,
                        seed_batch[indices],
                        doc_terms.take(seed_batch[indices] - first),
                    ]
                    yield pa.record_batch(columns, ["block", "seed", "terms"])

        task_count = min(
            cores, len(seed_batch), ceil(loads[seed_batch].sum() / _SMALLEST_LOAD)
        )
        low, high = starts.searchsorted(seed_batch[[0, -1]], side="right") - 1
        seed_shards = shards.filter(
            F.col("shard").between(shard_ids[low], shard_ids[high])
        ).select("shard", "postings")
        seed_terms = seed_shards.mapInArrow(
            extract_seed_terms, "block int, seed bigint, terms binary"
        ).repartitionById(task_count, "block")
        return seed_terms.groupBy("block").agg(
            F.collect_list(F.struct("seed", "terms")).alias("queries")
        )

    # Each cross join task reads this single partition directly, so the index is neither shuffled nor broadcast.
    index = shards.select("shard", "postings").coalesce(1)
    index = index.withColumn("is_first", F.monotonically_increasing_id() == 0)
    for seed_batch in _split_seed_batches(
        seeds, loads[seeds], min(cores, _BLOCKS_PER_WAVE)
    ):
        pairs = index.crossJoin(
            build_query_blocks(seed_batch).hint("shuffle_replicate_nl")
        )
        # A task needs its seeds only once, so attach them to the first shard only.
        pairs = pairs.select(
            "shard",
            "postings",
            "block",
            F.when(F.col("is_first"), F.col("queries")).alias("queries"),
        )
        with small_footprint(shards.sparkSession):
            results = pairs.mapInArrow(
                search_partition, "seed bigint, hits array<int>"
            ).toArrow()
        for batch in results.to_batches():
            yield batch["seed"].to_numpy(), batch["hits"].flatten().to_numpy().reshape(
                -1, top_k
            )
    candidate_broadcast.destroy()


def _decode_postings(
    postings: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress and decode a shard's terms, sizes and codes."""
    terms, sizes, codes = (
        decompress_array(postings[name], _POSTING_TYPES[name])
        for name in ("terms", "sizes", "codes")
    )
    return terms.cumsum(dtype=terms.dtype), sizes, codes.cumsum(dtype=codes.dtype)


def _estimate_seed_loads(shards: DataFrame) -> np.ndarray:
    """Estimate the fraction of a task's capacity that each document would use as a seed."""
    shard_sizes = shards.select("shard", "postings.sizes").toArrow().sort_by("shard")
    term_counts = np.concatenate(
        [
            decompress_array(sizes, _POSTING_TYPES["sizes"])
            for sizes in shard_sizes["sizes"]
        ]
    )
    return np.maximum(term_counts / _TERMS_PER_TASK, 1 / _SEEDS_PER_TASK)


def _split_seed_batches(
    seeds: np.ndarray, loads: np.ndarray, task_count: int
) -> list[np.ndarray]:
    """Split the seeds into the fewest evenly loaded batches that each fit in `task_count` tasks."""
    cumulative_loads = np.append(0, np.cumsum(loads))
    return np.split(
        seeds,
        find_run_offsets(
            cumulative_loads[:-1]
            * ceil(cumulative_loads[-1] / task_count)
            // cumulative_loads[-1]
        )[1:-1],
    )


class _Shard:
    """Postings of a shard's candidates. Document indices start at `first`, and `codes` index into `terms`."""

    def __init__(self, postings: pa.StructScalar, first: int, is_candidate: np.ndarray):
        self.terms, sizes, codes = _decode_postings(postings)
        weights = decompress_array(postings["weights"], _POSTING_TYPES["weights"])
        is_candidate = is_candidate[first : first + len(sizes)]
        posting_mask = is_candidate.repeat(sizes)
        self.docs = first + np.flatnonzero(is_candidate)
        self.bounds = sizes_to_offsets(sizes[is_candidate])
        self.codes = codes[posting_mask].astype(np.intp)
        self.weights = weights[posting_mask]


class _TopKHits:
    """Running top-k hits per seed. Scores below a seed's threshold (`_floors`) can no longer enter its top k."""

    def __init__(self, seed_count: int, top_k: int):
        shape = seed_count, top_k + max(top_k, _ROWS_PER_STEP)
        self._scores = np.zeros(shape)
        self._docs = np.full(shape, NO_HIT, np.int32)
        self._depth = top_k
        self._floors = np.full(seed_count, _WEIGHT_UNIT)
        self._filled = np.zeros(seed_count, int)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Add a batch of documents. `scores` has one row per document and one column per seed."""
        seed_count, capacity = self._scores.shape
        hit_indices = np.flatnonzero((scores >= self._floors).T)
        seed = hit_indices // len(docs)
        row = hit_indices - seed * len(docs)
        counts = np.bincount(seed, minlength=seed_count)
        for overflowing_seeds in _iter_row_batches(
            np.flatnonzero(self._filled + counts > capacity)
        ):
            self._keep_best(overflowing_seeds)
        slots = concat_ranges(np.arange(seed_count) * capacity + self._filled, counts)
        self._scores.ravel()[slots], self._docs.ravel()[slots] = (
            scores[row, seed],
            docs[row],
        )
        self._filled += counts

    def settle(self) -> np.ndarray:
        """Prune to the top-k hits and return them in rank order, one row per seed."""
        hits = []
        for seeds in _iter_row_batches(np.arange(len(self._docs))):
            self._keep_best(seeds)
            scores = self._scores[seeds, : self._depth]
            docs = self._docs[seeds, : self._depth]
            hits.append(np.take_along_axis(docs, np.lexsort((docs, -scores)), 1))
        return np.concatenate(hits)

    def _keep_best(self, seeds: np.ndarray) -> None:
        scores = self._scores[seeds]
        docs = self._docs[seeds]
        top_k = self._depth
        thresholds = np.partition(scores, -top_k)[:, -top_k]
        # Hits above the threshold come first. Ties at the threshold are broken by document index.
        sort_keys = np.sign(thresholds[:, None] - scores) * 2**32 + docs
        top_indices = (
            np.argpartition(sort_keys, top_k - 1)[:, :top_k]
            + np.arange(0, docs.size, docs.shape[1])[:, None]
        )
        self._scores[seeds, :top_k], self._docs[seeds, :top_k] = scores.take(
            top_indices
        ), docs.take(top_indices)
        self._scores[seeds, top_k:], self._docs[seeds, top_k:] = 0, NO_HIT
        self._floors[seeds], self._filled[seeds] = (
            np.maximum(thresholds, _WEIGHT_UNIT),
            top_k,
        )


class _SeedGroup:
    """Inverted index over a group of similar seeds. The most frequent terms also get a row in a dense matrix.

    Each seed's term codes begin at its offset in `codes` and are less than `code_count`. Posting lists are padded with
    a sentinel index, one past the last seed.
    """

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        term_counts: np.ndarray,
        code_count: int,
        top_k: int,
    ):
        frequencies = np.zeros(code_count, np.int32)
        seed_count = len(term_counts)
        for _, indices in _iter_term_batches(starts, term_counts):
            np.add.at(frequencies, codes[indices], np.int32(1))
        ranked_codes = np.argsort(-frequencies)[: np.count_nonzero(frequencies)]
        self._ranks = np.full(code_count, -1, np.int32)
        self._ranks[ranked_codes] = np.arange(len(ranked_codes))

        self._sizes = -(-frequencies[ranked_codes].astype(np.intp) // _RUN_ENTRIES)
        self._starts = sizes_to_offsets(self._sizes)
        self._runs = np.full(
            (self._starts[-1], _RUN_ENTRIES), seed_count, np.min_scalar_type(seed_count)
        )
        self._matrix = np.zeros(
            (min(len(ranked_codes), _DENSE_TERMS), seed_count + 1), np.uint8
        )
        write_offsets = self._starts[:-1] * _RUN_ENTRIES
        for seeds, indices in _iter_term_batches(starts, term_counts):
            entries = np.sort(
                self._ranks[codes[indices]].astype(np.int64) << 32
                | seeds.repeat(term_counts[seeds])
            )
            rank, seed = entries >> 32, entries & 0xFFFFFFFF
            (unique_ranks, counts), dense_end = np.unique(
                rank, return_counts=True
            ), rank.searchsorted(_DENSE_TERMS)
            self._runs.ravel()[
                concat_ranges(write_offsets[unique_ranks], counts)
            ] = seed
            self._matrix[rank[:dense_end], seed[:dense_end]] = 1
            write_offsets[unique_ranks] += counts
        self.ranking = _TopKHits(seed_count, top_k)

    def search(self, shard: _Shard, codes: np.ndarray) -> None:
        """Rank the shard's candidates that share a term with any seed. `codes` maps shard terms to seed term codes."""
        rank = self._ranks[codes][shard.codes]
        shared = np.flatnonzero(rank >= 0)
        rank = rank[shared].astype(np.intp)
        weight = shard.weights[shared]
        offsets = shared.searchsorted(shard.bounds)
        counts = np.diff(offsets)
        matching_docs = np.flatnonzero(counts)
        # Batch documents with similar run counts, since they have a similar optimal dense/sparse split.
        run_counts = np.add.reduceat(self._sizes[rank], offsets[matching_docs])
        for docs in _iter_row_batches(matching_docs[np.argsort(-run_counts)]):
            indices = concat_ranges(offsets[docs], counts[docs])
            self.ranking.add(
                self._scores(
                    sizes_to_offsets(counts[docs]), rank[indices], weight[indices]
                ),
                shard.docs[docs],
            )

    def _scores(
        self, offsets: np.ndarray, rank: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Score each document against every seed, using the dense/sparse term split with the lowest estimated cost."""
        doc_count, (max_dense, column_count) = len(offsets) - 1, self._matrix.shape
        sparse_costs = (
            np.bincount(np.minimum(rank, max_dense), minlength=max_dense)[:max_dense]
            * self._sizes[:max_dense]
            * _RUN_COST
        )
        dense_count = sizes_to_offsets(sparse_costs - doc_count * column_count).argmax()
        dense = np.flatnonzero(rank < dense_count)
        sparse = np.flatnonzero(rank >= dense_count)
        dense_weights = np.zeros((doc_count, dense_count))
        dense_weights[
            offsets_to_parent_indices(dense.searchsorted(offsets)), rank[dense]
        ] = weight[dense]
        scores = np.empty((doc_count, column_count))
        for start in range(0, column_count, _COLUMNS_PER_PRODUCT):
            columns = slice(start, start + _COLUMNS_PER_PRODUCT)
            np.matmul(
                dense_weights,
                self._matrix[:dense_count, columns].astype(float),
                out=scores[:, columns],
            )
        self._add_lists(
            scores,
            sparse.searchsorted(offsets),
            rank[sparse],
            weight[sparse].astype(float),
        )
        return scores[:, :-1]

    def _add_lists(
        self,
        scores: np.ndarray,
        offsets: np.ndarray,
        rank: np.ndarray,
        weight: np.ndarray,
    ) -> None:
        run_counts = self._sizes[rank]
        run_offsets = sizes_to_offsets(run_counts)
        row_starts = offsets_to_parent_indices(offsets) * scores.shape[1]
        shifts = self._starts[rank] - run_offsets[:-1]
        entry_counts = run_counts * _RUN_ENTRIES
        for start, stop in pairwise(
            [
                *run_offsets.searchsorted(
                    np.arange(0, run_offsets[-1], _RUNS_PER_STEP)
                ),
                len(rank),
            ]
        ):
            batch = slice(start, stop)
            runs = shifts[batch].repeat(run_counts[batch]) + np.arange(
                run_offsets[start], run_offsets[stop]
            )
            flat_indices = row_starts[batch].repeat(entry_counts[batch])
            flat_indices += self._runs.take(runs, 0).ravel()
            np.add.at(
                scores.ravel(), flat_indices, weight[batch].repeat(entry_counts[batch])
            )


class _SeedBlock:
    """One task's seeds, grouped by their most frequent term. The last term code is reserved for unknown terms."""

    def __init__(self, queries: pa.StructArray, top_k: int):
        self._seeds = queries.field("seed").to_numpy().copy()
        self._depth = top_k
        data, offsets = get_binary_buffers(queries.field("terms"))
        terms = data.view("<i4")
        starts = offsets[:-1] // terms.itemsize
        sizes = np.diff(offsets) // terms.itemsize
        self._terms, counts = np.unique(terms, return_counts=True)
        codes = np.empty_like(terms)
        top_terms = np.zeros(len(sizes), np.int64)
        for seeds, indices in _iter_term_batches(starts, sizes):
            codes[indices] = self._terms.searchsorted(terms[indices])
            np.maximum.at(
                top_terms,
                seeds.repeat(sizes[seeds]),
                counts[codes[indices]] << 32 | terms[indices],
            )
        self._members, code_count = (
            _group_similar_seeds(top_terms, sizes),
            len(self._terms) + 1,
        )
        self._groups = [
            _SeedGroup(codes, starts[members], sizes[members], code_count, top_k)
            for members in self._members
        ]

    def search(self, shard: _Shard) -> None:
        if not len(shard.docs) or not len(self._terms):
            return
        indices = self._terms.searchsorted(shard.terms)
        codes = np.where(
            self._terms.take(indices, mode="clip") == shard.terms,
            indices,
            len(self._terms),
        )
        for group in self._groups:
            group.search(shard, codes)

    def hits(self) -> pa.RecordBatch:
        hits = np.concatenate([group.ranking.settle() for group in self._groups])
        hits = hits[np.argsort(np.concatenate(self._members))].ravel()
        return pa.record_batch(
            [self._seeds, lists(hits, np.arange(0, len(hits) + 1, self._depth))],
            ["seed", "hits"],
        )


def _group_similar_seeds(
    top_terms: np.ndarray, term_counts: np.ndarray
) -> list[np.ndarray]:
    """Group seeds by their most frequent term, a proxy for language. Undersized groups are merged into one."""
    _, group_ids, counts = np.unique(top_terms, return_inverse=True, return_counts=True)
    group_ids[counts[group_ids] < _SMALLEST_GROUP] = -1
    order = np.lexsort((term_counts, group_ids))
    return np.split(order, find_run_offsets(group_ids[order])[1:-1])


def _iter_term_batches(
    starts: np.ndarray, term_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (seed indices, term indices) in batches to keep intermediate arrays small."""
    for first, stop in pairwise(
        find_run_offsets(np.cumsum(term_counts) // _TERMS_PER_STEP)
    ):
        yield np.arange(first, stop), concat_ranges(
            starts[first:stop], term_counts[first:stop]
        )


def _iter_row_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROWS_PER_STEP]
        for start in range(0, len(rows), _ROWS_PER_STEP)
    )
