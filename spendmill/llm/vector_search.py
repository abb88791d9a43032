"""Approximate nearest-neighbour search by inner product, using an inverted file (IVF) index with blockwise pruning.

All vectors get the same random rotation, after which any block of dimensions is a random sample of the full vector. The
partial distance over the blocks read so far thus estimates the full distance, with a known distribution. A candidate is
pruned as soon as a test rejects the hypothesis that it could beat the query's current k-th best (ADSampling: Gao and
Long, SIGMOD 2023). Candidates that remain after the last block are scored exactly, on the original vectors.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.llm.batches import lists, find_run_offsets
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import stage

_NEIGHBOR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROWS_PER_BATCH = 256
_VALUES_PER_BATCH = 2**20
_CALIBRATION_QUERIES = 500
_CLUSTERING_PASSES = 10
# Allows for float32 rounding error, so that rounding never breaks ties between candidates.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    neighbors: number of neighbours returned per query.
    target_recall: fraction of true neighbours that the probed lists must contain, measured on the sample.
    significance: probability that each test prunes a candidate tied with the k-th best. 0 makes pruning lossless.
    sample_rows, max_lists: maximum number of training vectors and of inverted lists.
    block_dimensions: number of dimensions per column block.
    cell_values: approximate number of vector elements a task holds at a time, for indexed vectors and queries each.
    """

    neighbors: int = 20
    target_recall: float = 0.96
    significance: float = 0.001
    sample_rows: int = 20_000
    max_lists: int = 1024
    block_dimensions: int = 16
    cell_values: int = 2**19
    seed: int = 0


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index `vectors` and find the nearest neighbours of `queries`. Both need `vec_id` and `embedding` columns.

    Returns query_id, rank (1-based), vec_id and score, the exact inner product in double precision. Ties go to the
    smaller vec_id. A query never matches its own id, and gets all other vectors if there are fewer than requested.

    A row is dropped if its id or vector is null, if the vector is empty, zero or contains a null or non-finite value,
    or if its dimensionality is not the most common one. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored, and the result is empty if there are no vectors or no queries.
    """
    return VectorIndex(vectors, settings).search(queries)


def compute_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, neighbors: int = 20
) -> float:
    """Return the fraction of the queries' true neighbours in `results`, using exhaustive search as ground truth."""
    ground_truth = nearest_neighbors(
        vectors, queries, IndexSettings(neighbors, significance=0, max_lists=1)
    )
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _get_valid_unique_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class VectorIndex:
    """IVF index of rotated column blocks, partitioned into cells that hold small lists or part of a large one."""

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        vectors = stage(_get_valid_unique_vectors(vectors))
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimensions")
        ).count()
        self._dimensions, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "dimensions"
        ).first() or (0, 0)
        self._settings = settings
        if num_vectors:
            self._build(
                vectors.filter(F.size("embedding") == self._dimensions),
                num_vectors,
                settings,
            )

    def _build(
        self, vectors: DataFrame, num_vectors: int, settings: IndexSettings
    ) -> None:
        sample_df = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_vectors)) < settings.sample_rows
        ).orderBy("vec_id")
        sample = _matrix(sample_df.limit(settings.sample_rows).toArrow()["embedding"])
        self._space = quantizer = _CoarseQuantizer(sample, num_vectors, settings)
        self._cell_rows = max(1, settings.cell_values // sample.shape[1])

        def rotate_and_assign(batches):
            for batch in _split_batches(batches):
                directions = quantizer.directions(_matrix(batch["embedding"]))
                blocks = {
                    name: _matrix_to_list_array(directions[:, columns])
                    for name, columns in quantizer.blocks.items()
                }
                list_ids = (
                    (directions @ quantizer.centroids.T).argmax(axis=1).astype(np.int32)
                )
                yield pa.record_batch(
                    {name: batch[name] for name in batch.schema.names}
                    | {"list": list_ids}
                    | blocks
                )

        block_schema = ", ".join(f"{name} array<float>" for name in quantizer.blocks)
        index_df = stage(
            vectors.mapInArrow(
                rotate_and_assign,
                f"vec_id bigint, embedding array<double>, list int, {block_schema}",
            )
        )
        self._list_sizes = np.zeros(len(quantizer.centroids), np.int64)
        for list_id, size in index_df.groupBy("list").count().collect():
            self._list_sizes[list_id] = size
        self._first_cells, self._cell_counts = _assign_lists_to_cells(
            self._list_sizes, self._cell_rows
        )
        first_cell = array_literal(self._first_cells.tolist(), "int")[F.col("list")]
        cell_count = array_literal(self._cell_counts.tolist(), "int")[F.col("list")]
        self._rows = index_df.withColumn(
            "cell", first_cell + F.pmod(F.hash("vec_id"), cell_count)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the nearest neighbours of each query. See `nearest_neighbors` for details."""
        if not self._dimensions:
            return queries.sparkSession.createDataFrame([], _NEIGHBOR_SCHEMA)
        quantizer, settings = self._space, self._settings
        queries = _get_valid_unique_vectors(queries).filter(
            F.size("embedding") == self._dimensions
        )
        routed_df = stage(self._routed(queries)).select(
            "vec_id", "embedding", "cutoff", F.explode("cells").alias("cell")
        )

        # Salt heavily probed cells: replicate each once per `wave`, so that the queries per group stay bounded.
        salt_count = F.ceil(F.count("*") / self._cell_rows).cast("int").alias("waves")
        salt_lookup = Lookup(routed_df.groupBy("cell").agg(salt_count), ["cell"])
        routed_df = salt_lookup.join(routed_df).withColumn(
            "wave", F.pmod(F.hash("vec_id"), "waves")
        )
        index_df = salt_lookup.join(self._rows).withColumn(
            "wave", F.explode(F.sequence(F.lit(0), F.col("waves") - 1))
        )

        def scan_cell(query_batch: pa.Table, cell: pa.Table) -> pa.Table:
            return _CellScanner(quantizer, settings, query_batch).of(cell)

        cogrouped = (
            routed_df.drop("waves")
            .groupBy("cell", "wave")
            .cogroup(index_df.drop("waves").groupBy("cell", "wave"))
        )
        candidates_df = cogrouped.applyInArrow(
            scan_cell, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= settings.neighbors)

    def _routed(self, queries: DataFrame) -> DataFrame:
        """Add `cutoff`, the minimum centroid similarity for a list to be probed, and the probed lists' `cells`."""
        quantizer = self._space
        list_sizes = self._list_sizes
        min_candidates = self._settings.neighbors + 1
        cells_by_list = [
            range(first, first + count)
            for first, count in zip(self._first_cells, self._cell_counts)
        ]

        def route_queries(batches):
            for batch in _split_batches(batches):
                similarities = (
                    quantizer.directions(_matrix(batch["embedding"]))
                    @ quantizer.centroids.T
                )
                order = np.argsort(-similarities, axis=1)
                # Probe more lists when the calibrated number would yield too few candidates.
                last_probe = np.maximum(
                    (list_sizes[order].cumsum(axis=1) < min_candidates).sum(axis=1),
                    quantizer.probes - 1,
                )
                query_idx = np.arange(len(batch))
                cutoffs = similarities[
                    query_idx,
                    order[query_idx, np.minimum(last_probe, len(list_sizes) - 1)],
                ]
                probed_lists = (
                    np.flatnonzero(row >= cutoff)
                    for row, cutoff in zip(similarities, cutoffs)
                )
                cells = [
                    sorted(
                        {
                            cell
                            for list_id in list_ids
                            for cell in cells_by_list[list_id]
                        }
                    )
                    for list_ids in probed_lists
                ]
                batch = batch.append_column("cutoff", pa.array(cutoffs))
                yield batch.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

        return queries.mapInArrow(
            route_queries,
            "vec_id bigint, embedding array<double>, cutoff float, cells array<int>",
        )


class _CoarseQuantizer:
    """Holds the random rotation, plus the list centroids and probe count fitted to the sample."""

    def __init__(self, sample: np.ndarray, num_vectors: int, settings: IndexSettings):
        rng = np.random.default_rng(settings.seed)
        dimensions = sample.shape[1]
        self._rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions))).Q
        offsets = [*range(0, dimensions, settings.block_dimensions), dimensions]
        self.blocks = {
            f"block_{i}": slice(*bounds) for i, bounds in enumerate(pairwise(offsets))
        }
        self.share_limits = [
            _distance_fraction_threshold(
                sampled_dims, dimensions, settings.significance
            )
            for sampled_dims in offsets[1:]
        ]

        # Training vectors lie closer to the centroids than unseen ones, so probing is calibrated on a held-out half.
        train, held_out = np.array_split(rng.permutation(sample), 2)
        list_count = max(
            1, min(math.isqrt(num_vectors), settings.max_lists, len(train) // 8)
        )
        self.centroids = _fit_spherical_kmeans(self.directions(train), list_count)
        self.probes = self._probes_needed(held_out, settings) if list_count > 1 else 1

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors to unit length and rotate them."""
        return (vectors / _lengths(vectors)[:, None] @ self._rotation).astype(
            np.float32
        )

    def _probes_needed(self, vectors: np.ndarray, settings: IndexSettings) -> int:
        """Estimate the number of probes needed for the target recall, by brute-force search on the sample.

        The estimate is conservative: the full table is denser than a sample, so its neighbours lie in nearer lists.
        """
        # Deduplicate first: identical vectors match in the first list and would bias the estimate downwards.
        vectors = vectors[np.sort(np.unique(vectors, axis=0, return_index=True)[1])]
        if len(vectors) <= settings.neighbors:
            return len(self.centroids)
        scores = vectors[:_CALIBRATION_QUERIES] @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        neighbor_idx = np.argpartition(-scores, settings.neighbors, axis=1)[
            :, : settings.neighbors
        ]
        similarities = self.directions(vectors) @ self.centroids.T
        list_ranks = np.argsort(
            np.argsort(-similarities[:_CALIBRATION_QUERIES], axis=1), axis=1
        )
        required_probes = (
            np.take_along_axis(
                list_ranks, similarities.argmax(axis=1)[neighbor_idx], axis=1
            )
            + 1
        )
        return int(
            np.quantile(required_probes, settings.target_recall, method="higher")
        )


class _CellScanner:
    """Scans the inverted lists of one cell and tracks the top-k candidates for a batch of queries."""

    def __init__(
        self, quantizer: _CoarseQuantizer, settings: IndexSettings, queries: pa.Table
    ):
        self._space = quantizer
        self._ids = queries["vec_id"].to_numpy()
        self._cutoffs = queries["cutoff"].to_numpy()
        self._vectors = _matrix(queries["embedding"])
        self._lengths, self._directions = _lengths(self._vectors), quantizer.directions(
            self._vectors
        )
        self._best_scores = np.full((len(queries), settings.neighbors), -np.inf)
        self._best_ids = np.zeros(self._best_scores.shape, np.int64)

    def of(self, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        vec_ids = cell["vec_id"].to_numpy()
        list_ids = cell["list"].to_numpy()
        vectors = _matrix(cell["embedding"])
        norms = _lengths(vectors)
        blocks = [_matrix(cell[name]) for name in self._space.blocks]
        for start, end in pairwise(find_run_offsets(list_ids)):
            similarities = self._directions @ self._space.centroids[list_ids[start]]
            active_queries = np.flatnonzero(similarities >= self._cutoffs - _TOLERANCE)
            for batch_start in range(
                start, end if len(active_queries) else start, _ROWS_PER_BATCH
            ):
                rows = slice(batch_start, min(batch_start + _ROWS_PER_BATCH, end))
                query_idx, row_idx = self._survivors(
                    active_queries, [block[rows] for block in blocks], norms[rows]
                )
                not_self_match = self._ids[query_idx] != vec_ids[rows][row_idx]
                query_idx = query_idx[not_self_match]
                row_idx = row_idx[not_self_match] + batch_start
                self._offer(
                    query_idx,
                    vec_ids[row_idx],
                    _paired_inner_products(self._vectors, query_idx, vectors, row_idx),
                )
        query_idx, rank_idx = np.nonzero(self._best_scores > -np.inf)
        result_columns = [
            self._ids[query_idx],
            self._best_ids[query_idx, rank_idx],
            self._best_scores[query_idx, rank_idx],
        ]
        return pa.table(result_columns, ["query_id", "vec_id", "score"])

    def _survivors(
        self, active_queries: np.ndarray, blocks: list[np.ndarray], norms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, row) pairs that pass all pruning tests. Each block is read only for remaining pairs."""
        # The inner product is |q| |v| (1 - d / 2), where d is the squared distance between the unit vectors.
        min_projections = (
            self._best_scores[active_queries, -1] / self._lengths[active_queries]
        )
        max_distances = 2 - 2 * min_projections[:, None] / norms + _TOLERANCE
        pruning_tests = zip(
            self._space.blocks.values(), blocks, self._space.share_limits
        )

        columns, block, fraction = next(pruning_tests)
        query_block = self._directions[active_queries, columns]
        distances = (
            _squared_norms(query_block)[:, None]
            + _squared_norms(block)
            - 2 * query_block @ block.T
        )
        query_idx, row_idx = np.nonzero(distances <= fraction * max_distances)
        distances = distances[query_idx, row_idx]
        max_distances = max_distances[query_idx, row_idx]
        for columns, block, fraction in pruning_tests:
            query_block = self._directions[active_queries, columns]
            distances += (
                _squared_norms(query_block)[query_idx]
                + _squared_norms(block)[row_idx]
                - 2 * _paired_inner_products(query_block, query_idx, block, row_idx)
            )
            mask = distances <= fraction * max_distances
            query_idx = query_idx[mask]
            row_idx = row_idx[mask]
            distances = distances[mask]
            max_distances = max_distances[mask]
        return active_queries[query_idx], row_idx

    def _offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_score = self._best_scores[query_idx, -1]
        kth_id = self._best_ids[query_idx, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (vec_ids < kth_id)
        updated_queries = np.unique(query_idx[is_better])
        k = self._best_ids.shape[1]
        query_idx = np.concatenate(
            [query_idx[is_better], np.repeat(updated_queries, k)]
        )
        vec_ids = np.concatenate(
            [vec_ids[is_better], self._best_ids[updated_queries].ravel()]
        )
        scores = np.concatenate(
            [scores[is_better], self._best_scores[updated_queries].ravel()]
        )
        order = np.lexsort((vec_ids, -scores, query_idx))
        top_k = order[
            query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self._best_ids[updated_queries], self._best_scores[updated_queries] = (
            vec_ids[top_k],
            scores[top_k],
        )


def _distance_fraction_threshold(
    sampled_dims: int, total_dims: int, significance: float
) -> float:
    """Return the squared-distance fraction that `sampled_dims` random dimensions exceed with the given probability.

    The fraction follows a beta distribution with parameters sampled_dims / 2 and (total_dims - sampled_dims) / 2.
    """
    if sampled_dims == total_dims or not significance:
        return 1.0
    bin_edges = np.linspace(0, 1, 20_001)
    midpoints = (bin_edges[1:] + bin_edges[:-1]) / 2
    log_density = (sampled_dims / 2 - 1) * np.log(midpoints) + (
        (total_dims - sampled_dims) / 2 - 1
    ) * np.log1p(-midpoints)
    cumulative = np.exp(log_density - log_density.max()).cumsum()
    return float(
        bin_edges[1 + cumulative.searchsorted((1 - significance) * cumulative[-1])]
    )


def _fit_spherical_kmeans(directions: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means to pre-shuffled unit vectors. Initial centroids are deduplicated."""
    centroids = np.unique(directions[:num_clusters], axis=0)
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (directions @ centroids.T).argmax(axis=1), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_lists_to_cells(
    list_sizes: np.ndarray, rows_per_cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first cell and the cell count of each list. Consecutive small lists share a cell."""
    return (list_sizes.cumsum() - list_sizes) // rows_per_cell, -(
        -list_sizes // rows_per_cell
    )


def _paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair. Unlike a matrix product, this rounds identical pairs identically."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return products


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each vector, scaling first to avoid overflow or underflow when squaring."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.sqrt(_squared_norms(vectors / scale[:, None]))


def _split_batches(batches):
    return (
        batch.slice(start, 2048)
        for batch in batches
        for start in range(0, len(batch), 2048)
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(len(array), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
