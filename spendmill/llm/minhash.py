"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Two sets collide in any given coordinate with probability equal to their Jaccard similarity, so near duplicates are
expected to reach a threshold number of collisions. Each distinct set is indexed under all of its (coordinate, value)
pairs, and the join finds the sets that reach the threshold:

- Prefix filtering: with each set's posting lists sorted by ascending length, two sets that reach the threshold share
  one of their first `coordinates - threshold + 1` lists. This avoids merging the long lists of common shingles.
- Skipping: for a pair found in a short list, collisions in the skipped lists are counted from the two signatures.
  Pairs that are already in the same connected component are skipped entirely.

Candidate pairs are then verified against their full shingle sets.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    lists,
    offsets_to_parent_indices,
    concat_ranges,
    get_binary_buffers,
    slice_ranges,
    slice_text_batches,
)
from spendmill.llm.expressions import nest_input_row, unnest_input_row, sanitize_utf8
from spendmill.llm.linking import find_linked_components
from spendmill.llm.words import GOLDEN_RATIO, WordSplitter, mix64
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import materialize, stage

_SPLITTER = WordSplitter(
    lambda char: None if char in " \t\n\v\f\r" else char.lower(), 0x80
)
_COORDINATES_PER_WORD = 16
_NIBBLE_LOW_BIT_MASK = np.uint64(0x1111111111111111)
_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and join tuning for near-duplicate detection.

    shingle_words, min_percent: words per shingle, and the minimum Jaccard similarity (in percent) to link two texts.
    coordinates: signature length. Must be a multiple of 16.
    miss_probability: maximum false negative probability for a pair at exactly the minimum similarity.
    block_postings, block_texts: half the number of postings, and half the number of texts, a task compares at once.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_probability: float = 1e-6
    block_postings: int = 512
    block_texts: int = 128

    def __post_init__(self):
        if self.coordinates % _COORDINATES_PER_WORD or self.threshold < 1:
            raise ValueError(
                "The coordinates must be a multiple of 16, and enough for so small a miss probability"
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a pair to become a candidate."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates, and return doc_id, n_shingles, component_id and kept for each row.

    component_id is the smallest doc_id in the row's connected component, and kept is true if doc_id equals it.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle. A null or blank text has no shingles and matches nothing.

    Each row is evaluated on its own text, even if rows share an id, and duplicate rows are preserved. A row with a null
    id is kept only if its component has no non-null id. Other columns are ignored. Empty input gives empty output.
    """
    return _verdicts(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    If duplicate rows or ids cause a tie within a component, only one row is kept. Null and blank texts are all kept.
    """
    verdicts = _verdicts(docs, settings).filter("n_shingles > 0")
    verdicts = materialize(verdicts.groupBy(*_ROW_KEY, "component", "kept").count())
    # Only rows with the same id can tie, so this lookup is empty when doc_id is unique.
    ties = (
        verdicts.filter("kept")
        .groupBy("component")
        .agg(F.min("text_hash").alias("first"), F.count("*").alias("n"))
    )
    verdicts = Lookup(ties.filter("n > 1"), ["component"]).join(verdicts, "left")
    should_keep = F.col("kept") & (
        F.col("text_hash") == F.coalesce("first", "text_hash")
    )
    duplicates = Lookup(
        verdicts.filter(~should_keep | (F.col("count") > 1)).select(
            *_ROW_KEY, should_keep.alias("stays")
        ),
        _ROW_KEY,
    )

    rows = nest_input_row(
        docs, F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")
    )
    deduped = duplicates.join(rows, "anti")
    if not duplicates.rows.filter("stays").isEmpty():
        deduped = deduped.unionByName(
            duplicates.join(rows, "semi", where=F.col("stays")).dropDuplicates(
                list(_ROW_KEY)
            )
        )
    return unnest_input_row(deduped, {})


def _verdicts(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    texts = texts.withColumn("text", sanitize_utf8("text"))
    sketches = stage(
        _compute_sketches(texts, settings).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    # Collapse rows with the same shingle set into one node to keep exact duplicates out of the join.
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("row").alias("node"), F.count("*").alias("n"))
    )
    nodes = Lookup(sets.filter("n > 1").drop("n"), ["set_hash"]).join(sketches, "left")
    nodes = nodes.withColumn("node", F.coalesce("node", "row"))
    distinct_nodes = nodes.filter("node = row AND n_shingles > 0")

    candidates = find_linked_components(
        _build_prefix_postings(distinct_nodes, settings),
        _make_collision_predicate(settings),
        settings.block_postings,
    )
    candidate_rows = distinct_nodes.join(candidates, "node").select(
        *_ROW_KEY, "node", "digest", F.col("component").alias("group")
    )
    candidate_texts = stage(
        Lookup(candidate_rows, _ROW_KEY)
        .join(texts)
        .drop(*_ROW_KEY)
        .dropDuplicates(["node"])
    )
    verified = find_linked_components(
        candidate_texts, _make_similarity_predicate(settings), settings.block_texts
    )

    rows = Lookup(verified, ["node"]).join(
        nodes.select(*_ROW_KEY, "n_shingles", "node"), "left"
    )
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    min_doc_ids = rows.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    rows = Lookup(min_doc_ids.filter("n > 1").drop("n"), ["component"]).join(
        rows, "left"
    )
    component_id = F.coalesce("first_id", "doc_id")
    return rows.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute n_shingles, set_hash, signature and digest for each text.

    A signature holds one hash per (coordinate, value) pair. The digest, which is stored with each posting, keeps four
    bits of each hash. Those bits can match by chance, so it may overcount collisions but never undercounts them.
    """
    multipliers = (
        mix64(np.arange(1, settings.coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO)
        | 1
    )

    def sketch_partition(batches):
        for batch in slice_text_batches(batches):
            shingles, offsets = _compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            sizes = np.diff(offsets)
            signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
            for coordinate, multiplier in enumerate(multipliers):
                signatures[sizes > 0, coordinate] = np.minimum.reduceat(
                    shingles * multiplier, offsets[:-1][sizes > 0]
                )
            signatures = mix64(signatures + multipliers)
            nibbles = signatures.astype(np.uint8) & 15
            row_offsets = np.arange(len(batch) + 1)
            results = {
                "n_shingles": sizes,
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "signature": lists(
                    signatures.view(np.int64).ravel(), row_offsets * len(multipliers)
                ),
                "digest": to_binary_array(
                    nibbles[:, ::2] << 4 | nibbles[:, 1::2],
                    row_offsets * len(multipliers) // 2,
                ),
            }
            results["digest"] = results["digest"].cast(pa.binary())
            yield pa.record_batch({name: batch[name] for name in _ROW_KEY} | results)

    sketch_schema = (
        "n_shingles bigint, set_hash binary, signature array<bigint>, digest binary"
    )
    return texts.mapInArrow(
        sketch_partition, f"doc_id bigint, text_hash bigint, {sketch_schema}"
    )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with per-text offsets."""
    words = _SPLITTER.split(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    shingles = hashes[starts]
    for step in range(1, shingle_words):
        shingles = shingles * GOLDEN_RATIO + hashes.take(starts + step, mode="clip") * (
            text_lengths > step
        )
    shingles = mix64(shingles)
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])[
        : len(shingles) + 1
    ]
    is_new[offsets] = True
    unique_indices = np.flatnonzero(is_new)
    return shingles[unique_indices[:-1]], unique_indices.searchsorted(offsets)


def _build_prefix_postings(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Emit a set's `node` and `digest` for each posting list (`group`) in its prefix, excluding singleton lists."""
    postings = sketches.select("node", F.explode("signature").alias("group"))
    list_lengths = stage(postings.groupBy("group").count().filter("count > 1"))
    # Adaptive query execution splits the join partitions that are skewed by long posting lists.
    shared = postings.join(list_lengths.hint("shuffle_hash"), "group")
    ordered = shared.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "group"))).alias("lists")
    )

    # The excluded singleton lists would sort first, so the prefix still ends `threshold - 1` lists before the end.
    prefix_length = F.size("lists") - settings.threshold + 1
    prefixes = ordered.filter(prefix_length > 0).select(
        "node", F.slice("lists", 1, prefix_length)["group"].alias("groups")
    )
    prefixes = stage(prefixes.join(sketches.select("node", "digest"), "node"))
    return prefixes.select("node", "digest", F.explode("groups").alias("group"))


def _make_collision_predicate(settings: MinHashSettings):
    """Return a predicate factory that checks whether two signature digests reach the collision threshold."""
    max_mismatches = settings.coordinates - settings.threshold

    def build_predicate(members: pa.Table):
        digests = (
            get_binary_buffers(members["digest"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(members), -1)
        )

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            bits = digests[left] ^ digests[right]
            bits |= bits >> 2
            bits |= bits >> 1
            return (
                np.bitwise_count(bits & _NIBBLE_LOW_BIT_MASK).sum(axis=1)
                <= max_mismatches
            )

        return are_linked

    return build_predicate


def _make_similarity_predicate(settings: MinHashSettings):
    """Return a predicate factory that checks the collision threshold, then the exact Jaccard similarity."""
    build_collision_predicate = _make_collision_predicate(settings)

    def build_predicate(members: pa.Table):
        has_enough_collisions = build_collision_predicate(members)
        texts = members["text"].combine_chunks()
        chunks = [
            _compute_shingle_sets(texts[start:end], settings.shingle_words)
            for start, end in slice_ranges(texts)
        ]
        shingles = np.concatenate([hashes for hashes, _ in chunks])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
        # Shingles unique to one text in this block cannot overlap. The resulting upper bound prunes most non-matches.
        _, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        max_overlap = sizes - np.bincount(
            offsets_to_parent_indices(sizes_to_offsets(sizes))[
                first_indices[counts == 1]
            ],
            minlength=len(sizes),
        )

        def is_similar(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= settings.min_percent * (
                sizes[left] + sizes[right] - overlap
            )

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            linked = has_enough_collisions(left, right) & is_similar(
                np.minimum(max_overlap[left], max_overlap[right]), left, right
            )
            left, right = left[linked], right[linked]
            overlap = [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
            linked[linked] = is_similar(np.array(overlap, np.int64), left, right)
            return linked

        return are_linked

    return build_predicate
