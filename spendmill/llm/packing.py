"""Pack topically related documents into training sequences.

Each context window starts with a seed document, whose terms form a BM25 query against the whole corpus. The top-ranked
unused neighbours fill the window. The document that overflows is split, and its remainder seeds the next window.

The corpus is split into equally sized shards, each with an inverted index, and tasks rank every document's top hits
across all shards. Each selection depends on all earlier ones, so the driver then fills the windows using only document
indices. When a seed's hits are exhausted, all shards are queried again. The cost is quadratic in corpus size.

Sequences are grouped into streams, each with as many documents as one shard. Only a stream's last one needs padding.

Remove near duplicates first, since they rank as each other's top neighbours.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from tempfile import TemporaryFile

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
    release_memory,
    find_run_offsets,
    slice_text_batches,
)
from spendmill.llm.bm25_search import (
    INDEX_SCHEMA,
    NO_HIT,
    best_hits,
    build_index_columns,
)
from spendmill.llm.expressions import sanitize_utf8
from spendmill.llm.tokenizer import TextEncoder
from spendmill.llm.words import WordSplitter, term_splitter
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import small_footprint, stage

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SHARDS_SCHEMA = f"shard bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary, {INDEX_SCHEMA}"
# Each row holds a whole, already compressed shard. By default, Parquet buffers 100 rows before checking their size.
_SHARDS_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_ID_BYTES = 4
_ROW = ("doc_id", "text_hash")
# Per-row overhead added to the text size, so that a shard of empty texts is still bounded.
_ROW_BYTES = 256
# Number of term hash ranges used to aggregate document frequencies. Each range is summed by one task.
_TERM_RANGES = 4096
# Approximate number of hits per read when scanning all seeds.
_HITS_PER_READ = 2**18


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and neighbour search settings.

    shard_bytes: approximate text size of one index shard. Every seed searches all shards.
    term_bits: term hash width in bits, which determines the size of the broadcast document frequency table.
    k1, b: BM25 term frequency saturation and length normalization.
    hits_per_search: number of neighbours fetched per seed in each search. Affects performance only, not the result.
    """

    sequence_tokens: int = 1024
    shard_bytes: int = 4 * 2**20
    term_bits: int = 22
    k1: float = 1.2
    b: float = 0.75
    hits_per_search: int = 256


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents into sequences, and return one row per document piece.

    Every token, including the end token, belongs to exactly one piece. doc_id, start (token offset in the document),
    length and doc_tokens describe the piece's source, sequence_id and offset give its destination, and `ids` holds its
    tokens as little-endian 32-bit integers. Sequence ids are not consecutive. For distinct rows, the result is
    independent of input order and partitioning: ties are broken by the smaller doc_id.

    A null or empty text yields only the end token. Each row is packed as a separate document, including duplicates and
    rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    bm25 = _Bm25(texts, term_splitter(), settings)
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in _ROW], null_placement="at_start"
        )
        shard_texts = shard["text"].combine_chunks()
        shard_offsets = [0, len(shard)]
        ids, token_offsets = encoder.encode(shard_texts)
        columns = {
            "shard": shard["shard"][:1],
            "doc_ids": lists(shard["doc_id"].combine_chunks(), shard_offsets),
            "sizes": lists(np.diff(token_offsets), shard_offsets),
            "ids": [compress_array(ids.astype("<i4", copy=False))],
        }
        columns |= build_index_columns(*bm25.weigh(shard_texts), len(shard))
        release_memory()
        return pa.table(columns)

    sharded = Lookup(_shards(texts, settings), _ROW).join(texts)
    sharded = sharded.select(
        *_ROW,
        "text",
        (F.col("first") + F.spark_partition_id() % F.col("spread")).alias("shard"),
    )
    with small_footprint(docs.sparkSession):
        shards = stage(
            sharded.groupBy("shard").applyInArrow(index_shard, _SHARDS_SCHEMA),
            _SHARDS_OPTIONS,
        )
    placements = docs.sparkSession.sparkContext.broadcast(_places(shards, settings))

    def split_into_pieces(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, doc_ids, sizes, ids in zip(*batch.columns):
                shard_arrays = (
                    doc_ids.values,
                    sizes.values.to_numpy(),
                    decompress_array(ids, "<i4"),
                )
                yield _pieces(
                    *shard_arrays,
                    *placements.value[shard.as_py()],
                    settings.sequence_tokens,
                )

    return shards.select("shard", "doc_ids", "sizes", "ids").mapInArrow(
        split_into_pieces, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, n_tokens, the pieces' doc_ids and lengths, and `ids`.

    The ids are padded to `sequence_tokens` unless the token count is a power of two, which already batches well.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    n_tokens = F.col("n_tokens")
    padding = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_tokens - n_tokens)
        .cast("int")
    )
    parts = F.concat(
        "pieces.ids",
        F.array_repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little")), padding),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            *["sequence_id", "n_tokens"],
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part)).alias(
                "ids"
            ),
        )
    )


class _Bm25:
    """Corpus-wide statistics that tasks use to compute BM25 term weights."""

    def __init__(
        self, texts: DataFrame, splitter: WordSplitter, settings: PackingSettings
    ):
        self.settings, self._splitter = settings, splitter
        counts = _compute_corpus_stats(texts, splitter, settings.term_bits)
        self._doc_count, term_count = counts[-2:].tolist()
        self._mean_length = max(term_count, 1) / max(self._doc_count, 1)
        self._frequencies = texts.sparkSession.sparkContext.broadcast(
            counts[:-2].astype(np.float32)
        )

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, term hash and BM25 weight of each distinct (text, term) pair, ordered by text."""
        text_indices, terms, term_freqs, lengths = _count_terms(
            self._splitter, texts, self.settings.term_bits
        )
        doc_freqs = self._frequencies.value[terms]
        idf = np.log((self._doc_count + 1) / (doc_freqs + 0.5))
        k1, b = self.settings.k1, self.settings.b
        length_norm = k1 * (1 - b + b * lengths / self._mean_length)
        return (
            text_indices,
            terms,
            idf * term_freqs * (k1 + 1) / (term_freqs + length_norm[text_indices]),
        )


def _count_terms(
    splitter: WordSplitter, texts: pa.Array, term_bits: int
) -> tuple[np.ndarray, ...]:
    words = splitter.split(texts)
    return *words.counts((words.hashes() >> 64 - term_bits).view(np.int64)), np.diff(
        words.bounds
    )


def _compute_corpus_stats(
    texts: DataFrame, splitter: WordSplitter, term_bits: int
) -> np.ndarray:
    """Return the document frequency of each hashed term, followed by the total document and term counts."""
    size = 2**term_bits + 2
    schema = "range int, places array<int>, counts array<bigint>"

    def group_by_range(totals: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(totals).astype(np.int32)
        range_ids = indices // (size // _TERM_RANGES + 1)
        offsets = find_run_offsets(range_ids)
        columns = [
            range_ids[offsets[:-1]],
            lists(indices, offsets),
            lists(totals[indices], offsets),
        ]
        return pa.record_batch(columns, ["range", "places", "counts"])

    def sum_counts(batches) -> np.ndarray:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                batch["places"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        return totals

    def count_partition(batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in slice_text_batches(batches):
            _, terms, _, lengths = _count_terms(splitter, batch["text"], term_bits)
            np.add.at(totals, terms, 1)
            totals[-2:] += len(batch), lengths.sum()
        yield group_by_range(totals)

    with small_footprint(texts.sparkSession):
        partial_counts = (
            texts.select("text")
            .mapInArrow(count_partition, schema)
            .repartition("range")
        )
        merged_counts = partial_counts.mapInArrow(
            lambda batches: iter([group_by_range(sum_counts(batches))]), schema
        )
        return sum_counts(merged_counts.toArrow().to_batches())


def _shards(texts: DataFrame, settings: PackingSettings) -> DataFrame:
    """Assign each (doc_id, text_hash) key its `first` shard, in key order.

    `spread` is the number of shards that the key's duplicate rows fill, with a minimum of 1.
    """
    row_sizes = texts.select(
        *_ROW, (F.octet_length("text") + _ROW_BYTES).cast("bigint").alias("bytes")
    )
    key_sizes = row_sizes.groupBy(*_ROW).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("copies")
    )
    running_totals = with_running_totals(
        key_sizes, _ROW, {"bytes_so_far": F.col("bytes")}
    )
    first_shard, n_full_shards = (
        f"({size}) DIV {settings.shard_bytes}"
        for size in ("bytes_so_far - bytes", "bytes")
    )
    return running_totals.selectExpr(
        *_ROW,
        f"{first_shard} AS first",
        f"greatest(least({n_full_shards}, copies), 1) AS spread",
    )


class _UnusedDocuments:
    """Pool of document indices, each taken once. Search hits are cached in a temporary file, one row per document."""

    def __init__(
        self, shards: DataFrame, shard_starts: dict[int, int], n_docs: int, top_k: int
    ):
        self._shards = shards
        self._firsts = shard_starts
        self._depth = top_k
        # The extra trailing element is a sentinel that NO_HIT indexes.
        self._is_unused = np.arange(n_docs + 1) < n_docs
        self._in_order = (doc for doc in range(n_docs) if self._is_unused[doc])
        self._file = TemporaryFile()
        self._row = np.dtype((np.int32, (top_k,)))
        self._search(np.arange(n_docs))

    def close(self) -> None:
        self._file.close()

    def take(self, seed: int | None) -> int:
        """Remove and return the seed's best unused neighbour, or the first unused document if none shares a term."""
        doc = NO_HIT if seed is None else self._best_hit(seed)
        doc = next(self._in_order) if doc == NO_HIT else doc
        self._is_unused[doc] = False
        return doc

    def _best_hit(self, seed: int) -> int:
        """Return the first unused hit, or NO_HIT. Scores are fixed, so no uncached unused document can outrank it."""
        (hits,) = self._hits(seed, 1)
        if hits[-1] != NO_HIT and not self._is_unused[hits].any():
            self._search(np.union1d(self._running_low(), [seed]))
            (hits,) = self._hits(seed, 1)
        return int(next(iter(hits[self._is_unused[hits]]), NO_HIT))

    def _running_low(self) -> np.ndarray:
        """Return the candidate seeds with few unused hits left. Prefetching for them avoids separate searches later."""
        needs_refresh = self._is_unused[:-1].copy()
        batch_size = max(_HITS_PER_READ // self._depth, 1)
        for first in range(0, len(needs_refresh), batch_size):
            hits = self._hits(first, batch_size)
            n_unused = self._is_unused[hits].sum(axis=1)
            needs_refresh[first : first + batch_size] &= (hits[:, -1] != NO_HIT) & (
                n_unused <= self._depth // 4
            )
        return np.flatnonzero(needs_refresh)

    def _hits(self, first: int, count: int) -> np.ndarray:
        self._file.seek(first * self._row.itemsize)
        return np.frombuffer(self._file.read(count * self._row.itemsize), self._row)

    def _search(self, seeds: np.ndarray) -> None:
        for seed_batch, hits in best_hits(
            self._shards, self._firsts, seeds, self._is_unused, self._depth
        ):
            for seed, seed_hits in zip(seed_batch.tolist(), hits):
                self._file.seek(seed * self._row.itemsize)
                self._file.write(seed_hits.tobytes())


def _places(shards: DataFrame, settings: PackingSettings) -> dict[int, np.ndarray]:
    """Fill the windows greedily, and return each document's stream and token offset within it, keyed by shard."""
    shard_table = shards.select("shard", "sizes").toArrow().sort_by("shard")
    if not len(shard_table):
        return {}
    shard_ids = shard_table["shard"].to_pylist()
    size_lists = shard_table["sizes"].combine_chunks()
    sizes = size_lists.flatten().to_numpy()
    offsets = sizes_to_offsets(size_lists.value_lengths().to_numpy())
    shard_starts = dict(zip(shard_ids, offsets.tolist()))

    placements = np.empty((2, len(sizes)), np.int64)
    seed = None
    window_size = settings.sequence_tokens
    with closing(
        _UnusedDocuments(shards, shard_starts, len(sizes), settings.hits_per_search)
    ) as unused_docs:
        for stream, n_docs in zip(shard_ids, np.diff(offsets)):
            position = 0
            for _ in range(n_docs):
                doc, window_offset = unused_docs.take(seed), position % window_size
                placements[:, doc] = stream, position
                position += sizes[doc]
                if window_offset == 0 or window_offset + sizes[doc] >= window_size:
                    seed = doc
    return dict(zip(shard_ids, np.split(placements, offsets[1:-1], axis=1)))


def _pieces(
    doc_ids: pa.Array,
    sizes: np.ndarray,
    ids: np.ndarray,
    streams: np.ndarray,
    positions: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Split documents, given as concatenated token ids, into pieces at their streams' sequence boundaries."""
    first_sequence = positions // window_size
    piece_counts = (positions + sizes - 1) // window_size - first_sequence + 1
    doc = offsets_to_parent_indices(sizes_to_offsets(piece_counts))
    sequence = concat_ranges(first_sequence, piece_counts)
    starts = np.maximum(positions[doc], sequence * window_size)
    lengths = (
        np.minimum((positions + sizes)[doc], (sequence + 1) * window_size) - starts
    )
    pieces = {
        "doc_id": doc_ids.take(doc),
        "start": starts - positions[doc],
        "length": lengths,
        "doc_tokens": sizes[doc],
        "sequence_id": streams[doc] << 32 | sequence,
        "offset": starts % window_size,
        "ids": to_binary_array(ids, sizes_to_offsets(lengths)).cast(pa.binary()),
    }
    return pa.record_batch(pieces)
