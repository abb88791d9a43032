"""Byte-level BPE tokenisation from a rank file, with long texts encoded in parallel across tasks.

Naive chunking is incorrect, because a chunk that starts inside a pre-token is split differently from the full text.
However, the split pattern is stateless: once two scans agree on a boundary, they agree on all later ones. Chunks
therefore overlap, are pre-tokenised independently, and are stitched at the first boundary that adjacent chunks share
(the `seam`). The pre-tokens between two seams exactly match those of the full text. Adjacent chunks with no shared
boundary are concatenated instead, and stitching resumes at the next chunk whose scan is guaranteed to be in sync.
"""

import base64
import json
import sys
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    lists,
    get_binary_buffers,
    slice_text_batches,
)
from spendmill.llm.expressions import to_code_points, cut, let, sanitize_utf8
from spendmill.llm.merges import MergeTable

# Pre-tokeniser for the 50k byte-level vocabularies: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No SPLIT_PATTERN pre-token contains this character pair, so every scan has a boundary between the two.
_SAFE_BOUNDARY_PATTERN = r"\S\s"

# The end of a chunk can truncate its last match, which can also change the previous one.
_UNSTABLE_PRETOKENS = 2
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "copies")


class ByteBpe:
    """BPE tokeniser loaded from a file with one base64 token and its rank per line. A token's rank is also its id.

    `pattern` must match every character of any text and must not use lookbehind. `safe_boundary` matches two
    characters that never belong to the same pre-token, and is built in for the default pattern. Omitting it does not
    change the ids, but a single task then encodes everything after a pre-token longer than the chunk overlap.
    """

    def __init__(
        self, path: str, pattern: str = SPLIT_PATTERN, safe_boundary: str | None = None
    ):
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, file))
            }
        tokens = [None] * (max(ranks.values()) + 1)
        pair_ranks = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    pair_ranks[ranks[token[:split]], ranks[token[split:]]] = rank
        self._pattern = pattern
        self._sure_boundary = safe_boundary or (
            _SAFE_BOUNDARY_PATTERN if pattern == SPLIT_PATTERN else "(?!)"
        )
        self._too_new = _find_unsupported_characters()
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeTable(pair_ranks, range(len(tokens)))

    def encode(
        self, docs: DataFrame, chunk_chars: int = 32_768, overlap_chars: int = 256
    ) -> DataFrame:
        """Return each row's `doc_id` and the token `ids` of its full `text`, without special tokens.

        The ids do not depend on the chunk size. Null or empty text yields an empty array. Null or duplicate `doc_id`
        values and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk")
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        is_single_chunk = (F.octet_length("text") <= chunk_chars) | (
            F.length("text") <= chunk_chars + overlap_chars
        )
        encoded_short = self._with_ids(
            texts.filter(is_single_chunk).withColumn("surplus", F.lit(0))
        )

        segments = self.segments(
            texts.filter(~is_single_chunk), chunk_chars, overlap_chars
        )
        encoded_segments = self._with_ids(
            segments.repartition(*_DOCUMENT_COLUMNS, "segment")
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("segment", "ids")))["ids"]
        encoded_long = encoded_segments.groupBy(*_DOCUMENT_COLUMNS).agg(
            F.flatten(ordered_ids).alias("ids")
        )
        repeated_doc_id = F.explode(
            F.array_repeat("doc_id", F.col("copies").cast("int"))
        ).alias("doc_id")
        return encoded_short.unionByName(encoded_long.select(repeated_doc_id, "ids"))

    def segments(
        self, texts: DataFrame, chunk_chars: int, overlap_chars: int
    ) -> DataFrame:
        """Split texts longer than one chunk plus its overlap into segments that can be encoded independently."""
        chunks = _split_into_chunks(texts, chunk_chars, overlap_chars)
        return _align_chunks_to_segments(
            self._with_boundaries(chunks, chunk_chars, overlap_chars), chunk_chars
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to their concatenated bytes, which may be invalid UTF-8 if the ids cover part of a text.

        Returns null if the array is null, or contains a null or an out-of-vocabulary id.
        """
        base64_tokens = [
            token and base64.b64encode(token).decode()
            for token in self._tokens.to_pylist()
        ]
        # Spark can join only string arrays in one step, but casting neither validates nor changes the bytes.
        tokens = F.from_json(F.lit(json.dumps(base64_tokens)), "array<binary>").cast(
            "array<string>"
        )

        def concat_tokens(parts: Column) -> Column:
            return F.when(
                ~F.exists(parts, F.isnull), F.concat_ws("", parts).cast("binary")
            )

        return let(
            F.transform(ids, lambda token_id: F.get(tokens, token_id)), concat_tokens
        )

    def _pieces(self, text: str) -> list[str]:
        """Split text into pre-tokens. To match tiktoken, characters missing from its tables are treated as symbols."""
        if text.isascii() or self._too_new.isdisjoint(text):
            return regex.findall(self._pattern, text, concurrent=False)
        masked_text = "".join(
            "\N{REPLACEMENT CHARACTER}" if char in self._too_new else char
            for char in text
        )
        return [
            text[start:end]
            for start, end in pairwise(
                accumulate(map(len, self._pieces(masked_text)), initial=0)
            )
        ]

    def _with_boundaries(
        self, chunks: DataFrame, chunk_chars: int, overlap_chars: int
    ) -> DataFrame:
        """Add the pre-token start offsets within the overlaps with the previous (`head`) and next (`tail`) chunks.

        `is_anchored` marks chunks with a safe boundary before the tail, making `tail` correct wherever the scan began.
        """

        def find_boundaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                heads, tails, anchored = [], [], []
                for text in batch["text"].to_pylist():
                    starts = np.fromiter(
                        accumulate(map(len, self._pieces(text)), initial=0), np.int32
                    )[:-1]
                    starts = starts[:-_UNSTABLE_PRETOKENS]
                    heads.append(starts[starts < overlap_chars])
                    tails.append(starts[starts >= chunk_chars] - chunk_chars)
                    anchored.append(
                        bool(
                            regex.search(
                                self._sure_boundary, text, endpos=chunk_chars + 1
                            )
                        )
                    )
                head, tail = (
                    pa.array(offsets, pa.list_(pa.int32()))
                    for offsets in (heads, tails)
                )
                batch = batch.append_column("head", head).append_column("tail", tail)
                yield batch.append_column("is_anchored", pa.array(anchored, pa.bool_()))

        input_ddl = chunks.schema.toNullable().toDDL()
        return chunks.mapInArrow(
            find_boundaries,
            f"{input_ddl}, head array<int>, tail array<int>, is_anchored boolean",
        )

    def _with_ids(self, segments: DataFrame) -> DataFrame:
        """Replace `text` with its token `ids`. The last `surplus` characters are lookahead only and are not encoded."""

        def encode_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                pretokens = [self._pieces(text) for text in batch["text"].to_pylist()]
                for row_pretokens, lookahead_chars in zip(
                    pretokens, batch["surplus"].to_pylist()
                ):
                    while lookahead_chars > 0:
                        lookahead_chars -= len(row_pretokens.pop())
                yield batch.drop_columns(["text", "surplus"]).append_column(
                    "ids", self._encode_pieces(pretokens)
                )

        passthrough_ddl = segments.drop("text", "surplus").schema.toNullable().toDDL()
        return segments.mapInArrow(
            encode_segments, f"{passthrough_ddl}, ids array<int>"
        )

    def _encode_pieces(self, pretokens: list[list[str]]) -> pa.ListArray:
        dict_array = pa.array(
            list(chain.from_iterable(pretokens)), pa.large_string()
        ).dictionary_encode()
        unique_pretokens = dict_array.dictionary.view(pa.large_binary())
        data, offsets = get_binary_buffers(unique_pretokens)
        merged = to_binary_array(*self._merges.merge(self._byte_ids[data], offsets))
        # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(unique_pretokens, self._tokens)
        singletons = to_binary_array(
            vocab_ids.fill_null(0).to_numpy(), np.arange(len(vocab_ids) + 1)
        )
        data, offsets = get_binary_buffers(
            pc.if_else(vocab_ids.is_valid(), singletons, merged).take(
                dict_array.indices
            )
        )
        ids = data.view(np.int32)
        return lists(
            ids, offsets[sizes_to_offsets(list(map(len, pretokens)))] // ids.itemsize
        )


def _find_unsupported_characters() -> frozenset[str]:
    """Return the letters and digits that are in the Unicode tables of `regex` but not yet in tiktoken's."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    # A tiktoken encoding skips characters that its pattern does not match.
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(regex_chars).difference(
        bytes(encoding.encode_ordinary(regex_chars)).decode()
    )


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split documents into overlapping (`chunk`, `text`) rows shuffled across tasks. `copies` counts duplicate rows."""
    chunk_indices = F.sequence(
        F.lit(0), F.floor((F.length("text") - overlap - 1) / size).cast("int")
    )

    def slice_chunks(code_points: Column) -> Column:
        return F.transform(
            chunk_indices,
            lambda i: cut(code_points, i * size, (i + 1) * size + overlap),
        )

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    exploded_chunks = F.posexplode(
        let(to_code_points(F.col("text")), slice_chunks)
    ).alias("chunk", "text")
    chunks = hashed.select("doc_id", "text_hash", exploded_chunks)
    return chunks.groupBy(chunks.columns).agg(F.count("*").alias("copies"))


def _align_chunks_to_segments(chunks: DataFrame, size: int) -> DataFrame:
    """Return one row per `segment` between shared boundaries. Its `text` ends with `surplus` lookahead characters.

    Adjacent chunks share no boundary if one pre-token spans their entire overlap. Later chunks may then agree with
    each other but not with the full text, so their shared boundaries are ignored until the next anchored chunk.
    """
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    shared_boundary, seam, chunk, text = map(F.col, ("common", "seam", "chunk", "text"))
    last_anchor = F.max(F.when(F.col("is_anchored"), chunk)).over(window)
    last_mismatch = F.max(F.when(shared_boundary.isNull(), chunk)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aligned = (
        chunks.withColumn(
            "common",
            F.array_min(F.array_intersect("tail", F.lead("head").over(window))),
        )
        .withColumn("is_last", F.lead(chunk).over(window).isNull())
        .withColumn(
            "seam",
            F.when(
                last_mismatch.isNull() | (last_anchor > last_mismatch), shared_boundary
            ),
        )
        .withColumn("seam_before", F.lag(seam).over(window))
        .withColumn("segment", F.count("seam_before").over(window))
    )
    start = F.zeroifnull("seam_before")
    end = F.when(seam.isNull() & ~F.col("is_last"), size).otherwise(F.length(text))
    part = F.struct(chunk, F.substring(text, start + 1, end - start).alias("text"))
    return aligned.groupBy(*_DOCUMENT_COLUMNS, "segment").agg(
        F.array_join(F.sort_array(F.collect_list(part))["text"], "").alias("text"),
        F.zeroifnull(F.max(F.length(text) - size - seam)).alias("surplus"),
    )
