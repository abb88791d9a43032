"""ORC-backed storage for token ids, sorted by document id.

`<path>/tokens` has one file per shard (a range of document ids) and one row per document. ORC compresses the token ids
with integer run-length encoding. Each stripe can be read by a separate task, and the row index and the Bloom filter on
`doc_id` let readers skip row groups that cannot contain the requested documents.

`<path>/shards` is a manifest with one row per file, holding its document id range and its offset in the global token
stream. It is written last, so its presence marks the store as complete.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.llm.batches import lists, slice_text_batches
from spendmill.llm.expressions import sanitize_utf8
from spendmill.llm.tokenizer import TextEncoder
from spendmill.operators.skew import Lookup

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. `index_rows` is the documents per row group, the smallest unit a reader must decode."""

    stripe_bytes: int = 32 * 2**20
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Format 0.12 enables RLE v2, which adds delta and patched-base encoding.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.index_rows,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class TokenStore:
    """Reads and writes a token store at a Spark-accessible path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self, docs: DataFrame, encoder: TextEncoder, layout: OrcLayout = OrcLayout()
    ) -> None:
        """Tokenize each row's full `text` and write the token ids. Fails if the store already exists.

        Null or empty text yields only the end token id. Duplicate rows are preserved. Rows with the same `doc_id` are
        ordered by text hash, and null ids sort first. Other columns are ignored, and empty input creates an empty
        store. One shard is written per shuffle partition.
        """

        def encode_shard(batches):
            offset = 0
            for batch in slice_text_batches(batches):
                ids, offsets = encoder.encode(batch["text"])
                columns = {
                    "offset": offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": lists(ids, offsets),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
                )
                offset += len(ids)

        sort_keys = ["doc_id", F.xxhash64("text")]
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        encoded = sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
            encode_shard, _TOKENS_SCHEMA
        )
        encoded.write.options(**layout.options()).orc(f"{self.path}/tokens")
        self._describe_shards().write.parquet(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        """Read the manifest: each shard's file, first and last document id, token count and global token offset."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Return one row per document with doc_id, start (global token offset), n_tokens and ids.

        Filters on `doc_id` are pushed down to ORC stripe statistics, row indexes and Bloom filters.
        """
        return self._placed(self._files(""))

    def read_range(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Like `read`, but for an inclusive range of document ids. Other shards are pruned without being opened."""
        overlaps = (F.col("last_doc_id") >= first_doc_id) & (
            F.col("first_doc_id") <= last_doc_id
        )
        file_names = [
            shard.file
            for shard in self.shards().filter(overlaps).select("file").collect()
        ]
        return self._placed(
            self._files(*file_names).filter(
                F.col("doc_id").between(first_doc_id, last_doc_id)
            )
        )

    def _files(self, *file_names: str) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(
            [f"{self.path}/tokens/{name}" for name in file_names]
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        joined = Lookup(self.shards().select("shard", "start"), ["shard"]).join(tokens)
        return joined.select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def _describe_shards(self) -> DataFrame:
        by_file = self._files("").groupBy(
            "shard", F.col("_metadata.file_name").alias("file")
        )
        shard_stats = by_file.agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        # The unpartitioned window is safe because there is only one row per file.
        return shard_stats.withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
