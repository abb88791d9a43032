"""Queries that run the operators on a directory of tables with production parameters.

`data_dir` holds documents (doc_id, text, lang, source, n_chars), labels (doc_id, toxic) and embeddings (vec_id,
embedding) as `<table>.parquet`. Vocabulary files are read from `vocabulary_dir`, falling back to TOKENIZER_DIR. For
operators with large outputs, the query returns checksums so that runs can be compared.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.llm.batches import sizes_to_offsets
from spendmill.llm.byte_bpe import ByteBpe
from spendmill.llm.line_templates import drop_template_lines
from spendmill.llm.minhash import MinHashSettings, find_near_duplicates
from spendmill.llm.packing import pack_documents
from spendmill.llm.quality import STATISTICS, apply_quality_rules
from spendmill.llm.secret_scan import PATTERN_RULES, find_secrets
from spendmill.llm.token_store import TokenStore
from spendmill.llm.tokenizer import TextEncoder, vocabulary_path
from spendmill.llm.toxicity import ToxicityModel, train_toxicity
from spendmill.llm.vector_search import IndexSettings, nearest_neighbors
from spendmill.sources.datasets import table_path
from spendmill.sources.folders import Folder
from spendmill.sources.scratch import resolve_work_folder

# Processing text costs far more than reading it, so tables with fewer bytes per core than this are repartitioned first.
_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use every core."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, data_dir).size("documents.parquet") < cores * _BYTES_PER_CORE
    )
    return docs.repartition(cores) if is_small else docs


def build_token_store_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Write all documents to an ORC token store with end token id 1, then read it back and summarize each document.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of the token ids as little-endian 32-bit integers.
    """

    @F.arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    encoder = TextEncoder(
        spark, vocabulary_path("word_bpe_49k.json", vocabulary_dir), end_id=1
    )
    store = TokenStore(spark, f"{resolve_work_folder(spark, work_dir)}/token_store")
    store.write(spark.read.parquet(table_path(data_dir, "documents")), encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a checksum of those matches, and all `spans`.

    Spans are formatted as comma-separated kind:start:end entries. base_sha256 excludes entropy-based detections.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    known_kinds = [rule.kind for rule in PATTERN_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_secrets(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document. Return doc_id, n_tokens, and checksums of the decimal ids and decoded bytes."""
    bpe = ByteBpe(vocabulary_path("byte_bpe_50k.tiktoken", vocabulary_dir))
    return bpe.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def template_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template. Return doc_id, the dropped line numbers and the cleaned text."""
    return drop_template_lines(read_documents(spark, data_dir)).select(
        "doc_id", "dropped_lines", "text"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking those with at least 80% word-bigram Jaccard similarity."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        MinHashSettings(shingle_words=2, min_percent=80),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbors(
        embeddings, embeddings.filter("vec_id % 20 = 0"), IndexSettings(neighbors=20)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout split."""
    return train_toxicity(
        docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's doc_id, held_out, score (0 to 1), predicted (1 if score >= 0.5) and toxic passages."""
    docs = read_documents(spark, data_dir)
    score = F.col("toxicity.score")
    scored = train_toxicity_model(spark, docs, data_dir).score(
        docs.select("doc_id", "text")
    )
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), score, predicted, "toxicity.passages"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality flags and the amount of per-source boilerplate removed."""
    result_columns = [
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_remaining_words",
        "depleted",
    ]
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id", *STATISTICS, *result_columns
    )


def training_pieces(
    spark: SparkSession, docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens (end token id 0), and return pieces with checksums."""
    encoder = TextEncoder(
        spark, vocabulary_path("byte_bpe_50k.json", vocabulary_dir), end_id=0
    )
    pieces = pack_documents(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return the `training_pieces` of all documents, without the `ids` column."""
    return training_pieces(spark, read_documents(spark, data_dir), vocabulary_dir).drop(
        "ids"
    )
