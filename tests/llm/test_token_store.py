import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spendmill.llm import queries
from spendmill.llm.token_store import OrcLayout, TokenStore
from spendmill.llm.tokenizer import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    make_random_text,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, settings, collect_tuples


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def even_store(spark, encoder, tmp_path_factory):
    """Build a token store with even doc IDs from 0 to 39,998, written in small ORC stripes."""
    store = TokenStore(spark, str(tmp_path_factory.mktemp("even") / "store"))
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
        docs = make_docs_df_from_rows(
            spark, [(2 * n, make_random_text(n, 20)) for n in range(20_000)]
        )
        store.write(docs, encoder, OrcLayout(stripe_bytes=2**18))
    return store


def test_round_trip_preserves_tokens_and_offsets(
    spark, small_dir, library_ids, as_if_large
):
    tokens_per_doc = {
        doc_id: library_ids(text)
        for doc_id, text in read_document_texts(small_dir).items()
    }
    offsets = accumulate(map(len, tokens_per_doc.values()), initial=0)
    expected = [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for (doc_id, token_ids), offset in zip(tokens_per_doc.items(), offsets)
    ]
    assert (
        sorted(collect_tuples(queries.build_token_store_summary(spark, small_dir)))
        == expected
    )


def test_stores_all_edge_case_rows(spark, encoder, library_ids, tmp_path):
    rows = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (9, make_random_text(0, 100_000)),
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        with_conflicting_columns(
            make_docs_df_from_rows(spark, rows), "shard", "ids", "start"
        ),
        encoder,
    )
    ids = [library_ids(text) for _, text in rows]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert collect_tuples(store.read().orderBy("start")) == list(expected)


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, encoder, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(make_docs_df_from_rows(spark, []), encoder)
    assert store.read().count() == store.read_range(0, 9).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_docs_df_from_rows(spark, [(1, "a")]), encoder)


def test_stripes_are_read_by_separate_tasks(spark, even_store):
    files = [
        f"{even_store.path}/tokens/{shard.file}"
        for shard in even_store.shards().orderBy("shard").collect()
    ]
    assert all(orc.ORCFile(file).nstripes > 1 for file in files)
    assert [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ] == list(range(0, 40_000, 2))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(2**17)}):
        assert even_store.read().selectExpr(
            "spark_partition_id()"
        ).distinct().count() > len(files)


def count_scanned_rows(spark, store: TokenStore, doc_id: int) -> int:
    filtered_df = spark.read.orc(f"{store.path}/tokens").filter(f"doc_id = {doc_id}")
    filtered_df.collect()
    return (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_row_index_and_bloom_filter_prune_row_groups(spark, even_store):
    assert 0 < count_scanned_rows(spark, even_store, 10_500) <= 1000
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can prune that group.
    assert (
        sum(
            count_scanned_rows(spark, even_store, doc_id) > 0
            for doc_id in range(10_501, 10_521, 2)
        )
        <= 1
    )


def test_read_range_scans_only_matching_shards(even_store):
    range_df = even_store.read_range(100, 110)
    assert len(range_df.inputFiles()) == 1
    assert sorted(collect_tuples(range_df)) == sorted(
        collect_tuples(even_store.read().filter("doc_id BETWEEN 100 AND 110"))
    )
    assert range_df.count() == 6
