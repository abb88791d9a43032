import math
import random
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendmill.llm import packing, queries
from spendmill.llm.packing import PackingSettings, assemble_sequences, pack_documents
from spendmill.llm.tokenizer import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    make_docs_df,
    make_random_text,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, settings, collect_tuples


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def make_topic_texts(count: int, num_topics: int) -> list[str]:
    """Generate texts where text n belongs to topic `n % num_topics`."""
    rng = random.Random(0)
    common_words = make_random_text("common", 30).split()
    topic_words = [
        make_random_text(f"topic {topic}", 6).split() for topic in range(num_topics)
    ]
    return [
        " ".join(
            rng.choices(topic_words[n % num_topics], k=8)
            + rng.choices(common_words, k=n % 9)
        )
        for n in range(count)
    ]


def make_large_vocabulary_texts(count: int) -> list[str]:
    """Generate texts with up to several hundred distinct terms, some common and some rare."""
    rng = random.Random(1)
    words = make_random_text("wordy", 1500).split()
    weights = [1 / (rank + 20) for rank in range(len(words))]
    return [
        " ".join(rng.choices(words, weights, k=rng.choice([20, 60, 300, 700])))
        for _ in range(count)
    ]


def find_suboptimal_neighbours(pieces, texts: list[str]) -> list[int]:
    """Return the IDs of documents packed while an unused document had a higher BM25 score over all seed terms."""
    term_counts = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_counts for term in tf)
    mean_length = np.mean([tf.total() for tf in term_counts])
    idf = {
        term: math.log((len(texts) + 1) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs.items()
    }

    def bm25(seed: int, doc: int) -> float:
        tf = term_counts[doc]
        length_norm = 1.2 * (0.25 + 0.75 * term_counts[doc].total() / mean_length)
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in tf.keys() & term_counts[seed].keys()
        )

    unused, suboptimal = set(range(len(texts))), []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed = piece.doc_id
        elif bm25(seed, piece.doc_id) != pytest.approx(
            max(bm25(seed, doc) for doc in unused), rel=1e-5
        ):
            suboptimal.append(piece.doc_id)
        unused.discard(piece.doc_id)
    assert not unused
    return suboptimal


def test_every_token_is_packed_exactly_once(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    ids_by_doc = dict(zip(texts, reference_token_ids(texts.values())))
    packed_counts = Counter()
    pieces = queries.packed_pieces(spark, medium_dir).orderBy("start").collect()
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.998 * 1024 * len(lengths)


def test_sequences_are_filled_with_top_scoring_unused_neighbours(spark, encoder):
    texts = make_topic_texts(90, 7)
    term_counts = [Counter(text.split()) for text in texts]
    token_counts = list(map(len, reference_token_ids(texts)))
    doc_freqs = Counter(term for tf in term_counts for term in tf)
    mean_length = sum(tf.total() for tf in term_counts) / 90

    def bm25(seed: int, doc: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_counts[doc].total() / mean_length)
        idfs = {
            term: math.log(1 + (90 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in term_counts[seed]
        }
        return sum(
            idf * term_counts[doc][t] * 2.2 / (term_counts[doc][t] + length_norm)
            for t, idf in idfs.items()
        )

    packed = pack_documents(
        make_docs_df(spark, texts), encoder, PackingSettings(sequence_tokens=200)
    )
    unused = set(range(90))
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert piece.doc_tokens == token_counts[piece.doc_id]
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert bm25(seed, piece.doc_id) == pytest.approx(
                max(bm25(seed, doc) for doc in unused), rel=1e-5
            )
        unused.discard(piece.doc_id)
    assert not unused


def test_scoring_uses_all_terms_of_long_seeds(spark, encoder):
    texts = make_large_vocabulary_texts(80)
    assert max(len(set(text.split())) for text in texts) > 300
    assert not find_suboptimal_neighbours(
        pack_documents(make_docs_df(spark, texts), encoder).collect(), texts
    )


def test_neighbour_search_covers_all_shards_regardless_of_hits_per_search(
    spark, encoder
):
    texts = make_large_vocabulary_texts(80)
    texts += [texts[3]] * 10 + ["", make_random_text("unrelated", 5)]
    docs = make_docs_df(spark, texts)
    pieces = pack_documents(
        docs, encoder, PackingSettings(shard_bytes=30_000)
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 4
    assert not find_suboptimal_neighbours(pieces, texts)
    few_hits_settings = PackingSettings(shard_bytes=30_000, hits_per_search=6)
    assert sorted(pack_documents(docs, encoder, few_hits_settings).collect()) == sorted(
        pieces
    )


def test_shards_group_topics_regardless_of_partitioning(spark, encoder):
    docs = make_docs_df(spark, make_topic_texts(1500, 10))
    small_shard_settings = PackingSettings(
        sequence_tokens=256, shard_bytes=40_000, term_bits=16
    )
    pieces = pack_documents(docs, encoder, small_shard_settings).collect()
    topics = defaultdict(set)
    for piece in pieces:
        topics[piece.sequence_id].add(piece.doc_id % 10)
    assert len({sequence_id >> 32 for sequence_id in topics}) > 10
    assert np.mean(list(map(len, topics.values()))) < 1.5
    with settings(spark, LARGE_DATA_SETTINGS):
        assert sorted(
            pack_documents(docs.repartition(7), encoder, small_shard_settings).collect()
        ) == sorted(pieces)


def test_handles_edge_case_rows(spark, encoder):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "?!"),
        (5, make_random_text(0, 100_000)),
    ]
    rows += [(n, "one of many copies") for n in range(10, 400)]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows), "shard", "ids", "topic"
    )
    pieces = (
        pack_documents(docs, encoder, PackingSettings(shard_bytes=20_000))
        .orderBy("start")
        .collect()
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        expected[doc_id] += ids
    assert actual == expected and max(sequence_lengths(pieces)) == 1024
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.start == 0
            ).values()
        )
        < 80
    )
    assert pack_documents(make_docs_df_from_rows(spark, []), encoder).count() == 0
    assert pack_documents(make_docs_df(spark, [None]), encoder).count() == 1


def test_heavily_duplicated_row_is_distributed_across_shards(spark, encoder):
    docs = spark.range(800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    pieces = pack_documents(
        docs, encoder, PackingSettings(shard_bytes=20_000, term_bits=8)
    ).collect()
    assert sequence_lengths(pieces) == [100] * 8


def test_sequences_are_padded_unless_length_is_power_of_two(spark, encoder):
    for num_words, padding in ((11, []), (12, [9, 9, 9])):
        (ids,) = reference_token_ids([text := " the" * num_words])
        pieces = pack_documents(
            make_docs_df(spark, [text]),
            encoder,
            PackingSettings(sequence_tokens=8, term_bits=8),
        )
        sequences = collect_tuples(
            assemble_sequences(pieces, 8, pad_id=9).orderBy("sequence_id").select("ids")
        )
        assert [np.frombuffer(buffer, "<u4").tolist() for (buffer,) in sequences] == [
            ids[:8],
            ids[8:] + padding,
        ]


def test_search_hits_are_not_fully_materialized_in_memory(monkeypatch):
    num_docs, depth = 40_000, 256

    def fake_best_hits(shards, shard_offsets, seeds, is_candidate, depth):
        hits = np.flatnonzero(is_candidate)[::-1][:depth].astype(np.int32)
        return (
            (seed_batch, np.tile(hits, (len(seed_batch), 1)))
            for seed_batch in np.array_split(seeds[::-1], 100)
        )

    monkeypatch.setattr(packing, "best_hits", fake_best_hits)
    tracemalloc.start()
    try:
        unused = packing._UnusedDocuments(None, {0: 0}, num_docs, depth)
        selected = [unused.take(seed) for seed in range(0, 30_000, 50)]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert selected == list(range(num_docs - 1, num_docs - 601, -1))
    assert peak_bytes < num_docs * depth
    unused.close()


def test_staged_shards_have_low_size_overhead(spark, encoder, medium_dir, monkeypatch):
    staged, original_places = [], packing._places
    monkeypatch.setattr(
        packing,
        "_places",
        lambda shards, *args: staged.append(shards) or original_places(shards, *args),
    )
    texts = [text or "" for text in read_document_texts(medium_dir).values()]
    pack_documents(make_docs_df(spark, texts), encoder)
    assert staged[0].toArrow().nbytes < 1.25 * len("".join(texts).encode())


def test_shuffle_files_are_cleaned_up_after_staging(spark, encoder, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    def stage_spy(*args):
        existing_files = list_shuffle_files()
        shards = original_stage(*args)
        deadline = time.monotonic() + 10
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_files.append(list_shuffle_files() - existing_files)
        return shards

    leaked_files, original_stage = [], packing.stage
    monkeypatch.setattr(packing, "stage", stage_spy)
    user_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    with settings(spark, user_conf):
        pieces = pack_documents(
            make_docs_df(spark, make_topic_texts(90, 7)), encoder
        ).collect()
        assert {key: spark.conf.get(key) for key in user_conf} == user_conf
    assert leaked_files == [set()] and {piece.doc_id for piece in pieces} == set(
        range(90)
    )
