import base64
import unicodedata
from hashlib import sha256

import pytest
import regex
import tiktoken

from spendmill.llm import queries
from spendmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from spendmill.llm.tokenizer import vocabulary_path
from tests.llm.corpus import (
    make_edge_case_texts,
    make_docs_df,
    make_random_text,
    make_docs_df_from_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, collect_tuples

RANKS_FILE = "byte_bpe_50k.tiktoken"


def make_reference_encoder(ranks_file: str = RANKS_FILE, pattern: str = SPLIT_PATTERN):
    with open(vocabulary_path(ranks_file), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(vocabulary_path(RANKS_FILE))


def test_round_trip_preserves_documents(spark, medium_dir):
    encode, expected = make_reference_encoder(), []
    for doc_id, text in read_document_texts(medium_dir).items():
        ids = encode(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(collect_tuples(queries.byte_bpe_round_trip(spark, medium_dir)))
        == expected
    )


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(3, 1), (8, 8), (40, 12), (500, 200)]
)
def test_token_ids_are_independent_of_chunking(spark, bpe, chunk_chars, overlap_chars):
    runs = [
        "a" * 900,
        " " * 700 + "b",
        "\n" * 301 + "c d",
        "'s" * 300,
        "'re'r'''ll" * 60,
    ]
    runs += [f"{make_random_text(1, 90)}{'!' * 600} e"]
    texts = [*make_edge_case_texts(200, 80), *runs]
    encode = make_reference_encoder()
    actual = bpe.encode(make_docs_df(spark, texts), chunk_chars, overlap_chars)
    assert sorted(collect_tuples(actual)) == [
        (doc_id, encode(text)) for doc_id, text in enumerate(texts)
    ]


def test_stitching_resumes_after_pre_token_spanning_multiple_chunks(spark, bpe):
    text = f"{make_random_text(0, 30)} {'=' * 450} {make_random_text(1, 700)}{' ' * 450}{make_random_text(2, 700)}"
    docs = make_docs_df(spark, [text])
    sizes = [
        len(segment.text) - segment.surplus
        for segment in bpe.segments(docs, 200, 50).collect()
    ]
    assert sum(sizes) == len(text) > 10_000 and max(sizes) < 1000
    assert collect_tuples(bpe.encode(docs, 200, 50)) == [
        (0, make_reference_encoder()(text))
    ]


def test_chunks_are_not_stitched_at_shared_boundaries_misaligned_with_full_text(spark):
    ranks_file = "byte_bpe_multi_50k.tiktoken"
    pattern = r"\p{N}{1,3}|\P{N}+"
    text = "x" + "1234567" * 100
    actual = ByteBpe(vocabulary_path(ranks_file), pattern).encode(
        make_docs_df(spark, [text]), 30, 18
    )
    assert collect_tuples(actual) == [
        (0, make_reference_encoder(ranks_file, pattern)(text))
    ]


def test_splitting_matches_tiktoken_for_recent_unicode_characters(spark, bpe):
    unassigned = "".join(
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) == "Cn"
    )
    # A contraction is its own pre-token after a letter or digit, but a preceding symbol consumes its apostrophe.
    phrases = [
        f"it{char}'s 1{char}'re" for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    texts = [*phrases[::50], " ".join(phrases)]
    encode = make_reference_encoder()
    assert sorted(collect_tuples(bpe.encode(make_docs_df(spark, texts)))) == list(
        enumerate(map(encode, texts))
    )


def test_round_trip_handles_edge_case_rows(spark, bpe):
    long_text = make_random_text(0, 60_000)
    encode = make_reference_encoder()
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, long_text + "!"),
        (4, "x"),
        (4, "x"),
    ]
    docs = with_conflicting_columns(
        make_docs_df_from_rows(spark, rows), "ids", "chunk", "surplus"
    )
    actual = bpe.encode(docs).withColumn("decoded", bpe.decode("ids"))
    assert_same_rows(
        collect_tuples(actual),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )
    assert (
        bpe.encode(make_docs_df_from_rows(spark, [])).select(bpe.decode("ids")).count()
        == 0
    )


def test_decode_returns_raw_bytes_or_null(spark, bpe):
    first_id, *_ = ids = make_reference_encoder()("😀")
    full, partial, *others = evaluate(
        spark,
        bpe.decode,
        [ids, [first_id], [], None, [None], [-1], [50_256]],
        "array<int>",
    )
    assert full == "😀".encode() and full.startswith(partial) and len(partial) < 4
    assert others == [b"", None, None, None, None]
