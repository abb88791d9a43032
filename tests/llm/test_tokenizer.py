import json
import re
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from spendmill.llm.tokenizer import TextEncoder, vocabulary_path
from spendmill.llm.words import WordSplitter, term_splitter
from tests.llm.corpus import make_edge_case_texts, read_document_texts


def encoded(encoder: TextEncoder, texts) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, small_dir, name, specials_as_text):
    code_point_texts = [
        f"a{chr(code)}b {chr(code)} {chr(code)}a" for code in range(0x900)
    ]
    texts = [
        None,
        "",
        "x" * 5000,
        *make_edge_case_texts(10_000),
        *code_point_texts,
        *read_document_texts(small_dir).values(),
    ]
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    reference_tokenizer.encode_special_tokens = specials_as_text
    expected = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )

    encoder = TextEncoder(spark, vocabulary_path(name), 7, specials_as_text)
    assert encoded(encoder, texts) == [[*encoding.ids, 7] for encoding in expected]
    assert encoded(encoder, []) == []


def test_custom_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = make_edge_case_texts(300)
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded(TextEncoder(spark, str(path), 0), texts) == [
        [*encoding.ids, 0] for encoding in expected
    ]


def split_texts(splitter: WordSplitter, texts) -> list[list[str]]:
    words = splitter.split(pa.array(texts, pa.string()))
    vocabulary, codes = words.encoded()
    decoded_words = vocabulary.take(codes).to_pylist()
    assert (
        len(set(words.hashes()))
        == len(vocabulary)
        == len(set(zip(decoded_words, words.hashes())))
    )
    return [decoded_words[start:end] for start, end in pairwise(words.bounds)]


def test_terms_are_lowercase_runs_of_letters_marks_and_digits():
    texts = [text.replace("İ", "I") for text in make_edge_case_texts(3000)]
    expected = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(map(str.lower, text)))
        for text in texts
    ]
    assert split_texts(term_splitter(), [None, *texts]) == [[], *expected]


def test_preserves_characters_above_code_point_limit():
    texts = make_edge_case_texts(3000)
    splitter = WordSplitter(lambda char: None if char in " \n" else char, 0x80)
    assert split_texts(splitter, texts) == [
        re.findall("[^ \n]+", text) for text in texts
    ]
