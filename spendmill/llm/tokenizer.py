"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendmill.llm.batches import to_binary_array, sizes_to_offsets, get_binary_buffers
from spendmill.llm.merges import MergeTable
from spendmill.llm.words import SPACE, WordSplitter

_TEXTS_PER_CALL = 256
_CUT, _PLAIN_WORD = 1, 2
_PROBE_TEXT = "It's a  test, of the\n\n tokenizer:\t12 345 camelCase Ünïcode ΟΔΟΣ é 語 x1 ...\nNext (line)\n\nend  "

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest, in order, to U+0100 onward.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Encodes text on executors to the ids of `tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    The library spends most of its time computing offsets that are not needed here. For byte-level BPE, a fast path
    extracts plain words and applies the tokenizer's merges to them in bulk, leaving the remaining text to the library.
    Other tokenizers, and those whose fast path output differs on a probe text, fall back to the library for all text.

    Special tokens that appear literally in the text are encoded as their special ids unless `specials_as_text` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast(tokenizer)
        self._plain_words = _PlainWords.of(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Nulls are treated as empty."""
        tokenizer = self._shared.value
        texts = texts.fill_null("")
        tokenizer.encode_special_tokens = self._specials_as_text
        ids, offsets = (
            self._plain_words.encode(tokenizer, texts)
            if self._plain_words
            else _encode(tokenizer, texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    ids = [
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
        list(map(len, ids))
    )


class _PlainWords:
    """Encodes text with a fast path for plain words: runs of letters guaranteed to form a single pre-token."""

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or model["ignore_merges"]
            or model["continuing_subword_prefix"]
        ):
            return None
        if any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ):
            return None
        if any(
            token["content"][0] not in "<[" or len(token["content"].split()) > 1
            for token in added_tokens
        ):
            return None
        remapped_code_points = iter(range(0x100, 0x200))
        byte_symbols = [
            chr(byte if byte in _PRINTABLE_BYTES else next(remapped_code_points))
            for byte in range(256)
        ]
        last_byte_symbols = [
            symbol + (model["end_of_word_suffix"] or "") for symbol in byte_symbols
        ]
        if not {*byte_symbols, *last_byte_symbols} <= model["vocab"].keys():
            return None
        encoder = cls(tokenizer, model, byte_symbols, last_byte_symbols)
        probe = pa.array([_PROBE_TEXT])
        return (
            encoder
            if np.array_equal(
                encoder.encode(tokenizer, probe)[0], _encode(tokenizer, probe)[0]
            )
            else None
        )

    def __init__(
        self,
        tokenizer: Tokenizer,
        model: dict,
        byte_symbols: list[str],
        last_byte_symbols: list[str],
    ):
        def normalize_letter(char: str) -> str | None:
            norm = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            return (
                norm
                if char.isalpha()
                and norm.isalpha()
                and len(norm.encode()) == len(char.encode())
                else None
            )

        # Below U+0800, no letter composes with the preceding one under Unicode normalization.
        self._letters = WordSplitter(normalize_letter, 0x800, others_separate=True)
        self._keeps_space = tokenizer.encode(" a").ids != tokenizer.encode("a").ids
        vocab = model["vocab"]
        self._byte_ids = np.array([vocab[symbol] for symbol in byte_symbols], np.int32)
        self._last_byte_ids = np.array(
            [vocab[symbol] for symbol in last_byte_symbols], np.int32
        )
        pair_ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(model["merges"])
        }
        self._merges = MergeTable(
            pair_ranks, [vocab[left + right] for left, right in model["merges"]]
        )

    def encode(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        segments, is_plain_segment, segment_offsets = self._cut(texts)
        segments = segments.dictionary_encode()
        distinct = segments.dictionary.view(pa.large_string())
        codes = segments.indices.to_numpy()
        is_plain = np.zeros(len(distinct), bool)
        is_plain[codes] = is_plain_segment

        plain_ids = to_binary_array(*self._merge(distinct.filter(is_plain)))
        fallback_ids = to_binary_array(*_encode(tokenizer, distinct.filter(~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        data, byte_offsets = get_binary_buffers(
            pa.concat_arrays([plain_ids, fallback_ids]).take(indices[codes])
        )
        ids = data.view(np.int32)
        return ids, byte_offsets[segment_offsets] // ids.itemsize

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into (segments, plain-word mask, per-text offsets). Plain words include any leading space."""
        data, text_offsets = get_binary_buffers(texts)
        words = self._letters.split(texts)
        boundary_flags = np.zeros(len(data) + 1, np.uint8)
        boundary_flags[text_offsets] = _CUT

        prev_byte = data.take(words.starts - 1, mode="clip")
        starts_text = boundary_flags[words.starts] == _CUT
        has_space = (prev_byte == SPACE) & ~starts_text
        # A whitespace run is split differently once the following word is removed, so only a lone newline is safe.
        starts_line = (prev_byte == ord("\n")) & (
            data.take(words.starts - 2, mode="clip").view(np.int8) > SPACE
        )
        is_plain = (starts_text | has_space | starts_line) & (
            data.take(words.ends, mode="clip") < 0x80
        )

        boundary_flags[words.ends[is_plain]] = _CUT
        boundary_flags[(words.starts - has_space)[is_plain]] = _PLAIN_WORD
        splits = np.flatnonzero(boundary_flags > 0)
        return (
            to_binary_array(data, splits),
            boundary_flags[splits[:-1]] == _PLAIN_WORD,
            splits.searchsorted(text_offsets),
        )

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_binary_buffers(
            words if self._keeps_space else pc.ascii_ltrim(words, " ")
        )
        data = self._letters.fold(data)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        return self._merges.merge(symbols, offsets)
