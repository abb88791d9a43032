"""Vectorised tokenisation of text batches, which avoids creating a Python object per word."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from spendmill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_binary_buffers,
)

SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class WordBatch:
    """Tokenised texts, with original bytes in `raw`, normalised bytes in `data` and byte offsets in `text_starts`.

    Word w is `data[starts[w]:ends[w]]`, and text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    raw: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range, in code points from the start of its text."""
        continuation_bytes = np.flatnonzero(self.raw & 0xC0 == 0x80)
        text_idx = self.bounds.searchsorted(first_word, side="right") - 1
        byte_offsets = (
            self.text_starts[text_idx],
            self.starts[first_word],
            self.ends[last_word],
        )
        text_start, start, end = (
            offset - continuation_bytes.searchsorted(offset) for offset in byte_offsets
        )
        return start - text_start, end - text_start

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, stable across batches."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        ) + sizes.view(np.uint64) * GOLDEN_RATIO

        long_words = np.flatnonzero(sizes > 8)
        chunk_counts = (sizes[long_words] - 1) // 8
        offsets = 8 * concat_ranges(
            np.ones_like(chunk_counts), chunk_counts
        ) + np.repeat(self.starts[long_words], chunk_counts)
        remaining = np.repeat(self.ends[long_words], chunk_counts) - offsets
        chunk_hashes = mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN_RATIO
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
        )
        return mix64(hashes)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as strings and each word's index into it."""
        words = to_binary_array(
            self.data[self.data != SPACE], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return words.dictionary.view(pa.large_string()), words.indices.to_numpy()

    def counts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count 31-bit word codes per text, returning text indices, codes and counts sorted by text and code."""
        pairs, counts = np.unique(
            offsets_to_parent_indices(self.bounds) << 32 | codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordSplitter:
    """Tokeniser that normalises each character while preserving byte offsets.

    `normalize` maps each code point below `limit` to its normalised form, or to None if it is a separator. A form with
    a different UTF-8 width is ignored. Higher code points are unchanged, or are separators if `others_separate` is set.
    """

    def __init__(
        self,
        normalize: Callable[[str], str | None],
        limit: int,
        others_separate: bool = False,
    ):
        def encode_normalized(character: str) -> bytes:
            if (form := normalize(character)) is None:
                return b""
            return (
                form.encode()
                if len(form.encode()) == len(character.encode())
                else character.encode()
            )

        forms = (
            b"".join(
                encode_normalized(chr(code_point)).ljust(4)
                for code_point in range(limit)
            )
            + b"    "
        )
        self._forms = np.frombuffer(forms, np.uint8).reshape(-1, 4)
        self._single_bytes = self._forms[:128, 0].tobytes() + bytes(range(128, 256))
        self._untouched_from = 0x110000 if others_separate else limit

    def fold(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 bytes with each character normalised and separators replaced by spaces."""
        normalized = np.frombuffer(
            bytearray(data).translate(self._single_bytes), np.uint8
        )
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            offsets = lead_offsets[widths == width]
            code_points = data[offsets].astype(np.int32) & 0x7F >> width
            for i in range(1, width):
                code_points = code_points << 6 | data[offsets + i] & 0x3F
            is_mapped = code_points < self._untouched_from
            forms = self._forms.take(code_points[is_mapped], axis=0, mode="clip")
            for i in range(width):
                normalized[offsets[is_mapped] + i] = forms[:, i]
        return normalized

    def split(self, texts: pa.Array) -> WordBatch:
        """Split each text into words. Null texts produce no words."""
        raw, text_offsets = get_binary_buffers(texts.fill_null(""))
        data = self.fold(raw)
        in_word = np.concatenate([[False], data != SPACE, [False]])
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        is_start[text_offsets], is_end[text_offsets] = (
            in_word[text_offsets + 1],
            in_word[text_offsets],
        )
        starts = np.flatnonzero(is_start)
        return WordBatch(
            raw,
            data,
            starts,
            np.flatnonzero(is_end),
            starts.searchsorted(text_offsets),
            text_offsets[:-1],
        )


@cache
def term_splitter() -> WordSplitter:
    """Return a tokeniser whose terms are lowercased runs of letters, marks and digits in any script."""
    # From U+20000 on, nearly all characters are ideographs.
    return WordSplitter(
        lambda char: char.lower() if unicodedata.category(char)[0] in "LMN" else None,
        0x20000,
    )
