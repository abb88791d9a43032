"""Vectorized byte-pair encoding (BPE) merges over a batch of words."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from spendmill.llm.batches import sizes_to_offsets, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max
# Matrix merging is quadratic in word length, so longer words are merged individually using a heap.
_MAX_MATRIX_WIDTH = 64


class MergeTable:
    """Repeatedly merges the lowest-ranked adjacent pair (leftmost on ties) until no mergeable pair remains."""

    def __init__(
        self, pair_ranks: Mapping[tuple[int, int], int], id_by_rank: Sequence[int]
    ):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in pair_ranks], np.int64
        )
        self._ranks = np.array([*pair_ranks.values(), _NO_MERGE], np.int32)
        self._id_by_rank = np.array(id_by_rank, np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the flattened symbol ids of the words delimited by `offsets`, and return the new ids and offsets."""
        symbols = symbols.astype(np.int32)
        sizes = np.diff(offsets)
        if not len(symbols):
            return symbols, offsets
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        final_sizes = sizes.copy()

        # Process words of equal length as one matrix. After one merge each, they move to the next narrower matrix.
        max_width = min(sizes.max(), _MAX_MATRIX_WIDTH)
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        row_ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(sizes == width)
            indices = offsets[new_words, None] + np.arange(width)
            words = np.concatenate([words, new_words])
            rows = np.concatenate([rows, symbols[indices]])
            row_ranks = np.concatenate([row_ranks, ranks[indices]])
            best_pos = row_ranks.argmin(axis=1)
            done = (
                row_ranks.ravel()[np.arange(len(words)) * width + best_pos] == _NO_MERGE
            )
            symbols[offsets[words[done], None] + np.arange(width)] = rows[done]
            final_sizes[words[done]] = width
            if width > 1:
                words = words[~done]
                rows, row_ranks = self._merge_rows(rows, row_ranks, best_pos, ~done)

        for word in np.flatnonzero(sizes > _MAX_MATRIX_WIDTH):
            start, end = offsets[word : word + 2]
            ids = self._merge_long(
                symbols[start:end].tolist(), ranks[start:end].tolist()
            )
            symbols[start : start + len(ids)], final_sizes[word] = ids, len(ids)
        return symbols[concat_ranges(offsets[:-1], final_sizes)], sizes_to_offsets(
            final_sizes
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _merge_rows(
        self,
        rows: np.ndarray,
        ranks: np.ndarray,
        best_pos: np.ndarray,
        active: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `best_pos` in each active row, and return those rows with their updated pair ranks."""
        width = rows.shape[1] - 1
        keep_mask = np.repeat(active, width + 1)
        keep_mask[np.arange(len(rows)) * (width + 1) + best_pos + 1] = False
        rows = rows.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        best_pos = best_pos[active]
        merged = np.arange(len(best_pos)) * width + best_pos
        rows[merged] = self._id_by_rank[ranks[merged]]
        ranks[merged] = _NO_MERGE
        changed = np.concatenate(
            [merged[best_pos > 0] - 1, merged[best_pos < width - 1]]
        )
        ranks[changed] = self._rank(rows[changed], rows[changed + 1])
        return rows.reshape(-1, width), ranks.reshape(-1, width)

    def _merge_long(self, ids: list[int | None], ranks: list[int]) -> list[int]:
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._id_by_rank[rank]), None
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = (
                        int(self._ranks[self._pairs.get_loc(pair)])
                        if pair in self._pairs
                        else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heappush(heap, (ranks[left], left))
        return [token_id for token_id in ids if token_id is not None]
