"""An inverted index that uses block-max WAND to find all entries whose score meets a threshold.

All posting lists are split into blocks at the same entry IDs, and each block stores its maximum impact. A query
first sums those maxima, which prunes nearly all blocks without reading them. In the remaining (live) blocks, WAND
advances one cursor per term from pivot to pivot. The search is vectorized across all queries in a batch. See Ding
and Suel, "Faster top-k document retrieval using block-max indexes" (2011), and Dimopoulos, Nepomnyachiy and Suel
(2013) on live blocks.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from catchment.llm.batches import (
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
)

ENTRIES_PER_BLOCK = 4

# Queries are processed in batches that touch about this many blocks, to bound memory use.
_MAX_BLOCKS_PER_BATCH = 1 << 18
# Tolerance for floating-point error in the upper bounds, which are sums of doubles.
_EPSILON = 1e-9


class BlockMaxIndex:
    """An index over postings sorted by (term, entry). An entry's score is the sum of its query-term impacts."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        self._n_entries = int(entries.max()) + 1
        self._n_blocks = self._n_entries // ENTRIES_PER_BLOCK + 1
        self._postings = terms.astype(np.int64) * self._n_entries + entries
        self._impacts = impacts

        block_starts = find_run_starts(terms, entries // ENTRIES_PER_BLOCK)
        self._block_starts = np.append(block_starts, len(terms))
        self._block_numbers = entries[block_starts] // ENTRIES_PER_BLOCK
        self._block_maxima = np.maximum.reduceat(impacts, block_starts)
        self._term_blocks = counts_to_offsets(np.bincount(terms[block_starts]))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, entry, score) whose score is at least ``threshold``, which must be positive.

        The inputs must be sorted by query, and each query's terms must be distinct.
        """
        n_blocks = self._term_blocks[terms + 1] - self._term_blocks[terms]
        query_starts = find_run_starts(queries)
        cum_cost = (
            counts_to_offsets(n_blocks)[query_starts]
            + queries[query_starts] * self._n_blocks
        )
        for start, stop in pairwise(
            [
                *query_starts[find_run_starts(cum_cost // _MAX_BLOCKS_PER_BATCH)],
                len(terms),
            ]
        ):
            counts = n_blocks[start:stop]
            min_query = queries[start]
            blocks = concat_ranges(self._term_blocks[terms[start:stop]], counts)
            keys = (
                np.repeat((queries[start:stop] - min_query) * self._n_blocks, counts)
                + self._block_numbers[blocks]
            )
            is_live = (
                np.bincount(keys, self._block_maxima[blocks]) >= threshold - _EPSILON
            )[keys]
            for key, entry, score in self._wand(
                keys[is_live], blocks[is_live], threshold
            ):
                yield int(min_query) + key // self._n_blocks, entry, score

    def _wand(
        self, keys: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND to completion for each key, where a key encodes one (query, live block) pair."""
        cursors = self._block_starts[blocks]
        while len(cursors):
            entries = self._postings[cursors] % self._n_entries
            order = np.lexsort((entries, keys))
            keys = keys[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = entries[order]
            starts = find_run_starts(keys)
            group_ids = counts_to_group_ids(np.diff(starts, append=len(keys)))

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            upper_bounds = np.concatenate([[0], np.cumsum(self._block_maxima[blocks])])
            is_candidate = (
                upper_bounds[1:] - upper_bounds[starts][group_ids]
                >= threshold - _EPSILON
            )
            pivots = np.minimum.reduceat(
                np.where(is_candidate, entries, self._n_entries), starts
            )

            # Score the pivot once no cursor is behind it; otherwise advance the lagging cursors to it.
            is_aligned = entries[starts] == pivots
            scores = np.bincount(
                group_ids,
                np.where(entries == pivots[group_ids], self._impacts[cursors], 0),
            )
            hits = is_aligned & (scores >= threshold)
            yield from zip(
                keys[starts][hits].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
                strict=True,
            )

            skips = np.maximum((pivots + is_aligned)[group_ids] - entries, 0)
            cursors = np.searchsorted(self._postings, self._postings[cursors] + skips)
            in_block = cursors < self._block_starts[blocks + 1]
            keys = keys[in_block]
            blocks = blocks[in_block]
            cursors = cursors[in_block]
