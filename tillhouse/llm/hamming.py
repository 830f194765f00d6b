"""Multi-index hashing for Hamming radius search over 64-bit fingerprints (Norouzi, Punjani and Fleet, CVPR 2012).

Two fingerprints that differ in at most r bits differ in at most r // 4 bits in one of their four 16-bit blocks.
Each block's table indexes a fingerprint under every value within that distance, so four lookups find all matches.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


class HammingIndex:
    """Index for finding all unsigned ``fingerprints`` within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    sizes > 0,
                    sizes_to_offsets(sizes).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each (query index, fingerprint index) pair within the radius, once per matching block."""
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets[keys]
            sizes = offsets[keys + 1] - offsets[keys]
            batch_size = max(1, _PAIRS_PER_BATCH // sizes.max(initial=1))
            for batch_start in range(0, len(hits), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                query_idx = np.repeat(hits[batch], sizes[batch])
                entry_idx = postings[concat_ranges(starts[batch], sizes[batch])]
                in_radius = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints.take(entry_idx)
                    )
                    <= self._radius
                )
                yield from zip(
                    query_idx[in_radius].tolist(), entry_idx[in_radius].tolist()
                )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
