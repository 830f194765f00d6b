"""SimHash (Charikar, STOC 2002): each fingerprint bit is set if it is set in more than half of the input hashes."""

from collections.abc import Iterator, Sequence

import numpy as np

BITS = 64

# Number of hashes unpacked into bits at a time, sized to keep the working set in the CPU cache.
_CHUNK_SIZE = 8192


def compute_fingerprint(hashes: np.ndarray) -> int:
    """Return the unsigned fingerprint of 64-bit ``hashes``, or 0 for empty input."""
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += _bits(hashes[start : start + _CHUNK_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.uint64).item()


def iter_sliding_fingerprints(
    hashes: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprint every sliding window of each width, yielding batches of (width, first window offset, fingerprints).

    A window's bit counts are the difference of two prefix sums. Several sums are packed into one machine word (SWAR):
    carries between lanes cancel in the difference, provided each lane is wide enough for a window's count.
    """
    for lane_dtype in {np.min_scalar_type(width) for width in widths}:
        matching_widths = [
            width for width in widths if np.min_scalar_type(width) == lane_dtype
        ]
        step = max(_CHUNK_SIZE, *matching_widths)
        for start in range(0, len(hashes), step):
            bits = (
                _bits(hashes[start : start + step + max(matching_widths) - 1])
                .astype(lane_dtype, copy=False)
                .view(np.uint64)
            )
            prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
            np.cumsum(bits, axis=0, out=prefix_sums[1:])
            for width in matching_widths:
                end_sums = prefix_sums[width : width + step]
                bit_counts = (end_sums - prefix_sums[: len(end_sums)]).view(lane_dtype)
                yield width, start, np.packbits(bit_counts > width // 2).view(np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
