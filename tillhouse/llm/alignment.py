"""Longest common subsequence (LCS) of two sequences in linear space.

Combines Hirschberg's algorithm with the bit-parallel row computation of Crochemore, Iliopoulos, Pinzon and Reid.
Two pages of ten thousand lines align in a fraction of a second, regardless of how often their lines repeat.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, takewhile

# Bitmasks of rarer values are cheap to rebuild, and caching them all would take quadratic memory.
_CACHED_MASK_BITS = 16


def lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common_values = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common_values]
    aligned = _align(
        [left[i] for i in indices],
        [value for value in right if value in common_values],
        0,
    )
    return [indices[i] for i in aligned]


def _align(left: list, right: list, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    left_trimmed = left[prefix_len : len(left) - suffix_len]
    right_trimmed = right[prefix_len : len(right) - suffix_len]
    if len(left_trimmed) == 1 and left_trimmed[0] in right_trimmed:
        yield offset + prefix_len
    elif len(left_trimmed) > 1 and right_trimmed:
        mid = len(left_trimmed) // 2
        forward = _lcs_lengths(left_trimmed[:mid], right_trimmed)
        backward = _lcs_lengths(left_trimmed[mid:][::-1], right_trimmed[::-1])
        split = max(
            range(len(right_trimmed) + 1),
            key=lambda i: forward[i] + backward[len(right_trimmed) - i],
        )
        yield from _align(
            left_trimmed[:mid], right_trimmed[:split], offset + prefix_len
        )
        yield from _align(
            left_trimmed[mid:], right_trimmed[split:], offset + prefix_len + mid
        )
    yield from range(offset + len(left) - suffix_len, offset + len(left))


def _common_prefix_length(left: list, right: list) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def _lcs_lengths(left: list, right: list) -> list[int]:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    positions = defaultdict(list)
    for i, value in enumerate(right):
        positions[value].append(i)
    masks = {
        value: sum(1 << bit for bit in bits)
        for value, bits in positions.items()
        if len(bits) > _CACHED_MASK_BITS
    }
    row = all_ones = (1 << len(right)) - 1
    for value in left:
        matches = row & (masks.get(value) or sum(1 << bit for bit in positions[value]))
        row = (row + matches | row - matches) & all_ones
    return list(
        accumulate((bit == "0" for bit in reversed(f"{row:0{len(right)}b}")), initial=0)
    )
