"""Segment tree for incremental token counts, where re-encoding cost depends on the edit rather than text length."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from tillhouse.llm.bpe import CachingEncoder

DEFAULT_SEGMENT_BYTES = 256

# A segment boundary's validity depends only on the two characters after it, not on any preceding text.
_CONTEXT = 2
# Segments may grow to this multiple of their initial size before the tree adds leaves.
_SLACK = 4


@dataclass
class SegmentTree:
    """A text split at pre-token boundaries into ``segments``, which form the leaves of a binary sum tree.

    Node 1 is the root, and node i has children 2i and 2i + 1. ``char_sums`` and ``token_sums`` hold the code
    point and token counts of each subtree.
    """

    segments: list[str]
    char_sums: list[int]
    token_sums: list[int]

    @classmethod
    def over(cls, segments: list[str], token_counts: list[int]) -> "SegmentTree":
        """Build a tree from ``segments`` and their ``token_counts``."""
        return cls(
            segments or [""],
            _build_sum_tree([len(segment) for segment in segments]),
            _build_sum_tree(token_counts),
        )

    @classmethod
    def of_texts(
        cls, texts: Sequence[bytes], encoder: CachingEncoder, segment_bytes: int
    ) -> Iterator["SegmentTree"]:
        """Encode UTF-8 ``texts`` in full and yield one tree per text."""
        encoded = encoder.encode(texts)
        data = b"".join(texts)
        for first, last in pairwise(encoded.first_chunk.tolist()):
            span = slice(first, last + 1)
            yield cls.over(
                *_split_into_segments(
                    data,
                    encoded.first_byte[span].tolist(),
                    encoded.first_id[span].tolist(),
                    segment_bytes,
                )
            )

    @property
    def tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.token_sums[1]

    def replace(
        self,
        start: int,
        num_removed: int,
        inserted: str,
        encoder: CachingEncoder,
        segment_bytes: int,
    ) -> int:
        """Replace ``num_removed`` code points at ``start`` with ``inserted``, clamping the range to the text.

        Returns the number of code points re-encoded.
        """
        start, end = (
            min(max(offset, 0), self.char_sums[1])
            for offset in (start, start + max(num_removed, 0))
        )
        first, leaf_start = self._locate(max(start - _CONTEXT, 0))
        last, _ = self._locate(max(end - 1, 0))
        old_text = "".join(self.segments[first : last + 1])
        new_text = (
            old_text[: start - leaf_start] + inserted + old_text[end - leaf_start :]
        )

        data = new_text.encode()
        num_leaves = last + 1 - first
        chunks, counts = encoder.count_chunks(data)
        bounds = list(accumulate(map(len, chunks), initial=0)), list(
            accumulate(counts, initial=0)
        )
        if len(data) <= num_leaves * _SLACK * segment_bytes:
            replacements = zip(
                *_split_into_segments(data, *bounds, len(data) // num_leaves + 1)
            )
            for leaf in range(first, last + 1):
                self._set(leaf, *next(replacements, ("", 0)))
        else:
            self._splice(
                slice(first, last + 1),
                *_split_into_segments(data, *bounds, segment_bytes)
            )
        return len(new_text)

    def _locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the code point at ``offset``."""
        node = 1
        leaf_start = 0
        width = len(self.char_sums) // 2
        while node < width:
            node *= 2
            if offset >= leaf_start + self.char_sums[node] and self.char_sums[node + 1]:
                leaf_start += self.char_sums[node]
                node += 1
        return node - width, leaf_start

    def _set(self, leaf: int, segment: str, token_count: int) -> None:
        node = len(self.char_sums) // 2 + leaf
        char_delta = len(segment) - self.char_sums[node]
        token_delta = token_count - self.token_sums[node]
        self.segments[leaf] = segment
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def _splice(
        self, leaf_range: slice, segments: list[str], token_counts: list[int]
    ) -> None:
        """Replace ``leaf_range`` with new segments and rebuild the sums, reusing the other leaves' token counts."""
        leaf_counts = self.token_sums[len(self.token_sums) // 2 :][: len(self.segments)]
        self.segments[leaf_range], leaf_counts[leaf_range] = segments, token_counts
        self.char_sums, self.token_sums = _build_sum_tree(
            [len(segment) for segment in self.segments]
        ), _build_sum_tree(leaf_counts)


def _split_into_segments(
    data: bytes, byte_offsets: list[int], token_offsets: list[int], min_bytes: int
) -> tuple[list[str], list[int]]:
    """Group consecutive chunks into segments of at least ``min_bytes`` (except the last) and count their tokens."""
    boundaries, end = [0], len(byte_offsets) - 1
    while boundaries[-1] < end:
        boundaries.append(
            bisect_left(
                byte_offsets,
                byte_offsets[boundaries[-1]] + min_bytes,
                boundaries[-1] + 1,
                end,
            )
        )
    segments = [
        data[byte_offsets[first] : byte_offsets[last]].decode()
        for first, last in pairwise(boundaries)
    ]
    return segments, [
        token_offsets[last] - token_offsets[first]
        for first, last in pairwise(boundaries)
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes
