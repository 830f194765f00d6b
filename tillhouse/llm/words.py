"""Tokenize texts into word hashes, ignoring case, punctuation and whitespace."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, concat_ranges

# Non-ASCII separators: Latin-1 symbols, general punctuation, and the ideographic space, comma and full stop.
_OTHER_SEPARATORS = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3002]")
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_STEM_BYTES = 4


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays; text i spans ``bounds[i]`` to ``bounds[i + 1]``.

    Each word has a 64-bit hash, a stem (its first four bytes, as an integer) and a size in bytes.
    """

    hashes: np.ndarray
    stems: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenize UTF-8 ``texts`` into case-folded alphanumeric words."""
        normalized = [_normalize_text(text) for text in texts]
        data = b" " + b" ".join(normalized) + b" " * 8
        edges = (
            np.flatnonzero(np.diff(np.frombuffer(data.translate(_IS_WORD_BYTE), bool)))
            + 1
        )
        starts = edges[::2]
        sizes = edges[1::2] - edges[::2]

        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        prefixes = uint64_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes)
        long_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(long_idx), tail_counts)
        tails = (
            uint64_view[starts[word_idx] + offset]
            & _PREFIX_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tails) + offset.view(np.uint64)))

        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in normalized])
        )
        return cls(hashes, prefixes & _PREFIX_MASKS[_STEM_BYTES], sizes, bounds)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles, and each text's offsets into that array.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        word_counts = np.diff(self.bounds)
        padded_bounds = sizes_to_offsets(word_counts + length)
        padded = np.zeros(padded_bounds[-1] + length, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], word_counts)] = self.hashes
        window_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(length):
            window_hashes = (
                window_hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[offset : offset + len(window_hashes)]
            )
        shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
        return mix64(
            window_hashes[concat_ranges(padded_bounds[:-1], shingle_counts)]
        ), sizes_to_offsets(shingle_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _normalize_text(text: bytes) -> bytes:
    return (
        text.lower()
        if text.isascii()
        else _OTHER_SEPARATORS.sub(" ", text.decode().casefold()).encode()
    )
