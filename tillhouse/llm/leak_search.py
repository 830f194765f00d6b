"""Detect leaked benchmark items in texts using SimHash over item-sized sliding windows.

Item sizes are rounded down by at most 20% to a few window widths, so the cost does not grow with the number of
distinct sizes. Each item is indexed by a few of its windows. Every window of a text is fingerprinted, and when one
is close to an indexed window, the full item is compared with the best span around that position. The span may be
longer or shorter than the item if words were inserted or deleted.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillhouse.llm.hamming import HammingIndex
from tillhouse.llm.simhash import compute_fingerprint, iter_sliding_fingerprints
from tillhouse.llm.words import Words

# A window with fewer shingles indicates a common phrase rather than a benchmark item.
_MIN_HALF_WINDOW_WIDTH = 5
_EPSILON = 1e-12


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings: words per shingle, maximum Hamming distance of a candidate, and minimum similarity.

    At a similarity of 0.8, fingerprints differ in 10 bits on average.
    """

    shingle_words: int = 5
    radius: int = 11
    similarity: float = 0.8


@dataclass(frozen=True, eq=False)
class Item:
    """A benchmark item, represented as an ordered sequence of weighted shingles."""

    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, passage: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of the shingle multisets. Shingles not in the item have weight 1."""
        weights = dict(zip(self.shingles.tolist(), self.weights.tolist()))
        item_counts = Counter(self.shingles.tolist())
        passage_counts = Counter(passage.tolist())

        def sum_weights(counts: Counter[int]) -> float:
            return sum(
                weights.get(shingle, 1.0) * count for shingle, count in counts.items()
            )

        return sum_weights(item_counts & passage_counts) / sum_weights(
            item_counts | passage_counts
        )

    def longest_span(self, min_similarity: float) -> int:
        """Return an upper bound on the length, in shingles, of a span that reaches ``min_similarity``."""
        return len(self.shingles) + math.ceil(
            self.weights.sum() * (1 / min_similarity - 1) / self.weights.min()
        )

    def best_span(self, passage: np.ndarray, min_similarity: float) -> tuple[int, int]:
        """Return the start and end of the most similar span of ``passage``, provided one reaches ``min_similarity``.

        Ties go to the earliest span.
        """
        vocab, first_indices, counts = np.unique(
            self.shingles, return_index=True, return_counts=True
        )
        vocab_ids = np.searchsorted(vocab, passage) % len(vocab)
        in_item = vocab[vocab_ids] == passage
        weights = np.where(in_item, self.weights[first_indices[vocab_ids]], 1.0)
        item_weight = self.weights.sum()

        # A shingle exceeds its count in the item in any span that starts at or before its cutoff.
        # Shingles not in the item are in excess in every span.
        cutoffs = np.where(in_item, -1, len(passage))
        seen_positions = defaultdict(list)
        for position in np.flatnonzero(in_item).tolist():
            previous_positions = seen_positions[vocab_ids[position]]
            max_count = counts[vocab_ids[position]]
            if len(previous_positions) >= max_count:
                cutoffs[position] = previous_positions[-max_count]
            previous_positions.append(position)
        # Extending a span left over an item shingle improves its score, unless that is a later shingle's cutoff.
        improves_score = in_item & ~np.isin(np.arange(len(passage)), cutoffs)

        best_score = 0.0
        span = (0, 0)
        max_length = self.longest_span(min_similarity)
        for start in np.flatnonzero(
            in_item & ~np.append(False, improves_score[:-1])
        ).tolist():
            span_weights = weights[start : start + max_length]
            is_shared = cutoffs[start : start + max_length] < start
            scores = np.cumsum(span_weights * is_shared) / (
                item_weight + np.cumsum(span_weights * ~is_shared)
            )
            if scores.max() > best_score + _EPSILON:
                best_score = scores.max()
                span = (start, start + int(scores.argmax()) + 1)
            if best_score > 1 - _EPSILON:
                break
        return span


def window_width(shingles: int) -> int:
    """Return the window width for an item's shingle count. Widths are odd to avoid ties in SimHash bit votes."""
    width = 1
    while (next_width := max(width + 2, width * 5 // 4 | 1)) <= shingles:
        width = next_width
    return width


def get_index_windows(shingles: int) -> list[tuple[int, int]]:
    """Return the width and offset of each window to index for an item with the given shingle count.

    These are the first and last windows at full size and at half size. Edits that push the full item's fingerprint
    outside the radius rarely do the same to both halves.
    """
    sizes = (
        [shingles, shingles // 2]
        if shingles // 2 >= _MIN_HALF_WINDOW_WIDTH
        else [shingles]
    )
    return sorted(
        {
            (width, offset)
            for width in map(window_width, sizes)
            for offset in (0, shingles - width)
        }
    )


class LeakSearch:
    """Finds occurrences of benchmark ``items`` in texts."""

    def __init__(self, items: Sequence[Item], rule: LeakRule):
        self._items, self._rule = items, rule

    def find(
        self, texts: Sequence[bytes]
    ) -> list[list[tuple[int | None, float, int, int]]]:
        """Return the best match per item in each UTF-8 text, as (item id, similarity, first word, word count)."""
        words = Words.of(texts)
        shingles, bounds = words.shingles(self._rule.shingle_words)
        best_matches: list[dict[Item, tuple]] = [{} for _ in texts]
        for text_idx, item, low, high in self._surroundings(shingles, bounds):
            start, end = (
                low + offset
                for offset in item.best_span(shingles[low:high], self._rule.similarity)
            )
            similarity = item.similarity(shingles[start:end])
            if similarity >= self._rule.similarity:
                length = min(
                    end - start + self._rule.shingle_words - 1,
                    words.bounds[text_idx + 1] - words.bounds[text_idx],
                )
                match = (
                    item.item_id,
                    similarity,
                    int(start - bounds[text_idx]),
                    int(length),
                )
                best_matches[text_idx][item] = min(
                    match, best_matches[text_idx].get(item, match), key=_match_sort_key
                )
        return [
            sorted(matches.values(), key=_match_sort_key) for matches in best_matches
        ]

    def _surroundings(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, Item, int, int]]:
        """Yield text ranges covering every similar span that overlaps a candidate, merging ranges that touch."""
        candidate_starts = defaultdict(set)
        for text_idx, item, start in self._candidates(shingles, bounds):
            candidate_starts[text_idx, item].add(start)
        for (text_idx, item), starts in candidate_starts.items():
            positions = np.array(sorted(starts))
            margin = item.longest_span(self._rule.similarity)
            size = len(item.shingles)
            for cluster in np.split(
                positions, np.flatnonzero(np.diff(positions) > size + 2 * margin) + 1
            ):
                yield text_idx, item, max(cluster[0] - margin, bounds[text_idx]), min(
                    cluster[-1] + size + margin, bounds[text_idx + 1]
                )

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, Item, int]]:
        """Yield candidate matches as (text index, item, shingle position where the item would start)."""
        for width, batch_start, fingerprints in iter_sliding_fingerprints(
            shingles, list(self._indexes)
        ):
            index, entries = self._indexes[width]
            for query_idx, entry_idx in set(index.search(fingerprints)):
                start, (item, offset) = batch_start + query_idx, entries[entry_idx]
                text_idx = np.searchsorted(bounds, start, side="right") - 1
                if start + width <= bounds[text_idx + 1]:
                    yield text_idx, item, start - offset

        # A text slightly shorter than a given width has no full window, so fingerprint the whole text instead.
        sizes = np.diff(bounds)
        for width, (index, entries) in self._indexes.items():
            short_indices = np.flatnonzero(
                (sizes < width) & (sizes >= self._rule.similarity * width)
            )
            text_fingerprints = np.array(
                [
                    compute_fingerprint(
                        shingles[bounds[text_idx] : bounds[text_idx + 1]]
                    )
                    for text_idx in short_indices
                ],
                np.uint64,
            )
            for query_idx, entry_idx in set(index.search(text_fingerprints)):
                yield short_indices[query_idx], entries[entry_idx][0], bounds[
                    short_indices[query_idx]
                ]

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[Item, int]]]]:
        """Map each width to a Hamming index of item windows and the (item, offset) of each indexed window."""
        entries_by_width = defaultdict(list)
        for item in self._items:
            for width, offset in get_index_windows(len(item.shingles)):
                entries_by_width[width].append((item, offset))
        indexes = {}
        for width, entries in entries_by_width.items():
            fingerprints = [
                compute_fingerprint(item.shingles[offset : offset + width])
                for item, offset in entries
            ]
            indexes[width] = (
                HammingIndex(np.array(fingerprints, np.uint64), self._rule.radius),
                entries,
            )
        return indexes


def _match_sort_key(match: tuple) -> tuple:
    item_id, similarity, first_word, _ = match
    return -similarity, first_word, item_id is None, item_id
