"""Binary text classifier that compares how well two Zstandard dictionaries compress each window of a text.

Each word is first encoded as two fixed-width codes, one for its stem and one for the full word, so that a
dictionary matches whole words rather than substrings that a toxic word happens to share with a benign one.
Each dictionary contains the distinctive codes of its class, followed by codes that are frequent in both. The
common part is identical in the two, so sampling noise in frequent words does not affect the comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tillhouse.llm import logistic
from tillhouse.llm.words import Words, mix64

_CODE_BYTES = 8
_CODES_PER_WORD = 2
_COMMON_CODES = 256
_MAX_DISTINCTIVE_CODES = 8192
# A code is distinctive for a class if it is at least this many times as frequent there as in the other class.
_MIN_LIFT = 20
_NUM_FOLDS = 4
_THRESHOLDS = (2, 4, 6, 8, 12)
_RIDGE_PENALTY = 0.05

# Zstandard leaves a window uncompressed unless compression saves several bytes; this padding ensures it does.
_PADDING = bytes(32)
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 3,
    "write_content_size": False,
    "write_dict_id": False,
}


@dataclass(frozen=True)
class CompressionModel:
    """Compression dictionaries for labels 0 and 1, with the parameters used for scoring.

    A window is flagged if the label 1 dictionary saves at least ``threshold`` more bytes than the label 0
    dictionary. The logistic regression ``weights`` map the count and fraction of flagged windows to a probability.
    """

    dictionaries: tuple[bytes, bytes]
    window_words: int
    threshold: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls, encoded_texts: Sequence[np.ndarray], labels: np.ndarray, window_words: int
    ) -> "CompressionModel":
        """Train on texts encoded by ``encode_words``.

        The threshold and weights are calibrated on out-of-fold byte savings: each text is compressed with
        dictionaries trained without it.
        """
        folds = np.arange(len(labels)) % _NUM_FOLDS
        savings = [np.zeros(0)] * len(labels)
        for fold in range(_NUM_FOLDS):
            train_indices = np.flatnonzero(folds != fold)
            compressors = _build_compressors(
                _train_dictionaries(
                    [encoded_texts[i] for i in train_indices], labels[train_indices]
                )
            )
            for i in np.flatnonzero(folds == fold):
                savings[i] = _window_savings(
                    encoded_texts[i], compressors, window_words
                )

        def calibrate(threshold: int) -> tuple[float, int, np.ndarray]:
            features = _build_features(*_count_windows(savings, threshold))
            weights = logistic.fit(features, labels, _RIDGE_PENALTY)
            return logistic.log_loss(features, labels, weights), threshold, weights

        _, threshold, weights = min(map(calibrate, _THRESHOLDS))
        return cls(
            _train_dictionaries(encoded_texts, labels), window_words, threshold, weights
        )

    def score(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probability of label 1, flagged window count and total window count for each UTF-8 text."""
        compressors = _build_compressors(self.dictionaries)
        savings = [
            _window_savings(codes, compressors, self.window_words)
            for codes in encode_words(texts)
        ]
        num_flagged, num_windows = _count_windows(savings, self.threshold)
        return (
            logistic.sigmoid(
                logistic.log_odds(
                    _build_features(num_flagged, num_windows), self.weights
                )
            ),
            num_flagged,
            num_windows,
        )


def encode_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Encode each UTF-8 text as an array of codes with one row per word."""
    words = Words.of(texts)
    return np.split(
        np.column_stack([mix64(~words.stems), words.hashes]), words.bounds[1:]
    )[:-1]


def _train_dictionaries(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[bytes, bytes]:
    counts_by_label = [
        _count_code_contexts(
            [codes for codes, label in zip(encoded_texts, labels) if label == target]
        )
        for target in (0, 1)
    ]
    vocabulary = np.unique(
        np.concatenate([codes for codes, _ in counts_by_label]), return_counts=True
    )[0]
    counts = np.zeros((2, len(vocabulary)))
    for row, (codes, context_counts) in zip(counts, counts_by_label):
        row[np.searchsorted(vocabulary, codes)] = context_counts

    distinctive_indices = [
        _select_distinctive_codes(counts[label], counts[1 - label]) for label in (0, 1)
    ]
    shared_counts = counts.min(axis=0)
    shared_counts[np.concatenate(distinctive_indices)] = 0
    common_indices = _top_k_indices(shared_counts, _COMMON_CODES)
    negative_dict, positive_dict = (
        vocabulary[np.concatenate([indices, common_indices])].tobytes()
        for indices in distinctive_indices
    )
    return _PADDING + negative_dict + _PADDING, _PADDING + positive_dict + _PADDING


def _count_code_contexts(
    encoded_texts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code and its number of distinct (previous word, next word) contexts, so duplicates count once."""
    codes = np.concatenate([np.zeros((0, _CODES_PER_WORD), np.uint64), *encoded_texts])
    word_hashes = codes[:, 1]
    _, first_indices = np.unique(
        mix64(mix64(np.roll(word_hashes, 1)) + word_hashes) + np.roll(word_hashes, -1),
        return_index=True,
    )
    return np.unique(codes[first_indices], return_counts=True)


def _select_distinctive_codes(
    target_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of high-lift codes that remain significant after multiple-testing correction."""
    prior = (target_counts.sum() + 1) / (target_counts.sum() + other_counts.sum() + 2)
    candidates = np.flatnonzero(
        target_counts * (1 - prior) > _MIN_LIFT * other_counts * prior
    )
    num_target = target_counts[candidates]
    num_other = other_counts[candidates]
    log_likelihood_ratio = num_target * np.log(
        num_target / (num_target + num_other) / prior
    )
    log_likelihood_ratio += num_other * np.log(
        np.maximum(num_other, 1) / (num_target + num_other) / (1 - prior)
    )
    # Correct each code for multiple testing across all codes that are at least as frequent.
    totals = np.sort(target_counts + other_counts)
    num_tests = len(totals) - np.searchsorted(totals, num_target + num_other)
    return candidates[
        _top_k_indices(log_likelihood_ratio - np.log(num_tests), _MAX_DISTINCTIVE_CODES)
    ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive ``scores``, highest last, as short match offsets cost the least."""
    positive_indices = np.flatnonzero(scores > 0)
    return positive_indices[np.argsort(scores[positive_indices], kind="stable")[-k:]]


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _window_savings(
    codes: np.ndarray,
    compressors: Sequence[zstandard.ZstdCompressor],
    window_words: int,
) -> np.ndarray:
    """Return the bytes saved per window by the second compressor relative to the first."""
    data = codes.tobytes()
    window_bytes = window_words * _CODES_PER_WORD * _CODE_BYTES
    compress_negative, compress_positive = (
        compressor.compress for compressor in compressors
    )
    windows = (
        data[start : start + window_bytes] + _PADDING
        for start in range(0, len(data), window_bytes)
    )
    return np.array(
        [
            len(compress_negative(window)) - len(compress_positive(window))
            for window in windows
        ]
    )


def _count_windows(
    savings: Sequence[np.ndarray], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    num_flagged = [
        np.count_nonzero(bytes_saved >= threshold) for bytes_saved in savings
    ]
    return np.array(num_flagged, np.int64), np.array(
        [len(bytes_saved) for bytes_saved in savings], np.int64
    )


def _build_features(num_flagged: np.ndarray, num_windows: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.sqrt(num_flagged / np.maximum(num_windows, 1)),
            np.log1p(num_flagged),
            np.log1p(num_windows),
        ]
    )
