"""Feature extraction for the two views used by the quality classifiers: document text and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.batches import to_matrix
from tillhouse.llm.words import Words

METADATA_BUCKETS = 128

_WORD_BUCKETS = 48
_WORD_LENGTH_BINS = 12
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",",
    b"!?",
    b":;'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], np.float32
)
# Added to denominators to shrink ratios towards zero, since ratios from short texts are noisy.
_SMOOTHING_COUNT = 3


def extract_content_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per UTF-8 text: character class, word length, hashed word and repetition ratios."""
    words = Words.of(texts)
    word_counts = np.diff(words.bounds)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    def histogram(bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            text_indices * num_bins + bins.astype(np.int64),
            minlength=len(texts) * num_bins,
        ).reshape(-1, num_bins)

    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts],
        np.float32,
    )
    char_ratios = (
        byte_counts
        @ _CLASS_OF_BYTE
        / (byte_counts.sum(axis=1, keepdims=True) + _SMOOTHING_COUNT)
    )
    word_stats = np.column_stack(
        [
            histogram(
                np.minimum(words.sizes, _WORD_LENGTH_BINS) - 1, _WORD_LENGTH_BINS
            ),
            _count_repeats(words.hashes, words.bounds),
            _count_repeats(*words.shingles(3)),
        ]
    )
    ratios = np.column_stack(
        [char_ratios, word_stats / (word_counts[:, None] + _SMOOTHING_COUNT)]
    )
    term_freqs = histogram(words.hashes % _WORD_BUCKETS, _WORD_BUCKETS) / (
        word_counts[:, None] + _SMOOTHING_COUNT
    )
    # Add interaction terms with text length, since a ratio's reliability depends on it.
    length_weight = (word_counts / (word_counts + 10 * _SMOOTHING_COUNT))[:, None]
    return np.column_stack(
        [np.sqrt(ratios), np.sqrt(ratios) * length_weight, term_freqs, length_weight]
    ).astype(np.float32)


def _count_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count duplicate ``hashes`` per text: all duplicates, those of the most frequent hash, and consecutive ones."""
    repeat_counts = []
    for text_hashes in np.split(hashes, bounds[1:-1]):
        counts = np.unique(text_hashes, return_counts=True)[1]
        repeat_counts.append(
            (
                len(text_hashes) - len(counts),
                counts.max(initial=1) - 1,
                np.count_nonzero(text_hashes[1:] == text_hashes[:-1]),
            )
        )
    return np.array(repeat_counts)


def hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the value of each of ``columns`` into one of ``METADATA_BUCKETS`` buckets.

    Numeric values are first binned on a log2 scale in steps of 0.5. Null is treated as its own category.
    """
    buckets = []
    for name in columns:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(2 * F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(
            F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_BUCKETS)).cast("int")
        )
    return F.array(*buckets).cast("array<int>")


def build_view_matrices(batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Return the ``content`` feature matrix and a multi-hot matrix of the ``metadata`` buckets."""
    metadata = np.zeros((len(batch), METADATA_BUCKETS), np.float32)
    if not len(batch):
        return [extract_content_features([b""])[:0], metadata]
    np.put_along_axis(metadata, to_matrix(batch["metadata"]), 1, axis=1)
    return [to_matrix(batch["content"]), metadata]
