"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, COLT 1998).

One classifier uses only the document text, the other only its metadata. Both are first trained on the labelled
documents. In each co-training round, their confident predictions on the remaining documents become pseudo-labels
for each other. Finally, both are calibrated on held-out labels and blended.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import logistic
from tillhouse.llm.batches import to_list_array, map_texts
from tillhouse.llm.documents import document_key, without
from tillhouse.llm.labels import get_valid_labels
from tillhouse.llm.quality_features import (
    build_view_matrices,
    extract_content_features,
    hash_metadata,
)
from tillhouse.operators.grouping import drop_copies
from tillhouse.workspace import materialize

DEFAULT_METADATA = ("source", "lang", "n_chars")

# L2 regularization strengths for the text view and the metadata view.
_RIDGE_PENALTIES = (0.01, 1.0)
_CALIBRATION_STRIDE = 5
_CALIBRATION_PRIOR = 1.0


@dataclass(frozen=True)
class ViewClassifier:
    """A classifier for one feature view, with the slope and intercept that calibrate its log-odds."""

    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each row is high quality."""
        return logistic.log_odds(
            logistic.log_odds(features, self.weights)[:, None], self.calibration
        )


@dataclass(frozen=True)
class QualityModel:
    """The text and metadata classifiers, their blend weights, and the pseudo-label count each received per round."""

    views: list[ViewClassifier]
    blend: np.ndarray
    pseudo_labels: list[list[int]]


def extract_features(
    docs: DataFrame, metadata: Sequence[str] = DEFAULT_METADATA
) -> DataFrame:
    """Materialize each row's ``key`` and both feature views in a single pass over the full ``text``.

    Null text is treated as empty, and a null in a ``metadata`` column is treated as its own category.
    """

    def featurize(texts: list[bytes]) -> list[pa.Array]:
        features = extract_content_features(texts)
        return [
            to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )
        ]

    input_df = docs.select(
        document_key(docs), hash_metadata(docs, metadata).alias("metadata"), "text"
    )
    return materialize(map_texts(input_df, featurize, "content array<float>"), "views")


def train_quality(
    features_df: DataFrame,
    labels: DataFrame,
    exchanges: int = 3,
    confidence: float = 0.9,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Co-train on ``labels.quality`` and all documents in ``features_df`` for ``exchanges`` rounds.

    A deterministic sample of at most ``sample_rows`` labelled documents is collected to the driver. The rest stay on
    the executors, and get a pseudo-label from a view whose predicted probability exceeds ``confidence`` under both
    the observed and a balanced class prior, so class imbalance alone cannot produce pseudo-labels. Their total
    weight is capped at that of the true labels. With no labels, every document scores 0.5.
    """
    valid_labels = get_valid_labels(labels, "quality")
    labelled_df = (
        features_df.select("key")
        .distinct()
        .join(valid_labels, F.col("key.doc_id") == valid_labels["doc_id"])
    )
    sample_df = F.broadcast(
        materialize(labelled_df.orderBy(F.xxhash64("key")).limit(sample_rows), "sample")
    )
    features, y = _collect_training_sample(features_df.join(sample_df, "key"))
    train_mask = np.arange(1, len(y) + 1) % _CALIBRATION_STRIDE != 0

    def calibrate(margins: list[np.ndarray]) -> np.ndarray:
        identity_prior = logistic.build_prior_stats(
            np.array([1.0] * len(margins) + [0.0]), _CALIBRATION_PRIOR
        )
        return logistic.fit(
            np.column_stack(margins)[~train_mask], y[~train_mask], 0.0, identity_prior
        )

    def fit_view(
        view: int, count: int = 0, stats: np.ndarray | None = None
    ) -> ViewClassifier:
        weighted_stats = stats * min(1.0, train_mask.sum() / count) if count else None
        weights = logistic.fit(
            features[view][train_mask],
            y[train_mask],
            _RIDGE_PENALTIES[view],
            weighted_stats,
        )
        return ViewClassifier(
            weights, calibrate([logistic.log_odds(features[view], weights)])
        )

    views, history = [fit_view(0), fit_view(1)], []
    remaining_df = features_df.join(sample_df, "key", "left_anti")
    min_margin = np.log(confidence / (1 - confidence))
    prior_log_odds = np.log((y.sum() + 1) / ((1 - y).sum() + 1))
    thresholds = (
        min(prior_log_odds, 0) - min_margin,
        max(prior_log_odds, 0) + min_margin,
    )
    for _ in range(exchanges):
        counts, view_stats = _exchange_pseudo_labels(remaining_df, views, thresholds)
        views = [fit_view(view, counts[view], view_stats[view]) for view in (0, 1)]
        history.append(counts)
    return QualityModel(
        views,
        calibrate([view.log_odds(matrix) for view, matrix in zip(views, features)]),
        history,
    )


def _collect_training_sample(
    labelled_df: DataFrame,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect both views and the labels of a bounded sample, deduplicated by key and ordered by key hash."""
    deduped_df = drop_copies(labelled_df, "key").select(
        F.xxhash64("key").alias("order"), "content", "metadata", "label"
    )
    sample = deduped_df.toArrow().sort_by("order")
    return build_view_matrices(sample), sample["label"].to_numpy()


def _exchange_pseudo_labels(
    features_df: DataFrame, views: list[ViewClassifier], thresholds: tuple[float, float]
) -> tuple[list[int], list[np.ndarray]]:
    """Return per-view counts and sufficient statistics of the rows the other view scores outside ``thresholds``."""
    sizes = [len(view.weights) for view in views]

    def init_totals() -> list[np.ndarray]:
        return [np.zeros(1 + (size + 1) * size) for size in sizes]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = init_totals()
        for batch in batches:
            features = build_view_matrices(batch)
            margins = [view.log_odds(matrix) for view, matrix in zip(views, features)]
            for i, total in enumerate(totals):
                other_margins = margins[1 - i]
                confident = (other_margins < thresholds[0]) | (
                    other_margins > thresholds[1]
                )
                stats = logistic.compute_sufficient_stats(
                    features[i][confident],
                    other_margins[confident] > 0,
                    views[i].weights,
                )
                total += np.append(confident.sum(), stats)
        for i, total in enumerate(totals):
            indices = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "view": np.full(len(indices), i),
                    "place": indices,
                    "value": total[indices],
                }
            )

    partial_df = features_df.select("content", "metadata").mapInArrow(
        aggregate_partition, "view bigint, place bigint, value double"
    )
    totals = init_totals()
    for view, index, value in (
        partial_df.groupBy("view", "place").sum("value").collect()
    ):
        totals[view][index] = value
    return [round(total[0]) for total in totals], [
        total[1:].reshape(-1, size) for total, size in zip(totals, sizes)
    ]


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``key`` and its probability of being high quality, per view and as the blended ``score``."""
    names = ["key", "text_score", "metadata_score", "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [
                view.log_odds(matrix)
                for view, matrix in zip(model.views, build_view_matrices(batch))
            ]
            margins.append(logistic.log_odds(np.column_stack(margins), model.blend))
            yield pa.record_batch(
                [batch["key"], *map(logistic.sigmoid, margins)], names=names
            )

    return features_df.mapInArrow(
        score_batches,
        features_df.select(
            "key", *[F.lit(0.0).alias(name) for name in names[1:]]
        ).schema,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    metadata: Sequence[str] = DEFAULT_METADATA,
) -> DataFrame:
    """Train on ``docs`` and keep the rows that score at least ``threshold``, preserving all columns.

    Rows with the same id and text are kept or dropped together.
    """
    features_df = extract_features(docs, metadata)
    rejected_df = score_quality(features_df, train_quality(features_df, labels)).filter(
        F.col("score") < threshold
    )
    return without(docs, materialize(rejected_df.select("key"), "rejected"))
