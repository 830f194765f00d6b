"""Score documents for toxicity by comparing how well toxic and non-toxic dictionaries compress them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.compression_model import CompressionModel, encode_words
from tillhouse.llm.documents import document_key
from tillhouse.llm.labels import get_valid_labels
from tillhouse.sources.files import MIB
from tillhouse.sources.tables import create_dataframe
from tillhouse.workspace import materialize


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = 16,
    sample_rows: int = 20_000,
    sample_bytes: int = 6 * MIB,
) -> CompressionModel:
    """Train on the ``text`` of the documents labelled 0 or 1 in ``labels.toxic``.

    Uses a deterministic sample of full texts, capped at ``sample_rows`` and ``sample_bytes`` per class. The empty
    text is always included as a non-toxic example, so with no labels nothing is classified as toxic.
    """
    sizes_df = docs.select(
        "doc_id", document_key(docs), F.octet_length("text").alias("bytes")
    )
    labelled_df = sizes_df.filter(F.col("bytes").between(1, sample_bytes)).join(
        get_valid_labels(labels, "toxic"), "doc_id"
    )
    labelled_df = materialize(labelled_df.select("key", "label", "bytes"), "labelled")
    selected_rows = []
    for label in (0, 1):
        remaining_bytes = sample_bytes
        for row in (
            labelled_df.filter(F.col("label") == label)
            .orderBy(F.xxhash64("key"))
            .take(sample_rows)
        ):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                selected_rows.append(row)

    sample_df = F.broadcast(
        create_dataframe(docs.sparkSession, selected_rows, labelled_df.schema)
    )
    rows = sorted(
        docs.select(document_key(docs), "text")
        .join(sample_df, "key")
        .distinct()
        .collect()
    )
    encoded_texts = [
        encode_words([text.encode()])[0] for text in ["", *(row.text for row in rows)]
    ]
    return CompressionModel.fit(
        encoded_texts, np.array([0, *(row.label for row in rows)]), window_words
    )


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its ``toxic_windows`` and total ``windows`` counts.

    The score depends only on the full text. Null or empty text has no windows and gets the no-evidence baseline
    score. Duplicate rows and rows with a null id are scored like any other.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        model.score,
        "score double, toxic_windows bigint, windows bigint",
    )
