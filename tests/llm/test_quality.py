import numpy as np
import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    random_text,
    read_parquet_rows,
    table,
    random_words,
)
from tillhouse.llm import logistic, queries
from tillhouse.llm.quality import (
    extract_features,
    drop_low_quality,
    score_quality,
    train_quality,
)


def symbol_junk(seed, length=60):
    """Generate synthetic low-quality text by appending symbols to every word."""
    return " ".join(f"{word}###" for word in random_words(length, seed))


def test_classifies_held_out_documents_accurately(spark, medium_lake):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(medium_lake, "labels")
    }
    scored = queries.quality_scores(spark, medium_lake).collect()
    assert len(scored) == len(read_parquet_rows(medium_lake, "documents"))
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((0, 0)) >= 8
    assert np.mean([predicted == label for predicted, label in outcomes]) >= 0.97


def test_co_training_with_metadata_lets_text_view_detect_unlabelled_junk_type(spark):
    def make_numeric_junk(seed):
        return " ".join(
            f"{word} {seed * position}"
            for position, word in enumerate(random_words(40, seed))
        )

    def make_row(doc_id, text, source):
        return doc_id, text, "en", source, 400

    clean = [make_row(i, random_text(60, i), "press") for i in range(400)]
    labelled_junk = [make_row(i, symbol_junk(i), "farm") for i in range(400, 500)]
    unlabelled_junk = [
        make_row(i, make_numeric_junk(i), "farm") for i in range(500, 700)
    ]
    labels_df = table(
        spark, "labels", [(i, int(i < 400), None) for i in range(300, 500)]
    )
    train_df = extract_features(
        table(spark, "documents", clean + labelled_junk + unlabelled_junk)
    )
    test_df = extract_features(
        table(
            spark,
            "documents",
            [
                make_row(1, make_numeric_junk(999), "unknown"),
                make_row(2, random_text(60, 999), "unknown"),
            ],
        )
    )

    def predict_from_text(model):
        return {
            row.key.doc_id: row.text_score >= 0.5
            for row in score_quality(test_df, model).collect()
        }

    co_trained_model = train_quality(train_df, labels_df)
    assert predict_from_text(train_quality(train_df, labels_df, exchanges=0)) == {
        1: True,
        2: True,
    }
    assert predict_from_text(co_trained_model) == {1: False, 2: True}
    assert all(count > 0 for count in co_trained_model.pseudo_labels[0])


def test_fit_on_sufficient_stats_converges_to_full_data_fit():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(400, 3))
    labels = (rng.random(400) < logistic.sigmoid(features @ [1.0, -1.0, 0.0])).astype(
        int
    )
    weights = np.zeros(4)
    for _ in range(20):
        weights = logistic.fit(
            features[:50],
            labels[:50],
            1.0,
            logistic.compute_sufficient_stats(features[50:], labels[50:], weights),
        )
    assert weights == pytest.approx(logistic.fit(features, labels, 1.0), abs=1e-3)


def test_handles_edge_case_rows(spark):
    clean = [(i, random_text(5 + i, i)) for i in range(60)]
    junk = [(i, symbol_junk(i, length=2 * i - 115)) for i in range(60, 90)]
    labels_df = table(
        spark, "labels", [*((i, int(i < 60), 0) for i in range(90)), (90, 1, None)]
    )
    expected = [
        *clean,
        clean[0],
        (90, None),
        (91, ""),
        (None, random_text(50, "no id")),
        (92, random_text(300, "long")),
    ]
    low_quality = [
        *junk,
        junk[0],
        (None, symbol_junk("no id")),
        (92, " ".join(map(symbol_junk, range(900)))),
    ]
    docs = documents(spark, expected + low_quality)
    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.schema == docs.schema
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("texts", [[], [(1, "some words"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, texts):
    assert drop_low_quality(
        documents(spark, texts), table(spark, "labels", [])
    ).count() == len(texts)
