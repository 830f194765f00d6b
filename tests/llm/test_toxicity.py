import random
import zlib

import pytest

from tests.llm.support import documents, read_parquet_rows, table, random_words
from tillhouse.llm import queries
from tillhouse.llm.labels import get_valid_labels
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

# Synthetic vocabularies for toxic and neutral text.
INSULTS = ["grobnik", "zwurl", "quaxhead"]
NEUTRAL_WORDS = random_words(300, "everyday")


def make_text_with_insults(length, seed, insults=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=length)
    for index in rng.sample(range(length), insults):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, make_text_with_insults(60, doc_id, insults=3 * (doc_id % 5 == 0)))
        for doc_id in range(300)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(303)]
    docs = documents(spark, [*texts, texts[0], (301, None), (302, ""), (None, "no id")])
    return train_toxicity(docs, table(spark, "labels", labels), sample_rows=150)


def test_held_out_f1_meets_threshold(spark, medium_lake):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium_lake, "labels")
    }
    scored = queries.toxicity_scores(spark, medium_lake).collect()
    assert len(scored) == len(read_parquet_rows(medium_lake, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.85


def test_edge_case_documents_are_scored_on_full_text(spark, model):
    toxic_text = make_text_with_insults(50, "rude", insults=3)
    neutral_text = make_text_with_insults(50, "polite")
    non_toxic = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, neutral_text),
        (4, neutral_text),
        (5, make_text_with_insults(40_000, "long")),
    ]
    toxic = [
        (6, toxic_text),
        (7, toxic_text.upper()),
        (None, toxic_text),
        (
            8,
            f"{make_text_with_insults(3000, 'start')} {make_text_with_insults(600, 'end', 60)}",
        ),
    ]
    scored = score_toxicity(documents(spark, non_toxic + toxic), model).collect()
    assert [(row.doc_id, row.score >= 0.5) for row in scored] == [
        (doc_id, (doc_id, text) in toxic) for doc_id, text in non_toxic + toxic
    ]
    assert (scored[0].windows, scored[5].windows) == (0, 2500)


def test_model_without_labels_predicts_non_toxic(spark):
    docs = documents(
        spark, [(1, make_text_with_insults(50, "rude", insults=3)), (2, "")]
    )
    untrained_model = train_toxicity(docs, table(spark, "labels", []))
    assert all(
        row.score < 0.5 for row in score_toxicity(docs, untrained_model).collect()
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_invalid_and_conflicting_labels_are_dropped(spark):
    rows = [
        (1, 0, 1),
        (1, 0, 1),
        (2, 0, 0),
        (2, 0, 1),
        (3, 0, None),
        (4, 0, 7),
        (None, 0, 1),
        (5, None, 0),
    ]
    assert dict(get_valid_labels(table(spark, "labels", rows), "toxic").collect()) == {
        1: 1,
        5: 0,
    }
