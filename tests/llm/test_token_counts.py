import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sorted_rows,
    reference_token_ids,
    plain_tokenizer,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import CachingEncoder
from tillhouse.llm.segment_tree import SegmentTree
from tillhouse.llm.token_counts import (
    apply_edits,
    build_trees,
    current_text,
    token_count,
)
from tillhouse.sources.tables import create_dataframe
from tillhouse.workspace import materialize

EDITS_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, removed bigint, inserted string"
)

# Synthetic fragments whose pre-tokenization depends on the surrounding text.
FRAGMENTS = [
    *"  \n\t\r'sl1.<é\0\x1c\x85\xa0\N{EM SPACE}\N{SNOWMAN}\N{GRINNING FACE}",
    " the",
    "ing",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
edge_case_edits = st.tuples(
    st.integers(0, 60), st.integers(0, 9), edge_case_texts | st.just("")
)


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(plain_tokenizer().to_str())


@settings(max_examples=400)
@given(st.lists(edge_case_texts | st.text(max_size=20), min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    actual = [
        encoded.ids[start:end].tolist()
        for start, end in pairwise(encoded.first_id[encoded.first_chunk])
    ]
    assert actual == [reference_token_ids(text) for text in texts]


def test_rejects_tokenizer_that_does_not_support_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(
            json.dumps(
                json.loads(plain_tokenizer().to_str())
                | {"normalizer": {"type": "Lowercase"}}
            )
        )


@settings(max_examples=400)
@given(edge_case_texts, st.lists(edge_case_edits, max_size=6))
def test_token_count_matches_full_reencoding_after_each_edit(encoder, text, edits):
    [tree] = SegmentTree.of_texts([text.encode()], encoder, segment_bytes=2)
    for start, removed, inserted in edits:
        tree.replace(start, removed, inserted, encoder, segment_bytes=2)
        text = text[:start] + inserted + text[start + removed :]
        assert ("".join(tree.segments), tree.char_sums[1], tree.tokens) == (
            text,
            len(text),
            len(reference_token_ids(text)),
        )


def test_materialized_trees_apply_edits_incrementally(spark):
    text = random_text(40_000, "long")
    trees_df = build_trees(documents(spark, [(1, text)]))
    for start in (70_000, 0):
        trees_df = materialize(
            apply_edits(
                trees_df,
                create_dataframe(spark, [(1, 0, start, 3, "new's ")], EDITS_SCHEMA),
            ),
            "trees",
        )
        previous_count = len(reference_token_ids(text))
        text = text[:start] + "new's " + text[start + 3 :]
        actual = trees_df.select(
            current_text(), token_count(), "token_change", "reencoded_chars"
        ).first()
        assert actual[:3] == (
            text,
            len(reference_token_ids(text)),
            len(reference_token_ids(text)) - previous_count,
        )
        assert actual.reencoded_chars < 1000


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, "from nothing"),
        (2, "", ""),
        (3, "said twice", "x said twice"),
        (3, "said twice", "x said twice"),
        (3, "under the same id", "under the same id"),
        (None, "no id", "no id"),
        (4, "in order", "cba in order"),
        (5, "beyond the ends", "[beyond the]"),
    ]
    edits = [
        (1, None, 0, None, "from nothing"),
        *[(3, 0, 0, 0, "x ")] * 2,
        *[(4, 2, 0, 0, "c"), (4, 1, 0, 0, "b"), (4, 1, 0, 0, "a ")],
        *[
            (5, 0, -9, -1, "["),
            (5, 1, 11, 2**62, None),
            (5, 2, 99, 0, "]"),
            (5, 3, None, 1, "nowhere"),
        ],
        *[(None, 0, 0, 1, "nobody"), (9, 0, 0, 1, "unknown")],
    ]
    trees_df = with_conflicting_columns(
        build_trees(documents(spark, [case[:2] for case in cases]))
    )
    edited_df = apply_edits(
        trees_df, with_conflicting_columns(create_dataframe(spark, edits, EDITS_SCHEMA))
    )
    assert sorted_rows(
        edited_df.select("doc_id", current_text(), token_count()).collect()
    ) == sorted_rows(
        (doc_id, text, len(reference_token_ids(text))) for doc_id, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_edits(
        build_trees(documents(spark, [])), create_dataframe(spark, [], EDITS_SCHEMA)
    ).isEmpty()
