import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sorted_rows,
    reference_token_ids,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    packing_manifest,
    assign_pieces_to_sequences,
)
from tillhouse.llm.packing_plan import (
    solve_fractional_patterns,
    plan_patterns,
    round_patterns,
)
from tillhouse.sources.tables import create_dataframe


def reference_chunks(text, capacity):
    ids = [*reference_token_ids(text), 2]
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


@settings(max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 20) | st.integers(1, 10**12), max_size=8
    )
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    slot_counts = Counter()
    for pattern, sequence_count in plan_patterns(histogram, 30).items():
        assert sequence_count > 0 and 0 < sum(pattern) <= 30
        for length in pattern:
            slot_counts[length] += sequence_count
    assert slot_counts == histogram


def test_linear_program_outperforms_best_fit_on_adversarial_input():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert round_patterns({}, histogram, 100).total() == 11_000
    assert 9000 <= sum(solve_fractional_patterns(histogram, 100).values()) < 9100
    assert 9000 <= plan_patterns(histogram, 100).total() < 9100


def test_packs_sample_corpus_losslessly_and_near_optimally(spark, medium_lake):
    manifest = queries.packed_sequences(spark, medium_lake).collect()
    assert sorted_rows(row[:5] for row in manifest) == sorted_rows(
        (
            row["doc_id"],
            piece_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for row in read_parquet_rows(medium_lake, "documents")
        for piece_index, (start, ids) in enumerate(reference_chunks(row["text"], 1024))
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, " a" * 15),
        (5, random_text(4000, "long")),
    ]
    pieces_df = with_conflicting_columns(
        split_into_pieces(documents(spark, texts), capacity=16)
    )
    actual = []
    for row in assemble_sequences(
        assign_pieces_to_sequences(pieces_df, capacity=16)
    ).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= 16
        actual += [
            (doc_id, piece.tolist())
            for doc_id, piece in zip(row.doc_ids, np.split(ids, row.offsets[1:]))
        ]
    expected = [
        (doc_id, ids) for doc_id, text in texts for _, ids in reference_chunks(text, 16)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 16"):
        assign_pieces_to_sequences(
            create_dataframe(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=16,
        )


def test_empty_input_returns_empty_manifest(spark):
    assert packing_manifest(documents(spark, [])).isEmpty()
