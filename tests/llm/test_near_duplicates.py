import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import documents, sorted_rows, random_text, read_parquet_rows
from tillhouse.llm import queries
from tillhouse.llm.covering import covering_masks, find_spanning_edges
from tillhouse.llm.near_duplicates import drop_near_duplicates, fingerprint
from tillhouse.plans.explain import get_physical_plan
from tillhouse.sources.tables import create_dataframe


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@settings(max_examples=200)
@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


def test_every_four_bit_difference_is_cleared_by_some_mask():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    assert np.any(
        [differences & np.uint64(mask) == 0 for mask in covering_masks(4)], axis=0
    ).all()


def test_second_level_masks_exclude_at_most_17_bits():
    assert (
        min(
            refined.bit_count()
            for mask in covering_masks(4)
            for refined in covering_masks(4, mask)
        )
        >= 64 - 17
    )


@pytest.mark.parametrize("bucket_size", [3, 2048])
def test_spanning_edges_give_same_components_as_all_pairs_comparison(
    spark, bucket_size
):
    rng = random.Random(2)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 9)))
        for _ in range(400)
    }
    centres = [rng.getrandbits(64) for _ in range(80)]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 5])))
        for centre in centres
    }
    fingerprints = (
        np.array([*dense_cluster, *centres, *neighbours], np.uint64)
        .view(np.int64)
        .tolist()
    )
    pairs = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if ((src ^ dst) % 2**64).bit_count() <= 4
    ]

    edges = find_spanning_edges(
        create_dataframe(spark, zip(fingerprints), "fingerprint bigint"), 4, bucket_size
    ).collect()
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 2


def test_sample_corpus_groups_match_brute_force(spark, small_lake, without_broadcasts):
    simhashes = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_rows(small_lake, "documents")
    }
    edges = [
        (src, dst)
        for src, dst in combinations(simhashes, 2)
        if (simhashes[src] ^ simhashes[dst]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_component_ids(simhashes, edges).items()
    ]
    assert edges
    assert sorted_rows(
        queries.near_duplicate_groups(spark, small_lake).collect()
    ) == sorted_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = random_text(70_000, "long")
    text_a = random_text(40, "other")
    text_b = random_text(40, "third")
    null_id_text = random_text(40, "lone")
    expected = [
        (1, None),
        (4, long_text),
        (6, text_a),
        (6, text_b),
        (None, null_id_text),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, f"{long_text} and more"),
        (6, text_a),
        (None, text_b),
        (None, null_id_text),
    ]
    docs = documents(spark, [*duplicates, *expected, (7, text_a.replace("a", "A"))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_hash_table_entries_are_not_broadcast_even_for_small_input(spark):
    edges_df = find_spanning_edges(
        create_dataframe(spark, [(0,), (7,), (-1,)], "fingerprint bigint"), radius=4
    )
    assert set(edges_df.collect()) == {(7, 0)}
    assert "Broadcast" not in get_physical_plan(edges_df)
