import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sorted_rows,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
    random_words,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated, find_leaks
from tillhouse.llm.hamming import HammingIndex
from tillhouse.llm.leak_search import Item, LeakRule, LeakSearch
from tillhouse.llm.simhash import compute_fingerprint, iter_sliding_fingerprints
from tillhouse.llm.words import Words


def reference_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def build_leak_search(texts):
    shingles = [Words.of([text.encode()]).shingles(5)[0] for text in texts]
    return LeakSearch(
        [Item(i, hashes, np.ones(len(hashes))) for i, hashes in enumerate(shingles)],
        LeakRule(),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aAbbbbbbbbbÉéß1 .\n\xa0\N{EM DASH}", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = Words.of([text.encode() for text in texts])
    word_lists = [reference_words(text) for text in texts]
    assert np.diff(hashed.bounds).tolist() == [len(words) for words in word_lists]
    pairs = set(zip(sum(word_lists, []), hashed.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_sliding_fingerprints_match_per_window_fingerprints():
    hashes = np.random.default_rng(3).integers(0, 2**64, 8500, dtype=np.uint64)
    hashes[100:900] = 2**64 - 1
    fingerprints_by_width = {1: [], 11: [], 301: [], 9001: []}
    for width, start, fingerprints in iter_sliding_fingerprints(
        hashes, list(fingerprints_by_width)
    ):
        assert start == len(fingerprints_by_width[width]) or not len(fingerprints)
        fingerprints_by_width[width] += fingerprints.tolist()
    for width, fingerprints in fingerprints_by_width.items():
        starts = range(len(hashes) - width + 1)
        assert fingerprints == [
            compute_fingerprint(hashes[start : start + width]) for start in starts
        ]


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(4)
    entries = [rng.getrandbits(64) for _ in range(60)]
    probes = [
        entry ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for entry in entries
        for flips in range(14)
    ]
    matches = HammingIndex(np.array(entries, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    assert set(matches) == {
        (probe_index, entry_index)
        for probe_index, probe in enumerate(probes)
        for entry_index, entry in enumerate(entries)
        if (probe ^ entry).bit_count() <= radius
    }


def test_finds_exact_span_for_items_of_any_size():
    sizes = [*range(5, 80), 300, 2000]
    items = [random_text(size, size) for size in sizes]
    texts = [
        f"{random_text(size % 7, 0)} ({item.upper()}) {random_text(size % 3, 1)}"
        for size, item in zip(sizes, items)
    ]
    results = build_leak_search(items).find([text.encode() for text in texts])
    assert results == [[(i, 1.0, size % 7, size)] for i, size in enumerate(sizes)]


def test_detects_perturbed_items_only_above_similarity_threshold():
    items = [random_words(100, i) for i in range(100)]
    search = build_leak_search([" ".join(item) for item in items])

    def detection_rate(perturb):
        return np.mean(
            [
                bool(leaks)
                for leaks in search.find(
                    [" ".join(perturb(item)).encode() for item in items]
                )
            ]
        )

    assert (
        detection_rate(lambda item: ["so", *item[:50], "changed", *item[51:], "on"])
        >= 0.95
    )
    assert detection_rate(lambda item: item[:92]) >= 0.95
    assert detection_rate(lambda item: item[:70] + random_words(40, "other")) == 0


@pytest.mark.parametrize(
    "sizes",
    [range(14, 26), range(26, 60), range(60, 200)],
    ids=["short", "medium", "long"],
)
def test_detects_perturbed_items_near_similarity_threshold(sizes):
    rng = random.Random(5)
    items = [random_words(rng.choice(sizes), i) for i in range(300)]

    def jaccard_similarity(left, right):
        left_shingles, right_shingles = (
            set(zip(*(words[offset:] for offset in range(5))))
            for words in (left, right)
        )
        return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)

    def perturb(item):
        words = item
        for position in rng.choices(range(len(item)), k=30):
            candidate = [
                *words[:position],
                f"changed{position}",
                *words[position + 1 :],
            ]
            words = candidate if jaccard_similarity(item, candidate) >= 0.8 else words
        return " ".join(
            [*random_words(9, "before"), *words, *random_words(9, "after")]
        ).encode()

    results = build_leak_search([" ".join(item) for item in items]).find(
        [perturb(item) for item in items]
    )
    assert (
        np.mean([[leak[0] for leak in leaks] == [i] for i, leaks in enumerate(results)])
        >= 0.97
    )


@pytest.mark.parametrize(
    ("size", "removed", "added"), [(46, 0, 1), (50, 0, 2), (47, 1, 0), (150, 0, 20)]
)
def test_finds_full_span_after_word_insertions_or_deletions(size, removed, added):
    items = [random_words(size, i) for i in range(200)]
    middle = size // 2
    # The perturbed copies are synthetic, each slightly above the similarity threshold.
    copies = [
        [*item[:middle], *random_words(added, "added"), *item[middle + removed :]]
        for item in items
    ]
    texts = [
        " ".join(
            [*random_words(9, "before"), *copy, *random_words(9, "after")]
        ).encode()
        for copy in copies
    ]
    results = build_leak_search([" ".join(item) for item in items]).find(texts)
    spans = [
        [(item_id, start, length) for item_id, _, start, length in leaks]
        for leaks in results
    ]
    assert (
        np.mean(
            [
                doc_spans == [(i, 9, size - removed + added)]
                for i, doc_spans in enumerate(spans)
            ]
        )
        >= 0.99
    )


def test_best_span_maximizes_similarity():
    rng = np.random.default_rng(6)
    for _ in range(300):
        shingles, passage = rng.integers(0, 6, 8, np.uint64), rng.integers(
            0, 8, 20, np.uint64
        )
        item = Item(1, shingles, rng.uniform(0.2, 1, 6)[shingles])
        best_score = max(
            item.similarity(passage[start:end])
            for end in range(21)
            for start in range(end)
        )
        assert item.similarity(
            passage[slice(*item.best_span(passage, best_score))]
        ) == pytest.approx(best_score)


def test_sample_corpus_contamination_matches_substring_search(spark, medium_lake):
    items = [
        f" {' '.join(reference_words(row['text']))} "
        for row in read_parquet_rows(medium_lake, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(reference_words(row['text']))} "
        for row in read_parquet_rows(medium_lake, "documents")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = queries.benchmark_contamination(spark, medium_lake).collect()
    assert sum(expected.values()) > 10
    assert {row.doc_id: row["items"] for row in actual} == expected
    assert all(row.contaminated == (row.similarity >= 0.8) for row in actual)


def test_instruction_shared_by_many_items_is_not_a_leak(spark):
    instruction = random_text(60, "instruction")
    benchmark_df = table(
        spark,
        "benchmark",
        [(i, f"{instruction} {random_text(5, i)}") for i in range(40)],
    )
    docs = documents(
        spark,
        [
            (1, f"{instruction} {random_text(5, 'own')}"),
            (2, f"{instruction} {random_text(5, 7)}"),
        ],
    )
    leaks_df = find_leaks(docs, benchmark_df, block_shingles=3000).select(
        "doc_id", "item_id", "similarity"
    )
    assert sorted_rows(leaks_df.collect()) == [(2, 7, 1.0)]


def test_handles_edge_case_rows(spark):
    item = random_text(20, "item")
    null_id_item = random_text(30, "unnamed")
    benchmark_df = table(
        spark,
        "benchmark",
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "Yes, sure"),
            (None, null_id_item),
        ],
    )
    halves = item[: len(item) // 2], item[len(item) // 2 :]
    clean = [
        (1, None),
        (2, ""),
        (3, "yes sure it is"),
        (4, halves[0]),
        (5, halves[1]),
        (6, "same id"),
        (None, "no id"),
    ]
    contaminated = [
        (6, item),
        (6, item),
        (None, null_id_item),
        (7, "yes sure!"),
        (8, f"{random_text(50_000, 'long')} {item}"),
    ]
    docs = documents(spark, clean + contaminated)
    decontaminated_df = drop_contaminated(docs, with_conflicting_columns(benchmark_df))
    assert decontaminated_df.schema == docs.schema
    assert sorted_rows(
        decontaminated_df.select("doc_id", "text").collect()
    ) == sorted_rows(clean)


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, [(1, random_text(9, 1))]), table(spark, "benchmark", [])
    ).isEmpty()
    assert find_leaks(
        documents(spark, []), table(spark, "benchmark", [(1, random_text(9, 1))])
    ).isEmpty()
