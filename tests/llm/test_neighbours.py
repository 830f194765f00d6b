import logging
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import read_parquet_rows, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.graph_search import search_graph
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.recall import RecallError, measure_recall, search_to_recall


def embeddings(spark, vectors):
    return with_conflicting_columns(
        table(
            spark, "embeddings", [(vec_id, vector, None) for vec_id, vector in vectors]
        )
    )


def as_queries(df):
    return df.withColumnRenamed("vec_id", "query_id")


def brute_force_neighbours(vectors, query_id, query, k):
    scores = {
        vec_id: float(np.dot(query, vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]


def collect_neighbour_lists(result_df):
    neighbour_lists = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbour_lists[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbour_lists[row.query_id])
    return neighbour_lists


def recall(neighbour_lists, vectors, query_vectors):
    assert set(neighbour_lists) == set(query_vectors)
    recalls = []
    for query_id, neighbours in neighbour_lists.items():
        exact = dict(
            brute_force_neighbours(
                vectors, query_id, query_vectors[query_id], len(vectors)
            )
        )
        assert [score for _, score in neighbours] == pytest.approx(
            [exact[vec_id] for vec_id, _ in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        recalls.append(len(set(list(exact)[:20]) & set(dict(neighbours))) / 20)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, medium_lake):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(medium_lake, "embeddings")
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert (
        recall(
            collect_neighbour_lists(queries.nearest_neighbours(spark, medium_lake)),
            vectors,
            query_vectors,
        )
        >= 0.95
    )


def test_recall_of_unseen_queries_on_clustered_vectors_with_varying_norms(
    spark, without_broadcasts
):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 3050)] + 0.3 * rng.normal(
        size=(3050, 16)
    )
    points = (points * rng.lognormal(0, 0.3, (3050, 1))).astype(np.float32)
    points[1000:2000] = points[0]
    vectors = dict(enumerate(points[:3000].tolist()))
    query_vectors = dict(enumerate(points[3000:].tolist(), 3000))
    graph = build_graph(embeddings(spark, vectors.items()), degree=16)
    assert (graph.size, graph.rows.count()) == (2000, 3000)
    queries_df = as_queries(embeddings(spark, query_vectors.items()))
    result_df = search_graph(graph, queries_df)
    assert measure_recall(graph, queries_df, result_df) == pytest.approx(
        mean_recall := recall(
            collect_neighbour_lists(result_df), vectors, query_vectors
        )
    )
    assert mean_recall >= 0.9


def test_low_recall_widens_beam_or_raises(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(7).normal(size=(1500, 48)).astype(np.float32).tolist()
        )
    )
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 1500, 50)}
    graph = build_graph(embeddings(spark, vectors.items()), degree=8)
    queries_df = as_queries(embeddings(spark, query_vectors.items()))
    with pytest.raises(RecallError, match="degree 8 and beam 45"):
        search_to_recall(graph, queries_df, least_recall=0.9, beam=45, widest_beam=45)
    assert (
        recall(
            collect_neighbour_lists(
                search_to_recall(graph, queries_df, least_recall=0.9, beam=45)
            ),
            vectors,
            query_vectors,
        )
        >= 0.9
    )


@pytest.mark.parametrize("search", [search_graph, search_to_recall])
def test_handles_edge_case_rows(spark, search):
    valid = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [2.0**100, 0.0]}
    valid |= dict.fromkeys(range(5, 12), [1.0, 1.0])
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark,
        [*valid.items(), (1, valid[1]), (None, [3.0, 3.0]), *enumerate(invalid, 20)],
    )
    actual = collect_neighbour_lists(search(build_graph(df), as_queries(df), count=5))
    assert actual == {
        vec_id: brute_force_neighbours(valid, vec_id, vector, 5)
        for vec_id, vector in valid.items()
    }


@pytest.mark.parametrize("search", [search_graph, search_to_recall])
@pytest.mark.parametrize("copies", [0, 2])
def test_handles_empty_input_or_single_distinct_vector(spark, copies, search):
    df = embeddings(spark, enumerate([[2.0]] * copies))
    actual = collect_neighbour_lists(search(build_graph(df), as_queries(df)))
    assert actual == {vec_id: [(1 - vec_id, 4.0)] for vec_id in range(copies)}


def test_multi_block_table_is_fully_indexed_in_few_passes(spark, monkeypatch, caplog):
    monkeypatch.setattr("tillhouse.llm.parcels._BLOCK_BYTES", 200_000)
    vectors = dict(
        enumerate(
            np.random.default_rng(8).normal(size=(8200, 16)).astype(np.float32).tolist()
        )
    )
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 8200, 50)}
    with caplog.at_level(logging.INFO, "tillhouse.llm.neighbour_graph"):
        graph = build_graph(embeddings(spark, vectors.items()), degree=16)
    assert 1 < sum("of the edges is new" in message for message in caplog.messages) <= 3
    assert graph.links.filter("size(members) between 16 and 32").count() == len(vectors)
    assert (
        recall(
            collect_neighbour_lists(
                search_graph(
                    graph, as_queries(embeddings(spark, query_vectors.items()))
                )
            ),
            vectors,
            query_vectors,
        )
        >= 0.95
    )
