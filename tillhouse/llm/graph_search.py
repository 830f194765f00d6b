"""Greedy beam search over a nearest-neighbour graph, for any number of queries at once.

Each query keeps a beam of the best nodes seen so far. Every iteration expands the frontier, the nodes new to the
beam: Spark joins in their neighbours and routes the query to the shards that hold those vectors, and higher-scoring
candidates are merged into the beam. A query finishes once every node in its beam has been visited.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    flatten_list_array,
)
from tillhouse.llm.neighbour_graph import NeighbourGraph, is_valid_vector
from tillhouse.llm.parcels import block_count, cogroup_by_block
from tillhouse.operators.grouping import collect_smallest, union_all, top_per_group
from tillhouse.operators.joins import merge_join
from tillhouse.workspace import materialize

DEFAULT_BEAM_WIDTH = 80

# A wider beam also gets more entry points, which lets it reach disconnected components of the graph.
_ENTRY_POINTS_PER_BEAM_SLOT = 0.4
# Bytes per candidate node when stored in a list, and during sorting.
_LISTED_BYTES, _SORTED_BYTES = 4, 16


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 20,
    beam: int = DEFAULT_BEAM_WIDTH,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each ``query_id`` and ``embedding``.

    Results have a ``rank``, ``vec_id`` and ``score``. The score is the exact inner product in double precision, and
    ties go to the smaller id. The row with the query's own id is excluded. Queries are validated like the indexed
    rows. A wider ``beam`` improves recall but takes longer.
    """
    beam = max(beam, 2 * (count + 1))
    states = _init_search_states(graph, filter_valid_queries(graph, queries), beam)
    finished = []
    while True:
        finished.append(states.filter(F.size("next") == 0))
        states = states.filter(F.size("next") > 0)
        num_candidates = states.agg(
            F.sum(F.size("next") * 2 * graph.degree + F.size("nodes"))
        ).first()[0]
        if not num_candidates:
            return _rank_results(graph, union_all(finished), count)
        scored = _score_neighbours(graph, states, num_candidates, beam)
        states = materialize(
            _advance_beams(states, scored, _query_block(states, num_candidates), beam),
            "beams",
        )


def filter_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Return one ``vector`` compatible with the graph per ``query_id``, keeping the greatest for duplicate ids."""
    is_valid = (
        F.col("query_id").isNotNull()
        & is_valid_vector(F.col("embedding"))
        & (F.size("embedding") == graph.dimensions)
    )
    return (
        queries.filter(is_valid)
        .groupBy("query_id")
        .agg(F.max("embedding").alias("vector"))
    )


def _init_search_states(
    graph: NeighbourGraph, valid_queries: DataFrame, beam: int
) -> DataFrame:
    """Start every query at fixed entry points, plus the node for its own vector if the graph has one."""
    shuffled = graph.vectors.select("node").orderBy(F.xxhash64("node"))
    entry_points = [
        row.node for row in shuffled.take(round(beam * _ENTRY_POINTS_PER_BEAM_SLOT))
    ]
    empty_beam = F.array().cast("array<int>").alias("nodes"), F.array().cast(
        "array<double>"
    ).alias("scores")
    frontier = F.array_distinct(
        F.array_compact(
            F.array_append(F.lit(entry_points).cast("array<int>"), F.col("node"))
        )
    )
    states = merge_join(valid_queries, graph.vectors, "vector", "left")
    return materialize(
        states.select("query_id", "vector", *empty_beam, frontier.alias("next")),
        "beams",
    )


def _query_block(states: DataFrame, num_candidates: int) -> Column:
    return F.pmod(
        F.xxhash64("query_id"),
        F.lit(block_count(states.sparkSession, num_candidates * _SORTED_BYTES)),
    )


def _score_neighbours(
    graph: NeighbourGraph, states: DataFrame, num_candidates: int, beam: int
) -> DataFrame:
    """Expand the frontier and return the ``nodes`` that may enter the beam, with ``scores``, per query and shard."""
    num_shards = block_count(states.sparkSession, graph.size * graph.dimensions * 4)
    num_replicas = math.ceil(
        block_count(states.sparkSession, num_candidates * _LISTED_BYTES) / num_shards
    )

    def score_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
        nodes, scores = [], []
        if len(requests):
            vectors, (candidates, sizes) = to_matrix(
                shard.sort_by("node")["vector"]
            ), flatten_list_array(requests["nodes"])
            node_lists = np.split(candidates, sizes_to_offsets(sizes)[1:-1])
            for query, min_score, node_ids in zip(
                to_matrix(requests["query"]), requests["floor"].to_numpy(), node_lists
            ):
                node_scores = np.einsum(
                    "ij,j->i",
                    vectors.take(node_ids // num_shards, axis=0),
                    query,
                    dtype=np.float64,
                )
                top_indices = np.flatnonzero(node_scores >= min_score)
                top_indices = top_indices[
                    np.argsort(-node_scores[top_indices], kind="stable")[:beam]
                ]
                nodes.append(node_ids[top_indices])
                scores.append(node_scores[top_indices])
        columns = {
            "nodes": pa.array(nodes, pa.list_(pa.int32())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
        return pa.table({"query_id": requests["query_id"], **columns})

    def get_block_id(shard: Column, replica: Column) -> Column:
        return (shard * num_replicas + replica).cast("bigint")

    replicated = graph.vectors.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    requests = _group_candidates_by_shard(
        graph, states, _query_block(states, num_candidates), num_shards, beam
    )
    return cogroup_by_block(
        replicated.withColumn(
            "block", get_block_id(F.col("node") % num_shards, F.col("copy"))
        ),
        requests.withColumn(
            "block",
            get_block_id(
                F.col("shard"), F.pmod(F.hash("query_id"), F.lit(num_replicas))
            ),
        ),
    ).applyInArrow(score_shard, states.select("query_id", "nodes", "scores").schema)


def _group_candidates_by_shard(
    graph: NeighbourGraph, states: DataFrame, block: Column, num_shards: int, beam: int
) -> DataFrame:
    """Return the sorted candidate ``nodes`` not already in the beam, per query and ``shard``.

    ``floor`` is the minimum score needed to enter the beam.
    """

    def route_to_shards(queries: pa.Table, visits: pa.Table) -> pa.Table:
        def pack_sort_keys(
            query_indices: np.ndarray, node_lists: pa.ChunkedArray
        ) -> np.ndarray:
            nodes, sizes = flatten_list_array(node_lists)
            return (
                (
                    np.repeat(query_indices.astype(np.int64) * num_shards, sizes)
                    + nodes % num_shards
                )
                << 31
                | nodes
            ) << 1

        # The lowest bit marks a candidate, so it sorts after the same node in the beam.
        beam_keys = pack_sort_keys(np.arange(len(queries)), queries["nodes"])
        keys = np.concatenate(
            [
                beam_keys,
                pack_sort_keys(_get_query_indices(visits, queries), visits["members"])
                | 1,
            ]
        )
        keys.sort()
        keys = keys[(np.diff(keys >> 1, prepend=-1) != 0) & (keys & 1 == 1)] >> 1
        starts = np.flatnonzero(np.diff(keys >> 31, prepend=-1))
        query_indices, shard_ids = np.divmod(keys[starts] >> 31, num_shards)
        nodes = to_list_array(
            (keys & 0x7FFFFFFF).astype(np.int32), np.append(starts, len(keys))
        )
        requests = queries.select(["query_id", "query", "floor"]).take(query_indices)
        return requests.append_column("nodes", nodes).append_column(
            "shard", pa.array(shard_ids)
        )

    expanded = merge_join(
        states.select("query_id", F.explode("next").alias("node")),
        graph.links,
        "node",
        "left",
    )
    neighbours_and_self = F.array_append(
        F.coalesce("members", F.array()), F.col("node")
    ).alias("members")
    visits = expanded.select(
        block.alias("block"), F.col("query_id").alias("query_id"), neighbours_and_self
    )
    min_score = F.when(F.size("nodes") < beam, -math.inf).otherwise(
        F.array_min("scores")
    )
    queries = states.select(
        "query_id", F.col("vector").alias("query"), min_score.alias("floor"), "nodes"
    )
    schema = f"{queries.schema.toDDL()}, shard bigint"
    return cogroup_by_block(queries.withColumn("block", block), visits).applyInArrow(
        route_to_shards, schema
    )


def _advance_beams(
    states: DataFrame, scored: DataFrame, block: Column, beam: int
) -> DataFrame:
    """Merge the best ``scored`` candidates into each beam. The newly added nodes become the frontier, ``next``."""

    def merge_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_indices = _get_query_indices(candidates, queries)
        candidates = candidates.take(np.argsort(query_indices))
        (nodes, sizes), (scores, _) = flatten_list_array(
            candidates["nodes"]
        ), flatten_list_array(candidates["scores"])
        split_points = sizes_to_offsets(sizes)[
            sizes_to_offsets(np.bincount(query_indices, minlength=len(queries)))[1:-1]
        ]
        beams = []
        for beam_nodes, beam_scores, candidate_nodes, candidate_scores in zip(
            queries["nodes"],
            queries["scores"],
            np.split(nodes, split_points),
            np.split(scores, split_points),
        ):
            all_nodes = np.concatenate([beam_nodes.values.to_numpy(), candidate_nodes])
            all_scores = np.concatenate(
                [beam_scores.values.to_numpy(), candidate_scores]
            )
            top_k = np.lexsort((all_nodes, -all_scores))[:beam]
            beams.append(
                (
                    all_nodes[top_k],
                    all_scores[top_k],
                    all_nodes[top_k[top_k >= len(beam_nodes)]],
                )
            )
        columns = {
            name: pa.array(values)
            for name, values in zip(("nodes", "scores", "next"), zip(*beams))
        }
        return pa.table(
            {"query_id": queries["query_id"], "vector": queries["vector"], **columns}
        )

    grouped = cogroup_by_block(
        states.withColumn("block", block), scored.withColumn("block", block)
    )
    return grouped.applyInArrow(merge_candidates, states.schema)


def _get_query_indices(rows: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return the index of each row's ``query_id`` in ``queries``."""
    return pc.index_in(
        rows["query_id"], queries["query_id"].combine_chunks()
    ).to_numpy()


def _rank_results(graph: NeighbourGraph, states: DataFrame, count: int) -> DataFrame:
    """Expand the top nodes into ranked rows. Among duplicate vectors, only the smallest ids can be returned."""
    top_nodes = F.explode(F.slice("nodes", 1, 2 * (count + 1))).alias("node")
    products = F.zip_with(
        "query", "vector", lambda x, y: x.cast("double") * y.cast("double")
    )
    score = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    # Materialized so that Spark can split skewed partitions in the join below when many queries hit the same node.
    nodes = graph.vectors.join(
        collect_smallest(graph.rows, ["node"], "vec_id", count + 1, "ids"), "node"
    )
    candidates = (
        states.select("query_id", F.col("vector").alias("query"), top_nodes)
        .join(materialize(nodes, "nodes").hint("merge"), "node")
        .select("query_id", score.alias("score"), F.explode("ids").alias("vec_id"))
        .filter("vec_id != query_id")
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
