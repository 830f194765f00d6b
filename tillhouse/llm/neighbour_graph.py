"""Approximate k-nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour's neighbour is likely a neighbour. Each iteration joins every neighbourhood with
its members' vectors, generates a candidate edge from each member to the closest other member, and keeps each node's
top candidates. Initial edges come from cells of similar vectors, so few iterations are needed. Edges and vectors are
shuffled in packed batches, and each task holds a bounded number of them regardless of table size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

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
    row_slices,
)
from tillhouse.llm.cells import partition_into_cells, member_dtype
from tillhouse.llm.parcels import (
    PACKED_SCHEMA,
    as_records,
    block_count,
    cogroup_by_block,
    fits_in_block,
    pack,
    unpack,
)
from tillhouse.operators.joins import merge_join
from tillhouse.operators.running import with_running_totals
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

_EDGE = np.dtype(
    [
        ("node", np.int32),
        ("neighbour", np.int32),
        ("score", np.float32),
        ("held", np.bool_),
    ]
)
_VECTOR_REQUEST = np.dtype([("node", np.int32), ("for_block", np.int32)])
# Memory used per edge during sorting.
_EDGE_BYTES = 32
_MAX_QUANTIZED_VALUE = np.iinfo(np.int16).max


@dataclass(frozen=True)
class NeighbourGraph:
    """A materialized index of ``size`` distinct vectors with ``dimensions`` components each.

    ``vectors`` maps each ``node`` to its ``vector``, and ``rows`` maps each ``vec_id`` to its node. ``links`` lists
    the ``members`` of each node's neighbourhood: up to ``degree`` outgoing and ``degree`` incoming neighbours.
    """

    vectors: DataFrame
    rows: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    degree: int


def is_valid_vector(vector: Column) -> Column:
    """Check that all components of a vector are finite and at least one is non-zero."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda x: x != 0)


def build_graph(
    embeddings: DataFrame, degree: int = 48, convergence_threshold: float = 0.15
) -> NeighbourGraph:
    """Build a neighbour graph that indexes each ``embedding`` by its ``vec_id``.

    Iteration stops once the fraction of new edges is at most ``convergence_threshold``. Identical vectors share one
    node, so duplicates cannot fill a neighbourhood. Nodes are numbered from 0 in order of their smallest id. Rows
    are dropped if the id is null, the vector is invalid, or its length differs from the most common one.
    """
    valid = embeddings.select("vec_id", F.col("embedding").alias("vector")).filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    dimensions = valid.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    # Deduplicate by id, keeping the greatest vector when an id has several.
    valid = (
        valid.filter(F.size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    distinct_vectors = materialize(
        valid.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "different"
    )
    numbered = with_running_totals(distinct_vectors, ["vec_id"], {"nodes": F.lit(1)})
    vectors = materialize(
        numbered.select(
            (F.col("running_nodes") - 1).cast("int").alias("node"), "vector"
        ),
        "vectors",
    )
    rows = materialize(
        merge_join(valid, vectors, "vector").select("node", "vec_id"), "rows"
    )
    size = vectors.count()
    if size < 2:
        links = vectors.select("node", F.array().cast("array<int>").alias("members"))
        return NeighbourGraph(vectors, rows, links, size, dimensions, degree)

    num_blocks = block_count(vectors.sparkSession, size * 5 * degree * _EDGE_BYTES)
    edges = _select_best_edges(
        _generate_initial_candidates(vectors, size, dimensions, degree, num_blocks),
        degree,
    )
    while True:
        links = _build_neighbourhoods(edges, degree, num_blocks)
        update_rate = edges.agg(F.sum("renewed") / F.sum(F.size("neighbours"))).first()[
            0
        ]
        log.info("a share of %.3f of the edges is new", update_rate)
        graph = NeighbourGraph(vectors, rows, links, size, dimensions, degree)
        if update_rate <= convergence_threshold:
            return graph
        edges = _select_best_edges(
            _pack_current_edges(edges, num_blocks).union(
                _generate_candidates(graph, edges, num_blocks)
            ),
            degree,
        )


def _generate_initial_candidates(
    vectors: DataFrame, size: int, dimensions: int, degree: int, num_blocks: int
) -> DataFrame:
    """Generate edges to each node's ``degree`` nearest nodes in its home cell, and a quarter as many per other cell."""

    def generate_cell_edges(cell: pa.Table) -> pa.Table:
        members = unpack(cell, member_dtype(dimensions))
        members = members.take(np.argsort(members["node"]))
        nodes = members["node"].copy()
        points = _downcast_if_safe(members["vector"])
        candidates = []
        for is_home, max_neighbours in enumerate(((degree + 3) // 4, degree)):
            queries = np.flatnonzero(members["home"] == is_home)
            k = min(max_neighbours, len(nodes) - 1)
            for batch in row_slices(len(queries) if k else 0, len(nodes)):
                scores = points[queries[batch]] @ points.T
                scores[np.arange(len(scores)), queries[batch]] = -np.inf
                rows, cols = _top_k_per_row(scores, k)
                candidates.append(
                    as_records(
                        _EDGE,
                        nodes[queries[batch][rows]],
                        nodes[cols],
                        scores[rows, cols],
                        False,
                    )
                )
        return _pack_edges_by_block(_deserialize_edges(candidates), num_blocks)

    return (
        partition_into_cells(vectors, size, dimensions)
        .groupBy("block")
        .applyInArrow(generate_cell_edges, PACKED_SCHEMA)
    )


def _select_best_edges(candidates: DataFrame, degree: int) -> DataFrame:
    """Return each node's top ``degree`` ``neighbours``, their ``scores`` and the count of new edges (``renewed``)."""

    def select_top_k(packed: pa.Table) -> pa.Table:
        top_edges = _top_k_edges(unpack(packed, _EDGE), degree)
        bounds = _find_run_boundaries(top_edges["node"])
        list_columns = {
            f"{name}s": to_list_array(top_edges[name].copy(), bounds)
            for name in ("neighbour", "score")
        }
        new_edge_counts = np.add.reduceat(
            ~top_edges["held"], bounds[:-1], dtype=np.int32
        )
        return pa.table(
            {
                "node": top_edges["node"][bounds[:-1]],
                **list_columns,
                "renewed": new_edge_counts,
            }
        )

    schema = "node int, neighbours array<int>, scores array<float>, renewed int"
    return materialize(
        candidates.groupBy("block").applyInArrow(select_top_k, schema), "edges"
    )


def _pack_current_edges(
    edges: DataFrame, num_blocks: int, turned: int = 0
) -> DataFrame:
    """Pack the edges for shuffling. Each batch also emits its top ``turned`` incoming edges per node, reversed."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (neighbours, sizes), (scores, _) = flatten_list_array(
                batch["neighbours"]
            ), flatten_list_array(batch["scores"])
            nodes = np.repeat(batch["node"].to_numpy(), sizes)
            yield from _pack_edges_by_block(
                as_records(_EDGE, nodes, neighbours, scores, True), num_blocks
            ).to_batches()
            if turned:
                incoming = _top_k_edges(
                    as_records(_EDGE, neighbours, nodes, scores, False), turned
                )
                yield from _pack_edges_by_block(incoming, num_blocks).to_batches()

    return edges.mapInArrow(pack_batches, PACKED_SCHEMA)


def _build_neighbourhoods(edges: DataFrame, degree: int, num_blocks: int) -> DataFrame:
    """Return each node's neighbourhood ``members``: its outgoing neighbours and its top ``degree`` incoming ones."""

    def collect_members(packed: pa.Table) -> pa.Table:
        records = unpack(packed, _EDGE)
        records = _deserialize_edges(
            [
                records.compress(records["held"]),
                _top_k_edges(records.compress(~records["held"]), degree),
            ]
        )
        pairs = np.sort(_encode_pairs(records["node"], records["neighbour"]))
        pairs = pairs[_find_run_boundaries(pairs)[:-1]]
        nodes = (pairs >> 32).astype(np.int32)
        bounds = _find_run_boundaries(nodes)
        return pa.table(
            {
                "node": nodes[bounds[:-1]],
                "members": to_list_array(pairs.astype(np.int32), bounds),
            }
        )

    links = (
        _pack_current_edges(edges, num_blocks, turned=degree)
        .groupBy("block")
        .applyInArrow(collect_members, "node int, members array<int>")
    )
    return materialize(links, "neighbourhoods")


def _generate_candidates(
    graph: NeighbourGraph, edges: DataFrame, num_edge_blocks: int
) -> DataFrame:
    """Generate an edge from each neighbourhood member to the closest other member, if it outscores its worst edge.

    Each block of neighbourhoods fetches the vectors it needs only once, quantized to 16 bits per component.
    """
    dtype = np.dtype(
        [
            ("node", "i4"),
            ("floor", "f4"),
            ("unit", "f4"),
            ("codes", "i2", (graph.dimensions,)),
        ]
    )
    member_bytes = _EDGE_BYTES + (
        0 if fits_in_block(graph.size * dtype.itemsize) else dtype.itemsize
    )
    num_blocks = block_count(
        edges.sparkSession, graph.size * 2 * graph.degree * member_bytes
    )
    degree = graph.degree

    def request_vectors(neighbourhoods: pa.Table) -> pa.Table:
        node_ids = pc.unique(pc.list_flatten(neighbourhoods["members"])).to_numpy()
        return pack(
            as_records(_VECTOR_REQUEST, node_ids, neighbourhoods["block"][0].as_py()),
            node_ids % num_blocks,
        )

    def fetch_vectors(vectors: pa.Table, packed: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("node")
        requests = unpack(packed, _VECTOR_REQUEST)
        points = to_matrix(vectors["vector"]).astype(np.float64)
        scales = np.abs(points).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(points / scales[:, None])
        quantized = as_records(
            dtype,
            vectors["node"].to_numpy(),
            vectors["floor"].to_numpy(),
            scales,
            codes,
        )
        return pack(
            quantized.take(requests["node"] // num_blocks), requests["for_block"]
        )

    def run_local_join(neighbourhoods: pa.Table, packed: pa.Table) -> pa.Table:
        fetched, (members, sizes) = unpack(packed, dtype), flatten_list_array(
            neighbourhoods["members"]
        )
        nodes = fetched["node"].copy()
        min_scores = fetched["floor"].copy()
        points = _downcast_if_safe(fetched["codes"] * fetched["unit"][:, None])
        members = pc.index_in(members, pa.array(nodes)).to_numpy()
        starts = sizes_to_offsets(sizes)[:-1]
        candidates = []
        for size in np.unique(sizes[sizes > 1]):
            size_group = members[starts[sizes == size][:, None] + np.arange(size)]
            for batch in (
                size_group[rows]
                for rows in row_slices(len(size_group), size * (size + points.shape[1]))
            ):
                batch_points = points.take(batch, axis=0)
                scores = batch_points @ batch_points.transpose(0, 2, 1)
                scores[:, np.arange(size), np.arange(size)] = -np.inf
                best_indices = scores.argmax(axis=2)
                best_scores = np.take_along_axis(
                    scores, best_indices[:, :, None], axis=2
                )[:, :, 0]
                closest = np.take_along_axis(batch, best_indices, axis=1)
                improved = best_scores > min_scores[batch]
                candidates.append(
                    as_records(
                        _EDGE,
                        nodes[batch[improved]],
                        nodes[closest[improved]],
                        best_scores[improved],
                        False,
                    )
                )
        return _pack_edges_by_block(
            _top_k_edges(_deserialize_edges(candidates), degree), num_edge_blocks
        )

    block = F.col("node") % num_blocks
    min_score = F.when(F.size("scores") == degree, F.array_min("scores")).alias("floor")
    vectors = merge_join(
        graph.vectors, edges.select("node", min_score), "node", "left"
    ).fillna({"floor": -math.inf})
    requests = (
        graph.links.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(request_vectors, PACKED_SCHEMA)
    )
    fetched = cogroup_by_block(
        vectors.withColumn("block", block), requests
    ).applyInArrow(fetch_vectors, PACKED_SCHEMA)
    return cogroup_by_block(
        graph.links.withColumn("block", block), fetched
    ).applyInArrow(run_local_join, PACKED_SCHEMA)


def _downcast_if_safe(points: np.ndarray) -> np.ndarray:
    """Cast ``points`` to float32, or to float64 if their products could overflow float32."""
    return np.ascontiguousarray(
        points, np.float32 if max(points.max(), -points.min()) < 1e15 else np.float64
    )


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores. Ties go to the earlier column."""
    num_rows, num_cols = scores.shape
    # The maxima of disjoint column groups give a lower bound that prunes nearly all scores without sorting them.
    num_groups = min(num_cols, max(128, 4 * k))
    maxima = (
        scores[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    indices = np.flatnonzero(scores >= np.partition(maxima, -k, axis=1)[:, [-k]])
    return np.divmod(
        indices[_top_k_per_group(indices // num_cols, scores.ravel()[indices], k)],
        num_cols,
    )


def _top_k_edges(edges: np.ndarray, degree: int) -> np.ndarray:
    """Return each node's top ``degree`` distinct edges, ordered by node and score. Ties go to the smaller neighbour."""
    pairs = _encode_pairs(edges["node"], edges["neighbour"])
    order = np.argsort(pairs)
    edges = edges.take(order)
    starts = _find_run_boundaries(pairs[order])[:-1]
    merged = edges.take(starts)
    for name in ("score", "held"):
        merged[name] = np.maximum.reduceat(edges[name], starts)
    return merged.take(_top_k_per_group(merged["node"], merged["score"], degree))


def _top_k_per_group(group_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, highest first. ``group_ids`` must be sorted ascending."""
    bits = scores.astype(np.float32).view(np.uint32)
    descending_keys = np.where(bits >> 31, bits, bits ^ np.uint32(0x7FFFFFFF))
    in_top_k = np.ones(len(group_ids), bool)
    in_top_k[k:] = group_ids[k:] != group_ids[:-k]
    return np.argsort(_encode_pairs(group_ids, descending_keys), kind="stable")[
        in_top_k
    ]


def _encode_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative ``values``, followed by the end of the last run."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def _deserialize_edges(edges: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(edges), _EDGE)


def _pack_edges_by_block(edges: np.ndarray, num_blocks: int) -> pa.Table:
    return pack(edges, edges["node"] % num_blocks)
