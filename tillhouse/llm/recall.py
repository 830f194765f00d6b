"""Measure graph search recall and increase the beam width until a target recall is met.

At a fixed beam width, recall drops as the table grows, and drops faster for vectors with less structure.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_matrix
from tillhouse.llm.graph_search import (
    DEFAULT_BEAM_WIDTH,
    search_graph,
    filter_valid_queries,
)
from tillhouse.llm.neighbour_graph import NeighbourGraph
from tillhouse.operators.grouping import top_per_group
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)


class RecallError(ValueError):
    """Raised when the target recall is not reached within the maximum beam width."""


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 20,
    least_recall: float = 0.92,
    beam: int = DEFAULT_BEAM_WIDTH,
    widest_beam: int = 64 * DEFAULT_BEAM_WIDTH,
    sample_queries: int = 200,
) -> DataFrame:
    """Run ``search_graph``, doubling ``beam`` until ``measure_recall`` reaches ``least_recall``.

    Returns the results of the final search; the earlier attempts roughly double the total cost. Raises
    ``RecallError`` if the beam would exceed ``widest_beam``, in which case rebuild the graph with a higher degree.
    """
    while True:
        results_df = materialize(
            search_graph(graph, queries, count, beam), "neighbours"
        )
        recall = measure_recall(graph, queries, results_df, count, sample_queries)
        log.info("a beam of %d has a recall of %s", beam, recall)
        if recall is None or recall >= least_recall:
            return results_df
        if 2 * beam > widest_beam:
            raise RecallError(
                f"recall is {recall:.3f} at degree {graph.degree} and beam {beam}, not {least_recall}"
            )
        beam *= 2


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results_df: DataFrame,
    count: int = 20,
    sample_queries: int = 200,
) -> float | None:
    """Return recall@k of ``results_df`` for k = ``count``, or None if no query has any true neighbours.

    Ground truth comes from a single brute-force scan for a deterministic sample of at most ``sample_queries``.
    """
    sample = (
        filter_valid_queries(graph, queries)
        .orderBy(F.xxhash64("query_id"))
        .limit(sample_queries)
        .toArrow()
    )
    if not len(sample):
        return None
    query_ids = sample["query_id"].to_numpy().astype(np.int64)
    query_vectors = to_matrix(sample["vector"]).astype(np.float64)

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            scores = np.einsum(
                "qd,rd->qr",
                query_vectors,
                to_matrix(batch["vector"]).astype(np.float64),
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : count + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, top_indices.shape[1]),
                    "vec_id": batch["vec_id"]
                    .take(top_indices.ravel())
                    .cast(pa.int64()),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    scored_df = graph.rows.join(graph.vectors, "node").mapInArrow(
        find_top_k, "query_id bigint, vec_id bigint, score double"
    )
    exact_df = top_per_group(
        scored_df.filter("vec_id != query_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        count,
        "rank",
    )
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(F.avg(F.zeroifnull("hit"))).first()[0]
