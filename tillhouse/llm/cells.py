"""Partition vectors into overlapping cells by cosine similarity to initialize a nearest-neighbour graph.

Cell pivots are a deterministic sample of at most 8 MiB of vectors. Each vector is assigned to the cells of its
nearest pivots, plus one fallback cell chosen independently of similarity, so that no vector is isolated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_list_array, to_matrix, row_slices
from tillhouse.llm.parcels import PACKED_SCHEMA, as_records, block_count, pack
from tillhouse.sources.files import MIB
from tillhouse.workspace import materialize

_PIVOT_BYTES = 8 * MIB
_SMALLEST_CELL, _LARGEST_CELL = 256, 4096
_MAX_CELLS_PER_VECTOR = 16


def member_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a cell member. ``home`` flags the cell of its nearest pivot."""
    return np.dtype(
        [("node", np.int32), ("home", np.int32), ("vector", np.float32, (dimensions,))]
    )


def partition_into_cells(
    vectors_df: DataFrame, num_vectors: int, dimensions: int
) -> DataFrame:
    """Return packed member records with one ``block`` per cell. Oversized cells are split by salting."""
    spark = vectors_df.sparkSession
    dtype = member_dtype(dimensions)
    cell_size = min(max(num_vectors // 64, _SMALLEST_CELL), _LARGEST_CELL)
    cells_per_vector = min(
        max(num_vectors // (4 * cell_size), 1), _MAX_CELLS_PER_VECTOR
    )
    num_pivots = max(
        cells_per_vector,
        min(
            num_vectors * cells_per_vector // cell_size, _PIVOT_BYTES // dtype.itemsize
        ),
    )
    repartitioned_df = vectors_df.repartition(
        block_count(spark, num_vectors * cells_per_vector * dtype.itemsize), "node"
    )
    nearest_df = _with_nearest_pivots(
        repartitioned_df,
        _sample_unit_vectors(vectors_df, num_vectors, num_pivots),
        cells_per_vector,
    )
    fallback_cell = num_pivots + F.col("node") % max(1, num_vectors // _SMALLEST_CELL)
    assigned_df = materialize(
        nearest_df.withColumn("cells", F.array_append("cells", fallback_cell)), "cells"
    )

    counts_df = (
        assigned_df.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    )
    oversized_cells = counts_df.filter(F.col("count") > 2 * cell_size).toArrow()
    num_splits = np.ones(num_pivots + 1, np.int64)
    num_splits[oversized_cells["cell"].to_numpy()] = (
        oversized_cells["count"].to_numpy() // cell_size
    )
    block_offsets = np.cumsum(num_splits - 1) - (num_splits - 1)

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(len(batch), cells_per_vector * dimensions // 4):
                cells, salts, vectors = (
                    to_matrix(batch[name][row_slice])
                    for name in ("cells", "draws", "vector")
                )
                pivot_ids = np.minimum(cells, num_pivots)
                row_indices, ranks = np.indices(cells.shape).reshape(2, -1)
                members = as_records(
                    dtype,
                    batch["node"][row_slice].to_numpy()[row_indices],
                    ranks == 0,
                    vectors[row_indices],
                )
                yield from pack(
                    members,
                    (
                        cells + block_offsets[pivot_ids] + salts % num_splits[pivot_ids]
                    ).ravel(),
                ).to_batches()

    salts = F.transform("cells", lambda cell: F.xxhash64("node", cell))
    return assigned_df.withColumn("draws", salts).mapInArrow(
        pack_members, PACKED_SCHEMA
    )


def _sample_unit_vectors(
    vectors_df: DataFrame, num_vectors: int, sample_size: int
) -> np.ndarray:
    stride = num_vectors // sample_size
    sample = vectors_df.filter(
        (F.col("node") % stride == 0) & (F.col("node") < stride * sample_size)
    ).toArrow()
    return _l2_normalize(to_matrix(sample.sort_by("node")["vector"]))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    ).astype(np.float32)


def _with_nearest_pivots(
    vectors_df: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    """Add a ``cells`` column with the indices of the ``k`` nearest ``pivots``, nearest first."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(len(batch), len(pivots)):
                scores = _l2_normalize(to_matrix(batch["vector"][row_slice])) @ pivots.T
                top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
                top_k = np.take_along_axis(
                    top_k,
                    np.argsort(-np.take_along_axis(scores, top_k, axis=1)),
                    axis=1,
                )
                cells = to_list_array(
                    top_k.ravel().astype(np.int32), np.arange(len(top_k) + 1) * k
                )
                yield batch[row_slice].append_column("cells", cells)

    return vectors_df.mapInArrow(
        assign_cells, f"{vectors_df.schema.toDDL()}, cells array<int>"
    )
