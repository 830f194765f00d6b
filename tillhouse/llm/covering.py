"""Link all fingerprints within a small Hamming distance using covering locality-sensitive hashing (LSH).

Assign each bit position a non-zero vector of radius + 1 bits. For every such vector v, build a hash table
keyed only on the positions whose vector has an odd dot product with v. For any ``radius`` vectors, some v has
an even dot product with all of them, so the two fingerprints collide in that table. There are therefore no
false negatives. See Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.simhash import BITS
from tillhouse.operators.joins import merge_join

DEFAULT_BUCKET_SIZE = 2048
MAX_RADIUS = 7


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return bitmasks such that any ``radius`` bits outside ``fixed_mask`` are all excluded by at least one mask."""
    num_vectors = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    return [
        fixed_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (i % num_vectors + 1 & table).bit_count() % 2
        )
        for table in range(1, num_vectors + 1)
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components of ``fingerprint`` values at Hamming ``radius``.

    Each bucket emits fewer edges than it has members, rather than all pairs. Buckets larger than ``bucket_size``
    are rehashed on the bits that their table ignores. At a radius of 4, this leaves at most 17 free bits, so a
    bucket holds at most 131,072 distinct fingerprints regardless of data skew.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be 0 to {MAX_RADIUS} bits, not {radius}")
    masks = covering_masks(radius)
    refined_masks = F.array(
        *[_mask_array_literal(covering_masks(radius, mask)) for mask in masks]
    )
    bucket_key = F.xxhash64(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("bucket")

    distinct_df = fingerprints_df.select("fingerprint").distinct()
    entries_df = distinct_df.select(
        "*", F.posexplode(_mask_array_literal(masks)).alias("table", "mask")
    ).select("fingerprint", "table", bucket_key)
    # Force a sort-merge join: the optimizer ignores the fan-out from exploding masks and would broadcast all entries.
    collisions_df = merge_join(
        entries_df, entries_df.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    final_masks = F.when(
        F.col("count") > bucket_size, refined_masks[F.col("table")]
    ).otherwise(F.array(_mask_array_literal(masks)[F.col("table")]))
    buckets_df = (
        collisions_df.select("fingerprint", F.explode(final_masks).alias("mask"))
        .groupBy(bucket_key)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            edges = _build_spanning_forest(
                members.flatten().to_numpy(), members.value_lengths().to_numpy(), radius
            )
            yield pa.record_batch(edges, names=["a", "b"])

    return buckets_df.select("members").mapInArrow(build_edges, "a bigint, b bigint")


def _mask_array_literal(masks: list[int]) -> Column:
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")


def _build_spanning_forest(
    members: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Compare members pairwise in each consecutive bucket; return an edge from each linked node to its component root."""
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices = np.arange(len(members))
    for offset in range(1, bucket_sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[roots[non_roots]]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
