"""Pack small records into binary batches for shuffling, as Spark's per-row overhead far exceeds their payload cost."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession

from tillhouse.session import core_count
from tillhouse.sources.files import MIB

PACKED_SCHEMA = "block int, records binary"

_BLOCK_BYTES = 32 * MIB
_PACKED_BATCH_BYTES = MIB // 4


def block_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of blocks to split ``total_bytes`` into so that each fits in a task and no core is idle."""
    return max(core_count(spark), math.ceil(total_bytes / _BLOCK_BYTES))


def fits_in_block(total_bytes: int) -> bool:
    """Return whether ``total_bytes`` fits within a single task's block size."""
    return total_bytes <= _BLOCK_BYTES


def cogroup_by_block(left: DataFrame, right: DataFrame) -> PandasCogroupedOps:
    """Cogroup two DataFrames on their ``block`` column."""
    return left.groupBy("block").cogroup(
        right.withColumnRenamed("block", "for_block").groupBy("for_block")
    )


def as_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields`` given in ``dtype`` order. Any field but the first may be a scalar."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack(records: np.ndarray, block_ids: np.ndarray) -> pa.Table:
    """Serialize ``records`` into a ``PACKED_SCHEMA`` table, batched by their destination in ``block_ids``."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    block_ids = block_ids[order]
    is_batch_start = np.diff(block_ids, prepend=-1) != 0
    is_batch_start[:: max(1, _PACKED_BATCH_BYTES // records.itemsize)] = True
    offsets = pa.array(
        np.append(np.flatnonzero(is_batch_start), len(block_ids)) * records.itemsize,
        pa.int32(),
    )
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.table(
        {"block": pa.array(block_ids[is_batch_start], pa.int32()), "records": payloads}
    )


def unpack(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all batches in ``packed`` into a single structured array."""
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in packed["records"]), dtype
    )
