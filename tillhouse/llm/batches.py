"""Utilities for applying NumPy functions to a DataFrame's text column in batches of about 1 MiB."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Value = TypeVar("Value")

_SLICE_BYTES = 1 << 20
_VALUES_PER_SLICE = 1 << 19


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    output_ddl: str,
    column: str = "text",
) -> DataFrame:
    """Replace the string ``column`` with the columns declared in ``output_ddl``.

    ``func`` receives one or more complete texts as valid UTF-8, with nulls replaced by empty bytes. It returns
    one value per text for each output column. The texts are not serialized back from the Python worker.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    output_fields = StructType.fromDDL(output_ddl).fields
    schema = StructType(passthrough_fields + output_fields)
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _slices(batch, column):
                texts = (
                    sub_batch[column]
                    .cast(pa.large_binary())
                    .fill_null(b"")
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(func(texts), arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [sub_batch[field.name] for field in passthrough_fields] + arrays,
                    names=schema.names,
                )

    return df.withColumn(column, F.make_valid_utf8(column)).mapInArrow(
        process_batches, schema
    )


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts, len(sizes)]):
        yield batch.slice(start, end - start)


def broadcast_with_code(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object from this package with its class definition. Python workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_slices(num_rows: int, width: int) -> list[slice]:
    """Split ``num_rows`` rows of ``width`` values each into slices that fit in the CPU cache."""
    step = max(1, _VALUES_PER_SLICE // max(1, width))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return (
        pc.list_flatten(list_array).to_numpy(),
        pc.list_value_length(list_array).to_numpy(),
    )
