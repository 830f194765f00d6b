"""Running totals and row numbers over groups of any size.

A window function processes a whole group, or a whole table, in one task. Here rows are range-partitioned into
evenly sized blocks; each block is summed independently and then offset by the totals of the preceding blocks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import HotKeys
from tillhouse.session import core_count, shuffle_partitions
from tillhouse.workspace import materialize

_BLOCK = "_block"
_GROUP_HASH = "_group_hash"
_ROWS_PER_TASK = 200_000


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each expression in ``values``, which must be non-null.

    The running total covers the current and preceding rows by ``order_by``; the total covers the whole
    ``within`` group. The running total of ``lit(1)`` is the row number.
    """
    block_id = F.struct(
        F.struct(F.lit(0), *within).alias("group"),
        F.spark_partition_id().alias("number"),
    )
    # Range boundaries come from a sample, so materialize the blocks before reading them twice.
    blocks = materialize(
        rows.repartitionByRange(*within, *order_by).withColumn(_BLOCK, block_id),
        "blocks",
    )
    partitioned = blocks
    num_tasks = math.ceil(blocks.count() / _ROWS_PER_TASK)
    if num_tasks > min(
        core_count(rows.sparkSession), shuffle_partitions(rows.sparkSession)
    ):
        # Spark sizes tasks by compressed bytes, but a sort can need 30 times that, so partition by row count.
        blocks = materialize(
            blocks.repartitionByRange(num_tasks, *within, *order_by).withColumn(
                _BLOCK, block_id
            ),
            "blocks",
        )
        partitioned = blocks.repartition(num_tasks, _BLOCK)

    group_window = Window.partitionBy(f"{_BLOCK}.group")
    preceding_blocks = group_window.orderBy(f"{_BLOCK}.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = blocks.groupBy(_BLOCK).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = block_totals.select(
        _BLOCK,
        *[
            F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"running_{name}")
            for name in values
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in values],
    )

    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return partitioned.join(offsets, _BLOCK).withColumns(running_totals).drop(_BLOCK)


def collect_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    chunk_size: int,
    output_col: str,
    *,
    total: str,
) -> DataFrame:
    """Collect each group's ``column`` values, in ascending order, into ``output_col`` arrays of ``chunk_size``.

    Only the last chunk covers fewer rows. ``chunk_no`` numbers a group's chunks from 1, and each carries the group's
    sum of the ``total`` column. Unlike with ``collect_list``, a group can span any number of tasks, even if all its
    values are equal.

    ``rows`` is computed once. Only hot groups are split into blocks; all others need a single shuffle.
    """
    if chunk_size < 1:
        raise ValueError(f"a chunk holds at least 1 value, not {chunk_size}")
    materialized = materialize(
        rows.select(*keys, column, total, F.spark_partition_id().alias("_origin")),
        "values",
    )
    num_tasks = max(
        core_count(rows.sparkSession), math.ceil(materialized.count() / _ROWS_PER_TASK)
    )
    hashed = materialized.withColumn(_GROUP_HASH, F.xxhash64(F.lit(0), *keys))
    hot_keys = HotKeys.sample(hashed, _GROUP_HASH, num_tasks)
    hot_df = hot_keys.hot_rows(hashed).drop(_GROUP_HASH)
    other_df = hot_keys.other_rows(hashed).repartition(num_tasks, *keys)
    return _chunk_by_row_number(
        hot_df, keys, column, chunk_size, output_col, total
    ).unionByName(
        _chunk_by_array_slice(other_df, keys, column, chunk_size, output_col, total)
    )


def _chunk_by_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    chunk_size: int,
    output_col: str,
    total: str,
) -> DataFrame:
    """Chunk groups of any size by numbering their rows in blocks and grouping by chunk number."""
    values = {
        "rows": F.lit(1),
        "known": F.col(total).isNotNull().cast("int"),
        "sum": F.zeroifnull(total),
    }
    numbered = with_running_totals(rows, [column, "_origin"], values, within=keys)
    return numbered.groupBy(
        *keys, F.expr(f"(running_rows - 1) div {chunk_size:d} + 1").alias("chunk_no")
    ).agg(
        F.max(F.when(F.col("total_known") > 0, F.col("total_sum"))).alias(total),
        F.sort_array(F.collect_list(column)).alias(output_col),
    )


def _chunk_by_array_slice(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    chunk_size: int,
    output_col: str,
    total: str,
) -> DataFrame:
    """Chunk small groups by collecting each into one array and slicing it. Matches ``_chunk_by_row_number``."""
    grouped = rows.groupBy(*keys).agg(
        F.sum(total).alias(total),
        F.count("*").alias("_rows"),
        F.sort_array(F.collect_list(column)).alias("_list"),
    )
    # Nulls occupy the first positions in their group, but collect_list drops them.
    null_count = F.col("_rows") - F.size("_list")

    def get_offset(index: Column) -> Column:
        return F.greatest(
            F.least(index * chunk_size, F.col("_rows")) - null_count, F.lit(0)
        ).cast("int")

    def slice_chunk(index: Column) -> Column:
        return F.slice(
            "_list", get_offset(index) + 1, get_offset(index + 1) - get_offset(index)
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.expr(f"(_rows - 1) div {chunk_size:d}")), slice_chunk
    )
    exploded = grouped.filter("_rows > 0").select(
        *keys, total, F.posexplode(chunks).alias("_place", output_col)
    )
    return exploded.select(
        *keys, (F.col("_place").cast("bigint") + 1).alias("chunk_no"), total, output_col
    )
