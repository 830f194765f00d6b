"""Z-order: a single sort key that preserves data locality across two columns.

Each column is bucketed into 1,024 cells with equal distinct value counts, so neither sparse ids nor
skewed values distort the grid. The bits of a row's two cell indices are then interleaved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from tillhouse.operators.grouping import union_all
from tillhouse.operators.running import with_running_totals

CELL_BITS = 10
CELLS = 2**CELL_BITS

_CELL_COLUMN = "_cell"


@dataclass(frozen=True)
class ZOrderGrid:
    """The lower bounds of each column's cells, and the row count of the source table."""

    starts: list[list[int]]
    row_count: int


def with_z_value(
    df: DataFrame,
    columns: Sequence[str],
    output_col: str = "z_value",
    grid: ZOrderGrid | None = None,
) -> DataFrame:
    """Add the z-value of the integer or date ``columns``; the first column supplies the least significant bit.

    Nulls map to the last cell. Cells are assigned by binary search over the boundaries, which needs no
    join or shuffle. Pass the result of ``compute_cell_boundaries`` as ``grid`` to avoid recomputing it.
    """
    boundaries = (grid or compute_cell_boundaries(df, columns)).starts
    result = df.withColumn(output_col, F.lit(0).cast("bigint"))
    for axis, column in enumerate(columns):
        result = _with_cell_index(result, _as_number(df, column), boundaries[axis])
        spread_bits = sum(
            F.shiftleft(
                F.getbit(_CELL_COLUMN, F.lit(bit)).cast("bigint"),
                bit * len(columns) + axis,
            )
            for bit in range(CELL_BITS)
        )
        result = result.withColumn(output_col, F.col(output_col) + spread_bits)
    return result.drop(_CELL_COLUMN)


def compute_cell_boundaries(df: DataFrame, columns: Sequence[str]) -> ZOrderGrid:
    """Compute the lower bound of each cell, giving at most 1,024 boundaries per column.

    Given d distinct values, the value with zero-based rank s falls in cell ``1024 * s // d``. A single scan
    of ``df`` computes the distinct values of all columns and the row count.
    """
    value_cols = [f"value_{axis}" for axis in range(len(columns))]
    numeric_df = df.select(*[_as_number(df, column) for column in columns]).toDF(
        *value_cols
    )
    counts_df = numeric_df.groupingSets(
        [[name] for name in value_cols], *value_cols
    ).agg(
        *[
            F.when(F.grouping(name) == 0, F.count("*")).alias(f"{name}_rows")
            for name in value_cols
        ]
    )
    values_df = union_all(
        counts_df.select(F.lit(axis), name, f"{name}_rows")
        .toDF("axis", "value", "rows")
        .dropna(subset="rows")
        for axis, name in enumerate(value_cols)
    )
    is_null = F.col("value").isNull()
    totals = {"values": (~is_null).cast("int"), "rows": F.col("rows")}
    ranked_df = with_running_totals(values_df, ["value"], totals, within=["axis"])

    def rank_to_cell(rank: Column) -> Column:
        return F.when(
            rank >= 0, F.floor(CELLS * rank / F.col("total_values"))
        ).otherwise(-1)

    num_new_cells = rank_to_cell(F.col("running_values") - 1) - rank_to_cell(
        F.col("running_values") - 2
    )
    # Null is never a boundary, but its row is kept to provide the row count when all values are null.
    boundary_rows = (
        ranked_df.filter((num_new_cells > 0) | is_null)
        .select("axis", "value", num_new_cells, "total_rows")
        .collect()
    )
    boundaries = [[] for _ in columns]
    for axis, value, num_cells, _ in boundary_rows:
        boundaries[axis] += [value] * num_cells
    return ZOrderGrid(
        [sorted(bounds) for bounds in boundaries],
        boundary_rows[0].total_rows if boundary_rows else 0,
    )


def _with_cell_index(
    df: DataFrame, value: Column, lower_bounds: Sequence[int]
) -> DataFrame:
    """Add the cell index by binary search over ``lower_bounds``, one step per index bit."""
    # A NumPy array becomes a single literal in the query plan; a list would add about a thousand nodes.
    boundaries = F.lit(np.array(lower_bounds or [0], dtype=np.int64))
    cell = F.col(_CELL_COLUMN)
    df = df.withColumn(_CELL_COLUMN, F.lit(0))
    for bit in reversed(range(CELL_BITS)):
        candidate = cell + 2**bit
        should_advance = value.isNull() | (value >= F.get(boundaries, candidate))
        df = df.withColumn(
            _CELL_COLUMN, F.when(should_advance, candidate).otherwise(cell)
        )
    return df


def _as_number(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("bigint")
    if isinstance(data_type, IntegralType):
        return F.col(column).cast("bigint")
    raise TypeError(
        f"z-order needs integers or dates, but {column} is {data_type.simpleString()}"
    )
