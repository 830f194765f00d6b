"""Value counts, deduplication and top-N selection per group.

Spark turns an upper bound on ``row_number`` into a limit that every task applies before the shuffle, so
even a group with a third of all rows shuffles only a few rows per task.
"""

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.tables import create_dataframe

_COLUMN_INDEX = "_place"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; later columns break ties."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, _COLUMN_INDEX
    ).drop(_COLUMN_INDEX)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key``, assuming that rows with the same key are exact duplicates."""
    return top_per_group(df, [key], [key], 1, _COLUMN_INDEX).drop(_COLUMN_INDEX)


def collect_smallest(
    df: DataFrame, keys: Sequence[str], column: str, limit: int, output_col: str
) -> DataFrame:
    """Collect each group's ``limit`` smallest values of ``column`` into the ascending array ``output_col``.

    Slicing a collected list would first hold the whole group in memory; this never holds more than
    ``limit`` values.
    """
    values = df.select(*keys, column).filter(F.col(column).isNotNull())
    smallest = top_per_group(values, keys, [column], limit, _COLUMN_INDEX)
    return smallest.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(output_col)
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for all ``columns`` in one pass.

    Each result row has a ``column_name`` and either one value's count in ``value_rows`` or a null count in
    ``null_rows``. Every column has at least one ``null_rows`` row, even if the table is empty.
    """
    values = _unpivot_by_type(df.select(*columns))
    counts = values.groupBy(*values.columns).agg(F.count("*").alias("_rows"))
    is_null = reduce(
        operator.and_,
        [F.col(name).isNull() for name in values.columns if name != _COLUMN_INDEX],
    )
    defaults = create_dataframe(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, null_rows bigint",
    )
    return counts.select(
        F.lit(list(columns))[F.col(_COLUMN_INDEX)].alias("column_name"),
        F.when(~is_null, F.col("_rows")).alias("value_rows"),
        F.when(is_null, F.col("_rows")).alias("null_rows"),
    ).unionByName(defaults, allowMissingColumns=True)


def _unpivot_by_type(df: DataFrame) -> DataFrame:
    """Unpivot ``df`` to one row per value, with the source column index and one value field per data type.

    Null fields still use memory, so columns of the same type share one. Nothing is cast, so comparisons are unchanged.
    """
    exprs_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        exprs_by_type[field.dataType].append(
            F.when(F.col(_COLUMN_INDEX) == index, df[index])
        )
    values = [
        F.coalesce(*exprs).alias(f"_value_{i}")
        for i, exprs in enumerate(exprs_by_type.values())
    ]
    indices = F.sequence(F.lit(0), F.lit(len(df.columns) - 1))
    return df.withColumn(_COLUMN_INDEX, F.explode(indices)).select(
        _COLUMN_INDEX, *values
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)
