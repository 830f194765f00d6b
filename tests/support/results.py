"""Helpers for inspecting and comparing job results and output files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tillhouse import schemas


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.BY_TABLE:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_same_rows(result, rows)


def assert_same_rows(
    result: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[column] for row in df.collect()]


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts the rows evaluated so far."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def read_parquet_column(path: Path, column: str) -> list:
    """Read one column of a Parquet file, preserving the stored row order."""
    return pq.ParquetFile(path).read([column])[column].to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
