"""Readers for the data lake's Parquet tables, each stored in a data folder as a ``<name>.parquet`` file or folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.files import join_path


@dataclass(frozen=True)
class StarSchema:
    """The order fact table and its two dimensions."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a table with its declared schema, without triggering a Spark job."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order fact table, which has one row for each time an order was received."""
    return read_table(spark, data_dir, "orders_raw")


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the orders, customers and products tables."""
    return StarSchema(
        orders=read_orders(spark, data_dir),
        customers=read_table(spark, data_dir, "customers_raw"),
        products=read_table(spark, data_dir, "products_raw"),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    The rows are passed as an Arrow table, so Spark knows its size and needs no Python worker to scan it.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
