"""Readers for the raw zone, which stores the three star schema tables as CSV folders under a base path."""

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.sources.csv import read_csv, read_csv_inferred
from tillhouse.sources.files import join_path
from tillhouse.sources.tables import StarSchema

ORDERS_FOLDER = "orders_csv"
CUSTOMERS_FOLDER = "customers_csv"
PRODUCTS_FOLDER = "products_csv"


def get_raw_folder_path(base_path: str, name: str) -> str:
    """Return the path of the raw zone folder ``name``."""
    return join_path(base_path, "raw", name)


def read_raw_zone(spark: SparkSession, base_path: str) -> StarSchema:
    """Read the raw tables with their declared schemas. A malformed row fails the job that reads it."""
    return StarSchema(
        orders=read_csv(
            spark, get_raw_folder_path(base_path, ORDERS_FOLDER), schemas.ORDERS
        ),
        customers=read_csv(
            spark, get_raw_folder_path(base_path, CUSTOMERS_FOLDER), schemas.CUSTOMERS
        ),
        products=read_csv(
            spark, get_raw_folder_path(base_path, PRODUCTS_FOLDER), schemas.PRODUCTS
        ),
    )


def read_raw_zone_inferred(spark: SparkSession, base_path: str) -> StarSchema:
    """Read the raw tables with schema inference, which takes an extra pass over each."""
    return StarSchema(
        orders=read_csv_inferred(spark, get_raw_folder_path(base_path, ORDERS_FOLDER)),
        customers=read_csv_inferred(
            spark, get_raw_folder_path(base_path, CUSTOMERS_FOLDER)
        ),
        products=read_csv_inferred(
            spark, get_raw_folder_path(base_path, PRODUCTS_FOLDER)
        ),
    )
