"""Export the star schema tables to the raw zone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_all
from tillhouse.session import run_concurrently
from tillhouse.sinks.csv import write_csv
from tillhouse.sources import raw_zone
from tillhouse.sources.files import list_data_files
from tillhouse.sources.tables import StarSchema

# A multiline CSV file is not splittable and is read by a single task, so cap order files at roughly 256 MiB.
_MAX_ROWS_PER_FILE = 2_000_000


def export_raw_zone(
    star: StarSchema, base_path: str, *, file_per_partition: bool = False
) -> None:
    """Write all three tables in full as CSV folders in ``<base_path>/raw``, overwriting any previous export.

    Very large partitions are split into several files unless ``file_per_partition`` is set.
    """
    writes = [
        partial(
            write_csv,
            table,
            raw_zone.get_raw_folder_path(base_path, folder),
            0 if file_per_partition else _MAX_ROWS_PER_FILE,
        )
        for folder, table in _tables_by_folder(star).items()
    ]
    run_concurrently(star.orders.sparkSession, *writes)


def audit_raw_zone(spark: SparkSession, base_path: str) -> DataFrame:
    """Count the records and data files in each raw folder. A malformed record fails the audit."""

    def audit_folder(folder: str, table: DataFrame) -> DataFrame:
        file_count = list_data_files(
            spark, raw_zone.get_raw_folder_path(base_path, folder)
        ).agg(F.count("*"))
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(folder).alias("folder_name"),
            "row_count",
            file_count.scalar().alias("file_count"),
        )

    tables = _tables_by_folder(raw_zone.read_raw_zone(spark, base_path))
    return union_all(audit_folder(folder, table) for folder, table in tables.items())


def _tables_by_folder(star: StarSchema) -> dict[str, DataFrame]:
    return {
        raw_zone.ORDERS_FOLDER: star.orders,
        raw_zone.CUSTOMERS_FOLDER: star.customers,
        raw_zone.PRODUCTS_FOLDER: star.products,
    }
