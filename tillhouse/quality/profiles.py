"""Table row counts and column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import count_values, union_all
from tillhouse.plans.sizes import bounded_tasks
from tillhouse.sources.files import MIB
from tillhouse.sources.tables import StarSchema, create_dataframe

# A task keeps every distinct value it reads in memory, at about 100 bytes each versus a few bytes on disk.
_BYTES_PER_TASK = 16 * MIB


def count_star_rows(star: StarSchema) -> DataFrame:
    """Count rows and distinct ids in each star schema table; a difference indicates duplicate ids."""
    tables = {
        "orders_raw": star.orders,
        "customers_raw": star.customers,
        "products_raw": star.products,
    }
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("distinct_ids"),
        )
        for name, table in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, non-null values, exactly counted different values, and the commonest one's rows.

    The counting happens at once, in tasks that are small enough to keep their values in memory.
    """
    non_null_count = F.zeroifnull(F.sum("value_rows"))
    profile = (
        count_values(df, df.columns)
        .groupBy("column_name")
        .agg(
            (non_null_count + F.sum("null_rows")).alias("row_count"),
            non_null_count.alias("filled_rows"),
            F.count("value_rows").alias("distinct_values"),
            F.zeroifnull(F.max("value_rows")).alias("top_value_rows"),
        )
    )
    with bounded_tasks(df, _BYTES_PER_TASK):
        return create_dataframe(df.sparkSession, profile.collect(), profile.schema)
