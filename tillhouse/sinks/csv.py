"""Write CSV directories with a header in every file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sinks.replace import create_overwrite_writer
from tillhouse.sources.csv import CSV_OPTIONS, get_timestamp_ntz_columns


def write_csv(rows: DataFrame, path: str, max_rows_per_file: int = 0) -> None:
    """Write one file per partition of ``rows``, or more if ``max_rows_per_file`` is given.

    All values round-trip except empty strings, which become null. Timestamps are written as ``2023-01-17T19:43:49``,
    with fractional seconds only when nonzero. A format pattern would either truncate them or always write them.
    """
    iso_timestamps = {
        name: F.replace(rows[name].cast("string"), F.lit(" "), F.lit("T"))
        for name in get_timestamp_ntz_columns(rows.schema)
    }
    create_overwrite_writer(rows.withColumns(iso_timestamps), path).options(
        **CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file
    ).csv(path)
