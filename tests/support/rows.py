"""Row factories with overridable defaults, and test table builders. All names and addresses are synthetic."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas
from tillhouse.sources.tables import StarSchema, create_dataframe

DAY = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12)
CSV_HEADER = ",".join(schemas.ORDERS.names)


def order(order_id: int, **changes) -> dict:
    defaults = {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "order_date": DAY,
        "order_ts": NOON,
        "region": "NA",
        "channel": "web",
        "payment_method": "cod",
        "status": "COMPLETED",
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "order_amount_raw": "$10.0",
    }
    return defaults | changes


def update(update_id: int, order_id: int, minute: int = 0, **changes) -> dict:
    return {
        "update_id": update_id,
        "received_at": NOON + timedelta(minutes=minute),
    } | order(order_id, **changes)


def customer(customer_id: int, **changes) -> dict:
    defaults = {
        "customer_id": customer_id,
        "full_name": f"Buyer {customer_id}",
        "email": f"buyer{customer_id}@example.org",
        "country": "EU",
        "signup_date": date(2020, 5, 17),
        "segment": "Regular",
    }
    return defaults | changes


def product(product_id: int, **changes) -> dict:
    defaults = {
        "product_id": product_id,
        "product_name": f"Item {product_id}",
        "category": "Books",
        "brand": "House",
        "cost": 6.0,
        "list_price": 10.0,
    }
    return defaults | changes


def order_line(order_id: int | str, **changes) -> str:
    """Format an order as a CSV line. Values in ``changes`` are inserted verbatim, without quoting."""
    return ",".join(
        map(str, order(order_id, **{"order_ts": NOON.isoformat(), **changes}).values())
    )


def make_csv_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build ``order_csv_lines`` rows from each file's lines, prepending the CSV header."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate([CSV_HEADER, *lines], start=1)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    schema = schemas.BY_TABLE[name]
    return create_dataframe(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def make_star(
    spark: SparkSession,
    orders: Iterable[Mapping],
    customers: Iterable[Mapping] = (customer(1),),
    products: Iterable[Mapping] = (product(1),),
) -> StarSchema:
    return StarSchema(
        table(spark, "orders_raw", orders),
        table(spark, "customers_raw", customers),
        table(spark, "products_raw", products),
    )


def write_lake(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a test lake and return its path. Each given table spans up to three files; all others are empty."""
    for name in schemas.BY_TABLE:
        rows = tables.get(name, [])
        for start in range(3 if rows else 1):
            append_table_file(data_dir, name, rows[start::3])
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Sequence[Mapping]) -> Path:
    """Append ``rows`` to the table ``name`` as a new Parquet file and return its path."""
    path = data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.BY_TABLE[name])), path
    )
    return path
