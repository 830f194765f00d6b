"""Explicit schemas for the data lake tables. Reading with them avoids a schema inference pass."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

ORDERS = (
    StructType()
    .add("order_id", LongType())
    .add("customer_id", LongType())
    .add("product_id", LongType())
    .add("order_date", DateType())
    .add("order_ts", TimestampNTZType())
    .add("region", StringType())
    .add("channel", StringType())
    .add("payment_method", StringType())
    .add("status", StringType())
    .add("quantity", IntegerType())
    .add("unit_price", DoubleType())
    .add("discount_pct", DoubleType())
    .add("order_amount_raw", StringType())
)

CUSTOMERS = (
    StructType()
    .add("customer_id", LongType())
    .add("full_name", StringType())
    .add("email", StringType())
    .add("country", StringType())
    .add("signup_date", DateType())
    .add("segment", StringType())
)

PRODUCTS = (
    StructType()
    .add("product_id", LongType())
    .add("product_name", StringType())
    .add("category", StringType())
    .add("brand", StringType())
    .add("cost", DoubleType())
    .add("list_price", DoubleType())
)

# Each update is a full order record, preceded by two ingestion metadata columns.
ORDER_UPDATES = StructType(
    StructType()
    .add("update_id", LongType())
    .add("received_at", TimestampNTZType())
    .fields
    + ORDERS.fields
)

LANDED_LINES = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

FILE_LISTING = (
    StructType()
    .add("file_path", StringType())
    .add("size_bytes", LongType())
    .add("modified_at", TimestampNTZType())
)

EMPLOYEES = (
    StructType()
    .add("employee_id", LongType())
    .add("employee_name", StringType())
    .add("department", StringType())
    .add("salary", LongType())
)

DEPARTMENTS = StructType().add("dept_id", LongType()).add("dept_name", StringType())

BUSINESS_CUSTOMERS = (
    StructType()
    .add("customer_id", LongType())
    .add("customer_name", StringType())
    .add("dept_id", LongType())
)

STUDENT_MARKS = (
    StructType()
    .add("student", StringType())
    .add("subject", StringType())
    .add("marks", LongType())
)

BY_TABLE = {
    "orders_raw": ORDERS,
    "customers_raw": CUSTOMERS,
    "products_raw": PRODUCTS,
    "order_updates": ORDER_UPDATES,
    "order_csv_lines": LANDED_LINES,
    "lake_files": FILE_LISTING,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "dept_customers": BUSINESS_CUSTOMERS,
    "student_marks": STUDENT_MARKS,
}
