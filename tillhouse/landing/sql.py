"""DuckDB reference queries for the CSV jobs. Tests compare the Spark results against these."""

from tillhouse.functions.sql import DECIMAL_NUMBER_PATTERN
from tillhouse.schemas import ORDERS

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": DECIMAL_NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def _parsed(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    cast_expr = f"TRY_CAST({expr} AS {data_type})"
    is_valid = f"regexp_full_match({expr}, '{_PATTERNS[data_type]}')"
    if data_type == "double":
        is_valid += f" AND isfinite({cast_expr})"
    if data_type in ("date", "timestamp"):
        is_valid += f" AND NOT starts_with({expr}, '0000')"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


_VALUES = {
    column.name: _parsed(
        f"fields[{position}]", column.dataType.simpleString().removesuffix("_ntz")
    )
    for position, column in enumerate(ORDERS, start=1)
}
_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _VALUES.items())
_TEXT_COLUMNS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(ORDERS.names, start=1)
)
_MISFITS = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {expr} IS NULL THEN '{name}'"
    for position, (name, expr) in enumerate(_VALUES.items(), start=1)
)
_KIND = " ".join(
    f"WHEN {_parsed('text', data_type)} IS NOT NULL THEN '{data_type}'"
    for data_type in _PATTERNS
)
_IS_DATA_LINE = "line_no > 1 AND trim(line_text, ' ') <> ''"

_WITH_LINES = f"""
    WITH split AS (
        SELECT *, [
            nullif(CASE WHEN starts_with(item, '"') THEN replace(item[2:-2], '""', '"') ELSE item END, '')
            FOR item IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM order_csv_lines WHERE {_IS_DATA_LINE}),
    checked AS (
        SELECT *, CASE WHEN len(fields) < 13 THEN 'too_few_fields'
                       WHEN len(fields) > 13 THEN 'too_many_fields' {_MISFITS} END AS reason
        FROM split)"""

UNTYPED_ORDERS = f"{_WITH_LINES} SELECT {_TEXT_COLUMNS} FROM split"

TYPED_ORDERS = f"{_WITH_LINES} SELECT {_TYPED_COLUMNS} FROM split"

MALFORMED_LINES = f"""{_WITH_LINES}
    SELECT file_name, line_no, line_text, reason FROM checked WHERE reason IS NOT NULL"""

LOADED_ORDERS = f"""{_WITH_LINES}
    SELECT {_TYPED_COLUMNS}, file_name AS source_file FROM checked WHERE reason IS NULL"""

LAST_LANDED_ORDERS = f"""{_WITH_LINES},
    typed AS (SELECT {_TYPED_COLUMNS}, file_name, line_no FROM checked WHERE reason IS NULL)
    SELECT * EXCLUDE (file_name, line_no) FROM typed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1"""

LOAD_LEDGER = f"""{_WITH_LINES}
    SELECT file_name, count(fields) - count(reason) AS loaded_rows, count(reason) AS quarantined_rows
    FROM order_csv_lines LEFT JOIN checked USING (file_name, line_no) GROUP BY ALL"""

INFERRED_TYPES = f"""{_WITH_LINES},
    names AS (SELECT unnest({ORDERS.names}) AS column_name),
    texts AS (SELECT unnest({ORDERS.names}) AS column_name, unnest(fields[1:13]) AS text FROM split),
    kinds AS (SELECT column_name, CASE {_KIND} ELSE 'string' END AS kind FROM texts WHERE text IS NOT NULL)
    SELECT column_name,
           CASE WHEN bool_and(kind = 'int') THEN 'int'
                WHEN bool_and(kind IN ('int', 'bigint')) THEN 'bigint'
                WHEN bool_and(kind IN ('int', 'bigint', 'double')) THEN 'double'
                WHEN bool_and(kind = 'date') THEN 'date'
                WHEN bool_and(kind IN ('date', 'timestamp')) THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(kind) AS filled_values, count(*) FILTER (kind = 'string') AS string_values
    FROM names LEFT JOIN kinds USING (column_name) GROUP BY ALL"""

FILE_PROFILE = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER ({_IS_DATA_LINE}) AS data_rows,
           CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
           max(strlen(line_text)) AS longest_line_bytes
    FROM order_csv_lines GROUP BY ALL"""

DATA_LINE_COUNTS = f"""
    SELECT line_text, count(*) AS copies FROM order_csv_lines WHERE {_IS_DATA_LINE} GROUP BY ALL"""

CUSTOMERS_AFTER_CSV = """
    SELECT customer_id, nullif(full_name, '') AS full_name, nullif(email, '') AS email,
           nullif(country, '') AS country, signup_date, nullif(segment, '') AS segment
    FROM customers_raw"""
