"""DuckDB SQL fragments for monetary amounts, shared by the test reference queries in the ``sql`` modules."""

DECIMAL_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_AMOUNT_TEXT = "trim(replace(order_amount_raw, '$', ''), ' ')"

AMOUNT = f"""
    CASE WHEN regexp_full_match({_AMOUNT_TEXT}, '{DECIMAL_NUMBER_PATTERN}')
          AND isfinite(TRY_CAST({_AMOUNT_TEXT} AS DOUBLE))
         THEN TRY_CAST({_AMOUNT_TEXT} AS DOUBLE) END"""

EXACT_AMOUNT = f"CAST({AMOUNT} AS DECIMAL(30, 6))"

COMPLETED_ORDERS = (
    f"(SELECT *, {EXACT_AMOUNT} AS amount FROM orders_raw WHERE status = 'COMPLETED')"
)
