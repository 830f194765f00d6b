"""Validate orders against the allowed values and ranges."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.functions.money import parse_amount
from tillhouse.operators.grouping import drop_copies
from tillhouse.sinks.parquet import write_parquet

VALID, QUARANTINED = "valid", "quarantined"


@dataclass(frozen=True)
class ValidationResult:
    """The stored valid and quarantined orders. Quarantined orders list their violations in ``broken_rules``."""

    valid: DataFrame
    quarantined: DataFrame

    def violations(self) -> DataFrame:
        """Return one row per order and violated rule."""
        return self.quarantined.select(
            "order_id", F.explode("broken_rules").alias("rule_name")
        )


def order_rules() -> dict[str, Column]:
    """Return the conditions a valid order must satisfy, keyed by violation name. A null result is a violation."""
    return {
        "missing_customer": F.col("customer_id").isNotNull(),
        "missing_product": F.col("product_id").isNotNull(),
        "bad_time": F.col("order_ts").cast("date") == F.col("order_date"),
        "bad_region": F.col("region").isin(*domains.REGIONS),
        "bad_channel": F.col("channel").isin(*domains.CHANNELS),
        "bad_status": F.col("status").isin(*domains.STATUSES),
        "bad_quantity": F.col("quantity").between(*domains.QUANTITY_RANGE),
        "bad_price": F.col("unit_price").between(*domains.UNIT_PRICE_RANGE),
        "bad_discount": F.col("discount_pct").between(*domains.DISCOUNT_RANGE),
        "bad_amount": parse_amount(F.col("order_amount_raw")) >= 0,
    }


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``, the names of the ``rules`` that a row does not satisfy."""
    # Avoid array_compact, which would disable codegen for all the rule expressions.
    violation_names = [
        F.when(condition, "").otherwise(name) for name, condition in rules.items()
    ]
    return df.withColumn("broken_rules", F.array_remove(F.array(*violation_names), ""))


def validate_orders(
    orders: DataFrame, path: str, rules: Mapping[str, Column] | None = None
) -> ValidationResult:
    """Deduplicate and validate orders, writing each to ``<path>/outcome=valid`` or ``<path>/outcome=quarantined``.

    A single write commits both partitions, so every order ends up in exactly one of them.
    """
    validated = with_rule_violations(
        drop_copies(orders, "order_id"), rules or order_rules()
    )
    outcome = F.when(F.size("broken_rules") == 0, VALID).otherwise(QUARANTINED)
    stored = write_parquet(
        validated.withColumn("outcome", outcome), path, partition_by=["outcome"]
    )
    return ValidationResult(
        valid=stored.filter(F.col("outcome") == VALID).select(*orders.columns),
        quarantined=stored.filter(F.col("outcome") == QUARANTINED).drop("outcome"),
    )
