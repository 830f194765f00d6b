"""Parse monetary amounts and sum them without floating-point drift.

Amounts are summed as cents stored in doubles. Whole cents sum exactly, in any order, up to 2**53 (about 90
trillion dollars), so totals do not depend on partitioning. Unlike a decimal type, this preserves fractional
cents and needs no arbitrary-precision arithmetic. Amounts or sums above roughly 1.8e306 dollars overflow
to infinity, and adding positive and negative infinity yields NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_as


def parse_amount(text: Column) -> Column:
    """Remove all ``$`` signs from ``text`` and parse it as a finite double, returning null if invalid.

    Accepts a sign, an exponent and surrounding spaces; rejects thousands separators and other currencies.
    """
    return parse_as(F.trim(F.replace(text, F.lit("$"), F.lit(""))), "double")


def to_cents(amount: Column) -> Column:
    """Convert ``amount`` to cents. Whole-cent amounts convert exactly, and fractional cents are preserved.

    ``amount`` is evaluated several times, so pass a plain column rather than an expensive expression.
    """
    whole_cents = F.rint(amount * 100)
    return F.when(whole_cents / 100 == amount, whole_cents).otherwise(amount * 100)


def to_dollars(cents: Column) -> Column:
    """Convert cents to dollars."""
    return cents / 100


def sum_as_dollars(cents: Column | str) -> Column:
    """Sum ``cents`` and convert the total to dollars. The result is null if there are no non-null values."""
    return to_dollars(F.sum(cents))


def round_cents(cents: Column) -> Column:
    """Round ``cents`` half up, first removing floating-point error that could mask an exact half."""
    return F.round(F.round(cents, 6))
