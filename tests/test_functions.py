"""Tests for column expressions: monetary amounts, strict parsing, strings and deterministic random values."""

import math
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.awkward import VALID_AMOUNTS, INVALID_AMOUNTS
from tests.support.results import collect_column
from tillhouse.functions.draws import RandomColumnGenerator
from tillhouse.functions.money import (
    parse_amount,
    to_cents,
    sum_as_dollars,
    round_cents,
)
from tillhouse.functions.parsing import is_finite, parse_as
from tillhouse.functions.text import file_name_of, folder_of, order_key
from tillhouse.reports.baseline import parse_amount_in_python
from tillhouse.sources.tables import create_dataframe


def evaluate_expression(spark, expression, values, sql_type="string") -> list:
    df = create_dataframe(spark, [[value] for value in values], f"value {sql_type}")
    return collect_column(
        df.select(expression(F.col("value")).alias("result")), "result"
    )


def reference_parse_amount(text: str) -> float | None:
    try:
        amount = float(Decimal(text.replace("$", "")))
    except InvalidOperation:
        return None
    return amount if math.isfinite(amount) else None


@pytest.mark.parametrize("parse", [parse_amount, parse_amount_in_python])
def test_parse_amount_returns_finite_number_or_null(spark, parse):
    assert evaluate_expression(spark, parse, VALID_AMOUNTS) == list(
        VALID_AMOUNTS.values()
    )
    assert evaluate_expression(spark, parse, INVALID_AMOUNTS) == [None] * len(
        INVALID_AMOUNTS
    )


@given(
    st.lists(st.text("0123456789$$..eE+- ,df", max_size=7), min_size=200, max_size=200)
)
def test_parse_amount_matches_python_decimal(spark, texts):
    assert evaluate_expression(spark, parse_amount, texts) == [
        reference_parse_amount(text) for text in texts
    ]


@given(
    st.lists(st.text("0123456789$$..eE+- ,df", max_size=7), min_size=200, max_size=200)
)
def test_parse_amount_udf_matches_python_decimal(spark, texts):
    assert evaluate_expression(spark, parse_amount_in_python, texts) == [
        reference_parse_amount(text) for text in texts
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, partitions):
    amounts = spark.range(100_000, numPartitions=partitions).select(
        (F.col("id") % 977 / 100).alias("amount")
    )
    total = amounts.agg(sum_as_dollars(to_cents(F.col("amount")))).first()[0]
    assert total == sum(row_id % 977 for row_id in range(100_000)) / 100


def test_half_cent_rounds_away_from_zero(spark):
    amounts = [1.005, -1.005, 2.675, 1.0049, 0.29, None]
    cents = evaluate_expression(
        spark, lambda amount: round_cents(to_cents(amount)), amounts, "double"
    )
    assert cents == [101, -101, 268, 100, 29, None]


@pytest.mark.parametrize(
    ("sql_type", "fitting", "misfits"),
    [
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31)},
            ["2147483648", "2.5", "2.0", " 2", "2\n", "", "1e2"],
        ),
        (
            "bigint",
            {"3000000000": 3_000_000_000},
            ["9223372036854775808", "C-17", "7L"],
        ),
        (
            "double",
            {"1e2": 100.0, "-.5": -0.5, "3": 3.0},
            ["NaN", "inf", "1e999", "1d", " 1", "1..2"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-2-9", "2024-02-29T00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10 02:30:00",
                "2024-03-10T24:00:00",
                "2024-03-10T02:30:00Z",
                "2024-03-10",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, sql_type, fitting, misfits):
    parsed = evaluate_expression(
        spark, lambda text: parse_as(text, sql_type), [*fitting, *misfits]
    )
    assert parsed == [*fitting.values(), *[None] * len(misfits)]


def test_nan_and_infinities_are_not_finite(spark):
    numbers = [1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, is_finite, numbers, "double") == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_order_key_omits_null_region(spark):
    assert evaluate_expression(
        spark, lambda region: order_key(region, F.lit(17)), ["EU", "NA ", None]
    ) == ["EU-17", "NA -17", "17"]


def test_paths_split_at_the_last_slash(spark):
    paths = ["/a/ü/c.csv", "c.csv", "/c.csv", "a//", ""]
    assert evaluate_expression(spark, folder_of, paths) == ["/a/ü", "", "", "a/", ""]
    assert evaluate_expression(spark, file_name_of, paths) == [
        "c.csv",
        "c.csv",
        "c.csv",
        "",
        "",
    ]


def test_random_values_depend_only_on_id_name_and_seed(spark):
    def generate_values(partitions=1, name="a", seed=0):
        ids = spark.range(200, numPartitions=partitions)
        return collect_column(
            ids.select(RandomColumnGenerator("id", seed).fraction(name).alias("draw")),
            "draw",
        )

    assert generate_values() == generate_values(partitions=5)
    assert not set(generate_values()) & {
        *generate_values(name="b"),
        *generate_values(seed=1),
    }
    assert all(0 <= value < 1 for value in generate_values())
