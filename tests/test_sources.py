"""Tests for the CSV, text line and file listing readers. The malformed files are synthetic."""

import itertools
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.awkward import EDGE_CASE_NAMES, SPECIAL_CHARACTERS
from tests.support.results import assert_same_rows
from tests.support.rows import CSV_HEADER, customer, order, order_line, table
from tillhouse import schemas
from tillhouse.session import scoped_settings
from tillhouse.sinks.csv import write_csv
from tillhouse.sources.csv import read_csv, read_csv_inferred, read_csv_untyped
from tillhouse.sources.files import list_data_files
from tillhouse.sources.lines import read_lines


def write_lines(path, *lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ["", *SPECIAL_CHARACTERS, "\r", "\n"]
    names = {*map("".join, itertools.product(characters, repeat=4)), *EDGE_CASE_NAMES}
    customers_df = table(
        spark,
        "customers_raw",
        [customer(1, full_name=name, segment=name) for name in names],
    )
    write_csv(customers_df, str(tmp_path))
    expected = [
        customer(1, full_name=name or None, segment=name or None).values()
        for name in names
    ]
    assert_same_rows(read_csv(spark, str(tmp_path), schemas.CUSTOMERS), expected)


def test_csv_round_trip_preserves_numbers_dates_and_timestamps(spark, tmp_path):
    orders = [
        order(
            2**63 - 1,
            order_ts=datetime(2024, 3, 10, 2, 30, 0, 999_999),
            unit_price=0.1 + 0.2,
        ),
        order(
            -1,
            order_date=date(1500, 3, 1),
            unit_price=float("nan"),
            discount_pct=float("-inf"),
        ),
        dict.fromkeys(schemas.ORDERS.names) | {"order_id": 0},
    ]
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_csv(table(spark, "orders_raw", orders), str(tmp_path))
        assert_same_rows(
            read_csv(spark, str(tmp_path), schemas.ORDERS),
            [row.values() for row in orders],
        )


def test_timestamps_with_offsets_are_normalized_to_utc(spark, tmp_path):
    timestamps = [
        "2024-03-04T12:00:00.000Z",
        "2024-03-04T17:30:00.000+05:30",
        "2024-03-04 12:00:00",
    ]
    path = write_lines(
        tmp_path / "orders.csv",
        CSV_HEADER,
        *[order_line(1, order_ts=ts) for ts in timestamps],
    )
    assert_same_rows(read_csv(spark, path, schemas.ORDERS), [order(1).values()] * 3)


@pytest.mark.parametrize(
    "line",
    [order_line(2, status="PENDING", quantity="2.5"), order_line(2) + ",more", "2,1,1"],
    ids=["wrong type", "too many fields", "too few fields"],
)
def test_strict_read_fails_on_malformed_rows_despite_filter_and_projection(
    spark, tmp_path, line
):
    path = write_lines(tmp_path / "orders.csv", CSV_HEADER, order_line(1), line)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, path, schemas.ORDERS).filter("status = 'COMPLETED'").select(
            "order_id"
        ).collect()


def test_typed_read_rejects_reordered_columns(spark, tmp_path):
    path = write_lines(tmp_path / "departments.csv", "dept_name,dept_id", "1,2")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, path, schemas.DEPARTMENTS).collect()


def test_permissive_read_nulls_only_malformed_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "orders.csv", CSV_HEADER, order_line(2, quantity="2.5")
    )
    assert_same_rows(
        read_csv(spark, path, schemas.ORDERS, strict=False),
        [order(2, quantity=None).values()],
    )


def test_untyped_read_accepts_uri_with_spaces_and_preserves_raw_strings(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "drop box" / "Store Sales.csv", "Item Code,region", "007,NA", " 8 ,"
    )
    df = read_csv_untyped(spark, f"file://{path}")
    assert df.dtypes == [("Item Code", "string"), ("region", "string")]
    assert_same_rows(df, [("007", "NA"), (" 8 ", None)])


def test_schema_inference_falls_back_to_string_on_one_non_numeric_value(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "orders.csv",
        CSV_HEADER,
        order_line(1),
        order_line(2**40, customer_id="C-17"),
    )
    dtypes = dict(read_csv_inferred(spark, path).dtypes)
    assert [dtypes[name] for name in schemas.ORDERS.names[:4]] == [
        "bigint",
        "string",
        "int",
        "date",
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 100, 10**6], ids=["in splits", "mixed", "whole"]
)
def test_line_numbers_match_for_split_and_whole_file_reads(
    spark, tmp_path, whole_file_bytes
):
    files = {
        "large.csv": [f"line {i % 7}" for i in range(900)],
        "a b+c%.csv": ["first", "", "third", ""],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    (tmp_path / "dos.csv").write_bytes(b"\xef\xbb\xbfone\r\ntwo\rthree")
    files["dos.csv"] = ["one", "two", "three"]
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert_same_rows(read_lines(spark, str(tmp_path), whole_file_bytes), expected)


def test_listing_finds_data_files_recursively_and_skips_marker_and_hidden_files(
    spark, tmp_path
):
    for name in ("a.csv", "region=NA/b.csv", "_SUCCESS", ".a.csv.bak"):
        write_lines(tmp_path / name, "1234")
    listing_df = list_data_files(spark, str(tmp_path))
    assert listing_df.columns == schemas.FILE_LISTING.names
    expected = [(f"file:{tmp_path}/a.csv", 5), (f"file:{tmp_path}/region=NA/b.csv", 5)]
    assert_same_rows(listing_df.select("file_path", "size_bytes"), expected)


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_same_named_files_in_different_directories_have_independent_line_numbers(
    spark, tmp_path, whole_file_bytes
):
    input_dir = tmp_path / "in box+1"
    for day in (1, 2):
        write_lines(input_dir / f"day={day}" / "orders.csv", "header", f"order {day}")
    expected = [
        (f"day={day}/orders.csv", *line)
        for day in (1, 2)
        for line in ((1, "header"), (2, f"order {day}"))
    ]
    assert_same_rows(read_lines(spark, str(input_dir), whole_file_bytes), expected)
    assert_same_rows(
        read_lines(spark, f"{input_dir}/day=*/*.csv", whole_file_bytes), expected
    )
