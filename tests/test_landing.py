"""Tests for validating, loading, compacting and exporting CSV files. The malformed lines are synthetic."""

import csv
import io
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.awkward import SPECIAL_CHARACTERS
from tests.support.results import assert_same_rows, collect_column, list_data_files
from tests.support.rows import CSV_HEADER, make_csv_line_rows, order, order_line, table
from tillhouse.landing import parse, queries
from tillhouse.landing.compaction import compact_lines
from tillhouse.landing.load import load_orders, read_load
from tillhouse.landing.profiles import infer_column_types
from tillhouse.landing.records import RecordCompactionResult, compact_records
from tillhouse.sinks.sizing import FileSize
from tillhouse.sources.tables import read_star


def make_lines_df(spark, *lines):
    return table(spark, "order_csv_lines", make_csv_line_rows({"a.csv": lines}))


def as_csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@given(
    st.lists(
        st.lists(st.text(SPECIAL_CHARACTERS, max_size=4), min_size=11, max_size=15),
        min_size=30,
        max_size=30,
    )
)
def test_parser_round_trips_csv_writer_output(spark, records):
    lines = make_lines_df(spark, *map(as_csv_line, records))
    expected = [
        ([text or None for text in fields] + [None, None])[:13] for fields in records
    ]
    assert_same_rows(parse.read_untyped(lines), expected)

    field_count_errors = {-1: parse.TOO_FEW_FIELDS, 1: parse.TOO_MANY_FIELDS}
    reasons = collect_column(
        parse.check_lines(lines.filter(parse.is_data_line())), "reason"
    )
    actual = [
        reason if reason in field_count_errors.values() else None for reason in reasons
    ]
    assert actual == [
        field_count_errors.get((len(fields) > 13) - (len(fields) < 13))
        for fields in records
    ]


def test_untyped_column_names_come_from_most_common_header(spark):
    headers = [
        "",
        "",
        "",
        '\N{BYTE ORDER MARK}code,"size, net"',
        '\N{BYTE ORDER MARK}code,"size, net"',
        "other",
    ]
    rows = [
        {"file_name": str(name), "line_no": 1, "line_text": text}
        for name, text in enumerate(headers)
    ]
    assert parse.read_untyped(table(spark, "order_csv_lines", rows)).columns == [
        "code",
        "size, net",
    ]


def test_rejection_reason_is_field_count_then_first_invalid_column(spark):
    reasons = {
        order_line(1, customer_id="C-17", quantity="2.5"): "customer_id",
        order_line(1, quantity="3000000000"): "quantity",
        order_line(
            1, customer_id="C-17", order_amount_raw="$1,204.50"
        ): "too_many_fields",
        order_line(1) + "," * 30_000: "too_many_fields",
        "x,y": "too_few_fields",
    }
    lines = make_lines_df(
        spark, *reasons, "", "  ", order_line("", status="?", order_amount_raw="n/a")
    )
    assert (
        dict(parse.find_malformed_lines(lines).select("line_text", "reason").collect())
        == reasons
    )


def test_very_long_lines_preserve_all_schema_fields(spark):
    note = "a, " * 30_000
    lines = make_lines_df(
        spark,
        order_line(1, order_amount_raw=f'"{note}"'),
        order_line(2, region=f'"{note}"') + "," + note,
    )
    expected = [
        order(1, order_amount_raw=note).values(),
        order(2, region=note).values(),
    ]
    assert_same_rows(parse.read_typed(lines), expected)


def test_infers_widest_compatible_column_type(spark):
    lines = make_lines_df(
        spark,
        "1,1,1,2024-01-31,1,1,",
        "-2,3000000000,2.5,2024-01-31T08:00:00,2024-01-31, 2,",
    )
    expected = [
        ("a", "int", 2, 0),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "timestamp", 2, 0),
        ("e", "string", 2, 0),
        ("f", "string", 2, 1),
        ("g", "string", 0, 0),
    ]
    assert_same_rows(infer_column_types(lines, "abcdefg"), expected)


class TestLoad:
    def test_loads_or_quarantines_every_data_line_idempotently(self, spark, tmp_path):
        lines = make_lines_df(spark, order_line(1), order_line(1), "", " 2,cut short ")
        load_orders(lines, str(tmp_path))
        load = load_orders(lines, str(tmp_path))
        assert_same_rows(load.orders(), [(*order(1).values(), "a.csv")] * 2)
        assert_same_rows(
            load.quarantine(), [("a.csv", 5, " 2,cut short ", "too_few_fields")]
        )
        assert_same_rows(load.ledger(), [("a.csv", 2, 1)])

    def test_strict_load_fails_without_publishing(self, spark, tmp_path):
        load_orders(make_lines_df(spark, order_line(1)), str(tmp_path), strict=True)
        with pytest.raises(parse.MalformedLineError, match="a.csv, line 3: unit_price"):
            load_orders(
                make_lines_df(spark, order_line(2), order_line(3, unit_price="n/a")),
                str(tmp_path),
                strict=True,
            )
        assert collect_column(read_load(spark, str(tmp_path)).orders(), "order_id") == [
            1
        ]

    @pytest.mark.parametrize(
        "first_line",
        [
            CSV_HEADER.replace("customer_id,product_id", "product_id,customer_id"),
            order_line(1),
        ],
    )
    def test_reordered_or_missing_header_rejects_or_quarantines_file(
        self, spark, tmp_path, first_line
    ):
        rows = make_csv_line_rows(
            {"odd.csv": [order_line(2)], "sound.csv": [order_line(3)]}
        )
        lines = table(
            spark, "order_csv_lines", [rows[0] | {"line_text": first_line}, *rows[1:]]
        )
        with pytest.raises(
            parse.MalformedLineError, match="odd.csv, line 1: unexpected_header"
        ):
            load_orders(lines, str(tmp_path), strict=True)
        load = load_orders(lines, str(tmp_path), check_headers=True)
        assert_same_rows(load.ledger(), [("odd.csv", 0, 2), ("sound.csv", 1, 0)])
        assert set(collect_column(load.quarantine(), "reason")) == {
            parse.UNEXPECTED_HEADER
        }

    def test_malformed_rows_query_supports_strict_mode(
        self, spark, awkward_lake, empty_lake
    ):
        assert queries.csv_malformed_rows(spark, empty_lake, strict=True).isEmpty()
        with pytest.raises(parse.MalformedLineError):
            queries.csv_malformed_rows(spark, awkward_lake, strict=True)


class TestCompaction:
    @pytest.mark.parametrize(
        ("partitions", "note"),
        [(1, ""), (30, ""), (1, "long note " * 150)],
        ids=["one split", "many splits", "a run of long lines"],
    )
    def test_preserves_lines_in_target_size_files_with_one_header(
        self, spark, tmp_path, partitions, note
    ):
        files = {
            f"{name}.csv": [
                order_line(name),
                order_line(0),
                ' "broken ',
                CSV_HEADER,
                "",
            ]
            for name in range(200)
        }
        files["notes.csv"] = [order_line(1, order_amount_raw=note)] * 40
        lines = (
            table(spark, "order_csv_lines", make_csv_line_rows(files))
            .repartition(partitions)
            .sortWithinPartitions("file_name")
        )
        target_size = FileSize(12_000)

        result = compact_lines(lines, str(tmp_path), target_size)

        contents = [path.read_text() for path in list_data_files(tmp_path)]
        assert (result.files_before, result.files_after) == (201, len(contents))
        assert max(map(len, contents)) <= target_size.max_bytes
        assert len(contents) <= math.ceil(
            sum(map(len, contents)) / target_size.min_bytes
        )
        assert {text.splitlines()[0] for text in contents} == {CSV_HEADER}
        line_counts = Counter(
            line for text in contents for line in text.splitlines()[1:]
        )
        assert line_counts == Counter(
            line for lines in files.values() for line in lines if line
        )

    def test_empty_input_produces_header_only_file(self, spark, tmp_path):
        compact_lines(make_lines_df(spark, ""), str(tmp_path))
        assert [path.read_text() for path in list_data_files(tmp_path)] == [
            CSV_HEADER + "\n"
        ]


class TestRecordCompaction:
    NAMES = ["id", "a.b", "", "ID"]

    @staticmethod
    def deliver(path, rows, line_end="\n"):
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(rows)

    @staticmethod
    def stored(folder):
        return [
            list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
            for path in list_data_files(folder)
        ]

    @pytest.mark.parametrize(
        "line_ends", [["\r\n", "\r\n"], ["\n", "\r\n"]], ids=["CR LF", "mixed"]
    )
    def test_preserves_values_and_respects_max_file_size(
        self, spark, tmp_path, line_ends
    ):
        values = [
            "a\n\nb",
            "c\r\nd",
            "e\rf\r",
            '"',
            "\nid,a.b,,ID\n",
            ' "é", \\',
            "NA",
            "#",
            "\0",
            "",
        ]
        records = [
            [value, str(i), "x" * 30, value] for i in range(40) for value in values
        ]
        records += [self.NAMES, ["", "", "", ""]]
        for day in range(30):
            path = tmp_path / "in" / f"day={day}" / "a.csv"
            self.deliver(path, [self.NAMES, *records[day::30]], line_ends[day % 2])

        result = compact_records(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), FileSize(2000)
        )

        files = self.stored(tmp_path / "out")
        assert result == RecordCompactionResult(
            30, len(records), len(files), len(records)
        )
        assert all(
            path.suffix == ".csv" and path.stat().st_size <= 4000
            for path in list_data_files(tmp_path / "out")
        )
        assert all(file[0] == self.NAMES for file in files)
        assert sorted(record for file in files for record in file[1:]) == sorted(
            records
        )

    @pytest.mark.parametrize("records", [[], [["a"], [""], [" "]]])
    def test_single_column_preserves_empty_values(self, spark, tmp_path, records):
        self.deliver(tmp_path / "in" / "a.csv", [["name"], *records])
        compact_records(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert self.stored(tmp_path / "out") == [[["name"], *records]]

    @pytest.mark.parametrize("other", [["b", "a"], ["A", "b"], ["a"], ["a", "b", "c"]])
    def test_rejects_mismatched_headers_without_publishing(
        self, spark, tmp_path, other
    ):
        self.deliver(tmp_path / "in" / "1.csv", [["a", "b"], ["1", "2"]])
        self.deliver(tmp_path / "in" / "2.csv", [other])
        with pytest.raises(ValueError, match="2.csv"):
            compact_records(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()


def test_short_header_does_not_drop_fields(spark):
    header, line = make_csv_line_rows({"a.csv": [order_line(1)]})
    parsed_df = parse.read_untyped(
        table(spark, "order_csv_lines", [header | {"line_text": "id"}, line])
    )
    assert_same_rows(parsed_df, [order_line(1).split(",")])


@pytest.mark.parametrize("lake", ["awkward_lake", "empty_lake"])
def test_raw_zone_export_is_complete_and_idempotent(spark, request, tmp_path, lake):
    data_dir = request.getfixturevalue(lake)
    star = read_star(spark, data_dir)
    queries.raw_zone_export(spark, data_dir, str(tmp_path))
    audit = queries.raw_zone_export(spark, data_dir, str(tmp_path))
    tables = {
        "orders_csv": star.orders,
        "customers_csv": star.customers,
        "products_csv": star.products,
    }
    expected = [
        (name, df.count(), len(list_data_files(tmp_path / "raw" / name)))
        for name, df in tables.items()
    ]
    assert_same_rows(audit, expected)
