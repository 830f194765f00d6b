"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import tillhouse
from tests.support.results import list_data_files
from tests.support.rows import CSV_HEADER, order_line
from tillhouse.catalog import get_queries_by_name
from tillhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout with spaces removed."""

    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_generate_in_subprocess_writes_lake_and_readable_event_log(run, tmp_path):
    event_log_dir = tmp_path / "events"
    event_log_dir.mkdir()
    command = [
        "--event-log",
        event_log_dir,
        "generate",
        tmp_path / "lake",
        "--scale",
        "0.0001",
        "--files",
        "25",
    ]
    repo_root = Path(tillhouse.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "tillhouse", *command],
        cwd=repo_root,
        check=True,
        timeout=300,
    )
    assert len(list_data_files(tmp_path / "lake" / "raw" / "orders_csv")) == 25
    assert "|25|" in run("stages", event_log_dir)


@pytest.mark.parametrize("partition_by", [[], ["shop"]])
def test_merge_compacts_small_files(spark, run, tmp_path, partition_by):
    df = spark.range(30, numPartitions=3).selectExpr("id", "'north' as shop")
    df.write.parquet(str(tmp_path / "table"), partitionBy=partition_by)
    stdout = run("merge", tmp_path / "table", tmp_path / "merged")
    assert "|3|" in stdout and "|1|30|" in stdout


def test_small_files_pipeline_end_to_end(run, tmp_path):
    orders_dir = tmp_path / "raw" / "orders_csv"
    skew_args = ["--hot-products", 1, "--hot-product-share", 1]
    stdout = run(
        "generate",
        tmp_path,
        "--scale",
        0.0001,
        "--products",
        7,
        "--files",
        20,
        *skew_args,
    )
    for name, count in {
        "order_rows": 2500,
        "product_rows": 7,
        "order_files": 20,
        "hot_product_orders": 2500,
    }.items():
        assert f"|{name}|{count}.0|{count}|" in stdout
    assert "orders_csv|20|" in run("audit", tmp_path / "raw")
    (orders_dir / "zero bytes.csv").touch()
    assert "orders_csv|21|" in run("audit", tmp_path / "raw")
    assert "quantity:string" in run("peek", orders_dir)
    assert "quantity:integer" in run("peek", orders_dir, "--infer")
    assert "|top_customers|50|" in run("report", tmp_path, "--files", 2)
    run("compact", orders_dir, tmp_path / "compacted")
    [compacted_file] = list_data_files(tmp_path / "compacted")
    assert f"|{compacted_file.name}|2500|0|" in run(
        "load", compacted_file.parent, tmp_path / "loaded", "--strict"
    )


def test_strict_load_reports_malformed_line_and_exits_with_error(run, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    # The last line is deliberately malformed test data.
    (input_dir / "a.csv").write_text(f"{CSV_HEADER}\n{order_line(1)}\ncut short\n")
    with pytest.raises(SystemExit, match="1"):
        run("load", input_dir, output_dir, "--strict")
    assert "a.csv, line 3: too_few_fields" in capsys.readouterr().err
    assert not output_dir.exists()
    assert "|a.csv|1|1|" in run("load", input_dir, output_dir)


def test_rejected_output_path_reports_error_without_traceback(
    run, small_lake, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(SystemExit, match="1"):
        run("query", "daily_summary", small_lake, "--output", tmp_path)
    assert "other than an earlier output" in capsys.readouterr().err


def test_query_runs_by_name(run, small_lake, tmp_path):
    stdout = run(
        "query", "single_file_export", small_lake, "--output", tmp_path, "--explain"
    )
    assert "PhysicalPlan" in stdout
    assert "|month_start|region|order_count|total_revenue|" in stdout
    assert len(list_data_files(tmp_path)) == 1


def test_query_accepts_parameters(run, small_lake):
    assert (
        run("query", "top_products_per_category", small_lake, "--set", "count=1").count(
            "|Books|"
        )
        == 1
    )
    stdout = run("query", "region_pruned_read", small_lake, "--set", "region=EU")
    assert "|EU|" in stdout and "|NA|" not in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "lake"],
        ["query", "total_payroll", "lake", "--output", "x"],
        ["query", "total_payroll", "lake", "--set", "rate=2"],
        ["query", "high_earners", "lake", "--set", "threshold=plenty"],
        ["--conf", "x", "list"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_every_query_appears_in_list_output_and_readme(run):
    listing = run("list")
    readme = (Path(tillhouse.__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in get_queries_by_name()
        if f"{name}:" not in listing or f"`{name}`" not in readme
    ] == []
