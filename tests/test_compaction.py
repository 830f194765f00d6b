"""Tests for small-file compaction of partitioned tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.faults import INJECTED_FAULT_MESSAGE
from tests.support.results import assert_same_rows, list_data_files
from tillhouse.layout.compaction import Compaction
from tillhouse.plans.explain import get_physical_plan
from tillhouse.sinks.parquet import write_capped
from tillhouse.sinks.sizing import FileSize
from tillhouse.sinks.versioned import VersionedTable

SCHEMA = "value bigint, region string"
SIZE = FileSize(40_000)
# Row count of each file, by partition directory. A row takes about 10 bytes.
FILE_ROWS_BY_PARTITION = {
    "region=NA": [500] * 30 + [6000],
    "region=NA ": [3, 3],
    "region=a%2Fb%25": [1, 2],
    "region=__HIVE_DEFAULT_PARTITION__": [2, 0, 2],
    "region=one file": [5],
}


def write_partition_file(table, partition_dir, file_id, row_count):
    (table / partition_dir).mkdir(parents=True, exist_ok=True)
    rng = random.Random(file_id)
    values = pa.array(
        [rng.getrandbits(60) if index > 1 else 7 for index in range(row_count)],
        pa.int64(),
    )
    pq.write_table(
        pa.table({"value": values}), table / partition_dir / f"part-{file_id}.parquet"
    )


@pytest.fixture
def table(tmp_path):
    for partition_dir, row_counts in FILE_ROWS_BY_PARTITION.items():
        for file_id, row_count in enumerate(row_counts):
            write_partition_file(tmp_path / "table", partition_dir, file_id, row_count)
    return tmp_path / "table"


@pytest.fixture
def compaction(spark, table, tmp_path):
    return Compaction(spark, str(table), str(tmp_path / "output"), SCHEMA, ["region"])


def stored(spark, table):
    return spark.read.schema(SCHEMA).parquet(str(table)).collect()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_compacts_only_small_files_that_share_a_partition(
    spark, request, table, compaction, tmp_path, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rows = stored(spark, table)
    contents = {path: path.read_bytes() for path in list_data_files(table)}
    compaction.run(SIZE)
    assert {path: path.read_bytes() for path in list_data_files(table)} == contents
    compacted_files = list_data_files(
        tmp_path / "output" / compaction.replaced_files().first().merged_into
    )
    assert {path.parent.name for path in compacted_files} == set(
        FILE_ROWS_BY_PARTITION
    ) - {"region=one file"}
    sizes = [
        path.stat().st_size
        for path in compacted_files
        if path.parent.name == "region=NA"
    ]
    assert (
        len(compacted_files) == len(sizes) + 3
        and SIZE.min_bytes <= min(sizes)
        and max(sizes) <= SIZE.max_bytes
    )

    # Deliberately corrupt the replaced files so that any attempt to read them fails.
    for path in set(contents) - {
        table / "region=NA" / "part-30.parquet",
        table / "region=one file" / "part-0.parquet",
    }:
        path.write_bytes(bytes(len(contents[path])))
    assert_same_rows(compaction.read(), rows)


def test_failure_and_rerun_do_not_lose_or_duplicate_rows(
    spark, table, compaction, monkeypatch
):
    def raise_injected_fault(*_):
        raise RuntimeError(INJECTED_FAULT_MESSAGE)

    compaction.run(SIZE)
    write_partition_file(table, "region=one file", 1, 4)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAULT_MESSAGE
    ):
        patch.setattr(VersionedTable, "replace", raise_injected_fault)
        compaction.run(SIZE)
    assert_same_rows(compaction.read(), stored(spark, table))
    compaction.run(SIZE)
    assert compaction.replaced_files().count() == len(list_data_files(table)) - 1
    assert_same_rows(compaction.read(), stored(spark, table))


def test_table_without_small_files_is_read_unchanged(spark, table, compaction):
    compaction.run(FileSize(2))
    assert compaction.replaced_files().isEmpty()
    assert_same_rows(compaction.read(), stored(spark, table))


def test_read_fails_if_source_file_changed_after_compaction(table, compaction):
    compaction.run(SIZE)
    write_partition_file(table, "region=NA", 0, 9)
    with pytest.raises(ValueError, match="run the compaction again"):
        compaction.read()


def test_schema_inference_preserves_all_columns_and_partition_values(spark, tmp_path):
    write_partition_file(tmp_path / "table", "shop=007/day=1", 0, 1)
    pq.write_table(
        pa.table({"note": ["added later"]}),
        tmp_path / "table/shop=007/day=1/part-1.parquet",
    )
    compaction = Compaction.of_any_table(
        spark, str(tmp_path / "table"), str(tmp_path / "output")
    )
    compaction.run()
    assert len(list(tmp_path.glob("output/merged-*/shop=007/day=1/part-*"))) == 1
    assert_same_rows(
        compaction.read(), [(7, None, "007", "1"), (None, "added later", "007", "1")]
    )


def test_rejects_output_path_inside_source_table(spark, table):
    with pytest.raises(ValueError, match="twice"):
        Compaction(
            spark, str(table), str(table / "region=NA"), SCHEMA, ["region"]
        ).run()


def test_large_file_groups_are_compacted_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    plans, table = [], tmp_path / "table"

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        return write_capped(df, *args)

    monkeypatch.setattr(
        "tillhouse.layout.compaction.write_capped", capture_plan_and_write
    )
    partition_dirs = [
        "region=NA ",
        "region=a%2Fb%25",
        "region=007",
        "region=__HIVE_DEFAULT_PARTITION__",
    ]
    for partition_dir in partition_dirs:
        for file_id in ("1", "[2]", "{3}*", "a+b"):
            write_partition_file(table, partition_dir, file_id, 500)
    compaction = Compaction(
        spark, str(table), str(tmp_path / "output"), SCHEMA, ["region"]
    )
    compaction.run(SIZE)
    assert sorted(
        path.parent.name for path in tmp_path.glob("output/merged-*/*/part-*")
    ) == sorted(partition_dirs)
    assert_same_rows(compaction.read(), stored(spark, table))
    assert plans and not any("Exchange" in plan or "Sort" in plan for plan in plans)
