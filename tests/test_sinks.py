"""Tests for sink file layout and overwrite protection."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.faults import INJECTED_FAULT_MESSAGE, inject_failure
from tests.support.results import assert_same_rows, list_data_files, read_parquet_column
from tillhouse.sinks import parquet
from tillhouse.sinks.csv import write_csv
from tillhouse.sinks.sizing import FileSize, FileSizeError
from tillhouse.sinks.versioned import StreamBatch, VersionedTable
from tillhouse.sources.tables import create_dataframe

SMALL_FILE_SIZE = FileSize(100_000)


def make_incompressible_df(spark, num_partitions=4):
    """Build about 700 kB of incompressible data with 90% of the rows in one region."""
    return spark.range(10_000, numPartitions=num_partitions).select(
        "id",
        F.when(F.col("id") % 10 > 0, "NA")
        .when(F.col("id") % 20 == 0, "EU")
        .alias("region"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )


def sizes(directory) -> list[int]:
    return [path.stat().st_size for path in list_data_files(directory)]


@pytest.mark.parametrize("input_files", [1, 40])
def test_sized_write_splits_and_compacts_files_to_target_size(
    spark, tmp_path, input_files
):
    source_df = parquet.write_parquet(
        make_incompressible_df(spark, input_files), str(tmp_path / "source")
    )
    assert_same_rows(
        parquet.write_sized(source_df, str(tmp_path / "sized"), SMALL_FILE_SIZE),
        source_df,
    )
    file_sizes = sizes(tmp_path / "sized")
    assert max(file_sizes) <= SMALL_FILE_SIZE.max_bytes
    assert len(file_sizes) <= math.ceil(sum(file_sizes) / SMALL_FILE_SIZE.min_bytes)


@pytest.mark.parametrize(
    "write", [parquet.write_partitioned, parquet.write_finely_partitioned]
)
def test_partitioned_write_splits_only_skewed_partition(spark, tmp_path, write):
    assert_same_rows(
        write(
            make_incompressible_df(spark), str(tmp_path), ["region"], SMALL_FILE_SIZE
        ),
        make_incompressible_df(spark),
    )
    assert max(sizes(tmp_path)) <= SMALL_FILE_SIZE.max_bytes
    assert len(list_data_files(tmp_path / "region=NA")) > 1
    assert len(list_data_files(tmp_path / "region=EU")) == 1


def test_write_evenly_balances_rows_across_files(spark, tmp_path):
    parquet.write_evenly(make_incompressible_df(spark), str(tmp_path), 7)
    row_counts = [
        len(read_parquet_column(path, "id")) for path in list_data_files(tmp_path)
    ]
    assert len(row_counts) == 7
    assert max(row_counts) - min(row_counts) <= 4


def test_single_file_is_sorted(spark, tmp_path):
    parquet.write_single_file(spark.range(100), str(tmp_path), [F.desc("id")])
    [path] = list_data_files(tmp_path)
    assert read_parquet_column(path, "id") == list(reversed(range(100)))


def test_clustered_write_sorts_globally_and_splits_hot_key_across_files(
    spark, tmp_path
):
    df = spark.range(12_000, numPartitions=12).select(
        (F.col("id") % 2 * F.hash("id")).alias("key")
    )
    parquet.write_clustered(df, str(tmp_path), ["key"], files=6)
    keys_per_file = [
        read_parquet_column(path, "key") for path in list_data_files(tmp_path)
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert sum(map(len, keys_per_file)) == 12_000
    assert max(map(len, keys_per_file)) < 3500


def test_csv_files_respect_row_limit_and_include_header(spark, tmp_path):
    write_csv(spark.range(10, numPartitions=1), str(tmp_path), max_rows_per_file=4)
    assert [path.read_text().split()[:2] for path in list_data_files(tmp_path)] == [
        ["id", "0"],
        ["id", "4"],
        ["id", "8"],
    ]


class TestReplacing:
    def test_rerun_overwrites_complete_and_partial_output(self, spark, tmp_path):
        parquet.write_partitioned(
            make_incompressible_df(spark), str(tmp_path), ["region"]
        )
        # Simulate the files left behind by an interrupted write.
        (tmp_path / "_temporary" / "0").mkdir(parents=True)
        (tmp_path / "region=EU" / "part-99999.parquet").write_text("cut short")
        eu_df = make_incompressible_df(spark).filter("region = 'EU'")
        assert_same_rows(
            parquet.write_partitioned(eu_df, str(tmp_path), ["region"]), eu_df
        )
        assert not (tmp_path / "region=NA").exists()

    @pytest.mark.parametrize("target", ["my lake/day=1", "my lake/day=1/", "my lake"])
    def test_rejects_output_path_containing_input(self, spark, tmp_path, target):
        source_df = parquet.write_parquet(
            spark.range(5), str(tmp_path / "my lake" / "day=1")
        )
        with pytest.raises(ValueError, match="holds the input"):
            parquet.write_parquet(source_df, f"{tmp_path}/{target}")
        assert source_df.count() == 5

    def test_allows_writing_to_sibling_of_input_path(self, spark, tmp_path):
        source_df = parquet.write_parquet(spark.range(5), str(tmp_path / "orders_old"))
        assert parquet.write_parquet(source_df, str(tmp_path / "orders")).count() == 5

    @pytest.mark.parametrize("target", ["", "notes.txt"])
    def test_does_not_overwrite_unrelated_files(self, spark, tmp_path, target):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(ValueError, match="other than an earlier output"):
            write_csv(spark.range(5), str(tmp_path / target))
        assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_sized_write_raises_when_target_size_cannot_be_met(spark, tmp_path):
    oversized_row_df = make_incompressible_df(spark).agg(
        F.collect_list("payload").alias("payloads")
    )
    with pytest.raises(FileSizeError):
        parquet.write_sized(oversized_row_df, str(tmp_path), SMALL_FILE_SIZE)


def test_csv_write_produces_one_file_per_partition_regardless_of_size(spark, tmp_path):
    write_csv(spark.range(4_200_000, numPartitions=2), str(tmp_path))
    assert len(list_data_files(tmp_path)) == 2


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), keys=["key"])

    @staticmethod
    def rows(spark, *rows):
        return create_dataframe(spark, rows, "key bigint, value bigint")

    def test_read_raises_before_first_commit(self, table):
        assert table.version() is None
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_failed_write_preserves_previous_version_and_can_be_retried(
        self, spark, table
    ):
        table.replace(self.rows(spark, (1, 1)))
        doubled_df = table.read().withColumn("value", F.col("value") * 2)
        with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
            table.replace(inject_failure(doubled_df))
        assert_same_rows(table.read(), [(1, 1)])
        assert_same_rows(table.replace(doubled_df), [(1, 2)])

    def test_readers_have_snapshot_isolation(self, spark, table):
        snapshot_df = table.replace(self.rows(spark, (1, 1)))
        table.replace(self.rows(spark, (2, 2)))
        assert_same_rows(snapshot_df, [(1, 1)])

    def test_upsert_merges_by_key_and_skips_replayed_batch(self, spark, table):
        assert table.upsert(
            self.rows(spark, (1, 1), (None, 1), (2, 1)), StreamBatch("a-1", 0)
        )
        assert table.upsert(self.rows(spark, (None, 2), (3, 2)), StreamBatch("a-1", 1))
        assert not table.upsert(self.rows(spark, (1, 9)), StreamBatch("a-1", 1))
        assert_same_rows(table.read(), [(1, 1), (None, 2), (2, 1), (3, 2)])

    def test_replay_detection_ignores_unrelated_commits(self, spark, table):
        table.replace(self.rows(spark, (1, 1)))
        assert table.upsert(self.rows(spark, (2, 1)), StreamBatch("a", 0))
        table.replace(table.read())
        assert not table.upsert(self.rows(spark, (2, 9)), StreamBatch("a", 0))
        assert table.upsert(self.rows(spark, (3, 1)), StreamBatch("a", 1))
        assert table.upsert(self.rows(spark, (4, 1)), StreamBatch("b", 0))
        assert_same_rows(table.read(), [(key, 1) for key in range(1, 5)])

    def test_upsert_ignores_stale_records(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), keys=["key"], newest_by=["value"])
        table.upsert(self.rows(spark, (1, 5), (1, 4), (2, 5)))
        table.upsert(self.rows(spark, (1, 3), (2, 6)))
        assert_same_rows(table.read(), [(1, 5), (2, 6)])

    def test_small_upsert_defers_table_rewrite_until_compaction(
        self, spark, table, tmp_path
    ):
        table.replace(
            spark.range(20_000).select(
                F.col("id").alias("key"), F.xxhash64("id").alias("value")
            )
        )
        table.upsert(self.rows(spark, (1, 0)))
        assert table.superseded_folders() == []
        uncompacted_df = table.read()
        table.compact()
        assert table.superseded_folders() == [
            f"{tmp_path}/snapshot-0000000000",
            f"{tmp_path}/changes-0000000001",
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/snapshot-0000000001"), uncompacted_df
        )
