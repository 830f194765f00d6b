"""A versioned Parquet table with snapshot isolation for readers and atomic, crash-safe commits.

Each change is written to a new subfolder and is committed when Spark writes its ``_SUCCESS`` marker there::

    snapshot-0000000004/    the full table at version 4
    changes-0000000005/     the rows upserted in version 5

Once a stream has written to the table, folder names end with the stream id and its last committed batch number.
Nothing is renamed or deleted, so this works on object stores. Only one writer at a time is supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import latest_per_key, union_all
from tillhouse.sinks.replace import create_overwrite_writer
from tillhouse.sources.files import (
    list_child_names,
    exists,
    get_folder_size_bytes,
    join_path,
)

# Changes are compacted into a new snapshot once they reach this fraction of the snapshot size or this many folders.
# The ratio keeps the rewrite cost proportional to the amount of changed data.
_COMPACTION_RATIO_THRESHOLD = 0.5
_COMPACTION_FOLDER_THRESHOLD = 64

_FOLDER_NAME_PATTERN = re.compile(r"(snapshot|changes)-([0-9]+)(?:-([\w-]+)-([0-9]+))?")
_VERSION_COLUMN = "_version"


class StreamBatch(NamedTuple):
    """A micro-batch identifier. ``stream_id`` is stable as long as the stream uses the same checkpoint."""

    stream_id: str
    number: int


class _VersionFolder(NamedTuple):
    """A snapshot or changes subfolder. Within a version, the snapshot sorts after the changes it includes."""

    version: int
    is_snapshot: bool
    last_batch: StreamBatch | None

    @property
    def name(self) -> str:
        kind = "snapshot" if self.is_snapshot else "changes"
        return "-".join(
            [kind, f"{self.version:010d}", *map(str, self.last_batch or ())]
        )

    @property
    def order(self) -> tuple[int, bool]:
        return self.version, self.is_snapshot


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, deduplicated on ``keys``.

    For each key, the row with the greatest ``newest_by`` values is kept, with ties broken by the latest version.
    A table without keys is append-only.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed yet."""
        parts = self._live_parts()
        return parts[-1].version if parts else None

    def next_version(self) -> int:
        """Return the version number for the next change."""
        version = self.version()
        return 0 if version is None else version + 1

    def last_batch(self) -> StreamBatch | None:
        """Return the last micro-batch committed to this table, if any."""
        parts = self._live_parts()
        return parts[-1].last_batch if parts else None

    def read(self) -> DataFrame:
        """Read the latest committed version. Subsequent writes do not affect the result."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"no complete version of a table in {self.path}")
        snapshot = self.spark.read.parquet(self._folder(parts[0]))
        if len(parts) == 1:
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        if not self.keys:
            return reader.parquet(*map(self._folder, parts))
        versioned_df = union_all(
            reader.parquet(self._folder(part)).withColumn(
                _VERSION_COLUMN, F.lit(part.version)
            )
            for part in parts
        )
        return latest_per_key(
            versioned_df, self.keys, [*self.newest_by, _VERSION_COLUMN]
        ).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be derived from this table, as a full snapshot at the next version."""
        self._write(rows, _VersionFolder(self.next_version(), True, self.last_batch()))
        return self.read()

    def upsert(self, rows: DataFrame, batch: StreamBatch | None = None) -> bool:
        """Upsert ``rows`` as the next version.

        Returns False without writing if the same stream has already committed ``batch``.
        """
        version = self.next_version()
        last_batch = self.last_batch()
        if (
            batch
            and last_batch
            and batch.stream_id == last_batch.stream_id
            and batch.number <= last_batch.number
        ):
            return False
        if self.newest_by:
            rows = latest_per_key(rows, self.keys, self.newest_by)
        self._write(rows, _VersionFolder(version, version == 0, batch or last_batch))
        if version and self._has_many_changes():
            self.compact()
        return True

    def compact(self) -> None:
        """Compact pending changes into a snapshot: a plain Parquet folder with one row per key."""
        parts = self._live_parts()
        if len(parts) > 1:
            self._write(self.read(), parts[-1]._replace(is_snapshot=True))

    def superseded_folders(self) -> list[str]:
        """List the subfolders that new readers no longer need, so a retention policy can expire them."""
        live_parts = self._live_parts()
        return [
            self._folder(part)
            for part in self._all_parts()
            if live_parts and part.order < live_parts[0].order
        ]

    def _has_many_changes(self) -> bool:
        snapshot_size, *change_sizes = [
            get_folder_size_bytes(self.spark, self._folder(part))
            for part in self._live_parts()
        ]
        return (
            len(change_sizes) >= _COMPACTION_FOLDER_THRESHOLD
            or sum(change_sizes) >= _COMPACTION_RATIO_THRESHOLD * snapshot_size
        )

    def _write(self, rows: DataFrame, part: _VersionFolder) -> None:
        folder = self._folder(part)
        writer = create_overwrite_writer(rows, folder)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )

    def _live_parts(self) -> list[_VersionFolder]:
        """Return the latest committed snapshot and the changes committed after it, oldest first."""
        live_parts = []
        for part in reversed(self._all_parts()):
            if exists(self.spark, join_path(self._folder(part), "_SUCCESS")):
                live_parts.insert(0, part)
                if part.is_snapshot:
                    break
        return live_parts

    def _all_parts(self) -> list[_VersionFolder]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        parts = (
            _VersionFolder(
                int(version),
                kind == "snapshot",
                StreamBatch(stream_id, int(batch_id)) if stream_id else None,
            )
            for kind, version, stream_id, batch_id in (
                match.groups() for match in matches if match
            )
        )
        return sorted(parts, key=lambda part: part.order)

    def _folder(self, part: _VersionFolder) -> str:
        return join_path(self.path, part.name)
