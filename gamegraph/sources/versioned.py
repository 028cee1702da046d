"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new directory and is committed once a numbered manifest references it. An
interrupted job therefore leaves the table unchanged, and a write whose label is already committed
is skipped. Concurrent writers are not supported.

Appended parts are compacted in tiers, and the latest manifest is found by binary search. Reads and
writes never list the table directory, and their overhead is logarithmic in the number of writes.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gamegraph.sources import files

_PARTS_PER_MERGE = 16
_SECONDS_FOR_READERS = 24 * 3600
_SLICE = "slice"


class _ManifestEntry(NamedTuple):
    """A data directory. ``tier`` is its compaction level, or None for a full snapshot."""

    name: str
    tier: int | None


class _Manifest(NamedTuple):
    version: int
    label: str | None
    folders: Sequence[_ManifestEntry]


class VersionedTable:
    """A table consisting of its latest full snapshot and the parts appended since.

    An instance sees the table as of first access, plus its own writes. It deletes only directories
    that it wrote and later superseded, after a one-day retention period. ``partition_by`` may name
    an integer column, which `read` can then use for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._head.version

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label == self._head.label or files.exists(
            self.spark, self._receipt(label)
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read committed rows, optionally only from ``partitions``. A new table reads as empty."""
        return self._rows(self._head.folders, partitions)

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the latest full snapshot."""
        return self._rows(
            [entry for entry in self._head.folders if entry.tier is not None]
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless a write with this label has been committed."""
        if self.has(label):
            return
        entries, tier = [*self._head.folders, self._write(rows, 0)], 0
        while sum(entry.tier == tier for entry in entries) >= _PARTS_PER_MERGE:
            tier_rows = self._rows([entry for entry in entries if entry.tier == tier])
            rebalanced = tier_rows.hint(
                "rebalance", *filter(None, [self._partition_by])
            )
            entries, tier = [entry for entry in entries if entry.tier != tier], tier + 1
            entries.append(self._write(rebalanced, tier))
        self._commit(entries, label)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with these rows, unless this label has already been committed."""
        if not self.has(label):
            self._commit([self._write(rows, None)], label)

    def _rows(
        self,
        entries: Sequence[_ManifestEntry],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{entry.name}" for entry in entries]
        if partitions is not None:
            pattern = f"{_SLICE}={{{','.join(map(str, partitions))}}}"
            paths = [
                match
                for path in paths
                for match in files.glob_paths(self.spark, path, pattern)
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(files.escape_glob, paths), recursiveFileLookup=True)

    def _write(self, rows: DataFrame, tier: int | None) -> _ManifestEntry:
        name = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*StructType.fromDDL(self.schema).names)
        writer = rows.write
        if self._partition_by:
            writer = rows.withColumn(
                _SLICE, rows[self._partition_by]
            ).write.partitionBy(_SLICE)
        writer.parquet(f"{self.path}/{name}")
        self._written.add(name)
        return _ManifestEntry(name, tier)

    def _commit(self, entries: Sequence[_ManifestEntry], label: str) -> None:
        """Write a marker file for the previous label, then commit a new manifest.

        The marker is needed because each manifest stores only its own label.
        """
        head = _Manifest(self.version + 1, label, entries)
        manifest_path = self._manifest(head.version)
        temp_path = f"{self.path}/_log/{uuid.uuid4().hex}.draft"
        if self.exists():
            files.write_text_file(self.spark, self._receipt(self._head.label))
        files.write_text_file(self.spark, temp_path, json.dumps(head))
        if files.exists(self.spark, manifest_path):
            raise RuntimeError(f"two jobs are writing to {self.path} at the same time")
        files.rename(self.spark, temp_path, manifest_path)
        self._head = head
        self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        now = time.monotonic()
        active_names = {entry.name for entry in self._head.folders}
        self._superseded.extend((now, name) for name in self._written - active_names)
        self._written &= active_names
        while self._superseded and self._superseded[0][0] <= now - _SECONDS_FOR_READERS:
            files.remove_folder(
                self.spark, f"{self.path}/{self._superseded.popleft()[1]}"
            )

    @cached_property
    def _head(self) -> _Manifest:
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return _Manifest(0, None, [])
        _, label, entries = json.loads(
            files.read_text_file(self.spark, self._manifest(latest_version))
        )
        return _Manifest(
            latest_version, label, [_ManifestEntry(*entry) for entry in entries]
        )

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_log/{version:08d}.json"

    def _receipt(self, label: str) -> str:
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a label may hold only letters, digits, '-' and '_': {label!r}"
            )
        return f"{self.path}/_log/labels/{label}"


class SummaryTable(VersionedTable):
    """An incrementally updated table of aggregates, such as counts per key.

    ``combine`` reduces partial aggregates to one row per key and must accept its own output. Each
    update is stored as a separate part, so its cost depends on the update's size, not the table's.
    Parts are combined on read and compacted into a new snapshot every ``max_parts`` updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = _PARTS_PER_MERGE - 1,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._max_parts = min(max_parts, _PARTS_PER_MERGE - 1)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read and combine the partial aggregates."""
        parts = super().read(partitions)
        return self._combine(parts) if len(self._head.folders) > 1 else parts

    def update(self, aggregates: DataFrame, label: str) -> None:
        """Merge aggregates into the table, unless an update with this label has been committed."""
        if len(self._head.folders) < self._max_parts:
            self.append(self._combine(aggregates), label)
        else:
            self.replace(self._combine(aggregates.unionByName(super().read())), label)
