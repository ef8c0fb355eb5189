"""Parquet tables that apply each batch of changes exactly once.

A batch is written to a hidden staging directory and committed by renaming it to ``<number>.<kind>.<batch id>``.
The directory names therefore act as the commit log, and a failure before the rename leaves the
table unchanged. This requires a filesystem with atomic directory renames and a single writer at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karyoflow.storage.files import Files

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class Batch(NamedTuple):
    """Metadata for a committed batch."""

    number: int
    kind: str
    batch_id: str
    path: str


class BatchFolder:
    """A directory with one subdirectory per committed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = Files(spark)

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        committed = []
        for name, path in self.files.children(self.path).items():
            number, kind, batch_id = name.removeprefix("batch=").split(".", 2)
            committed.append(Batch(int(number), kind, unquote(batch_id), path))
        return sorted(committed)

    def applied(self) -> set[str]:
        """Return the IDs of the committed batches."""
        return {batch.batch_id for batch in self.batches()}

    @contextmanager
    def adding(
        self, batch_id: str, committed: Sequence[Batch], kind: str = _CHANGES
    ) -> Iterator[str]:
        """Yield a staging path and, if the block succeeds, commit it as the next batch after ``committed``."""
        with self.files.staging(self.path) as staging_dir:
            number = committed[-1].number + 1 if committed else 0
            name = f"batch={number:08d}.{kind}.{quote(batch_id, safe='')}"
            yield f"{staging_dir}/batch"
            self.files.rename(f"{staging_dir}/batch", f"{self.path}/{name}")


class AppendTable(BatchFolder):
    """An append-only table. Filters on ``partition_by`` prune partitions; those on ``sort_by`` skip row groups and pages.

    Writes do not shuffle: each task sorts its own rows and writes a file to each partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Append rows unless this batch is already committed. Returns whether they were appended."""
        committed = self.batches()
        if any(batch.batch_id == batch_id for batch in committed):
            return False
        df = _columns(df, self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        with self.adding(batch_id, committed) as path:
            df.write.partitionBy(*self.partition_by).parquet(path, compression="zstd")
        return True

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._scan([self.path] if self.batches() else [])

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._scan(
            [batch.path for batch in self.batches() if batch.batch_id == batch_id]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return _columns(
            self.spark.read.schema(self.schema).parquet(*paths), self.schema
        )


class MergeTable(BatchFolder):
    """A merge-on-read table that supports upserts by key.

    ``combine`` merges existing rows and changes, which share one schema; applying it incrementally
    must give the same result as applying it once. A batch normally stores only its changes, which
    are merged on read. Once the changes are larger than the last snapshot, the next batch compacts the
    table into a new snapshot, so write cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 64,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.combine = combine
        self.max_pending = max_pending

    def merge(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply changes unless this batch is already committed. Returns whether they were applied."""
        committed = self.batches()
        if any(batch.batch_id == batch_id for batch in committed):
            return False
        changes = _columns(changes, self.schema)
        active_batches = _get_active_batches(committed)
        kind = _SNAPSHOT if self._needs_snapshot(active_batches) else _CHANGES
        df = (
            self.combine(self._stored(active_batches).unionByName(changes))
            if kind == _SNAPSHOT
            else changes
        )
        with self.adding(batch_id, committed, kind) as path:
            df.write.parquet(path)
        return True

    def read(self) -> DataFrame:
        """Read the current table state, with all committed batches merged."""
        return self.combine(self._stored(_get_active_batches(self.batches())))

    def _stored(self, active_batches: Sequence[Batch]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(batch.path for batch in active_batches)
        )

    def _needs_snapshot(self, active_batches: Sequence[Batch]) -> bool:
        sizes = [self.files.size(batch.path) for batch in active_batches]
        return len(sizes) > self.max_pending or sum(sizes[1:]) > sum(sizes[:1])


def _get_active_batches(batches: Sequence[Batch]) -> Sequence[Batch]:
    """Return the latest snapshot and the change batches that follow it."""
    return batches[
        max(
            (index for index, batch in enumerate(batches) if batch.kind == _SNAPSHOT),
            default=0,
        ) :
    ]


def _columns(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema."""
    return df.to(StructType.fromDDL(schema))
