"""Tables stored as plain partitioned directories, shared by streaming jobs, batch jobs and Hive.

Spark's built-in writers are unsuitable for two reasons. The streaming file sink keeps its own metadata log,
which hides backfilled files and which Hive does not read. Overwrite mode deletes a partition before its
replacement is in place. Every write is therefore staged in a hidden directory and committed when complete::

    .writes/draft-*      write in progress; not recoverable if the job fails
    .writes/ready-<id>   fully staged; the next writer commits any remaining files
    .writes/done-<id>    commit marker that makes micro-batch replays idempotent
    .replaced/<id>       backup of overwritten data, subject to the owner's retention policy

Requires atomic renames, as Spark's streaming checkpoints do, and a single writer per table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from reqwatch.schemas import struct_of
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.literals import empty_df

# Characters that Spark and Hive percent-encode in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


class ConcurrentWriteError(RuntimeError):
    """Raised when a table is modified between being read and being overwritten."""


@dataclass(frozen=True)
class TableLayout:
    """Schema, file format and partitioning of a table.

    Rows are rebalanced into evenly sized files, so a large partition gets multiple files. Set ``keeps_order``
    to preserve the input order instead. ``subfolder`` is an optional second-level partition column.
    """

    schema: StructType
    format: str = "parquet"
    partition: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    keeps_order: bool = False
    subfolder: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in (self.partition, self.subfolder) if name]


class Table:
    """A file-based table. A write with the same ``write_id`` as the previous write is a no-op."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)
        # Track the files written by this instance; it never deletes any others.
        self._own_entries: dict[str, list[str]] = {}
        self._own_receipt: str | None = None

    def with_columns(self, **columns: DataType) -> Table:
        """Return a table at the same path with ``columns`` added to its schema."""
        return Table(
            self.spark,
            self.path,
            replace(self.layout, schema=struct_of(self.layout.schema, **columns)),
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values in sorted order."""
        return [_parse_partition_value(name) for name in self._entries()]

    def folder(self, partition: str) -> str:
        return f"{self.path}/{_format_partition_dir(self.layout.partition, partition)}"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        entries = self._entries(partitions)
        if not entries:
            return empty_df(self.spark, self.layout.schema)
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in entries]
        )
        reader = self.spark.read.format(self.layout.format).schema(self.layout.schema)
        return reader.load(paths, basePath=self.path, **self.layout.options).select(
            *self.layout.schema.names
        )

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._files.make_folder(self.path)

    def stream(self) -> DataFrame:
        """Stream existing and newly appended rows. Rewritten rows are emitted again."""
        self.create()
        reader = self.spark.readStream.format(self.layout.format).schema(
            self.layout.schema
        )
        return reader.load(self.path, **self.layout.options)

    def append(
        self, rows: DataFrame, write_id: str | None = None, *, rebalance: bool = True
    ) -> None:
        """Append ``rows``. For large writes to few partitions, disable ``rebalance`` to avoid the shuffle."""
        self._write(
            self._arranged(rows, rebalance),
            write_id,
            replaces=lambda staged_entries: [],
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        write_id: str | None = None,
        *,
        rebalance: bool = True,
        based_on: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table or, if given, ``partitions`` plus any other partitions present in ``rows``.

        If ``based_on`` is a read of this table, the write fails rather than overwrite files added after that read.
        """

        def get_entries_to_replace(staged_entries: list[str]) -> list[str]:
            entries = self._entries(
                None
                if partitions is None
                else {*partitions, *map(_parse_partition_value, staged_entries)}
            )
            if entries and based_on is not None:
                self._require_read(entries, based_on)
            return entries

        self._write(self._arranged(rows, rebalance), write_id, get_entries_to_replace)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: list[str] | None = None,
        write_id: str | None = None,
    ) -> None:
        """Apply ``transform`` to the table or the given partitions and overwrite them with the result."""
        self.recover()
        existing_df = self.read(partitions)
        self.replace(transform(existing_df), partitions, write_id, based_on=existing_df)

    def recover(self) -> None:
        """Complete any staged write whose commit was interrupted."""
        for name in self._files.names(f"{self.path}/.writes"):
            state, _, write_id = name.partition("-")
            if state == "ready":
                self._move_in(write_id)

    def has_stored(self, write_id: str) -> bool:
        """Recover interrupted commits, then return whether the last write had this ``write_id``."""
        self.recover()
        return self._files.exists(self._stage("done", write_id))

    def _entries(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List top-level entries: partition directories, or data files for an unpartitioned table."""
        if partitions is None:
            return self._files.names(self.path)
        # Check each partition individually so that a micro-batch never lists the entire table.
        names = {
            _format_partition_dir(self.layout.partition, value) for value in partitions
        }
        return sorted(
            name for name in names if self._files.exists(f"{self.path}/{name}")
        )

    def _require_read(self, entries: list[str], based_on: DataFrame) -> None:
        """Raise ``ConcurrentWriteError`` if files were added to ``entries`` after ``based_on`` was read.

        If ``based_on`` read none of these files, it has a different source and is meant to overwrite them all.
        """
        input_files = {path.rpartition("/")[2] for path in based_on.inputFiles()}
        current_files = {
            name
            for entry in entries
            for name in self._files.names(f"{self.path}/{entry}")
        }
        if current_files & input_files and current_files - input_files:
            raise ConcurrentWriteError(
                f"another job has added files to {self.path}; nothing was replaced"
            )

    def _stage(self, state: str, write_id: str) -> str:
        return f"{self.path}/.writes/{state}-{write_id}"

    def _write(
        self,
        rows: DataFrame,
        write_id: str | None,
        replaces: Callable[[list[str]], list[str]],
    ) -> None:
        write_id = write_id or uuid.uuid4().hex
        if self.has_stored(write_id):
            return
        staging_dir = self._stage("draft", uuid.uuid4().hex)
        rows.write.save(
            staging_dir,
            self.layout.format,
            partitionBy=self.layout.partition_columns,
            **self.layout.options,
        )
        staged_entries = {
            name: self._files.names(f"{staging_dir}/{name}")
            for name in self._files.names(staging_dir)
        }
        for name in replaces(list(staged_entries)):
            self._files.make_folder(f"{staging_dir}/_replaces/{name}")
        self._files.move(staging_dir, self._stage("ready", write_id))
        self._move_in(write_id)
        self._drop_own_leftovers(write_id)
        self._own_entries.update(staged_entries)
        self._own_receipt = self._stage("done", write_id)

    def _arranged(self, rows: DataFrame, rebalance: bool) -> DataFrame:
        rows = rows.select(*self.layout.schema.names)
        if rebalance and not self.layout.keeps_order:
            return rows.hint("rebalance", *self.layout.partition_columns)
        return rows

    def _move_in(self, write_id: str) -> None:
        """Commit a staged write entry by entry. Safe to retry, as progress is derived from directory listings."""
        fs = self._files
        ready_dir = self._stage("ready", write_id)
        backup_dir = f"{self.path}/.replaced/{write_id}"
        entries_to_replace = set(fs.names(f"{ready_dir}/_replaces")) - set(
            fs.names(backup_dir)
        )
        staged_entries = set(fs.names(ready_dir))
        if entries_to_replace:
            fs.make_folder(backup_dir)
        for name in sorted(entries_to_replace | staged_entries):
            if name in entries_to_replace:
                fs.move(f"{self.path}/{name}", f"{backup_dir}/{name}")
            if name in staged_entries:
                fs.move_or_merge(f"{ready_dir}/{name}", f"{self.path}/{name}")
        fs.move(ready_dir, self._stage("done", write_id))

    def _drop_own_leftovers(self, write_id: str) -> None:
        """Delete backups of this instance's own output and its previous commit marker.

        These would otherwise accumulate when a stream overwrites its output on every trigger.
        """
        fs = self._files
        backup_dir = f"{self.path}/.replaced/{write_id}"
        replaced_entries = fs.names(backup_dir)
        if replaced_entries and all(
            fs.names(f"{backup_dir}/{name}") == self._own_entries.get(name)
            for name in replaced_entries
        ):
            fs.remove(backup_dir)
        for name in replaced_entries:
            self._own_entries.pop(name, None)
        if self._own_receipt:
            fs.remove(self._own_receipt)


def _format_partition_dir(column: str, value: str) -> str:
    return (
        f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
    )


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
