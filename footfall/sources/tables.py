"""Parquet tables with atomic writes.

Spark writes each change to a new folder under ``data/``. A small versioned commit then adds it to
the table's active folders. A job that fails before committing leaves the table unchanged, and
readers are isolated from rewrites. Files are never deleted or overwritten; unreferenced ones are
listed by :meth:`Table.unused_folders`. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from footfall.functions.times import event_day, month_key
from footfall.sources.literals import create_literal_df
from footfall.sources.locations import Location
from footfall.sources.manifests import Commit, Manifests

MONTH_COLUMN = "event_month"
_WRITE_COLUMN = "write"
_EMPTY_PARTITION = f"{_WRITE_COLUMN}=blank"
_LAST_APPEND = "last_append"
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning column and sort order within each file.

    Partitions are the months of a date or timestamp, such as 202403, or ``hash_parts`` buckets.
    """

    schema: StructType
    split_by: str | None = None
    sort_by: tuple[str, ...] = ()
    hash_parts: int | None = None

    @property
    def part_name(self) -> str:
        """The partition column name used in folder paths."""
        return "part" if self.hash_parts else MONTH_COLUMN

    def cluster(self) -> Column:
        """Return the key that clusters a large table's rows into files: day or hash bucket."""
        if self.hash_parts:
            return F.pmod(F.xxhash64(self.split_by), F.lit(self.hash_parts))
        is_timestamp = isinstance(self.schema[self.split_by].dataType, TimestampType)
        return event_day(self.split_by) if is_timestamp else F.col(self.split_by)

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.cluster() if self.hash_parts else month_key(self.cluster())


class Table:
    """A table stored in a folder. Reads as empty if it has never been written."""

    def __init__(self, location: Location, layout: TableLayout):
        self.spark = location.spark
        self.location = location
        self.layout = layout
        self._data = location / "data"
        self.manifests = Manifests(location)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.manifests.version() > 0

    def create(self) -> None:
        """Create the table if it does not exist, recording its column types and comments."""
        layout_file = self.location / "layout.json"
        if not layout_file.exists():
            layout = {**vars(self.layout), "schema": self.layout.schema.jsonValue()}
            layout_file.create_text(json.dumps(layout, indent=2))
        if not self.exists():
            self.commit()

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """List the active data folders, optionally limited to the given partitions."""
        _, folders = self.manifests.current()
        if partitions is None:
            return folders
        partition_names = {
            f"{self.layout.part_name}={partition}" for partition in partitions
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def mark(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for a key."""
        return self.manifests.mark(key, default)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. Files outside the requested partitions are never listed."""
        return self.read_folders(self.folders(partitions))

    def read_earlier(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, excluding those added by the latest commit."""
        last_added = self._last_added()
        return self.read_folders(
            [folder for folder in self.folders(partitions) if folder not in last_added]
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, which are immutable."""
        if not folders:
            return create_literal_df(self.spark, [], self.layout.schema)
        paths = [(self._data / folder).literal for folder in folders]
        return self.spark.read.schema(self.layout.schema).parquet(*paths)

    def stream(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders as a stream that skips already processed files."""
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "maxFileAge", "36500d"
        )
        path_glob = f"{self._data.literal}/{{{','.join(folders)}}}"
        return reader.parquet(path_glob, recursiveFileLookup=True)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Collect the partition values of ``df``; the month or bucket count bounds the result."""
        return sorted(
            partition
            for (partition,) in df.select(self.layout.part()).distinct().collect()
        )

    def last_parts(self) -> list[int]:
        """List the partitions the latest commit wrote, without a scan. Partitioned tables only."""
        return sorted({int(folder.rpartition("=")[2]) for folder in self._last_added()})

    def query(self) -> str:
        """Return SQL that selects the rows committed by any writer as of execution time.

        The query reads the commit log and prunes inactive folders. Partitioned tables also expose
        ``event_month`` or ``part``; filtering on that column enables partition pruning.
        """
        partition_cols = [self.layout.part_name] if self.layout.split_by else []
        if not self.folders():
            # Spark SQL needs at least one file to infer the schema.
            self.create()
            placeholder = self._data / "/".join(
                [_EMPTY_PARTITION, *[f"{name}=0" for name in partition_cols]]
            )
            self.read().write.mode("ignore").parquet(placeholder.path)
        folder_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in (_WRITE_COLUMN, *partition_cols)
        )
        return f"""
            WITH commits AS (
                SELECT from_json(value, 'added array<string>, removed array<string>') AS change
                FROM {self.manifests.commit_folder.relation("text", "*.json")}
            )
            SELECT * EXCEPT ({_WRITE_COLUMN}) FROM {self._data.relation("parquet")}
            WHERE array_contains((
                SELECT array_except(
                    flatten(collect_list(change.added)), flatten(collect_list(change.removed))
                ) FROM commits
            ), {folder_expr})"""

    def register(self, view_name: str) -> None:
        """Register a temporary view that reflects the latest commits from any writer."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {self.query()}"
        )

    def append(
        self, df: DataFrame, marks: CommitMetadata | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Append rows and return them read back from storage."""
        added = self.write(df, rebalance)
        self.commit(added, marks=marks)
        return self.read_folders(added)

    def append_once(
        self, df: DataFrame, marks: CommitMetadata, rebalance: bool = True
    ) -> DataFrame:
        """Append rows unless the previous call had the same ``marks``; return the stored rows."""
        last_append = self.mark(_LAST_APPEND)
        if not last_append or last_append["marks"] != marks:
            last_append = {"marks": dict(marks), "folders": self.write(df, rebalance)}
            self.commit(last_append["folders"], marks={_LAST_APPEND: last_append})
        return self.read_folders(last_append["folders"])

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(lambda _: df, marks=marks)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[int] | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the given partitions (all by default) by applying ``transform`` to their rows."""
        old_folders = self.folders(partitions)
        self.commit(
            self.write(transform(self.read_folders(old_folders))),
            removed=old_folders,
            marks=marks,
        )

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.commit(removed=self.folders())

    def write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Write rows to new folders, which are not part of the table until they are committed.

        Rebalancing by day coalesces small days and splits large ones, giving evenly sized files
        that each hold one day in a large table. Input clustered by time can skip the shuffle.
        """
        write_folder = f"{_WRITE_COLUMN}=w{uuid.uuid4().hex}"
        target = self._data / write_folder
        df = df.selectExpr(self.layout.schema.names).to(self.layout.schema)
        layout, partition_cols = self.layout, []
        if layout.split_by:
            partition_cols = [layout.part_name]
            if rebalance:
                df = df.withColumn(*partition_cols, layout.cluster()).hint(
                    "rebalance", *partition_cols
                )
            df = df.withColumn(*partition_cols, layout.part())
        elif rebalance:
            df = df.hint("rebalance")
        if sort_cols := [*partition_cols, *self.layout.sort_by]:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.partitionBy(*partition_cols).parquet(target.path)
        if not partition_cols:
            return [write_folder]
        return sorted(self._part_folders(write_folder))

    def commit(
        self,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        marks: CommitMetadata | None = None,
        merges_new_rows: bool = False,
    ) -> None:
        """Atomically add and remove folders and update commit metadata.

        Incremental consumers treat a commit that removes folders as a rewrite of existing rows
        and skip it, unless ``merges_new_rows`` is set.
        """
        has_new_rows = merges_new_rows or not removed
        self.manifests.add(
            Commit(list(added), list(removed), dict(marks or {}), has_new_rows)
        )

    def unused_folders(self) -> list[str]:
        """List paths of superseded or uncommitted writes. Purge only while the table is idle."""
        data_dir = self._data
        active_folders = set(self.folders())
        active_writes = {folder.split("/")[0] for folder in active_folders}
        unused = list(data_dir.entries().keys() - active_writes - {_EMPTY_PARTITION})
        for write_folder in active_writes:
            unused += [
                folder
                for folder in self._part_folders(write_folder)
                if folder not in active_folders
            ]
        return sorted((data_dir / folder).path for folder in unused)

    def _last_added(self) -> set[str]:
        version = self.manifests.version()
        commits = self.manifests.commits(max(version - 1, 0), version)
        return {folder for commit in commits for folder in commit.added}

    def _part_folders(self, write_folder: str) -> list[str]:
        prefix = f"{self.layout.part_name}="
        return [
            f"{write_folder}/{e}"
            for e in (self._data / write_folder).entries()
            if e.startswith(prefix)
        ]
