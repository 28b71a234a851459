"""Merge-on-read tables backed by a change log, with write cost proportional to the changes.

Readers merge the changes into current rows. Recent changes are compacted periodically, which limits
the number of files without rewriting older history.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators import sieve
from footfall.operators.dedup import get_latest_per_key
from footfall.sources.locations import Location
from footfall.sources.tables import TableLayout, CommitMetadata, Table

COMPACTION_INTERVAL = 32
_SEQUENCE, _PRESENT = "_sequence", "_present"
_UNFOLDED = "unfolded_folders"
_LAST_INSERTS = "last_insert_folders"


class ChangeLog(ABC):
    """A log of sequenced changes that compacts recent entries every ``fold_every`` appends."""

    def __init__(self, table: Table, key: Sequence[str], fold_every: int):
        self.table = table
        self.key = list(key)
        self.fold_every = fold_every

    def compact(self) -> None:
        """Compact the entire log."""
        self.table.rewrite(self._fold, marks={_UNFOLDED: []})

    @abstractmethod
    def _fold(self, log: DataFrame) -> DataFrame:
        """Merge the changes in ``log`` into one equivalent change per key."""

    def _append(
        self,
        changes: DataFrame,
        marks: CommitMetadata | None,
        staged: Sequence[str] = (),
    ) -> None:
        table = self.table
        sequence = table.mark(_SEQUENCE, 0) + 1
        added = [*staged, *table.write(changes.withColumn(_SEQUENCE, F.lit(sequence)))]
        uncompacted = [*table.mark(_UNFOLDED, []), *added]
        table.commit(
            added, marks={**(marks or {}), _SEQUENCE: sequence, _UNFOLDED: uncompacted}
        )
        if sequence % self.fold_every == 0:
            compacted = table.write(self._fold(table.read_folders(uncompacted)))
            table.commit(compacted, removed=uncompacted, marks={_UNFOLDED: []})


class KeyedTable(ChangeLog):
    """A table with one row per key that supports upserts and deletes."""

    def __init__(
        self,
        location: Location,
        layout: TableLayout,
        key: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        schema = (
            StructType(list(layout.schema))
            .add(_SEQUENCE, "long")
            .add(_PRESENT, "boolean")
        )
        log_layout = replace(layout, schema=schema)
        super().__init__(Table(location, log_layout), key, fold_every)

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda log: log,
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` may filter on key columns before merging."""
        latest = self._fold(key_filter(self.table.read(months)))
        return latest.filter(_PRESENT).drop(_SEQUENCE, _PRESENT)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Apply upserts and deletes by key; the upsert takes precedence if a key is in both."""
        self._append(self._changes(upserts, deletes), marks)

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.table.replace(_mark_as_inserts(df), {**(marks or {}), _UNFOLDED: []})

    def _changes(self, upserts: DataFrame, deletes: DataFrame | None) -> DataFrame:
        changes = upserts.withColumn(_PRESENT, F.lit(True))
        if deletes is None:
            return changes
        tombstones = deletes.select(*self.key, F.lit(False).alias(_PRESENT))
        return changes.unionByName(tombstones, allowMissingColumns=True)

    def _fold(self, log: DataFrame) -> DataFrame:
        return get_latest_per_key(log, self.key, [_SEQUENCE, _PRESENT])


class AppendOptimizedTable(KeyedTable):
    """A keyed table in which most keys are inserted once and never updated.

    Such rows are written and read without a shuffle. Inserts have sequence number 0, and each key
    has at most one, so only keys with a later change need to be merged.
    """

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda log: log,
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the current rows. The latest inserts have no updates yet, so they skip merging."""
        table = self.table
        folders = set(table.folders(months))
        last_insert_folders = set(table.mark(_LAST_INSERTS, []))
        latest = key_filter(table.read_folders(sorted(folders & last_insert_folders)))
        if remaining_folders := sorted(folders - last_insert_folders):
            latest = latest.union(
                self._fold(key_filter(table.read_folders(remaining_folders)))
            )
        return latest.filter(_PRESENT).drop(_SEQUENCE, _PRESENT)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        marks: CommitMetadata | None = None,
        inserts: DataFrame | None = None,
    ) -> None:
        """Apply the changes. Keys in ``inserts`` must be unique and in no other change so far."""
        staged = [] if inserts is None else self._write_inserts(inserts)
        marks = {**(marks or {}), _LAST_INSERTS: staged}
        self._append(self._changes(upserts, deletes), marks, staged)

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        old_folders = self.table.folders()
        staged = self._write_inserts(df)
        self.table.commit(
            staged, old_folders, {**(marks or {}), _UNFOLDED: [], _LAST_INSERTS: staged}
        )

    def _write_inserts(self, df: DataFrame) -> list[str]:
        return self.table.write(_mark_as_inserts(df), rebalance=False)

    def _fold(self, log: DataFrame) -> DataFrame:
        changed_fingerprints = sieve.fingerprints(
            log.filter(F.col(_SEQUENCE) > 0), self.key
        )
        flagged = sieve.mark(
            log, self.key, sieve.build(changed_fingerprints), "_revised"
        )
        merged = super()._fold(flagged.filter("_revised").select(log.columns))
        # Unchanged rows are always inserts; the explicit filter lets the scan skip change files.
        unchanged = flagged.filter(F.col(_SEQUENCE) == 0).filter("NOT _revised")
        return merged.union(unchanged.select(log.columns))


class CounterTable(ChangeLog):
    """A table with one row per key whose non-key columns are additive counters."""

    def __init__(
        self,
        location: Location,
        layout: TableLayout,
        key: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(Table(location, layout), key, fold_every)

    def read(self) -> DataFrame:
        """Return the current totals per key."""
        return self._fold(self.table.read())

    def add(self, counts: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Increment each key's totals by ``counts``."""
        self._append(counts, marks)

    def _fold(self, log: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in log.columns if name not in self.key
        ]
        return log.groupBy(self.key).agg(*sum_exprs)


def _mark_as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumns({_SEQUENCE: F.lit(0), _PRESENT: F.lit(True)})
