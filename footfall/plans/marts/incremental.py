"""Incremental maintenance of the current hits table and the marketing mart.

A new row can affect any earlier date: it may supersede a page view, freeing that page-view ID for
an older hit, or take over an ID from a hit in another month. Updates are therefore driven by the
affected IDs rather than by a date range. Every step recomputes from silver and is idempotent.

A row with a unique user/time key and a unique ID is current and affects no other hit. Such rows are
identified by their keys alone and inserted directly; only the rest go through full deduplication.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators import sieve
from footfall.operators.dedup import USER_TIME_KEY, current_hits
from footfall.operators.groups import look_up
from footfall.operators.intervals import TimeRanges
from footfall.plans.marts.marketing_mart import MART_INPUTS, MART_KEY, marketing_mart
from footfall.schemas import MARKETING_MART, SILVER
from footfall.sources.changelog import AppendOptimizedTable
from footfall.sources.literals import create_literal_df
from footfall.sources.locations import Location
from footfall.sources.scratch import materialize
from footfall.sources.tables import TableLayout, CommitMetadata, Table
from footfall.sources.warehouse import Warehouse

# Event dates to select, or None for all dates.
Days = Collection[date] | None
# Returns at least the silver rows with an event time in the given months (None for all months).
SilverReader = Callable[[Collection[int] | None], DataFrame]

ID_BUCKETS = 16

_MEASURES = [name for name in MARKETING_MART.names if name not in MART_KEY]
_ID = ("watch_id",)
_ID_COLUMNS = [*_ID, *USER_TIME_KEY, "event_date"]
_SILVER_VERSION = "silver_version"
_ID_PARTS = "parts"
# Exceeds the row count of any key; a key with more rows would only add a pre-filter false positive.
_NEW_ROW_WEIGHT = 2.0**40


class CurrentHitsTable:
    """Persisted current (deduplicated) silver hits, optionally limited to a subset of columns.

    A narrow index table records where each page-view ID occurs. It is hashed by ID into
    ``id_parts`` buckets, fixed at the first write, and an update reads only the buckets of its IDs.
    """

    def __init__(
        self,
        location: Location,
        columns: Collection[str] = SILVER.names,
        id_parts: int = ID_BUCKETS,
    ):
        # With the date in the key, selected dates can be read without merging changes to other dates.
        key = ("watch_id", "event_date")
        schema = StructType([f for f in SILVER if f.name in key or f.name in columns])
        self.stored = AppendOptimizedTable(
            location, TableLayout(schema, "event_date", ("event_date",)), key
        )
        self.table = self.stored.table
        index_schema = StructType([SILVER[name] for name in _ID_COLUMNS])
        index_layout = TableLayout(
            index_schema,
            "watch_id",
            ("watch_id",),
            self.table.mark(_ID_PARTS, id_parts),
        )
        self.ids = Table(location / "ids", index_layout)

    def read(self, days: Days = None) -> DataFrame:
        """Read the current hits for the given dates, or for all dates by default."""
        return self.stored.read(
            lambda log_df: log_df.filter(_date_filter(days)),
            _get_month_partitions(days),
        )

    def update(
        self,
        silver: SilverReader,
        new_rows: DataFrame | None,
        marks: CommitMetadata | None = None,
        previous_silver: SilverReader | None = None,
    ) -> DataFrame | None:
        """Merge ``new_rows``, which must already be in silver; if None, rebuild from all of silver.

        ``previous_silver`` reads silver without the new rows, so lookups can avoid rescanning them.
        Returns one row per ``event_date`` whose hits may have changed, or None after a full rebuild.
        """
        if new_rows is None or not self.table.exists():
            marks = {**(marks or {}), _ID_PARTS: self.ids.layout.hash_parts}
            silver_df = silver(None)
            self.ids.replace(silver_df)
            unique_df, conflicts_df = _split_by_fingerprints(
                silver_df, _find_duplicate_keys(silver_df, silver_df)
            )
            self.stored.replace(
                current_hits(conflicts_df).unionByName(unique_df), marks
            )
            return None
        # Rerunning an update appends duplicate index entries, which is harmless.
        new_index_df = self.ids.append(new_rows)
        new_ranges = _get_time_ranges(new_index_df)
        overlap_df = _read_silver_in_ranges(new_ranges, previous_silver or silver)
        user_time_conflicts_df = _find_conflicting_keys(
            new_index_df, overlap_df, USER_TIME_KEY, included=previous_silver is None
        )
        id_conflicts_df = _find_conflicting_keys(
            new_index_df, self.ids.read_earlier(self.ids.last_parts()), _ID
        )
        unique_df, conflicts_df = _split_by_fingerprints(
            new_rows, materialize(user_time_conflicts_df.union(id_conflicts_df))
        )
        conflicts_df = materialize(conflicts_df.select(_ID_COLUMNS))
        # These are the only new rows the next two lookups would match, as null keys never match.
        new_keys_df = conflicts_df.dropna(subset=[*_ID, *USER_TIME_KEY])
        matched_ids_df = (
            _filter_by_keys(overlap_df, conflicts_df, USER_TIME_KEY)
            .select(*_ID)
            .union(new_keys_df.select(*_ID))
        )
        affected_ids_df = materialize(matched_ids_df.distinct())
        existing_keys_df = _filter_by_keys(
            self._ids_near(affected_ids_df), affected_ids_df, _ID
        )
        candidates_df = materialize(
            existing_keys_df.unionByName(new_keys_df).distinct()
        )
        candidate_ranges = _get_time_ranges(candidates_df)
        versions_df = _filter_by_keys(
            _read_silver_in_ranges(candidate_ranges, silver),
            candidates_df,
            USER_TIME_KEY,
        )
        upserts_df = current_hits(versions_df).join(
            affected_ids_df, "watch_id", "left_semi"
        )
        self.stored.merge(upserts_df, candidates_df, marks, inserts=unique_df)
        days_df = create_literal_df(
            self.table.spark,
            zip(new_ranges.labels | candidate_ranges.labels),
            "day int",
        )
        return days_df.select(F.date_from_unix_date("day").alias("event_date"))

    def _ids_near(self, df: DataFrame) -> DataFrame:
        """Read index entries from previous updates in the buckets that hold the IDs in ``df``."""
        return self.ids.read_earlier(self.ids.parts_of(df))


class IncrementalMart:
    """Maintains a warehouse's marketing mart and the current hits table it is computed from."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.marketing_mart
        self.hits = CurrentHitsTable(
            warehouse.location / "marketing_mart_hits", MART_INPUTS
        )

    def refresh(self) -> DataFrame:
        """Process newly appended silver rows, or rebuild if any silver data was rewritten."""
        silver = self.warehouse.silver
        version, folders = silver.manifests.current()
        processed_version = self.table.mark(_SILVER_VERSION)
        if processed_version == version:
            return diff_marts(self.table.read([]), self.table.read([]))
        commits = (
            []
            if processed_version is None
            else list(silver.manifests.commits(processed_version, version))
        )
        new_rows = old_rows = None
        if commits and not any(commit.removed for commit in commits):
            added_folders = {folder for commit in commits for folder in commit.added}
            new_rows = silver.read_folders(sorted(added_folders))
            old_rows = silver.read_folders(
                [folder for folder in folders if folder not in added_folders]
            )
        silver_df = silver.read_folders(folders)
        return self.update(
            lambda _: silver_df,
            new_rows,
            {_SILVER_VERSION: version},
            lambda _: old_rows,
        )

    def update(
        self,
        silver: SilverReader,
        new_rows: DataFrame | None,
        marks: CommitMetadata | None = None,
        previous_silver: SilverReader | None = None,
    ) -> DataFrame:
        """Recompute the dates affected by ``new_rows`` and return the changed mart rows.

        Other dates in the same month partitions are carried over; other months are not rewritten.
        """
        affected_dates_df = self.hits.update(silver, new_rows, marks, previous_silver)
        days = (
            None
            if affected_dates_df is None
            else _collect_event_dates(affected_dates_df)
        )
        months = _get_month_partitions(days)
        is_affected = _date_filter(days)
        before_df = self.table.read(months)
        recomputed_df = marketing_mart(self.hits.read(days))
        self.table.rewrite(
            lambda df: df.filter(~is_affected).union(recomputed_df), months, marks
        )
        return diff_marts(before_df, self.table.read(months))


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two marts, with their new measures and ``change_kind``."""
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(*MART_KEY, F.struct(_MEASURES).alias("old"))
        .join(
            after.select(*MART_KEY, F.struct(_MEASURES).alias("new")),
            list(MART_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(*MART_KEY, "new.*", change_kind.alias("change_kind"))
    )


def _get_time_ranges(df: DataFrame) -> TimeRanges:
    """Return the event time ranges of ``df``, labelled with ``event_date`` in days since the epoch."""
    return TimeRanges(df, "event_time", label=F.unix_date("event_date"))


def _read_silver_in_ranges(time_ranges: TimeRanges, silver: SilverReader) -> DataFrame:
    """Read the silver rows within the time ranges, including all versions of their page views."""
    return silver(time_ranges.months()).filter(time_ranges.contain("event_time"))


def _filter_by_keys(
    history_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history rows with a key in ``lookup_df``, pre-filtering to reduce the join input."""
    return look_up(
        sieve.sift(history_df, lookup_df, keys),
        lookup_df.select(*keys).distinct(),
        keys,
    )


def _find_duplicate_keys(user_times: DataFrame, ids: DataFrame) -> DataFrame:
    """Return fingerprints of duplicate user/time keys in ``user_times`` and duplicate IDs in ``ids``."""
    return sieve.repeated(user_times, USER_TIME_KEY).union(sieve.repeated(ids, _ID))


def _find_conflicting_keys(
    new_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    included: bool = False,
) -> DataFrame:
    """Return fingerprints of the keys that new rows share with each other or with history rows.

    Each row is counted once, so new rows already ``included`` in the history are counted there. New
    rows also add a large weight, so keys duplicated only in the history stay below the threshold.
    """
    weight = _NEW_ROW_WEIGHT if included else _NEW_ROW_WEIGHT + 1
    new_weights_df = sieve.fingerprints(new_df, keys).withColumn(
        "weight", F.lit(weight)
    )
    history_weights_df = sieve.fingerprints(history_df, keys).withColumn(
        "weight", F.lit(1.0)
    )
    totals_df = (
        new_weights_df.union(history_weights_df)
        .groupBy(sieve.FINGERPRINT)
        .agg(F.sum("weight").alias("weight"))
    )
    return totals_df.filter(F.col("weight") > _NEW_ROW_WEIGHT + 1).drop("weight")


def _split_by_fingerprints(
    df: DataFrame, fingerprints_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match no user/time or ID fingerprint and those that may match."""
    membership_filter = materialize(sieve.build(fingerprints_df))
    flagged_df = sieve.mark(
        sieve.mark(df, USER_TIME_KEY, membership_filter, "_by_moment"),
        _ID,
        membership_filter,
        "_by_id",
    )
    may_conflict = F.col("_by_moment") | F.col("_by_id")
    unique_df = flagged_df.filter(~may_conflict).select(SILVER.names)
    return unique_df, flagged_df.filter(may_conflict).select(SILVER.names)


def _collect_event_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("event_date").collect()]


def _date_filter(days: Days) -> Column:
    return F.lit(True) if days is None else F.col("event_date").isin(list(days))


def _get_month_partitions(days: Days) -> set[int] | None:
    return None if days is None else {day.year * 100 + day.month for day in days}
