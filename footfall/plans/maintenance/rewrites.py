"""Compaction, upserts and retention."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import month_key
from footfall.operators import sieve
from footfall.operators.dedup import replace_versions
from footfall.operators.groups import union_all
from footfall.operators.intervals import RETENTION_YEARS, is_expired
from footfall.schemas import SILVER, VIEW_KEY
from footfall.sources.scratch import materialize
from footfall.sources.tables import Table

_CONTENT_COLUMNS = [
    name for name in SILVER.names if name not in (*VIEW_KEY, "_processed_time")
]


def compact(silver: Table, months: Collection[int] | None = None) -> None:
    """Deduplicate silver, keeping the latest row per view.

    The load job derives a row's date from its event time, which is part of the key. All versions of
    a view therefore share a partition, so a large table can be compacted a few months at a time.
    """
    silver.rewrite(replace_versions, months)


def compact_files(table: Table, months: Collection[int] | None = None) -> None:
    """Compact small files from repeated loads into fewer large files without changing any rows."""
    table.rewrite(lambda df: df, months)


def upsert(silver: Table, incoming: DataFrame, whole_table: bool = False) -> DataFrame:
    """Upsert cleaned rows, each with its ``file_name``, into silver, keeping one row per view.

    Incoming rows take precedence over existing rows, and later files over earlier ones. Only month
    partitions with incoming rows are rewritten, unless ``whole_table`` is set to compact the rest
    in the same pass. The result identifies the row retained for each view in those partitions; it
    is evaluated lazily and costs nothing unless read.

    Rows with a unique view key bypass the merge and are written unchanged. A filter built from the
    duplicate keys selects the remaining rows, which are merged once for both the table and the
    result.
    """
    old_folders = silver.folders(None if whole_table else silver.parts_of(incoming))
    combined = union_all(
        silver.read_folders(old_folders).withColumn("outcome", F.lit("kept")),
        incoming.select(*SILVER.names, "file_name").withColumn(
            "outcome", F.lit("inserted")
        ),
    )
    duplicate_filter = materialize(sieve.build(sieve.repeated(combined, VIEW_KEY)))
    flagged = sieve.mark(combined, VIEW_KEY, duplicate_filter, "_contested")
    unique_rows = flagged.filter("NOT _contested")
    candidates = flagged.filter("_contested")
    is_existing = F.col("outcome") == "kept"
    resolved = materialize(
        _merge(
            candidates.filter(is_existing),
            candidates.filter(~is_existing),
            _CONTENT_COLUMNS,
        )
    )
    merged = unique_rows.drop("_contested").unionByName(resolved)
    silver.commit(silver.write(merged), removed=old_folders, merges_new_rows=True)
    return merged.select(*VIEW_KEY, "watch_id", "file_name", "outcome")


def expire_rows(
    table: Table, timestamp_col: str, now: Column, years: int = RETENTION_YEARS
) -> dict[int, int]:
    """Delete rows loaded at least ``years`` years ago and return the deleted count per month.

    Only partially expired month partitions are rewritten. Partitions with no expired rows are
    skipped, and fully expired ones are dropped without being read again.
    """
    expired = is_expired(timestamp_col, now, years)
    by_month = table.read().groupBy(month_key(table.layout.split_by))
    month_counts = by_month.agg(F.count_if(expired), F.count("*")).collect()
    affected_months = [month for month, num_expired, _ in month_counts if num_expired]
    rewrite_months = [
        month for month, num_expired, total in month_counts if 0 < num_expired < total
    ]
    if affected_months:
        old_folders = table.folders(affected_months)
        table.commit(
            table.write(table.read(rewrite_months).filter(~expired)),
            removed=old_folders,
        )
    return {month: num_expired for month, num_expired, _ in month_counts}


def _merge(
    existing: DataFrame, incoming: DataFrame, content_cols: list[str]
) -> DataFrame:
    """Merge existing and incoming rows on the view key, preferring incoming content.

    Both sides are deduplicated first, which also partitions them by the join key.
    """
    existing = replace_versions(
        existing, ["_processed_time", "watch_id", *content_cols]
    ).select(
        *VIEW_KEY,
        F.struct(content_cols).alias("old"),
        F.col("_processed_time").alias("old_version"),
    )
    incoming = replace_versions(
        incoming, ["file_name", "watch_id", *content_cols]
    ).select(
        *VIEW_KEY, F.struct(content_cols).alias("new"), "_processed_time", "file_name"
    )
    old, new = F.col("old"), F.col("new")
    # Unchanged rows keep their existing version so that the merge is idempotent.
    version = F.when(new.isNull() | (new == old), F.col("old_version"))
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("replaced")
    )
    merged_content = F.coalesce(new, old)
    return existing.join(incoming, list(VIEW_KEY), "full").select(
        *VIEW_KEY,
        *[merged_content[name].alias(name) for name in content_cols],
        F.coalesce(version, "_processed_time").alias("_processed_time"),
        "file_name",
        outcome.alias("outcome"),
    )
