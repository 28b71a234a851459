"""Backfill and quarantine replay for hits missing from silver."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import event_day
from footfall.operators.cleaning import clean_hits
from footfall.operators.dedup import deduplicate_views, replace_versions
from footfall.operators.groups import look_up, union_all
from footfall.operators.rules import (
    RULES,
    Rule,
    is_accepted,
    filter_valid_rows,
    waive_rules,
)
from footfall.schemas import BRONZE, VIEW_KEY
from footfall.sources.scratch import materialize
from footfall.sources.tables import Table


def backfill(
    silver: Table, bronze: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Append valid bronze views missing from silver and return one row per added view."""
    new_views = _append_missing_views(silver, filter_valid_rows(bronze, rules))
    return new_views.select(
        *VIEW_KEY,
        "event_date",
        "watch_id",
        "_ingestion_time",
        F.col("copies").alias("bronze_rows")
    )


def replay(
    quarantine: Table,
    silver: Table,
    waived: Collection[str],
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Move quarantined rows that pass the non-waived rules to silver and return daily counts.

    Rows are written to silver before they are deleted from quarantine, so an interruption between
    the two steps loses no data, and the next replay skips the views already in silver.
    """
    is_valid = is_accepted(waive_rules(waived, rules))
    quarantined = quarantine.read()
    new_views = _append_missing_views(silver, quarantined.filter(is_valid))
    quarantine.rewrite(
        lambda df: df.filter(~is_valid),
        quarantine.parts_of(quarantined.filter(is_valid)),
    )
    combined = union_all(
        quarantined.withColumn("released", is_valid),
        new_views.select("event_time", "copies"),
    )
    return combined.groupBy(event_day("event_time").alias("event_day")).agg(
        F.count_if("released").alias("released_rows"),
        F.count_if(~F.col("released")).alias("remaining_rows"),
        F.count("copies").alias("new_views"),
    )


def _append_missing_views(silver: Table, valid_hits: DataFrame) -> DataFrame:
    """Append and return the views missing from silver.

    The anti join uses only keys, so full rows are shuffled only for the few missing views.
    """
    key_cols = list(VIEW_KEY)
    view_counts = valid_hits.groupBy(key_cols).agg(F.count("*").alias("copies"))
    missing = materialize(
        view_counts.join(deduplicate_views(silver.read()), key_cols, "left_anti")
    )
    order_by = ["_ingestion_time", "watch_id", *BRONZE.names]
    latest = replace_versions(look_up(valid_hits, missing, key_cols), order_by)
    new_views = materialize(clean_hits(latest, "_ingestion_time", "copies"))
    silver.append(new_views)
    return new_views
