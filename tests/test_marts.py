import random
import re

import pyarrow.parquet as pq
import pytest

from footfall.operators.dedup import current_hits
from footfall.plans.marts.incremental import CurrentHitsTable, IncrementalMart
from footfall.schemas import SILVER
from footfall.sources.tables import Table
from tests.comparing import assert_same_result, track_folders_read, to_sorted_rows
from tests.faults import SimulatedCrash, fail_once, table_named
from tests.made_up import (
    DAY,
    make_hit,
    make_silver_df,
    make_edge_case_tables,
)


def test_small_update_prunes_most_partitions(spark, warehouse, monkeypatch):
    silver = warehouse.silver
    hits = CurrentHitsTable(warehouse.location / "hits")
    silver.append(
        make_silver_df(
            spark, [make_hit(day * DAY, watch_id=day) for day in range(1, 360)]
        )
    )
    hits.update(silver.read, None)
    resent_batch = silver.append(
        make_silver_df(spark, [make_hit(400 * DAY, watch_id=5)])
    )
    folders_read = track_folders_read(monkeypatch)
    hits.update(silver.read, resent_batch)
    assert len(folders_read & set(silver.folders())) == 2 < len(silver.folders()) / 6
    assert (
        len(folders_read & set(hits.ids.folders())) == 2 < len(hits.ids.folders()) / 6
    )
    assert_same_result(hits.read(), current_hits(silver.read()))


def test_mart_excludes_rows_deleted_after_partial_refresh(
    spark, warehouse, monkeypatch
):
    mart = IncrementalMart(warehouse)
    silver = warehouse.silver
    silver.append(make_silver_df(spark, [make_hit(0)]))
    fail_once(
        monkeypatch, Table, "commit", SimulatedCrash(), table_named("marketing_mart")
    )
    with pytest.raises(SimulatedCrash):
        mart.refresh()
    silver.replace(make_silver_df(spark, [make_hit(1)]))
    mart.refresh()
    assert to_sorted_rows(mart.table.read().select("total_views")) == [(1,)]


def test_refresh_is_incremental_and_detects_deletes(spark, warehouse):
    mart = IncrementalMart(warehouse)
    silver = warehouse.silver

    def collect_daily_changes(changes_df):
        return to_sorted_rows(changes_df.selectExpr("day(event_date)", "change_kind"))

    silver.append(
        make_silver_df(spark, [make_hit(-DAY), make_hit(0, watch_id=1), make_hit(DAY)])
    )
    mart.refresh()
    january_folders = mart.table.folders([202401])
    resent_batch = silver.append(
        make_silver_df(spark, [make_hit(DAY + 1, watch_id=1), make_hit(2 * DAY)])
    )
    assert collect_daily_changes(mart.refresh()) == [
        (1, "delete"),
        (2, "update"),
        (3, "insert"),
    ]
    assert mart.table.folders([202401]) == january_folders
    assert collect_daily_changes(mart.update(silver.read, resent_batch)) == []
    silver.rewrite(lambda df: df.filter("month(event_date) = 2"))
    assert collect_daily_changes(mart.refresh()) == [(31, "delete")]
