"""Test that streaming jobs match the batch results regardless of arrival order or failures."""

import random
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.dedup import current_hits
from footfall.plans.marts import incremental
from footfall.schemas import BRONZE, SILVER
from footfall.sources.locations import Location
from footfall.sources.tables import Table
from footfall.sqltext import load_sql
from footfall.streaming.current import LatestHits, LiveMart
from footfall.streaming.journeys import AbandonedCarts, LiveVisits
from footfall.streaming.traffic import LiveTraffic, QualityAlerts
from tests.comparing import (
    assert_same_result,
    track_folders_read,
    to_sorted_rows,
    run_sql,
    measure_job_metrics,
)
from tests.faults import fail_once
from tests.made_up import (
    DAY,
    make_arrow_table,
    at,
    make_hit,
    make_silver_df,
    make_edge_case_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes any given rows and runs a new job instance on all pending input."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_type, rows, *job_args):
        schema = BRONZE if job_type is QualityAlerts else SILVER
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema), input_dir / f"{uuid.uuid4()}.parquet"
            )
        job = job_type(Location(spark, tmp_path / "job"), *job_args)
        job.start(
            spark.readStream.schema(schema).parquet(str(input_dir))
        ).awaitTermination()
        return job.read()

    return run_job


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (LatestHits, "silver_hits", "latest_hits"),
        (LiveMart, "silver_hits", "maintained_mart"),
        (QualityAlerts, "bronze_hits", "invalid_share_per_window"),
        (LiveTraffic, "silver_hits", "traffic_per_sliding_hour"),
        (LiveVisits, "silver_hits", "visits_with_purchases"),
        (AbandonedCarts, "silver_hits", "cart_outcomes"),
    ],
)
def test_out_of_order_batches_with_failures_before_and_after_commit(
    feed, monkeypatch, tangled_dir, job_type, table, statement
):
    rows = make_edge_case_tables()[table]
    random.Random(2).shuffle(rows)

    def is_final_batch_commit(_table, *_, marks=None, **__):
        return "last_batch" in (marks or {})

    feed(job_type, rows[0::3])
    for batch, fail_after_commit in [(rows[1::3], False), (rows[2::3], True)]:
        fail_once(
            monkeypatch,
            Table,
            "commit",
            OSError("lost"),
            is_final_batch_commit,
            fail_after_commit,
        )
        with pytest.raises(StreamingQueryException, match="lost"):
            feed(job_type, batch)
        result_df = feed(job_type, [])
    expected = run_sql(tangled_dir, load_sql(statement))
    assert_same_result(result_df.select(expected.column_names), expected)


def test_superseded_hit_becomes_current_again(feed):
    initial_df = feed(
        LatestHits, [make_hit(0, watch_id=1, os=1), make_hit(9, watch_id=1, os=2)]
    )
    assert to_sorted_rows(initial_df.select("watch_id", "os")) == [(1, 2)]
    updated_df = feed(LatestHits, [make_hit(9, loaded=5, watch_id=2, os=3)])
    assert to_sorted_rows(updated_df.select("watch_id", "os")) == [(1, 1), (2, 3)]


@pytest.fixture
def rows_compared(monkeypatch):
    """Record the input row count of each history lookup and deduplication call."""
    row_counts = []

    def track_row_count(func):
        def wrapper(df, *args):
            row_counts.append(df.count())
            return func(df, *args)

        return wrapper

    for name in ("look_up", "current_hits"):
        monkeypatch.setattr(
            incremental, name, track_row_count(getattr(incremental, name))
        )
    return row_counts


def make_batches_with_few_duplicates():
    """Build two batches; the second replaces a view, reuses a watch ID and adds a day with no duplicates."""
    unique_hits = [make_hit(second, watch_id=second + 1) for second in range(1000)]
    later_hits = [
        make_hit(0, loaded=5, watch_id=2000),
        make_hit(DAY, watch_id=3),
        make_hit(2 * DAY, watch_id=3000),
    ]
    return unique_hits[0::2], unique_hits[1::2] + later_hits


def test_only_rows_with_duplicate_keys_are_compared(spark, feed, rows_compared):
    first_batch, second_batch = make_batches_with_few_duplicates()
    feed(LatestHits, first_batch)
    assert_same_result(
        feed(LatestHits, second_batch),
        current_hits(make_silver_df(spark, first_batch + second_batch)),
    )
    assert 0 < max(rows_compared) < 10


def test_lookups_do_not_rescan_batch(spark, feed):
    feed(LatestHits, [make_hit(0, watch_id=1), make_hit(999, watch_id=2)])
    batch = [make_hit(second, loaded=5) for second in range(1000)]
    assert (
        len(batch)
        < measure_job_metrics(spark, lambda: feed(LatestHits, batch))["rows_read"]
        < 8500
    )


def test_latest_hits_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    job = LatestHits(Location(spark, tmp_path), ["watch_id", "os"])
    first_batch = [
        make_hit(0, watch_id=None),
        make_hit(1, watch_id=1, user_id=None),
        make_hit(2, watch_id=2, url=None),
    ]
    second_batch = [
        *(
            make_hit(3, watch_id=None, os=1),
            make_hit(4, watch_id=1, user_id=None, os=1),
        ),
        *(
            make_hit(2, 5, watch_id=3, url=None, os=1),
            make_hit(5, watch_id=4, user_id=None, os=1),
        ),
        *[make_hit(6, watch_id=5, os=1)] * 2,
    ]
    for batch_id, batch in enumerate([first_batch, [], second_batch]):
        job.apply(make_silver_df(spark, batch), {"batch": batch_id})
    assert to_sorted_rows(job.read()) == [(None, 0), (1, 0), (3, 1), (4, 1), (5, 1)]


def test_live_mart_scans_stored_batch_hits_once(spark, feed):
    feed(LiveMart, [make_hit(0, watch_id=1), make_hit(999, watch_id=2)])
    batch = [make_hit(second, loaded=5) for second in range(1000)]
    assert (
        len(batch)
        < measure_job_metrics(spark, lambda: feed(LiveMart, batch))["rows_read"]
        < 9500
    )


def test_batch_and_history_are_read_in_small_splits(spark, feed):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []

    class SpyMart(LiveMart):
        def apply(self, changes, marks):
            sessions = changes.sparkSession, self.seen.spark
            split_sizes.extend(session.conf.get(conf_key) for session in sessions)

    feed(SpyMart, [make_hit()])
    assert split_sizes == ["16MB", "16MB"]
    assert spark.conf.get(conf_key, None) is None


def test_catch_up_processes_committed_rows_exactly_once(spark, warehouse, monkeypatch):
    silver = warehouse.silver
    job = LatestHits(warehouse.location / "live")
    silver.append(make_silver_df(spark, [make_hit(0), make_hit(1)]))
    silver.rewrite(lambda df: df.filter("second(event_time) = 1"))
    silver.write(make_silver_df(spark, [make_hit(2)]))
    job.catch_up(silver)
    silver.append(make_silver_df(spark, [make_hit(3), make_hit(40 * DAY + 4)]))
    silver.rewrite(lambda df: df)
    fail_once(
        monkeypatch,
        Table,
        "commit",
        OSError("lost"),
        lambda table, *_, **__: table is job.output,
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        job.catch_up(silver)
    job.catch_up(silver)
    silver.rewrite(lambda df: df)
    job.catch_up(silver)
    assert to_sorted_rows(job.seen.read().selectExpr("second(event_time)")) == [
        (1,),
        (3,),
        (4,),
    ]
    assert_same_result(job.read(), silver.read())


def test_new_page_view_reads_only_affected_visit_partitions(feed, monkeypatch):
    long_visit = [make_hit(28 * DAY + second) for second in range(0, 3 * DAY, 1800)]
    feed(LiveVisits, long_visit + [make_hit(day * DAY) for day in range(70, 400, 30)])
    folders_read = track_folders_read(monkeypatch)
    with monkeypatch.context() as patch:
        patch.setattr(LiveVisits, "read", lambda _: None)
        feed(LiveVisits, [make_hit(28 * DAY - 1800)])
    assert {folder[-6:] for folder in folders_read} == {"202403"}
    assert to_sorted_rows(feed(LiveVisits, []).select("views")) == [(1,)] * 11 + [
        (len(long_visit) + 1,)
    ]


def test_late_view_merges_visits_and_duplicate_view_adds_only_its_goal(feed):
    separate_visits_df = feed(LiveVisits, [make_hit(0), make_hit(3600), make_hit(5401)])
    assert (
        to_sorted_rows(separate_visits_df.select("views", "purchased"))
        == [(1, False)] * 3
    )
    merged_visits_df = feed(
        LiveVisits, [make_hit(1800), make_hit(5401, goals_reached=[103])]
    )
    assert to_sorted_rows(merged_visits_df.select("views", "purchased")) == [
        (1, True),
        (3, False),
    ]


def test_cart_transitions_from_open_to_abandoned_to_bought_on_late_purchase(feed):
    batches = [
        [make_hit(100, goals_reached=[101]), make_hit(3700, user_id=8)],
        [make_hit(3701, user_id=8)],
        [make_hit(3700, goals_reached=[103])],
    ]
    statuses = [feed(AbandonedCarts, batch).first().status for batch in batches]
    assert statuses == ["open", "abandoned", "bought"]
