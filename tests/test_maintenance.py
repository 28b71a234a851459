"""Test the table state after maintenance jobs, including crashes and reruns."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal
from footfall.plans.maintenance import repairs, rewrites
from footfall.sources.tables import Table
from tests.comparing import to_sorted_rows, measure_job_metrics
from tests.faults import SimulatedCrash, fail_once, table_named
from tests.made_up import DAY, at, make_bronze_df, make_hit, make_silver_df

JANUARY, FEBRUARY, MARCH = 202401, 202402, 202403


def test_compaction_recovers_from_crash_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    silver = warehouse.silver
    silver.append(
        make_silver_df(
            spark,
            [
                make_hit(os=1),
                make_hit(os=1),
                make_hit(loaded=5, os=0),
                make_hit(9, os=2),
            ],
        )
    )
    fail_once(monkeypatch, Table, "commit", SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        rewrites.compact(silver)
    assert silver.read().count() == 4
    for _ in range(2):
        rewrites.compact(silver)
        assert to_sorted_rows(silver.read().select("os")) == [(0,), (2,)]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    silver = warehouse.silver
    silver.append(
        make_silver_df(spark, [make_hit(loaded=999, os=1), make_hit(40 * DAY, os=2)])
    )
    march_folders = silver.folders([MARCH])

    def run_upsert(loaded):
        incoming_df = make_silver_df(
            spark, [make_hit(loaded=loaded, os=3), make_hit(-DAY, loaded, os=4)]
        )
        outcomes_df = rewrites.upsert(
            silver, incoming_df.withColumn("file_name", F.lit("a.parquet"))
        )
        return to_sorted_rows(outcomes_df.select("outcome"))

    assert run_upsert(loaded=1) == [("inserted",), ("replaced",)]
    rows_by_month = [
        to_sorted_rows(silver.read([month]).select("os"))
        for month in (JANUARY, FEBRUARY, MARCH)
    ]
    assert rows_by_month == [[(4,)], [(3,)], [(2,)]]
    assert silver.folders([MARCH]) == march_folders
    merged_rows = to_sorted_rows(silver.read())
    run_upsert(loaded=2)
    assert to_sorted_rows(silver.read()) == merged_rows


def test_upsert_shuffles_rows_with_unique_keys_only_for_write(spark, warehouse):
    # Use random synthetic URLs so that they do not compress.
    silver, rng = warehouse.silver, random.Random(1)
    rows = [make_hit(second, url=rng.randbytes(60).hex()) for second in range(4000)]
    silver.append(make_silver_df(spark, rows[:2020]))
    incoming_df = make_silver_df(spark, rows[2000:]).withColumn(
        "file_name", F.lit("a.parquet")
    )
    upsert_metrics = measure_job_metrics(
        spark, lambda: rewrites.upsert(silver, incoming_df).toArrow()
    )
    rewrite_metrics = measure_job_metrics(spark, lambda: rewrites.compact_files(silver))
    assert (
        0 < upsert_metrics["bytes_shuffled"] < 1.5 * rewrite_metrics["bytes_shuffled"]
    )
    assert silver.read().count() == len(rows)


def test_upsert_with_empty_source_or_target(spark, warehouse):
    def run_upsert(rows):
        incoming_df = make_silver_df(spark, rows).withColumn(
            "file_name", F.lit("a.parquet")
        )
        outcomes_df = rewrites.upsert(warehouse.silver, incoming_df, whole_table=True)
        return to_sorted_rows(outcomes_df.select("file_name", "outcome"))

    assert run_upsert([make_hit()]) == [("a.parquet", "inserted")]
    assert run_upsert([]) == [(None, "kept")]


def test_expiry_uses_load_time_and_rewrites_only_partially_expired_partitions(
    spark, warehouse, monkeypatch
):
    silver = warehouse.silver
    rows = [
        make_hit(-DAY, loaded=0),
        make_hit(0, loaded=0),
        make_hit(1, loaded=1),
        make_hit(40 * DAY, loaded=1),
    ]
    silver.append(make_silver_df(spark, rows))
    march_folders = silver.folders([MARCH])

    def run_expiry():
        now = timestamp_literal(datetime(2027, 2, 1, tzinfo=UTC))
        return rewrites.expire_rows(silver, "_processed_time", now)

    fail_once(monkeypatch, Table, "commit", SimulatedCrash())
    with pytest.raises(SimulatedCrash):
        run_expiry()
    assert run_expiry() == {JANUARY: 1, FEBRUARY: 1, MARCH: 0}
    assert (silver.folders([JANUARY]), silver.folders([MARCH])) == ([], march_folders)
    remaining_folders = silver.folders()
    assert run_expiry() == {FEBRUARY: 0, MARCH: 0}
    assert (silver.folders(), silver.read().count()) == (remaining_folders, 2)


def test_backfill_appends_cleaned_rows_once(spark, warehouse):
    silver = warehouse.silver
    silver.append(make_silver_df(spark, [make_hit(utm_source="kept")] * 2))
    raw_rows = [
        make_hit(),
        make_hit(1, utm_source="old"),
        make_hit(1, 5, utm_source=" NEW"),
        make_hit(2, is_robot=1),
    ]
    appended_counts = [
        repairs.backfill(silver, make_bronze_df(spark, raw_rows)).count()
        for _ in range(2)
    ]
    assert appended_counts == [1, 0]
    assert to_sorted_rows(silver.read().select("utm_source")) == [
        ("kept",),
        ("kept",),
        ("new",),
    ]


def test_replay_moves_rows_exactly_once_after_crash(spark, warehouse, monkeypatch):
    quarantined_rows = [make_hit(region_id=0, utm_source="A ")] * 2 + [
        make_hit(1, region_id=0, resolution_width=0)
    ]
    warehouse.quarantine.append(make_bronze_df(spark, quarantined_rows))

    def run_replay():
        daily_counts_df = repairs.replay(
            warehouse.quarantine, warehouse.silver, waived=["region"]
        )
        return to_sorted_rows(daily_counts_df.drop("event_day"))

    fail_once(monkeypatch, Table, "commit", SimulatedCrash(), table_named("quarantine"))
    with pytest.raises(SimulatedCrash):
        run_replay()
    assert [run_replay(), run_replay()] == [[(2, 1, 0)], [(0, 1, 0)]]
    assert to_sorted_rows(warehouse.silver.read().select("utm_source")) == [("a",)]
    assert to_sorted_rows(warehouse.quarantine.read().select("resolution_width")) == [
        (0,)
    ]
