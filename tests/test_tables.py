import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.changelog import CounterTable, AppendOptimizedTable, KeyedTable
from footfall.sources.landing import SPARK_ERRORS
from footfall.sources.locations import Location
from footfall.sources.scratch import (
    LoopState,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from footfall.sources.tables import TableLayout
from footfall.sources.warehouse import Warehouse
from tests.comparing import to_sorted_rows, settings
from tests.made_up import DAY, make_bronze_df, make_hit, make_silver_df

KEY_VALUE_LAYOUT = TableLayout(StructType().add("key", "long").add("value", "long"))
FEBRUARY, MARCH = 202402, 202403


def make_key_value_df(spark, values_sql):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)")


@pytest.fixture
def silver(spark, warehouse):
    rows = [
        make_hit(5, user_id=2),
        make_hit(9, user_id=1),
        make_hit(1, user_id=2),
        make_hit(29 * DAY),
    ]
    warehouse.silver.append(make_silver_df(spark, rows))
    return warehouse.silver


def test_files_are_partitioned_by_month_and_sorted(silver):
    (february_file,) = Path(silver.location.path).glob(
        f"data/*/event_month={FEBRUARY}/*.parquet"
    )
    event_times = pq.read_table(february_file)["event_time"].to_pylist()
    assert [time.second for time in event_times] == [9, 1, 5]
    assert silver.read([MARCH]).count() == 1


def test_rewrite_affects_only_target_partitions_and_preserves_reader_snapshot(silver):
    snapshot_df = silver.read()
    march_folders = silver.folders([MARCH])
    (february_folder,) = silver.folders([FEBRUARY])
    silver.rewrite(lambda df: df.filter("user_id = 1"), [FEBRUARY])
    assert (snapshot_df.count(), silver.read().count()) == (4, 2)
    assert silver.folders([MARCH]) == march_folders
    assert silver.unused_folders() == [f"{silver.location}/data/{february_folder}"]


def test_failed_or_uncommitted_write_leaves_table_unchanged(silver):
    original_rows = to_sorted_rows(silver.read())
    with pytest.raises(SPARK_ERRORS):
        silver.rewrite(
            lambda df: df.filter(F.assert_true(F.col("user_id") != 2).isNull())
        )
    silver.write(silver.read())
    assert to_sorted_rows(silver.read()) == original_rows


def test_rewrite_preserves_concurrent_appends_and_fails_on_concurrent_rewrite(
    spark, silver
):
    concurrent_writer = Warehouse(spark, Path(silver.location.path).parent).silver

    def make_transform(concurrent_write):
        def transform(df):
            concurrent_write()
            return df

        return transform

    silver.rewrite(
        make_transform(
            lambda: concurrent_writer.append(make_silver_df(spark, [make_hit(77)]))
        )
    )
    assert silver.read().count() == 5
    with pytest.raises(RuntimeError, match="another job has rewritten"):
        silver.rewrite(make_transform(concurrent_writer.truncate))


def test_new_warehouse_instance_reads_latest_version(spark, warehouse):
    for commit_number in range(40):
        warehouse.silver.commit(marks={"number": commit_number})
        assert (
            Warehouse(spark, warehouse.location).silver.mark("number") == commit_number
        )


def test_commit_log_size_grows_linearly(spark, warehouse):
    table, log_sizes = warehouse.bronze, []
    for commit_number in range(1, 1_001):
        table.commit(
            [
                f"write={commit_number:032}/event_month={month}"
                for month in range(202401, 202406)
            ]
        )
        if commit_number in (250, 1_000):
            log_sizes.append(
                sum(f.stat().st_size for f in Path(table.location.path).rglob("*.json"))
            )
    assert log_sizes[1] < 5 * log_sizes[0]
    assert Warehouse(spark, warehouse.location).bronze.folders() == table.folders()
    assert len(table.folders()) == 5_000


def test_setup_truncates_only_bronze_and_is_idempotent(spark, warehouse, silver):
    for table in (warehouse.bronze, warehouse.quarantine):
        table.append(make_bronze_df(spark, [make_hit()]))
    for _ in range(2):
        warehouse.setup()
        assert [table.read().count() for table in warehouse.layers.values()] == [
            0,
            4,
            1,
        ]
    layout = json.loads((warehouse.bronze.location / "layout.json").read_text())
    assert layout["split_by"] == "event_date"
    assert all(field["metadata"]["comment"] for field in layout["schema"]["fields"])
    assert all(field.metadata["comment"] for field in warehouse.bronze.read().schema)


@pytest.mark.parametrize(("fold_every", "folders"), [(2, 2), (100, 3)])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, fold_every, folders):
    table = KeyedTable(Location(spark, tmp_path), KEY_VALUE_LAYOUT, ["key"], fold_every)
    table.replace(make_key_value_df(spark, "(1, 10), (2, 20), (3, 30), (4, 40)"))
    (base_folder,) = table.table.folders()
    table.merge(
        make_key_value_df(spark, "(1, 5)"),
        deletes=make_key_value_df(spark, "(1, 0), (2, 0), (3, 0)"),
    )
    table.merge(make_key_value_df(spark, "(3, 31)"))
    assert to_sorted_rows(table.read()) == [(1, 5), (3, 31), (4, 40)]
    assert (
        base_folder in table.table.folders() and len(table.table.folders()) == folders
    )
    table.compact()
    assert to_sorted_rows(table.read()) == [(1, 5), (3, 31), (4, 40)]
    assert len(table.table.folders()) == 1


@pytest.mark.parametrize("fold_every", [2, 100])
def test_append_optimized_table_updates_and_deletes_rows_from_any_batch(
    spark, tmp_path, fold_every
):
    table = AppendOptimizedTable(
        Location(spark, tmp_path), KEY_VALUE_LAYOUT, ["key"], fold_every
    )
    table.replace(make_key_value_df(spark, "(1, 10), (2, 20), (3, 30), (NULL, 0)"))
    table.merge(
        make_key_value_df(spark, "(1, 11)"),
        inserts=make_key_value_df(spark, "(4, 40), (5, 50), (6, 60)"),
    )
    table.merge(
        make_key_value_df(spark, "(4, 41)"),
        deletes=make_key_value_df(spark, "(2, 0), (4, 0), (NULL, 0)"),
    )
    table.merge(
        make_key_value_df(spark, "(2, 21)"),
        make_key_value_df(spark, "(5, 0)"),
        inserts=make_key_value_df(spark, "(7, 70)"),
    )
    expected = [(1, 11), (2, 21), (3, 30), (4, 41), (6, 60), (7, 70)]
    assert to_sorted_rows(table.read()) == expected
    table.compact()
    assert to_sorted_rows(table.read()) == expected


def test_counter_table_accumulates_across_compactions(spark, tmp_path):
    table = CounterTable(
        Location(spark, tmp_path), KEY_VALUE_LAYOUT, ["key"], fold_every=2
    )
    for _ in range(3):
        table.add(make_key_value_df(spark, "(1, 1), (2, 10)"))
    assert to_sorted_rows(table.read()) == [(1, 3), (2, 30)]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "of another job").write_text("")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
            with scratch_scope():
                scratch_folder = new_scratch_folder(spark, "test")
                scratch_folder.make_folder()
    assert (
        all(str(tmp_path) in file for file in materialized_df.inputFiles())
        and materialized_df.count() == 3
    )
    assert not scratch_folder.exists()
    assert (tmp_path / "of another job").exists()


def test_loop_state_retains_only_latest_checkpoint_and_survives_failed_iteration(spark):
    def all_files_exist(files):
        return all(Location(spark, file).exists() for file in files)

    state, df, files_per_iteration = LoopState(), spark.range(2), []
    for _ in range(3):
        df = state.replace(df.selectExpr("id + 1 AS id"))
        files_per_iteration.append(df.inputFiles())
    with pytest.raises(Exception, match="lost pass"):
        state.replace(df.selectExpr("if(id > 0, raise_error('lost pass'), id) AS id"))
    assert list(map(all_files_exist, files_per_iteration)) == [False, False, True]
    assert sorted(row.id for row in df.collect()) == [3, 4]
