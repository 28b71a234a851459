"""Helpers for comparing Spark results with SQL query results or expected rows."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.snapshot import TABLES
from footfall.sources.tables import Table


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def track_folders_read(monkeypatch) -> set[str]:
    """Patch ``Table.read_folders`` and return a set that records every folder read afterwards."""
    folders_read, original = set(), Table.read_folders

    def spy_read_folders(table: Table, folders: list[str]) -> DataFrame:
        folders_read.update(folders)
        return original(table, folders)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    return folders_read


def measure_job_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and return ``rows_read`` from files and ``bytes_shuffled`` across its jobs."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    totals = Counter()
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        totals["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
        totals["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
    return totals


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement against a snapshot's tables in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def stored_silver(data_dir: str | Path) -> pa.Table:
    """Read a snapshot's silver rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/silver_hits.parquet")


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples with UTC timestamps. Float columns come last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_result(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
