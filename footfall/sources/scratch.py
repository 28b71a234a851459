"""Scratch storage that is shared by all executors and survives executor loss.

Data is stored in a dedicated folder under ``spark.checkpoint.dir``. The process that created the
folder deletes it on exit, so DataFrames backed by scratch data are valid until then.
"""

import atexit
import functools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.locations import Location

_log = logging.getLogger(__name__)
_folders_in_scope: ContextVar[list[Location]] = ContextVar("scratch folders")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch folder location without creating it."""
    folder = (
        _get_app_scratch_folder(spark, _get_checkpoint_dir(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    )
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Intended for long-running jobs."""
    created_folders: list[Location] = []
    token = _folders_in_scope.set(created_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in created_folders:
            _remove_scratch_folder(folder)


def materialize(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the data only if it is small and otherwise plans a new
    shuffle, which lets adaptive execution split a skewed key on the other side. The table is read
    in the DataFrame's session unless ``read_in`` specifies another.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.path)
    return (
        (read_in or rows.sparkSession).read.schema(rows.schema).parquet(folder.literal)
    )


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    folder = new_scratch_folder(spark, "rows")
    with scratch_scope():
        rows = build_df()
        rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.literal)


class LoopState:
    """A scratch table that is replaced on each iteration to keep disk usage bounded."""

    def __init__(self):
        self._folder: Location | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store and return the new state. It may derive from the old one, which is then deleted."""
        spark = rows.sparkSession
        folder = new_scratch_folder(spark, "rows")
        rows.write.parquet(folder.path)
        if self._folder:
            _remove_scratch_folder(self._folder)
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(folder.literal)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@functools.cache
def _get_app_scratch_folder(spark: SparkSession, shared_folder: str) -> Location:
    folder = Location(spark, shared_folder) / f"footfall-{uuid.uuid4().hex}"
    folder.make_folder()
    atexit.register(_remove_scratch_folder, folder)
    return folder


def _remove_scratch_folder(own_folder: Location) -> None:
    try:
        own_folder.file_system.delete(own_folder.hadoop_path, True)
    except (Py4JError, OSError):
        _log.warning("could not remove the scratch folder %s", own_folder)
