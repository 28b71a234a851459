"""Base class and helpers for streaming jobs that maintain a table."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import SMALL_SPLITS_CONF, default_settings
from footfall.sources.locations import Location
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import CommitMetadata, Table

_LAST_BATCH = "last_batch"
_FOLLOWED = "followed_version"
# State is unbounded without a watermark, so keep it off-heap and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that keeps its output table and checkpoint under one folder.

    Each batch id is committed atomically with the batch's changes. When Spark replays a batch
    after a restart, the job recognizes the id and avoids double counting.
    """

    # The input columns that the job reads from the stream.
    inputs: tuple[str, ...] = ("*",)

    def __init__(self, location: Location, output: Table):
        self.location = location
        self.output = output

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation; update mode emits only the rows a batch changed."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, marks: CommitMetadata) -> None:
        """Apply one micro-batch to the output table, committing ``marks`` with it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, running at an interval (e.g. '1 minute') or until caught up."""
        spark = self.location.spark
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        # The state partition count is fixed at the first start. Use one per core in local mode
        # only, as a cluster's initial core count does not predict its later size.
        sc, partition_conf = spark.sparkContext, {}
        if sc.master.startswith("local["):
            partition_conf = {
                "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
            }
        # A query copies the session configuration when it starts.
        with default_settings(
            spark, _STATE_STORE_CONF | SMALL_SPLITS_CONF | partition_conf
        ):
            return start_query(writer, self.location / "checkpoint", every)

    def catch_up(self, source_table: Table) -> None:
        """Process a table incrementally: all current rows on the first call, then new commits.

        Rows deleted before the first call, uncommitted rows and rows that were only rewritten
        are skipped.
        """
        version, folders = source_table.manifests.current()
        processed_version = self.output.mark(_FOLLOWED)
        if processed_version == version:
            return
        if processed_version is not None:
            commits = source_table.manifests.commits(processed_version, version)
            folders = [
                folder
                for commit in commits
                if commit.has_new_rows
                for folder in commit.added
            ]
        if folders:
            self.start(source_table.stream(folders)).awaitTermination()
        self.output.commit(marks={_FOLLOWED: version})

    def _settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch so its stateful operators run once, and read it in the job's session.

        Adaptive execution is disabled in the streaming session, so joins would not be re-optimized
        and each state partition would write its own small file.
        """
        return materialize(batch_df, read_in=self.location.spark)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.output.mark(_LAST_BATCH, -1):
            # Already committed to the output, but the batch must run to update Spark's state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(), default_settings(self.location.spark, SMALL_SPLITS_CONF):
            self.apply(batch_df, {_LAST_BATCH: batch_id})


def start_query(
    writer: DataStreamWriter, checkpoint: Location, every: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


def is_first_seen_in_batch() -> Column:
    """Return a streaming aggregate that is true if the group first appeared in this batch.

    It compares the timestamps of the group's first and latest batches, which Spark preserves when
    replaying a batch. Unlike ``dropDuplicates``, an aggregation combines duplicate rows before
    the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the ``batch_time`` column required by :func:`is_first_seen_in_batch`."""
    return df.withColumn("batch_time", F.current_timestamp())
