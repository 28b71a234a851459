"""SparkSession builders and configuration tuned for this project's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally created session.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has statistics, so filters on load time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Splitting skewed join partitions is worth an extra downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or streaming micro-batch reuses more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
# Tables are small in local mode: use smaller partitions to keep all cores busy, and a smaller page
# size so that each sort does not start by zeroing a large memory page.
LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}
# Hits are over ten times larger in memory than in Parquet. With Spark's default 128 MB input
# splits, a few tasks would each sort gigabytes and spill while other cores sit idle.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16MB"}


def build_session(
    app_name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the jobs; master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**LOCAL_SPARK_CONF, **parallelism_conf, **(settings or {})}
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
