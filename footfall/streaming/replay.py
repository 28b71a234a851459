"""Replay stored rows through a streaming job to inspect its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import SMALL_SPLITS_CONF, default_settings
from footfall.sources.scratch import new_scratch_folder
from footfall.streaming.job import StreamJob

BATCHES = 3


def replay(
    df: DataFrame, timestamp_col: str, job: StreamJob, num_batches: int = BATCHES
) -> DataFrame:
    """Stream rows to a new job in load-time order and return the job's result.

    The rows arrive as Parquet files in batches of roughly equal size. The job processes one batch
    to completion, then restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_folder(spark, "batches")
    source_dir = new_scratch_folder(spark, "inbox")
    load_second = F.unix_seconds(timestamp_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (upper_bounds,) = df.agg(F.approx_percentile(load_second, quantiles, 100)).first()
    batch_col = sum(
        ((load_second > bound).cast("int") for bound in upper_bounds or []), F.lit(0)
    )
    batched_df = df.select(*job.inputs, batch_col.alias("batch"))
    with default_settings(spark, SMALL_SPLITS_CONF):
        batched_df.write.partitionBy("batch").parquet(staging_dir.path)

    source_dir.make_folder()
    reader = spark.readStream.schema(df.select(*job.inputs).schema)
    stream = reader.parquet(source_dir.literal, recursiveFileLookup=True)
    for batch_id in range(num_batches):
        batch_dir = staging_dir / f"batch={batch_id}"
        if batch_dir.exists():
            batch_dir.move_to(source_dir / str(batch_id))
            job.start(stream).awaitTermination()
    return job.read()
