"""Column profiling and distribution drift detection for new files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from footfall.concurrency import map_in_parallel
from footfall.operators.groups import most_frequent, value_counts, with_group_totals
from footfall.sources.scratch import materialize

DRIFT_COLUMNS = ("os", "user_agent", "is_mobile", "region_id", "trafic_source_id")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the cardinality, empty count, mode and max length of integer and string columns."""
    integer_cols = [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
    string_cols = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    is_empty = F.col("value") == F.when(
        F.col("column_name").isin(integer_cols), "0"
    ).otherwise("")
    return (
        value_counts(
            df,
            {name: F.col(name).cast("string") for name in integer_cols + string_cols},
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum(F.when(is_empty, F.col("count")).otherwise(0)).alias("empty_rows"),
            most_frequent().alias("top_value"),
            F.max("count").alias("top_rows"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def compute_drift(
    hits: DataFrame, baseline: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the total variation distance from the baseline distribution, per file and column.

    Values missing from a file contribute their full baseline share. This is the complement of the
    share covered by the file's values, so missing values never need to be enumerated per file.
    """
    values = {name: F.col(name).cast("bigint") for name in columns}
    counts = [value_counts(hits, values, "file_name"), value_counts(baseline, values)]
    file_counts, baseline_counts = map_in_parallel(
        hits.sparkSession, materialize, counts
    )
    baseline_total = baseline.count()

    group_cols = ["file_name", "column_name"]
    is_new = F.col("known").isNull()
    baseline_freq = F.coalesce("known", F.lit(0))
    share_diff = F.abs(
        F.col("count") / F.col("file_rows") - baseline_freq / max(baseline_total, 1)
    )
    missing_share = (baseline_total - F.sum(baseline_freq)) / max(baseline_total, 1)
    return (
        with_group_totals(file_counts, group_cols, file_rows=F.sum("count"))
        .join(
            baseline_counts.withColumnRenamed("count", "known"),
            ["column_name", "value"],
            "left",
        )
        .groupBy(group_cols)
        .agg(
            F.least((F.sum(share_diff) + missing_share) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, F.col("count")).otherwise(0)).alias("new_rows"),
        )
    )
