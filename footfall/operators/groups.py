"""Helpers for per-group ranking and aggregation, skewed joins and unpivoting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``; Spark limits groups pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle and
    no later step relies on the join's partitioning. Aggregating by the same key before or after the
    join would prevent that. Adding the key's hash as a join key gives the join its own partitioning.
    """
    df, lookup_df = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting each key across all tasks.

    Adaptive execution detects skew by compressed size, so it misses hot keys with duplicate rows.
    Each row's salt is derived from ``salt_by``, and lookup rows are replicated only for the salts
    that occur with their key. ``df`` is read twice.
    """
    salt_col = unique_column_name("salt", df, lookup_df)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = df.select(key, salt_col).distinct().join(lookup_df, key)
    return df.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return look_up(df, totals, keys)


def unpivot_values(
    values: Mapping[str | int, Column], name_col: str, value_col: str
) -> Column:
    """Build a generator expression that emits a (``name_col``, ``value_col``) row per entry."""
    entries = [
        F.struct(F.lit(k).alias(name_col), v.alias(value_col))
        for k, v in values.items()
    ]
    return F.inline(F.array(entries))


def value_counts(df: DataFrame, values: Mapping[str, Column], *keys: str) -> DataFrame:
    """Compute the ``count`` per ``column_name`` and ``value`` for several columns in one pass."""
    unpivoted = df.select(*keys, unpivot_values(values, "column_name", "value"))
    return unpivoted.groupBy(*keys, "column_name", "value").count()


def most_frequent(value_col: str = "value", count_col: str = "count") -> Column:
    """Aggregate value counts to the most frequent value, taking the smallest on a tie."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def combine_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    spark = next(iter(dfs.values())).sparkSession
    counts = [df.select(F.count("*")).scalar().alias(name) for name, df in dfs.items()]
    return spark.range(1, numPartitions=1).select(counts)
