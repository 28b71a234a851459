"""A distributed Bloom filter stored as a table, so it need not fit on a single machine.

This is a split-block filter: each value hashes to one row and sets one bit in each of its words.
Building the filter is an aggregation, and probing it is an equi-join on the block index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# 16 bits per value, which gives a false positive rate of about 0.1%.
_VALUES_PER_BLOCK = 32

SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("block", *_WORD_COLUMNS)]
)


def required_block_count(distinct_count: int) -> int:
    """Return the number of blocks (rows) needed for ``distinct_count`` values."""
    return distinct_count // _VALUES_PER_BLOCK + 1


def build(df: DataFrame, value_col: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from the values in ``value_col``."""
    word_aggs = [
        F.bit_or(_bit_mask(value_col, word_col)).alias(word_col)
        for word_col in _WORD_COLUMNS
    ]
    return df.groupBy(_block(value_col, num_blocks).alias("block")).agg(*word_aggs)


def probe(
    df: DataFrame, value_col: str, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_known``, which is false only if a row's value is not in the filter."""
    bits_set = [
        F.col(word_col).bitwiseAND(_bit_mask(value_col, word_col)) != 0
        for word_col in _WORD_COLUMNS
    ]
    return (
        df.withColumn("block", _block(value_col, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns,
            F.coalesce(F.least(*bits_set), F.lit(False)).alias("maybe_known"),
        )
    )


def _block(value_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(num_blocks))


def _bit_mask(value_col: str, word_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int(xxhash64('{word_col}', `{value_col}`) & 63))")
