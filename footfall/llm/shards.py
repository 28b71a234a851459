"""Sharding of distinct texts, with corpus-wide counts of their hashes.

Most shingles and passages occur only once, and deduplication can discard them as soon as they are
known to be unique. One row per hash would be several times the size of the corpus, so hashes are
shuffled as packed arrays: each shard counts its hashes locally, sends each distinct hash to its
bucket and receives global counts for the non-unique ones. Even a hash that appears in every text
costs its bucket only five bytes per shard.
"""

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    find_run_starts,
)
from footfall.llm.columns import content_hash, sanitize_text

SHARD_BYTES = 4 << 20
_HASHES_PER_BUCKET = 1 << 20
# Minimum average number of hashes per shard-to-bucket message for packing to be worthwhile.
_HASHES_PER_MESSAGE = 16
_MAX_SHARD_COUNT = 255

# A Hasher maps text bytes to 64-bit hashes; a CountLookup maps hashes to their counts.
Hasher = Callable[[bytes], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


def choose_partition_count(
    spark: SparkSession, total_size: float, target_size: int
) -> int:
    """Choose a partition count that limits partition size while providing enough parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        ceil(total_size / target_size),
        min(2 * shuffle_partitions, ceil(16 * total_size / target_size)),
        1,
    )


def choose_shard_and_bucket_counts(
    spark: SparkSession, total_bytes: int, bytes_per_hash: float
) -> tuple[int, int]:
    """Choose the number of text shards and hash buckets for ``total_bytes`` of text.

    Every shard writes to every bucket. With fixed sizes, the message count would grow quadratically
    with the corpus until each message held a single hash. Above about 275 GB, both sizes therefore
    scale with the square root of the corpus size: at 100 TB, a shard holds 80 MB of text and a
    bucket holds 100 MB of hashes.
    """
    scale = max(
        sqrt(_HASHES_PER_MESSAGE * total_bytes / (SHARD_BYTES * _HASHES_PER_BUCKET)), 1
    )
    n_shards = choose_partition_count(spark, total_bytes, ceil(scale * SHARD_BYTES))
    return n_shards, choose_partition_count(
        spark, total_bytes / bytes_per_hash, ceil(scale * _HASHES_PER_BUCKET)
    )


def map_with_counts(
    docs: DataFrame,
    hasher: Hasher,
    bytes_per_hash: float,
    func: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    text_column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each shard of distinct texts, passing a lookup of corpus-wide hash counts.

    Each shard has ``text_key``, ``text`` (binary) and ``copies`` columns. Duplicate texts are
    counted once, and counts are consistent across shards. A count of 1 guarantees that the hash is
    unique, but counts can be overestimated because buckets use 32-bit keys, which can collide. Each
    shard contributes at most 255 to a count.
    """
    spark = docs.sparkSession
    total_bytes = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_shards, n_buckets = choose_shard_and_bucket_counts(
        spark, total_bytes, bytes_per_hash
    )
    distinct_texts = _deduplicate_texts(docs, text_column, n_shards)

    def to_bucketed_keys(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def build_count_requests(shard: pa.Table) -> pa.Table:
        bucketed_keys = np.sort(
            to_bucketed_keys(
                np.concatenate([hasher(t) for t in shard["text"].to_pylist()])
            )
        )
        run_starts = find_run_starts(bucketed_keys)
        counts = (
            np.diff(run_starts, append=len(bucketed_keys))
            .clip(max=_MAX_SHARD_COUNT)
            .astype(np.uint8)
        )
        bucketed_keys = bucketed_keys[run_starts]
        offsets = np.append(find_run_starts(bucketed_keys >> 32), len(bucketed_keys))
        return pa.table(
            {
                "shard": np.full(len(offsets) - 1, shard["shard"][0].as_py()),
                "bucket": bucketed_keys[offsets[:-1]] >> 32,
                "keys": to_binary_array(bucketed_keys.astype(np.uint32), 4 * offsets),
                "counts": to_binary_array(counts, offsets),
            }
        )

    def process_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = _unpack(responses["keys"], np.uint32)
        shared_keys = pd.Index(
            np.repeat(responses["bucket"].to_numpy(), np.diff(offsets)) << 32 | keys
        )
        # Hashes missing from the responses get index -1, which selects the appended count of 1.
        totals = np.append(_unpack(responses["counts"], np.uint32)[0], 1)
        return func(
            shard,
            lambda hashes: totals[shared_keys.get_indexer(to_bucketed_keys(hashes))],
        )

    message_schema = "shard long, bucket long, keys binary, counts binary"
    requests = distinct_texts.groupBy("shard").applyInArrow(
        build_count_requests, message_schema
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _resolve_count_requests, message_schema
    )
    return (
        distinct_texts.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def _deduplicate_texts(docs: DataFrame, text_column: str, n_shards: int) -> DataFrame:
    """Deduplicate texts before and after a single shuffle, partitioned by shard instead of text."""
    text = sanitize_text(text_column)
    return (
        docs.select(
            content_hash(text).alias("text_key"), text.cast("binary").alias("text")
        )
        .mapInArrow(_combine_duplicates, "text_key binary, text binary, copies long")
        .withColumn("shard", F.pmod(F.xxhash64("text_key"), F.lit(n_shards)))
        .repartition("shard")
        .groupBy("shard", "text_key")
        .agg(F.first("text").alias("text"), F.sum("copies").alias("copies"))
    )


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["text_key"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        yield batch.take(first_indices).append_column("copies", pa.array(counts))


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Filter each shard's request to its non-unique keys and attach their global counts."""
    keys, offsets = _unpack(questions["keys"], np.uint32)
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, _unpack(questions["counts"], np.uint8)[0])[codes]
    is_shared = totals > 1
    offsets = 4 * lengths_to_offsets(is_shared)[offsets]
    totals = totals[is_shared].clip(max=2**32 - 1).astype(np.uint32)
    return (
        questions.select(["shard", "bucket"])
        .append_column("keys", to_binary_array(keys[is_shared], offsets))
        .append_column("counts", to_binary_array(totals, offsets))
        .filter(np.diff(offsets) > 0)
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
