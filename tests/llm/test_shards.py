"""Tests for shard and hash bucket sizing, at corpus sizes too large to process in a test."""

import pytest

from footfall.llm.shards import choose_shard_and_bucket_counts


@pytest.mark.parametrize("bytes_per_hash", [6, 80])
@pytest.mark.parametrize("total", [10**power for power in range(8, 15)])
def test_hashes_are_shuffled_in_batches_and_task_size_is_bounded(
    spark, total, bytes_per_hash
):
    n_shards, n_buckets = choose_shard_and_bucket_counts(spark, total, bytes_per_hash)
    n_hashes = total / bytes_per_hash
    assert n_hashes / (n_shards * n_buckets) > 15
    assert total / n_shards < 81e6
    assert n_hashes / n_buckets < 21e6


def test_empty_corpus_has_one_shard_and_one_bucket(spark):
    assert choose_shard_and_bucket_counts(spark, 0, 6) == (1, 1)
