"""Test that sketch estimates stay within their error bounds."""

from itertools import product

import pytest

from footfall.operators import bloom
from footfall.plans.sketches import audiences, distributions, queries
from footfall.sqltext import load_sql
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "tangled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(estimates_df, data_dir, sql_name, num_key_cols):
    """Assert that both results have the same keys and return (estimated, exact) values per key."""
    estimated_rows = to_sorted_rows(estimates_df)
    exact_rows = to_sorted_rows(run_sql(data_dir, load_sql(sql_name)))
    assert [row[:num_key_cols] for row in estimated_rows] == [
        row[:num_key_cols] for row in exact_rows
    ]
    return [
        (a[num_key_cols:], b[num_key_cols:]) for a, b in zip(estimated_rows, exact_rows)
    ]


def test_unique_visitors(spark, data_dir):
    estimates_df = queries.approx_unique_visitors(spark, data_dir)
    for estimated, exact in pair_estimates_with_exact(
        estimates_df, data_dir, "exact_visitors_by_period", 3
    ):
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_audience_overlap(spark, data_dir):
    estimates_df = queries.approx_audience_overlap(spark, data_dir)
    for estimated, exact in pair_estimates_with_exact(
        estimates_df, data_dir, "exact_audience_overlap", 2
    ):
        assert estimated == pytest.approx(exact, abs=max(2, 0.03 * exact[0]))


def test_order_value_quantiles(spark, data_dir):
    amounts_by_month = dict(
        to_sorted_rows(run_sql(data_dir, load_sql("order_amounts_by_month")))
    )
    estimates = to_sorted_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        product(amounts_by_month, [25, 50, 75, 90, 99])
    )
    for month, percentile, count, estimate in estimates:
        amounts = amounts_by_month[month]
        assert count == len(amounts) and estimate in amounts
        assert (
            sum(amount < estimate for amount in amounts)
            <= (percentile + 1) * count / 100 + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts)
            >= (percentile - 1) * count / 100 - 1
        )


def test_heavy_hitters(spark, data_dir):
    exact_counts = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_sql(data_dir, load_sql("exact_item_counts")))
    }
    estimated_counts = {
        row[:2]: row[2]
        for row in to_sorted_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    error_bound = sum(exact_counts.values()) / 3 / 1000
    assert {
        key for key, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert abs(estimate - exact_counts[key]) <= error_bound <= exact_counts[key]


def test_resent_hits(spark, data_dir):
    estimates_df = queries.approx_resent_hits(spark, data_dir)
    per_file_counts = pair_estimates_with_exact(
        estimates_df, data_dir, "exact_loaded_ids", 1
    )
    for (id_count, estimated_loaded), (exact_id_count, exact_loaded) in per_file_counts:
        assert id_count == exact_id_count
        assert (
            exact_loaded
            <= estimated_loaded
            <= exact_loaded + 0.01 * (id_count - exact_loaded) + 3
        )


def test_audience_overlap_in_estimation_mode(spark):
    audience_a_df = spark.range(0, 600_000).selectExpr(
        "'a' AS utm_source", "id AS user_id"
    )
    audience_b_df = spark.range(400_000, 1_000_000).selectExpr("'b'", "id")
    (overlap_row,) = to_sorted_rows(
        audiences.estimate_audience_overlap(audience_a_df.union(audience_b_df))
    )
    assert overlap_row[2:] == pytest.approx((1_000_000, 200_000), abs=30_000)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "if(id % 500 = 0, 'heavy', if(id % 1010 = 1, 'light', string(id)))"
    estimates_df = distributions.find_heavy_hitters(
        spark.range(500_000).selectExpr(f"{url_expr} AS url"), ["url"]
    )
    assert to_sorted_rows(estimates_df) == [
        ("url", "heavy", pytest.approx(1_000, abs=500))
    ]


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    num_blocks = bloom.required_block_count(100_000)
    bloom_df = bloom.build(spark.range(100_000), "id", num_blocks)
    positives_df = bloom.probe(spark.range(200_000), "id", bloom_df, num_blocks).filter(
        "maybe_known"
    )
    assert bloom_df.toArrow().nbytes < 3 * 100_000
    assert positives_df.filter("id < 100000").count() == 100_000
    assert positives_df.filter("id >= 100000").count() < 300
