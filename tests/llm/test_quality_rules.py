from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.quality_rules import apply_rules, score_hosts, with_host_quality_flags
from footfall.llm.queries import quality_verdicts, read_table
from footfall.sources.literals import create_literal_df
from footfall.sqltext import load_sql
from tests.comparing import assert_same_result, settings
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, make_text


def run_reference_sql(query_name, docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(load_sql(query_name)).to_arrow_table()


def make_rule_results(spark, hosts):
    """Build synthetic rule results from a mapping of source to (document count, failure count)."""
    rows = [
        (source, n < n_failed)
        for source, (n_docs, n_failed) in hosts.items()
        for n in range(n_docs)
    ]
    return create_literal_df(spark, rows, "source string, base_failed boolean")


def test_quality_metrics_for_single_document(spark):
    docs = documents(spark, [(1, "a b é\n\n \na b é\n\n#x a b é <y>")])
    assert tuple(apply_rules(docs).first())[5:] == (11, 14, 3, 1, 9, True)


def test_quality_metrics_match_reference_sql_on_edge_cases(spark):
    repeated_span = " ".join(map(str, range(15)))
    at_limit = f"{repeated_span} {make_text(1, 30)} {repeated_span}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "1 2 3 1 2 3 1",
        make_text(2, 49),
        make_text(2, 50),
    ]
    texts += [
        at_limit,
        f"{at_limit} 0 1 2",
        make_text(3, 50_000),
        "a\x00 b c a b c a\x00 b c",
    ]
    docs = documents(spark, [*enumerate(texts), (None, "x"), (None, "x")]).select(
        "doc_id", "text"
    )
    metrics_df = apply_rules(docs.withColumn("N_WORDS", F.lit("mine"))).drop("text")
    assert_same_result(metrics_df, run_reference_sql("quality_measures", docs))


def test_quality_verdicts_match_reference_sql_without_python_udfs(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    verdicts = quality_verdicts(spark, sample_dir)
    assert_same_result(verdicts, run_reference_sql("quality_verdicts", docs))
    assert verdicts.where("kept = base_failed").isEmpty()
    assert (
        "Python"
        not in apply_rules(docs)._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_low_quality_host_only_with_sufficient_sample_size(spark):
    hosts = {f"site{n}": (100, 5 + n % 10) for n in range(40)}
    hosts |= {"https://WWW.junk.example/a": (100, 90), "junk.example": (100, 80)}
    hosts |= {"unlucky": (3, 2), None: (100, 99), "": (100, 99)}
    flagged_df = with_host_quality_flags(
        make_rule_results(spark, hosts).withColumn("host", F.lit("mine"))
    )
    assert to_multiset(flagged_df.where("host_rejected").select("host")) == {
        ("junk.example",): 200
    }
    assert to_multiset(flagged_df.where("kept = base_failed").select("host")) == {
        ("junk.example",): 30
    }


def test_fitted_prior_reduces_rate_estimation_error(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 3000)
    sizes = rng.integers(1, 30, 3000)
    failures = rng.binomial(sizes, true_rates)
    hosts = {
        f"{n:04}": counts
        for n, counts in enumerate(zip(sizes.tolist(), failures.tolist()))
    }
    smoothed_rates = (
        score_hosts(make_rule_results(spark, hosts))
        .toPandas()
        .sort_values("host")
        .host_rate.to_numpy()
    )
    assert smoothed_rates == pytest.approx((failures + 2) / (sizes + 10), abs=0.04)
    assert (
        np.square(smoothed_rates - true_rates).sum()
        < 0.5 * np.square(failures / sizes - true_rates).sum()
    )


@pytest.mark.parametrize(
    "hosts",
    [
        {},
        {"a": (3, 3)},
        {"a": (50, 45)},
        {"a": (50, 40), "b": (50, 40)},
        {"a": (1, 1), "b": (1, 0)},
    ],
)
def test_host_is_not_rejected_unless_worse_than_other_hosts(spark, hosts):
    assert (
        with_host_quality_flags(make_rule_results(spark, hosts))
        .where("host_rejected")
        .isEmpty()
    )


def test_skewed_host_is_spread_across_partitions_without_changing_verdicts(spark):
    source_expr = (
        "CASE WHEN id < 400 THEN 'hot' WHEN id >= 600 THEN concat('host', id % 10) END"
    )
    failed_expr = "id < 380 OR id >= 620 AND id % 10 = 0"
    rule_results = spark.range(1000).selectExpr(
        "id", f"{source_expr} AS source", f"{failed_expr} AS base_failed"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        flagged_df = with_host_quality_flags(rule_results, large_hosts=4)
        rows = flagged_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 1000
    assert all(row.host_rejected == (row.source in ("hot", "host0")) for row in rows)
    partition_counts = Counter(
        source for source, _ in {(row.source, row.task) for row in rows}
    )
    assert (
        partition_counts["hot"]
        == partition_counts[None]
        > partition_counts["host0"]
        == 1
    )
