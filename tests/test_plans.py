"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.functions.measures import has_order_amount
from footfall.operators.dedup import current_hits, filter_current_hits
from footfall.operators.groups import with_group_totals
from footfall.plans.behaviour import queries as behaviour
from footfall.plans.marketing import queries as marketing
from footfall.plans.marts import queries as marts
from footfall.plans.quality import queries as quality
from footfall.plans.sketches import queries as sketches
from footfall.sources.snapshot import Snapshot
from tests.comparing import to_sorted_rows, settings
from tests.made_up import DAY, make_hit, make_silver_df


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.unrouted_hits, 0),
        (behaviour.build_visits, 3),
        (behaviour.top_page_paths, 5),
        (marts.mart_restatements, 5),
        (marketing.last_touch_attribution, 7),
        (sketches.approx_audience_overlap, 2),
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_extra_shuffles(
    spark, tangled_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, tangled_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_both_deduplication_steps_apply_window_group_limit_before_shuffle(
    spark, tangled_dir
):
    plan = get_executed_plan(current_hits(Snapshot(spark, tangled_dir).silver))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_filtered_deduplication_considers_rows_excluded_by_filter(spark):
    rows = [
        *(make_hit(0, watch_id=1, param_price=1), make_hit(1, watch_id=1)),
        *(make_hit(2, watch_id=2, param_price=2), make_hit(2, loaded=5, watch_id=3)),
        *(
            make_hit(3, watch_id=4, param_price=3),
            make_hit(4, watch_id=4),
            make_hit(4, loaded=5, watch_id=5),
        ),
    ]
    orders_df = filter_current_hits(make_silver_df(spark, rows), has_order_amount())
    assert to_sorted_rows(orders_df.select("param_price")) == [(3,)]


def test_filtered_deduplication_shuffles_less_even_without_broadcasts(
    spark, large_sample_dir, monkeypatch, capsys
):
    def measure_shuffle_bytes(df):
        df.toArrow()
        df.explain("formatted")
        sizes = re.findall(
            r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (.)", capsys.readouterr().out
        )
        return sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)

    # Disable materialization so that all shuffles appear in a single plan.
    monkeypatch.setattr("footfall.operators.dedup.materialize", lambda df: df)
    silver_df = Snapshot(spark, large_sample_dir).silver
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_dedup_bytes = measure_shuffle_bytes(
            current_hits(silver_df).where(has_order_amount())
        )
        assert (
            0
            < measure_shuffle_bytes(filter_current_hits(silver_df, has_order_amount()))
            < 0.7 * full_dedup_bytes
        )


def test_column_pruning_and_predicate_pushdown(spark, tangled_dir):
    plan = get_executed_plan(sketches.approx_order_value_quantiles(spark, tangled_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert "GreaterThan(param_price,0.00)" in plan
    assert read_schema.count(":") == 5


def test_month_filter_prunes_partitions_of_registered_table(spark, warehouse):
    warehouse.silver.register("hits")
    for _ in range(2):
        warehouse.silver.append(
            make_silver_df(spark, [make_hit(0), make_hit(40 * DAY)])
        )
    march_df = spark.sql("SELECT url FROM hits WHERE event_month = 202403")
    partition_filters = re.findall(
        "PartitionFilters: (.*), PushedFilters", get_executed_plan(march_df)
    )[0]
    assert "= 202403" in partition_filters and "array_contains" in partition_filters
    assert march_df.count() == 2


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        skewed_df = spark.range(150_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
        )
        joined_df = with_group_totals(skewed_df, ["key"], total=F.sum("value"))
        aggregated_df = joined_df.groupBy("key").agg(
            F.max(F.col("value") - F.col("total"))
        )
        assert aggregated_df.toArrow().num_rows == 100_001
        assert "skew=true" in get_executed_plan(aggregated_df)
