"""Test schema conformance, validation, cleaning and deduplication of individual hits."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from footfall.operators import rules
from footfall.operators.conform import SchemaMismatch, conform
from footfall.operators.dedup import current_hits, replace_versions
from footfall.schemas import HIT_COLUMNS
from footfall.sources.snapshot import Snapshot
from tests.comparing import assert_same_result, to_sorted_rows, settings
from tests.made_up import (
    START,
    make_bronze_df,
    make_hit,
    make_landing_table,
    make_silver_df,
    write_landing_file,
)

# Each case pairs field overrides for a valid hit with the violated rules or, if none, its destination.
BOUNDARY_CASES = [
    ({}, "silver"),
    ({"is_robot": 4}, "robot"),
    ({"is_robot": -1}, "nowhere"),
    ({"region_id": 0}, "region"),
    ({"user_id": 0}, "user"),
    ({"user_id": -1, "watch_id": -1}, "silver"),
    ({"watch_id": 0}, "watch"),
    ({"event_time": datetime(1970, 1, 1, 23, 59, 59, tzinfo=UTC)}, "epoch"),
    ({"event_time": datetime(1970, 1, 2, tzinfo=UTC)}, "silver"),
    ({"url": ""}, "url"),
    ({"url": " "}, "silver"),
    ({"trafic_source_id": -2}, "traffic_source"),
    ({"trafic_source_id": -1}, "silver"),
    ({"trafic_source_id": 10}, "silver"),
    ({"trafic_source_id": 11}, "traffic_source"),
    ({"is_not_bounce": 0}, "silver"),
    ({"is_not_bounce": 2}, "bounce_flag"),
    ({"param_price": Decimal("-0.01")}, "price"),
    ({"param_price": 5}, "order"),
    ({"param_price": 5, "param_order_id": "0"}, "order"),
    ({"param_price": 5, "param_order_id": "00"}, "silver"),
    ({"is_mobile": 1, "mobile_phone": 0, "mobile_phone_model": "x"}, "device"),
    ({"is_mobile": 1, "mobile_phone": 1, "mobile_phone_model": ""}, "device"),
    ({"is_mobile": 1, "mobile_phone": 1, "mobile_phone_model": " "}, "silver"),
    ({"is_mobile": 2}, "nowhere"),
    ({"is_mobile": 2, "url": "", "is_robot": 1}, "robot,url"),
    ({"resolution_width": 10}, "resolution"),
    ({"resolution_height": 10}, "resolution"),
    ({"resolution_width": 11, "resolution_height": 11}, "silver"),
]


def make_landing_df(spark, landing_dir, **overrides):
    """Write one raw hit to Parquet with overridden column values or types, and read it back."""
    table = make_landing_table([make_hit()]).drop_columns(list(overrides))
    for name, values in overrides.items():
        table = table.append_column(name, values)
    return spark.read.parquet(
        str(write_landing_file(landing_dir, "one.parquet", table))
    )


def test_routing_at_validation_rule_boundaries(spark):
    hits_df = make_bronze_df(
        spark,
        [
            make_hit(os=n, **overrides)
            for n, (overrides, _) in enumerate(BOUNDARY_CASES)
        ],
    )
    quarantined_rows = (
        rules.quarantine_rows(hits_df)
        .select("os", rules.violated_rule_names())
        .collect()
    )
    outcomes = [
        (case_id, ",".join(violations)) for case_id, violations in quarantined_rows
    ]
    outcomes += [
        (row.os, "silver") for row in rules.filter_valid_rows(hits_df).collect()
    ]
    outcomes += [
        (row.os, "nowhere") for row in rules.filter_unrouted_rows(hits_df).collect()
    ]
    assert sorted(outcomes) == [
        (case_id, outcome) for case_id, (_, outcome) in enumerate(BOUNDARY_CASES)
    ]


def test_waiving_unknown_rule_raises():
    with pytest.raises(ValueError, match="unknown rules: regoin"):
        rules.waive_rules(["regoin"])


def test_nulls_are_filled_with_type_defaults(spark):
    all_null_row = dict.fromkeys(column.name for column in HIT_COLUMNS)
    landing_df = spark.createDataFrame(
        make_landing_table([all_null_row, make_hit(goals_reached=[3, None, 1])])
    )
    default_row, row_with_goals = to_sorted_rows(conform(landing_df))
    assert default_row[:2] == (date(1970, 1, 1), datetime(1970, 1, 1, tzinfo=UTC))
    assert all(value in (0, "", []) for value in default_row[2:])
    assert [3, 0, 1] in row_with_goals


def test_unsigned_and_untyped_columns_are_converted(spark, tmp_path):
    landing_df = make_landing_df(
        spark,
        tmp_path,
        WatchID=pa.array([2**64 - 1], pa.uint64()),
        UserID=pa.array([2**63 - 1], pa.uint64()),
        EventDate=pa.array([19_754], pa.uint16()),
        EventTime=pa.array([int(START.timestamp())], pa.uint32()),
        URL=pa.array(["/чай".encode()]),
        GoalsReached=pa.array([[200]], pa.list_(pa.uint8())),
        ParamPrice=pa.array([1999]),
    )
    expected = {
        "watch_id": -1,
        "user_id": 2**63 - 1,
        "event_date": START.date(),
        "event_time": START,
        "url": "/чай",
        "goals_reached": [200],
        "param_price": Decimal("1999.00"),
    }
    assert to_sorted_rows(conform(landing_df).select(*expected)) == [
        tuple(expected.values())
    ]


def test_naive_timestamp_is_treated_as_utc(spark, tmp_path):
    landing_df = make_landing_df(
        spark, tmp_path, EventTime=pa.array([START.replace(tzinfo=None)])
    )
    assert to_sorted_rows(conform(landing_df).select("event_time")) == [(START,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_price_overflow_fails_load(spark, tmp_path, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        landing_df = make_landing_df(spark, tmp_path, ParamPrice=pa.array([10**16]))
        with pytest.raises(
            PySparkException, match="does not fit its column ParamPrice"
        ):
            conform(landing_df).collect()


def test_schema_mismatch_reports_missing_and_incompatible_columns(spark, tmp_path):
    landing_df = make_landing_df(spark, tmp_path, UserID=pa.array([1.5]))
    with pytest.raises(SchemaMismatch, match="missing column: OS, URL"):
        conform(landing_df.drop("URL", "OS"))
    with pytest.raises(SchemaMismatch, match="wrong type: UserID"):
        conform(landing_df)


def test_replaced_row_does_not_supersede_earlier_hit(spark):
    rows = [
        make_hit(0, watch_id=1),
        make_hit(50, watch_id=1),
        make_hit(50, loaded=9, watch_id=2),
    ]
    current_df = current_hits(make_silver_df(spark, rows)).select(
        "watch_id", "event_time"
    )
    assert to_sorted_rows(current_df) == [
        (1, rows[0]["event_time"]),
        (2, rows[2]["event_time"]),
    ]


def test_version_tiebreak_keeps_greatest_row(spark):
    rows = [
        make_hit(goals_reached=[1], param_price=9),
        make_hit(goals_reached=[1, 0], param_price=3),
    ] * 2
    assert to_sorted_rows(
        replace_versions(make_silver_df(spark, rows)).select("param_price")
    ) == [(3,)]


@pytest.mark.parametrize(
    "through", ["event_date", "user_id", "utm_source", "is_not_bounce"]
)
def test_pruning_trailing_columns_does_not_affect_deduplication(
    spark, tangled_dir, through
):
    silver_df = Snapshot(spark, tangled_dir).silver
    pruned_df = current_hits(silver_df, through)
    assert pruned_df.columns[-1] == through
    assert_same_result(pruned_df, current_hits(silver_df).select(pruned_df.columns))


def test_deduplication_is_idempotent_and_ignores_partitioning(spark, tangled_dir):
    silver_df = Snapshot(spark, tangled_dir).silver
    assert_same_result(
        current_hits(current_hits(silver_df.repartition(7))), current_hits(silver_df)
    )
