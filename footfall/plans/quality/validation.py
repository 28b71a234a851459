"""Reports on validation rule violations and values changed by cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import normalize_text, url_host
from footfall.operators.cleaning import NORMALIZED_COLUMNS
from footfall.operators.groups import most_frequent, unpivot_values, value_counts
from footfall.operators.rules import RULES, Rule, violated_rule_names


def count_violations(hits: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count rows that violate each rule, and rows that violate only that rule, per ``file_name``."""
    violation_counts = hits.groupBy(
        "file_name", violated_rule_names(rules).alias("broken")
    ).count()
    rule_names = F.explode(F.lit([rule.name for rule in rules]))
    is_violation = F.array_contains("broken", F.col("rule_name"))
    is_sole_violation = is_violation & (F.size("broken") == 1)
    return (
        violation_counts.withColumn("rule_name", rule_names)
        .groupBy("file_name", "rule_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") * is_violation.cast("int")).alias("broken_rows"),
            F.sum(F.col("count") * is_sole_violation.cast("int")).alias("sole_rows"),
        )
    )


def add_rejection_reasons(
    quarantine: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each quarantined row with its violated rules, which the table does not store."""
    return quarantine.withColumn("broken", violated_rule_names(rules)).select(
        "watch_id",
        "user_id",
        "event_time",
        "_ingestion_time",
        F.array_join("broken", ",").alias("reasons"),
        F.size("broken").alias("reason_count"),
    )


def find_domain_mismatches(bronze: DataFrame) -> DataFrame:
    """Find reported URL and referer domains that differ from the parsed host."""
    fields = {
        name: F.struct(
            F.col(name).alias("address"), F.col(f"{name}_domain").alias("sent_domain")
        )
        for name in ("url", "referer")
    }
    return (
        bronze.select(unpivot_values(fields, "field", "sent"))
        .select("field", "sent.*", url_host("sent.address").alias("derived_domain"))
        .filter("sent_domain <> derived_domain")
        .groupBy("field", "sent_domain", "derived_domain")
        .agg(F.count("*").alias("row_count"), F.min("address").alias("example_address"))
    )


def find_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Find normalized values that have more than one raw spelling."""
    return (
        value_counts(bronze, {name: F.col(name) for name in NORMALIZED_COLUMNS})
        .groupBy("column_name", normalize_text("value").alias("clean_value"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            most_frequent().alias("top_spelling"),
        )
        .filter("spellings > 1")
    )
