"""Validation rules and rule-based routing of hits.

Rules run on conformed rows before any cleaning, so ' ' is not an empty string. Accepted and
rejected are not exact complements: a row with an unknown flag value and no violations is neither.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A pair of SQL predicates: ``broken_if`` rejects a row; ``requires`` must hold to accept it."""

    name: str
    broken_if: str
    requires: str = "true"


# The twelve validation rules for a hit, in the order in which violations are reported.
RULES = (
    Rule("robot", "is_robot > 0", requires="is_robot = 0"),
    Rule("region", "region_id = 0"),
    Rule("user", "user_id = 0"),
    Rule("watch", "watch_id = 0"),
    Rule("epoch", "event_time < TIMESTAMP'1970-01-02 00:00:00Z'"),
    Rule("url", "url = ''"),
    Rule("traffic_source", "trafic_source_id NOT BETWEEN -1 AND 10"),
    Rule("bounce_flag", "is_not_bounce NOT BETWEEN 0 AND 1"),
    Rule("price", "param_price < 0"),
    Rule("order", "param_price > 0 AND param_order_id IN ('', '0')"),
    Rule(
        "device",
        "is_mobile = 1 AND (mobile_phone = 0 OR mobile_phone_model = '')",
        requires="is_mobile IN (0, 1)",
    ),
    Rule("resolution", "resolution_width < 11 OR resolution_height < 11"),
)


def waive_rules(
    waived_names: Collection[str], rules: Sequence[Rule] = RULES
) -> tuple[Rule, ...]:
    """Return ``rules`` without those listed in ``waived_names``."""
    if unknown := set(waived_names) - {rule.name for rule in rules}:
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    return tuple(rule for rule in rules if rule.name not in waived_names)


def is_rejected(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether a row violates any rule."""
    return F.expr(" OR ".join(f"({rule.broken_if})" for rule in rules) or "false")


def is_accepted(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether a row violates no rule and satisfies every ``requires`` predicate."""
    meets_requirements = F.expr(
        " AND ".join(f"({rule.requires})" for rule in rules) or "true"
    )
    return meets_requirements & ~is_rejected(rules)


def violated_rule_names(rules: Sequence[Rule] = RULES) -> Column:
    """Return the names of the rules that a row violates, in rule order."""
    return F.array_compact(
        F.array([F.when(F.expr(r.broken_if), r.name) for r in rules])
    )


def filter_valid_rows(hits: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the accepted rows, which are routed to silver."""
    return hits.filter(is_accepted(rules))


def quarantine_rows(hits: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rejected rows, which are routed to quarantine."""
    return hits.filter(is_rejected(rules))


def filter_unrouted_rows(hits: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that are neither accepted nor rejected, which remain only in bronze."""
    return hits.filter(~is_accepted(rules) & ~is_rejected(rules))
