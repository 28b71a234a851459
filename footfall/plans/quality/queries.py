"""Entry points for running data quality tests and reports on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.conform import conform
from footfall.operators.dedup import current_hits
from footfall.operators.rules import filter_unrouted_rows
from footfall.plans.quality import loads, profiles, tags, validation
from footfall.sources.snapshot import Snapshot
from footfall.sources.warehouse import LOAD_TIME_COLUMNS, union_layers


def unrouted_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that the validation rules neither accept nor reject."""
    return filter_unrouted_rows(Snapshot(spark, data_dir).bronze)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule in each pending landing file."""
    return validation.count_violations(
        conform(Snapshot(spark, data_dir).landing_hits, "file_name")
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined row with the rules it violates."""
    return validation.add_rejection_reasons(Snapshot(spark, data_dir).quarantine)


def domain_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported domains in bronze that do not match the host of their URL."""
    return validation.find_domain_mismatches(Snapshot(spark, data_dir).bronze)


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw spellings in bronze that normalize to the same value."""
    return validation.find_spelling_variants(Snapshot(spark, data_dir).bronze)


def url_tag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry hits whose stored UTM tags are missing or differ from those in the URL."""
    return tags.url_tag_mismatches(Snapshot(spark, data_dir).silver)


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each integer and string column in bronze."""
    return profiles.profile_columns(Snapshot(spark, data_dir).bronze)


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure device, region and source drift in each pending landing file against bronze."""
    snapshot = Snapshot(spark, data_dir)
    return profiles.compute_drift(
        conform(snapshot.landing_hits, "file_name"), snapshot.bronze
    )


def layer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per layer, plus silver and quarantine as percentages of bronze."""
    snapshot = Snapshot(spark, data_dir)
    return loads.compute_layer_shares(
        snapshot.bronze, snapshot.silver, snapshot.quarantine
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and gaps between loads for each source system and layer."""
    snapshot = Snapshot(spark, data_dir)
    return loads.compute_freshness(
        union_layers(**{layer: snapshot.layer(layer) for layer in LOAD_TIME_COLUMNS})
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver and quarantine row counts against bronze, per load hour."""
    snapshot = Snapshot(spark, data_dir)
    return loads.reconcile(snapshot.bronze, snapshot.silver, snapshot.quarantine)


def double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loads written to bronze by retries."""
    snapshot = Snapshot(spark, data_dir)
    return loads.find_duplicate_load_runs(snapshot.bronze, snapshot.load_runs)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion delay of hits per load day."""
    return loads.summarize_late_arrivals(Snapshot(spark, data_dir).bronze)
