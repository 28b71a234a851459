"""Cluster near duplicates without materializing every pairwise link.

A cluster of n similar items has O(n^2) links. Each task instead emits one row per item, with its
link count in that task and the smallest item reachable through those links. This preserves both
the degree of each item and the connected components.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graphs import connected_components
from footfall.operators.groups import with_group_totals
from footfall.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


class LinkSummary(NamedTuple):
    """The number of linked rows and the smallest reachable node, for each node that has links."""

    node: np.ndarray
    n_links: np.ndarray
    root: np.ndarray


def summarize_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> LinkSummary:
    """Aggregate links given as index pairs into ``nodes``, weighting each node by its row count."""
    endpoints = np.concatenate([left, right])
    weights = row_counts[np.concatenate([right, left])]
    return _build_link_summary(
        nodes, np.bincount(endpoints, weights, len(nodes)), left, right
    )


def combine_summaries(summaries: Iterable[LinkSummary]) -> pa.RecordBatch:
    """Merge summaries of disjoint sets of links into one batch with ``LINK_SUMMARY_SCHEMA``."""
    empty_summary = LinkSummary(*np.zeros((3, 0), np.int64))
    nodes, n_links, roots = map(np.concatenate, zip(empty_summary, *summaries))
    indices = np.arange(len(nodes))
    nodes_and_counts = np.concatenate([nodes, roots]), np.concatenate(
        [n_links, np.zeros_like(n_links)]
    )
    return pa.record_batch(
        _build_link_summary(*nodes_and_counts, indices, indices + len(nodes))._asdict()
    )


def assign_clusters(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Cluster materialized items (``node``, ``copies``, ``first_id``) using link summaries.

    ``n_links`` counts the rows linked to each row of the item, including its exact duplicates.
    ``component_id`` is the lowest id in the cluster, and ``leads`` flags one representative item
    with that id.
    """
    summaries = materialize(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        items.join(link_counts, "node", "left")
        .join(connected_components(summaries.select("node", "root")), "node", "left")
        .withColumn("least", F.coalesce("least", "node"))
    )
    representative = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    return with_group_totals(
        materialize(labelled), ["least"], first=representative
    ).select(
        *items.columns,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("first.first_id").alias("component_id"),
        (F.col("first.node") == F.col("node")).alias("leads"),
    )


def _build_link_summary(
    nodes: np.ndarray, n_links: np.ndarray, left: np.ndarray, right: np.ndarray
) -> LinkSummary:
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    link_counts = np.bincount(node_indices, n_links, len(unique_nodes)).astype(np.int64)
    roots = np.arange(len(unique_nodes))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_linked = link_counts > 0
    return LinkSummary(
        unique_nodes[is_linked], link_counts[is_linked], unique_nodes[roots[is_linked]]
    )
