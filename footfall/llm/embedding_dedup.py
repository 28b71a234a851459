"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order. Each vector's
signature is its nearest pivots, and it is added to the posting lists of the closest few. Two
vectors in the same posting list are a candidate pair if their signatures overlap enough, and are
linked if their cosine similarity meets the threshold. There are no false positives, but false
negatives are possible; ``PivotIndex.recall`` measures the fraction of true links found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_list_array, flatten_lists
from footfall.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    combine_summaries,
    summarize_links,
    assign_clusters,
)
from footfall.operators.groups import salted_left_join
from footfall.sources.scratch import materialize, materialize_steps

# Element limits for matrices sent to every task (the pivots or a query batch) and for any other
# matrix that a task allocates.
_MAX_BROADCAST_ELEMENTS = 1 << 23
_MAX_WORKING_ELEMENTS = 1 << 20
_PIVOTS_PER_SQRT_N = 8
_POSTING_CHUNK_SIZE_RANGE = 256, 2048


@dataclass(frozen=True)
class PivotIndex:
    """Links vectors whose double-precision cosine similarity is at least ``min_cosine``.

    A vector's signature is its ``described_by`` nearest pivots, and it is indexed under the first
    ``listed_under``. Candidate pairs must share at least ``min_shared`` pivots. The pivots are a
    sample of 8 * sqrt(n) of the n distinct vectors, capped at ``max_pivots`` and at 64 MB. Every
    vector is indexed.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    and neither are vectors of different dimensions. Every row is counted, including duplicates and
    rows with a null id. Other columns are not read. Empty input produces an empty result.
    """

    min_cosine: float = 0.95
    id_column: str = "vec_id"
    vector: str = "embedding"
    described_by: int = 16
    listed_under: int = 6
    min_shared: int = 4
    max_pivots: int = 32_768

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

        ``component_id`` is the minimum id in the row's connected component, with nulls ordered
        last. ``kept`` is true for the rows with that id.
        """
        id_col = F.col(self.id_column)
        keyed_df = self._keyed(embeddings)
        link_params = self.listed_under, self.min_shared, self.min_cosine

        def summarize_tile(tile: pa.Table) -> pa.Table:
            return pa.table(combine_summaries(_find_tile_links(tile, *link_params)))

        def build_clusters() -> DataFrame:
            vectors = materialize(
                keyed_df.filter("key IS NOT NULL")
                .groupBy("key")
                .agg(F.first("vector"), F.count("*"), F.min(id_col))
                .toDF("key", "vector", "copies", "first_id")
                .withColumn("node", F.monotonically_increasing_id())
            )
            tiles = self._tiles(vectors).groupBy(
                "pivot", "width", "row_part", "column_part"
            )
            return assign_clusters(
                vectors.drop("vector"),
                tiles.applyInArrow(summarize_tile, LINK_SUMMARY_SCHEMA),
            )

        clusters = materialize_steps(embeddings.sparkSession, build_clusters)
        component_id = F.coalesce("component_id", id_col)
        return salted_left_join(keyed_df, clusters, "key", id_col).select(
            id_col,
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            id_col.eqNullSafe(component_id).alias("kept"),
        )

    def recall(
        self, embeddings: DataFrame, results: DataFrame, every: int = 100
    ) -> float:
        """Return the recall of ``results`` on the rows whose id is divisible by ``every``.

        The ground truth is computed in batches by comparing those rows with all rows.
        """
        is_query = F.col(self.id_column) % every == 0
        vectors = self._keyed(embeddings).filter("key IS NOT NULL")
        dim = vectors.select(F.max(F.size("vector"))).first()[0] or 1
        queries = (row.vector for row in vectors.filter(is_query).toLocalIterator())
        true_links = sum(
            self._close_pairs(vectors, pa.array(batch), dim) - len(batch)
            for batch in batched(queries, max(_MAX_BROADCAST_ELEMENTS // dim, 1))
        )
        found_links = results.filter(is_query).select(F.sum("n_links")).first()[0]
        return found_links / true_links if true_links else 1.0

    def _keyed(self, embeddings: DataFrame) -> DataFrame:
        """Select the id, ``vector`` and a content hash ``key`` that is null for invalid vectors."""
        vector = F.col(self.vector)
        is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
        hashes = F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
        key = F.when(is_finite & F.exists(vector, lambda x: x != 0), hashes)
        return embeddings.select(
            self.id_column, vector.alias("vector"), key.alias("key")
        )

    def _pivots(self, vectors: DataFrame, n_vectors: int, dim: int) -> np.ndarray:
        """Sample pivots and prune them so that no two are within twice the threshold angle.

        Without pruning, a large cluster of near duplicates would contribute many pivots, and noise
        would determine which of them are nearest to each member.
        """
        n_pivots = min(ceil(_PIVOTS_PER_SQRT_N * sqrt(n_vectors)), self.max_pivots)
        n_pivots = min(n_pivots, _MAX_BROADCAST_ELEMENTS // dim)
        bucket = F.pmod(F.xxhash64("key"), F.lit(n_vectors))
        sample = (
            vectors.filter(bucket < 2 * n_pivots)
            .orderBy(bucket, "key")
            .limit(n_pivots)
            .select("vector")
        )
        pivots = _normalize_vectors(
            sample.toArrow()["vector"].combine_chunks(), dim
        ).astype(np.float32)
        n_selected = 0
        for pivot in pivots:
            if not (pivots[:n_selected] @ pivot > 2 * self.min_cosine**2 - 1).any():
                pivots[n_selected], n_selected = pivot, n_selected + 1
        return pivots[:n_selected]

    def _tiles(self, vectors: DataFrame) -> DataFrame:
        """Build posting lists, splitting oversized ones into chunks with one tile per pair."""
        n_vectors, dim = vectors.select(F.count("*"), F.max(F.size("vector"))).first()
        pivots = (
            self._pivots(vectors, n_vectors, dim)
            if n_vectors
            else np.ones((1, 1), np.float32)
        )
        postings = (
            materialize(vectors.withColumn("nearest", self._nearest(pivots)))
            .select(
                "node", "copies", "vector", "nearest", F.size("vector").alias("width")
            )
            .withColumn("pivot", F.explode(F.slice("nearest", 1, self.listed_under)))
        )
        chunk_size = np.clip(
            2 * n_vectors * self.listed_under // len(pivots), *_POSTING_CHUNK_SIZE_RANGE
        ).item()
        chunk_counts = postings.groupBy("pivot").agg(
            F.ceil(F.count("*") / chunk_size).alias("parts")
        )
        # The chunk counts have only one row per pivot, so they are safe to broadcast.
        return (
            postings.join(F.broadcast(chunk_counts), "pivot")
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("row_part", F.least("part", "partner"))
            .withColumn("column_part", F.greatest("part", "partner"))
            .drop("parts", "partner")
        )

    def _nearest(self, pivots: np.ndarray) -> Column:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        k = min(self.described_by, len(pivots))
        batch_size = max(_MAX_WORKING_ELEMENTS // len(pivots), 1)

        @F.arrow_udf("array<int>")
        def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    unit_vectors = _normalize_vectors(
                        batch.slice(start, batch_size), pivots.shape[1]
                    )
                    distances = -unit_vectors.astype(np.float32) @ pivots.T
                    top_k = np.argpartition(distances, k - 1)[:, :k]
                    order = np.argsort(np.take_along_axis(distances, top_k, 1))
                    top_k = np.take_along_axis(top_k, order, 1).astype(np.int32)
                    yield to_list_array(
                        top_k.ravel(), np.arange(len(unit_vectors) + 1) * k
                    )

        return find_nearest_pivots("vector")

    def _close_pairs(self, vectors: DataFrame, queries: pa.ListArray, dim: int) -> int:
        unit_queries = _normalize_vectors(queries, dim)
        query_dims = queries.value_lengths().to_numpy()
        min_cosine = self.min_cosine

        @F.arrow_udf("long")
        def count_matching_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batch_size = max(_MAX_WORKING_ELEMENTS // len(unit_queries), 1)
            for batch in batches:
                for chunk in (
                    batch.slice(start, batch_size)
                    for start in range(0, len(batch), batch_size)
                ):
                    has_same_dim = (
                        chunk.value_lengths().to_numpy()[:, None] == query_dims
                    )
                    is_similar = (
                        _normalize_vectors(chunk, dim) @ unit_queries.T >= min_cosine
                    )
                    yield pa.array((has_same_dim & is_similar).sum(1))

        return vectors.select(F.sum(count_matching_queries("vector"))).first()[0]


def _find_tile_links(
    tile: pa.Table, n_indexed_pivots: int, min_shared: int, min_cosine: float
) -> Iterator[LinkSummary]:
    """Yield links between two posting list chunks, skipping pairs in a lower-numbered list."""
    first_row = tile.slice(0, 1).to_pylist()[0]
    nodes, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    unit_vectors = _normalize_vectors(
        tile["vector"].combine_chunks(), first_row["width"]
    )
    signatures = flatten_lists(tile["nearest"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    unique_pivots, pivot_codes = np.unique(signatures, return_inverse=True)
    rows, columns = (
        np.flatnonzero(chunk_ids == first_row[p]) for p in ("row_part", "column_part")
    )

    # Pivot-by-vector masks: the pivot is in the vector's signature, and the vector is in that
    # pivot's posting list (only for pivots numbered below this tile's).
    in_signature, in_earlier_list = np.zeros(
        (2, len(unique_pivots), len(columns)), np.uint8
    )
    col_indices = np.arange(len(columns))[:, None]
    indexed_codes = pivot_codes[:, :n_indexed_pivots]
    in_signature[pivot_codes[columns], col_indices] = 1
    in_earlier_list[indexed_codes[columns], col_indices] = (
        unique_pivots[indexed_codes[columns]] < first_row["pivot"]
    )
    elements_per_row = signatures.shape[1] * len(columns)
    min_shared = min(min_shared, signatures.shape[1])
    for batch in np.array_split(
        rows, 1 + len(rows) * elements_per_row // _MAX_WORKING_ELEMENTS
    ):
        is_candidate = in_signature[pivot_codes[batch]].sum(1, np.uint8) >= min_shared
        is_candidate &= ~in_earlier_list[indexed_codes[batch]].any(1)
        if first_row["row_part"] == first_row["column_part"]:
            is_candidate &= batch[:, None] < columns
        left_indices = batch[is_candidate.any(1)]
        right_indices = columns[is_candidate.any(0)]
        is_candidate = is_candidate[is_candidate.any(1)][:, is_candidate.any(0)]
        is_similar = (
            unit_vectors[left_indices] @ unit_vectors[right_indices].T >= min_cosine
        )
        left, right = np.nonzero(is_candidate & is_similar)
        if len(left):
            yield summarize_links(
                nodes, copies, left_indices[left], right_indices[right]
            )


def _normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalized double-precision vectors, zero-padded to ``dim`` components."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
