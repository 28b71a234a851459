"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the size-aware join of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018), applied to each set's rarest shingles:

1. Count shingles across the corpus. Drop each set's unique shingles, and prune sets with too few
   remaining to reach the similarity threshold.
2. In a large group of near duplicates, sets close enough to the most representative one are
   guaranteed to be linked to each other. They form a clique and are not compared again.
3. Group similar sets into blocks of bounded size. Posting lists and subsets reference blocks, so
   thousands of near duplicates need only a few entries.
4. Two small sets are a candidate pair if they share a fixed-size subset, which is found by
   enumerating subsets. Large sets scan the posting lists of their shingles. The size boundary
   between small and large is chosen to minimize the combined cost.
5. Verify each candidate block pair with one matrix multiplication and keep a summary of its links.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import factorial, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.classes import LINK_SUMMARY_SCHEMA, assign_clusters
from footfall.llm.columns import content_hash, sanitize_text
from footfall.llm.shards import map_with_counts
from footfall.llm.shingle_sets import SHINGLE_SETS_SCHEMA, Shingling
from footfall.operators.groups import (
    look_up,
    salted_left_join,
    top_n_per_group,
    with_group_totals,
)
from footfall.sources.scratch import materialize, materialize_steps

_BYTES_PER_WORD = 6
# Maximum number of entries from one posting list that a task pairs up.
_POSTING_CHUNK_SIZE = 256
# Size of the bottom-k sketch used to match a set to a large group of near duplicates.
_SKETCH_HASHES = 4
_NO_CLIQUE = -1


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts of any length are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle. Texts that are null or have no words are
    never linked. Every row is a document, including duplicates and rows with a null or duplicate
    id. Other columns are not read. Empty input produces an empty result.

    The other settings affect performance only, never the result. ``boundary``, the maximum size of
    a small set, is chosen by estimated cost unless specified.
    """

    min_percent: int = 75
    shingle_words: int = 5
    id_column: str = "doc_id"
    text: str = "text"
    subset_size: int = 2
    boundary: int | None = None
    block_sets: int = 512
    block_shingles: int = 1 << 18

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the minimum id in the connected component, with nulls ordered last.
        """
        id_col = F.col(self.id_column)
        has_words = F.col("size") > 0
        doc_keys = self._members(docs)
        clusters = self._classes(docs, doc_keys, count_links=True)
        return salted_left_join(doc_keys, clusters, "text_key", id_col).select(
            id_col,
            F.col("size").alias("n_shingles"),
            F.when(has_words, F.col("component_id"))
            .otherwise(id_col)
            .alias("component_id"),
            F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id per connected component, preserving all columns.

        Documents without words are deduplicated only when both id and text match.
        """
        doc_keys = self._members(docs)
        id_col = F.col(self.id_column)
        clusters = self._classes(docs, doc_keys, count_links=False)
        canonical_keys = clusters.filter("leads").select(
            F.struct("text_key", "first_id").alias("key")
        )
        empty_docs = doc_keys.join(clusters.filter("size = 0"), "text_key", "left_semi")
        retained_keys = canonical_keys.union(
            empty_docs.select(F.struct("text_key", id_col.alias("first_id")))
        )
        key = F.struct(self._text_key(), id_col.alias("first_id")).alias("key")
        keyed_df = docs.select(key, F.struct("*").alias("row"))
        deduped_df = top_n_per_group(
            keyed_df, ["key"], [F.xxhash64(F.to_json("row"))], 1
        )
        return deduped_df.join(retained_keys, "key", "left_semi").select("row.*")

    def _text_key(self) -> Column:
        return content_hash(sanitize_text(self.text)).alias("text_key")

    def _members(self, docs: DataFrame) -> DataFrame:
        return materialize(docs.select(self.id_column, self._text_key()))

    def _classes(
        self, docs: DataFrame, doc_keys: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return one row per distinct text, with its shingle set ``size`` and its cluster."""

        def build_clusters() -> DataFrame:
            shingling = Shingling(self.shingle_words, self.min_percent)
            sets = map_with_counts(
                docs,
                shingling.shingles,
                _BYTES_PER_WORD,
                shingling.sets_of,
                SHINGLE_SETS_SCHEMA,
                self.text,
            )
            sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))
            eligible_sets = sets.filter("look IS NOT NULL")
            cliques = self._cliques(eligible_sets, count_links)
            blocks = self._blocks(eligible_sets.join(cliques, "node", "left"))
            left, right = (
                blocks.selectExpr(f"block AS {side}", f"sets AS {side}_sets")
                for side in ("left", "right")
            )
            inter_block = (
                self._candidates(blocks).join(left, "left").join(right, "right")
            )
            intra_block = blocks.filter(f"size(sets) > 1 AND clique = {_NO_CLIQUE}")
            tiles = inter_block["left_sets", "right_sets"].union(
                intra_block.selectExpr("sets", "NULL")
            )
            min_ids = doc_keys.groupBy("text_key").agg(
                F.min(self.id_column).alias("first_id")
            )
            texts = sets.drop("look", "typical", "shared").join(min_ids, "text_key")
            summaries = tiles.mapInArrow(
                shingling.verify, LINK_SUMMARY_SCHEMA
            ).unionByName(cliques)
            clusters = assign_clusters(texts, summaries)
            return clusters if count_links else clusters.drop("n_links")

        return materialize_steps(docs.sparkSession, build_clusters)

    def _cliques(self, sets: DataFrame, count_links: bool) -> DataFrame:
        """Return link summaries for the clique around each hub, using one comparison per set.

        A hub is the most representative set in a group too large for one block. Two sets that each
        miss only a few of its shingles must share the rest. If ``count_links`` is false, a link to
        the hub is sufficient.
        """
        sketch_hash = F.explode(
            F.slice(F.sort_array("shared"), 1, _SKETCH_HASHES)
        ).alias("hash")
        sketches = sets.select(
            "node", F.struct("typical", "size", "node").alias("merit"), sketch_hash
        )
        groups = sketches.groupBy("hash").agg(
            F.count("*").alias("n"), F.max("merit").alias("best")
        )
        groups = materialize(groups.filter(F.col("n") > self.block_sets))
        hubs = sets.join(groups.select("best.node"), "node", "left_semi")
        hubs = materialize(
            hubs.selectExpr("node hub", "size hub_size", "shared hub_shared")
        )
        hub_assignments = (
            sketches.join(groups, "hash")
            .groupBy("node")
            .agg(F.expr("max(best).node AS hub"))
        )

        overlap = F.size(F.array_intersect("shared", "hub_shared")).cast("long")
        total_size = F.col("size") + F.col("hub_size")
        if count_links:
            overlap = 2 * overlap - F.size("hub_shared")
            total_size = 2 * F.col("size")
        clique_members = materialize(
            look_up(sets.join(materialize(hub_assignments), "node"), hubs, ["hub"])
            .filter(100 * overlap >= self.min_percent * (total_size - overlap))
            .select("node", "copies", "hub")
        )
        totals = with_group_totals(
            clique_members, ["hub"], total=F.sum("copies"), root=F.min("node")
        )
        return materialize(
            totals.selectExpr("node", "total - copies AS n_links", "root")
        )

    def _blocks(self, sets: DataFrame) -> DataFrame:
        """Group sets into blocks by blocking key (``look``) and clique, splitting large groups."""
        sets = sets.withColumn("clique", F.coalesce("root", F.lit(_NO_CLIQUE)))
        n_blocks = F.greatest(
            F.count("*") / self.block_sets, F.sum("size") / self.block_shingles
        )
        block_counts = sets.groupBy("look", "clique").agg(
            F.ceil(n_blocks).alias("parts")
        )
        block_id = F.xxhash64("look", "clique", F.pmod(F.xxhash64("text_key"), "parts"))
        return materialize(
            sets.join(
                materialize(block_counts.filter("parts > 1")),
                ["look", "clique"],
                "left",
            )
            .groupBy(block_id.alias("block"), "clique")
            .agg(
                F.min("size").alias("least"),
                F.max("size").alias("greatest"),
                F.collect_list(F.struct("node", "copies", "size", "shared")).alias(
                    "sets"
                ),
            )
        )

    def _least_overlap(self, size: Column) -> Column:
        return F.ceil(size * self.min_percent / 100)

    def _prefixes(self, min_shared: int) -> Column:
        """Return a prefix per set in a block, such that linked sets overlap in ``min_shared``."""

        def get_prefix(shingle_set: Column) -> Column:
            slack = F.size(shingle_set["shared"]) - self._least_overlap(
                shingle_set["size"]
            )
            return F.slice(shingle_set["shared"], 1, (slack + min_shared).cast("int"))

        return F.transform("sets", get_prefix)

    def _candidates(self, blocks: DataFrame) -> DataFrame:
        """Generate the candidate block pairs (``left``, ``right``) that may contain links."""
        block_columns = "block", "clique", "least", "greatest"
        shingle = F.explode(F.array_distinct(F.flatten(self._prefixes(1))))
        postings = _filter_shared_postings(
            blocks.select(*block_columns, shingle.alias("key"))
        )
        extended_prefixes = self._prefixes(self.subset_size)
        prefixes = blocks.select(
            *block_columns, F.explode(extended_prefixes).alias("of")
        )
        boundary = (
            self._cheapest(prefixes, postings)
            if self.boundary is None
            else self.boundary
        )
        has_subsets = self._least_overlap(F.col("least")) >= self.subset_size
        is_small = (F.col("greatest") <= boundary) & has_subsets

        subsets = prefixes.filter(is_small).withColumn("key", F.lit(0))
        for _ in range(self.subset_size):
            subsets = subsets.select(
                "*", F.posexplode("of").alias("place", "shingle")
            ).select(
                *block_columns,
                F.xxhash64("key", "shingle").alias("key"),
                F.slice("of", F.col("place") + 2, F.size("of")).alias("of"),
            )
        subsets = _filter_shared_postings(subsets.drop("of").distinct())
        return _scan_posting_lists(
            subsets.union(postings.filter(~is_small)), subsets.union(postings)
        ).distinct()

    def _cheapest(self, prefixes: DataFrame, postings: DataFrame) -> int:
        """Return the power-of-two boundary that minimizes subsets plus scanned postings."""
        n_permutations = prod(
            F.size("of").cast("double") - i for i in range(self.subset_size)
        )
        subset_costs = prefixes.select(
            "greatest", (n_permutations / factorial(self.subset_size)).alias("cost")
        )
        scan_savings = postings.select("greatest", 1 - F.col("length"))
        cost_by_power = (
            subset_costs.union(scan_savings)
            .groupBy(F.ceil(F.log2("greatest")))
            .sum("cost")
        )
        cost_deltas = [
            (0, 0.0),
            *((2**power, cost) for power, cost in sorted(cost_by_power.collect())),
        ]
        boundaries, costs = zip(*cost_deltas)
        return min(zip(accumulate(costs), boundaries))[1]


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``key`` occurs in multiple blocks, adding the posting list ``length``."""
    lengths = (
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    return materialize(look_up(postings, lengths, ["key"]))


def _scan_posting_lists(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe with the blocks in its posting list, excluding its own clique.

    Long posting lists are split across tasks to limit skew.
    """
    chunk_counts = postings.groupBy("key", "clique").agg(
        F.ceil(F.count("*") / _POSTING_CHUNK_SIZE).alias("parts")
    )
    salted_postings = look_up(postings, chunk_counts, ["key", "clique"])
    salted_postings = salted_postings.selectExpr(
        "key", "clique", "pmod(block, parts) AS part", "block AS other"
    )
    return (
        look_up(
            probes.selectExpr("key", "block", "clique AS own"), chunk_counts, ["key"]
        )
        .filter((F.col("clique") != F.col("own")) | (F.col("own") == _NO_CLIQUE))
        .selectExpr("key", "clique", "block", "explode(sequence(0, parts - 1)) AS part")
        .join(salted_postings, ["key", "clique", "part"])
        .filter("block <> other")
        .selectExpr("least(block, other) AS left", "greatest(block, other) AS right")
    )
