"""Exact substring deduplication of a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned first.
Each window of ``min_length`` bytes selects an anchor based only on its own content (winnowing), so
equal windows have equal anchors. Consecutive windows that share an anchor form a fragment.
Fragments with a unique anchor cannot repeat and are filtered out; the rest are shuffled by anchor,
and each task finds the maximal repeats in its partition (see ``suffix_arrays``). Hashes are only
used to partition the fragments: every repeat is verified by comparing bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import (
    content_hash,
    single_eval_udf,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.fragments import FRAGMENTS_SCHEMA, Winnowing
from footfall.llm.shards import choose_partition_count, map_with_counts
from footfall.operators.groups import look_up, salted_left_join, unique_column_name
from footfall.sources.scratch import materialize, materialize_steps

_FRAGMENTS_PER_BUCKET = 16_384
_SPLIT_FACTOR = 6
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class SuffixDedup:
    """Finds substrings of at least ``min_length`` UTF-8 bytes that occur at two or more positions.

    Occurrences may be in the same text and may overlap, but a match never spans texts. Texts are
    never truncated, and null is treated as empty. Every row is a document regardless of its id, so
    duplicate rows count as repeated text. Empty input produces an empty result.

    An anchor with more than ``anchor_fragments`` distinct fragments is split into longer anchors,
    which bounds per-task memory without changing what is removed.
    """

    min_length: int = 200
    text: str = "text"
    anchor_fragments: int = 4096

    def remove_repeats(
        self, docs: DataFrame, whole_characters: bool = False
    ) -> DataFrame:
        """Add ``spans`` (maximal ranges of repeated bytes) and ``kept`` (the remaining bytes).

        All occurrences are removed, including the first. A span has a ``start`` and an exclusive
        ``end``. With ``whole_characters``, spans expand to character boundaries so that ``kept`` is
        valid UTF-8. Existing columns are preserved unless they have one of these two names.
        """
        key_col = unique_column_name("text_key", docs)
        bounds_col = unique_column_name("found", docs)

        def build_repeat_bounds() -> DataFrame:
            bounds = [
                F.flatten(
                    F.collect_list(
                        F.transform("starts", lambda pos: pos + F.col(offset_col))
                    )
                )
                for offset_col in ("offset", "end")
            ]
            repeats = self._occurrences(
                docs, self._winnowing.covered, "offset long, end long"
            )
            duplicates = self._copied(docs).selectExpr(
                "text_key", "array(0) starts", "0 offset", "end"
            )
            by_text = duplicates.union(repeats.select(duplicates.columns)).groupBy(
                "text_key"
            )
            return by_text.agg(F.array(bounds)).toDF(key_col, bounds_col)

        @F.arrow_udf("spans array<struct<start long, end long>>, kept binary")
        def remove_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
            rows = (
                _remove_repeated_spans(t.as_py(), b.values, whole_characters)
                for t, b in zip(texts, bounds)
            )
            return pa.array(
                rows, pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})
            )

        content = sanitize_text(self.text)
        salt_source = F.to_json(F.struct("*").dropFields(self.text))
        keyed = docs.withColumn(key_col, content_hash(content))
        joined = salted_left_join(
            keyed,
            materialize_steps(docs.sparkSession, build_repeat_bounds),
            key_col,
            salt_source,
        )
        return with_struct_fields(
            joined,
            single_eval_udf(remove_spans_udf)(content.cast("binary"), bounds_col),
        ).drop(key_col, bounds_col)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages, dropping documents that consist entirely of repeats."""
        packed = docs.select(
            self.text, F.struct("*").withField(self.text, F.lit("")).alias("row")
        )
        deduped = self.remove_repeats(packed, whole_characters=True)
        is_changed = F.size("spans") > 0
        text = F.when(is_changed, F.col("kept").cast("string")).otherwise(
            F.col(self.text)
        )
        row = F.col("row").withField(self.text, text).alias("row")
        return (
            deduped.filter(~is_changed | (F.length("kept") > 0))
            .select(row)
            .select("row.*")
        )

    def repeat_groups(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return one row per occurrence: ``repeat_id``, ``length``, document id and ``start``.

        A repeat is only maximal within its fragments, so a long passage appears as a chain of
        overlapping repeats. Exact duplicates of a whole text are reported as an additional repeat.
        """
        duplicates = self._copied(docs).selectExpr(
            "text_key repeat_id", "end length", "text_key", "0"
        )
        result_schema = "repeat_id binary, length long, offset long"
        start = F.explode(
            F.transform("starts", lambda pos: pos + F.col("offset"))
        ).alias("start")
        occurrences = self._occurrences(docs, self._winnowing.members, result_schema)
        occurrences = occurrences.select("repeat_id", "length", "text_key", start)
        doc_keys = docs.select(
            id_column, content_hash(sanitize_text(self.text)).alias("text_key")
        )
        groups = look_up(doc_keys, occurrences.union(duplicates), ["text_key"])
        return groups.select("repeat_id", "length", id_column, "start")

    @property
    def _winnowing(self) -> Winnowing:
        return Winnowing(self.min_length)

    def _split_crowded(self, fragments: DataFrame) -> DataFrame:
        """Split the fragments of skewed anchors into progressively narrower column bands.

        The bytes covered by every window in a band become its new anchor. At width 1 the anchor is
        the whole window, so all fragments with the same anchor are identical.
        """
        balanced = fragments.limit(0)
        width = self._winnowing.choices
        while width > 1:
            distinct_count = F.count_distinct(F.xxhash64("fragment")).alias("kinds")
            skewed = fragments.groupBy("anchor").agg(distinct_count)
            skewed = materialize(skewed.filter(F.col("kinds") > self.anchor_fragments))
            if skewed.isEmpty():
                break
            balanced = balanced.union(fragments.join(skewed, "anchor", "left_anti"))
            width = ceil(width / _SPLIT_FACTOR)
            fragments = materialize(
                self._bands(fragments.join(skewed, "anchor", "semi"), width)
            )
        return balanced.union(fragments)

    def _bands(self, fragments: DataFrame, width: int) -> DataFrame:
        last_column_sql = f"column + length(fragment) - {self.min_length}"
        anchor_sql = f"substring(fragment, band + {width} - column, {self.min_length - width + 1})"
        return (
            fragments.selectExpr(
                "*",
                f"explode(sequence(column - column % {width}, {last_column_sql}, {width})) AS band",
            )
            .selectExpr(
                "*",
                "int(greatest(band - column, 0)) AS skipped",
                f"band - column + {width + self.min_length - 1} AS end",
            )
            .selectExpr(
                f"xxhash64(anchor, band, {anchor_sql}) AS anchor",
                "column + skipped AS column",
                "substring(fragment, skipped + 1, end - skipped) AS fragment",
                "count",
                "transform(places, place -> struct(place.text_key AS text_key,"
                " transform(place.starts, at -> at + skipped) AS starts)) AS places",
            )
        )

    def _occurrences(
        self,
        docs: DataFrame,
        find_repeats: Callable[[pa.Table], pa.Table],
        result_schema: str,
    ) -> DataFrame:
        """Run ``find_repeats`` per bucket and join its output to each fragment's per-text ``starts``."""
        winnowing = self._winnowing
        fragments = map_with_counts(
            docs,
            lambda text: winnowing.anchors(text)[0],
            winnowing.choices / 2,
            winnowing.fragments_of,
            FRAGMENTS_SCHEMA,
            self.text,
        )
        fragments = materialize(fragments)
        num_buckets = choose_partition_count(
            docs.sparkSession, fragments.count(), _FRAGMENTS_PER_BUCKET
        )
        fragments = self._split_crowded(fragments).withColumn(
            "kind", F.xxhash64("fragment")
        )
        repeats = (
            fragments.withColumn("bucket", F.pmod("anchor", F.lit(num_buckets)))
            .repartition("bucket")
            .groupBy("bucket", "anchor", "kind", "column", "fragment")
            .agg(F.sum("count").alias("count"))
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: find_repeats(bucket),
                f"anchor long, kind long, {result_schema}",
            )
        )
        positions = fragments.select("anchor", "kind", F.inline("places"))
        return look_up(positions, repeats, ["anchor", "kind"])

    def _copied(self, docs: DataFrame) -> DataFrame:
        """Return ``text_key`` and ``end`` for duplicate texts of at least ``min_length`` bytes."""
        content = sanitize_text(self.text)
        by_text = docs.groupBy(
            content_hash(content).alias("text_key"), F.octet_length(content)
        )
        counts = by_text.count().toDF("text_key", "end", "copies")
        return counts.filter((F.col("copies") > 1) & (F.col("end") >= self.min_length))


def _remove_repeated_spans(
    text: bytes, bounds: pa.ListArray | None, whole_characters: bool
) -> tuple[list, bytes]:
    """Merge overlapping or adjacent repeats and return the spans and the remaining bytes."""
    if bounds is None:
        return [], text
    starts, ends = (np.sort(positions.values.to_numpy()) for positions in bounds)
    if whole_characters:
        char_offsets = np.flatnonzero(
            np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
        )
        starts = char_offsets[np.searchsorted(char_offsets, starts, "right") - 1]
        ends = char_offsets[np.searchsorted(char_offsets, ends)]
    is_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, is_gap)].tolist(),
        ends[np.append(is_gap, True)].tolist(),
    )
    remaining = [
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    ]
    return list(zip(starts, ends)), b"".join(remaining)
