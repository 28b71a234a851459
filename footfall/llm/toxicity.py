"""Toxicity scoring with a lexicon learned from labelled documents.

Words are fuzzy-matched against the lexicon (see ``lexicon``), and each match is then weighted by
its context: it counts more if it addresses the reader, and a passage that only quotes or reports
abuse cannot reach the threshold. A text's score is the maximum over its sliding windows.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace
from math import log, prod
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from footfall.llm.arrays import iter_slices
from footfall.llm.columns import single_eval_udf, sanitize_text
from footfall.llm.lexicon import Lexicon, Matcher
from footfall.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"[\w@$]+(?:\*+\w+)*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
# Four or more single letters separated by the same space, dot or dash. The match starts after the
# first letter, because separators are faster to search for than word boundaries.
_SPELLED_OUT_PATTERN = re.compile(r"([ .-])\w\1(?<=\b\w...)\w(?:\1\w)+\b")
# Text between quotation marks on a single line, or a blockquote line.
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»|^> .*',
    re.MULTILINE,
)
# Words that introduce reported speech, and words that address the reader.
_REPORTED_SPEECH_WORDS = frozenset(
    "called calling calls quoted said says term word wrote dijo llamó nannte sagte traité".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dir eres toi tu tú usted vous".split()
)
_CUE_WINDOW_WORDS = 4
# Window sizes for combining matches. Fuzzy matches may be accidental, so their window is smaller.
_WINDOW_WORDS, _MISSPELLED_WINDOW_WORDS = 250, 40
_QUOTED_FACTOR = 0.4

_STEM_LENGTHS = range(4, 9)
# Smoothing pseudocounts per term: clean occurrences, and occurrences at its stem's toxic/clean ratio.
_PRIOR_CLEAN_USES = 0.25
_PRIOR_STEM_USES = 20
_WORD_CACHE_SIZE = 500_000
_COUNT_BATCH_BYTES = 8 << 20


class _WordOccurrence(NamedTuple):
    """An occurrence of a word; ``place`` is its word index in the text."""

    place: int
    word: str
    is_quoted: bool


def score_texts(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Each row is scored from its text alone, without a shuffle: other columns may have any type,
    duplicate rows are preserved and empty input produces an empty result. Texts are never
    truncated; null or empty text scores 0. Existing columns with the same names are overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(lexicon)
        for texts in batches:
            yield pa.array((scorer.score(text.as_py()) for text in texts), pa.float64())

    docs = docs.withColumn("score", single_eval_udf(score_udf)(sanitize_text(text)))
    return docs.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 5_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Learn the words and stems that indicate toxicity from labels (an id and ``toxic``, 0 or 1).

    Samples at most ``max_rows`` labelled ids by hash, and keeps at most ``max_terms`` terms and
    ``max_terms`` safe words. Null ids and labels are ignored, conflicting labels for an id or text
    resolve to toxic, and duplicate texts count once. With no examples, the lexicon is empty.
    """
    sample = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy(id_column)
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(docs.select(id_column), id_column, "left_semi")
        .orderBy(F.xxhash64(id_column))
        .limit(max_rows)
    )
    examples = (
        docs.select(id_column, sanitize_text(text).alias("text"))
        .join(F.broadcast(sample), id_column)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min(F.xxhash64(id_column)).alias("doc"))
    )
    occurrences = examples.mapInArrow(
        _count_words, "word string, clean long, doc long, context long"
    )
    with scratch_scope():
        # Count distinct contexts rather than texts so near-duplicates do not inflate the evidence.
        word_stats = materialize(
            occurrences.groupBy("word").agg(
                F.size(F.collect_set("context")).alias("toxic"),
                F.sum("clean").alias("clean"),
                F.collect_set("doc").alias("docs"),
            )
        )
        lexicon = _choose_terms(_candidates(word_stats).limit(max_terms))
        return replace(
            lexicon, safe_words=_build_allowlist(word_stats, lexicon, max_terms)
        )


class Scorer:
    """Scores texts against a lexicon, caching zero-weight words between calls."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._matcher = Matcher(lexicon)
        self._harmless: set[str] = set()

    def score(self, text: str) -> float:
        """Return the highest toxicity probability of any window in the text."""
        text = _normalize_text(text)
        words = _WORD_PATTERN.findall(text)
        if not (weights := self._weigh(words)):
            return 0.0
        max_score, window = 0.0, []
        for occurrence in _find_occurrences(text, words, weights):
            context = words[
                max(occurrence.place - _CUE_WINDOW_WORDS, 0) : occurrence.place
                + _CUE_WINDOW_WORDS
                + 1
            ]
            clean_prob = (1 - weights[occurrence.word]) ** (
                1 if _SECOND_PERSON_WORDS.isdisjoint(context) else 2
            )
            window_size = (
                _WINDOW_WORDS
                if self._lexicon.spells(occurrence.word)
                else _MISSPELLED_WINDOW_WORDS
            )
            window = [match for match in window if match[-1] > occurrence.place]
            window.append((occurrence, clean_prob, occurrence.place + window_size))
            # Repeating a word adds no evidence, so keep only its strongest match.
            unquoted_probs, quoted_probs = {}, {}
            for hit, clean_prob, _ in window:
                clean_probs = quoted_probs if hit.is_quoted else unquoted_probs
                clean_probs[hit.word] = min(clean_probs.get(hit.word, 1), clean_prob)
            quoted_score = _QUOTED_FACTOR * (1 - prod(quoted_probs.values()))
            max_score = max(
                max_score, 1 - prod(unquoted_probs.values()) * (1 - quoted_score)
            )
        return max_score

    def weight(self, word: str) -> float:
        """Return a lowercase word's weight, collapsing runs of 3+ identical characters to one."""
        if _REPEATED_CHAR_PATTERN.search(word):
            word = _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        return self._matcher.weight(word)

    def _weigh(self, words: list[str]) -> dict[str, float]:
        if len(self._harmless) > _WORD_CACHE_SIZE:
            self._harmless.clear()
        uncached = set(words).difference(self._harmless)
        weights = {word: weight for word in uncached if (weight := self.weight(word))}
        self._harmless.update(uncached.difference(weights))
        return weights


def _normalize_text(text: str) -> str:
    """Lowercase the text and rejoin words that are spelled out letter by letter."""
    return _SPELLED_OUT_PATTERN.sub(lambda match: match[0][1::2], text.lower())


def _find_occurrences(
    text: str, words: list[str], target_words: Mapping | set
) -> Iterator[_WordOccurrence]:
    """Yield each occurrence of a target word, flagging those in quotations or reported speech."""
    quote_bounds = [
        pos
        for quotation in _QUOTATION_PATTERN.finditer(text)
        for pos in quotation.span()
    ]
    for index, (word, match) in enumerate(zip(words, _WORD_PATTERN.finditer(text))):
        if word in target_words:
            is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(
                words[max(index - _CUE_WINDOW_WORDS, 0) : index]
            )
            yield _WordOccurrence(
                index,
                word,
                is_reported or bisect_right(quote_bounds, match.start()) % 2 == 1,
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each unquoted word's clean-text count and a hash of its first context per toxic text."""
    int_fields = dict.fromkeys(["clean", "doc", "context"], pa.int64())
    row_type = pa.struct({"word": pa.string(), **int_fields})
    for batch in batches:
        labels = zip(batch["toxic"].to_pylist(), batch["doc"].to_pylist())
        for texts in iter_slices(batch["text"], _COUNT_BATCH_BYTES):
            rows, clean_counts = [], Counter()
            for text, (is_toxic, doc_hash) in zip(
                map(_normalize_text, texts.to_pylist()), labels
            ):
                words = _WORD_PATTERN.findall(text)
                occurrences = reversed(list(_find_occurrences(text, words, set(words))))
                first_indices = {
                    hit.word: hit.place for hit in occurrences if not hit.is_quoted
                }
                if not is_toxic:
                    clean_counts.update(first_indices.keys())
                    continue
                for word, index in first_indices.items():
                    context = " ".join(words[max(index - 1, 0) : index + 2])
                    rows.append((word, 0, doc_hash, xxh32_intdigest(context.encode())))
            rows += [(word, count, None, None) for word, count in clean_counts.items()]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _candidates(word_stats: DataFrame) -> DataFrame:
    """Return words and stems significantly overrepresented in toxic texts, strongest first.

    ``evidence`` is a log-likelihood ratio and must exceed a threshold corrected for multiple
    testing. ``is_sure`` is true if it still does when each text counts only once. A stem qualifies
    only if every word accounts for less than half of its toxic count.
    """
    totals = word_stats.selectExpr(
        "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
    ).first()
    toxic_total, clean_total, num_tests = (total or 0 for total in totals)
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    min_evidence = log(num_tests + 2)

    def log_likelihood_ratio(toxic_count: Column) -> Column:
        clean_count = F.col("clean")
        total = toxic_count + F.col("clean")
        clean_term = F.when(
            clean_count > 0, clean_count * F.log(clean_count / total / (1 - base_rate))
        ).otherwise(0)
        return toxic_count * F.log(toxic_count / total / base_rate) + clean_term

    prefixes = [
        F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    ]
    stem_stats = (
        word_stats.withColumn("word", F.explode(F.array_compact(F.array(prefixes))))
        .select("*", F.posexplode_outer("docs").alias("place", "doc"))
        .withColumn("is_first", F.coalesce("place", F.lit(0)) == 0)
        .groupBy("word")
        .agg(
            F.expr("sum(toxic) FILTER (WHERE is_first) AS toxic"),
            F.expr("sum(clean) FILTER (WHERE is_first) AS clean"),
            F.expr("collect_set(doc) AS docs"),
            F.expr("max(toxic) AS commonest"),
        )
        .filter("2 * commonest < toxic")
        .select(*word_stats.columns, F.lit(True).alias("is_stem"))
    )
    capped_toxic_count = F.least("toxic", F.size("docs"))
    return (
        word_stats.withColumn("is_stem", F.lit(False))
        .union(stem_stats)
        .filter(
            F.col("toxic") > max(base_rate, 0.5) * (F.col("toxic") + F.col("clean"))
        )
        .withColumn("evidence", log_likelihood_ratio(F.col("toxic")))
        .filter(F.col("evidence") > min_evidence)
        .withColumn("is_sure", log_likelihood_ratio(capped_toxic_count) > min_evidence)
        .orderBy(F.desc("evidence"), F.desc(F.length("word")), "word", "is_stem")
    )


def _choose_terms(candidates: DataFrame) -> Lexicon:
    """Greedily select and weight candidates that are high-confidence or cover new toxic texts.

    This excludes most words that merely co-occur with abuse. Credit for a toxic text is split among
    all its terms, so a term that occasionally appears in clean texts cannot flag a text on its own.
    """
    terms, stems, covered_docs, toxic_total = {}, {}, set(), 0
    for candidate in candidates.toLocalIterator():
        word, toxic_count, clean_count = (
            candidate.word,
            candidate.toxic,
            candidate.clean,
        )
        if stem_counts := next(
            (stems[word[:n]] for n in _STEM_LENGTHS if word[:n] in stems), None
        ):
            if not candidate.is_stem:
                prior_scale = _PRIOR_STEM_USES / sum(stem_counts)
                terms[word] = (
                    toxic_count + prior_scale * stem_counts[0],
                    clean_count + prior_scale * stem_counts[1],
                )
        elif candidate.is_sure or not covered_docs.issuperset(candidate.docs):
            covered_count = sum(
                n
                for longer_stem, (n, _) in stems.items()
                if longer_stem.startswith(word)
            )
            if not candidate.is_stem or toxic_count > 2 * covered_count:
                (stems if candidate.is_stem else terms)[word] = toxic_count, clean_count
                covered_docs.update(candidate.docs)
                toxic_total += toxic_count

    def compute_weights(counts: dict[str, tuple[float, float]]) -> dict[str, float]:
        scaled_counts = {
            word: toxic_count * len(covered_docs) / toxic_total
            for word, (toxic_count, _) in counts.items()
        }
        return {
            word: n / (n + counts[word][1] + _PRIOR_CLEAN_USES)
            for word, n in scaled_counts.items()
        }

    return Lexicon(compute_weights(terms), compute_weights(stems))


def _build_allowlist(
    word_stats: DataFrame, lexicon: Lexicon, max_words: int
) -> frozenset[str]:
    """Return the most frequent false positives: mostly clean words that match the lexicon."""

    @F.arrow_udf("boolean")
    def is_matched_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(lexicon)
        for batch in batches:
            yield pa.array(
                [scorer.weight(word) > 0 for word in batch.to_pylist()], pa.bool_()
            )

    false_positives = word_stats.filter("clean > toxic").filter(is_matched_udf("word"))
    most_frequent = (
        false_positives.orderBy(F.desc("clean"), "word").select("word").take(max_words)
    )
    return frozenset(word for (word,) in most_frequent)
