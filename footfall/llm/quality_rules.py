"""Document-level quality rules and host-level quality filtering.

If a host publishes mostly low-quality documents, all of its documents are rejected. Each host's
failure rate is shrunk towards the global rate, so a few bad pages do not get a small host rejected.
Only built-in Spark functions are used.

Null text has zero words, and long text is never truncated. Every row is counted, including
duplicates and rows with a null id. Rows with a null or empty source have no host and are evaluated
on the document rules alone. Empty input produces empty output, and added columns overwrite existing
columns of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import url_host
from footfall.llm.columns import content_hash, sanitize_text
from footfall.operators.groups import unique_column_name
from footfall.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def apply_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``base_failed`` flag for text that is too short or repetitive.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (markup and
    shell characters), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    text = sanitize_text(text_column)
    metrics: dict[str, Callable[[Column], Column]] = {
        "n_words": F.size,
        "word_chars": lambda words: F.length(F.array_join(words, "")),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": lambda _: _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words,
    }

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            [func(words).cast("long").alias(name) for name, func in metrics.items()]
        )

    # Using a generator stops Spark from copying the metric expressions into downstream filters.
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    metric_columns = F.inline(F.transform(F.array(all_words), compute_metrics))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < min_words) | is_repetitive
    return (
        docs.drop(*metrics)
        .select("*", metric_columns)
        .withColumn("base_failed", failed)
    )


def score_hosts(
    flagged_docs: DataFrame, max_rate: float = 0.5, source_column: str = "source"
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, ``host_rate`` and ``host_rejected`` for each ``host``.

    ``host_rate`` is the posterior mean failure rate under a beta prior fitted to all hosts. A host
    is rejected if this exceeds ``max_rate`` and is more than two posterior standard deviations
    above the prior mean, so no hosts are rejected in a uniformly low-quality corpus.
    """
    host_stats = materialize(
        flagged_docs.groupBy(_extract_host(source_column).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed"))
        .filter("host IS NOT NULL")
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    posterior_strength = F.col("n_docs") + prior_strength
    rate = (F.col("n_failed") + prior_mean * prior_strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > max_rate) & (rate - 2 * stddev > prior_mean)
    return host_stats.withColumns({"host_rate": rate, "host_rejected": is_rejected})


def with_host_quality_flags(
    flagged_docs: DataFrame,
    max_rate: float = 0.5,
    source_column: str = "source",
    large_hosts: int = 50_000,
) -> DataFrame:
    """Add ``host``, ``host_rejected`` and ``kept`` to the output of ``apply_rules``.

    A document is kept if both it and its host pass. The input is scanned twice.

    To avoid join skew, flags for hosts with more than ``1 / large_hosts`` of the rows are
    broadcast. There are fewer than ``large_hosts`` such hosts, at 17 bytes each. The remaining rows
    are joined against the rejected hosts, and rows that need no lookup are salted with a per-row
    join key. ``large_hosts`` does not affect the results.
    """
    join_key = unique_column_name("host_key", flagged_docs)
    blocklisted_column = unique_column_name("listed", flagged_docs)
    host = F.col("host")
    is_rejected = F.col("host_rejected")
    host_scores = score_hosts(flagged_docs, max_rate, source_column).withColumn(
        join_key, content_hash(host)
    )
    total_docs = host_scores.select(F.sum("n_docs")).first()[0] or 0
    skewed_hosts = host_scores.filter(
        F.col("n_docs") > total_docs // large_hosts
    ).select(join_key, is_rejected)
    rejected_hosts = materialize(
        host_scores.filter(is_rejected).select(
            join_key, is_rejected.alias(blocklisted_column)
        )
    )
    row_hash = content_hash(F.to_json(F.struct("*")))
    return (
        flagged_docs.drop("host_rejected")
        .withColumn("host", _extract_host(source_column))
        .withColumn(join_key, content_hash(host))
        .join(F.broadcast(skewed_hosts), join_key, "left")
        .withColumn(
            join_key,
            F.when(host.isNull() | is_rejected.isNotNull(), row_hash).otherwise(
                F.col(join_key)
            ),
        )
        .join(rejected_hosts, join_key, "left")
        .withColumn(
            "host_rejected", F.coalesce(is_rejected, blocklisted_column, F.lit(False))
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop(join_key, blocklisted_column)
    )


def _extract_host(source_column: str) -> Column:
    """Extract the URL host without ``www.``, falling back to the normalized source value."""
    source = F.lower(F.trim(source_column))
    domain = F.regexp_replace(url_host(source), r"^www\.", "")
    return F.coalesce(F.nullif(domain, F.lit("")), F.nullif(source, F.lit("")))


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments.

    The more overdispersed the host failure rates, the weaker the prior. Its strength is at least
    two documents, matching a uniform prior, and at most the total document count.
    """
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = host_stats.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if not 0 < mean < 1 or n_hosts in (1, n_docs):
        return mean, float(max(n_docs or 0, 2))
    dispersion = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (dispersion - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    return mean, max(1 / max(correlation, 1 / (n_docs + 1)) - 1, 2.0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding recomputation per array element."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return _let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is suffixed with its position, then sorted so that duplicates are adjacent.
    """

    def build_indexed_ngram(word: Column, i: Column) -> Column:
        next_words = [words[i + step] for step in range(1, _WINDOW_WORDS)]
        return F.concat_ws(" ", word, *next_words, i.cast("string"))

    def find_duplicates(indexed_ngrams: Column) -> Column:
        def keep_duplicates(ngrams: Column) -> Column:
            def is_duplicate(_: Column, i: Column) -> Column:
                return (ngrams[i] == F.get(ngrams, i - 1)) | (
                    ngrams[i] == F.get(ngrams, i + 1)
                )

            return F.filter(indexed_ngrams, is_duplicate)

        ngram_texts = F.transform(
            indexed_ngrams, lambda x: F.substring_index(x, " ", _WINDOW_WORDS)
        )
        return _let(ngram_texts, keep_duplicates)

    def get_word_positions(indexed_ngram: Column) -> Column:
        start = F.substring_index(indexed_ngram, " ", -1).cast("int")
        return F.sequence(start, start + _WINDOW_WORDS - 1)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    duplicates = _let(
        F.sort_array(F.transform(first_words, build_indexed_ngram)), find_duplicates
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
    )
