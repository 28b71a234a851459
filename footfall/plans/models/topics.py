"""Topic modeling for search phrases and paid keywords, based on their landing pages.

Phrases are too short for a topic model based on term co-occurrence, but related terms bring
visitors to the same site sections. Each term is therefore vectorized by its landing page subjects,
the terms are clustered, and each phrase is assigned a topic by a weighted vote of its terms.
"""

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import count_bounces, unique_users
from footfall.functions.text import page_of, terms_of
from footfall.operators.groups import (
    look_up,
    most_frequent,
    top_n_per_group,
    with_group_totals,
)
from footfall.plans.marketing.campaigns import explode_entry_phrases
from footfall.plans.models.clustering import fit_kmeans
from footfall.sources.scratch import materialize

# Number of hash buckets for subjects. Terms are rows, so the vocabulary size is not limited.
_DIMENSIONS = 512
_WORDS_IN_LABEL = 3


def assign_phrase_topics(hits: DataFrame, topics: int = 24) -> DataFrame:
    """Return the topic and traffic metrics for each origin and phrase.

    ``topic_label`` lists the topic's most representative terms, and ``confidence`` is the topic's
    share of the weighted votes from the phrase's terms.
    """
    entry_hits = explode_entry_phrases(hits).filter(F.size(terms_of("phrase")) > 0)
    entry_hits = materialize(
        entry_hits.select(
            "origin",
            "phrase",
            "user_id",
            "is_not_bounce",
            _landing_page_subject().alias("subject"),
        )
    )
    term_topics = materialize(_cluster_words(_build_word_vectors(entry_hits), topics))
    traffic = entry_hits.groupBy("origin", "phrase").agg(
        F.count("*").alias("hits"),
        unique_users().alias("visitors"),
        count_bounces().alias("bounces"),
    )
    phrase_topics = (
        look_up(
            traffic.withColumn("term", F.explode(terms_of("phrase"))),
            term_topics,
            ["term"],
        )
        .groupBy(*traffic.columns, "topic")
        .agg(F.sum("focus").alias("votes"))
        .groupBy(traffic.columns)
        .agg(
            most_frequent("topic", "votes").alias("topic"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    return look_up(phrase_topics, _build_topic_labels(term_topics), ["topic"]).select(
        "origin",
        "phrase",
        "topic",
        "topic_label",
        "confidence",
        "hits",
        "visitors",
        "bounces",
    )


def _landing_page_subject() -> Column:
    """Extract the last digit-free segment of the landing page URL, such as a shop section."""
    return F.regexp_extract(page_of("url"), r"(?s)^.*/([^/0-9]++)(?:/|\z)", 1)


def _build_word_vectors(entry_hits: DataFrame) -> DataFrame:
    """Build a unit vector per term, down-weighting common subjects such as the home page."""
    dimension = F.pmod(F.hash("subject"), F.lit(_DIMENSIONS)).alias("dimension")
    occurrences = entry_hits.select(
        dimension, F.explode(terms_of("phrase")).alias("term")
    )
    counts = materialize(occurrences.groupBy("term", "dimension").count())
    weight_entry = F.struct("dimension", F.col("count") / F.sqrt("total"))
    weights = F.map_from_entries(F.collect_list(weight_entry))
    term_weights = (
        with_group_totals(counts, ["dimension"], total=F.sum("count"))
        .groupBy("term")
        .agg(F.sum("count").alias("uses"), weights.alias("weights"))
    )
    dense_weights = F.transform(
        F.sequence(F.lit(0), F.lit(_DIMENSIONS - 1)),
        lambda index: F.coalesce(F.col("weights")[index], F.lit(0.0)),
    )
    vectors = term_weights.select(
        "term", "uses", array_to_vector(dense_weights).alias("raw")
    )
    normalizer = Normalizer(inputCol="raw", outputCol="features")
    return materialize(normalizer.transform(vectors).drop("raw"))


def _cluster_words(vectors: DataFrame, topics: int) -> DataFrame:
    """Assign each term a topic and a ``focus`` score: near 1 for one subject, low for many."""
    model = fit_kmeans(
        vectors, topics, distanceMeasure="cosine", predictionCol="topic", seed=1
    )
    clustered = (
        model.transform(vectors) if model else vectors.withColumn("topic", F.lit(0))
    )
    focus = (
        F.array_max(vector_to_array("features")) ** 2
        * F.col("uses")
        / (F.col("uses") + 1)
    )
    return clustered.select("term", "uses", "topic", focus.alias("focus"))


def _build_topic_labels(term_topics: DataFrame) -> DataFrame:
    relevance_order = [(F.col("uses") * F.col("focus")).desc(), "term"]
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    top_terms = top_n_per_group(
        term_topics, ["topic"], relevance_order, _WORDS_IN_LABEL
    )
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("topic_label")
    )
