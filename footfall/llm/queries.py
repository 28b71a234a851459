"""Queries that run each operator over a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<name>.parquet``. When an operator's output is as large as its input, the query returns digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    html_extraction,
    packing,
    quality_rules,
    sentence_pieces,
    token_counts,
    toxicity,
)
from footfall.llm.embedding_dedup import PivotIndex
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.lexicon import Lexicon
from footfall.llm.suffix_dedup import SuffixDedup
from footfall.llm.vocabularies import get_tokenizer_path
from footfall.sources.locations import Location
from footfall.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").literal)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = toxicity.score_texts(docs, learned_lexicon(spark, data_dir))
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon from the corpus labels, excluding the one-third holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.learn_lexicon(docs, labels.filter(~_is_held_out()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 200+ bytes and hash the remaining content."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.expr(
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    deduplicated_docs = SuffixDedup().remove_repeats(docs)
    return deduplicated_docs.select(
        "doc_id",
        (removed_bytes + F.length("kept")).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster at a cosine similarity of 0.95."""
    return PivotIndex().near_duplicates(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences, replacing their token ids with a checksum."""
    pieces = packing.tokenize_and_split(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    flagged_docs = materialize(quality_rules.apply_rules(docs).drop("text"))
    output_columns = flagged_docs.drop("source").columns
    return quality_rules.with_host_quality_flags(flagged_docs).select(
        *output_columns, "kept"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, get_tokenizer_path(PIECE_MODEL))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_extraction.extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
