"""Turn raw documents into packed training sequences: two filters, two dedup stages and packing.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, and empty input produces empty output. Texts are
never truncated, and any column may be null. The stages are independent, so each can also be run
on its own.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import quality_rules, toxicity
from footfall.llm.jaccard_join import JaccardJoin
from footfall.llm.queries import learned_lexicon, packing_layout, read_table
from footfall.llm.suffix_dedup import SuffixDedup
from footfall.session import build_session
from footfall.sources.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the corpus labels.

    Each row is scored on its own text only, so duplicate rows are kept or dropped together. Null
    and empty texts are kept, and a score equal to the threshold counts as toxic.
    """
    scored = toxicity.score_texts(
        _select_with_row_struct(docs, "text"), learned_lexicon(spark, sf_dir)
    )
    return scored.filter("predicted = 0").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from mostly low-quality hosts.

    Null and empty texts count as short, and a text exactly at a threshold passes. Rows without a
    source are evaluated individually. Duplicate rows all count toward their host's statistics and
    are kept or dropped together.
    """
    flagged = quality_rules.apply_rules(_select_with_row_struct(docs, "text", "source"))
    return quality_rules.with_host_quality_flags(flagged).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and exactly one row is kept on a tie. Texts that are null or have no words
    are not clustered and are kept once per id.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and recompute ``n_chars``.

    All occurrences are removed, so no tie-breaking is needed. Documents that lose all their text
    are dropped, including duplicate rows of 200 bytes or more. Null and empty texts are kept, with
    a null or zero count.
    """
    return (
        SuffixDedup()
        .deduplicate(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk.

    A null or empty text counts as one token. Every row is packed, including duplicates and rows
    without an id. Chunks of equal length are placed in hash order.
    """
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, lambda: stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from being overwritten."""
    return docs.select(*columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
