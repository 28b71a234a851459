"""Tests for the pipeline, using a synthetic corpus with one case targeting each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.queries import packing_layout, read_table
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize
from tests.llm.made_up import to_multiset, documents, make_near_duplicate, make_text

PASSAGE = make_text(1, 60)
CLEAN = {n: make_text(n, 80) for n in range(100, 200)} | {None: make_text(2, 20_000)}
TOXIC = {
    n: f"{make_text(n, 40)} idiot {make_text(n + 500, 40)}" for n in range(200, 215)
}
LOW_QUALITY = {1: None, 2: "", 3: make_text(3, 49), 4: "buy it now " * 30}
DUPLICATES = {300: CLEAN[100], 301: make_near_duplicate(CLEAN[101], 0, 1)}
WITH_SHARED_PASSAGE = {
    5: f"{make_text(5, 90)} <{PASSAGE}",
    6: f"{PASSAGE}> {make_text(6, 90)}",
}
PASSAGE_REMOVED = {
    doc_id: text.replace(PASSAGE, "") for doc_id, text in WITH_SHARED_PASSAGE.items()
}
CONFLICTING_COLUMNS = "score predicted kept row key host listed n_words spans others length found a.b".split()


def write_corpus(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, _ in rows]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    duplicate_rows = [(150, CLEAN[150])]
    rows = [
        *(CLEAN | TOXIC | LOW_QUALITY | DUPLICATES | WITH_SHARED_PASSAGE).items(),
        *duplicate_rows,
    ]
    expected_by_stage = [
        [
            *(CLEAN | LOW_QUALITY | DUPLICATES | WITH_SHARED_PASSAGE).items(),
            *duplicate_rows,
        ],
        [*(CLEAN | DUPLICATES | WITH_SHARED_PASSAGE).items(), *duplicate_rows],
        (CLEAN | WITH_SHARED_PASSAGE).items(),
        (CLEAN | PASSAGE_REMOVED).items(),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = input_docs = read_table(spark, data_dir, "documents")
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes, name
        passthrough_df = docs.select([f"`{column}`" for column in CONFLICTING_COLUMNS])
        assert set(to_multiset(passthrough_df)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }, name
        assert to_multiset(docs["doc_id", "text"]) == to_multiset(
            documents(spark, expected_rows)["doc_id", "text"]
        ), name
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
        packing_layout(docs)
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "nulls"])
def test_corpus_without_text_yields_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).isEmpty()


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, (CLEAN | TOXIC).items())
    blank_rows = [(1, None), (2, ""), (3, " \n"), (None, None)]
    short_row = (4, "said twice")
    valid_rows = [
        (None, make_text(7, 30_000)),
        (8, make_text(8, 50)),
        (8, make_text(9, 50)),
    ]
    toxic_row = (9, TOXIC[200])
    duplicate_rows = [(10, make_text(10, 80))] * 2
    rows = [*blank_rows, short_row, short_row, *valid_rows, toxic_row, *duplicate_rows]
    expected_by_stage = [
        [*blank_rows, short_row, short_row, *valid_rows, *duplicate_rows],
        [*valid_rows, toxic_row, *duplicate_rows],
        [*blank_rows, short_row, *valid_rows, toxic_row, duplicate_rows[0]],
        [*blank_rows, short_row, short_row, *valid_rows, toxic_row],
    ]
    docs = materialize(
        documents(spark, rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        )
    )
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes, name
        assert to_multiset(result["doc_id", "text"]) == Counter(expected_rows), name
    first_chunks = corpus_pipeline.pack(spark, docs, data_dir).filter("piece = 0")
    assert to_multiset(first_chunks.select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
