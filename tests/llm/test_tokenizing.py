"""Test encoding, decoding and token counts against the tokenizer libraries run on whole texts."""

import hashlib
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm import queries, sentence_pieces
from footfall.llm.token_counts import count_tokens, merge_in_step
from footfall.llm.vocabularies import (
    load_vocabulary,
    iter_token_ids,
    get_tokenizer_path,
)
from footfall.sources.literals import create_literal_df
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, make_text

MODEL = get_tokenizer_path(queries.PIECE_MODEL)
JSON = get_tokenizer_path(queries.BYTE_TOKENIZER)
PIECES = SentencePieceProcessor(model_file=str(MODEL))
BYTES = Tokenizer.from_file(str(JSON))
REFERENCE_ENCODERS = {
    MODEL: PIECES.encode,
    JSON: lambda t: BYTES.encode(t, add_special_tokens=False).ids,
}
VOCABULARIES = {path: load_vocabulary(path) for path in REFERENCE_ENCODERS}
CODEC = sentence_pieces.PieceCodec(MODEL)

FRAGMENTS = [
    *" \n\t\r'.1▁éя\u00a0\u3000",
    "  ",
    "the",
    "'s",
    "ll",
    "aa",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
# Oversample special tokens, a few byte tokens and a multi-space token.
IDS = st.sampled_from([0, 1, 2, 35, 172, 198, 229, 259]) | st.integers(0, 31_999)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "twice"),
    (None, "twice"),
    (3, make_text(1, 100_000)),
]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1))
def test_agenda_and_vectorized_merges_match_reference_tokenizers(texts):
    def flatten_batches(batches):
        return [ids for batch in batches for ids in batch.to_pylist()]

    assert flatten_batches(CODEC.encode(pa.array(texts))) == PIECES.encode(texts)
    for path, vocabulary in VOCABULARIES.items():
        ids = iter_token_ids(
            vocabulary, pa.array(texts), partial(merge_in_step, vocabulary)
        )
        assert flatten_batches(ids) == list(map(REFERENCE_ENCODERS[path], texts))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(IDS)))
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    decoded = CODEC.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        PIECES.decode(ids) if ids else "" for ids in id_lists
    ]


def test_round_trip_handles_edge_cases(spark):
    docs = documents(spark, ROWS).withColumns(
        {"ids": F.lit(0), "fields": F.lit("mine")}
    )
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = Counter(
        (i, str(PIECES.encode(t)), t.replace("▁", " "), "mine") for i, t in texts
    )
    two_step_df = sentence_pieces.decode(sentence_pieces.encode(docs, MODEL), MODEL)
    for result in (sentence_pieces.round_trip(docs, MODEL), two_step_df):
        assert (
            to_multiset(result.selectExpr("doc_id", "string(ids)", "decoded", "fields"))
            == expected
        )


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([None, -1, 99_999],)], "ids array<long>"
    )
    decoded = sentence_pieces.decode(ids_df, MODEL).select("decoded")
    assert to_multiset(decoded) == {("",): 2, (PIECES.decode([0, 0, 0]),): 1}


def test_encode_raises_on_mismatch_with_sentencepiece(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "merge_by_agenda", lambda symbols, _: symbols)
    with pytest.raises(ValueError, match="gives other ids"):
        list(CODEC.encode(pa.array(["the"])))


@pytest.mark.parametrize("path", [MODEL, JSON], ids=["pieces", "bytes"])
def test_count_tokens_handles_edge_cases(spark, path):
    docs = documents(spark, ROWS).withColumn("n_tokens", F.lit("mine"))
    counts_df = count_tokens(docs, path, limit=1)[
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    ]
    sizes = [
        (i, len((t or "").encode()), len(REFERENCE_ENCODERS[path](t or "")))
        for i, t in ROWS
    ]
    assert to_multiset(counts_df) == Counter((*row, row[-1] > 1) for row in sizes)


def test_invalid_utf8_decodes_as_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        sentence_pieces.round_trip(docs, MODEL).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_unsupported_tokenizer_type_raises():
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_produces_empty_output(spark):
    assert sentence_pieces.round_trip(documents(spark, []), MODEL).collect() == []
    assert count_tokens(documents(spark, []), MODEL).collect() == []


def test_queries_match_sentencepiece_on_sample_data(spark, sample_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_round_trip = Counter()
    expected_counts = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = PIECES.encode(row["text"])
        digests = digest(",".join(map(str, ids))), digest(PIECES.decode(ids))
        expected_round_trip[row["doc_id"], len(ids), *digests] += 1
        expected_counts[
            row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 4096
        ] += 1
    assert (
        to_multiset(queries.sentence_piece_round_trip(spark, sample_dir))
        == expected_round_trip
    )
    assert (
        to_multiset(queries.document_token_counts(spark, sample_dir)) == expected_counts
    )
