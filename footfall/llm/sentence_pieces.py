"""Encoding and decoding with a SentencePiece BPE model.

Adjacent symbol pairs are merged in score order (see ``agenda``). The distinct pre-tokens in every
Arrow batch are also encoded with the sentencepiece library, and any mismatch fails the job, so a
model with rules beyond BPE merges cannot silently produce incorrect token ids.

Rows are processed independently, without a shuffle: other columns pass through, duplicate rows are
preserved and empty input produces empty output. Text is never truncated, and null or empty text
yields no tokens. Added columns overwrite existing columns of the same name.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.agenda import merge_by_agenda
from footfall.llm.arrays import to_binary_array, flatten_strings, lengths_to_offsets
from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.vocabularies import PieceVocabulary, iter_token_ids

# Maps Python's surrogate escapes for invalid UTF-8 bytes to U+FFFD, one per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
# Serialized "normalizer_spec { add_dummy_prefix: false }". Appended to a model to override its
# setting, because pre-tokens already include their leading space.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame, model_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, without BOS or EOS tokens."""
    codec = PieceCodec(model_path)

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from codec.encode(texts)

    return docs.withColumn("ids", encode_batches(sanitize_text(text_column)))


def decode(df: DataFrame, model_path: str | Path, ids: str = "ids") -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column.

    Null arrays decode to an empty string. Null or out-of-vocabulary ids map to the unknown token.
    """
    codec = PieceCodec(model_path)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield codec.decode(id_lists.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", decode_batches(ids))


def round_trip(
    docs: DataFrame, model_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Encode and decode each text in a single pass, adding ``ids`` and ``decoded`` columns."""
    codec = PieceCodec(model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in codec.encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    return with_struct_fields(docs, encode_and_decode(sanitize_text(text_column)))


class PieceCodec:
    """Converts between Arrow arrays of text and token ids."""

    def __init__(self, model_path: str | Path):
        self._vocabulary = vocabulary = PieceVocabulary(Path(model_path).read_bytes())
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._unknown = processor.unk_id()
        token_bytes = {i: piece.encode() for piece, i in vocabulary.pieces.items()}
        ids = range(processor.get_piece_size())
        self._opens_word = np.array(
            [token_bytes.get(i, b"").startswith(b" ") for i in ids]
        )
        token_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids.tolist())
        }
        token_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array([token_bytes.get(i, b"") for i in ids], pa.binary())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._vocabulary.model + _NO_LEADING_SPACE
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for each text, one slice of the input at a time."""
        return iter_token_ids(self._vocabulary, texts, self._merge_and_check)

    def _merge_and_check(self, pretokens: pa.Array) -> pa.ListArray:
        tokens = merge_by_agenda(
            self._vocabulary.symbols(pretokens), self._vocabulary.merges
        )
        expected = self._library.encode(
            pretokens.cast(pa.string()).to_pylist(), num_threads=1
        )
        if not tokens.equals(pa.array(expected, tokens.type)):
            raise ValueError(
                "the sentencepiece library gives other ids; is this a BPE model?"
            )
        return tokens

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = flatten_strings(self._surfaces.take(ids))
        # Control tokens produce no output, but a multi-byte character must not span one.
        is_control = np.diff(byte_offsets) == 0
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        segments = [
            _decode_utf8_lossy(segment)
            for segment in to_binary_array(data, byte_offsets[split_points]).to_pylist()
        ]
        segment_offsets = np.searchsorted(split_points, offsets).tolist()
        has_leading_space = np.append(self._opens_word[ids[~is_control]], False)
        prefix_lengths = (
            has_leading_space[lengths_to_offsets(~is_control)[offsets[:-1]]]
            .astype(int)
            .tolist()
        )
        bounds = zip(segment_offsets, segment_offsets[1:], prefix_lengths)
        return pa.array(
            [
                "".join(segments[start:end])[prefix_length:]
                for start, end, prefix_length in bounds
            ],
            pa.string(),
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
