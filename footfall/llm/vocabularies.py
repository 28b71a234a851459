"""Array-backed BPE vocabularies and pre-tokenization.

A pre-token is a span of text whose boundaries no merge can cross, so its tokens do not depend on
the surrounding text. A pre-token occurs about ten times per batch on average, so the encoders
deduplicate pre-tokens before merging.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    iter_slices,
)

# Sentinel symbol that terminates every pre-token and never merges. All token ids are below it.
BARRIER = 2**20 - 1
ID_BITS = BARRIER.bit_length()
# Sentinel rank for a pair of symbols with no merge rule.
NO_MERGE = 2**30

# Bytes of text that share one pre-token dictionary, and bytes processed at a time.
_SHARED_BYTES = 32 << 20
_WORKING_BYTES = 256 << 10


class Merges:
    """Lookup table from symbol pair to merge rank and merged id. Lower ranks merge first."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, ranks, merged_ids = np.array(list(rules), np.int64).T
        if merged_ids.max() >= BARRIER:
            raise ValueError(f"a vocabulary may have at most {BARRIER} ids")
        self._pairs = left << ID_BITS | right
        # Unknown pairs resolve to index -1, so append the sentinels there.
        self._ranks = np.append(ranks, NO_MERGE)
        self._results = np.append(merged_ids, BARRIER).astype(np.int32)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """The rank and merged id of each pair, keyed by ``left << ID_BITS | right``."""
        entries = zip(self._ranks.tolist(), self._results.tolist())
        return dict(zip(self._pairs.tolist(), entries))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks and merged ids for a batch of symbol pairs."""
        indices = self._index.get_indexer(left.astype(np.int64) << ID_BITS | right)
        return self._ranks[indices], self._results[indices]


class Vocabulary(ABC):
    """The tokenizer data that an encoder needs. Its size depends only on the tokenizer file."""

    merges: Merges

    @abstractmethod
    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, returned as bytes."""

    @abstractmethod
    def symbols(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the unmerged symbol ids of each pre-token, terminated by ``BARRIER``."""


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with identity normalization and byte fallback.

    The model encodes a space as U+2581. That marker is replaced with a space in pieces and texts.
    """

    def __init__(self, model: bytes):
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4")
        if processor.normalize("Ａ  b\t") != "▁Ａ▁▁b\t" or processor.unk_id() in self.byte_ids:
            raise ValueError("the model must add a space, change no text and fall back on bytes")
        ids = range(processor.get_piece_size())
        special_checks = processor.is_byte, processor.is_control, processor.is_unknown, processor.is_unused
        self.pieces = pieces = {
            processor.id_to_piece(i).replace("▁", " "): i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        _, ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)
        self.merges = Merges(
            (pieces[piece[:pos]], pieces[piece[pos:]], ranks[i], i)
            for piece, i in pieces.items()
            for pos in range(1, len(piece))
            if piece[:pos] in pieces and piece[pos:] in pieces
        )
        self._characters = pd.Series({ord(p): i for p, i in pieces.items() if len(p) == 1})
        # Split between two characters if no piece contains the byte pair at their boundary.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        self._cuts[*zip(*{pair for piece in pieces for pair in pairwise(piece.encode())})] = False

    def split(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.utf8_replace_slice(pc.replace_substring(texts, "▁", " "), 0, 0, " ")
        data, offsets = flatten_strings(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts.take(_byte_pairs(data))
        return _split_pretokens(data, offsets, is_start)

    def symbols(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(pretokens)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = self._characters.index.get_indexer(code_points)[np.cumsum(is_lead_byte) - 1]
        ids = np.where(char_indices < 0, self.byte_ids[data], self._characters.to_numpy(np.int32)[char_indices])
        keep_mask = is_lead_byte | (char_indices < 0)
        return _with_barriers(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])


class ByteVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in tokenizers format. Special tokens in a text map to their ids.

    Texts are split only where two bytes are enough to tell that the library would also split.
    Segments that are not plain words are split further by the library's own pre-tokenizer.
    """

    _PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
    # UTF-8 lead bytes of all non-ASCII whitespace characters.
    _WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

    def __init__(self, config: dict):
        model, pre_tokenizer, added_tokens = config["model"], config["pre_tokenizer"] or {}, config["added_tokens"]
        unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space"), model.get("ignore_merges")]
        unsupported += [token[flag] for token in added_tokens for flag in ("single_word", "lstrip", "rstrip")]
        if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get("use_regex") or any(unsupported):
            raise ValueError("the file must describe plain byte-level BPE")
        self._ids = ids = model["vocab"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.merges = Merges(
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        )
        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        alphabet = sorted(ByteLevel.alphabet())
        substitutes = (char for char in alphabet if ord(char) > 255)
        byte_chars = [chr(b) if chr(b) in alphabet else next(substitutes) for b in range(256)]
        self._byte_ids = np.array([ids[char] for char in byte_chars], np.int32)

        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        letters = list(string.ascii_letters.encode())
        self._cuts_between = np.zeros((256, 256), bool)
        self._cuts_between[letters, :0x80] = True
        self._cuts_between[:, letters] = False
        self._cuts_before = np.zeros((256, 256), bool)
        self._cuts_before[ord(" "), ord("!") :] = True
        self._cuts_before[:, list(self._WIDE_SPACE_LEADS)] = False
        for special_token in self._special:
            for pair in pairwise(b" " + special_token.encode()):
                self._cuts_between[pair] = self._cuts_before[pair] = False

    def split(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(texts)
        pairs = _byte_pairs(data)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts_between.take(pairs)
        is_start[:-2] |= self._cuts_before.take(pairs)
        return _split_pretokens(data, offsets, is_start)

    def symbols(self, pretokens: pa.Array) -> pa.ListArray:
        pretokens = pretokens.cast(pa.string())
        needs_fallback = pc.invert(pc.match_substring_regex(pretokens, self._PLAIN_WORD))
        data, offsets = flatten_strings(pretokens)
        plain_ids = _with_barriers(self._byte_ids[data], offsets)
        fallback_ids = map(self._spell_out, pretokens.filter(needs_fallback).to_pylist())
        combined = pa.concat_arrays([plain_ids, pa.array(fallback_ids, plain_ids.type)])
        indices = np.arange(len(plain_ids))
        indices[needs_fallback.to_numpy(zero_copy_only=False)] = np.arange(len(plain_ids), len(combined))
        return combined.take(indices)

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)

    def _spell_out(self, text: str) -> list[int]:
        symbols = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                symbols += self._special[part], BARRIER
            else:
                for pretoken, _ in self._splitter.pre_tokenize_str(part):
                    symbols += *map(self._ids.get, pretoken), BARRIER
        return symbols


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
    content = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        return ByteVocabulary(json.loads(content))
    return PieceVocabulary(content)


def merge_pretokens(
    vocabulary: Vocabulary, texts: pa.Array, merge: Callable[[pa.Array], pa.ListArray]
) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
    """Deduplicate the pre-tokens of ``texts`` and tokenize them with ``merge``.

    For each slice of the texts, yields the tokens of the distinct pre-tokens, the dictionary index
    of each pre-token in the slice, and the offsets of the texts into those indices.
    """
    for batch in iter_slices(texts, _SHARED_BYTES):
        dictionary, indices, offsets_by_slice = _index_pretokens(vocabulary, batch)
        merged = [merge(pretokens) for pretokens in iter_slices(dictionary, _WORKING_BYTES)]
        tokens = pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()
        for offsets in offsets_by_slice:
            slice_indices, indices = np.split(indices, offsets[-1:])
            yield tokens, slice_indices, offsets


def iter_token_ids(
    vocabulary: Vocabulary, texts: pa.Array, merge: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text, one slice of texts at a time."""
    for tokens, indices, offsets in merge_pretokens(vocabulary, texts, merge):
        ids, pretoken_offsets = flatten_lists(tokens.take(indices))
        yield to_list_array(ids, pretoken_offsets[offsets])


def _index_pretokens(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    parts = [vocabulary.split(part) for part in iter_slices(texts, _WORKING_BYTES)]
    encoded = pa.chunked_array([part.values for part in parts]).dictionary_encode().chunks
    indices = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32()).to_numpy()
    dictionary = encoded[-1].dictionary if encoded else pa.array([], pa.binary())
    return dictionary, indices, [part.offsets.to_numpy() for part in parts]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _split_pretokens(data: np.ndarray, text_offsets: np.ndarray, is_start: np.ndarray) -> pa.ListArray:
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return to_list_array(to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets))


def _with_barriers(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return to_list_array(np.insert(ids, offsets[1:], BARRIER), offsets + np.arange(len(offsets)))
