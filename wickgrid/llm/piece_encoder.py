"""Encode texts with a ``tokenizers`` model, caching results so that each worker encodes a distinct word only once."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker clears its cache of encoded words when it exceeds this size.
CACHE_BYTES = 64 << 20

_PIECES_PER_CALL = 2_048
_ID_LISTS = pa.list_(pa.int32())
_SENTENCE_MARKS = b".,;:!?"
_NO_CUT, _CUT_BEFORE, _CUT_BETWEEN = 0, 1, 2


def _build_split_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits before or between.

    It splits before a word's leading space, and between an ASCII letter and sentence punctuation.
    """
    split_table = np.zeros((256, 256), np.int8)
    # Leading UTF-8 bytes of characters that are never whitespace.
    word_start_bytes = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    split_table[ord(" "), word_start_bytes] = _CUT_BEFORE
    split_table[
        np.ix_(
            [byte for byte in range(128) if chr(byte).isalpha()], list(_SENTENCE_MARKS)
        )
    ] = _CUT_BETWEEN
    for token in special_tokens:
        prefixed_token = list(b" " + token)
        split_table[prefixed_token[:-1], prefixed_token[1:]] = _NO_CUT
    return split_table.ravel()


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


class PieceEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level model encodes each word independently, so texts are split at its word boundaries and the ids of each
    piece are cached. For any other model, texts are encoded whole.
    """

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._cuts = (
            _build_split_table(special_tokens)
            if _splits_at_spaces(config)
            else np.zeros(1 << 16, np.int8)
        )
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding and caching any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        batches = [
            new_pieces.slice(start, _PIECES_PER_CALL)
            for start in range(0, len(new_pieces), _PIECES_PER_CALL)
        ]
        self._ids, self._pieces = (
            pa.concat_arrays([self._ids, *map(self._encode_new, batches)]),
            pa.concat_arrays([self._pieces, new_pieces]),
        )
        return self._ids.take(cache_indices)

    def encode(self, texts: list[bytes], eos_id: int) -> pa.ListArray:
        """Return the token ids of each UTF-8 text, followed by ``eos_id``."""
        concatenated = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(concatenated, np.uint8)
        splits = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        splits[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = (
            _NO_CUT
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(splits)] = splits == _CUT_BEFORE
        is_boundary[1 : len(splits) + 1] |= splits == _CUT_BETWEEN
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(concatenated)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        ids_by_piece = self._look_up(pieces.dictionary).take(pieces.indices)
        id_offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        ids = np.insert(ids_by_piece.values.to_numpy(), id_offsets[1:], eos_id)
        return pa.ListArray.from_arrays(
            id_offsets + np.arange(len(id_offsets), dtype=np.int32), ids
        )
