"""Batch tokenization with dictionary encoding, so later work runs once per distinct token."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import list_array, sizes_to_offsets, raw_bytes

_GAP, _LETTER, _DIGIT, _SYMBOL = range(4)
_KIND_BY_CATEGORY = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Text ``i`` consists of ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def places_in(self, known_tokens: pa.Array) -> np.ndarray:
        """Return each vocabulary token's index in ``known_tokens``, or -1 if it is absent.

        The known tokens must be distinct. They are looked up in the vocabulary, which is the
        smaller side to hash.
        """
        indices = np.full(len(self.vocabulary) + 1, -1, np.int32)
        indices[pc.index_in(known_tokens, self.vocabulary).fill_null(-1).to_numpy()] = (
            np.arange(len(known_tokens))
        )
        return indices[:-1]

    def occurrences(self, vocabulary_mask: np.ndarray) -> pa.ListArray:
        """Return each text's tokens selected by ``vocabulary_mask``, including duplicates."""
        token_mask = vocabulary_mask[self.codes]
        tokens = self.vocabulary.take(self.codes[token_mask])
        return list_array(tokens, sizes_to_offsets(token_mask)[self.offsets])


def spaced_words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, lowercasing A-Z."""
    data, offsets = raw_bytes(pc.ascii_lower(texts))
    return _split_by_char_class(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def letter_words(texts: pa.Array) -> Tokens:
    """Tokenize into lowercased runs of letters and combining marks in any script."""
    data, offsets = raw_bytes(texts)
    return _lowercase_tokens(
        _split_by_char_class(data, offsets, _classify_bytes(data) == _LETTER)
    )


def words_and_symbols(texts: pa.Array) -> Tokens:
    """Tokenize into separate lowercased runs of letters, digits and symbols, dropping whitespace."""
    data, offsets = raw_bytes(texts)
    return _lowercase_tokens(_split_by_char_class(data, offsets, _classify_bytes(data)))


def split_texts(
    data: np.ndarray,
    offsets: np.ndarray,
    split_after: np.ndarray,
    kept: np.ndarray | None = None,
) -> Tokens:
    """Split texts after each byte flagged in ``split_after``.

    If the byte mask ``kept`` is given, drop tokens whose first byte it does not select.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    starts = boundaries[:-1]
    tokens = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    if kept is not None:
        selected_indices = np.flatnonzero(kept[starts])
        tokens = tokens.take(selected_indices)
        starts = starts[selected_indices]
    encoded = tokens.dictionary_encode()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _split_by_char_class(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> Tokens:
    return split_texts(
        data, offsets, char_classes[1:] != char_classes[:-1], kept=char_classes
    )


def _lowercase_tokens(tokens: Tokens) -> Tokens:
    encoded = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy()[tokens.codes], tokens.offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    class_table = bytes(map(_classify_code_point, range(256)))
    char_classes = np.frombuffer(bytearray(data).translate(class_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(
        np.array([*map(_classify_code_point, distinct)], np.uint8)[inverse], byte_widths
    )
    return char_classes


def _classify_code_point(point: int) -> int:
    character = chr(point)
    if character.isspace():
        return _GAP
    return _KIND_BY_CATEGORY.get(unicodedata.category(character)[0], _SYMBOL)
