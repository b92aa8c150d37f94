"""Array-backed SentencePiece vocabulary for vectorized piece matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

# Costs are negative log probabilities quantized to this unit, so that ties are exact.
COST_UNIT = 1e-6

_SPACE_MARK = "▁"
_UNKNOWN = "\ufffd".encode()


class PieceModel:
    """A vocabulary that maps piece ids to their bytes and segmentation costs.

    ``log_probs`` covers the pieces available for segmentation, keyed by id. A character without its
    own piece falls back to the ``byte_ids`` of its bytes, each less likely than any piece. With
    ``leading_space``, a space is prepended so that the first word is tokenized like any other, and
    decoding strips it.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        log_probs: Mapping[int, float],
        byte_ids: Sequence[int],
        leading_space: bool = True,
    ) -> None:
        self.size = len(piece_bytes)
        # Out-of-vocabulary ids map to the last entry.
        self.spellings = pa.array([*piece_bytes, _UNKNOWN], pa.binary())
        self.leading_space = leading_space
        self._byte_ids = np.array(byte_ids, np.int32)

        all_log_probs = np.full(self.size, min(log_probs.values(), default=0.0) - 10.0)
        all_log_probs[list(log_probs)] = list(log_probs.values())
        self.costs = np.rint(-all_log_probs / COST_UNIT).astype(np.int64)

        # Build a byte-level trie. The edge at index i leads to node i + 1.
        edges: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        self._in_a_piece = np.zeros(1 << 16, bool)
        for piece_id in log_probs:
            node = 0
            for byte in piece_bytes[piece_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_by_node[node] = piece_id
            for first, second in pairwise(piece_bytes[piece_id]):
                self._in_a_piece[first << 8 | second] = True
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def separable(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that every segmentation splits."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return ~self._in_a_piece[pairs] & _starts_character(data[1:])

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, length and id of each piece found in ``data``.

        ``max_lengths`` limits the length of a match at each start position.
        """
        char_starts = np.flatnonzero(_starts_character(data))
        char_widths = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(char_starts), bool)
        results = []
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        length = 0
        while len(active):
            starts = char_starts[active]
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            hits = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[hits], np.full(len(hits), length, np.int16), piece_ids[hits])
            )
            has_piece[active[hits][char_widths[active[hits]] == length]] = True
            extendable = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            active = active[extendable]
            nodes = nodes[extendable]
        fallback = np.flatnonzero(np.repeat(~has_piece, char_widths))
        results.append(
            (fallback, np.ones(len(fallback), np.int16), self._byte_ids[data[fallback]])
        )
        return tuple(np.concatenate(column) for column in zip(*results))


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model from a file local to the machine that builds the query.

    A unigram model's scores are log probabilities. A BPE model has only merge ranks, which are
    converted to probabilities using Zipf's law. The model's normalization rules are not applied.
    Without byte fallback, each byte of an unknown character maps to the unknown id.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_bytes, scores, byte_ids = [], {}, [processor.unk_id()] * 256
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            piece_bytes.append(_UNKNOWN if processor.is_unknown(piece_id) else b"")
        else:
            piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
            if not processor.is_unused(piece_id):
                scores[piece_id] = processor.get_score(piece_id)
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = dict(zip(scores, np.log(zipf_weights / zipf_weights.sum()).tolist()))
    leading_space = processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    return PieceModel(piece_bytes, scores, byte_ids, leading_space)


def _starts_character(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
