"""N-best SentencePiece encoding and decoding. Both are row-wise and require no shuffle.

Text is split into chunks (roughly words) whose boundaries no piece can cross, so the lattice of
each distinct chunk is built once per batch. The ``n`` best segmentations of a text can differ from
the best one only in the ``n - 1`` chunks with the smallest detour, i.e. the extra cost of the
chunk's second-best path. A* search runs on those chunks only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from millrace.arguments import require_at_least
from millrace.llm.batches import (
    list_array,
    map_slices,
    sizes_to_offsets,
    raw_bytes,
    slice_batches,
    segment_sum,
)
from millrace.llm.layout import text_or_empty
from millrace.llm.piece_lattice import NO_PATH, BackwardSearch, Lattice
from millrace.llm.piece_model import COST_UNIT, PieceModel
from millrace.llm.tokens import split_texts

_IDS = pa.list_(pa.int32())
_EDIT = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS})
_N_BEST = pa.list_(pa.struct({"log_prob": pa.float64(), "edits": pa.list_(_EDIT)}))
_ENCODED = pa.struct({"ids": _IDS, "n_best": _N_BEST})

# A lattice uses roughly 100 times as much memory as its input text.
_TEXT_BATCH_BYTES = 1 << 18


def encode(text: Column | str, model: PieceModel, n_best: int = 1) -> Column:
    """Encode text as a struct of its most likely piece ``ids`` and its ``n_best`` segmentations.

    Segmentations are ordered best first; fewer are returned if fewer exist. Each has a ``log_prob``
    and the ``edits`` that derive it from ``ids``, which ``get_segmentation`` applies. Tie order
    depends only on the text. Null text is treated as empty and has a single segmentation with no
    pieces. With byte fallback, every segmentation decodes to exactly the original text.
    """
    require_at_least(1, n_best=n_best)
    return map_slices(
        text_or_empty(text), partial(_encode, model=model, n_best=n_best), _ENCODED
    )


def get_segmentation(encoded: Column, rank: Column | int) -> Column:
    """Return the piece ids of the segmentation at the 1-based ``rank``, or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    edits = F.get(encoded["n_best"], rank - 1)["edits"]
    return F.aggregate(F.reverse(edits), encoded["ids"], apply_edit)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode piece ``ids`` to text. A null array decodes to an empty string.

    Control ids are skipped. Null, unknown or out-of-range ids and invalid UTF-8 decode to U+FFFD.
    """
    decoded = map_slices(ids, partial(_decode, model=model), pa.binary())
    return F.make_valid_utf8(decoded.cast("string"))


def segment_documents(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = 1,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its ``ids`` and ``n_best`` as in ``encode``, and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. Encoding and decoding share one
    Python worker, whereas chaining ``encode`` and ``decode`` would use two. Input rows are not
    deduplicated.
    """
    require_at_least(1, n_best=n_best)
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    fields = [texts.schema["id"], *from_arrow_type(_ENCODED)]
    schema = StructType(fields).add("round_trip", "boolean")

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            ids, ranked = _encode(batch["text"], model, n_best).flatten()
            round_trip = pc.equal(_decode(ids, model), batch["text"].cast(pa.binary()))
            yield pa.record_batch([batch["id"], ids, ranked, round_trip], schema.names)

    return texts.mapInArrow(segment_batches, schema).withColumnRenamed("id", id_col)


def _encode(texts: pa.Array, model: PieceModel, n_best: int) -> pa.Array:
    if model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
    data, offsets = raw_bytes(texts)
    chunks = split_texts(data, offsets, model.separable(data))
    lattice = Lattice(model, chunks.vocabulary)
    ids_by_chunk = lattice.best_ids.take(chunks.codes)
    ids = ids_by_chunk.flatten().to_numpy()
    id_offsets = ids_by_chunk.offsets.to_numpy()
    costs = segment_sum(lattice.best_cost[chunks.codes], chunks.offsets)

    detours = lattice.detour[chunks.codes]
    candidate_indices = [
        start + _select_smallest_detours(detours[start:stop], n_best - 1)
        for start, stop in pairwise(chunks.offsets.tolist())
    ]
    search = BackwardSearch(lattice, chunks.codes[np.concatenate(candidate_indices)])

    def find_n_best(
        chunk_indices: np.ndarray, best_cost: int, text_offset: int
    ) -> list[tuple]:
        codes = chunks.codes[chunk_indices]
        fixed_cost = best_cost - int(lattice.best_cost[codes].sum())
        spans = zip(
            id_offsets[chunk_indices].tolist(), id_offsets[chunk_indices + 1].tolist()
        )
        best_path = [
            (start - text_offset, ids[start:stop].tolist()) for start, stop in spans
        ]
        return [
            (
                -(fixed_cost + cost) * COST_UNIT,
                [
                    (start, len(old), new)
                    for (start, old), new in zip(best_path, path)
                    if old != new
                ],
            )
            for cost, path in islice(search.paths(codes), n_best)
        ]

    text_offsets = id_offsets[chunks.offsets]
    ranked = pa.array(
        map(find_n_best, candidate_indices, costs.tolist(), text_offsets.tolist()),
        _N_BEST,
    )
    return pa.StructArray.from_arrays(
        [list_array(ids, text_offsets), ranked], fields=list(_ENCODED)
    )


def _select_smallest_detours(detours: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest detours; ties go to the lowest index."""
    indices = np.argsort(detours, kind="stable")[:count]
    return np.sort(indices[detours[indices] != NO_PATH])


def _decode(lists: pa.ListArray, model: PieceModel) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = model.spellings.take(
        np.where((ids >= 0) & (ids < model.size), ids, model.size)
    )
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    texts = pc.binary_join(list_array(pieces, sizes_to_offsets(sizes)), b"")
    if not model.leading_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
