"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a ``WindowNetwork``.
The most frequent tokens each get a dedicated cell (an output class of the network). All others are
hashed by suffix into shared cells, whose probability is split in proportion to corpus counts, so
the vocabulary is never truncated:

    P(token | window) = P(cell | window) * count(token) / count(cell)

Each shared cell reserves a pseudocount of one for out-of-vocabulary tokens.
Texts are encoded as cell ids once and materialized; training and scoring read only that encoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.batches import raw_bytes, slice_batches, segment_sum
from millrace.llm.layout import (
    select_id_and_text,
    join_lookup,
    materialize,
    text_or_empty,
)
from millrace.llm.tokens import words_and_symbols
from millrace.llm.vocabulary import (
    BROADCAST_BYTES,
    LOG_UNIT,
    count_tokens,
    collect_frequent_tokens,
)
from millrace.llm.window_network import Adam, WindowNetwork

_BATCH_TOKENS = 2048
# Bytes of text per batch. Each batch requires one pass over the frequent tokens.
_TEXT_BATCH_BYTES = 3 << 20
_DEDICATED_CELL_FRACTION = 0.75
_MAX_DEDICATED_TOKEN_LENGTH = 64


@dataclass(frozen=True, eq=False)
class CellMap:
    """Maps token ``owners[i]`` to cell ``i`` and hashes other tokens into the remaining cells."""

    owners: pa.Array
    cells: int

    @property
    def dtype(self) -> np.dtype:
        """The dtype used to pack a text's cell ids into bytes."""
        return np.min_scalar_type(self.cells).newbyteorder("<")

    def unpacked(self, packed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack texts into a flat array of cell ids and the offsets that delimit each text."""
        data, offsets = raw_bytes(packed_texts)
        return data.view(self.dtype).astype(np.int32), offsets // self.dtype.itemsize

    def cells_of(self, tokens: pa.Array) -> np.ndarray:
        data, offsets = raw_bytes(tokens)
        last_idx = offsets[1:] - 1
        prev_idx = np.maximum(offsets[1:] - 2, offsets[:-1])
        suffix_hash = 31 * data[prev_idx].astype(np.int32) + data[last_idx]
        shared_cells = len(self.owners) + suffix_hash % (self.cells - len(self.owners))
        dedicated_cells = pc.index_in(tokens, self.owners).fill_null(-1).to_numpy()
        return np.where(dedicated_cells >= 0, dedicated_cells, shared_cells)


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """A trained network and the vocabulary (``token``, ``count``) of its training corpus."""

    network: WindowNetwork
    weights: np.ndarray
    cell_map: CellMap
    cell_counts: np.ndarray
    vocabulary: DataFrame


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for distributed training with parameter averaging (McDonald et al., 2010).

    Each epoch splits the texts into ``merges`` shards, each twice the size of the previous one. For
    each shard, every task trains a local copy of the weights and Spark averages the copies. The
    weights therefore depend on the partitioning as well as the ``seed``.
    """

    epochs: int = 1
    merges: int = 3
    learning_rate: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(0, epochs=self.epochs)
        require_at_least(1, merges=self.merges)


def train_masked_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build the vocabulary and train on every token. Input rows are not deduplicated."""
    texts = docs.select(F.lit(0).alias("doc_id"), text_or_empty(text_col).alias("text"))
    model = _initialize_model(texts, network, training.seed)
    return _fit_model(model, _encode(texts, model, BROADCAST_BYTES), training)


def score_documents(
    docs: DataFrame,
    model: MaskedModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    The likelihood is the sum of the natural logs of each token's probability given its context.
    Null or blank text yields no tokens, a sum of 0 and a null perplexity. ``broadcast_bytes``
    affects only the query plan, not the result.
    """
    encoded = _encode(
        select_id_and_text(docs, id_col, text_col), model, broadcast_bytes
    )
    return _scores(encoded, model, id_col)


def score_corpus(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a model on ``docs`` and score the same documents, as in ``score_documents``."""
    texts = select_id_and_text(docs, id_col, text_col)
    model = _initialize_model(texts, network, training.seed)
    encoded = _encode(texts, model, BROADCAST_BYTES)
    return _scores(encoded, _fit_model(model, encoded, training), id_col)


def _initialize_model(
    texts: DataFrame, network: WindowNetwork, seed: int
) -> MaskedModel:
    counts = count_tokens(
        texts.select("text", F.lit("").alias("label")), words_and_symbols
    )
    vocabulary = materialize(counts.drop("label"))
    top_tokens = (
        vocabulary.filter(F.length("token") <= _MAX_DEDICATED_TOKEN_LENGTH)
        .orderBy(F.desc("count"), "token")
        .take(int(_DEDICATED_CELL_FRACTION * network.cells))
    )
    cell_map = CellMap(
        pa.array([row.token for row in top_tokens], pa.string()), network.cells
    )
    cell_counts = _count_cells(vocabulary, cell_map)
    weights = network.initial_weights(cell_counts, seed)
    return MaskedModel(network, weights, cell_map, cell_counts, vocabulary)


def _count_cells(vocabulary: DataFrame, cell_map: CellMap) -> np.ndarray:
    """Count token occurrences per cell, adding a pseudocount of one to each shared cell."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pa.array(cell_map.cells_of(batch["token"]), pa.int32())
            yield pa.record_batch({"cell": cells, "count": batch["count"]})

    counts = (np.arange(cell_map.cells) >= len(cell_map.owners)).astype(np.int64)
    cells_df = vocabulary.mapInArrow(assign_cells, "cell int, count long")
    for cell, count in cells_df.groupBy("cell").sum("count").collect():
        counts[cell] += count
    return counts


def _encode(texts: DataFrame, model: MaskedModel, broadcast_bytes: int) -> DataFrame:
    """Encode each document as packed ``cells``, with the sum of log P(token | cell) in ``log_units``.

    The sum excludes the log counts of ``rare`` tokens, which are joined in during scoring.
    """
    cell_map = model.cell_map
    cell_log_counts = _quantize_logs(np.log(model.cell_counts))
    frequent = collect_frequent_tokens(model.vocabulary, 8, broadcast_bytes)
    # Tokens missing from the frequent set get index -1, which selects the trailing zero.
    token_log_counts = np.append(
        _quantize_logs(np.log(frequent["count"].to_numpy())), 0
    )
    sc = texts.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(
        (frequent["token"].combine_chunks(), token_log_counts)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_tokens, frequent_log_counts = broadcast_vocab.value
        for batch in slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            tokens = words_and_symbols(batch["text"])
            indices = tokens.places_in(frequent_tokens)
            cells = cell_map.cells_of(tokens.vocabulary)
            log_units = (frequent_log_counts[indices] - cell_log_counts[cells])[
                tokens.codes
            ]
            cells_by_doc = np.split(
                cells.astype(cell_map.dtype)[tokens.codes], tokens.offsets[1:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "cells": [doc_cells.tobytes() for doc_cells in cells_by_doc],
                    "log_units": segment_sum(log_units, tokens.offsets),
                    "rare": tokens.occurrences(indices < 0),
                }
            )

    result_ddl = "cells binary, log_units long, rare array<string>"
    return materialize(
        texts.mapInArrow(
            encode_batches, f"{texts.select('doc_id').schema.toDDL()}, {result_ddl}"
        )
    )


def _fit_model(
    model: MaskedModel, encoded: DataFrame, training: TrainingConfig
) -> MaskedModel:
    n_steps = training.epochs * training.merges
    weights = model.weights
    bucket = (
        F.pmod(F.xxhash64("cells", F.lit(training.seed)), F.lit(2**training.merges - 1))
        + 1
    )
    for step in range(n_steps):
        shard = encoded.select("cells").filter(
            F.shiftright(bucket, step % training.merges) == 1
        )
        learning_rate = training.learning_rate * (1 - step / n_steps)
        seed = training.seed + step
        weights = _train_and_average(
            shard, model.network, model.cell_map, weights, learning_rate, seed
        )
    return replace(model, weights=weights)


def _train_and_average(
    encoded: DataFrame,
    network: WindowNetwork,
    cell_map: CellMap,
    weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition independently and average the results, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(weights, learning_rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for batch in slice_batches(batches, "cells"):
            cells, offsets = cell_map.unpacked(batch["cells"])
            order = rng.permutation(len(cells))
            windows = network.windows(cells, np.diff(offsets)).take(order, axis=0)
            cells = cells[order]
            for start in range(0, len(cells), _BATCH_TOKENS):
                minibatch = slice(start, start + _BATCH_TOKENS)
                optimizer.step(
                    network.gradient(
                        optimizer.weights, windows[minibatch], cells[minibatch]
                    )
                )
            n_tokens += len(cells)
        if n_tokens:
            yield pa.record_batch(
                {
                    "place": np.arange(len(weights), dtype=np.int32),
                    "weight": optimizer.weights,
                    "seen": np.full(len(weights), n_tokens),
                }
            )

    local_weights = encoded.mapInArrow(
        train_partition, "place int, weight float, seen long"
    )
    mean = F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")
    averaged = (
        local_weights.groupBy("place").agg(mean.cast("float").alias("weight")).toArrow()
    )
    return (
        averaged.sort_by("place")["weight"].to_numpy() if averaged.num_rows else weights
    )


def _scores(encoded: DataFrame, model: MaskedModel, id_col: str) -> DataFrame:
    network = model.network
    weights = model.weights
    cell_map = model.cell_map

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "cells"):
            cells, offsets = cell_map.unpacked(batch["cells"])
            windows = network.windows(cells, np.diff(offsets))
            log_units = segment_sum(
                _quantize_logs(network.log_probabilities(weights, windows, cells)),
                offsets,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "log_units": pc.add(batch["log_units"], log_units),
                    "n_tokens": np.diff(offsets),
                }
            )

    schema = f"{encoded.select('doc_id', 'log_units').schema.toDDL()}, n_tokens long"
    # Singleton and out-of-vocabulary tokens contribute log(1) = 0, so they need no lookup row.
    log_counts = model.vocabulary.filter(F.col("count") > 1).select(
        "token", F.rint(F.log("count") / LOG_UNIT).cast("long").alias("log_units")
    )
    rare_tokens = encoded.select("doc_id", F.explode("rare").alias("token"))
    rare_log_counts = join_lookup(
        rare_tokens, log_counts, "token", spread_by="doc_id"
    ).drop("token")
    n_tokens = F.sum("n_tokens")
    log_likelihood = F.sum("log_units") * LOG_UNIT
    return (
        encoded.drop("rare")
        .mapInArrow(score_batches, schema)
        .unionByName(rare_log_counts, allowMissingColumns=True)
        .groupBy(F.col("doc_id").alias(id_col))
        .agg(
            n_tokens.alias("n_tokens"),
            log_likelihood.alias("pseudo_log_likelihood"),
            F.exp(-F.try_divide(log_likelihood, n_tokens)).alias("pseudo_perplexity"),
        )
    )


def _quantize_logs(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / LOG_UNIT).astype(np.int64)
