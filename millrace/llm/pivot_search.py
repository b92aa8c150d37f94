"""Exact top-k inner-product search with a pivot table (LAESA; Micó, Oncina and Vidal, 1994).

Euclidean distances from each vector to a set of pivots are precomputed. By the triangle inequality,
the largest difference between a query's and a candidate's pivot distances is a lower bound on the
distance between the two, which gives an upper bound on their score:

    q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2

Candidates are scored in descending order of that bound until it falls below the k-th best score.
Queries and candidates are cogrouped in blocks of bounded size, so neither side has to fit in a
single task or a broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.batches import list_array, map_slices
from millrace.llm.layout import deduplicate_by_id, materialize

# Relative tolerance used to widen the bounds; several times the floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)

# Numeric dtypes, fastest first, each paired with half the limit of its exact integer range.
_EXACT_RANGES = ((np.float32, 2.0**23), (np.float64, 2.0**52), (np.int64, 2.0**62))


@dataclass(frozen=True, eq=False)
class PivotTable:
    """Search index: ``pivots``, plus ``rows`` of ``vec_id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    rows: DataFrame


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_pivot_table(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    pivots: int = 32,
    sample_rows: int = 4096,
) -> PivotTable:
    """Index integer vectors, skipping those that are null or contain nulls.

    Pivots are selected by farthest-first traversal over a sample of ``sample_rows`` rows. They only
    affect how many candidates a search can prune, never its result.
    """
    require_at_least(1, pivots=pivots, sample_rows=sample_rows)
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    sample = (
        valid_df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    )
    pivot_vectors = _farthest_first(
        _to_padded_matrix(sample["vector"].combine_chunks()), pivots
    )
    return PivotTable(
        pivot_vectors, materialize(_with_distances(valid_df, pivot_vectors))
    )


def search(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    Output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by
    ascending ``vec_id``. If there are fewer than ``k`` candidates, all are returned. Queries that
    are null or contain nulls produce no rows. Shorter vectors, including empty ones, are
    zero-padded. Scores are exact, but are clamped to the int64 range on overflow.
    """
    require_at_least(1, k=k, block_rows=block_rows)
    query_df = materialize(
        _with_distances(
            _filter_valid_vectors(queries, id_col, vector_col), table.pivots
        )
    )
    n_query_blocks, n_table_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (query_df, table.rows)
    )

    def replicate_blocks(
        df: DataFrame, key: str, n_blocks: int, other_key: str, n_copies: int
    ) -> DataFrame:
        bucketed = df.withColumn(key, F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
        return bucketed.withColumn(
            other_key, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )

    def search_blocks(query_batch: pa.Table, candidate_batch: pa.Table) -> pa.Table:
        return _search_blocks(query_batch, candidate_batch, k, skip_own_id)

    block_keys = ("query_block", "table_block")
    left = replicate_blocks(
        query_df, "query_block", n_query_blocks, "table_block", n_table_blocks
    )
    right = replicate_blocks(
        table.rows, "table_block", n_table_blocks, "query_block", n_query_blocks
    )
    cogrouped = left.groupBy(*block_keys).cogroup(right.groupBy(*block_keys))
    hits = cogrouped.applyInArrow(
        search_blocks, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class CandidateBlock:
    """Candidate vectors searched by one task. ``scored`` counts the inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.ids, self.scored = ids, 0
        self._vectors_as = cache(vectors.astype)
        self._by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self._gaps = np.empty_like(self._by_pivot)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self._longest = math.sqrt(self._squares.max(initial=0))
        self._farthest = distances.max(initial=0)

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top ``k`` candidates, highest score first."""
        squared_norm = np.square(query, dtype=float).sum()
        bounds = self._score_bounds(squared_norm, distances)
        query = query.astype(
            _select_exact_dtype(math.sqrt(squared_norm) * self._longest)
        )
        pending = np.argsort(-bounds)
        pending = pending[self.ids[pending] != excluded_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size, threshold = 4 * k, _LONG.min
        while len(pending) and bounds[pending[0]] >= threshold:
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            rows = rows[bounds[rows] >= threshold]
            batch_scores = self._scores(rows, query)
            if (meets_threshold := batch_scores >= threshold).any():
                ids = np.concatenate([ids, self.ids[rows[meets_threshold]]])
                scores = np.concatenate([scores, batch_scores[meets_threshold]])
                top_k = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores

    def _score_bounds(
        self, query_squared_norm: float, distances: np.ndarray
    ) -> np.ndarray:
        diffs = np.subtract(
            self._by_pivot, distances.astype(np.float32)[:, None], out=self._gaps
        )
        min_dist = np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(float)
        min_dist = np.maximum(
            min_dist
            - _ROUNDING_TOLERANCE * (self._farthest + distances.max(initial=0)),
            0,
        )
        sum_squares = self._squares + query_squared_norm
        return np.maximum(
            (sum_squares * (1 + _ROUNDING_TOLERANCE) - min_dist * min_dist) / 2,
            _LONG.min,
        )

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.scored += len(rows)
        scores = self._vectors_as(query.dtype).take(rows, axis=0) @ query
        if scores.dtype == object:
            scores = np.clip(scores, _LONG.min, _LONG.max)
        return scores.astype(np.int64)


def _select_exact_dtype(norm_product: float) -> type:
    """Return the fastest exact dtype for an inner product with intermediates up to ``norm_product``."""
    return next(
        (dtype for dtype, limit in _EXACT_RANGES if norm_product < limit), object
    )


def distances_to(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot Euclidean distance matrix. Inputs must have the same width."""
    points = vectors.astype(float)
    distances = np.empty((len(vectors), len(pivots)))
    for column, pivot in enumerate(pivots):
        distances[:, column] = np.linalg.norm(points - pivot, axis=1)
    return distances


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    deduped_df = deduplicate_by_id(vectors, id_col).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    if not deduped_df.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(f"{vector_col} must be an array of integers; see quantize")
    valid_df = deduped_df.filter(F.forall("vector", lambda x: x.isNotNull()))
    return valid_df.withColumn("vector", F.col("vector").cast("array<long>"))


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to a common width."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _farthest_first(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct rows, each the farthest from those already selected."""
    selected = []
    min_dist = np.full(len(sample), np.inf)
    while len(selected) < max_pivots and min_dist.max(initial=0) > 0:
        selected.append(int(min_dist.argmax()))
        min_dist = np.minimum(
            min_dist, distances_to(sample, sample[selected[-1:]])[:, 0]
        )
    return sample[selected]


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    compute_distances = partial(_distance_lists, pivots=pivots)
    distances = map_slices(F.col("vector"), compute_distances, pa.list_(pa.float64()))
    return df.withColumn("distances", distances)


def _distance_lists(lists: pa.ListArray, pivots: np.ndarray) -> pa.ListArray:
    vectors = _to_padded_matrix(lists, pivots.shape[1])
    distances = distances_to(vectors, _pad_to_width(pivots, vectors.shape[1]))
    return list_array(distances.ravel(), len(pivots) * np.arange(len(lists) + 1))


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_vectors = _to_padded_matrix(queries["vector"].combine_chunks())
    vectors = _to_padded_matrix(
        candidates["vector"].combine_chunks(), query_vectors.shape[1]
    )
    block = CandidateBlock(
        candidates["vec_id"].to_numpy(),
        vectors,
        _to_padded_matrix(candidates["distances"].combine_chunks()),
    )
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query, distances in zip(
        queries["vec_id"].to_pylist(),
        _pad_to_width(query_vectors, vectors.shape[1]),
        _to_padded_matrix(queries["distances"].combine_chunks()),
    ):
        ids, scores = block.best(query, distances, k, query_id if skip_own_id else None)
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
