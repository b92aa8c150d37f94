"""Segmentation lattice with forward Viterbi and backward A* search (Soong and Huang, 1991)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from millrace.llm.batches import find_equal_runs, list_array, raw_bytes
from millrace.llm.piece_model import PieceModel

NO_PATH = 1 << 62


class Lattice:
    """Segmentation lattices for a batch of text chunks, decoded in one vectorized Viterbi pass.

    Nodes are byte boundaries and edges are pieces. For each chunk, ``best_ids`` and ``best_cost``
    describe the best segmentation, and ``detour`` is the extra cost of the second best, or
    ``NO_PATH`` if there is none. Ties go to the segmentation whose last piece is longest.
    """

    def __init__(self, model: PieceModel, chunks: pa.Array) -> None:
        data, offsets = raw_bytes(chunks)
        chunk_ids = np.arange(len(chunks), dtype=np.int32)
        self.first_node = offsets[:-1] + chunk_ids
        self.last_node = offsets[1:] + chunk_ids
        byte_to_chunk = np.repeat(chunk_ids, np.diff(offsets))
        start, length, piece = model.matches(
            data, offsets[1:][byte_to_chunk] - np.arange(len(data))
        )

        # Sort edges by their start offset within the chunk.
        local_start = start - offsets[byte_to_chunk[start]]
        local_start = local_start.astype(np.min_scalar_type(local_start.max(initial=0)))
        order = np.argsort(local_start, kind="stable")
        start, self.piece = start[order], piece[order]
        self.chunk = byte_to_chunk[start]
        self.source = start + self.chunk
        self.target = self.source + length[order]
        self.cost = model.costs[self.piece]

        self.forward = np.full(len(data) + len(chunks), NO_PATH)
        self.forward[self.first_node] = 0
        for edges in find_equal_runs(local_start[order]):
            targets = self.target[edges]
            candidate_costs = self.forward[self.source[edges]] + self.cost[edges]
            self.forward[targets] = np.minimum(self.forward[targets], candidate_costs)
        self.best_cost = self.forward[self.last_node]
        self.best_ids, self.detour = self._trace_back()

    def _trace_back(self) -> tuple[pa.ListArray, np.ndarray]:
        slack = self.forward[self.source] + self.cost - self.forward[self.target]
        tight_edges = np.flatnonzero(slack == 0)
        best_edge = np.full(len(self.forward), NO_PATH)
        np.minimum.at(best_edge, self.target[tight_edges], tight_edges)

        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last_node
        while len(nodes):
            on_path[nodes] = True
            nodes = self.source[best_edge[nodes]]
            nodes = nodes[best_edge[nodes] != NO_PATH]
        path = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(path, self.first_node), len(path))

        # The second-best path last merges into the best path through an edge that is not on it.
        is_merge_edge = on_path[self.target]
        is_merge_edge[best_edge[path]] = False
        cost_gap = np.full(len(self.first_node), NO_PATH)
        np.minimum.at(cost_gap, self.chunk[is_merge_edge], slack[is_merge_edge])
        return list_array(self.piece[best_edge[path]], offsets), cost_gap


class BackwardSearch:
    """Backward A* search over the lattices of the chunks in ``chunk_ids``."""

    def __init__(self, lattice: Lattice, chunk_ids: np.ndarray) -> None:
        self._lattice = lattice
        # Put each node's longest incoming piece last, so that it is expanded first on ties.
        edges = np.flatnonzero(np.isin(lattice.chunk, chunk_ids))[::-1]
        sources = lattice.source[edges]
        columns = (
            sources,
            lattice.piece[edges],
            lattice.cost[edges],
            lattice.forward[sources],
        )
        self._into: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        rows = zip(*(column.tolist() for column in columns))
        for target, edge in zip(lattice.target[edges].tolist(), rows):
            self._into[target].append(edge)

    def paths(self, chunk_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (cost, ids per chunk) for each segmentation of the chunk sequence, cheapest first.

        A hypothesis is a path from some node to the end. That node's forward score is the exact
        cost of its best completion, so hypotheses complete in ascending order of cost.
        """
        end_nodes = self._lattice.last_node[chunk_ids].tolist()
        prefix_costs = [0, *np.cumsum(self._lattice.best_cost[chunk_ids]).tolist()]
        lifo_counter = count(0, -1)
        queue = [(prefix_costs[-1], next(lifo_counter), len(chunk_ids), None, 0, None)]
        while queue:
            estimate, _, chunk_pos, node, suffix_cost, backpointer = heapq.heappop(
                queue
            )
            if node not in self._into:
                if chunk_pos == 0:
                    yield estimate, _backtrack_ids(backpointer, len(chunk_ids))
                    continue
                chunk_pos -= 1
                node = end_nodes[chunk_pos]
            for source, piece, cost, forward_cost in self._into[node]:
                estimate = prefix_costs[chunk_pos] + forward_cost + cost + suffix_cost
                state = (
                    chunk_pos,
                    source,
                    suffix_cost + cost,
                    (chunk_pos, piece, backpointer),
                )
                heapq.heappush(queue, (estimate, next(lifo_counter), *state))


def _backtrack_ids(backpointer: tuple | None, chunk_count: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(chunk_count)]
    while backpointer:
        chunk_pos, piece, backpointer = backpointer
        ids[chunk_pos].append(piece)
    return ids
