"""Word shingling, MinHash signatures, and sequential Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from millrace.arguments import require_at_least
from millrace.llm.batches import list_array, sizes_to_offsets
from millrace.llm.tokens import Tokens, spaced_words

# Each minimum is XOR-folded to 16 bits. Collisions add at most 1/65536 to a pair's match rate.
SIGNATURE_VALUE = np.dtype("<u2")

# Sized so that a batch of shingles and their permuted values fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Similarity and accuracy settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``, where a shingle is ``shingle_words`` consecutive words. A signature has ``bands``
    times ``band_rows`` values, which are compared ``batch`` at a time. A pair is pruned once the
    posterior probability that it reaches the threshold falls below ``miss_probability``
    (Satuluri and Parthasarathy, 2012).
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 64
    band_rows: int = 4
    batch: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(1, shingle_words=self.shingle_words, batch=self.batch)
        require_at_least(1, bands=self.bands, band_rows=self.band_rows)
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.sure_bands == 0:
            raise ValueError("too few bands for this threshold and miss_probability")

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    @property
    def threshold_ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def sure_bands(self) -> int:
        """Minimum bands shared by a pair at the threshold, except with ``miss_probability``."""
        band_match_prob = self.threshold**self.band_rows
        return _binomial_quantile(self.bands, band_match_prob, self.miss_probability)

    def pruning_bounds(self) -> list[tuple[slice, int]]:
        """Return each signature batch's slice and the cumulative matches needed to avoid pruning.

        Under a uniform prior, ``m`` matches in ``n`` values give the similarity the posterior
        Beta(m + 1, n - m + 1). Its mass above ``t`` equals P(Binomial(n + 1, t) <= m).
        """
        boundaries = [*range(0, self.length, self.batch), self.length]
        miss_prob = self.miss_probability
        return [
            (
                slice(start, stop),
                _binomial_quantile(stop + 1, self.threshold, miss_prob),
            )
            for start, stop in pairwise(boundaries)
        ]

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count and MinHash signature of each text."""
        hashes, offsets = self._hashes(texts)
        sizes = [
            len(_distinct(hashes[start:stop])) for start, stop in pairwise(offsets)
        ]
        return np.array(sizes, np.int64), self._minima(hashes, offsets)

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        hashes, offsets = self._hashes(texts)
        sets = [_distinct(hashes[start:stop]) for start, stop in pairwise(offsets)]
        return list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets([*map(len, sets)])
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], int]:
        """Return each text's distinct shingle ids and the total number of distinct shingles.

        Shingles are dictionary-encoded by their exact words, so ids cannot collide.
        """
        columns, offsets = _build_shingles(spaced_words(texts), self.shingle_words)
        table = np.stack(columns, axis=1)
        row_type = pa.binary(table.itemsize * self.shingle_words)
        rows = pa.Array.from_buffers(row_type, len(table), [None, pa.py_buffer(table)])
        encoded = rows.dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        sets = [_distinct(shingle_ids[start:stop]) for start, stop in pairwise(offsets)]
        return sets, len(encoded.dictionary)

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the per-text offsets."""
        words = spaced_words(texts)
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        # Short texts are padded with code -1, which indexes the trailing zero.
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, word_bytes), 0], np.uint64
        )
        columns, offsets = _build_shingles(words, self.shingle_words)
        hashes = np.zeros(offsets[-1], np.uint64)
        for codes in columns:
            hashes = _mix_bits(hashes + word_hashes[codes])
        return hashes, offsets

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures. Each permutation multiplies half of each hash by an odd factor."""
        factors = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.length, np.uint32)
            | 1
        )
        minima = np.full((self.length, len(offsets) - 1), 2**32 - 1, np.uint32)
        text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            halves = hashes[batch].astype(np.uint32), (hashes[batch] >> 32).astype(
                np.uint32
            )
            text_starts = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
            batch_minima = [
                np.minimum.reduceat(halves[i % 2] * factor, text_starts)
                for i, factor in enumerate(factors)
            ]
            batch_text_ids = text_ids[batch][text_starts]
            minima[:, batch_text_ids] = np.minimum(
                minima[:, batch_text_ids], batch_minima
            )
        return (minima ^ (minima >> 16)).T.astype(SIGNATURE_VALUE, order="C")


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bounds: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs whose ``signatures`` meet every pruning bound."""
    matches = np.zeros(len(left), np.int64)
    for batch, min_matches in bounds:
        if len(left) == 0:
            break
        values = signatures[:, batch]
        matches += (values[left] == values[right]).sum(axis=1)
        meets_bound = matches >= min_matches
        left = left[meets_bound]
        right = right[meets_bound]
        matches = matches[meets_bound]
    return left, right


def _build_shingles(words: Tokens, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word codes of all shingles, one array per position, and the per-text offsets.

    A non-empty text with fewer than ``width`` words yields one shingle, padded with -1.
    """
    sizes = words.sizes
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    offsets = sizes_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    columns = [
        words.codes.take(starts + position, mode="clip") for position in range(width)
    ]
    for position, codes in enumerate(columns):
        codes[offsets[:-1][(sizes > 0) & (sizes <= position)]] = -1
    return columns, offsets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The odd number nearest to 2^64 divided by the golden ratio.
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _binomial_quantile(trials: int, p: float, quantile: float) -> int:
    """Return the smallest ``k`` with P(Binomial(trials, p) <= k) >= quantile."""
    cdf = 0.0
    for k in range(trials):
        log_comb = math.log(math.comb(trials, k))
        cdf += math.exp(log_comb + k * math.log(p) + (trials - k) * math.log1p(-p))
        if cdf >= quantile:
            return k
    return trials
