"""Corpus-wide token counts and selection of a frequent subset small enough to broadcast.

A vocabulary grows with its corpus, so it stays distributed. Scoring looks up frequent tokens
map-side and joins only the occurrences of rare tokens against the full vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import slice_batches
from millrace.llm.tokens import Tokens

BROADCAST_BYTES = 4 << 20

# Fixed-point unit for logarithms, so that sums do not depend on the order of addition.
LOG_UNIT = 2.0**-20


def count_tokens(texts: DataFrame, tokenize: Callable[[pa.Array], Tokens]) -> DataFrame:
    """Return the ``count`` per ``label`` and ``token``. ``label`` and ``text`` must be non-null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = tokenize(batch["text"])
            labels = batch["label"].dictionary_encode()
            num_labels = len(labels.dictionary)
            token_labels = np.repeat(labels.indices.to_numpy(), tokens.sizes)
            pair_codes, counts = pc.value_counts(
                tokens.codes * np.int64(num_labels) + token_labels
            ).flatten()
            token_codes, label_codes = np.divmod(pair_codes.to_numpy(), num_labels)
            columns = [
                labels.dictionary.take(label_codes),
                tokens.vocabulary.take(token_codes),
                counts,
            ]
            yield pa.record_batch(columns, ["label", "token", "count"])

    partial_counts = texts.mapInArrow(
        count_partition, "label string, token string, count long"
    )
    return partial_counts.groupBy("label", "token").agg(F.sum("count").alias("count"))


def collect_frequent_tokens(
    vocabulary: DataFrame, value_bytes: int, max_bytes: int
) -> pa.Table:
    """Collect the rows with the highest ``count`` that fit within ``max_bytes``.

    A row's size is the size of its ``token`` plus ``value_bytes``. The cutoff comes from a
    histogram with four buckets per doubling of the count, which has at most 256 rows.
    """
    bucket_col = F.floor(4 * F.log2("count"))
    histogram = vocabulary.groupBy(bucket_col).agg(
        F.sum(F.octet_length("token") + 4 + value_bytes)
    )
    cutoff_bucket, total_bytes = -1, 0
    for bucket, bucket_bytes in sorted(histogram.collect(), reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            cutoff_bucket = bucket
            break
    return vocabulary.filter(bucket_col > cutoff_bucket).toArrow()
