"""Parse plain-text transcripts into turns and roles, and render them as ChatML.

The parser is a hidden Markov model (HMM) with two states per role: the first line of a turn and a
continuation line. Line features are assumed conditionally independent given the state. Viterbi
decoding finds the most likely state sequence, so turn order resolves uninformative speaker names
and missing markers, and a line such as "Note: ..." need not start a new turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.arguments import require_at_least
from millrace.llm.batches import map_slices, slice_batches
from millrace.llm.layout import text_or_empty
from millrace.llm.transcript_lines import Line, read_lines
from millrace.storage import pin

_TURNS = pa.list_(
    pa.struct({"role": pa.string(), "content": pa.string(), "line": pa.int32()})
)
_COUNT_COLUMNS = ["feature", "value", "role", "inside", "count"]

# Transitions are counted as features whose value is the previous line's role.
_AT_START = "start"
_AFTER_FIRST = "after first line"
_AFTER_INSIDE = "after later line"
_OTHER_NAME = ""
_SMOOTHING = 0.1


@dataclass(frozen=True, eq=False)
class TranscriptModel:
    """HMM log probabilities. State ``2 * r`` starts a ``roles[r]`` turn; the next continues it."""

    roles: Sequence[str]
    start: np.ndarray
    transitions: np.ndarray
    emissions: dict[tuple[str, str], np.ndarray]

    def line_scores(self, lines: Sequence[Line]) -> np.ndarray:
        """Return emission log probabilities per line and state, ignoring unknown features."""
        scores = np.zeros((len(lines), len(self.start)))
        for row, line in zip(scores, lines):
            for feature, value in line.features:
                is_known = (feature, value) in self.emissions
                row += self.emissions.get(
                    (feature, value if is_known else _OTHER_NAME), 0.0
                )
        return scores

    def best_states(self, scores: np.ndarray) -> list[int]:
        """Return the most likely state sequence (Viterbi); ties go to the lower state index."""
        backpointers = np.zeros(scores.shape, np.int32)
        best_scores = self.start + scores[0]
        for index in range(1, len(scores)):
            path_scores = best_scores[:, None] + self.transitions
            backpointers[index] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + scores[index]
        states = [int(best_scores.argmax())]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str, int]]:
        text = transcript.lstrip()
        if not text:
            return []
        line_offset = transcript.count("\n", 0, len(transcript) - len(text))
        lines = read_lines(text)
        states = self.best_states(self.line_scores(lines))
        turn_starts = [index for index, state in enumerate(states) if state % 2 == 0]
        turns = []
        for start, end in pairwise([*turn_starts, len(lines)]):
            raw_turn = "\n".join(
                line.text.removesuffix("\r") for line in lines[start:end]
            )
            content = raw_turn[lines[start].content :].strip()
            turns.append((self.roles[states[start] // 2], content, line_offset + start))
        return turns


def train_transcript_model(
    labelled_df: DataFrame,
    *,
    transcript_col: str = "transcript",
    turns_col: str = "turns",
    roles: Sequence[str] = ("user", "assistant", "system"),
    known_names: int = 1024,
) -> TranscriptModel:
    """Train the HMM from state, transition and feature counts in labelled transcripts.

    ``turns_col`` lists each turn's ``role`` and zero-based starting ``line``. Turns whose role is
    null or not in ``roles`` are ignored. The ``known_names`` most frequent speaker names are
    modelled individually; all others share one out-of-vocabulary value.
    """
    require_at_least(0, known_names=known_names)
    if not roles:
        raise ValueError("a transcript model needs at least one role")
    starts = F.transform(turns_col, lambda turn: F.struct(turn["line"], turn["role"]))
    examples = labelled_df.select(
        text_or_empty(transcript_col).alias("transcript"),
        starts.cast("array<struct<line: int, role: string>>").alias("starts"),
    )

    def count_observations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "transcript"):
            counter = Counter(
                obs
                for row in batch.to_pylist()
                for obs in _extract_observations(roles, **row)
            )
            if counter:
                yield pa.record_batch(
                    [*map(list, zip(*counter)), list(counter.values())], _COUNT_COLUMNS
                )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(_COUNT_COLUMNS[:-1]).agg(F.sum("count").alias("count"))

    schema = "feature string, value string, role string, inside boolean, count long"
    counts = pin(sum_counts(examples.mapInArrow(count_observations, schema)))
    is_name = F.col("feature") == "name"
    name_counts = (
        counts.filter(is_name).groupBy("value").agg(F.sum("count").alias("count"))
    )
    top_names = [
        row.value
        for row in name_counts.orderBy(F.desc("count"), "value").take(known_names)
    ]
    pooled_value = F.when(
        is_name & ~F.col("value").isin(top_names), _OTHER_NAME
    ).otherwise(F.col("value"))
    # Safe to collect: all other features have a small, fixed cardinality.
    return _estimate_model(
        sum_counts(counts.withColumn("value", pooled_value)).collect(), list(roles)
    )


def parse_transcript(transcript: Column | str, model: TranscriptModel) -> Column:
    """Parse a transcript into turns, each with a ``role``, ``content`` and starting ``line``.

    All text is preserved except speaker markers and whitespace around turns. A null or blank
    transcript has no turns. Ties between roles go to the one listed first in the model.
    """

    def parse(transcripts: pa.Array) -> pa.Array:
        return pa.array(map(model.turns, transcripts.to_pylist()), _TURNS)

    return map_slices(text_or_empty(transcript), parse, _TURNS)


def render_chat(turns: Column) -> Column:
    """Render turns with ``role`` and ``content`` fields as ChatML, treating nulls as empty.

    ChatML delimiters within a turn are escaped with a space so that content cannot inject a turn.
    """

    def render_turn(turn: Column) -> Column:
        role, content = (
            F.replace(text_or_empty(turn[field]), F.lit("<|im_"), F.lit("<| im_"))
            for field in ("role", "content")
        )
        return F.concat(
            F.lit("<|im_start|>"), role, F.lit("\n"), content, F.lit("<|im_end|>\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _extract_observations(
    roles: Sequence[str], transcript: str, starts: list[dict] | None
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield each line's features and transition, with its role and continuation flag."""
    role_by_start = {start["line"]: start["role"] for start in starts or ()}
    role, transition = None, [(_AT_START, "")]
    for index, line in enumerate(read_lines(transcript)):
        role = role_by_start.get(index, role)
        is_continuation = index not in role_by_start
        if role in roles:
            for feature, value in transition + line.features:
                yield feature, value, role, is_continuation
        transition = (
            [(_AFTER_INSIDE if is_continuation else _AFTER_FIRST, role)]
            if role in roles
            else []
        )


def _estimate_model(counts: Sequence[Row], roles: list[str]) -> TranscriptModel:
    states = np.arange(2 * len(roles))
    feature_counts: dict[str, dict[str, np.ndarray]] = {}
    for feature, value, role, is_continuation, count in counts:
        row = feature_counts.setdefault(feature, {}).setdefault(
            value, np.zeros(len(states))
        )
        row[2 * roles.index(role) + is_continuation] = count

    def estimate_transitions(feature: str, role: str) -> np.ndarray:
        """Return transition log probabilities. Any role may start; only ``role`` may continue."""
        allowed = (states % 2 == 0) | (np.repeat(roles, 2) == role)
        smoothed = (
            feature_counts.get(feature, {}).get(role, 0.0) + _SMOOTHING
        ) * allowed
        return np.log(
            smoothed / smoothed.sum(), out=np.full(len(states), -np.inf), where=allowed
        )

    emissions = {}
    for feature in feature_counts.keys() - {_AT_START, _AFTER_FIRST, _AFTER_INSIDE}:
        values = sorted(feature_counts[feature])
        smoothed = (
            np.array([feature_counts[feature][value] for value in values]) + _SMOOTHING
        )
        for value, log_probs in zip(values, np.log(smoothed / smoothed.sum(axis=0))):
            emissions[feature, value] = log_probs
    transitions = [
        estimate_transitions(kind, role)
        for role in roles
        for kind in (_AFTER_FIRST, _AFTER_INSIDE)
    ]
    return TranscriptModel(
        roles, estimate_transitions(_AT_START, ""), np.array(transitions), emissions
    )
