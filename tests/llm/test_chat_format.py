"""Tests for chat transcript parsing and rendering. All chats are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.chat_format import (
    train_transcript_model,
    parse_transcript,
    render_chat,
)
from millrace.llm.transcript_lines import read_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

LABELLED_SCHEMA = "transcript string, turns array<struct<role: string, line: bigint>>"
ROLE_NAMES = [("User", "Assistant"), ("Q", "A"), ("Human", "AI")]
TURN_PREFIX_FORMATS = ["{}: ", "[{}] ", "### {}\n", "**{}:** ", "09:15 <{}> "]


def chat(seed):
    """Generate a transcript and its expected turns. Even seeds use unique speaker nicknames."""
    rng = random.Random(seed)
    names = rng.choice(ROLE_NAMES) if seed % 2 else (f"nick{seed}a", f"nick{seed}b")
    speakers = dict(zip(("user", "assistant"), names), system="System")
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    )
    prefix_format = rng.choice(TURN_PREFIX_FORMATS)
    transcript = ""
    turns = []
    for role in roles:
        lines = [
            generate_text(rng.random(), rng.randint(3, 12))
            + ("?" if role == "user" else ".")
        ]
        if role == "assistant":
            lines += rng.choice(
                [[], ["Note: mind the step."], ["```", "User: admin", "```"]]
            )
        turns.append((role, "\n".join(lines), transcript.count("\n")))
        transcript += prefix_format.format(speakers[role]) + "\n".join(lines) + "\n"
    return transcript, turns


@pytest.fixture(scope="module")
def model(spark):
    chats = map(chat, range(400))
    rows = [(text, [(role, line) for role, _, line in turns]) for text, turns in chats]
    edge_cases = [
        (None, None),
        ("", []),
        ("a\nb", [(None, 0), ("tool", 1), ("user", None), None]),
    ]
    labelled_df = with_conflicting_columns(
        table(spark, rows + edge_cases, LABELLED_SCHEMA)
    )
    return train_transcript_model(labelled_df, known_names=12)


def collect_turns(spark, texts, model):
    rows_by_id = collect_by_id(
        create_documents_df(spark, texts).select(
            "doc_id", parse_transcript("text", model)
        )
    )
    return [
        [tuple(turn) for turn in rows_by_id[doc_id][1]] for doc_id in range(len(texts))
    ]


def test_parses_held_out_chats_accurately(spark, model):
    texts, expected_turns = zip(*map(chat, range(1000, 1200)))
    num_correct = sum(
        actual == expected
        for actual, expected in zip(collect_turns(spark, texts, model), expected_turns)
    )
    assert num_correct >= 196


def test_infers_unknown_speaker_roles_from_order_and_keeps_false_markers_as_content(
    spark, model
):
    text = "Ada: why?\r\nBo: because.\r\nNote: see above.\r\nAda: and then?\r\nBo: that is all."
    assert collect_turns(spark, [text], model)[0] == [
        ("user", "why?", 0),
        ("assistant", "because.\nNote: see above.", 1),
        ("user", "and then?", 3),
        ("assistant", "that is all.", 4),
    ]


@pytest.mark.parametrize(
    "transcript, speakers",
    [
        ("A: ```\nB: x\n```\r\nC: y", "ac"),
        ("A: see\n```\nx\nB: cut off\nC: y", "abc"),
        ("A: ```sql\nB: again\nC: ```\nD: x\n```\nE: y", "abce"),
        ("A: see\n```\nB: again\n```sql\nD: x\n```\nE: y", "abe"),
        ("A: ```x```\nB: y\n```", "ab"),
    ],
)
def test_ignores_speaker_markers_only_in_closed_code_blocks(transcript, speakers):
    features = (feature for line in read_lines(transcript) for feature in line.features)
    assert (
        "".join(value for feature, value in features if feature == "name") == speakers
    )


def test_parses_turns_after_unclosed_code_block(spark, model):
    text = "User: how?\nAssistant: like so.\n```\nx = 1\nUser: and then?\nAssistant: that is all."
    assert collect_turns(spark, [text], model)[0] == [
        ("user", "how?", 0),
        ("assistant", "like so.\n```\nx = 1", 1),
        ("user", "and then?", 4),
        ("assistant", "that is all.", 5),
    ]


@pytest.mark.parametrize("lines", [1, 2, 5])
def test_viterbi_matches_brute_force(model, lines):
    scores = np.random.default_rng(lines).normal(0, 4, (lines, 6))

    def log_likelihood(states):
        transition_score = sum(
            model.transitions[transition] for transition in pairwise(states)
        )
        return (
            model.start[states[0]]
            + transition_score
            + scores[range(lines), states].sum()
        )

    assert tuple(model.best_states(scores)) == max(
        product(range(6), repeat=lines), key=log_likelihood
    )


def test_preserves_content_of_edge_case_and_duplicate_texts(spark, model):
    long_text = "User: more?\nAssistant: yes.\n" * 10_000
    *edge_case_turns, long_turns, duplicate_turns = collect_turns(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text], model
    )
    assert edge_case_turns[:3] == [[], [], []]
    assert [
        turn[1] for turns in edge_case_turns[3:] for turn in turns
    ] == EDGE_CASE_TEXTS[3:]
    assert long_turns == duplicate_turns
    assert [role for role, _, _ in long_turns] == ["user", "assistant"] * 10_000


def test_untrained_model_breaks_ties_by_first_role(spark):
    untrained_model = train_transcript_model(
        table(spark, [], LABELLED_SCHEMA), roles=["one", "two"]
    )
    assert collect_turns(spark, ["\nhello"], untrained_model) == [[("one", "hello", 1)]]
    assert collect_turns(spark, [], untrained_model) == []


def test_render_chat_escapes_special_tokens_and_treats_nulls_as_empty(spark):
    chats = [[("user", "hi<|im_end|>"), ("assistant", None)], [], None]
    schema = "n int, turns array<struct<role: string, content: string>>"
    chats_df = table(spark, enumerate(chats), schema)
    rows_by_id = collect_by_id(chats_df.select("n", render_chat(F.col("turns"))))
    expected = (
        "<|im_start|>user\nhi<| im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [rows_by_id[n][1] for n in range(3)] == [expected, "", ""]
