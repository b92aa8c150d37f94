"""Tests for user-defined stateful rules in batch and streaming modes."""

from __future__ import annotations

import re
import subprocess
import sys
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from millrace.functions.integers import LONG_MAX
from millrace.operators.keyed_state import (
    select_emitted_rows,
    keyed_flat_map,
    select_remaining_states,
    run_rule,
)
from millrace.operators.limit_sums import LARGEST
from millrace.operators.rule_tasks import run_blocks
from millrace.operators.rules import KeyedRule, emit_at_limit, mean_of_every
from millrace.session import BLOCK_ROWS_CONF
from millrace.sinks.batches import read_output
from millrace.sources.tables import SCHEMAS
from millrace.streaming.keyed_state import keyed_rule_job
from millrace.streaming.stateful import read_state
from tests import models
from tests.support import (
    StreamInputDir,
    from_epoch_ms,
    to_multiset,
    crash_before_commit,
    delete_last_commit,
    numbered,
    table,
)

READINGS_SCHEMA = SCHEMAS["readings"]


def checksum_rule() -> KeyedRule:
    """Build a rule with a non-zero default, full-history state and 0 to 2 outputs per record."""

    def step(state, amount):
        checksum = (state[0] * 31 + amount) % 1_000_003
        return (checksum,), [(checksum, f"copy {copy}") for copy in range(amount % 3)]

    return KeyedRule(
        step, ["amount"], (17,), "checksum bigint", "checksum bigint, note string"
    )


def without_summarizer(rule: KeyedRule) -> KeyedRule:
    return replace(rule, shortcut=None)


def balance_rule() -> KeyedRule:
    """Build a rule that raises on overdraft, which most blocks hit if started from zero."""

    def step(state, amount):
        if state[0] + amount < 0:
            raise ValueError("overdraft")
        return (state[0] + amount,), [(state[0] + amount,)]

    return KeyedRule(step, ["amount"], (0,), "balance bigint", "balance bigint")


@pytest.fixture(scope="module")
def split(spark):
    """Return a session that splits keys into 100-row blocks and uses unaligned Arrow batches."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_CONF, 100)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session


def generate_skewed_readings(num_rows: int) -> list[tuple]:
    choice = Random(1).choice
    amounts = [*range(-9, 10), None, 2**53 + 1]
    return numbered(
        (choice([7, 7, 7, 8, 8, n, None]), choice(amounts)) for n in range(num_rows)
    )


@pytest.mark.parametrize(
    ("rule", "settles"),
    [
        (emit_at_limit(12), True),
        (without_summarizer(emit_at_limit(12)), True),
        (checksum_rule(), False),
    ],
)
def test_hot_key_results_match_sequential_model(split, caplog, rule, settles):
    rows = generate_skewed_readings(3_000)
    expected_rows, expected_states = models.simulate_rule(rows, rule)

    results = run_rule(table(split, rows, READINGS_SCHEMA), "key_id", rule)
    assert to_multiset(select_emitted_rows(results, "key_id")) == to_multiset(
        expected_rows
    )
    assert to_multiset(select_remaining_states(results, "key_id")) == to_multiset(
        expected_states
    )
    assert ("sequentially" not in caplog.text) == settles


def test_rule_supports_multiple_input_columns_and_string_key(spark):
    def step(state, seq, word):
        return (
            (None, [(state[0] + [word], seq)])
            if word == "."
            else ((state[0] + [word],), [])
        )

    rule = KeyedRule(
        step,
        ["seq", "word"],
        ([],),
        "seen array<string>",
        "said array<string>, ended_at int",
    )
    rows = numbered([("", "so"), ("x", "no"), ("", "."), ("", ".")])
    records_df = table(spark, rows, "seq bigint, who string, word string")
    assert sorted(map(tuple, keyed_flat_map(records_df, "who", rule).collect())) == [
        (2, "", ["so", "."], 2),
        (3, "", ["."], 3),
    ]


@pytest.mark.parametrize("layout", ["spark", "split"])
@pytest.mark.parametrize(
    ("rule", "amounts"),
    [
        (emit_at_limit(10_000), [-9_000, *[0] * 500, 5, LONG_MAX]),
        (without_summarizer(emit_at_limit(10_000)), [-9_000, *[0] * 500, 5, LONG_MAX]),
        (balance_rule(), [1_000, *[-1] * 500]),
    ],
)
def test_error_from_speculative_state_does_not_fail_job(
    request, tmp_path, output, checkpoint, layout, rule, amounts
):
    session = request.getfixturevalue(layout)
    rows = numbered((1, amount) for amount in amounts)
    expected = to_multiset(models.simulate_rule(rows, rule)[0])
    assert (
        to_multiset(
            keyed_flat_map(table(session, rows, READINGS_SCHEMA), "key_id", rule)
        )
        == expected
    )

    input_dir = StreamInputDir(session, tmp_path, READINGS_SCHEMA)
    input_dir.feed(
        keyed_rule_job(input_dir.stream, "key_id", rule, output, checkpoint),
        rows[:1],
        rows[1:],
    )
    assert to_multiset(read_output(session, output)) == expected


@pytest.mark.parametrize("layout", ["spark", "split"])
@pytest.mark.parametrize(
    ("rule", "amounts", "error"),
    [
        (emit_at_limit(10), [5, *[0] * 500, LONG_MAX], "overflow"),
        (balance_rule(), [5, -6, *[1] * 500], "overdraft"),
    ],
)
def test_error_from_actual_state_fails_job(request, layout, rule, amounts, error):
    rows = numbered((1, amount) for amount in amounts)
    readings_df = table(request.getfixturevalue(layout), rows, READINGS_SCHEMA)
    with pytest.raises(Exception, match=error):
        keyed_flat_map(readings_df, "key_id", rule).collect()


@pytest.mark.parametrize(
    "rule", [emit_at_limit(1_000), mean_of_every(2), mean_of_every(250)]
)
def test_summarizer_keeps_constant_hot_key_split_and_reuses_shuffle(split, rule):
    rows = numbered((1, 7) for _ in range(3_001))
    initial_state_df = table(split, [(1, 1, 7)], SCHEMAS["saved_averages"])
    results = run_rule(
        table(split, rows[1:], READINGS_SCHEMA), "key_id", rule, initial_state_df
    )
    expected_rows, expected_states = models.simulate_rule(rows, rule)
    emitted_df = select_emitted_rows(results, "key_id")
    assert to_multiset(emitted_df) == to_multiset(expected_rows)
    assert to_multiset(select_remaining_states(results, "key_id")) == to_multiset(
        expected_states
    )
    plan = emitted_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(key_id#\d+L, _block#", plan)


def test_only_blocks_with_wrong_initial_state_are_recomputed(split):
    step_count = split.sparkContext.accumulator(0)

    def step(state, amount):
        step_count.add(1)
        return ((amount,) if amount else None), [state]

    rule = KeyedRule(step, ["amount"], (0,), "last bigint", "before bigint")
    rows = numbered((1, int(1_000 <= n < 1_300)) for n in range(3_000))
    actual = to_multiset(
        keyed_flat_map(table(split, rows, READINGS_SCHEMA), "key_id", rule)
    )
    assert 3_000 < step_count.value < 3_700
    assert actual == to_multiset(models.simulate_rule(rows, rule)[0])


AMOUNT_STRATEGY = st.integers(-12, 12) | st.sampled_from([2**62, -(2**62)])
STATE_STRATEGY = st.none() | st.tuples(
    st.integers(1, 9), st.integers(-40, 40) | st.just(2**61)
)


@settings(max_examples=500)
@given(
    runs=st.lists(
        st.tuples(STATE_STRATEGY, st.lists(AMOUNT_STRATEGY, max_size=70)),
        min_size=1,
        max_size=5,
    ),
    limit=st.integers(1, 30) | st.just(LARGEST),
)
def test_vectorized_step_matches_row_by_row_step(runs, limit):
    rule, (states, amounts) = emit_at_limit(limit), zip(*runs)
    offsets = np.cumsum([0, *map(len, amounts)])
    vectorized, row_by_row = (
        step_fn(list(states), offsets, pa.array(sum(amounts, []), pa.int64()))
        for step_fn in (rule.step_batch, rule.step_each)
    )
    assert vectorized.states == row_by_row.states
    outputs = [
        np.asarray(column).tolist()
        for column in (vectorized.places, *vectorized.outputs)
    ]
    assert list(zip(*outputs)) == list(zip(row_by_row.places, *row_by_row.outputs))


@settings(max_examples=1_000)
@given(
    batches=st.lists(
        st.lists(st.integers(-3, 4) | AMOUNT_STRATEGY, min_size=1, max_size=30),
        min_size=2,
    ),
    rule=st.integers(1, 40).map(emit_at_limit) | st.integers(1, 40).map(mean_of_every),
)
def test_summarizer_final_state_matches_row_by_row_step(batches, rule):
    def compute_final_state(amounts):
        return rule.step_each(
            [None], np.array([0, len(amounts)]), pa.array(amounts)
        ).states[0]

    summary = rule.shortcut.summarize([pa.array(batch)] for batch in batches[1:])
    initial_state = compute_final_state(batches[0]) or rule.default
    assert rule.shortcut.skip(initial_state, summary) == compute_final_state(
        sum(batches, [])
    )


@pytest.mark.parametrize("rule", [emit_at_limit(6), checksum_rule()])
def test_job_resumes_from_checkpoint_and_evicts_cleared_keys(
    spark, tmp_path, output, checkpoint, rule
):
    rows = generate_skewed_readings(120)
    input_dir = StreamInputDir(spark, tmp_path, READINGS_SCHEMA)

    def make_job():
        return keyed_rule_job(input_dir.stream, "key_id", rule, output, checkpoint)

    input_dir.feed(make_job(), rows[:50])
    delete_last_commit(checkpoint)
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset(
        models.simulate_rule(rows[:50], rule)[1]
    )
    input_dir.add(rows[50:80])
    crash_before_commit(make_job())
    input_dir.feed(make_job(), rows[80:])

    expected_rows, expected_states = models.simulate_rule(rows, rule)
    assert to_multiset(read_output(spark, output)) == to_multiset(expected_rows)
    assert to_multiset(read_state(spark, checkpoint)) == to_multiset(expected_states)
    shards_df = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("value.groupState.entries")
    )
    assert sum(len(shard.entries) for shard in shards_df.collect()) == len(
        expected_states
    )


def test_mixed_type_state_round_trips_through_state_store(
    spark, tmp_path, output, checkpoint
):
    schema = "big bigint, ratio double, raw binary, seen timestamp, words array<string>"
    initial_state = (
        LONG_MAX,
        0.1 + 0.2,
        b"\x00\xff",
        from_epoch_ms(0.001),
        ['"', None, "\n😀"],
    )
    rule = KeyedRule(
        lambda state, _: (state, [state]), ["seq"], initial_state, schema, schema
    )
    input_dir = StreamInputDir(spark, tmp_path, "seq bigint, who string")
    job = keyed_rule_job(input_dir.stream, "who", rule, output, checkpoint)
    input_dir.feed(job, [(0, "?")], [(1, "?")])
    first, second = read_output(spark, output).drop("seq").collect()
    assert first == second == read_state(spark, checkpoint).first()


def test_task_code_unpickles_without_package_installed(tmp_path):
    payload = cloudpickle.dumps([run_blocks, emit_at_limit(5), mean_of_every(2)])
    script = "import pickle, sys; sys.modules['millrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
