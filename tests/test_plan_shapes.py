"""Tests for the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re

import pytest

from millrace.jobs import word_count
from millrace.jobs.word_count import WordCountStore
from millrace.plans import event_time, state, text, watermark_reports
from millrace.sources.tables import SCHEMAS
from tests.support import from_epoch_ms, table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query, session=spark) -> str:
        query(session, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def list_operators(plan: str) -> list[str]:
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("query", [text.tokenize_normalized, text.tokenize_verbatim])
def test_tokenization_has_no_shuffle_or_python_udf(plan_of, query):
    assert set(list_operators(plan_of(query))) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Project",
    }


def test_grouped_sum_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    plan_of,
):
    plan = plan_of(state.grouped_sum)
    assert "PushedFilters: [IsNotNull(record_key), IsNotNull(amount)]" in plan
    assert "ReadSchema: struct<record_key:string,amount:int>" in plan
    assert list_operators(plan)[2:5] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_top_words_applies_group_limit_before_shuffle(plan_of):
    operators = list_operators(plan_of(text.top_words))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def get_shuffle_and_sort_columns(plan: str) -> list[str]:
    """Return the header and input columns of each Exchange and Sort node."""
    return re.findall(r"^\(\d+\) (?:Exchange|Sort)\nInput .*", plan, flags=re.MULTILINE)


def test_merge_avoids_sorting_text_and_rereads_only_partitions_with_replaced_files(
    spark, output, monkeypatch, capsys
):
    store, plans = WordCountStore(spark, output), {}

    def capture_plan(name, func):
        def wrapper(df, *args):
            df.explain("formatted")
            plans[name] = capsys.readouterr().out
            return func(df, *args)

        return wrapper

    monkeypatch.setattr(word_count, "pin", capture_plan("versions", word_count.pin))
    monkeypatch.setattr(
        store.totals, "upsert", capture_plan("totals", store.totals.upsert)
    )
    for load_id, name in enumerate("xyy"):
        file_version = (load_id + 7, "f", name, from_epoch_ms(load_id), "a")
        store.merge(table(spark, [file_version], SCHEMAS["text_files"]))
    assert not any(
        "body" in node for node in get_shuffle_and_sort_columns(plans["versions"])
    )
    assert re.search(r"PartitionFilters: .*\(load#\d+ = 1\)", plans["totals"])
    assert not re.search(r"PartitionFilters: .*\(load#\d+ (<|= 0)", plans["totals"])
    assert (
        "GreaterThanOrEqual(file_id,8), LessThanOrEqual(file_id,8)" in plans["totals"]
    )


def test_settings_comparison_does_not_collect_to_driver(spark, data_root, monkeypatch):
    for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    assert watermark_reports.watermark_policy_comparison(
        spark, str(data_root / "sf0.001")
    ).count()


def test_block_partitioned_average_shuffles_readings_once(plan_of, crowded):
    nodes = get_shuffle_and_sort_columns(plan_of(state.count_window_average, crowded))
    shuffles = [node for node in nodes if "Exchange" in node]
    assert sum("held_sum" in node for node in shuffles) == 1
    assert not any("group_no" in node for node in shuffles)


def test_replay_does_not_sort_or_shuffle_events(plan_of):
    plan = plan_of(event_time.late_events)
    nodes = get_shuffle_and_sort_columns(plan)
    assert nodes and not any("ts_ms" in node for node in nodes)
    assert "BroadcastHashJoin" in list_operators(plan)


def test_firing_table_over_broadcast_limit_uses_salted_join(plan_of, crowded):
    plan = plan_of(event_time.late_events, crowded)
    assert re.search(
        r"SortMergeJoin\nLeft keys \[2\]: \[window_no#\d+L, _salt#\d+\]", plan
    )


@pytest.mark.parametrize(
    "query",
    [state.running_sum, state.count_window_average, watermark_reports.watermark_trace],
)
def test_large_inputs_are_sorted_only_within_blocks(plan_of, crowded, query):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)seq#", plan_of(query, crowded)
    )
    assert window_specs and all("_block#" in columns for columns in window_specs)
