"""Check that approximate queries stay within their error bounds against brute-force results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest

from millrace.operators import arrival_model
from millrace.plans import (
    event_streams,
    event_time,
    text,
    text_streams,
    watermark_reports,
)
from millrace.plans.sql_parts import (
    FILE_LINES_CTE,
    NORMALIZED_TOKENS_EXPR,
    PARSED_LINES_CTE,
    build_arrivals_cte,
)
from millrace.sinks.batches import read_latest_output
from millrace.streaming.frequent_words import frequent_words_job
from tests.awkward_tables import (
    generate_edge_case_tables,
    with_nanosecond_clock,
    write_tables,
)
from tests.models import simulate_windows
from tests.support import (
    StreamInputDir,
    arrow_to_tuples,
    from_epoch_ms,
    to_multiset,
    run_sql,
    table,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> Path:
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.01"
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp("data"), tables)


def read_ordered_events(
    data_dir: Path, columns: str, where: str = "true"
) -> list[tuple]:
    select = f"SELECT {columns} FROM arrivals WHERE {where} ORDER BY seq"
    return arrow_to_tuples(
        run_sql(f"WITH {build_arrivals_cte('timed_events')} {select}", data_dir)
    )


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def approx_count(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_vocabulary_size(spark, data_dir):
    sql = f"WITH {FILE_LINES_CTE} SELECT folder, unnest({NORMALIZED_TOKENS_EXPR}) FROM lines"
    pairs = arrow_to_tuples(run_sql(sql, data_dir))
    total_distinct = len({word for _, word in pairs})
    result = text.approx_vocabulary_size(spark, str(data_dir)).collect()
    assert sorted(map(tuple, result)) == [
        (
            folder,
            len(words),
            approx_count(len(set(words))),
            approx_count(total_distinct),
        )
        for folder, words in sorted(group_by_key(pairs).items())
    ]


def test_keys_per_window(spark, data_dir):
    select = "SELECT window_start_ms, event_key FROM arrivals"
    sql = f"WITH {PARSED_LINES_CTE}, {build_arrivals_cte('parsed')} {select}"
    windows = group_by_key(arrow_to_tuples(run_sql(sql, data_dir)))
    result = event_time.approx_keys_per_window(spark, str(data_dir)).collect()
    assert all(row.distinct_keys >= 1 for row in result)
    assert sorted(map(tuple, result)) == [
        (start, len(keys), approx_count(len(set(keys))))
        for start, keys in sorted(windows.items())
    ]


def test_disorder_quantiles(spark, data_dir):
    events = read_ordered_events(data_dir, "feed, ts_ms")
    running_max_ts = accumulate((ts for _, ts in events), max)
    delays_by_feed = group_by_key(
        (feed, max_ts - ts) for (feed, ts), max_ts in zip(events, running_max_ts)
    )
    result = watermark_reports.approx_disorder_quantiles(spark, str(data_dir)).collect()
    assert sorted(row.feed for row in result) == sorted(delays_by_feed)
    for row in result:
        delays = sorted(delays_by_feed[row.feed])
        assert (row.event_count, row.max_ms) == (len(delays), delays[-1])
        rank_tolerance = 0.002 * len(delays) + 1
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ]:
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(delays)
                <= max_rank + rank_tolerance
            )


def assert_frequent_words(report, exact_counts: Counter, inverse_support: int) -> None:
    total_words = exact_counts.total()
    frequent_words = {
        word
        for word, count in exact_counts.items()
        if count * inverse_support >= total_words
    }
    assert frequent_words <= {row.word for row in report}
    for word, estimate, reported_total in report:
        assert reported_total == total_words
        assert (
            0
            <= estimate - exact_counts[word]
            <= total_words / (2 * inverse_support)
            <= exact_counts[word]
        )


def test_frequent_words(spark, data_dir):
    exact_counts = Counter(
        dict(arrow_to_tuples(run_sql(text_streams.HELD_WORD_TOTALS_SQL, data_dir)))
    )
    report = text_streams.stream_frequent_words(spark, str(data_dir)).collect()
    assert_frequent_words(report, exact_counts, 500)


def test_frequent_words_state_stays_small_with_high_cardinality_input(
    spark, tmp_path, output, checkpoint
):
    words = [
        (
            "steady"
            if n % 50 == 0
            else "rare" if n % 101 == 0 else "early" if n < 1_300 else f"w{n}"
        )
        for n in range(60_000)
    ]
    input_dir = StreamInputDir(spark, tmp_path, "line string")
    job = frequent_words_job(input_dir.stream, output, checkpoint, one_in=50)
    input_dir.feed(
        job, *([(word,) for word in words[n : n + 20_000]] for n in (0, 20_000, 40_000))
    )
    report = read_latest_output(spark, output).collect()
    assert {row.word for row in report} == {"steady", "early"}
    assert_frequent_words(report, Counter(words), 50)
    (state,) = (
        spark.read.format("statestore").load(checkpoint).select("value.*").collect()
    )
    assert len(state[0]) < 20_000


def test_batch_watermark_counts_lie_between_on_time_and_all(spark, data_dir):
    events = read_ordered_events(data_dir, "seq, ts_ms, event_key")
    exact = simulate_windows(events, 10_000, lambda ts, _: ts - 3_001)
    on_time_counts = Counter({row[:3]: row[3] for row in exact.fired})
    window_starts = ((ts - ts % 10_000, key) for _, ts, key in events)
    total_counts = Counter((start, start + 10_000, key) for start, key in window_starts)

    result = event_streams.stream_batch_watermark_windows(
        spark, str(data_dir)
    ).collect()
    counts = {row[:3]: row[3] for row in result}
    assert len(counts) == len(result)
    assert set(on_time_counts) <= set(counts)
    assert not {row[:3] for row in exact.pending} & set(counts)
    assert all(
        on_time_counts[window_key] <= count <= total_counts[window_key]
        for window_key, count in counts.items()
    )


def test_learned_allowances_hold_on_later_events(spark, data_dir):
    lags = read_ordered_events(
        data_dir, "sender_id, received_ms - ts_ms", "sender_id IS NOT NULL"
    )
    train_size = math.ceil(len(lags) / 2)
    training = group_by_key(lags[:train_size])
    held_out = group_by_key(lags[train_size:])

    result = watermark_reports.learned_arrival_delay(spark, str(data_dir)).collect()
    assert sorted(row.sender_id for row in result) == sorted(held_out)
    for sender, allowed_lateness, tested_count, covered_count in result:
        assert tested_count == len(held_out[sender])
        assert covered_count == sum(lag <= allowed_lateness for lag in held_out[sender])
        if len(train_lags := sorted(training[sender])) >= 20:
            p75, p99 = (
                train_lags[math.ceil(q * len(train_lags)) - 1] for q in (0.75, 0.99)
            )
            assert p75 <= allowed_lateness <= p99
    if len(lags) - train_size >= 5_000:
        assert (
            0.85
            <= sum(row.covered_count for row in result) / (len(lags) - train_size)
            <= 0.95
        )


@pytest.mark.parametrize(
    "check",
    [
        test_disorder_quantiles,
        test_batch_watermark_counts_lie_between_on_time_and_all,
        test_learned_allowances_hold_on_later_events,
    ],
)
def test_error_bounds_hold_with_nanosecond_timestamps(spark, tmp_path, check):
    check(
        spark,
        write_tables(tmp_path, with_nanosecond_clock(generate_edge_case_tables())),
    )


def test_unseen_sender_uses_fallback_lateness_regardless_of_its_lags(any_session):
    rows = [(n * 2**14, from_epoch_ms(1_000), 1, 1_000 - n) for n in range(1, 31)]
    rows += [(2**40 + n, from_epoch_ms(1_000), 2, -(10**6)) for n in range(29)]
    schema = "seq bigint, received_at timestamp, sender_id bigint, ts_ms bigint"
    training, held_out = arrival_model.split_in_half(table(any_session, rows, schema))
    lateness_df = arrival_model.learn_allowed_lateness(training)
    assert to_multiset(lateness_df) == to_multiset([(1, 27, 30), (None, 27, 30)])
    assert to_multiset(
        arrival_model.evaluate_allowed_lateness(lateness_df, held_out)
    ) == to_multiset([(2, 27, 29, 0)])
