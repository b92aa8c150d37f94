"""Tests that the README example runs and behaves as documented."""

from __future__ import annotations

import re
from pathlib import Path

from millrace.sinks.batches import read_output
from millrace.sources.tables import SCHEMAS
from tests.support import EVENTS_SCHEMA, StreamInputDir, to_multiset, numbered, table


def test_readme_example_produces_documented_results(
    spark, tmp_path, output, checkpoint
):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL)
    events = numbered([(1, "a"), (13_000, "b"), (2, "a"), (9_999, "heartbeat")])
    input_dir = StreamInputDir(spark, tmp_path, EVENTS_SCHEMA)
    input_dir.add(events)
    namespace = {
        "spark": spark,
        "events": table(spark, events, EVENTS_SCHEMA),
        "readings": table(
            spark, numbered([(1, 5), (1, 3), (1, 8)]), SCHEMAS["readings"]
        ),
        "inbox": str(input_dir.folder),
        "output": output,
        "checkpoint": checkpoint,
    }
    exec(example, namespace)
    assert to_multiset(namespace["on_time"]) == to_multiset([(0, 10_000, "a", 1, 1)])
    assert to_multiset(read_output(spark, output)) == to_multiset(
        [(0, 10_000, "a", 2), (0, 10_000, "heartbeat", 1)]
    )
    assert to_multiset(namespace["highs"]) == to_multiset([(0, 1, 5), (2, 1, 8)])
