from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path

from pyspark import cloudpickle

import corpus_pipeline
from millrace import llm
from millrace.llm.minhash import MinHash
from millrace.llm.style_tree import PruningConfig
from millrace.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_multiset, table


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, f"s{n % 2}")
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (12, generate_text(12, 60_000, "aa"), None, None),
        (20, None, "aa", "s0"),
        (21, "12 34 --", "bb", "s0"),
        (None, generate_text(22, 50), "aa", "s0"),
        (30, clean_rows[1][1], "bb", "s0"),
        (40, clean_rows[2][1].upper() + " kalo", "aa", "s1"),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), output])

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    *filtered, mix, result = (
        spark.read.parquet(f"{output}/{name}") for name in stage_names
    )
    assert all(stage.columns == docs.columns for stage in [*filtered, mix])
    retained_ids = [sorted(row.doc_id for row in stage.collect()) for stage in filtered]
    assert retained_ids == [[*range(13), 30, 40], [*range(13), 40], [*range(13)]]
    copies = to_multiset(mix.select("doc_id"))
    assert [copies[(n,)] for n in range(12)] == [2] * 12
    assert copies[(12,)] in (1, 2)
    assert to_multiset(result.filter("round_trip").select("doc_id")) == copies


def test_empty_table(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_task_code_deserializes_without_package_installed(tmp_path):
    serialized = cloudpickle.dumps([MinHash(), WindowNetwork(), PruningConfig()])
    load_script = "import pickle, sys; sys.modules['millrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=serialized, cwd=tmp_path, check=True
    )


def test_readme_example(spark):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL)
    book = generate_text(1, 100)
    page = generate_text(2, 100)
    rows = [
        (1, book, "books"),
        (2, book, "web"),
        (3, page, "web"),
        (4, f"{page} kalo", "web"),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    namespace = {"spark": spark, "docs": docs}
    exec(example, namespace)
    assert to_multiset(namespace["mix"].select("doc_id")) == {(1,): 3, (3,): 1}
