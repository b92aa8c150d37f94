"""Tests that catalog queries exactly match their reference SQL and Python models."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from millrace.plans.catalog import QUERIES
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.query_models import REFERENCE_MODELS
from tests.support import arrow_to_tuples, assert_matches_sql, to_multiset

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


class QueryRun(NamedTuple):
    data_dir: Path
    is_empty: bool
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(request, spark, crowded, tmp_path_factory) -> Iterator[QueryRun]:
    """Prepare a dataset and run the selected queries on it concurrently to reduce test time."""
    if request.param == "sample":
        session, data_dir = spark, request.getfixturevalue("data_root") / "sf0.001"
    elif request.param == "awkward":
        session, data_dir = crowded, write_tables(
            tmp_path_factory.mktemp("data"), generate_edge_case_tables()
        )
    else:
        session, data_dir = spark, write_tables(tmp_path_factory.mktemp("data"), {})

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    query_names = dict.fromkeys(
        case["name"] for case in cases if case["run"] == request.param
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        name: pool.submit(
            lambda query: query(session, str(data_dir)).toArrow(),
            QUERIES_WITH_SQL[name][0],
        )
        for name in query_names
    }
    yield QueryRun(data_dir, request.param == "empty", futures)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run, name):
    result = run.results[name].result()
    assert_matches_sql(result, QUERIES_WITH_SQL[name][1], run.data_dir)
    assert result.num_rows > 0 or run.is_empty, "the data does not exercise this query"


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_query_matches_reference_model(run, name):
    assert to_multiset(arrow_to_tuples(run.results[name].result())) == to_multiset(
        REFERENCE_MODELS[name](run.data_dir)
    )
