"""Test that every query with DuckDB reference SQL returns the same rows as its reference."""

import importlib
import inspect
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import cutline.queries
from cutline.operators.slices import MIN_SLICE_ROWS_SETTING
from tests.compare import assert_same_rows, get_physical_plan, run_sql

MODEL_TRAINING_QUERIES = {"prepare_train_score"}


def list_queries_with_reference_sql() -> list:
    """Pair each query ``topic.name`` with its reference SQL constant ``topic_sql.NAME``."""
    modules = {module.name for module in pkgutil.iter_modules(cutline.queries.__path__)}
    params = []
    for topic in sorted(name for name in modules if f"{name}_sql" in modules):
        query_module = importlib.import_module(f"cutline.queries.{topic}")
        sql_by_name = vars(importlib.import_module(f"cutline.queries.{topic}_sql"))
        params += [
            pytest.param(query, sql_by_name[name.upper()], id=name)
            for name, query in inspect.getmembers(query_module, inspect.isfunction)
            if name.upper() in sql_by_name
            and not name.startswith("_")
            and query.__module__ == query_module.__name__
            and name not in MODEL_TRAINING_QUERIES
        ]
    return params


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, tables):
    """Yield futures for each selected query's plan and rows, run concurrently as they are small.

    The edge-case dataset treats even small groups as skewed, to exercise the sliced plans.
    """
    data_dir = request.getfixturevalue(f"{tables}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_queries = [case["query"] for case in cases if case["tables"] == tables]

    def run_query(query):
        result = query(spark, data_dir)
        return get_physical_plan(result), result.toArrow()

    if tables == "awkward":
        spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.mark.parametrize(("query", "sql"), list_queries_with_reference_sql())
def test_query_matches_reference_sql(request, tables, outcomes, query, sql):
    expected = run_sql(sql, request.getfixturevalue(f"{tables}_dir"))
    assert expected.num_rows or tables == "empty"
    plan, actual = outcomes[query].result()
    assert_same_rows(actual, expected)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
