"""Discover queries and validate their results against SQL, brute-force rows or invariants."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.queries import (
    factorizations,
    matrices,
    reports,
    streams,
    text,
    vectors,
)
from tests.support import expected_fits, laws
from tests.support.compare import assert_same_rows, run_sql
from tests.support.dense_tables import Tables

Query = Callable[[SparkSession, str], DataFrame]

QUERIES = [
    function
    for module in (text, vectors, matrices, factorizations, reports, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


def get_reference_sql(query: Query) -> str | None:
    sql_module = f"{query.__module__}_sql"
    return find_spec(sql_module) and getattr(
        import_module(sql_module), query.__name__.upper(), None
    )


def assert_query_result(query: Query, result: DataFrame, tables_dir: str) -> None:
    if sql := get_reference_sql(query):
        assert_same_rows(result, run_sql(sql, tables_dir))
    elif reference_impl := getattr(expected_fits, query.__name__, None):
        assert_same_rows(result, reference_impl(Tables(tables_dir)))
    else:
        getattr(laws, query.__name__)(result, Tables(tables_dir))
