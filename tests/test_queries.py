"""Check every query against a reference result computed without Spark.

The plans used above the size limits must return the same results as those used within them.
Queries on tiny tables leave most cores idle, so several are checked concurrently.
"""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from sparseatoms.plans import limits
from sparseatoms.queries import (
    factorizations,
    matrices,
    reports,
    streams,
    text,
    vectors,
)
from sparseatoms.sources.tables import SCHEMAS
from tests.support.answers import QUERIES, Query, assert_query_result, get_reference_sql
from tests.support.odd_tables import write_table
from tests.support.plans import LAYOUTS, MANY_PARTITIONS, NO_BROADCASTS, to_spark_conf

MAX_CONCURRENT_CHECKS = 5

ALGEBRA_QUERIES = [
    q
    for q in QUERIES
    if q.__module__ in (m.__name__ for m in (text, vectors, matrices))
]
STREAM_JOIN_QUERIES = [
    streams.stream_row_scores,
    streams.stream_sparse_codes,
    streams.stream_current_outputs,
]
REQUEST_QUERIES = [factorizations.factorize_requests, streams.stream_factorize_requests]
PROJECTION_QUERIES = [text.project_rows_on_codes, streams.stream_code_drift]
GIVEN_VECTOR_QUERIES = [
    factorizations.alternating_step,
    factorizations.deflate_known_signals,
    factorizations.refine_given_atoms,
    reports.audit_given_factors,
    reports.convergence_trace,
    reports.match_atoms_to_signals,
]

# Together, these queries cover every layout operation.
FIT_QUERIES = [
    factorizations.alternating_step,
    factorizations.approx_dense_components,
    factorizations.atom_job_on_cell_files,
    factorizations.deflate_known_signals,
    factorizations.factorize_embeddings,
    factorizations.refit_after_new_loads,
    factorizations.resume_factorization,
    reports.audit_given_factors,
    reports.column_fit_quality,
    reports.convergence_trace,
    reports.row_fit_quality,
]


@dataclass(frozen=True, eq=False)
class Case:
    query: Query
    tables: str
    settings: dict

    def check(self, spark: SparkSession, tables_dir: str) -> None:
        session = spark.newSession()
        for key, value in to_spark_conf(self.settings).items():
            session.conf.set(key, value)
        result_df = self.query(session, tables_dir)
        if self.tables == "empty_tables" and not get_reference_sql(self.query):
            assert all(
                value == value for row in result_df.collect() for value in row
            ), "found a NaN"
        else:
            assert_query_result(self.query, result_df, tables_dir)


def make_cases(
    label: str,
    queries: Iterable[Query],
    settings: dict,
    tables_fixture: str = "odd_tables",
) -> list:
    return [
        pytest.param(Case(q, tables_fixture, settings), id=f"{q.__name__}-{label}")
        for q in queries
    ]


CASES = [
    *make_cases("sample", QUERIES, {}, "sample_tables"),
    *make_cases("odd", QUERIES, {}),
    *make_cases("by_joins", FIT_QUERIES, MANY_PARTITIONS | LAYOUTS["joins"]),
    *make_cases("by_rows", FIT_QUERIES, MANY_PARTITIONS | LAYOUTS["rows"]),
    *make_cases("by_columns", FIT_QUERIES, MANY_PARTITIONS | LAYOUTS["columns"]),
    *make_cases(
        "long_codes",
        [reports.sparsity_sweep],
        MANY_PARTITIONS | LAYOUTS["columns"] | {limits.SELECTION_VALUES: 40},
    ),
    *make_cases(
        "large_requests", REQUEST_QUERIES, NO_BROADCASTS | {limits.TASK_VALUES: 35}
    ),
    *make_cases("several_pages", GIVEN_VECTOR_QUERIES, {limits.PAGE_VECTORS: 2}),
    *make_cases(
        "gram_tiles", [streams.stream_online_dictionary], {limits.MODEL_VALUES: 1_000}
    ),
    *make_cases("many_codes", PROJECTION_QUERIES, {limits.MODEL_VALUES: 64}),
    *make_cases(
        "no_broadcasts",
        ALGEBRA_QUERIES + STREAM_JOIN_QUERIES,
        MANY_PARTITIONS | NO_BROADCASTS,
    ),
    *make_cases("empty", QUERIES, {}, "empty_tables"),
]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for name in SCHEMAS:
        write_table(tables_dir / f"{name}.parquet", name, [])
    return str(tables_dir)


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[Case, Future]]:
    """Submit this module's selected test cases to a thread pool and yield their futures."""
    items = (item for item in request.session.items if item.module is request.module)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CHECKS)
    yield {
        case: pool.submit(case.check, spark, request.getfixturevalue(case.tables))
        for case in (item.callspec.params["case"] for item in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_result(checks, case):
    checks[case].result()
