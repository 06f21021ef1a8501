"""Process a queue of factorization requests, each with its own text matrix and parameters.

`requests` has `request_id`, `matrix_id`, `n_rows`, `n_cols`, `nonzero_fraction`, `n_atoms`,
`epsilon`, `random_state` and `prefix`. `lines` has `matrix_id`, `byte_offset` and `line`.

Most matrices are tiny, so work is parallelized by request: a matrix within `TASK_VALUES` is packed
into one record and fitted in a single task. Larger matrices use the distributed learner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparseatoms.functions.draws import hash_uniform
from sparseatoms.functions.numbers import is_finite
from sparseatoms.jobs.text_files import ATOMS_SUFFIX, CODES_SUFFIX
from sparseatoms.learning.dense import fit_small
from sparseatoms.learning.dictionary import learn_dictionary
from sparseatoms.learning.settings import STEPS_PER_COLUMN, FitSettings
from sparseatoms.operators.lines import parse_rows
from sparseatoms.plans.arrow import Batches, map_batches
from sparseatoms.plans.joins import SaltedFacts, lookup_join
from sparseatoms.plans.limits import TASK_VALUES
from sparseatoms.plans.lineage import (
    checkpoint_frame,
    checkpoint_with_metrics,
    scratch_folder,
)
from sparseatoms.plans.ordering import with_offsets
from sparseatoms.plans.parallel import run_with_max_concurrency
from sparseatoms.sources.tables import save_tables

STATUS_OK = "ok"

# Large requests run concurrently, with this many cores budgeted for each. Concurrency is capped
# because the driver holds the model of every running request.
CORES_PER_REQUEST = 4
FEWEST_AT_ONCE, MOST_AT_ONCE = 8, 128

RESULT_SCHEMAS = {
    "atoms": "request_id bigint, atom int, idx bigint, value double",
    "codes": "request_id bigint, atom int, idx bigint, value double",
    "summary": (
        "request_id bigint, atom int, steps int, delta double, status string, residual_ss double"
    ),
    "skipped": "request_id bigint, reason string",
}
SMALL_FIT_SCHEMA = (
    f"{RESULT_SCHEMAS['summary']}, atoms array<double>, codes array<double>"
)


class RequestResults(NamedTuple):
    """Result DataFrames, with the schemas defined in `RESULT_SCHEMAS`."""

    atoms: DataFrame
    codes: DataFrame
    summary: DataFrame
    skipped: DataFrame


def check_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each request, adding `status` and, if it is "ok", `r`, `max_steps` and file names.

    An invalid request gets the first status that applies: "bad_arguments", "no_input",
    "bad_lines" or "wrong_shape".
    """
    return _add_request_status(requests, _parse_lines(lines))


def run_requests(requests: DataFrame, lines: DataFrame) -> RequestResults:
    """Run every request that passes `check_requests`, and report the rest as skipped."""
    rows = checkpoint_frame(_parse_lines(lines))
    n_values = "(double(n_rows) + n_atoms) * (double(n_cols) + n_atoms)"
    validated, metrics = checkpoint_with_metrics(
        _add_request_status(requests, rows).selectExpr(
            "*",
            "coalesce(random_state, 0) AS seed",
            f"status = '{STATUS_OK}' AS accepted",
            f"{n_values} > {TASK_VALUES.of(lines.sparkSession)} AS large",
        ),
        n_large="count_if(accepted AND large)",
    )
    tables = _run_small(validated.where("accepted AND NOT large"), rows)
    if metrics["n_large"]:
        large_results = _run_large(validated.where("accepted AND large"), rows)
        tables = {
            name: table.unionByName(large_results[name])
            for name, table in tables.items()
        }
    skipped = validated.where("NOT accepted").selectExpr(
        "request_id", "status AS reason"
    )
    return RequestResults(**tables, skipped=skipped)


def filter_requested_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose `matrix_id` appears in `requests`."""
    return lookup_join(
        lines, requests.select("matrix_id").distinct(), ["matrix_id"], "left_semi"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    distinct_lines = lines.select("matrix_id", "byte_offset", "line").distinct()
    return parse_rows(distinct_lines).select(
        "matrix_id", "byte_offset", "n_tokens", "vals"
    )


def _add_request_status(requests: DataFrame, rows: DataFrame) -> DataFrame:
    matrix_stats = rows.groupBy("matrix_id").agg(
        expr("count(*) AS n_lines"),
        expr("count(vals) AS n_numeric"),
        expr("min(n_tokens) AS narrowest"),
        expr("max(n_tokens) AS widest"),
    )
    r = "rint(nonzero_fraction * n_cols)"
    status_expr = f"""
        CASE WHEN NOT ({is_finite(r)} AND {is_finite("epsilon")})
                  OR {r} < 1 OR n_atoms < 1 OR epsilon < 0 THEN 'bad_arguments'
             WHEN n_lines IS NULL THEN 'no_input'
             WHEN n_numeric < n_lines THEN 'bad_lines'
             WHEN n_lines = n_rows AND narrowest = n_cols AND widest = n_cols THEN '{STATUS_OK}'
             ELSE 'wrong_shape' END"""
    derived_columns = {
        "r": f"bigint(least({r}, n_cols))",
        "max_steps": f"{STEPS_PER_COLUMN} * n_cols",
        "atoms_file": f"prefix || '{ATOMS_SUFFIX}'",
        "codes_file": f"prefix || '{CODES_SUFFIX}'",
    }
    derived_exprs = (
        f"if(status = '{STATUS_OK}', {sql}, NULL) AS {name}"
        for name, sql in derived_columns.items()
    )
    return (
        lookup_join(requests, matrix_stats, ["matrix_id"], "left")
        .selectExpr(*requests.columns, f"{status_expr} AS status")
        .selectExpr("*", *derived_exprs)
    )


def _run_small(requests: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    cells = expr(
        "flatten(sort_array(collect_list(struct(byte_offset, vals))).vals) AS cells"
    )
    matrices = filter_requested_lines(requests, rows).groupBy("matrix_id").agg(cells)
    uniform_expr = hash_uniform("seed", "k DIV n_rows", "k % n_rows")
    starts = (
        f"transform(sequence(0, n_atoms * n_rows - 1), k -> {uniform_expr}) AS starts"
    )
    fit_inputs = (
        SaltedFacts(requests, ["matrix_id"])
        .join(matrices)
        .selectExpr(
            "request_id", "n_rows", "r", "epsilon", "max_steps", "cells", starts
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(SMALL_FIT_SCHEMA))

    def fit_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(_fit_small_requests(batch)), schema)

    fits = checkpoint_frame(map_batches(fit_inputs, fit_batches, SMALL_FIT_SCHEMA))
    tables = {"summary": fits.drop("atoms", "codes")}
    for name in ("atoms", "codes"):
        entries = fits.selectExpr(
            "request_id", "atom", f"posexplode({name}) AS (idx, value)"
        )
        tables[name] = entries.withColumn("idx", expr("bigint(idx)"))
    return tables


def _fit_small_requests(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    requests = batch.drop_columns(["cells", "starts"]).to_pylist()
    for index, request in enumerate(requests):
        cells, starts = (
            batch[name][index].values.to_numpy() for name in ("cells", "starts")
        )
        residual = cells.reshape(request["n_rows"], -1)
        matrix_norm = np.linalg.norm(residual)
        for atom, start in enumerate(starts.reshape(-1, request["n_rows"])):
            fit = fit_small(
                residual,
                start,
                request["r"],
                request["epsilon"],
                request["max_steps"],
                matrix_norm,
            )
            residual = residual - np.outer(fit.atom, fit.code)
            yield {
                "request_id": request["request_id"],
                "atom": atom,
                "steps": fit.steps,
                "delta": fit.delta,
                "status": fit.status,
                "residual_ss": np.vdot(residual, residual),
                "atoms": fit.atom,
                "codes": fit.code,
            }


def _run_large(requests: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    spark = requests.sparkSession
    scratch_dir = scratch_folder(spark, "large-requests")
    filter_requested_lines(requests, rows).write.partitionBy("matrix_id").parquet(
        f"{scratch_dir}/matrices"
    )

    def run_request(request: Row) -> None:
        lines = spark.read.parquet(
            f"{scratch_dir}/matrices/matrix_id={request.matrix_id}"
        )
        matrix = with_offsets(lines, ["byte_offset"], row_id=None).frame
        settings = FitSettings(r=request.r, epsilon=request.epsilon)
        model = learn_dictionary(
            matrix, request.n_atoms, settings, request.seed, n_cols=request.n_cols
        )
        tables = {
            "atoms": model.atoms(),
            "codes": model.codes(),
            "summary": model.summary(),
        }
        partition = f"request_id={request.request_id}"
        save_tables(
            scratch_dir,
            **{f"{name}/{partition}": table for name, table in tables.items()},
        )

    n_slots = spark.sparkContext.defaultParallelism // CORES_PER_REQUEST
    concurrency = min(max(n_slots, FEWEST_AT_ONCE), MOST_AT_ONCE)
    run_with_max_concurrency(
        spark,
        (partial(run_request, request) for request in requests.toLocalIterator()),
        concurrency,
    )
    return {
        name: spark.read.schema(RESULT_SCHEMAS[name]).parquet(f"{scratch_dir}/{name}")
        for name in ("atoms", "codes", "summary")
    }
