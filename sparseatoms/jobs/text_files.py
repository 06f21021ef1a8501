"""Jobs that convert a text matrix to cells, or factorize it and write the factors to files."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparseatoms.learning.dictionary import Dictionary, stack_factors
from sparseatoms.learning.fit import (
    Outcome,
    Residual,
    fit_atoms_sequentially,
    learn_atom,
)
from sparseatoms.learning.layout import Layout
from sparseatoms.learning.prepare import prepare_rows
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import VectorSource, generate_seed, random_starts
from sparseatoms.operators.matrix import explode_cells
from sparseatoms.plans.arrow import report_table
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.atoms_text import append_lines
from sparseatoms.sources.csv_files import (
    read_numbered_csv,
    write_cells_csv,
    write_vector_csv,
)
from sparseatoms.sources.folders import require_disjoint_paths
from sparseatoms.sources.linked_outputs import AtomicOutputGroup
from sparseatoms.sources.text import TextSource
from sparseatoms.sources.text_matrix import TextMatrix, read_text_matrix

# Suffixes appended to the prefix to form a factorization's output names.
ATOMS_SUFFIX = "_D.txt"
CODES_SUFFIX = "_z.txt"
RUN_TIMES_SUFFIX = "_z.txt.run_times"
QUARANTINE_SUFFIX = "_quarantine"

# Stage number for ingestion in the run times output. Other stages use their atom's index.
INGEST_STAGE = -1

# Default `norm` and `codes` for each output format.
FORMAT_DEFAULTS = {"text": ("centered", "last"), "csv": ("raw", "refit")}

# Called with each atom's index and fit metrics before the atom is saved.
ProgressCallback = Callable[[int, Outcome], None]


class OutputPaths(NamedTuple):
    atoms: str
    codes: str
    run_times: str
    quarantine: str


def ingest_text(
    spark: SparkSession,
    source: TextSource,
    cells_dir: str,
    quarantine_dir: str,
    n_cols: int | None = None,
) -> None:
    """Write a text matrix as `row,col,value` CSV, and its invalid lines to a quarantine.

    Both replace the output of an earlier run.
    """
    if isinstance(source, str):
        require_disjoint_paths(spark, source, cells_dir, quarantine_dir)
    matrix = read_text_matrix(spark, source, n_cols=n_cols)
    run_concurrently(
        spark,
        partial(write_cells_csv, explode_cells(matrix.rows), cells_dir),
        partial(matrix.write_quarantine, quarantine_dir),
    )


def factorize_files(
    spark: SparkSession,
    source: TextSource,
    dictionary_dir: str,
    codes_dir: str,
    prefix: str,
    *,
    nonzero_fraction: float,
    n_atoms: int,
    epsilon: float,
    output_format: str = "text",
    n_rows: int | None = None,
    n_cols: int | None = None,
    seed: int | None = None,
    rng: str = "md5",
    norm: str | None = None,
    codes: str | None = None,
    work_dir: str | None = None,
    strict: bool = False,
    watch: ProgressCallback = lambda atom, metrics: None,
) -> DataFrame:
    """Factorize a text matrix and write its atoms and codes. Return both factors, unrounded.

    The "text" format appends a line to `PREFIX_D.txt` and `PREFIX_z.txt` in a single commit as each
    atom completes, and rejects existing outputs that were not written together. The "csv" format
    overwrites `PREFIX_D.txt.ATOM` and `PREFIX_z.txt.ATOM`, saves the matrix and every residual in a
    new directory under `work_dir`, and writes each stage's duration in milliseconds to
    `PREFIX_z.txt.run_times`. Saved atoms are preserved if the run is interrupted for any reason,
    including an exception from the `watch` callback.

    The shape is validated if one is given. Invalid lines are written to `PREFIX_quarantine` in
    `dictionary_dir`, or fail the job if `strict` is set.
    """
    if output_format not in FORMAT_DEFAULTS:
        raise ValueError(
            f"output_format must be 'text' or 'csv', not {output_format!r}"
        )
    if n_atoms < 1:
        raise ValueError(f"n_atoms must be at least 1, not {n_atoms}")
    default_norm, default_codes = FORMAT_DEFAULTS[output_format]
    settings = FitSettings(
        nonzero_fraction,
        epsilon=epsilon,
        norm=norm or default_norm,
        codes=codes or default_codes,
    )
    outputs = OutputPaths(
        atoms=f"{dictionary_dir}/{prefix}{ATOMS_SUFFIX}",
        codes=f"{codes_dir}/{prefix}{CODES_SUFFIX}",
        run_times=f"{codes_dir}/{prefix}{RUN_TIMES_SUFFIX}",
        quarantine=f"{dictionary_dir}/{prefix}{QUARANTINE_SUFFIX}",
    )
    if isinstance(source, str):
        require_disjoint_paths(spark, source, *outputs)
    if output_format == "text":
        AtomicOutputGroup(spark, outputs[:2]).aligned_parts()
    seed = generate_seed() if seed is None else seed

    start_time = time.monotonic()
    matrix = read_text_matrix(spark, source, n_rows, n_cols, strict)
    if output_format == "text":
        starts = random_starts(range(n_atoms), seed, rng, matrix.n_lines)
        return _append_text(spark, matrix, starts, settings, outputs, watch)

    per_atom_starts = [
        random_starts([atom], seed, rng, matrix.n_lines) for atom in range(n_atoms)
    ]
    residuals_dir = scratch_folder(spark, "residuals", work_dir)
    end_times = _write_csv_stages(
        spark, matrix, per_atom_starts, settings, outputs, residuals_dir, watch
    )
    _write_run_times(spark, [start_time, *end_times], outputs.run_times)
    return stack_factors(
        *(read_numbered_csv(spark, path, n_atoms) for path in outputs[:2])
    )


def append_atoms(
    prepared: Layout,
    matrix: TextMatrix,
    settings: FitSettings,
    atoms_path: str,
    codes_path: str,
    watch: ProgressCallback,
    first_atom: int = 0,
) -> DataFrame:
    """Fit one atom per start vector, committing its atom and code lines before fitting the next."""
    with prepared:
        fits = []
        for atom, fit in enumerate(
            fit_atoms_sequentially(prepared, settings, prepared.starts), first_atom
        ):
            watch(atom, fit.outcome)
            model = Dictionary(prepared, [fit])
            vectors_by_path = {atoms_path: model.atoms(), codes_path: model.codes()}
            append_lines(vectors_by_path, ends=[matrix.n_lines, matrix.n_cols])
            fits.append(fit)
        return (
            Dictionary(prepared, fits)
            .factors()
            .withColumn("atom", col("atom") + first_atom)
        )


def _append_text(
    spark: SparkSession,
    matrix: TextMatrix,
    starts: VectorSource,
    settings: FitSettings,
    outputs: OutputPaths,
    watch: ProgressCallback,
) -> DataFrame:
    prepared, _ = run_concurrently(
        spark,
        partial(prepare_rows, matrix.rows, [starts], n_cols=matrix.n_cols),
        partial(matrix.write_quarantine, outputs.quarantine),
    )
    return append_atoms(prepared, matrix, settings, outputs.atoms, outputs.codes, watch)


def _write_csv_stages(
    spark: SparkSession,
    matrix: TextMatrix,
    starts: Sequence[VectorSource],
    settings: FitSettings,
    outputs: OutputPaths,
    residuals_dir: str,
    watch: ProgressCallback,
) -> Iterator[float]:
    """Save the matrix, then fit each atom to the last saved residual. Yield stage end times."""
    run_concurrently(
        spark,
        partial(matrix.rows.write.parquet, f"{residuals_dir}/0"),
        partial(matrix.write_quarantine, outputs.quarantine),
    )
    yield time.monotonic()

    original_ss = None
    for atom, start in enumerate(starts):
        rows = spark.read.schema(matrix.rows.schema).parquet(f"{residuals_dir}/{atom}")
        with prepare_rows(rows, [start], n_cols=matrix.n_cols) as prepared:
            original_ss = original_ss or prepared.sum_squares
            target = Residual((), prepared.sum_squares, original_ss)
            fit = learn_atom(prepared, settings, prepared.starts[0], target)
            watch(atom, fit.outcome)
            model = Dictionary(prepared, [fit])
            residual = prepared.residual_rows(model.pairs)
            run_concurrently(
                spark,
                partial(write_vector_csv, model.atoms(), f"{outputs.atoms}.{atom}"),
                partial(write_vector_csv, model.codes(), f"{outputs.codes}.{atom}"),
                partial(residual.write.parquet, f"{residuals_dir}/{atom + 1}"),
            )
        yield time.monotonic()


def _write_run_times(
    spark: SparkSession, timestamps: Sequence[float], path: str
) -> None:
    durations = (round(1000 * (end - start)) for start, end in pairwise(timestamps))
    run_times = report_table(
        spark, enumerate(durations, INGEST_STAGE), "stage int, ms bigint"
    )
    run_times.coalesce(1).write.csv(path, mode="overwrite")
