"""Recover or resume an interrupted text factorization using only its input and two outputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparseatoms.functions.arrays import array_literal, dot
from sparseatoms.jobs.many_atoms import FACTORS_SCHEMA
from sparseatoms.jobs.text_files import ProgressCallback, append_atoms
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import generate_seed, random_starts
from sparseatoms.operators.matrix import CELL_KEYS, explode_cells
from sparseatoms.plans.arrow import report_table
from sparseatoms.plans.joins import unskewed_lookup_join, lookup_join
from sparseatoms.plans.limits import LITERAL_VALUES
from sparseatoms.plans.lineage import checkpoint_frame
from sparseatoms.plans.ordering import key_positions
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.atoms_text import read_tokens
from sparseatoms.sources.csv_files import write_cells_csv
from sparseatoms.sources.folders import Folder, require_disjoint_paths
from sparseatoms.sources.linked_outputs import AtomicOutputGroup
from sparseatoms.sources.text import TextSource
from sparseatoms.sources.text_matrix import (
    InvalidMatrixError,
    TextMatrix,
    read_text_matrix,
)


class SavedRun(NamedTuple):
    """A run's matrix and finished atoms: `atoms` by `row_id` and `codes` by `col_id`, as arrays."""

    matrix: TextMatrix
    n_finished: int
    atoms: DataFrame | None = None
    codes: DataFrame | None = None

    def residual_cells(self) -> DataFrame:
        if not self.n_finished:
            return explode_cells(self.matrix.rows)
        cells = explode_cells(
            unskewed_lookup_join(self.matrix.rows, self.atoms, ["row_id"])
        )
        residual_expr = f"value - {dot('atoms', 'codes')} AS value"
        return lookup_join(cells, self.codes, ["col_id"]).selectExpr(
            *CELL_KEYS, residual_expr
        )

    def residual(self) -> DataFrame:
        """Return the residual as rows if the codes fit in `LITERAL_VALUES`, otherwise as cells."""
        rows = self.matrix.rows
        if not self.n_finished:
            return rows
        if self.n_finished * self.matrix.n_cols > LITERAL_VALUES.of(rows.sparkSession):
            return checkpoint_frame(self.residual_cells())
        codes_by_column = self.codes.toArrow().sort_by("col_id")["codes"].to_pylist()
        codes = array_literal(codes_by_column, "array<double>")
        vals = f"zip_with(vals, {codes}, (value, codes) -> value - {dot('atoms', 'codes')}) AS vals"
        return checkpoint_frame(
            unskewed_lookup_join(rows, self.atoms, ["row_id"]).selectExpr(
                "row_id", vals
            )
        )


def recover_text_run(
    spark: SparkSession,
    source: TextSource,
    atoms_path: str,
    codes_path: str,
    residual_path: str,
    n_cols: int | None = None,
) -> int:
    """Write the matrix less its saved atoms as `row,col,value` CSV, and return how many those are.

    An atom counts if both outputs have its line, and one that the run had committed gets its
    second line now. Nothing is learned again: the saved, rounded numbers are subtracted. Lines that
    are unfinished or do not fit the matrix are refused, as are outputs of different runs.
    """
    for input_path in (source, atoms_path, codes_path):
        if isinstance(input_path, str):
            require_disjoint_paths(spark, input_path, residual_path)
    saved_run = _read_run(spark, source, atoms_path, codes_path, n_cols)
    write_cells_csv(saved_run.residual_cells(), residual_path)
    return saved_run.n_finished


def continue_text_run(
    spark: SparkSession,
    source: TextSource,
    atoms_path: str,
    codes_path: str,
    n_atoms: int,
    settings: FitSettings,
    seed: int | None = None,
    rng: str = "md5",
    n_cols: int | None = None,
    watch: ProgressCallback = lambda atom, metrics: None,
) -> DataFrame:
    """Append atoms until both outputs have `n_atoms` lines. Return the new factors, unrounded.

    Saved atoms are validated and subtracted as in `recover_text_run`. Each new atom uses the start
    vector for its index, so with the original seed and settings, the result differs from an
    uninterrupted run only by the rounding of the saved lines. Missing outputs are created and
    complete ones are left unchanged, so a scheduler can safely retry the same call.
    """
    if n_atoms < 1:
        raise ValueError(f"n_atoms must be at least 1, not {n_atoms}")
    if isinstance(source, str):
        require_disjoint_paths(spark, source, atoms_path, codes_path)
    saved_run = _read_run(spark, source, atoms_path, codes_path, n_cols)
    matrix = saved_run.matrix
    pending = range(saved_run.n_finished, n_atoms)
    if not pending:
        return report_table(spark, [], FACTORS_SCHEMA)
    starts = random_starts(
        pending, generate_seed() if seed is None else seed, rng, matrix.n_lines
    )
    prepared = prepare_matrix(saved_run.residual(), [starts], n_cols=matrix.n_cols)
    return append_atoms(
        prepared, matrix, settings, atoms_path, codes_path, watch, pending.start
    )


def _read_run(
    spark: SparkSession,
    source: TextSource,
    atoms_path: str,
    codes_path: str,
    n_cols: int | None,
) -> SavedRun:
    outputs = AtomicOutputGroup(spark, [atoms_path, codes_path])
    outputs.settle()
    matrix = read_text_matrix(spark, source, n_cols=n_cols)
    (atoms, n_atoms), (codes, n_codes), row_positions = run_concurrently(
        spark,
        lambda: _read_saved_vectors(spark, atoms_path, matrix.n_rows),
        lambda: _read_saved_vectors(spark, codes_path, matrix.n_cols),
        lambda: key_positions(matrix.rows, "row_id", "idx").frame,
    )
    outputs.aligned_parts()
    n_finished = min(n_atoms, n_codes)
    if not n_finished:
        return SavedRun(matrix, 0)
    finished_entries = f"slice(entries, 1, {n_finished})"
    atoms = atoms.join(row_positions, "idx").selectExpr(
        "row_id", f"{finished_entries} AS atoms"
    )
    codes = codes.selectExpr("idx AS col_id", f"{finished_entries} AS codes")
    return SavedRun(matrix, n_finished, atoms, codes)


def _read_saved_vectors(
    spark: SparkSession, path: str, length: int
) -> tuple[DataFrame | None, int]:
    """Return the saved vectors as one `entries` array per `idx`, along with the line count."""
    if not Folder(spark, path).has(""):
        return None, 0
    tokens = read_tokens(spark, path)
    numeric_tokens = tokens.where("value IS NOT NULL")
    n_lines, n_values, n_misaligned = tokens.selectExpr(
        "coalesce(max(line_no), 0)",
        "count(value)",
        f"count_if(value IS NOT NULL AND numbers_before div {max(length, 1)} != line_no)",
    ).first()
    if n_misaligned or n_values != n_lines * length:
        raise InvalidMatrixError(
            f"not every line of {path} is a whole line of {length} numbers"
        )
    entries = expr("sort_array(collect_list(struct(line_no, value))).value AS entries")
    idx = expr(f"numbers_before - line_no * {length} AS idx")
    return numeric_tokens.groupBy(idx).agg(entries), n_lines
