"""Jobs on a matrix in `row,col,value` files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import Residual, learn_atom
from sparseatoms.learning.prepare import prepare_cells
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import random_starts
from sparseatoms.operators.lines import LINE_KEYS, parse_cell_records
from sparseatoms.operators.matrix import CELL_KEYS
from sparseatoms.plans.lineage import checkpoint_frame, checkpoint_with_metrics
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.csv_files import (
    read_cells_csv,
    write_cells_csv,
    write_vector_csv,
)
from sparseatoms.sources.folders import Folder, require_disjoint_paths
from sparseatoms.sources.tables import save_tables
from sparseatoms.sources.text import TextSource, read_lines

# Residual sidecar file with the original matrix's sum of squares, used to detect rounding error.
ORIGINAL_SS_FILE = "_ORIGINAL_SUM_OF_SQUARES"


def load_cell_files(
    spark: SparkSession, source: TextSource, output_dir: str
) -> DataFrame:
    """Load raw CSV into the `cells` and `quarantine` tables under `output_dir` and return `cells`.

    Redelivered lines are deduplicated. Distinct lines for the same cell are summed and counted
    in `n_lines`.
    """
    cells, malformed = _read_and_validate_cells(spark, source)
    return save_tables(output_dir, cells=cells, quarantine=malformed)["cells"]


def ingest_cell_files(
    spark: SparkSession, source: TextSource, cells_dir: str, quarantine_dir: str
) -> int:
    """Clean cells as in `load_cell_files`, write them as CSV, and quarantine malformed lines.

    Both outputs are overwritten. Returns the maximum row id plus 1, which is the `length` to use
    with the Java RNG.
    """
    if isinstance(source, str):
        require_disjoint_paths(spark, source, cells_dir, quarantine_dir)
    cells, malformed = _read_and_validate_cells(spark, source)
    cells, metrics = checkpoint_with_metrics(
        cells, last_row="coalesce(max(row_id), -1)"
    )
    run_concurrently(
        spark,
        partial(write_cells_csv, cells, cells_dir),
        partial(malformed.write.parquet, quarantine_dir, mode="overwrite"),
    )
    return metrics["last_row"] + 1


def learn_atom_from_files(
    spark: SparkSession,
    cells_path: str,
    atom_path: str,
    code_path: str,
    residual_path: str,
    settings: FitSettings,
    seed: int | None = None,
    atom: int = 0,
    rng: str = "md5",
    length: int | None = None,
) -> Dictionary:
    """Learn one atom and write it, its code and the dense residual as CSV, overwriting old output.

    The residual is the input for the next `atom`, so a scheduler can run one job per atom. With
    `rng="java"`, each atom consumes `length` random values, one per row id starting at 0.
    """
    require_disjoint_paths(spark, cells_path, atom_path, code_path, residual_path)
    initial_vectors = random_starts([atom], seed, rng, length)
    with prepare_cells(
        checkpoint_frame(read_cells_csv(spark, cells_path)), [initial_vectors]
    ) as matrix:
        input_folder, original_ss = Folder(spark, cells_path), matrix.sum_squares
        if ORIGINAL_SS_FILE in input_folder.names():
            original_ss = float(input_folder.read_text(ORIGINAL_SS_FILE))
        residual = Residual((), matrix.sum_squares, original_ss)
        dictionary = Dictionary(
            matrix, [learn_atom(matrix, settings, matrix.starts[0], residual)]
        )
        run_concurrently(
            spark,
            partial(write_vector_csv, dictionary.atoms(), atom_path),
            partial(write_vector_csv, dictionary.codes(), code_path),
            partial(write_cells_csv, dictionary.residual(), residual_path),
        )
    Folder(spark, residual_path).write_text(ORIGINAL_SS_FILE, repr(original_ss))
    return dictionary


def _read_and_validate_cells(
    spark: SparkSession, source: TextSource
) -> tuple[DataFrame, DataFrame]:
    records = parse_cell_records(read_lines(spark, source))
    cells = (
        records.where("valid")
        .select(*LINE_KEYS, *CELL_KEYS, "value")
        .distinct()
        .groupBy(*CELL_KEYS)
        .agg(expr("sum(value) AS value"), expr("count(*) AS n_lines"))
    )
    return cells, records.where("NOT valid").select(*LINE_KEYS, "line").distinct()
