"""Queries on matrices ingested from text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.jobs.cell_files import load_cell_files
from sparseatoms.jobs.requests import check_requests
from sparseatoms.jobs.text_files import ingest_text
from sparseatoms.operators import rows
from sparseatoms.operators.lines import LINE_KEYS, infer_shapes, parse_rows
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.queries.inputs import TALL_WIDTH, read_tall_codes, tall_rows
from sparseatoms.sources.csv_files import read_cells_csv
from sparseatoms.sources.tables import read_table
from sparseatoms.sources.text import read_indexed_lines
from sparseatoms.sources.text_matrix import check_text_matrix


def number_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a row number to each line of the tall matrix, ordered by file and byte offset."""
    return read_indexed_lines(spark, read_table(spark, sf_dir, "tall_lines"))


def parse_text_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line of the submitted matrices into numbers, or null if any token is invalid."""
    parsed = parse_rows(read_table(spark, sf_dir, "batch_lines").distinct())
    return parsed.select("matrix_id", "byte_offset", "n_tokens", "vals")


def infer_text_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the shape of each submitted matrix so that it does not have to be declared."""
    return infer_shapes(
        read_table(spark, sf_dir, "batch_lines").distinct(), ["matrix_id"]
    )


def validate_text_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the tall matrix's invalid lines and return them with their rejection reasons."""
    lines = read_table(spark, sf_dir, "tall_lines")
    quarantine_dir = scratch_folder(spark, "quarantine")
    return check_text_matrix(spark, lines, quarantine_dir, TALL_WIDTH).drop("line")


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request against its matrix and return its status and run settings."""
    requests = read_table(spark, sf_dir, "fit_requests")
    validated = check_requests(requests, read_table(spark, sf_dir, "batch_lines"))
    return validated.select(
        "request_id", "status", "r", "max_steps", "atoms_file", "codes_file"
    )


def ingest_text_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tall matrix, written as `row,col,value` files and read back."""
    folder = scratch_folder(spark, "ingest")
    lines = read_table(spark, sf_dir, "tall_lines")
    ingest_text(spark, lines, f"{folder}/cells", f"{folder}/quarantine", TALL_WIDTH)
    return read_cells_csv(spark, f"{folder}/cells")


def load_cell_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed cells of raw `row,col,value` lines. Malformed lines are quarantined."""
    lines = read_table(spark, sf_dir, "triple_lines")
    return load_cell_files(spark, lines, scratch_folder(spark, "loaded-cells"))


def whiten_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each row of the tall matrix to zero mean and unit norm, and return the cells."""
    whitened = rows.whiten_rows(tall_rows(spark, sf_dir))
    cells = whitened.selectExpr(*LINE_KEYS, "posexplode_outer(vals) AS (col_id, value)")
    return cells.selectExpr(*LINE_KEYS, "bigint(col_id) AS col_id", "value")


def project_rows_on_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each row onto the templates in order, returning the weights and residual norms."""
    code_pages = rows.iter_code_pages(read_tall_codes(spark, sf_dir), TALL_WIDTH)
    return rows.project_rows(tall_rows(spark, sf_dir), code_pages).selectExpr(
        *LINE_KEYS,
        "code_id AS template_id",
        "weight",
        "sqrt(residual_ss) AS residual_norm",
    )
