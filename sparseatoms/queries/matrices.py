"""Queries that build, profile, multiply, store and export matrices in cell (COO) format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from sparseatoms.jobs.loads import MatrixStore, split_by_week
from sparseatoms.learning.dictionary import stack_factors
from sparseatoms.operators import matrix
from sparseatoms.operators.vectors import sum_by_key
from sparseatoms.plans.lineage import checkpoint_frame, scratch_folder
from sparseatoms.queries.inputs import (
    ATOM_KEYS,
    NONZERO_FRACTION,
    col_vectors,
    read_embedding_rows,
    row_vectors,
)
from sparseatoms.sources import csv_files
from sparseatoms.sources.atoms_text import read_atoms_text, write_atoms_text
from sparseatoms.sources.tables import read_table


def explode_rows_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the embeddings into one cell per finite element."""
    return matrix.explode_cells(read_embedding_rows(spark, sf_dir))


def fact_table_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum quantity by supplier and part, assigning the zero-based IDs the file formats require."""
    facts = read_table(spark, sf_dir, "lineitem").withColumnRenamed(
        "l_quantity", "value"
    )
    return matrix.renumber_cells(facts, "l_suppkey", "l_partkey")


def profile_cell_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report shape, density, sum of squares and invalid records for the sparse and wide matrices."""

    def profile_table(table_name: str) -> DataFrame:
        stats = matrix.profile_matrix(read_table(spark, sf_dir, table_name))
        return stats.select(lit(table_name).alias("matrix"), "*")

    return profile_table("sparse_cells").union(profile_table("wide_cells"))


def approx_matrix_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative size of the sparse matrix at the end of each load date."""
    return matrix.estimate_growth(
        _read_sparse_cells(spark, sf_dir), to_date("loaded_at")
    )


def row_and_column_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum and norm of each row and column of the sparse matrix."""
    return matrix.axis_norms(_read_sparse_cells(spark, sf_dir))


def select_code_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the sparse matrix to columns with a nonzero weight in any input code."""
    weights = sum_by_key(col_vectors(spark, sf_dir), [*ATOM_KEYS, "idx"])
    return matrix.select_columns(
        _read_sparse_cells(spark, sf_dir), weights.where("value != 0")
    )


def vector_matrix_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute `u.T @ S` for the sparse matrix `S` and each input atom `u`."""
    product = matrix.vecmat(
        row_vectors(spark, sf_dir), _read_sparse_cells(spark, sf_dir), ATOM_KEYS
    )
    return product.withColumnRenamed("idx", "col_id")


def matrix_vector_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute `S @ z` for the sparse matrix `S` and each input code `z`."""
    product = matrix.matvec(
        _read_sparse_cells(spark, sf_dir), col_vectors(spark, sf_dir), ATOM_KEYS
    )
    return product.withColumnRenamed("idx", "row_id")


def encode_given_atoms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the top eighth of the sparse matrix's columns by dot product with each input atom."""
    cells = _read_sparse_cells(spark, sf_dir)
    atoms = row_vectors(spark, sf_dir)
    codes = matrix.encode(cells, atoms, by=ATOM_KEYS, fraction=NONZERO_FRACTION)
    return codes.withColumnRenamed("idx", "col_id")


def deflate_sparse_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deflate the sparse matrix by each input atom times the two largest entries of its code."""
    atoms = row_vectors(spark, sf_dir)
    codes = col_vectors(spark, sf_dir)
    return matrix.deflate_top_r(
        _read_sparse_cells(spark, sf_dir), atoms, codes, 2, ATOM_KEYS
    )


def merge_cell_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the sparse matrix in weekly loads, replay the last load and return the stored cells."""
    store = MatrixStore(spark, scratch_folder(spark, "matrix-store"))
    loads = list(split_by_week(_read_sparse_cells(spark, sf_dir)))
    for week, records in loads + loads[-1:]:
        store.merge(week, records)
    return store.cells.read()


def export_cells_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sparse matrix, written as `row,col,value` files and read back."""
    folder = scratch_folder(spark, "cells")
    csv_files.write_cells_csv(
        sum_by_key(_read_sparse_cells(spark, sf_dir), matrix.CELL_KEYS), folder
    )
    return csv_files.read_cells_csv(spark, folder)


def export_atoms_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each input atom and code as a dense `index,value` CSV output and read them back."""
    cells = _read_sparse_cells(spark, sf_dir)
    folder = scratch_folder(spark, "factors")
    row_index, col_index = (
        matrix.matrix_index(cells, axis) for axis in matrix.CELL_KEYS
    )
    atoms = matrix.align_to_axis(row_vectors(spark, sf_dir), row_index, ATOM_KEYS)
    codes = matrix.align_to_axis(col_vectors(spark, sf_dir), col_index, ATOM_KEYS)
    csv_files.write_atoms_csv(
        stack_factors(atoms, codes), folder, by=["factor", *ATOM_KEYS]
    )
    exported_factors = csv_files.read_atoms_csv(
        spark, folder, "factor string, atom_id bigint"
    )
    return exported_factors.select("factor", *ATOM_KEYS, "idx", "value")


def append_atoms_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the input codes to the same text output twice and read the values back."""
    col_index = matrix.matrix_index(_read_sparse_cells(spark, sf_dir), "col_id")
    codes = checkpoint_frame(
        matrix.align_to_axis(col_vectors(spark, sf_dir), col_index, ATOM_KEYS)
    )
    output_path = scratch_folder(spark, "codes-text")
    for _ in range(2):
        write_atoms_text(codes, output_path, *ATOM_KEYS)
    return read_atoms_text(spark, output_path)


def _read_sparse_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sparse_cells")
