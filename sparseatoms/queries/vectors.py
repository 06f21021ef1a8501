"""Queries on many saved vectors with declared lengths, and on a few very long vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.operators import ranking, vectors
from sparseatoms.operators.generate import explode_declared_positions
from sparseatoms.operators.matrix import align_to_axis, matrix_index
from sparseatoms.operators.starts import init_atom
from sparseatoms.queries.inputs import ATOM_KEYS, NONZERO_FRACTION, SEED, row_vectors
from sparseatoms.sources.tables import read_table

BY_VECTOR = ("vector_id",)


def zero_fill_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every position of each saved vector, filling missing entries with 0."""
    headers, records = _read_saved_vectors(spark, sf_dir)
    positions = explode_declared_positions(headers.select(*BY_VECTOR, "length"))
    return vectors.zero_fill(records, positions, BY_VECTOR)


def vector_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each saved vector over its declared length."""
    headers, records = _read_saved_vectors(spark, sf_dir)
    entries = vectors.sum_in_bounds_entries(records, headers, BY_VECTOR)
    return vectors.vector_mean(entries, headers, BY_VECTOR)


def vector_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Euclidean distance between each saved vector and its previous version."""
    headers, records = _read_saved_vectors(spark, sf_dir)
    return vectors.version_distances(records, headers)


def unconverged_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest versions whose distance from the previous version exceeds 0.125."""
    headers, records = _read_saved_vectors(spark, sf_dir)
    distances = vectors.version_distances(records, headers, latest_only=True)
    return vectors.filter_unconverged(distances, epsilon=0.125).drop("previous_id")


def sparsify_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the top quarter of each saved vector's positions by value and set the rest to 0."""
    return ranking.sparsify(
        zero_fill_vectors(spark, sf_dir), by=BY_VECTOR, fraction=1 / 4
    )


def assemble_dense_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each saved vector into a dense array of its declared length."""
    headers, _ = _read_saved_vectors(spark, sf_dir)
    empty = headers.where("length <= 0").selectExpr(*BY_VECTOR, "array() AS vals")
    return vectors.assemble_dense(zero_fill_vectors(spark, sf_dir), BY_VECTOR).union(
        empty
    )


def normalize_centered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the saved vectors to zero mean and unit norm."""
    return vectors.normalize_centered(zero_fill_vectors(spark, sf_dir), BY_VECTOR)


def normalize_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each long vector to the sparse matrix's rows, center it and divide by its raw norm."""
    cells = read_table(spark, sf_dir, "sparse_cells")
    dense = align_to_axis(
        row_vectors(spark, sf_dir), matrix_index(cells, "row_id"), ATOM_KEYS
    )
    return vectors.normalize_raw(dense, ATOM_KEYS).withColumnRenamed("idx", "row_id")


def sort_vector_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the entries of each long vector by descending value."""
    ranked = ranking.sort_entries(_read_long_vectors(spark, sf_dir), ATOM_KEYS)
    return ranked.withColumnRenamed("idx", "row_id")


def top_r_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top eighth of each long vector's entries by value."""
    top_entries = ranking.top_r(
        _read_long_vectors(spark, sf_dir), by=ATOM_KEYS, fraction=NONZERO_FRACTION
    )
    return top_entries.selectExpr(*ATOM_KEYS, "idx AS row_id", "value")


def approx_top_r_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cutoffs for the top sixteenth, eighth and quarter of each long vector."""
    return ranking.estimate_cutoffs(
        _read_long_vectors(spark, sf_dir), [1 / 16, 1 / 8, 1 / 4], ATOM_KEYS
    )


def random_start_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate three seeded initial atoms over the sparse matrix's rows, with their raw draws."""
    row_index = matrix_index(read_table(spark, sf_dir, "sparse_cells"), "row_id")
    return init_atom(row_index, SEED, range(3)).withColumnRenamed("idx", "row_id")


def java_start_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate three initial atoms whose draws match `java.util.Random` with the same seed."""
    row_index = matrix_index(read_table(spark, sf_dir, "sparse_cells"), "row_id")
    initial_atoms = init_atom(row_index, SEED, range(3), rng="java", norm="raw")
    return initial_atoms.withColumnRenamed("idx", "row_id")


def _read_saved_vectors(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "vector_headers"), read_table(
        spark, sf_dir, "vector_entries"
    )


def _read_long_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vectors.sum_by_key(row_vectors(spark, sf_dir), [*ATOM_KEYS, "idx"])
