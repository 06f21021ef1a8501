"""Queries for tuning and evaluating a factorization."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sparseatoms.learning import diagnostics, tuning
from sparseatoms.learning.dictionary import learn_dictionary
from sparseatoms.learning.residuals import column_errors, row_errors
from sparseatoms.operators.lines import LINE_KEYS
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.queries.inputs import (
    COARSE_FIT_SETTINGS,
    SEED,
    TALL_FIT_SETTINGS,
    TALL_WIDTH,
    DEFAULT_FIT_SETTINGS,
    col_vectors,
    row_vectors,
    read_tall_matrix,
    wide_signals,
)
from sparseatoms.sources.tables import read_table

N_OUTLIERS = 100
HOLDOUT_PERIOD = 5


def convergence_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each iteration of the wide matrix fits initialized from the known signals."""
    cells = read_table(spark, sf_dir, "wide_cells")
    settings = replace(DEFAULT_FIT_SETTINGS, epsilon=0.001)
    return tuning.trace_fits(cells, wide_signals(spark, sf_dir), "signal_id", settings)


def sparsity_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the wide matrix's residual error after the first atom at four sparsity levels."""
    cells = read_table(spark, sf_dir, "wide_cells")
    return tuning.sweep_sparsity(
        cells, [1 / 16, 1 / 8, 1 / 4, 1], DEFAULT_FIT_SETTINGS.epsilon, SEED
    )


def best_of_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare fits of the tall matrix's first atom across five seeds and save the best."""
    rows = read_tall_matrix(spark, sf_dir).rows
    report, best_fit = tuning.compare_restarts(
        rows, range(1, 6), TALL_FIT_SETTINGS, TALL_WIDTH
    )
    best_fit.save(scratch_folder(spark, "best-restart"))
    return report.withColumn("seed", col("seed").cast("int"))


def atoms_until_energy_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn and save up to ten atoms, stopping once they explain 80% of the wide matrix's energy."""
    cells = read_table(spark, sf_dir, "wide_cells")
    dictionary = tuning.learn_until_explained(
        cells, 0.8, 10, DEFAULT_FIT_SETTINGS, SEED
    )
    tables = dictionary.save(scratch_folder(spark, "wide-dictionary"))
    return tables["summary"].select("atom", "steps", "explained")


def compare_fit_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sparse matrix's first atom across both `norm` and both `codes` settings."""
    return tuning.compare_variants(
        read_table(spark, sf_dir, "sparse_cells"), COARSE_FIT_SETTINGS, SEED
    )


def seed_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the similarity of three atoms of the wide matrix across two seeds."""
    return tuning.compare_seeds(
        read_table(spark, sf_dir, "wide_cells"), (1, 2), 3, DEFAULT_FIT_SETTINGS
    )


def holdout_error_by_atom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report training and holdout error after each of four atoms, holding out every fifth row."""
    rows = read_tall_matrix(spark, sf_dir).rows
    is_holdout = col("row_id") % HOLDOUT_PERIOD == 0
    dictionary = learn_dictionary(
        rows.where(~is_holdout), 4, TALL_FIT_SETTINGS, SEED, n_cols=TALL_WIDTH
    )
    return tuning.holdout_errors(dictionary, rows.where(is_holdout))


def reconstruct_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each cell of the tall matrix into its three-atom reconstruction and residual."""
    rows = read_tall_matrix(spark, sf_dir).rows
    return learn_dictionary(
        rows, 3, TALL_FIT_SETTINGS, SEED, n_cols=TALL_WIDTH
    ).reconstruction()


def residual_outlier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 rows of the tall matrix with the largest residual norms after three atoms."""
    matrix = read_tall_matrix(spark, sf_dir)
    dictionary = learn_dictionary(
        matrix.rows, 3, TALL_FIT_SETTINGS, SEED, n_cols=TALL_WIDTH
    )
    errors = row_errors(dictionary)
    norms = errors.selectExpr("row_id", "sqrt(residual_ss) AS residual_norm")
    outliers = norms.orderBy(desc("residual_norm"), "row_id").limit(N_OUTLIERS)
    return lookup_join(matrix.lines.select("row_id", *LINE_KEYS), outliers, ["row_id"])


def row_fit_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the per-row residual error of a two-atom fit to the sparse matrix."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "sparse_cells"), 2, DEFAULT_FIT_SETTINGS, SEED
    )
    return row_errors(dictionary)


def column_fit_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the per-column residual error of a two-atom fit to the sparse matrix."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "sparse_cells"), 2, DEFAULT_FIT_SETTINGS, SEED
    )
    return column_errors(dictionary)


def dominant_atom_per_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find which of four atoms has the largest weight in each column of the wide matrix."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "wide_cells"), 4, DEFAULT_FIT_SETTINGS, SEED
    )
    return diagnostics.dominant_atoms(dictionary)


def atom_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure directional similarity and column overlap among four atoms of the wide matrix."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "wide_cells"), 4, DEFAULT_FIT_SETTINGS, SEED
    )
    return diagnostics.compare_atoms(dictionary)


def match_atoms_to_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate three atoms of the wide matrix with each known signal."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "wide_cells"), 3, DEFAULT_FIT_SETTINGS, SEED
    )
    return diagnostics.correlate_with_signals(
        dictionary, wide_signals(spark, sf_dir), "signal_id"
    )


def audit_given_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the input factors' mean, norm, sparsity and residual error on the sparse matrix."""
    atoms = row_vectors(spark, sf_dir)
    codes = col_vectors(spark, sf_dir)
    cells = read_table(spark, sf_dir, "sparse_cells")
    return diagnostics.audit_factors(cells, atoms, codes, "atom_id")
