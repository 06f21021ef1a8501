"""Queries that learn atoms and codes."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.jobs.cell_files import ingest_cell_files, learn_atom_from_files
from sparseatoms.jobs.completion import complete_matrix
from sparseatoms.jobs.loads import AtomStore
from sparseatoms.jobs.many_atoms import learn_many_atoms
from sparseatoms.jobs.recordings import compare_files
from sparseatoms.jobs.recovery import continue_text_run, recover_text_run
from sparseatoms.jobs.requests import run_requests
from sparseatoms.jobs.resumable import ResumableFactorization
from sparseatoms.jobs.suggestions import suggest_columns
from sparseatoms.jobs.text_files import ATOMS_SUFFIX, CODES_SUFFIX, factorize_files
from sparseatoms.learning.components import leading_components
from sparseatoms.learning.dictionary import Dictionary, learn_dictionary, stack_factors
from sparseatoms.learning.fit import Outcome, learn_atom
from sparseatoms.learning.given import refine_atoms, remove_signals
from sparseatoms.learning.prepare import prepare_for_joins
from sparseatoms.learning.sampling import learn_on_sample
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import HashedStarts
from sparseatoms.operators.rows import drop_constant_rows, whiten_rows
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.queries.inputs import (
    COARSE_FIT_SETTINGS,
    SEED,
    TALL_FIT_SETTINGS,
    TALL_WIDTH,
    DEFAULT_FIT_SETTINGS,
    read_embedding_rows,
    row_vectors,
    read_tall_matrix,
    wide_signals,
)
from sparseatoms.sources.csv_files import (
    read_cells_csv,
    read_numbered_csv,
    write_cells_csv,
)
from sparseatoms.sources.tables import read_table, save_tables


def factorize_text_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn three atoms and codes from the tall text matrix and append them to text files."""
    return _factorize_tall_text(
        spark, sf_dir, scratch_folder(spark, "text-factorization")
    )


def factorize_text_to_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn three atoms and codes from the tall text matrix and write them as CSV.

    Saves intermediate residuals and uses the Java RNG, raw norms and refitted codes.
    """
    folder = scratch_folder(spark, "csv-factorization")
    return _factorize_tall_text(spark, sf_dir, folder, output_format="csv", rng="java")


def recover_stopped_text_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover the tall matrix's residual from the two atoms saved by an interrupted text run."""
    folder = scratch_folder(spark, "stopped-factorization")
    output_paths = _simulate_interrupted_run(spark, sf_dir, folder)
    lines = read_table(spark, sf_dir, "tall_lines")
    residual_path = f"{folder}/residual"
    recover_text_run(spark, lines, *output_paths, residual_path, TALL_WIDTH)
    return read_cells_csv(spark, residual_path)


def continue_stopped_text_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume an interrupted run on the tall matrix, appending the third and fourth atoms."""
    output_paths = _simulate_interrupted_run(
        spark, sf_dir, scratch_folder(spark, "continued")
    )
    lines = read_table(spark, sf_dir, "tall_lines")
    return continue_text_run(
        spark, lines, *output_paths, 4, TALL_FIT_SETTINGS, SEED, n_cols=TALL_WIDTH
    )


def compare_codes_across_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare three codes learned per file of the tall matrix with those learned from all files."""
    lines = read_table(spark, sf_dir, "tall_lines")
    folder = scratch_folder(spark, "recordings")
    return compare_files(spark, lines, 3, TALL_FIT_SETTINGS, SEED, folder, TALL_WIDTH)[
        "comparison"
    ]


def factorize_whitened_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn two atoms and codes from the tall matrix, whitened to give all rows equal weight."""
    rows = whiten_rows(drop_constant_rows(read_tall_matrix(spark, sf_dir).rows))
    return learn_dictionary(
        rows, 2, TALL_FIT_SETTINGS, SEED, n_cols=TALL_WIDTH
    ).factors()


def approx_fit_on_row_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn one atom and code from a 10% row sample of the tall matrix and extend to all rows."""
    matrix = read_tall_matrix(spark, sf_dir)
    dictionary = learn_on_sample(
        matrix.rows, (matrix.n_rows, matrix.n_cols), TALL_FIT_SETTINGS, SEED
    )
    return dictionary.factors().drop("atom")


def factorize_sparse_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn and save three atoms and codes of the sparse matrix without densifying it."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "sparse_cells"), 3, DEFAULT_FIT_SETTINGS, SEED
    )
    tables = dictionary.save(scratch_folder(spark, "sparse-dictionary"))
    return stack_factors(tables["atoms"], tables["codes"])


def recommend_unseen_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return each row's top five unseen columns, scored by three sparse matrix atoms."""
    suggestions = suggest_columns(
        read_table(spark, sf_dir, "sparse_cells"), 3, DEFAULT_FIT_SETTINGS, SEED
    )
    return save_tables(scratch_folder(spark, "suggested"), suggestions=suggestions)[
        "suggestions"
    ]


def learn_atom_by_joins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the sparse matrix's first atom and code using the join-based plan.

    This plan is intended for matrices that are large in both dimensions.
    """
    cells = read_table(spark, sf_dir, "sparse_cells")
    with prepare_for_joins(cells, [HashedStarts(SEED, [0])]) as matrix:
        fit = learn_atom(matrix, DEFAULT_FIT_SETTINGS, matrix.starts[0])
        return Dictionary(matrix, [fit]).factors()


def factorize_wide_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn four atoms and codes from the wide matrix and save them and the residual as tables."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "wide_cells"), 4, DEFAULT_FIT_SETTINGS, SEED
    )
    tables = dictionary.save(
        scratch_folder(spark, "wide-dictionary"), with_residual=True
    )
    return stack_factors(tables["atoms"], tables["codes"])


def factorize_many_atoms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn 50 atoms and codes from the wide matrix, saving and deflating after each atom."""
    cells = read_table(spark, sf_dir, "wide_cells")
    return learn_many_atoms(
        cells, 50, DEFAULT_FIT_SETTINGS, SEED, scratch_folder(spark, "many-atoms")
    )


def fill_missing_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the wide matrix's missing cells from eight atoms and save the completed matrix."""
    completed = complete_matrix(
        read_table(spark, sf_dir, "wide_cells"), 8, DEFAULT_FIT_SETTINGS, SEED
    )
    return save_tables(scratch_folder(spark, "completed"), cells=completed)["cells"]


def learn_from_free_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn three atoms and codes from the wide matrix with unseeded random initialization."""
    dictionary = learn_dictionary(
        read_table(spark, sf_dir, "wide_cells"), 3, DEFAULT_FIT_SETTINGS
    )
    tables = dictionary.save(scratch_folder(spark, "wide-dictionary"))
    return stack_factors(tables["atoms"], tables["codes"])


def factorize_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn two atoms from the embeddings, with 16 nonzeros per code and three iterations each."""
    settings = FitSettings(r=16, epsilon=0.0, max_steps=3)
    return learn_dictionary(
        read_embedding_rows(spark, sf_dir), 2, settings, SEED
    ).factors()


def factorize_supplier_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn two atoms from the supplier-by-part quantity matrix and return each part's weights."""
    quantities = read_table(spark, sf_dir, "lineitem").selectExpr(
        "l_suppkey AS row_id", "l_partkey AS col_id", "l_quantity AS value"
    )
    dictionary = learn_dictionary(quantities.dropna(), 2, COARSE_FIT_SETTINGS, SEED)
    tables = save_tables(
        scratch_folder(spark, "supplier-patterns"),
        atoms=dictionary.atoms().withColumnRenamed("idx", "l_suppkey"),
        codes=dictionary.codes().withColumnRenamed("idx", "l_partkey"),
    )
    return tables["codes"]


def factorize_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn two atoms from the day-by-user event values and return them as daily time series."""
    activity = read_table(spark, sf_dir, "events").selectExpr(
        "unix_date(date(ts)) AS row_id", "user_id AS col_id", "value"
    )
    dictionary = learn_dictionary(activity.dropna(), 2, COARSE_FIT_SETTINGS, SEED)
    tables = save_tables(
        scratch_folder(spark, "activity-patterns"),
        atoms=dictionary.atoms().selectExpr(
            "atom", "date_from_unix_date(idx) AS day", "value"
        ),
        codes=dictionary.codes().withColumnRenamed("idx", "user_id"),
    )
    return tables["atoms"]


def factorize_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return atoms and codes for valid requests, and save invalid ones with rejection reasons."""
    requests = read_table(spark, sf_dir, "fit_requests")
    results = run_requests(requests, read_table(spark, sf_dir, "batch_lines"))
    tables = save_tables(scratch_folder(spark, "requests"), **results._asdict())
    factors = stack_factors(tables["atoms"], tables["codes"])
    return factors.select("request_id", "factor", "atom", "idx", "value")


def atom_job_on_cell_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the first atom from a CSV export of the wide matrix and return the saved residual."""
    folder = scratch_folder(spark, "atom-job")
    cells_path, atom_path, code_path, residual_path = (
        f"{folder}/{n}" for n in ("cells", "atom", "code", "residual")
    )
    write_cells_csv(read_table(spark, sf_dir, "wide_cells"), cells_path)
    settings = replace(DEFAULT_FIT_SETTINGS, norm="raw", codes="refit")
    learn_atom_from_files(
        spark, cells_path, atom_path, code_path, residual_path, settings, SEED
    )
    return read_cells_csv(spark, residual_path)


def chain_atom_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn three atoms and codes from the raw triples by chaining jobs that share only files."""
    folder = scratch_folder(spark, "atom-jobs")
    n_atoms = 3
    lines = read_table(spark, sf_dir, "triple_lines")
    length = ingest_cell_files(
        spark, lines, f"{folder}/cells.0", f"{folder}/quarantine"
    )
    settings = replace(TALL_FIT_SETTINGS, norm="raw", codes="refit")
    for atom in range(n_atoms):
        files = f"cells.{atom}", f"atoms.{atom}", f"codes.{atom}", f"cells.{atom + 1}"
        paths = (f"{folder}/{name}" for name in files)
        learn_atom_from_files(spark, *paths, settings, SEED, atom, "java", length)
    factors = (
        read_numbered_csv(spark, f"{folder}/{name}", n_atoms)
        for name in ("atoms", "codes")
    )
    return stack_factors(*factors)


def resume_factorization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn four atoms from the wide matrix, stopping halfway and resuming in a second run."""
    cells = read_table(spark, sf_dir, "wide_cells")
    state_dir = scratch_folder(spark, "resumable")
    ResumableFactorization(spark, state_dir).run(
        cells, 4, DEFAULT_FIT_SETTINGS, SEED, stop_after=1
    )
    resumed_job = ResumableFactorization(spark, state_dir)
    resumed_job.run(cells, 4, DEFAULT_FIT_SETTINGS, SEED)
    return resumed_job.summary().select("atom", "run", "code_norm", "residual_ss")


def refit_after_new_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sparse matrix's stored code fitted on loads before 2024-03-24, then on all loads."""
    cells = read_table(spark, sf_dir, "sparse_cells")
    store = AtomStore(spark, scratch_folder(spark, "atom-store"))

    def refit_and_read_code(stage: str, loaded_cells: DataFrame) -> DataFrame:
        store.refit(loaded_cells, DEFAULT_FIT_SETTINGS, SEED)
        return store.code().selectExpr(f"'{stage}' AS stage", "idx AS col_id", "value")

    old_code = refit_and_read_code(
        "old", cells.where("loaded_at < TIMESTAMP_NTZ '2024-03-24 00:00:00'")
    )
    return old_code.union(refit_and_read_code("new", cells))


def alternating_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one iteration on the sparse matrix from each input atom and return the atoms and codes."""
    cells = read_table(spark, sf_dir, "sparse_cells")
    initial_atoms = row_vectors(spark, sf_dir)
    refined = refine_atoms(
        cells, initial_atoms, "atom_id", replace(DEFAULT_FIT_SETTINGS, max_steps=1)
    )
    return stack_factors(refined["atoms"], refined["codes"]).withColumnRenamed(
        "atom", "atom_id"
    )


def refine_given_atoms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine each input atom on the sparse matrix, save the codes and return the refined atoms."""
    cells = read_table(spark, sf_dir, "sparse_cells")
    initial_atoms = row_vectors(spark, sf_dir)
    refined = refine_atoms(cells, initial_atoms, "atom_id", DEFAULT_FIT_SETTINGS)
    save_tables(scratch_folder(spark, "refined"), codes=refined["codes"])
    return lookup_join(refined["atoms"], refined["summary"], ["atom"]).selectExpr(
        "atom AS atom_id", "idx AS row_id", "value", "steps", "status"
    )


def deflate_known_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each known signal from the wide matrix columns with the largest projections onto it."""
    cells = read_table(spark, sf_dir, "wide_cells")
    return remove_signals(
        cells, wide_signals(spark, sf_dir), "signal_id", DEFAULT_FIT_SETTINGS
    )


def approx_dense_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the three leading singular components of the column-centered sparse matrix."""
    components = leading_components(read_table(spark, sf_dir, "sparse_cells"), 3, SEED)
    return components.withColumnRenamed("idx", "row_id")


def _factorize_tall_text(
    spark: SparkSession, sf_dir: str, folder: str, **options: Any
) -> DataFrame:
    return factorize_files(
        spark,
        read_table(spark, sf_dir, "tall_lines"),
        dictionary_dir=f"{folder}/dictionary",
        codes_dir=f"{folder}/codes",
        prefix="tall",
        nonzero_fraction=TALL_FIT_SETTINGS.nonzero_fraction,
        n_atoms=3,
        epsilon=TALL_FIT_SETTINGS.epsilon,
        n_cols=TALL_WIDTH,
        seed=SEED,
        **options,
    )


def _simulate_interrupted_run(
    spark: SparkSession, sf_dir: str, folder: str
) -> tuple[str, str]:
    """Interrupt a text run after two atoms are saved and return the atom and code output paths."""

    def interrupt(atom: int, metrics: Outcome) -> None:
        if atom == 2:
            raise InterruptedError

    with suppress(InterruptedError):
        _factorize_tall_text(spark, sf_dir, folder, watch=interrupt)
    return (
        f"{folder}/dictionary/tall{ATOMS_SUFFIX}",
        f"{folder}/codes/tall{CODES_SUFFIX}",
    )
