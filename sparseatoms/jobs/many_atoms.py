"""Learn a large dictionary from a dense matrix at a constant cost per atom.

Other jobs deflate implicitly: they leave the matrix unchanged and correct each product for all
previous atoms, which preserves sparsity. This job explicitly subtracts each atom and then stops
tracking it. If the checkpoint directory is on a mounted file system, iterations read the residual
of a wide matrix in place.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import Residual, learn_atom
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import HashedStarts
from sparseatoms.plans.limits import PAGE_VECTORS
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.batch_tables import AppendOnlyTable
from sparseatoms.sources.folders import Folder, ScratchFolder

FACTORS_SCHEMA = "factor string, atom int, idx bigint, value double"


def learn_many_atoms(
    matrix: DataFrame, n_atoms: int, settings: FitSettings, seed: int, output_dir: str
) -> DataFrame:
    """Learn `n_atoms` atoms into a new or empty `output_dir` and return the `factors` table.

    Each atom and its code are appended to `factors` as soon as they are fitted, concurrently with
    deflation. An `atom,milliseconds` record is then written to the `run_times` CSV directory.
    """
    spark = matrix.sparkSession
    if n_atoms < 1:
        raise ValueError(f"n_atoms must be at least 1, not {n_atoms}")
    if Folder(spark, output_dir).names():
        raise ValueError(f"{output_dir} is not empty")
    factors = AppendOnlyTable(spark, f"{output_dir}/factors", FACTORS_SCHEMA)
    run_times = Folder(spark, f"{output_dir}/run_times")
    start_time = time.monotonic()
    residuals = ScratchFolder(spark, scratch_folder(spark, "residuals"))
    try:
        for atom in _learn_and_deflate(
            matrix, n_atoms, settings, seed, factors, residuals
        ):
            previous_start_time, start_time = start_time, time.monotonic()
            record = f"{atom},{round(1000 * (start_time - previous_start_time))}\n"
            run_times.write_text(f"part-{atom:06d}.csv", record)
    finally:
        residuals.remove_created(except_for=set())
    return factors.read()


def _learn_and_deflate(
    matrix: DataFrame,
    n_atoms: int,
    settings: FitSettings,
    seed: int,
    factors: AppendOnlyTable,
    residuals: ScratchFolder,
) -> Iterator[int]:
    """Fit and subtract atoms in order, yielding each atom's index once it is saved to `factors`."""
    spark, original_ss = matrix.sparkSession, None
    for batch in batched(range(n_atoms), PAGE_VECTORS.of(spark)):
        prepared = prepare_matrix(matrix, [HashedStarts(seed, batch)])
        original_ss = original_ss or prepared.sum_squares
        for offset, atom in enumerate(batch):
            with prepared as current:
                residual = Residual((), current.sum_squares, original_ss)
                fit = learn_atom(current, settings, current.starts[offset], residual)
                dictionary = Dictionary(current, [fit])
                atom_factors = dictionary.factors().withColumn("atom", lit(atom))
                save_factors = partial(factors.append, atom, atom_factors)
                if atom == batch[-1]:
                    save_factors()
                else:
                    residual_name = residuals.create("after")
                    local_path = _mounted_path(
                        Folder(spark, residuals.path_of(residual_name))
                    )
                    deflate = partial(current.subtracted, *dictionary.pairs, local_path)
                    _, prepared = run_concurrently(spark, save_factors, deflate)
                    residuals.remove_created(except_for={residual_name})
            yield atom
        matrix = dictionary.residual()


def _mounted_path(folder: Folder) -> str | None:
    """Return the folder's local file system path, or None if it does not have a `file:` URI."""
    uri = folder.uri()
    return uri.removeprefix("file:") if uri.startswith("file:") else None
