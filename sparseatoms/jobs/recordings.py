"""Learn shared codes across recordings and measure each recording's similarity to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparseatoms.learning.dictionary import learn_dictionary
from sparseatoms.learning.groups import fit_groups
from sparseatoms.learning.settings import FitSettings
from sparseatoms.plans.joins import lookup_join
from sparseatoms.sources.folders import require_disjoint_paths
from sparseatoms.sources.tables import save_tables
from sparseatoms.sources.text import TextSource
from sparseatoms.sources.text_matrix import read_text_matrix


def compare_files(
    spark: SparkSession,
    source: TextSource,
    n_atoms: int,
    settings: FitSettings,
    seed: int | None,
    output_dir: str,
    n_cols: int | None = None,
) -> dict[str, DataFrame]:
    """Learn shared codes from all files, then use them to warm-start a separate fit per file.

    Writes these new tables under `output_dir` and returns them:

    - `shared_codes`: `atom`, `idx` and `value`.
    - `atoms` and `codes`: the same columns per `file_name`, using the shared atom indices.
    - `comparison`: `code_norm` and cosine `similarity` to the shared code, per file and atom.
      `similarity` is null if either code is zero.
    - `quarantine`: invalid lines. Files with no valid lines appear only in this table.
    """
    if isinstance(source, str):
        require_disjoint_paths(spark, source, output_dir)
    matrix = read_text_matrix(spark, source, n_cols=n_cols)
    shared_codes = learn_dictionary(
        matrix.rows, n_atoms, settings, seed, n_cols=matrix.n_cols
    ).codes()
    valid_rows = matrix.lines.where("reason IS NULL").selectExpr(
        "file_name AS name", "row_id", "vals"
    )
    group_tables = fit_groups(
        valid_rows, shared_codes, (n_atoms, matrix.n_cols), settings
    )
    per_file_tables = {
        key: table.withColumnRenamed("name", "file_name")
        for key, table in group_tables.items()
    }
    comparison = _compute_code_similarity(per_file_tables["codes"], shared_codes)
    return save_tables(
        output_dir,
        shared_codes=shared_codes,
        **per_file_tables,
        comparison=comparison,
        quarantine=matrix.invalid_lines,
    )


def _compute_code_similarity(codes: DataFrame, shared_codes: DataFrame) -> DataFrame:
    joined = lookup_join(
        codes, shared_codes.withColumnRenamed("value", "shared"), ["atom", "idx"]
    )
    norm = "sqrt(sum(value * value))"
    shared_norm = "sqrt(sum(shared * shared))"
    return joined.groupBy("file_name", "atom").agg(
        expr(f"{norm} AS code_norm"),
        expr(f"try_divide(sum(value * shared), {norm} * {shared_norm}) AS similarity"),
    )
