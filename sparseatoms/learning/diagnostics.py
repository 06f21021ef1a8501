"""Diagnostics that compare atoms and codes with each other, with known signals and with a matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparseatoms.functions.arrays import array_literal, double_array
from sparseatoms.learning.dense import gram_matrix
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.layout import CenteredVector, Code, ExpansionRequest, Layout
from sparseatoms.learning.prepare import prepare_matrix, filter_valid_records
from sparseatoms.learning.settings import ROUNDING
from sparseatoms.learning.starts import GivenVectors, attach_vectors, paginate_vectors
from sparseatoms.operators.matrix import CELL_KEYS, explode_cells, matrix_index
from sparseatoms.operators.vectors import sum_by_key
from sparseatoms.plans.arrow import report_table
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import checkpoint_with_size
from sparseatoms.sources.tables import union_pages

# A column counts as used by a code if its weight exceeds this threshold.
NEGLIGIBLE_WEIGHT = 1e-9

AUDIT_SCHEMA = (
    "atom_mean double, atom_norm double, n_nonzero bigint, residual_ss double"
)


def dominant_atoms(dictionary: Dictionary) -> DataFrame:
    """Return, per `col_id`, the `n_atoms` with positive weight and the top `atom` and `weight`."""
    columns = dictionary.matrix.column_table([fit.code for fit in dictionary.fits])
    weights_expr = (
        f"filter(entries, entry -> nanvl(entry, 0D) > {NEGLIGIBLE_WEIGHT}D) AS weights"
    )
    return columns.selectExpr("*", weights_expr).selectExpr(
        "idx AS col_id",
        "size(weights) AS n_atoms",
        "int(array_position(entries, array_max(weights)) - 1) AS atom",
        "array_max(weights) AS weight",
    )


def compare_atoms(dictionary: Dictionary) -> DataFrame:
    """Return each atom pair's dot product (`similarity`) and shared column count (`n_shared`)."""
    atoms, codes = zip(*dictionary.pairs, strict=True)
    similarity = dictionary.matrix.gram(atoms)
    n_shared = _count_shared_columns(dictionary.matrix, codes, NEGLIGIBLE_WEIGHT)
    pairs = combinations(range(len(atoms)), 2)
    rows = [(*pair, similarity[pair], n_shared[pair]) for pair in pairs]
    schema = "atom_a int, atom_b int, similarity double, n_shared bigint"
    return report_table(dictionary.matrix.spark, rows, schema)


def correlate_with_signals(
    dictionary: Dictionary, signals: DataFrame, by: str
) -> DataFrame:
    """Compute the Pearson `correlation` of each atom with each of `signals` (`by`, `idx`, `value`).

    Missing signal entries are treated as 0. The correlation is null if either vector is constant.
    """
    n_rows = dictionary.matrix.n_rows
    norms = [fit.atom_norm for fit in dictionary.fits]
    atoms = dictionary.matrix.row_table([fit.atom for fit in dictionary.fits])
    joined = lookup_join(sum_by_key(signals, [by, "idx"]), atoms, ["idx"], "left")
    products = double_array(f"sum(value * entries[{k}])" for k in range(len(norms)))
    moments = (
        joined.withColumn("value", expr("if(entries IS NULL, NULL, value)"))
        .groupBy(by)
        .agg(
            expr("count(value) AS n"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) AS variance"),
            expr(f"{products} AS products"),
        )
    )
    centered_norm = (
        f"sqrt(n * (variance + mean * mean * ({n_rows} - n) / {max(n_rows, 1)}))"
    )
    has_variance = f"{centered_norm} > {ROUNDING}D * sqrt(n * (variance + mean * mean))"
    correlation = (
        f"try_divide(product, {centered_norm} * {array_literal(norms, 'double')}[atom])"
    )
    return moments.selectExpr(
        "*", "posexplode(products) AS (atom, product)"
    ).selectExpr("atom", by, f"if({has_variance}, {correlation}, NULL) AS correlation")


def audit_factors(
    matrix: DataFrame, atoms: DataFrame, codes: DataFrame, by: str
) -> DataFrame:
    """Audit any number of externally computed atoms and codes, paired on the key column `by`.

    Returns each atom's mean and norm, its code's `n_nonzero` count, and the `residual_ss` over all
    cells after subtracting it and all preceding atoms. A missing atom or code is treated as zero.
    `residual_ss` is ‖S‖² - 2·Σ u·Sz + ΣΣ (u·u')(z·z'). The double sum is computed two pages at
    a time and needs only the matrix's ids, so the matrix is prepared just once per page.
    """
    factors = atoms.select(by, "value").union(codes.select(by, "value"))

    @cache
    def get_axis_ids() -> list[DataFrame]:
        cells = filter_valid_records(
            explode_cells(matrix) if "vals" in matrix.columns else matrix
        )
        return [
            checkpoint_with_size(matrix_index(cells, axis)).frame for axis in CELL_KEYS
        ]

    def compute_overlaps(names: Sequence[int]) -> np.ndarray:
        axis_factors = zip(get_axis_ids(), (atoms, codes), strict=True)
        tables = (
            attach_vectors(ids, [GivenVectors(factor, by, names)])
            for ids, factor in axis_factors
        )
        return math.prod(gram_matrix(table, len(names), "extras") for table in tables)

    def audit_page(
        names: Sequence[int], n_previous_pages: int, previous_ss: float | None
    ) -> list[tuple]:
        page_size = len(names)
        starts, code_sources = (
            [GivenVectors(factor, by, names)] for factor in (atoms, codes)
        )
        with prepare_matrix(matrix, starts, code_sources) as prepared:
            projections = prepared.expand(
                [ExpansionRequest(code) for code in prepared.given_codes]
            )
            gram = _uncentered_gram_matrix(prepared, prepared.starts + projections)
            overlaps = gram[:page_size, :page_size] * _code_gram_matrix(prepared)
            n_nonzero = _count_shared_columns(
                prepared, prepared.given_codes, 0.0
            ).diagonal()
        gains = gram.diagonal(page_size)
        ss_deltas = overlaps.diagonal() + 2 * (
            np.tril(overlaps, -1).sum(axis=1) - gains
        )
        for previous_page in islice(paginate_vectors(factors, by), n_previous_pages):
            ss_deltas += 2 * compute_overlaps([*names, *previous_page.names])[
                :page_size, page_size:
            ].sum(axis=1)
        residual_ss = (
            prepared.sum_squares if previous_ss is None else previous_ss
        ) + ss_deltas.cumsum()
        return [
            (
                name,
                start.mean,
                math.sqrt(gram[k, k]),
                n_nonzero[k],
                max(residual_ss[k], 0.0),
            )
            for k, (name, start) in enumerate(zip(names, prepared.starts, strict=True))
        ]

    def iter_page_reports() -> Iterator[dict[str, DataFrame]]:
        rows = []
        for page_idx, page in enumerate(paginate_vectors(factors, by)):
            rows = (
                audit_page(page.names, page_idx, rows[-1][-1] if rows else None)
                if page.names
                else []
            )
            yield {
                "audit": report_table(
                    matrix.sparkSession, rows, f"{by} bigint, {AUDIT_SCHEMA}"
                )
            }

    return union_pages(iter_page_reports())["audit"]


def _uncentered_gram_matrix(
    matrix: Layout, centered: Sequence[CenteredVector]
) -> np.ndarray:
    """Compute the Gram matrix of the vectors as they were before centring."""
    vectors, means, _ = zip(*centered, strict=True)
    return matrix.gram(vectors) + matrix.n_rows * np.outer(means, means)


def _code_gram_matrix(matrix: Layout) -> np.ndarray:
    codes = matrix.given_codes
    entries_expr = "transform(entries, entry -> nanvl(entry, 0D))"
    return gram_matrix(matrix.column_table(codes), len(codes), entries_expr)


def _count_shared_columns(
    matrix: Layout, codes: Sequence[Code], threshold: float
) -> np.ndarray:
    """For each pair of codes, count the columns where both exceed `threshold` in absolute value."""
    mask_expr = (
        f"transform(entries, entry -> double(abs(nanvl(entry, 0D)) > {threshold}D))"
    )
    return gram_matrix(matrix.column_table(codes), len(codes), mask_expr).astype(
        np.int64
    )
