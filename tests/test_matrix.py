import numpy as np
import pytest

from sparseatoms.operators import matrix
from sparseatoms.operators.vectors import sum_by_key
from sparseatoms.plans.limits import LITERAL_NAMES
from tests.support import frames
from tests.support.compare import assert_same_rows

DIAGONAL = [(0, 0, 1), (0, 0, 1), (1, 1, 3), (2, 2, 4), (2, 2, None), (7, 7, np.nan)]


def test_sum_by_key_sums_duplicates_and_drops_invalid_values(spark):
    cells = sum_by_key(frames.records(spark, DIAGONAL), matrix.CELL_KEYS)
    assert_same_rows(cells, [(0, 0, 2), (1, 1, 3), (2, 2, 4)])


@pytest.mark.parametrize(
    ("code", "expected"), [({0: 2, 9: 1}, [4, 0, 0]), ({}, [0, 0, 0])]
)
def test_matvec_returns_entry_for_every_row(spark, code, expected):
    product = matrix.matvec(frames.records(spark, DIAGONAL), frames.vector(spark, code))
    assert frames.values(product) == expected


@pytest.mark.parametrize("limit", [2, 3])
def test_products_match_numpy_at_and_above_literal_limit(spark, configure, limit):
    configure({LITERAL_NAMES: limit})
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 5))
    atoms = rng.normal(size=(3, 6))
    codes = rng.normal(size=(3, 5))
    cells = frames.cells(spark, dense)
    projected = matrix.vecmat(frames.vectors(spark, atoms), cells, ["atom"])
    expanded = matrix.matvec(cells, frames.vectors(spark, codes), ["atom"])
    assert frames.as_matrix(projected) == pytest.approx(atoms @ dense)
    assert frames.as_matrix(expanded) == pytest.approx(codes @ dense.T)


def test_encode_ranks_unmatched_columns_with_zero_score(spark):
    code = matrix.encode(
        frames.records(spark, DIAGONAL), frames.vector(spark, [-1, 2]), r=2
    )
    assert_same_rows(code, [(1, 6), (2, 0)])


def test_deflation_fills_in_missing_cells(spark):
    atom = frames.vectors(spark, [[1, 2, 3]])
    code = frames.vectors(spark, [[2]])
    residual = matrix.deflate(frames.records(spark, DIAGONAL), atom, code)
    assert_same_rows(
        residual, [(0, 0, 0), (1, 0, -4), (2, 0, -6), (1, 1, 3), (2, 2, 4)]
    )


def test_explode_cells_preserves_positions_when_dropping_invalid_values(spark):
    rows = frames.rows(spark, [[0.0, None, np.inf, 2.0], [], None])
    assert_same_rows(matrix.explode_cells(rows), [(0, 0, 0), (0, 3, 2)])


def test_profile_handles_empty_matrix(spark):
    profile = matrix.profile_matrix(frames.records(spark, [(0, 0, None)]))
    assert profile.first() == (1, 1, 0, 0, 0, 0, None, 0)


def test_profile_repartitions_before_aggregating(spark, configure):
    configure({"spark.sparseatoms.groupedRecords": 10})
    n_tasks = spark.sparkContext.defaultParallelism + 5
    single_partition = spark.range(10 * n_tasks, numPartitions=1)
    records = single_partition.selectExpr(
        "id div 10 AS row_id", "id % 5 AS col_id", "1D AS value"
    )
    profile = matrix.profile_matrix(records)
    n_cells = 5 * n_tasks
    _, upstream_plan = frames.get_executed_plan(profile).split(
        f", {n_tasks}), REPARTITION_BY_NUM"
    )
    assert "Aggregate" not in upstream_plan
    assert profile.first() == (
        2 * n_cells,
        0,
        n_tasks,
        5,
        n_cells,
        n_cells,
        1.0,
        4.0 * n_cells,
    )
