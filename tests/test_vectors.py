import numpy as np
import pytest

from sparseatoms.operators import ranking, vectors
from sparseatoms.operators.generate import (
    explode_declared_positions,
    expand_shared_index,
    zero_vector,
)
from sparseatoms.operators.starts import init_atom
from sparseatoms.plans.arrow import report_table
from sparseatoms.plans.limits import LITERAL_NAMES
from tests.support import frames
from tests.support.plans import MANY_PARTITIONS

ASCENDING_VALUES = [1, 2, 3, 4]
MIXED_VALUES = [3, -9, 5, 3, 0]


def test_mean_uses_declared_length(spark):
    vector_df = frames.vector(spark, ASCENDING_VALUES)
    means = [
        vectors.vector_mean(vector_df, length).first().mean for length in (None, 8, 0)
    ]
    assert means == [2.5, 1.25, None]


def test_norm(spark):
    assert vectors.vector_norm(frames.vector(spark, ASCENDING_VALUES)).first() == (
        4,
        10,
        30**0.5,
    )
    assert vectors.vector_norm(frames.vector(spark, [])).first() == (0, 0, 0)


def test_normalization_divides_by_centered_or_raw_norm(spark):
    vector_df = frames.vector(spark, ASCENDING_VALUES)
    centered = np.array(ASCENDING_VALUES) - 2.5
    assert frames.values(vectors.normalize_centered(vector_df)) == pytest.approx(
        centered / 5**0.5
    )
    assert frames.values(vectors.normalize_raw(vector_df)) == pytest.approx(
        centered / 30**0.5
    )


def test_normalization_returns_null_for_zero_norm(spark):
    assert (
        frames.values(vectors.normalize_centered(frames.vector(spark, [0.1] * 3)))
        == [None] * 3
    )
    assert frames.values(vectors.normalize_raw(zero_vector(spark, 2))) == [None] * 2


def test_distance_equal_to_epsilon_counts_as_converged(spark):
    distance_df = vectors.vector_distance(
        frames.vector(spark, {0: -3}), frames.vector(spark, {7: 4})
    )
    assert distance_df.first().distance == 5
    assert vectors.filter_unconverged(distance_df, 5).isEmpty()
    assert not vectors.filter_unconverged(distance_df, 4.999).isEmpty()


def test_zero_fill_sums_duplicates_and_drops_unmatched_indices(spark):
    records_df = report_table(
        spark, [(1, 2), (1, 3), (2, np.nan), (9, 1)], "idx bigint, value double"
    )
    assert frames.values(vectors.zero_fill(records_df, zero_vector(spark, 3))) == [
        0,
        5,
        0,
    ]


def test_assemble_dense_preserves_order_across_chunks(spark):
    length = 2 * vectors.ENTRIES_PER_CHUNK + 5
    entries_df = (
        spark.range(length)
        .selectExpr("id AS idx", "double(id) AS value")
        .repartition(5)
    )
    assert vectors.assemble_dense(entries_df).first().vals == list(range(length))


def test_long_vector_generation_is_distributed_across_partitions(spark):
    headers_df = report_table(
        spark, [(1, 200_000), (2, 3), (3, 0)], "name int, length bigint"
    )
    positions_df = explode_declared_positions(headers_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    positions = positions_df.toPandas()
    assert sorted(positions["idx"][positions["name"] == 1]) == list(range(200_000))
    assert len(positions) == 200_003
    assert positions["task"].value_counts().max() < 200_000 / 3


@pytest.mark.parametrize("limit", [0, 10])
def test_expand_shared_index_preserves_keys_of_any_type(spark, configure, limit):
    configure({LITERAL_NAMES: limit})
    keys = [('it\'s "odd" \\', 2**62), ("", -1)]
    keys_df = report_table(spark, keys * 2, "label string, number bigint")
    positions_df = expand_shared_index(zero_vector(spark, 3), keys_df, keys_df.columns)
    assert sorted(positions_df.collect()) == sorted(
        (*key, idx) for key in keys for idx in range(3)
    )


def test_entries_rank_by_signed_value_then_index(spark):
    ranked_df = ranking.sort_entries(frames.vector(spark, MIXED_VALUES)).orderBy("rank")
    assert [row.idx for row in ranked_df.collect()] == [2, 0, 3, 4, 1]


@pytest.mark.parametrize(
    ("r", "expected"), [(2, {2, 0}), (4, {2, 0, 3, 4}), (9, {0, 1, 2, 3, 4})]
)
def test_top_r(spark, r, expected):
    assert {
        row.idx
        for row in ranking.top_r(frames.vector(spark, MIXED_VALUES), r).collect()
    } == expected


@pytest.mark.parametrize(
    "size", [{"r": 0}, {"fraction": 0.0}, {}, {"r": 1, "fraction": 0.5}]
)
def test_top_r_rejects_invalid_size_arguments(spark, size):
    with pytest.raises(ValueError):
        ranking.top_r(frames.vector(spark, MIXED_VALUES), **size)


@pytest.mark.parametrize(
    ("size", "r"), [({"r": 50}, 50), ({"r": 900}, 900), ({"fraction": 0.3}, 9_000)]
)
def test_top_r_of_long_vectors_is_exact(spark, configure, size, r):
    configure(
        MANY_PARTITIONS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000}
    )
    rng = np.random.default_rng(1)
    entries = [rng.normal(size=30_000), rng.integers(0, 3, 30_000), np.zeros(30_000)]
    top_entries = ranking.top_r(
        frames.vectors(spark, entries), by=["atom"], **size
    ).toPandas()
    actual = top_entries.sort_values(["atom", "rank"])["idx"].to_numpy().reshape(3, r)
    assert np.array_equal(actual, np.argsort(-np.array(entries), kind="stable")[:, :r])


@pytest.mark.parametrize("by", [[], ["atom"]])
def test_top_r_applies_small_limit_before_shuffle(spark, by):
    plan = frames.get_executed_plan(
        ranking.top_r(frames.vectors(spark, [MIXED_VALUES]), 2, by)
    )
    assert "TakeOrderedAndProject" in plan or "2, Partial" in plan


def test_computed_values_tie_despite_floating_point_error(spark):
    sums_df = frames.vector(spark, [0.3, 0.1 + 0.2, -1.0])
    assert ranking.top_r(sums_df, 1).first().idx == 1
    assert ranking.top_r(sums_df, 1, computed=True).first().idx == 0


def test_sparsify_preserves_length(spark):
    assert frames.values(ranking.sparsify(frames.vector(spark, MIXED_VALUES), 2)) == [
        3,
        0,
        5,
        0,
        0,
    ]


def test_init_atom_rejects_unknown_rng(spark):
    with pytest.raises(ValueError, match="rng"):
        init_atom(zero_vector(spark, 3), seed=1, rng="dice")
