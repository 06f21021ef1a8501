from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from sparseatoms.functions.arrays import standardize
from sparseatoms.functions.draws import LcgJump
from sparseatoms.functions.numbers import is_finite, top_k_count
from sparseatoms.functions.text import format_six_decimals
from sparseatoms.operators.generate import (
    java_random_vector,
    random_vector,
    with_java_draws,
)
from sparseatoms.operators.lines import parse_rows
from sparseatoms.plans.arrow import report_table
from tests.support import frames, model
from tests.support.dense_tables import numbers_of

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)
exact_halves = st.integers(-9999, 9999).map(lambda k: k / 128)


def evaluate(spark, expression, inputs, input_type="double"):
    df = report_table(spark, [(x,) for x in inputs], f"input {input_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_is_finite_rejects_null_nan_and_infinity(spark):
    inputs = [0.0, -1.7976931348623157e308, 5e-324, None, np.nan, np.inf, -np.inf]
    assert evaluate(spark, is_finite("input"), inputs) == [True] * 3 + [False] * 4


def test_top_k_count_rounds_half_to_even_and_is_at_least_one(spark):
    lengths = [1, 4, 12, 20, 28]
    assert evaluate(spark, top_k_count("input", 1 / 8), lengths, "bigint") == [
        1,
        1,
        2,
        2,
        4,
    ]


@few_examples
@given(st.lists(st.text("0123456789.eE+- \t\r\v\x1cdfxpnaI,", max_size=8), min_size=60))
def test_parse_rows_matches_reference_parser(spark, lines):
    parsed_df = parse_rows(
        report_table(spark, [(line,) for line in lines], "line string")
    )
    assert [row.vals for row in parsed_df.collect()] == list(map(numbers_of, lines))


@few_examples
@given(st.lists(st.floats(-1e9, 1e9) | exact_halves, min_size=40))
def test_format_six_decimals_matches_printf(spark, numbers):
    assert evaluate(spark, format_six_decimals("input"), numbers) == [
        f"{x:.6f}" for x in numbers
    ]


def test_standardize_centers_and_scales_to_unit_norm(spark):
    inputs = [
        [4, 3, 2, 1, 0],
        [1e15 + 4, 1e15 + 3, 1e15 + 2, 1e15 + 1, 1e15],
        [0.1] * 3,
        [],
        None,
    ]
    unshifted, shifted, *edge_cases = evaluate(
        spark, standardize("input"), inputs, "array<double>"
    )
    assert unshifted == shifted == pytest.approx(np.array([2, 1, 0, -1, -2]) / 10**0.5)
    assert edge_cases == [[None] * 3, [], None]


def test_hashed_draws_do_not_depend_on_partitioning(spark):
    for n_partitions in (1, 7):
        index_df = spark.range(-20, 20, numPartitions=n_partitions).toDF("idx")
        actual = frames.values(random_vector(index_df, seed=42, atom=3))
        assert actual == model.hashed_draws(42, 3, range(-20, 20)).tolist()


@pytest.mark.parametrize("seed", [42, 0, -5, 2**63 - 1])
def test_java_draws_match_java_util_random(spark, seed):
    generator = spark._jvm.java.util.Random(seed)
    expected = [generator.nextDouble() for _ in range(400)]
    assert (
        frames.values(java_random_vector(spark, 300, seed, offset=100))
        == expected[100:]
    )
    assert list(islice(model.java_doubles(seed), 400)) == expected


def test_java_draws_jump_ahead_to_large_indices(spark):
    indices = [2**bits + 12_345 for bits in (17, 26, 35, 44, 46)]
    index_df = report_table(spark, zip(indices), "place bigint")
    jumped_df = with_java_draws(index_df, 42, "place", 2**47, [0])
    offset_df = with_java_draws(spark.range(1), 42, "id", 1, indices)
    assert [row.draws[0] for row in jumped_df.collect()] == offset_df.first().draws
    assert LcgJump.of(2**48) == LcgJump.of(0) == (1, 0)


@pytest.mark.parametrize("length", [127, 128, 129])
def test_java_draws_accept_last_index_and_reject_out_of_range(spark, length):
    expected = list(islice(model.java_doubles(7), length))
    assert frames.values(java_random_vector(spark, length, 7)) == expected
    with pytest.raises(SparkRuntimeException, match="must be from 0"):
        with_java_draws(spark.range(length + 1), 7, "id", length, [0]).collect()


def test_filter_on_java_draws_keeps_plan_size_bounded(spark):
    plan = frames.get_executed_plan(
        java_random_vector(spark, 10, 42).where("value > 0.5")
    )
    assert plan.count("shiftleft") < 50
