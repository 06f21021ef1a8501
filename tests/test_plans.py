"""Correctness and task distribution of joins, ordering, selection and block aggregation."""

from functools import partial
from threading import Event
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from sparseatoms.learning.starts import attach_vectors
from sparseatoms.operators.lines import number_lines
from sparseatoms.plans import blocks, limits
from sparseatoms.plans.joins import SaltedFacts, lookup_join, many_to_many_join
from sparseatoms.plans.lineage import (
    checkpoint_folder,
    checkpoint_with_size,
    scratch_folder,
)
from sparseatoms.plans.ordering import rank_within, with_offsets
from sparseatoms.plans.parallel import run_with_max_concurrency, run_concurrently
from sparseatoms.plans.selection import SelectionRequest, select_largest
from sparseatoms.queries import matrices, text
from tests.support import frames
from tests.support.plans import MANY_PARTITIONS, NO_BROADCASTS

N_FACTS = 60_000
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(N_FACTS).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")


def max_partition_fraction(df) -> float:
    partition_ids = df.selectExpr("spark_partition_id() AS task").toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, skewed, how):
    configure(NO_BROADCASTS)
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS payload")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, configure, skewed):
    configure(NO_BROADCASTS)
    assert (
        max_partition_fraction(
            lookup_join(skewed, spark.range(1000).toDF("key"), ["key"])
        )
        < 0.25
    )


@pytest.mark.parametrize(("n_left", "n_right"), [(3, 20_000), (20_000, 3), (400, 400)])
def test_many_to_many_join_handles_skew_on_either_side(
    spark, configure, n_left, n_right
):
    configure(NO_BROADCASTS)
    left_df = spark.range(n_left).selectExpr("0 AS key", "id AS a")
    right_df = spark.range(-1, n_right).selectExpr("int(id < 0) AS key", "id AS b")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert joined_df.count() == joined_df.distinct().count() == n_left * n_right
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, skewed):
    configure(NO_BROADCASTS | {limits.BROADCAST_BYTES: 1_000})
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"space({n}) AS name") for n in (5, 500)
    )
    assert "SortMergeJoin" not in frames.get_executed_plan(
        lookup_join(skewed, small_df, ["key"])
    )
    assert "SortMergeJoin" in frames.get_executed_plan(
        lookup_join(skewed, large_df, ["key"])
    )


def test_prepartitioned_facts_avoid_extra_shuffle_and_sort(spark, configure, skewed):
    configure(NO_BROADCASTS)
    facts = SaltedFacts(skewed, ["key"]).keep_partitioned()
    plan = frames.get_executed_plan(facts.join(spark.range(10).toDF("key")))
    facts.release()
    between_join_and_cache = plan.split("SortMergeJoin")[1].split("InMemoryTableScan")[
        0
    ]
    assert (
        "Exchange" not in between_join_and_cache
        and "Sort" not in between_join_and_cache
    )


def test_nested_salted_joins_compute_shuffled_facts_once(spark, configure, skewed):
    configure(NO_BROADCASTS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    facts_df = skewed.mapInArrow(count_rows, skewed.schema).groupBy("id", "key").count()
    joined_df = lookup_join(facts_df, spark.range(1000).toDF("key"), ["key"])
    assert (
        lookup_join(joined_df, spark.range(N_FACTS), ["id"]).count()
        == n_read.value
        == N_FACTS
    )


def test_offsets_accumulate_across_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    shuffled_df = spark.range(500).repartition(5)
    result = with_offsets(shuffled_df, ["id"], place=None, total="id")
    assert sorted(result.frame.collect()) == [
        (k, k, k * (k - 1) // 2) for k in range(500)
    ]
    assert result.n_rows == 500


def test_rank_within_distributes_large_group_across_partitions(configure, skewed):
    configure(NO_COALESCING)
    ranked_df = rank_within(skewed, ["key"], ["id"])
    assert ranked_df.where(
        f"key = 0 AND (rank != id / 2 + 1 OR size != {N_FACTS / 2})"
    ).isEmpty()
    assert max_partition_fraction(ranked_df) < 0.25


def test_number_lines_distributes_large_file_across_partitions(spark, configure):
    configure(NO_COALESCING)
    lines_df = spark.range(N_FACTS).selectExpr(
        "'one' AS file_name", "id * 300 AS byte_offset", "id"
    )
    numbered_df = number_lines(lines_df)
    assert numbered_df.where("row_id = id").count() == N_FACTS
    assert max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("r", [1, 700, 4_999, 5_000])
def test_selection_is_exact_when_input_exceeds_collect_limit(
    spark, configure, monkeypatch, r
):
    configure({limits.SELECTION_VALUES: 3_000})
    rng = np.random.default_rng(r)
    ids = np.arange(5_000)
    tied_values = rng.integers(-1, 2, 5_000) / 1
    exact = {
        "distinct": rng.normal(size=5_000),
        "tied": tied_values,
        "nearly_tied": tied_values,
    }
    computed = exact | {"nearly_tied": tied_values + rng.normal(size=5_000) * 1e-15}
    vectors_df = spark.createDataFrame(pa.table({"idx": ids} | computed))
    original_to_arrow = type(vectors_df).toArrow
    collected_sizes = []

    def to_arrow_spy(df):
        collected_sizes.append(len(table := original_to_arrow(df)))
        return table

    monkeypatch.setattr(type(vectors_df), "toArrow", to_arrow_spy)
    selections = select_largest(vectors_df, [SelectionRequest(r, 1.0)] * 3, 5_000)
    for exact_values, computed_values, (cutoff, norm) in zip(
        exact.values(), computed.values(), selections
    ):
        expected = np.sort(np.argsort(-exact_values, kind="stable")[:r])
        assert np.array_equal(
            np.flatnonzero(cutoff.keeps(computed_values, ids)), expected
        )
        assert norm == pytest.approx(np.linalg.norm(exact_values[expected]))
    assert max(collected_sizes) <= 3_000


def test_multilevel_tree_aggregation_merges_partial_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_IN", 2)
    lines_df = spark.range(100, numPartitions=11).selectExpr(
        "id AS idx", "array(1D, id) AS vals"
    )
    dense_blocks = blocks.Blocks.of_dense(attach_vectors(lines_df, []), width=2)
    (sums,) = dense_blocks.aggregate(
        [np.zeros(2)], lambda block: [block.values.reshape(-1, 2).sum(0)]
    )
    assert sums.tolist() == [100, 4950]


def test_dense_slices_respect_cell_limit(monkeypatch):
    monkeypatch.setattr(blocks, "DENSE_CELLS", 6)
    sizes = np.array([1, 2, 1])
    positions = np.array([2, 0, 1, 0])
    block = blocks.Block(
        np.arange(3), sizes, positions, np.arange(1.0, 5), np.zeros((3, 0))
    )
    slices = [dense.tolist() for _, dense in block.dense_slices(3)]
    assert slices == [[[0, 0, 1], [2, 3, 0]], [[4, 0, 0]]]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_tables):
    plan = frames.get_executed_plan(matrices.row_and_column_norms(spark, sample_tables))
    assert "ReadSchema: struct<row_id:bigint,col_id:bigint,value:double>" in plan
    assert "PushedFilters: [IsNotNull(value), GreaterThanOrEqual(value" in plan


def test_each_line_is_parsed_once(spark, sample_tables):
    assert (
        frames.get_executed_plan(text.whiten_rows(spark, sample_tables)).count("split(")
        == 1
    )


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first, second = (scratch_folder(spark, "label") for _ in range(2))
    assert first != second and first.startswith(checkpoint_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="all executors share"):
        checkpoint_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_checkpoint_with_size_handles_empty_dataframe(spark):
    assert checkpoint_with_size(spark.range(9).where("id > 9").distinct())[1:] == (0, 0)


def test_action_error_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_slow_action_does_not_block_other_actions(spark):
    last_action_done, wait_results = Event(), []
    fast_actions = [partial(abs, 0)] * 9
    run_with_max_concurrency(
        spark,
        [
            lambda: wait_results.append(last_action_done.wait(30)),
            *fast_actions,
            last_action_done.set,
        ],
        2,
    )
    assert wait_results == [True]
