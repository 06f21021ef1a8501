"""Row numbers, running totals and ranks for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sparseatoms.functions.arrays import array_literal
from sparseatoms.plans.joins import with_group_totals
from sparseatoms.plans.lineage import (
    SizedFrame,
    checkpoint_with_metrics,
    total_bytes_sql,
)

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
ROW_BITS = 33


def with_offsets(
    frame: DataFrame, order: Sequence[Column | str], **weights: str | None
) -> SizedFrame:
    """Add a column per integer weight, holding its exclusive prefix sum in `order`.

    A weight of None counts rows. Rows are range-partitioned and checkpointed; only partition totals
    are collected, to compute each partition's starting offset. `order` must have no ties.
    """
    partition_sql = f"shiftright(_serial, {ROW_BITS})"
    ordered, metrics = checkpoint_with_metrics(
        frame.orderBy(*order).selectExpr(
            "*", "monotonically_increasing_id() AS _serial"
        ),
        n_rows="count(*)",
        n_bytes=f"{total_bytes_sql(frame)} + {8 * len(weights)} * count(*)",
        n_parts=f"coalesce(max({partition_sql}), 0) + 1",
    )
    offsets = {
        name: (
            f"_serial % {1 << ROW_BITS}"
            if weight is None
            else f"sum({weight}) OVER (PARTITION BY {partition_sql} ORDER BY _serial) - {weight}"
        )
        for name, weight in weights.items()
    }
    if metrics["n_parts"] > 1:
        sum_exprs = (expr(f"sum({weight or 1})") for weight in weights.values())
        partition_sums = np.array(
            ordered.groupBy(expr(partition_sql)).agg(*sum_exprs).collect()
        )
        totals = np.zeros((metrics["n_parts"], len(weights)), np.int64)
        totals[partition_sums[:, 0]] = partition_sums[:, 1:]
        for name, starts in zip(
            weights, (totals.cumsum(axis=0) - totals).T, strict=True
        ):
            offsets[
                name
            ] += f" + {array_literal(starts.tolist(), 'bigint')}[{partition_sql}]"
    offset_exprs = (f"{offset} AS {name}" for name, offset in offsets.items())
    numbered = ordered.selectExpr(*frame.columns, *offset_exprs)
    return SizedFrame(numbered, metrics["n_rows"], metrics["n_bytes"])


def key_positions(frame: DataFrame, key: str, index_col: str) -> SizedFrame:
    """Return the distinct values of `key`, numbered from 0 in ascending order in `index_col`."""
    return with_offsets(frame.select(key).distinct(), [key], **{index_col: None})


def rank_within(
    frame: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group, and the group's `size`.

    Large groups can span multiple partitions.
    """
    numbered = with_offsets(frame, [*by, *order], _place=None).frame
    numbered = with_group_totals(numbered, by, _first="min(_place)", size="count(*)")
    return numbered.selectExpr(*frame.columns, "_place - _first + 1 AS rank", "size")
