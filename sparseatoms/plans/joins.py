"""Equi-joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import IntegralType

from sparseatoms.plans.limits import BROADCAST_BYTES, shuffle_partitions
from sparseatoms.plans.lineage import (
    SizedFrame,
    checkpoint_with_size,
    checkpoint_with_metrics,
    checkpoint_if_shuffled,
)

# Fraction of rows sampled to detect hot keys. It does not affect join results.
HOT_KEY_SAMPLE_FRACTION = 0.02

# Hot keys are split into slices this many times smaller than a partition, so they hash evenly.
SLICES_PER_PARTITION = 8


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup is measured first, and broadcast only if it is within `BROADCAST_BYTES`.
    `how` is "inner", "left", "left_semi" or "left_anti".
    """
    lookup, can_broadcast = _measure_for_broadcast(lookup)
    if can_broadcast:
        return facts.join(broadcast(lookup), list(on), how)
    return SaltedFacts(facts, on).join(lookup, how)


def unskewed_lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, unsalted, for facts without hot keys (e.g. on a primary key)."""
    lookup, can_broadcast = _measure_for_broadcast(lookup)
    return facts.join(broadcast(lookup) if can_broadcast else lookup, list(on), how)


def many_to_many_join(
    left: DataFrame, right: DataFrame | SizedFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join like `lookup_join`, but allow hot keys on either side."""
    right, can_broadcast = _measure_for_broadcast(right)
    if can_broadcast:
        return left.join(broadcast(right), list(on))
    left = checkpoint_if_shuffled(left)
    right = checkpoint_if_shuffled(right)
    hot_left = HotKeys(left, on, "_left_salt")
    hot_right = HotKeys(right, on, "_right_salt")
    salt_cols = [hot_left.salt, hot_right.salt]
    left = _repartition_by_keys(
        hot_right.copy(hot_left.spread(left)), [*on, *salt_cols]
    )
    right = hot_left.copy(hot_right.spread(right))
    return left.join(right.hint("merge"), [*on, *salt_cols]).drop(*salt_cols)


def with_group_totals(
    frame: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates as columns on every row.

    Unlike a window function, this never moves a whole group into one task. It reads `frame` twice.
    """
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    totals = frame.groupBy(*by).agg(*agg_exprs)
    if by:
        return lookup_join(frame, totals, by)
    totals_row = totals.first()
    return frame.withColumns(
        {
            field.name: lit(totals_row[field.name]).cast(field.dataType)
            for field in totals.schema
        }
    )


class HotKeys:
    """The join keys whose rows exceed one slice of a table, and the number of salts each needs.

    There is at most one hot key per slice, so they can be broadcast regardless of table size.
    """

    def __init__(self, frame: DataFrame, on: Sequence[str], salt_col: str):
        self.salt, self._keys = salt_col, list(on)
        counts, metrics = checkpoint_with_metrics(
            frame.select(*on)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*on)
            .count(),
            total="coalesce(sum(count), 0)",
        )
        n_slices = SLICES_PER_PARTITION * shuffle_partitions(frame.sparkSession)
        n_salts_sql = f"ceil(count / {max(metrics['total'] / n_slices, 1)}D)"
        hot_keys = counts.where(f"{n_salts_sql} > 1").selectExpr(
            *on, f"{n_salts_sql} AS _n_salts"
        )
        self._hot = broadcast(hot_keys)

    def spread(self, frame: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a hash of the input partition ID and the integer columns, so duplicate rows are
        also distributed and task retries produce the same salts.
        """
        int_cols = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, IntegralType)
        ]
        hash_sql = f"xxhash64({', '.join(['spark_partition_id()', *int_cols])})"
        return self._salted(frame, f"pmod({hash_sql}, _n_salts)")

    def copy(self, frame: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        return self._salted(frame, "explode(sequence(0, _n_salts - 1))")

    def _salted(self, frame: DataFrame, salt_sql: str) -> DataFrame:
        # Wrap the keys in a generator to hide them from the optimizer. Otherwise Spark would
        # constant-fold a literal key out of the join and shuffle again.
        non_key_cols = (name for name in frame.columns if name not in self._keys)
        keyed = frame.selectExpr(
            f"inline(array(struct({', '.join(self._keys)})))", *non_key_cols
        )
        with_salt_counts = keyed.join(self._hot, self._keys, "left").fillna(
            {"_n_salts": 1}
        )
        return with_salt_counts.selectExpr(*frame.columns, f"{salt_sql} AS {self.salt}")


class SaltedFacts:
    """The fact side of shuffle joins, with each hot key salted in proportion to its row count."""

    def __init__(self, facts: DataFrame, on: Sequence[str]):
        facts = checkpoint_if_shuffled(facts)
        self._hot = HotKeys(facts, on, "_salt")
        self._keys = [*on, self._hot.salt]
        self._facts = _repartition_by_keys(self._hot.spread(facts), self._keys)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        # Without the hint, Spark might broadcast a small fact table and join a hot key in one task.
        replicated = self._hot.copy(lookup).hint("merge")
        return self._facts.join(replicated, self._keys, how).drop(self._hot.salt)

    def keep_partitioned(self) -> SaltedFacts:
        """Sort and cache the partitioned facts, so each join shuffles only its lookup table."""
        self._facts = self._facts.sortWithinPartitions(self._keys).persist()
        return self

    def release(self) -> None:
        self._facts.unpersist()


def _measure_for_broadcast(lookup: DataFrame | SizedFrame) -> tuple[DataFrame, bool]:
    frame, _, n_bytes = (
        checkpoint_with_size(lookup) if isinstance(lookup, DataFrame) else lookup
    )
    return frame, n_bytes <= BROADCAST_BYTES.of(frame.sparkSession)


def _repartition_by_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    return frame.repartition(shuffle_partitions(frame.sparkSession), *keys)
