"""Generate vector indices, zero vectors and random vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from sparseatoms.functions import draws
from sparseatoms.functions.arrays import double_array
from sparseatoms.plans.limits import LITERAL_NAMES, fetch_at_most, shuffle_partitions

# Maximum positions exploded from one row. Longer vectors are chunked and repartitioned first.
POSITIONS_PER_ROW = 4_096

# Period of `java.util.Random`, measured in doubles.
JAVA_RANDOM_PERIOD = 1 << 47


class LiteralVectorKeys(NamedTuple):
    """A small set of vector keys as a literal array of structs, with the key count."""

    listed: Column
    size: int


def zero_vector(spark: SparkSession, length: int) -> DataFrame:
    """Return a vector of `length` zeros, indexed from 0."""
    return spark.range(length).selectExpr("id AS idx", "0D AS value")


def random_vector(index: DataFrame, seed: int, atom: int | str = 0) -> DataFrame:
    """Add a uniform random `value` to `index` that depends only on `seed`, `atom` and `idx`.

    `atom` is an integer or a column name.
    """
    return index.withColumn("value", expr(draws.hash_uniform(seed, atom, "idx")))


def java_random_vector(
    spark: SparkSession, length: int, seed: int, offset: int = 0
) -> DataFrame:
    """Return `length` doubles from `java.util.Random(seed)`, skipping the first `offset`."""
    draws_df = with_java_draws(spark.range(length), seed, "id", length, [offset])
    return draws_df.selectExpr("id AS idx", "draws[0] AS value")


def with_java_draws(
    df: DataFrame, seed: int, pos_col: str, n_positions: int, offsets: Sequence[int]
) -> DataFrame:
    """Add a `draws` array of `java.util.Random(seed)` doubles, one at each `offset + pos_col`.

    The generator is sequential, but each row jumps ahead to its position (0 to `n_positions` - 1)
    with one multiplication per byte of the position.
    """
    range_error = f"raise_error('{pos_col} must be from 0 to {n_positions - 1}')"
    seed_state = f"if({pos_col} BETWEEN 0 AND {n_positions - 1}, {draws.java_seed_state(seed)}, {range_error})"
    state_df = df.selectExpr("*", f"{seed_state} AS _state")
    for byte in range(
        math.ceil((2 * min(n_positions, JAVA_RANDOM_PERIOD - 1)).bit_length() / 8)
    ):
        # The explode stops predicate pushdown from inlining all jumps into one huge expression.
        state = draws.java_advance_by_byte(
            "_state", f"2L * ({pos_col} % {JAVA_RANDOM_PERIOD})", byte
        )
        state_df = state_df.selectExpr(
            *df.columns, f"explode(array({state})) AS _state"
        )
    doubles = (
        draws.java_double(
            *(draws.java_advance("_state", 2 * offset + step) for step in (1, 2))
        )
        for offset in offsets
    )
    return state_df.selectExpr(*df.columns, f"{double_array(doubles)} AS draws")


def explode_declared_positions(headers: DataFrame, length: str = "length") -> DataFrame:
    """Explode each header into one row per `idx` in [0, length), dropping the length column.

    Long vectors are split into chunks that are exploded by different tasks.
    """
    passthrough_cols = [name for name in headers.columns if name != length]
    chunk_indices = (
        f"sequence(_start, least(_start + {POSITIONS_PER_ROW}, {length}) - 1)"
    )
    return (
        headers.where(f"{length} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {length} - 1, {POSITIONS_PER_ROW})) AS _start"
        )
        .repartition(
            shuffle_partitions(headers.sparkSession), *passthrough_cols, "_start"
        )
        .selectExpr(*passthrough_cols, f"explode({chunk_indices}) AS idx")
    )


def collect_literal_keys(
    vectors: DataFrame, by: Sequence[str]
) -> LiteralVectorKeys | None:
    """Collect the distinct `by` keys, or return None if there are more than `LITERAL_NAMES`."""
    keys = vectors.select(*by).distinct()
    json_keys = keys.selectExpr("to_json(struct(*))")
    collected = fetch_at_most(json_keys, LITERAL_NAMES.of(vectors.sparkSession))
    if collected is None:
        return None
    json_literal = lit(f"[{','.join(collected.column(0).to_pylist())}]")
    schema = f"array<struct<{keys.schema.toNullable().toDDL()}>>"
    return LiteralVectorKeys(from_json(json_literal, schema), collected.num_rows)


def expand_shared_index(
    index: DataFrame, vectors: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Cross join the distinct `by` keys of `vectors` with the `idx` values of `index`.

    With many vectors, the join is sharded so that neither side has to be small.
    """
    if not by:
        return index.select("idx")
    if literal_keys := collect_literal_keys(vectors, by):
        return index.select(inline(literal_keys.listed), "idx")
    n_shards = shuffle_partitions(index.sparkSession)
    shards = index.selectExpr("idx", f"pmod(hash(idx), {n_shards}) AS _shard")
    all_shards = f"explode(sequence(0, {n_shards - 1})) AS _shard"
    replicated_keys = vectors.select(*by).distinct().selectExpr(*by, all_shards)
    return replicated_keys.join(
        shards.repartition(n_shards, "_shard"), "_shard"
    ).select(*by, "idx")
