"""Tables with one record of arrays per partition, and message passing between them.

Tables co-partitioned by `partition_and_sort_parts` join locally, so only messages are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from sparseatoms.plans.arrow import Batches, map_batches
from sparseatoms.plans.blocks import PACKED_SCHEMA, Arrays, pack_arrays, unpack_arrays

PART_SCHEMA = f"{PACKED_SCHEMA}, part int"

# Maps `part` to the partition ID, and each table name to its arrays or messages sorted by sender.
Part = dict[str, Any]


def pack_part(part_id: int, arrays: Arrays) -> pa.RecordBatch:
    return pack_arrays(arrays).append_column("part", pa.array([part_id], pa.int32()))


def pack_message(sender: int, recipient: int, arrays: Arrays) -> pa.RecordBatch:
    return pack_part(recipient, [np.array(sender), *arrays])


def partition_and_sort_parts(parts: DataFrame, n_parts: int) -> DataFrame:
    """Repartition and sort by `part` for the sort-merge join in `side_by_side`."""
    partitioned = parts.select("part", "arrays").repartitionById(n_parts, "part")
    return partitioned.sortWithinPartitions("part")


def group_messages_by_part(messages: DataFrame, n_parts: int) -> DataFrame:
    """Group messages into one record per destination partition."""
    by_part = messages.repartitionById(n_parts, "part").groupBy("part")
    return by_part.agg(collect_list("arrays").alias("arrays"))


def side_by_side(**tables: DataFrame) -> DataFrame:
    """Inner join the tables on `part`, renaming each `arrays` column after its table."""
    renamed = (
        table.withColumnRenamed("arrays", name) for name, table in tables.items()
    )
    return reduce(lambda left, right: left.join(right.hint("merge"), "part"), renamed)


def read_parts(batches: Batches) -> Iterator[Part]:
    for batch in batches:
        for i in range(len(batch)):
            yield {
                name: _decode_field(batch[name].slice(i, 1))
                for name in batch.schema.names
            }


def map_parts(
    parts: DataFrame,
    map_fn: Callable[[Part], Iterable[pa.RecordBatch]],
    schema: str = PART_SCHEMA,
) -> DataFrame:
    """Apply `map_fn` to each part and return the resulting rows as a DataFrame."""

    def transform_partition(batches: Batches) -> Batches:
        for part in read_parts(batches):
            yield from map_fn(part)

    return map_batches(parts, transform_partition, schema)


def _decode_field(field: pa.Array) -> int | Arrays | list[Arrays]:
    if pa.types.is_integer(field.type):
        return field[0].as_py()
    if not pa.types.is_list(field.type):
        return next(unpack_arrays(pa.record_batch({"arrays": field})))
    messages = unpack_arrays(pa.record_batch({"arrays": field.flatten()}))
    return [
        arrays for _, *arrays in sorted(messages, key=lambda message: int(message[0]))
    ]
