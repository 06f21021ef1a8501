"""Parquet tables with exactly-once batch writes, deduplicated by batch ID.

A writer cleans up only the obsolete files that it created. It always retains the previous version's
files for readers that have already opened them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import StructType

from sparseatoms.plans.limits import BROADCAST_BYTES
from sparseatoms.plans.lineage import checkpoint_with_size
from sparseatoms.sources.folders import Folder, VersionStore
from sparseatoms.sources.tables import write_partitioned

BatchId = int | str


class AppendOnlyTable:
    """An append-only table with one `batch=<id>` partition per batch, readable as plain Parquet."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)

    def append(self, batch_id: BatchId, rows: DataFrame) -> None:
        """Append the rows unless this batch has already been committed."""
        partition_name = f"batch={quote(str(batch_id), safe='')}"
        if not self._folder.has(partition_name):
            with self._folder.publishing(partition_name) as staging_path:
                rows.select(self.schema.names).write.parquet(staging_path)

    def read(self) -> DataFrame:
        if not self._folder.has(""):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self._folder.path).drop("batch")
        )


class OverwriteTable:
    """A table whose data and metadata are overwritten by each batch. Batch IDs must increase."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._versions = VersionStore(spark, path)

    def notes(self) -> dict[str, Any]:
        """Return the latest batch's metadata, including `batch_id`, or `{}` if there is none."""
        latest = self._versions.latest()
        return latest.notes if latest else {}

    def replace(self, batch_id: int, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with the rows unless this or a later batch has been applied."""
        latest = self._versions.latest()
        if latest and latest.notes["batch_id"] >= batch_id:
            return
        with self._versions.adding() as version:
            rows.select(self.schema.names).write.parquet(version.path)
            version.notes.update(metadata, batch_id=batch_id)
        self._versions.folder.remove_created(
            except_for={version.name, (latest or version).name}
        )

    def read(self) -> DataFrame:
        latest = self._versions.latest()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(latest.path)


@dataclass(frozen=True)
class _UpsertState:
    """An upsert table's part folders with their sizes (base first) and its applied batch IDs.

    Sequential IDs below `n_numbered` have been applied, which is all that streaming needs to track.
    Any other applied IDs are listed in `others`.
    """

    parts: dict[str, int]
    n_numbered: int
    others: list[BatchId]

    def includes(self, batch_id: BatchId) -> bool:
        in_applied_range = isinstance(batch_id, int) and 0 <= batch_id < self.n_numbered
        return in_applied_range or batch_id in self.others

    def after(self, batch_id: BatchId, parts: dict[str, int]) -> _UpsertState:
        if batch_id == self.n_numbered:
            return _UpsertState(parts, self.n_numbered + 1, self.others)
        return _UpsertState(parts, self.n_numbered, [*self.others, batch_id])


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    `merge` maps each value column to the aggregate that combines stored and new values, such as sum
    or max; all other columns form the key. Each batch is written as a new part, and a part is
    compacted only once the newer parts total at least half its size. This keeps the part count low
    and write amplification logarithmic. Commits are atomic.

    Reads that filter on the `partition_by` key columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Mapping[str, Callable[[str], Column]],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._merge = merge
        self._partition_by = partition_by
        self._keys = [name for name in self.schema.names if name not in merge]
        self._versions = VersionStore(spark, path)

    def upsert(self, batch_id: BatchId, rows: DataFrame) -> bool:
        """Insert new keys and update existing ones. Return False for an already applied batch."""
        state = self._state()
        if state.includes(batch_id):
            return False
        to_compact = self._due_for_merging(state.parts)
        retained = {
            name: size for name, size in state.parts.items() if name not in to_compact
        }
        rows = self._merged(
            reduce(
                DataFrame.union, map(self._scan, to_compact), rows[self.schema.names]
            )
        )
        folder = self._versions.folder
        with self._versions.adding() as version:
            write_partitioned(rows, version.path, self._partition_by)
            parts = {**retained, version.name: folder.size_of(version.name)}
            version.notes.update(asdict(state.after(batch_id, parts)))
        folder.remove_created(except_for={*state.parts, *parts})
        return True

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the rows whose keys satisfy the condition.

        If the delta keys are small enough to broadcast, only the matching base rows are shuffled.
        """
        parts = [self._scan(part).where(condition) for part in self._state().parts]
        if len(parts) < 2:
            return parts[0] if parts else self.spark.createDataFrame([], self.schema)
        base = parts[0]
        deltas = reduce(DataFrame.union, parts[1:])
        join_key = struct(*self._keys)
        changed_keys = checkpoint_with_size(
            deltas.select(join_key.alias("changed")).distinct()
        )
        if changed_keys.n_bytes > BROADCAST_BYTES.of(self.spark):
            return self._merged(base.union(deltas))
        unmatched, matched = (
            base.join(
                broadcast(changed_keys.frame), join_key == col("changed"), join_type
            )
            for join_type in ("left_anti", "left_semi")
        )
        return unmatched.union(self._merged(matched.union(deltas)))

    def _state(self) -> _UpsertState:
        latest = self._versions.latest()
        return _UpsertState(**latest.notes) if latest else _UpsertState({}, 0, [])

    @staticmethod
    def _due_for_merging(parts: Mapping[str, int]) -> list[str]:
        sizes = list(parts.values())
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return list(parts)[next(eligible_indices, len(sizes)) :]

    def _scan(self, part: str) -> DataFrame:
        path = self._versions.folder.path_of(part)
        return (
            self.spark.read.schema(self.schema).parquet(path).select(self.schema.names)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._merge.items()
        ]
        return rows.groupBy(self._keys).agg(*agg_exprs).select(self.schema.names)
