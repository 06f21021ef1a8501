"""Size limits for data that is broadcast, collected or processed by a single task.

Each limit is a Spark config setting. It selects an execution plan and does not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.sparseatoms.broadcastBytes", 24 << 20)

# Maximum number of model parameters sent to every task. Larger models stay in DataFrames.
MODEL_VALUES = Limit("spark.sparseatoms.modelValues", 4_000_000)

# Maximum columns for summarizing a matrix's rows with one QR factorization. Wider ones are scanned.
SUMMARY_WIDTH = Limit("spark.sparseatoms.summaryWidth", 256)

# Column-to-row ratio above which a matrix is stored by column, to keep its codes distributed.
WIDE_RATIO = Limit("spark.sparseatoms.wideRatio", 32)

# Maximum matrix columns whose scores are collected at each step. Above this, they stay distributed.
FETCHED_COLUMNS = Limit("spark.sparseatoms.fetchedColumns", 1 << 16)

# Maximum scores collected for a selection across all running fits. Larger sets are pruned first.
SELECTION_VALUES = Limit("spark.sparseatoms.selectionValues", 262_144)

# Maximum vectors attached to a matrix at a time. Larger sets are processed in pages of this size.
PAGE_VECTORS = Limit("spark.sparseatoms.pageVectors", 64)

# Maximum matrix cells for a single-task fit (about 300 MB). Larger fits are distributed.
TASK_VALUES = Limit("spark.sparseatoms.taskValues", 4_000_000)

# Maximum records that one profiling task aggregates into cells. Larger inputs use more tasks.
GROUPED_RECORDS = Limit("spark.sparseatoms.groupedRecords", 1_000_000)

# Maximum vectors per family named in the plan and processed together. Larger families use a join.
LITERAL_NAMES = Limit("spark.sparseatoms.literalNames", 32)

# Maximum values inlined in a query plan as one literal. Larger arrays are joined as a table.
LITERAL_VALUES = Limit("spark.sparseatoms.literalValues", 1 << 16)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fetch_at_most(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `frame` as an Arrow table, or return None if it has more than `max_rows` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None
