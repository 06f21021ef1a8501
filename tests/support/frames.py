"""Convert between small DataFrames and NumPy arrays."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparseatoms.plans.arrow import report_table


def vector(
    spark: SparkSession, values: Iterable[float] | dict[int, float]
) -> DataFrame:
    entries = values.items() if isinstance(values, dict) else enumerate(values)
    return report_table(spark, entries, "idx bigint, value double")


def vectors(spark: SparkSession, rows: Iterable[Iterable[float]]) -> DataFrame:
    entries = [
        (atom, idx, value)
        for (atom, idx), value in np.ndenumerate(np.array(rows, float))
    ]
    return report_table(spark, entries, "atom int, idx bigint, value double")


def records(spark: SparkSession, triples: Iterable[tuple]) -> DataFrame:
    return report_table(spark, triples, "row_id bigint, col_id bigint, value double")


def cells(spark: SparkSession, matrix: Iterable[Iterable[float]]) -> DataFrame:
    return records(
        spark, [(*idx, value) for idx, value in np.ndenumerate(np.array(matrix, float))]
    )


def rows(spark: SparkSession, matrix: Iterable[Iterable[float]]) -> DataFrame:
    return report_table(spark, enumerate(matrix), "row_id bigint, vals array<double>")


def values(df: DataFrame) -> list[float]:
    """Collect the values of a single vector, ordered by index."""
    return [row.value for row in sorted(df.collect(), key=lambda row: row.idx)]


def as_matrix(df: DataFrame, row: str = "atom", column: str = "idx") -> np.ndarray:
    return df.toPandas().pivot(index=row, columns=column, values="value").to_numpy()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
