"""Headerless CSV I/O for cells and vectors. Doubles are written losslessly, at full precision."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    raise_error,
    split,
    struct,
    when,
)

VECTOR_SCHEMA = "idx bigint, value double"

# A value is either a decimal number or a failed reading (empty, NaN or infinite).
CELL_RECORD_PATTERN = (
    r"\A(?:\s*[-+]?[0-9]+\s*,){2}\s*(?:[-+.0-9eE]*|NaN|-?Infinity)\s*\z"
)


def read_cells_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `row,col,value` records, and fail on one that is malformed. Blank lines are skipped."""
    line = col("value")
    parse_error = raise_error(concat(lit("malformed cell record: "), line))
    fields = when(line.rlike(CELL_RECORD_PATTERN), split(line, ",")).otherwise(
        parse_error
    )

    def parse_field(index: int, data_type: str) -> Column:
        text = col("fields")[index]
        return coalesce(text.try_cast(data_type), when(text.rlike(r"\S"), parse_error))

    lines = spark.read.text(path).where(line.rlike(r"\S"))
    split_lines = lines.withColumn("fields", explode(array(fields)))
    cell = struct(
        parse_field(0, "bigint"), parse_field(1, "bigint"), parse_field(2, "double")
    )
    # Generators (explode, inline) ensure each field is validated once, even with column pruning.
    return split_lines.select(inline(array(cell))).toDF("row_id", "col_id", "value")


def write_cells_csv(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `row,col,value` records, by default in place of an earlier export."""
    cells.select("row_id", "col_id", "value").write.csv(path, mode=mode)


def read_vector_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one vector's `index,value` records, failing on malformed records."""
    return spark.read.csv(path, schema=VECTOR_SCHEMA, mode="FAILFAST")


def read_numbered_csv(spark: SparkSession, path: str, n_atoms: int) -> DataFrame:
    """Read the vectors `PATH.0`, `PATH.1` and so on, using the numeric suffix as `atom`."""
    vectors = (
        read_vector_csv(spark, f"{path}.{atom}").selectExpr(
            f"{atom} AS atom", "idx", "value"
        )
        for atom in range(n_atoms)
    )
    return reduce(DataFrame.union, vectors)


def write_vector_csv(vector: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one vector's `index,value` records, overwriting existing output by default."""
    vector.select("idx", "value").write.csv(path, mode=mode)


def read_atoms_csv(
    spark: SparkSession, path: str, key_schema: str = "atom int"
) -> DataFrame:
    """Read all vectors written to `path` by `write_atoms_csv`, including the partition columns."""
    return spark.read.csv(
        path, schema=f"{VECTOR_SCHEMA}, {key_schema}", mode="FAILFAST"
    )


def write_atoms_csv(
    vectors: DataFrame,
    path: str,
    by: Sequence[str] = ("atom",),
    mode: str = "overwrite",
) -> None:
    """Write each vector as `index,value` records to its own partition, such as `atom=3`.

    Uses dynamic partition overwrite, so only the vectors being written are replaced.
    """
    writer = vectors.select(*by, "idx", "value").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*by).csv(path, mode=mode)
