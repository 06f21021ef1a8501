"""Read and validate text matrices with one row of whitespace-separated numbers per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sparseatoms.operators.lines import (
    LINE_KEYS,
    infer_shapes,
    number_lines,
    parse_rows,
)
from sparseatoms.plans.lineage import checkpoint_frame, checkpoint_with_metrics
from sparseatoms.sources.text import TextSource, read_indexed_lines, read_lines

QUARANTINE_COLUMNS = (
    "row_id",
    *LINE_KEYS,
    "reason",
    "n_tokens",
    "bad_position",
    "line",
)


class InvalidMatrixError(ValueError):
    """The input is not a valid matrix or does not match its declared shape."""


@dataclass(frozen=True)
class TextMatrix:
    """Numbered, parsed lines. Invalid lines are excluded from `rows` but consume a `row_id`."""

    lines: DataFrame
    n_lines: int
    n_rows: int
    n_cols: int

    @property
    def rows(self) -> DataFrame:
        return self.lines.where("reason IS NULL").select("row_id", "vals")

    @property
    def invalid_lines(self) -> DataFrame:
        return self.lines.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)

    def write_quarantine(self, path: str) -> None:
        """Write the invalid lines to a Parquet table, overwriting any previous output."""
        self.invalid_lines.write.parquet(path, mode="overwrite")


def read_text_matrix(
    spark: SparkSession,
    source: TextSource,
    n_rows: int | None = None,
    n_cols: int | None = None,
    strict: bool = False,
) -> TextMatrix:
    """Number and parse the lines once, and validate them against any declared dimensions.

    `n_rows` may count all lines or only the valid ones. `n_cols` defaults to the most common row
    width. With `strict`, any invalid line raises an error.
    """
    lines = read_indexed_lines(spark, source)
    n_cols = n_cols or _infer_column_count(lines)
    parsed, metrics = checkpoint_with_metrics(
        _nullify_valid_line_text(parse_rows(lines, n_cols)),
        n_lines="count(*)",
        n_rows="count(vals)",
        n_ragged="count_if(reason = 'ragged')",
    )
    matrix = TextMatrix(parsed, metrics["n_lines"], metrics["n_rows"], n_cols)
    if metrics["n_ragged"] and not matrix.n_rows:
        raise InvalidMatrixError(
            f"{n_cols} columns are declared, but no line has that many"
        )
    if n_rows not in (None, matrix.n_lines, matrix.n_rows):
        raise InvalidMatrixError(
            f"{n_rows} rows are declared, but there are {matrix.n_lines} lines,"
            f" of which {matrix.n_rows} are valid"
        )
    if strict and matrix.n_rows < matrix.n_lines:
        _raise_on_invalid_line(matrix.invalid_lines)
    return matrix


def check_text_matrix(
    spark: SparkSession,
    source: TextSource,
    quarantine_dir: str,
    n_cols: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the quarantine table with the invalid lines and return them.

    With `strict`, raise after writing if any line is invalid. Lines are parsed during the scan,
    so valid lines contribute only their offsets to the shuffle.
    """
    lines = read_lines(spark, source)
    parsed = parse_rows(lines, n_cols or _infer_column_count(lines.distinct())).drop(
        "vals"
    )
    numbered = number_lines(_nullify_valid_line_text(parsed), offsets=lines)
    invalid = checkpoint_frame(
        numbered.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
    )
    invalid.write.parquet(quarantine_dir, mode="overwrite")
    if strict:
        _raise_on_invalid_line(invalid)
    return invalid


def _nullify_valid_line_text(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def _infer_column_count(lines: DataFrame) -> int:
    n_cols = infer_shapes(lines).first().n_cols
    if n_cols is None:
        raise InvalidMatrixError("the input has no line of numbers")
    return n_cols


def _raise_on_invalid_line(invalid_lines: DataFrame) -> None:
    first_invalid = invalid_lines.drop("line").orderBy("row_id").first()
    if first_invalid is not None:
        raise InvalidMatrixError(
            f"row {first_invalid.row_id} is invalid ({first_invalid.reason}):"
            f" {first_invalid.file_name} at byte {first_invalid.byte_offset}"
        )
