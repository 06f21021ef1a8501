"""Number, parse and validate the lines of matrix text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, split, when

from sparseatoms.functions.numbers import is_finite
from sparseatoms.functions.text import (
    NUMBER_CHARACTERS,
    all_finite,
    first_invalid_position,
    parse_doubles,
)
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.ordering import with_offsets

LINE_KEYS = ("file_name", "byte_offset")

# Each file is split into chunks of 2**17 bytes for line numbering.
OFFSET_RANGE_BITS = 17

CELL_RECORD_PATTERN = rf"\A\s*[0-9]+\s*,\s*[0-9]+\s*,\s*[{NUMBER_CHARACTERS}]+\s*\z"


def number_lines(lines: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Deduplicate lines and add a zero-based `row_id`, ordered by file name and byte offset.

    The text is shuffled once, in bounded chunks, regardless of file size. Each chunk's first row
    ID is computed from file names and byte offsets alone. Pass `offsets` to read those from a
    cheaper table of the same lines.
    """
    keys = ["file_name", "_stretch"]
    chunk_id = expr(f"shiftright(byte_offset, {OFFSET_RANGE_BITS}) AS _stretch")
    n_lines = expr("size(collect_set(byte_offset)) AS _size")
    sizes = (
        (lines if offsets is None else offsets)
        .groupBy("file_name", chunk_id)
        .agg(n_lines)
    )
    first_rows = with_offsets(sizes, keys, _first_row="_size")

    fields = ", ".join(
        ["byte_offset", *(name for name in lines.columns if name not in LINE_KEYS)]
    )
    sorted_lines = expr(f"sort_array(collect_set(struct({fields}))) AS _lines")
    return (
        lookup_join(
            lines.groupBy("file_name", chunk_id).agg(sorted_lines), first_rows, keys
        )
        .selectExpr("file_name", "_first_row", "posexplode(_lines) AS (_place, _line)")
        .selectExpr("_first_row + _place AS row_id", "file_name", "_line.*")
    )


def parse_rows(lines: DataFrame, n_cols: int | None = None) -> DataFrame:
    """Parse each `line`, adding `n_tokens`, `reason`, `bad_position` and `vals`.

    Valid lines have `vals` and a null `reason`. Invalid lines get the first matching reason:
    "blank", "bad_token" or, if the expected width `n_cols` is given, "ragged".
    """
    reason = f"""
        CASE WHEN size(_values) = 0 THEN 'blank'
             WHEN NOT {all_finite("_values")} THEN 'bad_token'
             WHEN size(_values) != {"NULL" if n_cols is None else n_cols} THEN 'ragged' END"""
    # The explode blocks predicate pushdown, which would reparse the line for every filter.
    parsed = lines.selectExpr(
        "*", f"explode(array({parse_doubles('line')})) AS _values"
    )
    return parsed.selectExpr("*", f"{reason} AS reason").selectExpr(
        *lines.columns,
        "size(_values) AS n_tokens",
        "reason",
        f"if(reason = 'bad_token', {first_invalid_position('_values')}, NULL) AS bad_position",
        "if(reason IS NULL, _values, NULL) AS vals",
    )


def parse_valid_rows(lines: DataFrame, n_cols: int) -> DataFrame:
    """Keep lines of exactly `n_cols` finite numbers, replacing `line` with the parsed `vals`."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        parse_rows(lines, n_cols)
        .where("reason IS NULL")
        .select(*passthrough_cols, "vals")
    )


def infer_shapes(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer `n_lines`, `n_rows`, `n_cols` and a `clean` flag per matrix from deduplicated lines.

    `n_cols` is the most common width among numeric lines, with ties going to the larger width.
    `n_rows` counts the numeric lines of that width.
    """
    width = expr("if(reason IS NULL, bigint(n_tokens), NULL) AS width")
    width_mode = expr("max(if(width IS NULL, NULL, struct(count, width))) AS commonest")
    return (
        parse_rows(lines)
        .groupBy(*by, width)
        .count()
        .groupBy(*by)
        .agg(expr("coalesce(sum(count), 0) AS n_lines"), width_mode)
        .selectExpr(
            *by,
            "n_lines",
            "coalesce(commonest.count, 0) AS n_rows",
            "commonest.width AS n_cols",
        )
        .withColumn("clean", expr("n_rows = n_lines"))
    )


def parse_cell_records(lines: DataFrame) -> DataFrame:
    """Add `row_id`, `col_id`, `value` and whether it is `valid` to each `row,col,value` line.

    Ids are unsigned and fit in a BIGINT, the value is a finite number, and any field may be
    padded. Quotes are ordinary characters.
    """
    fields = when(col("line").rlike(CELL_RECORD_PATTERN), split("line", ","))
    parsed = lines.withColumn("_fields", explode(array(fields))).selectExpr(
        *lines.columns,
        "try_cast(_fields[0] AS BIGINT) AS row_id",
        "try_cast(_fields[1] AS BIGINT) AS col_id",
        "try_cast(_fields[2] AS DOUBLE) AS value",
    )
    is_valid = f"row_id IS NOT NULL AND col_id IS NOT NULL AND {is_finite('value')}"
    return parsed.selectExpr("*", f"{is_valid} AS valid")
