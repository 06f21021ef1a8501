"""Compare tables, ignoring row order and allowing for floating-point rounding error."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order.

    `expected` is an Arrow table with the same column names and types, or tuples in column order.
    """
    actual = actual_df.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _sort_rows(table: pa.Table) -> pa.Table:
    scalars = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(scalars, key=lambda field: pa.types.is_floating(field.type))
    return (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        if scalars
        else table
    )


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-10, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
