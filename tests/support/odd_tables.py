"""Small versions of all input tables, populated with edge-case rows.

All data, including the corrupted lines, is synthetic.
"""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sparseatoms.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
BASE_TIMESTAMP = datetime(2024, 3, 1)
MAX_ID = 2**63 - 1
INVALID_VALUES = [None, nan, inf, -inf]
BAD_TOKENS = [
    "nan",
    "inf",
    "1e999",
    "2d",
    "0x1p3",
    "1,25",
    "−1",
    "١",
    "1_0",
    ".",
    "1e",
    "1\x00",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema((field, ARROW_TYPES[sql_type]) for field, sql_type in fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(folder: Path) -> None:
    """Write each table as a directory of three Parquet files with the rows in random order."""
    rng = np.random.default_rng(7)
    for name, rows in make_edge_case_rows().items():
        shuffled = [rows[k] for k in rng.permutation(len(rows))]
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet", name, shuffled[part::3]
            )


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(2024)
    factories = (
        _make_tall_tables,
        _make_request_tables,
        _make_triple_tables,
        _make_sparse_tables,
        _make_wide_tables,
        _make_saved_vector_tables,
        _facts,
    )
    return {name: rows for factory in factories for name, rows in factory(rng).items()}


def planted(
    rng: np.random.Generator, n_rows: int, n_cols: int, noise_std: float = 0.3
) -> np.ndarray:
    """Generate a matrix of four sparse components of decreasing scale plus noise, quantized to 1/4096."""
    components = rng.uniform(0.5, 1.5, (4, n_cols)) * (rng.random((4, n_cols)) < 0.3)
    signal = rng.normal(size=(n_rows, 4)) * [4, 2.5, 1.5, 1] @ components
    return _quantize(signal + noise_std * rng.normal(size=signal.shape))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values * 4096) / 4096


def _with_byte_offsets(lines: list[str | None]) -> list[tuple[int, str | None]]:
    offsets = np.cumsum([0] + [len((line or "").encode()) + 1 for line in lines])
    return list(zip(offsets.tolist(), lines))


def _format_lines(matrix: np.ndarray) -> list[str]:
    styles = [("{!r}", " ", ""), ("{:+.17e}", "\t", "\r"), ("{:.20f}", " \v\f ", "  ")]
    lines = []
    for row_index, row in enumerate(matrix.tolist()):
        fmt, delimiter, padding = styles[row_index % len(styles)]
        lines.append(padding + delimiter.join(map(fmt.format, row)) + padding)
    return lines


def _make_tall_tables(rng):
    valid_lines = _format_lines(planted(rng, 130, 32))
    edge_cases = [
        None,
        "",
        " \t\r",
        "a b c",
        "1 2 3",
        valid_lines[0] + " " + valid_lines[1],
        "0.1 " * 32,
        "0 " * 32,
    ]
    edge_cases += [valid_lines[5], "1e3 .5 +2. 003 " * 8, "1 2 " + "1 " * 30]
    edge_cases += [
        "1 " * k + token + " 2" * (31 - k) for k, token in enumerate(BAD_TOKENS)
    ]
    lines = [
        (valid_lines + edge_cases)[k]
        for k in rng.permutation(len(valid_lines + edge_cases))
    ]
    file_names = ["rig_9", "rig_10", "Rig_9", "", "～", "\U0001f600"]
    rows = [
        (
            name,
            offset * offset_scale,
            line,
            BASE_TIMESTAMP + timedelta(days=k // 2, hours=23),
        )
        for k, (name, offset_scale) in enumerate(
            zip(file_names, [1, 1, 100, 1, 2**30, 1], strict=True)
        )
        for offset, line in _with_byte_offsets(lines[k :: len(file_names)])
    ]
    rows.append(("only zeros", 0, "0 " * 32, BASE_TIMESTAMP + timedelta(days=9)))
    templates = [
        (t, int(i), rng.normal())
        for t in (-3, 4, 2**40)
        for i in rng.integers(0, 32, 9)
    ]
    templates += [(4, 32, 1.0), (4, -1, 1.0), (7, 3, 2.0), (7, 3, -2.0), (8, 40, 1.0)]
    templates += [(t, 0, value) for t in (4, 9) for value in INVALID_VALUES]
    return {"tall_lines": rows + rows[::7] + rows[:1] * 60, "tall_templates": templates}


def _make_request_tables(rng):
    duplicated_columns = planted(rng, 9, 4)
    lines_by_matrix = {
        1: _format_lines(planted(rng, 12, 10)),
        2: _format_lines(planted(rng, 5, 40)),
        3: ["0 0 0 0"] * 3,
        4: ["0.1 0.7 -0.3 2"] * 7,
        5: ["1 2 3 4"],
        6: ["1 2 3 4", "1 2 x 4"],
        7: ["1 2 3 4", None],
        8: ["1 2 3 4", "1 2 3"],
        9: _format_lines(np.hstack([duplicated_columns, duplicated_columns])),
        MAX_ID: ["4 3 2 1 0", "4 3 -2 -1 0", "-4 -3 2 1 0", "-4 -3 -2 -1 0"],
    }
    rows = [
        (matrix_id, *line)
        for matrix_id, lines in lines_by_matrix.items()
        for line in _with_byte_offsets(lines)
    ]
    request_params = [
        (1, 12, 10, 0.25, 2, 0.01, None, "study"),
        (1, 12, 10, 20.0, 1, 0.001, -5, "study"),
        (1, 10, 12, 0.25, 3, 0.01, 1, "Study"),
        (1, 12, 10, 0.05, 2, 0.01, 1, "study "),
        (1, 12, 10, nan, 1, 0.01, 1, "café"),
        (1, 12, 10, 0.5, 2, inf, 1, "café"),
        (1, 12, 10, 0.5, 0, 0.01, 1, "study"),
        (1, 12, 10, 0.5, -2, -0.01, 1, "none"),
        (1, 12, MAX_ID, 1e300, 1, 0.01, 1, "huge"),
        (1, MAX_ID, MAX_ID, 0.5, 1, 0.01, 1, "huge"),
        (2, 5, 40, 0.1, 2, 0.05, MAX_ID, ""),
        (3, 3, 4, 0.5, 2, 0.01, 3, "flat"),
        (4, 7, 4, 0.5, 1, 0.01, 3, "flat"),
        (5, 1, 4, 0.5, 1, 0.0, 3, "flat"),
        *((matrix_id, 2, 4, 0.5, 1, 0.01, 3, "broken") for matrix_id in (6, 7, 8, 404)),
        (9, 9, 8, 0.375, 1, 0.01, 11, "twins"),
        (MAX_ID, 4, 5, 0.4, 3, 1e-6, 42, "planted"),
    ]
    requests = [
        (3 * k, *params, BASE_TIMESTAMP + timedelta(hours=k // 2 % 4))
        for k, params in enumerate(request_params)
    ]
    return {"batch_lines": rows + rows[::4], "fit_requests": requests}


def _make_triple_tables(rng):
    valid_lines = [
        f"{row},{col},{rng.normal()!r}" for row, col in rng.integers(0, 5, (30, 2))
    ]
    edge_cases = [
        None,
        "",
        "row,col,value",
        " 1 ,\t2, 3.5\r",
        '"1","2","3"',
        "1,2",
        "1,2,3,",
        "1,2,3,4",
    ]
    edge_cases += [
        "1.0,2,3",
        "-1,2,3",
        "+1,2,3",
        f"{MAX_ID},0,1",
        f"{MAX_ID + 1},0,1",
        "1,,3",
    ]
    edge_cases += [
        "0" * 30 + "7,007,0",
        "9,9,1",
        "9,9,1",
        "9,9,-2",
        "1,2,3 4",
        "1,2,3\n",
        "1 1,2,3",
    ]
    edge_cases += [f"1,2,{token}" for token in BAD_TOKENS]
    rows = [
        (name, *line)
        for name, lines in [("a", valid_lines), ("A", edge_cases)]
        for line in _with_byte_offsets(lines)
    ]
    return {"triple_lines": rows + rows[::3]}


def _make_sparse_tables(rng):
    values = planted(rng, 70, 44)
    row_ids = [-MAX_ID - 1, -4, *range(0, 201, 3), MAX_ID]
    col_ids = [-9, *range(0, 84, 2), 5_000_000_000]
    is_stored = rng.random(values.shape) < 0.25
    is_stored[:, 1] = is_stored[3] = True
    cells = [(row_ids[i], col_ids[j], values[i, j]) for i, j in np.argwhere(is_stored)]
    cells += (
        cells[::9] + [(r, c, -v) for r, c, v in cells[1::31]] + [(0, 0, 1 / 256)] * 400
    )
    cells += [
        (r, c, value)
        for r, c in [(0, 0), (777, 0), (0, 777)]
        for value in INVALID_VALUES
    ]
    cells += [(888, 888, 0.0), (3, 888, -0.0)]
    readings = []
    for k, cell in enumerate(cells):
        observed_at = BASE_TIMESTAMP + timedelta(hours=int(rng.integers(0, 24 * 30)))
        loaded_at = observed_at + timedelta(hours=[1, 24, 24.001, 100][k % 4])
        readings.append((*cell, None if k % 17 == 0 else observed_at, loaded_at))

    atom_vectors = {
        -1: rng.normal(size=70),
        2: 1e5 + rng.random(70),
        2**40: rng.integers(1, 4, 70) / 1,
    }
    atoms = [
        (a, *entry)
        for a, v in atom_vectors.items()
        for entry in zip(row_ids, _quantize(v))
    ][2:]
    atoms += atoms[:30:4]
    atoms += [(2, 888, 1e5), (-1, 777, 9.0), (5, 777, 1.0), (6, 0, 0.0), (6, 3, -0.0)]
    atoms += [(7, row_id, 0.1) for row_id in [*row_ids, 888]]
    atoms += [(a, 0, value) for a in (2, 9) for value in INVALID_VALUES]
    codes = [
        (a, int(c), int(c) % 7 / 4 - 1)
        for a in (-1, 2, 5, 6, 11)
        for c in rng.choice(col_ids, 9)
    ]
    codes += [
        (2, 777, 50.0),
        (7, 777, 1.0),
        (-1, 888, 1.0),
        (-1, 888, -1.0),
        (11, 0, 0.0078125),
    ]
    codes += [(a, 0, value) for a in (2, 12) for value in INVALID_VALUES]
    return {"sparse_cells": readings, "row_vectors": atoms, "col_vectors": codes}


def _make_wide_tables(rng):
    values = planted(rng, 12, 60)
    values[:, 7], values[:, 8], values[:, 30:36] = 0.0, 2.5, values[:, 20:26]
    cells = [
        (i, j * j - 5, value)
        for (i, j), value in np.ndenumerate(values)
        if (i, j) != (2, 3)
    ]
    cells += cells[:15:2] + [
        (r, c, value) for r, c in [(0, -5), (99, 2)] for value in INVALID_VALUES
    ]
    time_series = {
        -2: np.arange(12) // 3 % 2,
        1: np.arange(12),
        5: np.full(12, 0.1),
        9: rng.random(12),
    }
    signals = [
        (s, row, float(x))
        for s, series in time_series.items()
        for row, x in enumerate(series)
    ]
    signals += [(1, 4, 1.0), (1, 99, 7.0), (12, 99, 1.0)]
    signals += [(s, 2, value) for s in (9, 13) for value in INVALID_VALUES]
    return {"wide_cells": cells, "wide_signals": signals[1:]}


def _make_saved_vector_tables(rng):
    vectors = {
        1: (6, None, [3, -9, 5, 3, 0, 3]),
        2: (6, 1, [3, -9, 5, 3, 0.125, 3]),
        3: (4, 1, [3, -9, 5, 3, 8, 8]),
        4: (10, 404, [-1, -2, -3, -4, -5, -6, -7, -8, -9, -10]),
        5: (7, 4, [0.1] * 7),
        6: (0, 5, [1]),
        7: (-3, 6, []),
        8: (5, 8, []),
        9: (1, 1, [4]),
        10: (37, None, 1e9 + _quantize(rng.random(37) / 100)),
        MAX_ID: (9_000, 10, [0, 0, 2]),
    }
    headers = [
        (vector_id, length, previous_id)
        for vector_id, (length, previous_id, _) in vectors.items()
    ]
    entries = [
        (vector_id, i, float(x))
        for vector_id, (*_, xs) in vectors.items()
        for i, x in enumerate(xs)
    ]
    entries += [(4, 0, -1.0), (4, -1, 5.0), (404, 0, 1.0), (MAX_ID, 8_999, -1.0)]
    entries += [
        (vector_id, 0, value) for vector_id in (1, 8) for value in INVALID_VALUES
    ]
    return {"vector_headers": headers, "vector_entries": entries}


def _facts(rng):
    arrays = planted(rng, 40, 24).tolist()
    arrays += [None, [], [None, nan], [1.0, inf, 0.0], [*arrays[0], None, 2.0]]
    lineitem = [
        (int(s) * 3, int(p) - 4, float(q)) for s, p, q in rng.integers(0, 30, (400, 3))
    ]
    lineitem += lineitem[:9] + [(None, 1, 1.0), (1, None, 1.0), (0, 0, -60.0)]
    lineitem += [(500, 500, value) for value in INVALID_VALUES]
    timestamps = [
        datetime(1969, 12, 28) + timedelta(hours=int(h))
        for h in rng.integers(0, 240, 300)
    ]
    events = [
        (timestamp, int(rng.integers(0, 40)), rng.random()) for timestamp in timestamps
    ]
    events += events[:9] + [
        (None, 1, 1.0),
        (BASE_TIMESTAMP, None, 1.0),
        *((BASE_TIMESTAMP, 1, v) for v in INVALID_VALUES),
    ]
    embeddings = [(7 * k - 7, array) for k, array in enumerate(arrays)]
    return {"embeddings": embeddings, "lineitem": lineitem, "events": events}
