import gzip
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sparseatoms.sources import csv_files
from sparseatoms.sources.atoms_text import (
    append_lines,
    read_atoms_text,
    write_atoms_text,
)
from sparseatoms.sources.batch_tables import (
    AppendOnlyTable,
    UpsertTable,
    OverwriteTable,
)
from sparseatoms.sources.text import read_indexed_lines
from sparseatoms.sources.text_matrix import (
    InvalidMatrixError,
    check_text_matrix,
    read_text_matrix,
)
from tests.support import frames
from tests.support.compare import assert_same_rows
from tests.support.files import read_output_text
from tests.support.plans import MANY_PARTITIONS

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 4_096,
    "spark.sql.files.openCostInBytes": 0,
}
SPARK_ERRORS = (Py4JJavaError, PySparkException)


def write_matrix_file(folder: Path, content: str) -> str:
    (folder / "matrix.txt").write_bytes(content.encode())
    return str(folder / "matrix.txt")


@pytest.mark.parametrize("settings", [{}, SMALL_SPLITS, SMALL_SPLITS | MANY_PARTITIONS])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, settings
):
    configure(settings)
    expected = []
    line_counts = {"Rig_9": 300, "rig a+b": 1, "rig!": 2, "rig_10": 9_000, "rig_9": 5}
    for name, n_lines in line_counts.items():
        lines = [f"{len(expected) + k} é\r" if k % 50 else "" for k in range(n_lines)]
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        offsets = np.cumsum([0] + [len(line.encode()) + 1 for line in lines])
        expected += [
            (name, offset, line)
            for offset, line in zip(offsets[:-1], lines, strict=True)
        ]
    actual = sorted(read_indexed_lines(spark, str(tmp_path)).collect())
    assert [row.row_id for row in actual] == list(range(len(expected)))
    assert [
        (Path(row.file_name).name, row.byte_offset, row.line) for row in actual
    ] == expected


@pytest.mark.parametrize("ending", ["", "\n"])
def test_byte_offsets_include_byte_order_mark(spark, tmp_path, ending):
    lines_df = read_indexed_lines(
        spark, write_matrix_file(tmp_path, f"\ufeff1 2\n3 4{ending}")
    )
    assert_same_rows(lines_df.select("byte_offset", "line"), [(0, "1 2"), (7, "3 4")])


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "matrix.txt.gz").write_bytes(gzip.compress(b"1 2\n3 4\n"))
    assert_same_rows(
        read_text_matrix(spark, str(tmp_path)).rows, [(0, [1, 2]), (1, [3, 4])]
    )


def test_parses_mixed_whitespace_and_number_formats(spark, tmp_path):
    matrix = read_text_matrix(
        spark, write_matrix_file(tmp_path, "\t1e3   .5\t+2. \r\n4 005 -0.25")
    )
    assert_same_rows(matrix.rows, [(0, [1000, 0.5, 2]), (1, [4, 5, -0.25])])
    assert (matrix.n_rows, matrix.n_cols) == (2, 3)


def test_invalid_lines_leave_gaps_in_row_ids(spark, tmp_path):
    # The malformed lines are synthetic test data.
    matrix = read_text_matrix(
        spark, write_matrix_file(tmp_path, "1 2\n\n1 2d\n3\n5 6\n"), n_rows=5
    )
    assert_same_rows(matrix.rows, [(0, [1, 2]), (4, [5, 6])])
    assert_same_rows(
        matrix.invalid_lines.select("row_id", "reason", "bad_position", "line"),
        [(1, "blank", None, ""), (2, "bad_token", 1, "1 2d"), (3, "ragged", None, "3")],
    )


@pytest.mark.parametrize(
    ("content", "options", "message"),
    [
        ("1 2\n3 4\n5 6\n", {"n_rows": 2}, "2 rows are declared"),
        ("1 2\n3 4\n5 6\n", {"n_cols": 3}, "3 columns are declared"),
        ("1 2\n3 nan\n\n", {"strict": True}, r"row 1 is invalid \(bad_token\)"),
        ("a b\n", {}, "no line of numbers"),
    ],
)
def test_rejects_invalid_text_matrix(spark, tmp_path, content, options, message):
    with pytest.raises(InvalidMatrixError, match=message):
        read_text_matrix(spark, write_matrix_file(tmp_path, content), **options)


def test_strict_validation_quarantines_invalid_lines_before_raising(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(InvalidMatrixError, match="row 2 is invalid"):
        check_text_matrix(
            spark,
            write_matrix_file(tmp_path, "1 2\n3 4\n5\nx y\n"),
            quarantine_path,
            strict=True,
        )
    quarantined_df = spark.read.parquet(quarantine_path).select("row_id", "line")
    assert_same_rows(quarantined_df, [(2, "5"), (3, "x y")])


def test_cells_csv_round_trips_exactly_and_overwrites_previous_export(spark, tmp_path):
    cells = [
        (-(2**63), 2**63 - 1, 0.1 + 0.2),
        (0, 1, 5e-324),
        (0, 2, -1.7976931348623157e308),
    ]
    csv_files.write_cells_csv(frames.records(spark, [(9, 9, 9)]), str(tmp_path))
    csv_files.write_cells_csv(frames.records(spark, cells), str(tmp_path))
    assert sorted(csv_files.read_cells_csv(spark, str(tmp_path)).collect()) == cells
    assert len(read_output_text(tmp_path).splitlines()) == len(cells)


@pytest.mark.parametrize(
    "record",
    [
        "0,x,1",
        "1,,3",
        "1,2,2d",
        "1,2,0x1p3",
        "1,2,1e",
        "1,2",
        "1,2,3,4",
        f"{2**63},0,1",
    ],
)
def test_cells_csv_rejects_malformed_records(spark, tmp_path, record):
    # The malformed records are synthetic test data.
    with pytest.raises(SPARK_ERRORS, match="malformed cell record"):
        csv_files.read_cells_csv(
            spark, write_matrix_file(tmp_path, f"0,0,1\n{record}\n")
        ).collect()


def test_cells_csv_accepts_nulls_non_finite_values_and_negative_ids(spark, tmp_path):
    path = write_matrix_file(tmp_path, "-1,0,\r\n\n0, 1 ,-Infinity\n1,0,NaN")
    cells_df = csv_files.read_cells_csv(spark, path)
    assert_same_rows(cells_df, [(-1, 0, None), (0, 1, -np.inf), (1, 0, np.nan)])


def test_rewriting_atom_overwrites_only_its_partition(spark, tmp_path):
    csv_files.write_atoms_csv(frames.vectors(spark, [[1, 2], [3, 4]]), str(tmp_path))
    csv_files.write_atoms_csv(frames.vectors(spark, [[5]]), str(tmp_path))
    actual_df = csv_files.read_atoms_csv(spark, str(tmp_path)).select(
        "atom", "idx", "value"
    )
    assert_same_rows(actual_df, [(0, 0, 5), (1, 0, 3), (1, 1, 4)])
    assert read_output_text(tmp_path / "atom=0") == "0,5.0\n"


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS], ids=["one task", "many tasks"]
)
def test_write_atoms_text_appends_across_runs(spark, configure, tmp_path, settings):
    configure(settings)
    first = [[8, 0.0078125, 0], [-0.5, 1234567, 0.0234375]]
    second = [[1, 2, 3]]
    for atoms in (first, [], second):
        write_atoms_text(frames.vectors(spark, atoms).repartition(3), str(tmp_path))
    assert read_output_text(tmp_path) == (
        "8.000000 0.007812 0.000000 \n"
        "-0.500000 1234567.000000 0.023438 \n"
        "1.000000 2.000000 3.000000 \n"
    )
    actual = frames.as_matrix(read_atoms_text(spark, str(tmp_path)), "line_no")
    assert actual == pytest.approx(np.array(first + second), abs=1e-6)


def test_long_lines_are_intact_when_read_with_spark_text_reader(
    spark, configure, tmp_path
):
    configure(MANY_PARTITIONS | {"spark.sql.files.maxRecordsPerFile": 5_000})
    vectors = [np.arange(100_001.0), np.array([-1.0])]
    for vector in vectors:
        append_lines({str(tmp_path): frames.vector(spark, vector)})
    lines = sorted(
        (row.value for row in spark.read.text(str(tmp_path)).collect()), reverse=True
    )
    assert lines == ["".join(f"{x:.6f} " for x in vector) for vector in vectors]
    assert not list(tmp_path.glob("_*"))


def test_reads_long_lines_spanning_multiple_input_splits(spark, configure, tmp_path):
    configure(SMALL_SPLITS)
    vectors = np.arange(9_000.0).reshape(3, -1)
    content = "".join("".join(f"{x:.6f} " for x in vector) + "\n" for vector in vectors)
    actual_df = read_atoms_text(spark, write_matrix_file(tmp_path, content))
    assert np.array_equal(frames.as_matrix(actual_df, "line_no"), vectors)


def make_totals_table(spark, path) -> UpsertTable:
    return UpsertTable(spark, str(path), "idx bigint, value double", {"value": F.sum})


def inject_failure(df):
    return df.repartition(2).withColumn(
        "value", expr("if(idx < 0, 0D, raise_error('stop'))")
    )


def test_small_upserts_accumulate_without_rewriting_base_files(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    expected = np.random.default_rng(0).random(20_000)
    assert table.read().isEmpty()
    table.upsert("base", frames.vector(spark, expected))
    base_files = set(tmp_path.rglob("*"))
    for batch_id in range(40):
        assert table.upsert(batch_id, frames.vector(spark, {batch_id % 3: 1}))
        expected[batch_id % 3] += 1
    assert frames.values(table.read()) == pytest.approx(expected)
    assert base_files <= set(
        tmp_path.rglob("*")
    ), "small batches have rewritten the large base"
    assert len(list(tmp_path.iterdir())) < 6


def test_upserts_are_idempotent_across_restarts(spark, tmp_path):
    batch_ids = ["b", "c", "b", "a", "c", 1, 0, 1, 0, 2]
    for i, batch_id in enumerate(batch_ids):
        is_new = make_totals_table(spark, tmp_path).upsert(
            batch_id, frames.vector(spark, [1])
        )
        assert is_new is (batch_id not in batch_ids[:i])
    assert frames.values(make_totals_table(spark, tmp_path).read()) == [
        len(set(batch_ids))
    ]


def test_writer_preserves_files_from_previous_runs(spark, tmp_path):
    make_totals_table(spark, tmp_path).upsert("earlier", frames.vector(spark, [1]))
    existing_files = set(tmp_path.rglob("*"))
    table = make_totals_table(spark, tmp_path)
    for batch_id in range(5):
        table.upsert(batch_id, frames.vector(spark, [1]))
    assert existing_files <= set(tmp_path.rglob("*"))


@pytest.mark.parametrize("kind", ["upsert", "append", "replace"])
def test_failed_write_preserves_previous_state(spark, tmp_path, kind):
    def open_table():
        if kind == "upsert":
            return make_totals_table(spark, tmp_path)
        table_type = AppendOnlyTable if kind == "append" else OverwriteTable
        return table_type(spark, str(tmp_path), "idx bigint, value double")

    getattr(open_table(), kind)(0, frames.vector(spark, {0: 1}))
    with pytest.raises(SPARK_ERRORS):
        getattr(open_table(), kind)(1, inject_failure(frames.vector(spark, {1: 2})))
    assert frames.values(open_table().read()) == [1]

    for value in (2, 99):
        getattr(open_table(), kind)(1, frames.vector(spark, {1: value}))
    assert frames.values(open_table().read()) == ([2] if kind == "replace" else [1, 2])
