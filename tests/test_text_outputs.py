"""Concatenation of line chunks into a single file, and line alignment between paired outputs."""

from itertools import count
from pathlib import Path

import numpy as np
import pytest

from sparseatoms.plans.arrow import report_table
from sparseatoms.sources import file_pieces
from sparseatoms.sources.atoms_text import append_lines
from sparseatoms.sources.file_pieces import ConcatSpec, concat_chunks
from sparseatoms.sources.folders import Folder
from sparseatoms.sources.linked_outputs import AtomicOutputGroup, MisalignedOutputsError
from tests.support import frames
from tests.support.files import snapshot, read_output_text
from tests.support.jobs import counting_jobs

CHUNKS = {"b": b"first ", "empty": b"", "a": bytes(range(256)) * 20_000, "c": b"last "}
CONCATENATED_BYTES = b"".join(CHUNKS.values()) + b"\n"


class FakeConcatFileSystem:
    """Local file system wrapper that emulates HDFS-style native concat."""

    def __init__(self, local):
        self._local = local

    def __getattr__(self, name):
        return (
            (lambda *_: True)
            if name == "hasPathCapability"
            else getattr(self._local, name)
        )

    def concat(self, target, sources):
        with open(target.toString(), "ab") as target_file:
            for source in sources:
                assert target_file.write(
                    Path(source.toString()).read_bytes()
                ), "a piece is empty"


@pytest.fixture
def pieces(spark, tmp_path) -> Folder:
    folder = tmp_path / "50% of é #1"
    folder.mkdir()
    for name, content in CHUNKS.items():
        (folder / name).write_bytes(content)
    return Folder(spark, str(folder))


def joined(spark, chunk_folder: Folder) -> bytes:
    concat_chunks(spark, [ConcatSpec(chunk_folder, list(CHUNKS), "\n", "joined")])
    return Path(chunk_folder.path_of("joined")).read_bytes()


def lines_of(folder: Path) -> list[float]:
    return [float(line) for line in read_output_text(folder).splitlines()]


def test_chunk_copies_are_parallel_and_idempotent(spark, pieces, monkeypatch):
    def duplicate_copy_specs(spark, copy_specs, schema):
        return report_table(spark, copy_specs * 2, schema)

    monkeypatch.setattr(file_pieces, "report_table", duplicate_copy_specs)
    with counting_jobs(spark) as task_counts:
        assert joined(spark, pieces) == CONCATENATED_BYTES
    assert task_counts == [min(4, spark.sparkContext.defaultParallelism)]


def test_object_store_concat_uses_single_task(spark, pieces, monkeypatch):
    monkeypatch.setattr(file_pieces, "_is_posix", lambda uri: False)
    with counting_jobs(spark) as task_counts:
        assert joined(spark, pieces) == CONCATENATED_BYTES
    assert task_counts == [1]


def test_native_concat_runs_no_spark_jobs(spark, pieces, monkeypatch):
    monkeypatch.setattr(file_pieces, "_is_posix", lambda uri: False)
    pieces._fs = FakeConcatFileSystem(pieces._fs)
    with counting_jobs(spark) as task_counts:
        assert joined(spark, pieces) == CONCATENATED_BYTES
    assert task_counts == []


def test_empty_vector_is_written_as_empty_line(spark, tmp_path):
    append_lines({str(tmp_path): frames.vector(spark, [])}, ends=[0])
    assert read_output_text(tmp_path) == "\n"


def test_vector_with_known_bounds_is_formatted_in_ranges_and_computed_once(
    spark, tmp_path
):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    indices = np.random.default_rng(0).permutation(np.arange(0, 200_000, 3))
    vector_df = frames.vector(
        spark, dict(zip(indices.tolist(), indices / 2, strict=True))
    )
    append_lines(
        {str(tmp_path): vector_df.mapInArrow(count_rows, vector_df.schema)},
        ends=[200_000],
    )
    assert (
        read_output_text(tmp_path)
        == "".join(f"{idx / 2:.6f} " for idx in sorted(indices)) + "\n"
    )
    assert n_computed.value == len(indices)


@pytest.mark.parametrize(
    ("n_renames", "is_committed"), [(0, False), (2, False), (3, True)]
)
def test_outputs_stay_aligned_after_interrupted_commit(
    spark, tmp_path, monkeypatch, n_renames, is_committed
):
    def append(value: float) -> None:
        vectors = frames.vector(spark, [value]), frames.vector(spark, [-value])
        append_lines(dict(zip(map(str, output_dirs), vectors, strict=True)))

    def rename_until_interrupted(folder, name, new_name):
        if "part-" in new_name and next(rename_counter) == n_renames:
            raise KeyboardInterrupt
        original_rename(folder, name, new_name)

    output_dirs = (tmp_path / "atoms", tmp_path / "codes")
    original_rename = Folder.rename
    rename_counter = count()
    append(1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_until_interrupted)
        append(2)
    assert spark.read.text(str(output_dirs[1])).count() == 1
    append(3)
    expected = np.array([1, 2, 3] if is_committed else [1, 3])
    assert list(map(lines_of, output_dirs)) == [expected.tolist(), (-expected).tolist()]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    valid_df = frames.vector(spark, [1.0])
    failing_df = valid_df.selectExpr(
        "idx", "double(raise_error('made-up failure')) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        append_lines(
            {str(tmp_path / "atoms"): valid_df, str(tmp_path / "codes"): failing_df}
        )
    assert not snapshot(tmp_path)


def test_append_rejects_outputs_from_different_runs(spark, tmp_path):
    vector_df = frames.vector(spark, [1.0])
    atoms_dir = str(tmp_path / "atoms")
    codes_dir = str(tmp_path / "codes")
    for output_dir in (atoms_dir, codes_dir):
        append_lines({output_dir: vector_df})
    before = snapshot(tmp_path)
    with pytest.raises(MisalignedOutputsError, match="not written together"):
        append_lines({atoms_dir: vector_df, codes_dir: vector_df})
    assert (
        snapshot(tmp_path) == before
        and len(AtomicOutputGroup(spark, [atoms_dir]).aligned_parts()) == 1
    )
