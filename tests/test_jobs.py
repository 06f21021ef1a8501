"""End-to-end tests of jobs and their output files, mostly run through the CLI."""

import shlex
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from sparseatoms import FitSettings, cli
from sparseatoms.jobs import resumable
from sparseatoms.jobs.loads import AtomStore, MatrixStore
from sparseatoms.jobs.resumable import ChangedInputError, ResumableFactorization
from sparseatoms.learning import fit
from sparseatoms.plans import limits
from sparseatoms.queries import factorizations, reports
from sparseatoms.queries.matrices_sql import MERGE_CELL_LOADS
from sparseatoms.queries.text_sql import VALIDATE_REQUESTS
from sparseatoms.sources.csv_files import read_cells_csv
from sparseatoms.sources.folders import Folder
from sparseatoms.sources.tables import SCHEMAS
from tests.support import expected_fits, frames, model
from tests.support.compare import assert_same_rows, run_sql
from tests.support.dense_tables import Matrix, Tables
from tests.support.files import snapshot, read_output_text
from tests.support.odd_tables import planted
from tests.support.plans import LAYOUTS

MATRIX = Matrix(
    planted(np.random.default_rng(1), 14, 8), list(range(14)), list(range(8))
)
FIT_SETTINGS = FitSettings(r=3)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


@pytest.fixture
def matrix_file(tmp_path):
    np.savetxt(
        tmp_path / "matrix.txt", MATRIX.values, footer="made-up trailing comment"
    )


def read_tables(spark, folder: Path, *names: str):
    return [spark.read.parquet(str(folder / name)) for name in names]


def read_csv_records(folder: Path) -> np.ndarray:
    return np.array(
        sorted(
            [*map(float, line.split(","))]
            for line in read_output_text(folder).splitlines()
        )
    )


def test_factorize_appends_one_text_line_per_atom(spark, run, matrix_file, tmp_path):
    for n_atoms in (2, 1):
        run(
            f"factorize -i @matrix.txt -t 14 -p 8 -r 0.375 -m {n_atoms} -z 42 -d @d -o @z -x study"
        )
    atoms = [MATRIX.learn(2, r=3)[k] for k in (0, 1, 0)]
    outputs = {
        "d/study_D.txt": [a.u for a in atoms],
        "z/study_z.txt": [a.z for a in atoms],
    }
    for output, vectors in outputs.items():
        lines = ("".join(f"{x:.6f} " for x in vector) + "\n" for vector in vectors)
        assert read_output_text(tmp_path / output) == "".join(lines)
    quarantine = spark.read.parquet(str(tmp_path / "d/study_quarantine"))
    assert_same_rows(quarantine.select("row_id", "reason"), [(14, "bad_token")])


def test_rerun_overwrites_csv_outputs(spark, run, matrix_file, tmp_path):
    path_options = "-i @matrix.txt -d @d -o @z -x s -y @work"
    for seed in (1, 42):
        run(f"factorize --format csv {path_options} -r 0.375 -m 2 -z {seed}")
    expected = MATRIX.learn(2, r=3, norm="raw", codes="refit")
    for index, atom in enumerate(expected):
        for output, vector in [
            (f"d/s_D.txt.{index}", atom.u),
            (f"z/s_z.txt.{index}", atom.z),
        ]:
            assert read_csv_records(tmp_path / output) == pytest.approx(
                np.array([*enumerate(vector)])
            )
    stages, milliseconds = read_csv_records(tmp_path / "z/s_z.txt.run_times").T
    assert stages.tolist() == [-1, 0, 1] and all(milliseconds > 0)

    _, last_run = sorted(
        (tmp_path / "work").iterdir(), key=lambda folder: folder.stat().st_mtime
    )
    for stage, matrix in enumerate(
        [MATRIX.values, *(atom.residual for atom in expected)]
    ):
        saved_rows = sorted(spark.read.parquet(str(last_run / str(stage))).collect())
        assert np.array([row.vals for row in saved_rows]) == pytest.approx(matrix)


def test_saved_residual_with_only_rounding_error_yields_zero_atom(run, tmp_path):
    np.savetxt(tmp_path / "matrix.txt", np.outer([0.3, -0.1, -0.2], [0.7, 1.1]))
    run("factorize --format csv -j -i @matrix.txt -r 1 -m 2 -z 42 -d @d -o @z -x s")
    assert read_csv_records(tmp_path / "d/s_D.txt.0")[:, 1].any()
    assert not read_csv_records(tmp_path / "d/s_D.txt.1")[:, 1].any()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("-t 8", "8 rows are declared"),
        ("--strict", "row 14 is invalid"),
        ("-e -1", "epsilon"),
    ],
)
def test_invalid_job_reports_error_and_writes_no_output(
    run, matrix_file, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit, match="1"):
        run(f"factorize -i @matrix.txt -r 0.5 -m 1 -d @d -o @d -x s {options}")
    assert message in capsys.readouterr().err
    assert not (tmp_path / "d").exists()


def test_validate_counts_invalid_lines(run, matrix_file, capsys):
    for _ in range(2):
        run("validate -i @matrix.txt -o @invalid")
        assert capsys.readouterr().out == "1 invalid lines\n"


def test_recover_restores_completed_atoms_from_interrupted_text_run(
    spark, run, matrix_file, tmp_path, monkeypatch, capsys
):
    learn_atom = fit.learn_atom

    def interrupt_on_third_atom(matrix, settings, start, target):
        if target and len(target.removed) == 2:
            raise KeyboardInterrupt
        return learn_atom(matrix, settings, start, target)

    monkeypatch.setattr(fit, "learn_atom", interrupt_on_third_atom)
    with pytest.raises(KeyboardInterrupt):
        run("factorize -i @matrix.txt -r 0.375 -m 3 -z 42 -d @ -o @ -x s")
    recover_command = (
        "recover -i @matrix.txt --atoms @s_D.txt --codes @s_z.txt -o @residual"
    )
    run(recover_command)
    assert capsys.readouterr().out == "2 finished atoms\n"
    reconstruction = sum(
        np.outer(atom.u.round(6), atom.z.round(6)) for atom in MATRIX.learn(2, r=3)
    )
    residual = read_cells_csv(spark, str(tmp_path / "residual"))
    assert_same_rows(residual, MATRIX.cell_rows(MATRIX.values - reconstruction))

    # Synthetic malformed lines: too few values, no trailing newline, and uneven line lengths.
    for lines in ["1 " * 7 + "\n", "1 " * 8, "1 " * 7 + "\n" + "1 " * 9 + "\n"]:
        (tmp_path / "s_z.txt/part-00000002.txt").write_text(lines)
        with pytest.raises(SystemExit):
            run(recover_command)
        assert "whole line of 8 numbers" in capsys.readouterr().err


@pytest.mark.parametrize("literal_values", [1_000, 1], ids=["as rows", "as cells"])
def test_continue_text_resumes_from_outputs_and_is_idempotent(
    run, matrix_file, tmp_path, configure, literal_values
):
    configure({limits.LITERAL_VALUES: literal_values})
    command = "continue-text -i @matrix.txt -r 0.375 -z 42 -d @out -o @out -x s -m"
    for n_atoms in (1, 3):
        run(f"{command} {n_atoms}")
    [first] = MATRIX.learn(1, r=3)
    residual = MATRIX.values - np.outer(first.u.round(6), first.z.round(6))
    starts = (model.hashed_draws(42, atom, MATRIX.row_ids) for atom in (1, 2))
    atoms = [first, *model.factorize(residual, starts, 3, 0.01)]
    for output, factor in [("s_D.txt", "u"), ("s_z.txt", "z")]:
        lines = [
            "".join(f"{x:.6f} " for x in getattr(atom, factor)) + "\n" for atom in atoms
        ]
        assert read_output_text(tmp_path / "out" / output) == "".join(lines)
        uninterrupted = np.array(
            [getattr(atom, factor) for atom in MATRIX.learn(3, r=3)]
        )
        assert np.loadtxt(lines) == pytest.approx(uninterrupted, abs=1e-3)

    before = snapshot(tmp_path / "out")
    run(f"{command} 2")
    assert snapshot(tmp_path / "out") == before


def test_continue_text_rejects_outputs_of_different_matrix(
    run, matrix_file, tmp_path, capsys
):
    run("factorize -i @matrix.txt -r 0.375 -m 1 -d @out -o @out -x s")
    np.savetxt(tmp_path / "shorter.txt", MATRIX.values[:9])
    before = snapshot(tmp_path / "out")
    with pytest.raises(SystemExit):
        run("continue-text -i @shorter.txt -r 0.375 -m 2 -d @out -o @out -x s")
    assert "whole line of 9 numbers" in capsys.readouterr().err
    assert snapshot(tmp_path / "out") == before


def test_atom_and_code_stay_paired_when_interrupted_between_writes(
    spark, run, matrix_file, tmp_path, monkeypatch, capsys
):
    rename = Folder.rename

    def interrupt_before_second_code(folder, name, new_name):
        if folder.path.endswith("s_z.txt") and new_name.startswith("part-00000001"):
            raise KeyboardInterrupt
        rename(folder, name, new_name)

    def assert_recovers(folder: str, atoms: list[model.Atom]) -> None:
        run(
            f"recover -i @matrix.txt --atoms @{folder}/s_D.txt --codes @{folder}/s_z.txt -o @left"
        )
        assert capsys.readouterr().out == f"{len(atoms)} finished atoms\n"
        reconstruction = sum(
            np.outer(atom.u.round(6), atom.z.round(6)) for atom in atoms
        )
        residual = read_cells_csv(spark, str(tmp_path / "left"))
        assert_same_rows(residual, MATRIX.cell_rows(MATRIX.values - reconstruction))

    for folder in ("stopped", "continued"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "rename", interrupt_before_second_code)
            run(
                f"factorize -i @matrix.txt -r 0.375 -m 3 -z 42 -d @{folder} -o @{folder} -x s"
            )
    assert_recovers("stopped", MATRIX.learn(2, r=3))
    run("factorize -i @matrix.txt -r 0.375 -m 1 -z 7 -d @continued -o @continued -x s")
    assert_recovers("continued", MATRIX.learn(2, r=3) + MATRIX.learn(1, r=3, seed=7))

    with pytest.raises(SystemExit):
        run(
            "recover -i @matrix.txt --atoms @stopped/s_D.txt --codes @continued/s_z.txt -o @left"
        )
    assert "not written together" in capsys.readouterr().err


def test_atom_jobs_with_java_starts_match_csv_factorization(run, matrix_file, tmp_path):
    fit_options = "-j -r 0.375 -z 42 -e 0.2 --norm raw --codes refit"
    run(
        f"factorize --format csv -i @matrix.txt -m 2 -d @whole -o @whole -x s {fit_options}"
    )
    run("ingest -i @matrix.txt -o @cells0 --quarantine @invalid")
    for atom in (0, 1):
        path_options = (
            f"-i @cells{atom} -d @u{atom} -o @z{atom} --residual @cells{atom + 1}"
        )
        run(f"learn-atom {path_options} --atom {atom} --length 15 {fit_options}")
    assert read_csv_records(tmp_path / "u1") == pytest.approx(
        read_csv_records(tmp_path / "whole/s_D.txt.1")
    )
    assert read_csv_records(tmp_path / "z1") == pytest.approx(
        read_csv_records(tmp_path / "whole/s_z.txt.1")
    )


@pytest.mark.parametrize(
    "settings",
    [*LAYOUTS.values(), LAYOUTS["columns"] | {limits.TASK_VALUES: 0}],
    ids=[*LAYOUTS, "distributed columns"],
)
def test_learn_many_saves_factors_and_run_times(
    spark, configure, run, tmp_path, settings
):
    configure(settings | {limits.PAGE_VECTORS: 2})
    frames.cells(spark, MATRIX.values).write.parquet(str(tmp_path / "cells"))
    run("learn-many -i @cells -o @many -m 3 -r 0.375 -e 0.3 -z 42")
    factors = spark.read.parquet(str(tmp_path / "many/factors")).drop("batch")
    assert_same_rows(factors, MATRIX.factor_rows(MATRIX.learn(3, r=3, epsilon=0.3)))
    atoms, milliseconds = read_csv_records(tmp_path / "many/run_times").T
    assert atoms.tolist() == [0, 1, 2] and all(milliseconds > 0)


def test_chained_atom_jobs_match_single_factorization(
    spark, run, matrix_file, tmp_path
):
    run("ingest -i @matrix.txt -o @cells0 --quarantine @invalid")
    before = snapshot(tmp_path / "cells0")
    for atom in (0, 1, 1):
        path_options = (
            f"-i @cells{atom} -d @u{atom} -o @z{atom} --residual @cells{atom + 1}"
        )
        run(f"learn-atom {path_options} --atom {atom} -r 0.375 -z 42")
    expected = MATRIX.learn(2, r=3)[1]
    assert read_csv_records(tmp_path / "u1")[:, 1] == pytest.approx(expected.u)
    assert read_csv_records(tmp_path / "z1")[:, 1] == pytest.approx(expected.z)
    residual = read_cells_csv(spark, str(tmp_path / "cells2"))
    assert_same_rows(residual, MATRIX.cell_rows(expected.residual))
    assert snapshot(tmp_path / "cells0") == before


@pytest.mark.parametrize("residual", ["@cells", "@cells/next", "@", "file://@cells/"])
def test_atom_job_rejects_output_path_overlapping_input(run, capsys, residual):
    with pytest.raises(SystemExit):
        run(f"learn-atom -i @cells -d @u -o @z --residual {residual} -r 0.5")
    assert "would change the input" in capsys.readouterr().err


def test_malformed_cell_records_are_quarantined_with_file_and_offset(
    spark, run, tmp_path
):
    (tmp_path / "raw").mkdir()
    # The malformed records are synthetic.
    (tmp_path / "raw/a.csv").write_bytes(b"row,col,value\r\n1,2,0.5\r\n1,2,0.5\r\n")
    (tmp_path / "raw/b.csv").write_bytes(b"0,0,0\n-1,0,1")
    run("load-cells -i @raw -o @loaded")
    cells, quarantine = read_tables(spark, tmp_path / "loaded", "cells", "quarantine")
    assert_same_rows(cells, [(0, 0, 0, 1), (1, 2, 1, 2)])
    locations = [
        (Path(row.file_name).name, row.byte_offset)
        for row in sorted(quarantine.collect())
    ]
    assert locations == [("a.csv", 0), ("b.csv", 6)]


def test_learned_factors_and_residual_reconstruct_input(spark, run, tmp_path):
    frames.cells(spark, MATRIX.values).write.parquet(str(tmp_path / "cells"))
    run("learn -i @cells -o @learned -m 2 -r 0.5 --with-residual")
    atoms, codes, residual = read_tables(
        spark, tmp_path / "learned", "atoms", "codes", "residual"
    )
    reconstruction = frames.as_matrix(atoms).T @ frames.as_matrix(codes)
    assert reconstruction + frames.as_matrix(
        residual, "row_id", "col_id"
    ) == pytest.approx(MATRIX.values)


def test_skipped_requests_are_saved_with_reason(spark, run, odd_tables, tmp_path):
    lines_path = f"{odd_tables}/batch_lines.parquet"
    run(f"requests -i {odd_tables}/fit_requests.parquet --lines {lines_path} -o @")
    reasons_sql = f"SELECT request_id, status AS reason FROM ({VALIDATE_REQUESTS}) WHERE status != 'ok'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "skipped")), run_sql(reasons_sql, odd_tables)
    )


def test_merge_is_idempotent_and_refit_uses_merged_loads(
    spark, run, odd_tables, tmp_path, capsys
):
    for load_id in (0, 1, 1, 2):
        load_path = f"{odd_tables}/sparse_cells.parquet/{load_id}.parquet"
        run(f"merge -i {load_path} -o @matrix --load-id {load_id}")
    assert (
        capsys.readouterr().out
        == "0: merged\n1: merged\n1: already applied\n2: merged\n"
    )
    matrix_store = MatrixStore(spark, str(tmp_path / "matrix"))
    assert_same_rows(matrix_store.cells.read(), run_sql(MERGE_CELL_LOADS, odd_tables))
    invalid_records = run_sql(
        "FROM sparse_cells WHERE isfinite(value) IS NOT TRUE", odd_tables
    )
    assert matrix_store.quarantine.read().count() == invalid_records.num_rows > 0

    run("refit -i @matrix -o @atom -r 0.125 -z 42")
    (expected,) = Tables(odd_tables).matrix("sparse_cells").learn(1)
    atom_store = AtomStore(spark, str(tmp_path / "atom"))
    assert frames.values(atom_store.atom()) == pytest.approx(expected.u)


def test_resume_learns_only_unfinished_atoms(spark, tmp_path, monkeypatch):
    cells, job = frames.cells(spark, MATRIX.values), ResumableFactorization(
        spark, str(tmp_path)
    )
    job.run(cells, 3, FIT_SETTINGS, 42, stop_after=0)
    completed_files = snapshot(tmp_path)
    save_tables = resumable.save_tables

    def interrupt_before_saving_codes(path, atoms, codes):
        save_tables(path, atoms=atoms)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(resumable, "save_tables", interrupt_before_saving_codes)
        job.run(cells, 3, FIT_SETTINGS, 42)

    for _ in range(2):
        job = ResumableFactorization(spark, str(tmp_path))
        job.run(cells, 3, FIT_SETTINGS, 42)
    assert completed_files.items() <= snapshot(tmp_path).items()
    assert [row.run for row in job.summary().collect()] == [1, 2, 2]
    uninterrupted = MATRIX.learn(3, r=3)
    assert frames.as_matrix(job.atoms()) == pytest.approx(
        np.array([atom.u for atom in uninterrupted])
    )
    assert frames.as_matrix(job.codes()) == pytest.approx(
        np.array([atom.z for atom in uninterrupted])
    )


def test_resume_rejects_changed_inputs(spark, run, tmp_path):
    cells = frames.cells(spark, MATRIX.values)
    settings = FitSettings(0.5)
    cells.write.parquet(str(tmp_path / "cells"))
    run("resume -i @cells -o @state -m 2 -r 0.5 -z 42 --stop-after 0")
    for changed_args in [
        (cells, 2, settings, 43),
        (cells, 3, settings, 42),
        (cells, 2, replace(settings, epsilon=0.02), 42),
        (frames.cells(spark, MATRIX.values * 2), 2, settings, 42),
    ]:
        with pytest.raises(ChangedInputError):
            ResumableFactorization(spark, str(tmp_path / "state")).run(*changed_args)


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("stream-lines -i {batch_lines}", "n_quarantined"),
        (
            "stream-drift -i {tall_lines} --templates {tall_templates} -p 32",
            "explained",
        ),
        ("stream-dictionary -i {tall_lines} -p 32 -m 1 -r 0.25", "explained"),
        ("stream-scores -i {sparse_cells} --codes {col_vectors}", "n_records"),
        ("stream-codes -i {wide_cells} --signals {wide_signals} --top 2", "rank"),
        ("stream-totals -i {sparse_cells}", "n_late"),
        ("stream-requests -i {fit_requests} --lines {batch_lines}", "residual_ss"),
        ("stream-owners -i {fit_requests}", "stale"),
    ],
)
def test_stream_processes_available_input_and_prints_result(
    run, odd_tables, capsys, line, column
):
    run(
        line.format(**{name: f"{odd_tables}/{name}.parquet" for name in SCHEMAS})
        + " -o @state"
    )
    header, *rows = (
        row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
    )
    assert column in header and rows


@pytest.fixture
def saved_by(spark, odd_tables, tmp_path, monkeypatch):
    """Return a function that runs a query and reads a table it wrote as a side output."""

    def read_side_output(query, table: str):
        monkeypatch.setattr(
            f"{query.__module__}.scratch_folder", lambda *_: str(tmp_path)
        )
        query(spark, odd_tables)
        return spark.read.parquet(str(tmp_path / table))

    return read_side_output


def test_best_restart_is_saved(spark, saved_by, odd_tables, tmp_path):
    (seed,) = (
        row[0] for row in expected_fits.best_of_restarts(Tables(odd_tables)) if row[-1]
    )
    (best,) = Tables(odd_tables).tall().learn(1, r=8, seed=seed)
    assert frames.values(saved_by(reports.best_of_restarts, "atoms")) == pytest.approx(
        best.u
    )
    assert frames.values(*read_tables(spark, tmp_path, "codes")) == pytest.approx(
        best.z
    )


def test_refined_atom_codes_are_saved(saved_by, odd_tables):
    sparse = Tables(odd_tables).matrix("sparse_cells")
    initial_atoms = (
        Tables(odd_tables).vectors("row_vectors", "atom_id", sparse).values()
    )
    expected = [
        model.fit_atom(sparse.values, atom, sparse.eighth, 0.01).z
        for atom in initial_atoms
    ]
    codes = saved_by(factorizations.refine_given_atoms, "codes")
    assert frames.as_matrix(codes) == pytest.approx(np.array(expected))


def test_supplier_atoms_are_saved(saved_by, odd_tables):
    line_items = Tables(odd_tables).records(
        "lineitem", "l_suppkey", "l_partkey", "l_quantity"
    )
    expected = [atom.u for atom in Matrix.of_cells(line_items).learn(2, epsilon=0.1)]
    atoms = saved_by(factorizations.factorize_supplier_parts, "atoms")
    assert frames.as_matrix(atoms, column="l_suppkey") == pytest.approx(
        np.array(expected)
    )


def test_user_codes_are_saved(saved_by, odd_tables):
    events = Tables(odd_tables).records("events", "ts", "user_id", "value")
    daily_cells = (
        ((ts.date() - expected_fits.EPOCH).days, *rest) for ts, *rest in events if ts
    )
    expected = [atom.z for atom in Matrix.of_cells(daily_cells).learn(2, epsilon=0.1)]
    codes = saved_by(factorizations.factorize_daily_activity, "codes")
    assert frames.as_matrix(codes, column="user_id") == pytest.approx(
        np.array(expected)
    )
