"""Load the input tables as dense NumPy matrices without using Spark."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

from tests.support import model

DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass
class Matrix:
    values: np.ndarray
    row_ids: list[int]
    col_ids: list[int]
    is_absent: np.ndarray | None = None

    @classmethod
    def of_cells(cls, records: Iterable[tuple]) -> "Matrix":
        valid = [
            record
            for record in records
            if None not in record and math.isfinite(record[2])
        ]
        row_ids, rows = np.unique([record[0] for record in valid], return_inverse=True)
        col_ids, columns = np.unique(
            [record[1] for record in valid], return_inverse=True
        )
        values = np.zeros((len(row_ids), len(col_ids)))
        np.add.at(values, (rows, columns), [record[2] for record in valid])
        is_absent = np.ones(values.shape, bool)
        is_absent[rows, columns] = False
        return cls(values, row_ids.tolist(), col_ids.tolist(), is_absent)

    @property
    def eighth(self) -> int:
        return max(1, round(len(self.col_ids) / 8))

    def rows_where(self, mask: np.ndarray) -> "Matrix":
        return Matrix(
            self.values[mask], np.array(self.row_ids)[mask].tolist(), self.col_ids
        )

    def learn(
        self, n_atoms: int, r: int | None = None, epsilon=0.01, seed=42, **options
    ):
        init_vectors = (
            model.hashed_draws(seed, atom, self.row_ids) for atom in range(n_atoms)
        )
        return model.factorize(
            self.values, init_vectors, r or self.eighth, epsilon, **options
        )

    def factor_rows(
        self, atoms: list[model.Atom], atom_ids: Iterable[int] | None = None
    ) -> list:
        rows = []
        for atom_id, atom in zip(atom_ids or range(len(atoms)), atoms, strict=True):
            rows += [
                ("D", atom_id, *entry)
                for entry in zip(self.row_ids, atom.u, strict=True)
            ]
            rows += [
                ("Z", atom_id, *entry)
                for entry in zip(self.col_ids, atom.z, strict=True)
            ]
        return rows

    def completed_rows(self, n_atoms: int) -> list[tuple]:
        imputed = self.values + self.is_absent * self.values.mean(
            axis=0, where=~self.is_absent
        )
        fitted = (
            imputed
            - Matrix(imputed, self.row_ids, self.col_ids).learn(n_atoms)[-1].residual
        )
        return self.cell_rows(imputed + self.is_absent * fitted, self.is_absent)

    def suggestion_rows(self, n_atoms: int, top: int, **options) -> list[tuple]:
        atoms = self.learn(n_atoms, **options)
        scores = self.is_absent * sum(np.outer(atom.u, atom.z) for atom in atoms)
        return [
            (row_id, rank, self.col_ids[column], row_scores[column])
            for row_id, row_scores in zip(self.row_ids, scores, strict=True)
            for rank, column in enumerate(
                np.argsort(-row_scores, kind="stable")[:top], 1
            )
            if row_scores[column] > 1e-9
        ]

    def cell_rows(self, *arrays: np.ndarray) -> list[tuple]:
        return [
            (self.row_ids[i], self.col_ids[j], *(array[i, j] for array in arrays))
            for i, j in np.ndindex(self.values.shape)
        ]


def numbers_of(line: str | None) -> list[float] | None:
    tokens = re.findall(r"\S+", line or "", re.ASCII)
    if tokens and all(
        DECIMAL_PATTERN.fullmatch(token) and math.isfinite(float(token))
        for token in tokens
    ):
        return [float(token) for token in tokens]
    return None


@dataclass
class Tables:
    folder: str

    def records(self, table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{self.folder}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values(), strict=True))

    def matrix(self, table: str) -> Matrix:
        return Matrix.of_cells(self.records(table, "row_id", "col_id", "value"))

    def vectors(
        self, table: str, id_column: str, align_to: Matrix
    ) -> dict[int, np.ndarray]:
        matrix = Matrix.of_cells(self.records(table, id_column, "row_id", "value"))
        entries = (
            dict(zip(matrix.col_ids, vector, strict=True)) for vector in matrix.values
        )
        return {
            vector_id: np.array(
                [vector.get(row_id, 0.0) for row_id in align_to.row_ids]
            )
            for vector_id, vector in zip(matrix.row_ids, entries, strict=True)
        }

    def tall_lines(self) -> list[tuple]:
        return sorted(
            set(self.records("tall_lines", "file_name", "byte_offset", "line"))
        )

    def tall(self) -> Matrix:
        parsed = enumerate(numbers_of(line) for *_, line in self.tall_lines())
        rows = {
            row_id: numbers
            for row_id, numbers in parsed
            if numbers and len(numbers) == 32
        }
        return Matrix(np.array(list(rows.values())), list(rows), list(range(32)))

    def batch_matrices(self) -> dict[int, list]:
        lines = set(self.records("batch_lines", "matrix_id", "byte_offset", "line"))
        matrices = defaultdict(list)
        for matrix_id, _, line in sorted(lines):
            matrices[matrix_id].append(numbers_of(line))
        return matrices
