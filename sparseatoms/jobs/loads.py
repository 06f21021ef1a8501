"""Incrementally load readings into a stored matrix and refit the atom learned from it."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sparseatoms.functions.numbers import is_finite
from sparseatoms.learning.dictionary import Dictionary
from sparseatoms.learning.fit import learn_atom
from sparseatoms.learning.layout import ExpansionRequest
from sparseatoms.learning.prepare import prepare_matrix
from sparseatoms.learning.settings import FitSettings
from sparseatoms.learning.starts import GivenVectors, HashedStarts
from sparseatoms.operators.vectors import filter_finite_records
from sparseatoms.plans.parallel import run_concurrently
from sparseatoms.sources.batch_tables import AppendOnlyTable, UpsertTable
from sparseatoms.sources.folders import VersionStore
from sparseatoms.sources.tables import READINGS_SCHEMA, save_tables


class MatrixStore:
    """A matrix stored as a `cells` table, with a `quarantine` table for invalid readings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.cells = UpsertTable(
            spark,
            f"{path}/cells",
            "row_id bigint, col_id bigint, value double, n_records bigint, last_loaded_on date",
            merge={"value": F.sum, "n_records": F.sum, "last_loaded_on": F.max},
        )
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine", READINGS_SCHEMA)

    def merge(self, load_id: str, readings: DataFrame) -> bool:
        """Upsert finite readings, summing values per cell, and quarantine the rest.

        Idempotent: returns False without making changes if `load_id` was already applied.
        """
        updates = filter_finite_records(readings).selectExpr(
            "row_id",
            "col_id",
            "value",
            "1L AS n_records",
            "date(loaded_at) AS last_loaded_on",
        )
        invalid_readings = readings.where(f"NOT {is_finite('value')}")
        applied, _ = run_concurrently(
            self.spark,
            partial(self.cells.upsert, load_id, updates),
            partial(self.quarantine.append, load_id, invalid_readings),
        )
        return applied


def split_by_week(readings: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield (Monday's ISO date, readings) for each calendar week of `loaded_at`, oldest first.

    Only the distinct weeks are collected to the driver. Each week uses a range filter on
    `loaded_at`, so the scan can skip files from other weeks.
    """
    loaded_at = col("loaded_at")
    loaded_at_type = readings.schema["loaded_at"].dataType
    week_starts = (
        readings.selectExpr("trunc(date(loaded_at), 'week')").distinct().collect()
    )
    for (week_start,) in sorted(week_starts):
        start, end = (
            lit(day).cast(loaded_at_type)
            for day in (week_start, week_start + timedelta(weeks=1))
        )
        yield week_start.isoformat(), readings.where(
            (loaded_at >= start) & (loaded_at < end)
        )


class AtomStore:
    """Versioned store for a growing matrix's atom and code. A refit replaces both atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def refit(self, matrix: DataFrame, settings: FitSettings, seed: int) -> None:
        """Fit the atom to the current matrix.

        The first fit is initialized from `seed`. Later fits warm-start from `S @ z`, where z is
        the stored code, which covers new rows and saves most of the iterations.
        """
        if self._versions.latest() is None:
            initial_vectors = [HashedStarts(seed, [0])]
            codes = []
        else:
            initial_vectors = []
            codes = [GivenVectors(self.code(), "atom", [0])]
        with prepare_matrix(matrix, initial_vectors, codes) as prepared:
            (initial_vector,) = prepared.starts or prepared.expand(
                [ExpansionRequest(*prepared.given_codes)]
            )
            fit = learn_atom(prepared, settings, initial_vector)
            dictionary = Dictionary(prepared, [fit])
            with self._versions.adding() as version:
                save_tables(
                    version.path, atom=dictionary.atoms(), code=dictionary.codes()
                )
                version.notes.update(fit.outcome._asdict())

    def atom(self) -> DataFrame:
        return self._read("atom")

    def code(self) -> DataFrame:
        return self._read("code")

    def _read(self, table: str) -> DataFrame:
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(
                f"no atom is stored in {self._versions.folder.path}"
            )
        reader = self.spark.read.schema("atom int, idx bigint, value double")
        return reader.parquet(f"{latest.path}/{table}")
