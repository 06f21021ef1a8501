"""Shared query parameters and readers that map the input tables to the library's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparseatoms.learning.settings import FitSettings
from sparseatoms.operators.lines import LINE_KEYS, parse_valid_rows
from sparseatoms.sources.tables import read_table
from sparseatoms.sources.text_matrix import TextMatrix, read_text_matrix

SEED = 42

TALL_WIDTH = 32
TALL_FIT_SETTINGS = FitSettings(nonzero_fraction=1 / 4, epsilon=0.01)

NONZERO_FRACTION = 1 / 8
DEFAULT_FIT_SETTINGS = FitSettings(NONZERO_FRACTION, epsilon=0.01)
COARSE_FIT_SETTINGS = FitSettings(NONZERO_FRACTION, epsilon=0.1)

ATOM_KEYS = ("atom_id",)


def read_tall_matrix(spark: SparkSession, sf_dir: str) -> TextMatrix:
    return read_text_matrix(
        spark, read_table(spark, sf_dir, "tall_lines"), n_cols=TALL_WIDTH
    )


def tall_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid parsed lines keyed by file and offset, for queries that need no row numbers."""
    lines = (
        read_table(spark, sf_dir, "tall_lines").select(*LINE_KEYS, "line").distinct()
    )
    return parse_valid_rows(lines, TALL_WIDTH)


def read_tall_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "tall_templates").withColumnRenamed(
        "template_id", "code_id"
    )


def read_embedding_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "embeddings").toDF("row_id", "vals")


def row_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "row_vectors").withColumnRenamed("row_id", "idx")


def col_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "col_vectors").withColumnRenamed("col_id", "idx")


def wide_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "wide_signals").withColumnRenamed("row_id", "idx")
