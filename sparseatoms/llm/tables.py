"""Read the Parquet tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `tables_dir`.

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `pages`: `page_id`, `url`, `html`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    - `benchmark`: `item_id`, `text`
    - `embeddings`: `vec_id`, `embedding`, `label`
    """
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
