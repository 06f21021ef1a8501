"""Training corpus pipeline: quality filtering, language ID, deduplication, decontamination, mixing.

Each stage takes the session, the previous stage's output and the table directory. All stages
except the last return `DOCUMENT_COLUMNS`.

Every stage processes text of any length without truncation, drops extra columns regardless of
name, and returns empty output for empty input. Documents are never dropped just because `lang`,
`source` or `n_chars` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sparseatoms.llm.decontamination import remove_contaminated
from sparseatoms.llm.language import fit_language_model, keep_identified
from sparseatoms.llm.mixing import (
    mix_sources,
    extract_mixed_texts,
    assign_cyclic_weights,
    compute_word_counts,
)
from sparseatoms.llm.quality import clean_lines
from sparseatoms.llm.queries import SOURCE_WEIGHTS, is_held_out
from sparseatoms.llm.similarity import drop_near_duplicates
from sparseatoms.llm.tables import read_table
from sparseatoms.plans.lineage import scratch_folder
from sparseatoms.sources.folders import ScratchFolder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules, and recompute `n_chars`.

    Documents with null or empty text are dropped. Rows are evaluated independently, so duplicate
    rows get the same result.
    """
    passed_docs = clean_lines(docs.select(DOCUMENT_COLUMNS)).where("kept")
    cleaned_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("bigint"),
    }
    return passed_docs.withColumns(cleaned_columns).select(DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a language learned from the labeled documents.

    Text with no letters, or in a script absent from the training data, is dropped. Rows are
    classified independently and need no label or id; `lang` is not modified. If there are no
    labeled documents to train on, every document containing a letter is kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs.where(~is_held_out()))
    return (
        keep_identified(docs, model)
        if model.languages
        else docs.where(r"text RLIKE '\\p{L}'")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping all rows with the smallest id in each cluster.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null and empty texts are kept.

    Rows with the same id are dropped together. Rows with a null id are checked individually.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return remove_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight, returning text chunks to be read in `slot` and `position` order.

    A long document spans multiple slots. Rows with no words or a null id produce no chunks, and
    duplicate ids are counted once.
    """
    word_counts = compute_word_counts(docs)
    mix = mix_sources(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    chunks = extract_mixed_texts(docs.select(DOCUMENT_COLUMNS), mix)
    return chunks.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_copy),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. An empty table produces an empty mix.

    Each stage's output is materialized under the checkpoint directory, read back as input to the
    next stage, and deleted once that stage's output is written.
    """
    scratch = ScratchFolder(spark, scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_dir = scratch.create(name)
        result.write.parquet(scratch.path_of(stage_dir))
        docs = spark.read.schema(result.schema).parquet(scratch.path_of(stage_dir))
        scratch.remove_created(except_for={stage_dir})
    return docs
