"""Queries that run the operators on the standard tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, size, struct

from sparseatoms.llm.decontamination import flag_contaminated
from sparseatoms.llm.divergence import audit_sources
from sparseatoms.llm.extraction import extract_main_text, standard_labeller
from sparseatoms.llm.language import fit_language_model, identify_languages
from sparseatoms.llm.licenses import scan_licenses
from sparseatoms.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    compute_word_counts,
)
from sparseatoms.llm.neighbours import nearest_neighbours
from sparseatoms.llm.quality import clean_lines
from sparseatoms.llm.quantization import compress_vectors
from sparseatoms.llm.similarity import jaccard_components
from sparseatoms.llm.tables import read_table
from sparseatoms.llm.token_counts import count_tokens
from sparseatoms.llm.warc import write_archive
from sparseatoms.plans.joins import with_group_totals
from sparseatoms.plans.lineage import checkpoint_frame, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, standard_labeller()).drop("html")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate language ID accuracy."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model).selectExpr(
        "* EXCEPT (text, spans)", "bigint(size(spans)) AS n_spans"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document and their positions."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs).withColumn(
        "n_detections", size("detections").cast("bigint")
    )
    return scanned.drop("text", "detections")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, look each one up by URL in the index, and summarize the records read."""
    pages = read_table(spark, sf_dir, "pages")
    archive = write_archive(pages, scratch_folder(spark, "archive"))
    return archive.read(archive.find(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and filter decision."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).selectExpr(
        "* EXCEPT (text, clean_text, removed_lines, lost_share)",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "bigint(length(clean_text)) AS clean_chars",
        "lost_share",
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs = read_table(spark, sf_dir, "documents")
    return flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture as large as the corpus."""
    word_counts = compute_word_counts(read_table(spark, sf_dir, "documents"))
    return mix_sources(
        word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    ).documents


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path).drop("text")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each embedding in 16 bytes and report quantization error per vector and per label."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = compress_vectors(vectors)
    # Wrap the label in a struct to make the join null-safe.
    codes = checkpoint_frame(compressed.codes.withColumn("label", struct("label")))
    return with_group_totals(codes, ["label"], label_error="sum(error)").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(compressed.digest()).alias("codebooks_sha256"),
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise source divergence per language and each source's most distinctive terms."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
