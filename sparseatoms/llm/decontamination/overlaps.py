"""Find overlaps between documents and a benchmark, and flag or remove contaminated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from sparseatoms.llm.decontamination.index import BenchmarkIndex
from sparseatoms.llm.decontamination.rule import OverlapRule
from sparseatoms.plans.joins import unskewed_lookup_join, many_to_many_join


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find passages shared by `docs` (`doc_id`, `text`) and `benchmark` (`item_id`, `text`).

    Returns one row per document-item alignment: `doc_id`, `item_id`, the `first_word` and
    `last_word` of its overlaps in the document, and the `item_word` aligned with `first_word`.
    A prompt shared by all items produces a row per item; `flag_contaminated` avoids this fan-out.

    Words are lowercased alphanumeric runs, or single characters in scripts written without spaces.
    They are zero-indexed and compared by 64-bit hash. Texts are never truncated, texts with no
    words never match, and other columns are ignored. Rows with a duplicate id are treated as one
    document or item. A row with a null `doc_id` is identified by a hash of its text.
    """
    index = BenchmarkIndex.of(benchmark, rule)
    matches = index.hits(_select_texts(docs), index.entries).where("is_match")
    windows = matches.select("doc", "doc_word", "words").distinct()
    aligned = many_to_many_join(windows, index.places, ["words"])
    spans = aligned.groupBy("doc", "item_id", expr("doc_word - item_word")).agg(
        F.min("doc_word").alias("first_word"),
        F.max(expr("doc_word + size(words) - 1")).alias("last_word"),
        F.min("item_word").alias("item_word"),
    )
    return spans.select("doc.doc_id", "item_id", "first_word", "last_word", "item_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and overlap details for every row of `docs`.

    `first_item` is the smallest overlapping `item_id`, or null. `overlap_words` is the number of
    document words covered by any overlap. An empty benchmark flags nothing. Edge cases are handled
    as in `find_overlaps`, so rows with a duplicate `doc_id` get the same result.
    """
    spans = (
        _find_matches(docs, benchmark, rule)
        .groupBy("doc", "doc_word")
        .agg(
            F.max(expr("doc_word + size(words)")).alias("end"),
            F.min("first_item").alias("item"),
        )
    )
    window_spec = Window.partitionBy("doc").orderBy("doc_word")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = greatest(col("end") - greatest(prev_max_end, "doc_word"), lit(0))
    flagged = (
        spans.withColumn("n_new", n_new)
        .groupBy("doc")
        .agg(F.min("item").alias("first_item"), F.sum("n_new").alias("overlap_words"))
    )
    # Re-read the text only for rows with a null id, which need it for their join key.
    with_id = docs.select("doc_id", lit("").alias("text")).where("doc_id IS NOT NULL")
    doc_keys = with_id.union(
        docs.select("doc_id", "text").where("doc_id IS NULL")
    ).select(_doc_key())
    return unskewed_lookup_join(doc_keys, flagged, ["doc"], "left").selectExpr(
        "doc.doc_id",
        "overlap_words IS NOT NULL AS contaminated",
        "first_item",
        "coalesce(overlap_words, 0) AS overlap_words",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, preserving all columns."""
    flagged = _find_matches(docs, benchmark, rule).select("doc").distinct()
    keyed_docs = docs.select(_doc_key(), struct("*").alias("row"))
    return unskewed_lookup_join(keyed_docs, flagged, ["doc"], "left_anti").select(
        "row.*"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    index = BenchmarkIndex.of(benchmark, rule)
    return index.hits(_select_texts(docs), index.classes).where("is_match")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_key(), "text")


def _doc_key() -> Column:
    text_hash = when(isnull("doc_id"), xxhash64("text"))
    return struct("doc_id", text_hash.alias("digest")).alias("doc")
