"""Fit a word-level language classifier on a bounded sample and apply it to full documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from sparseatoms.llm.batches import apply_to_texts
from sparseatoms.llm.columns import sanitize_text, expand_struct
from sparseatoms.llm.language.model import LanguageModel, tokenize_words
from sparseatoms.llm.memory import release_memory
from sparseatoms.llm.words import expand_runs
from sparseatoms.plans.joins import lookup_join
from sparseatoms.plans.lineage import checkpoint_with_size

UNDETERMINED = "und"

# Bytes of text per batch = BATCH_BUDGET // max(number of languages, 4).
BATCH_BUDGET = 8 << 20

PREDICTION_TYPE = (
    "struct<lang_pred string, score double,"
    " spans array<struct<lang string, first_word bigint, n_words bigint>>>"
)


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 4_000,
    excerpt_chars: int = 1_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on `labelled` (`text`, `lang`), ignoring rows where either is null.

    Training uses a stratified sample of at most `sample_size` distinct texts, roughly balanced
    across languages. Each text contributes up to `excerpt_chars` characters from a random offset.
    The sample is independent of row order and partitioning. Any number of languages is supported,
    provided `sample_size` is large enough to include some texts from each.
    """
    valid_df = labelled.select("text", "lang").dropna()
    lang_counts = checkpoint_with_size(
        valid_df.groupBy("lang").agg(approx_count_distinct("text").alias("count"))
    )
    text_hash = pmod(xxhash64("text", lit(seed)), lit(1 << 52))
    start = 1 + text_hash % greatest(length("text") - excerpt_chars + 1, lit(1))
    sample = (
        lookup_join(valid_df, lang_counts, ["lang"])
        .withColumn("expected_rank", text_hash / (1 << 52) * col("count"))
        .where(col("expected_rank") * lang_counts.n_rows <= sample_size)
        .withColumn(
            "text", substring(sanitize_text("text"), start.cast("int"), excerpt_chars)
        )
        .distinct()
        .orderBy("expected_rank", "lang", "text")
        .limit(sample_size)
        .toArrow()
    )
    model = LanguageModel.fit(
        sample["text"].to_pylist(), sample["lang"].to_pylist(), seed
    )
    release_memory()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language prediction columns, computed solely from each row's full `text`.

    - `lang_pred`: the language with the highest expected word count; ties go to the first.
    - `score`: that language's expected fraction of the words, from 0 to 1. Words are weighted by
      how familiar their spelling is from training, so text in an unseen script scores about 0.
    - `spans`: `lang`, `first_word` and `n_words` for each run of consecutive words with the same
      most likely language.

    Null texts and texts without letters get `UNDETERMINED` and a score of 0, as do all texts if the
    model has no languages. The row count is preserved, and columns with these names are replaced.
    """
    return expand_struct(docs, _prediction_column(docs.sparkSession, model))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose identified language scores at least `min_score`, adding no columns."""
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    batch_bytes = BATCH_BUDGET // max(len(model.languages), 4)
    return apply_to_texts(
        spark, "text", lambda: partial(_predict, model), PREDICTION_TYPE, batch_bytes
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    words = tokenize_words(pc.if_else(is_classifiable, texts, ""))
    marginals, familiarity = (
        model.label(words) if len(words.starts) else (np.zeros((0, 1)), 0)
    )
    doc_idx, positions = expand_runs(words.counts)
    expected_counts = np.stack(
        [np.bincount(doc_idx, probs, len(texts)) for probs in marginals.T], axis=1
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    top_lang = np.where(
        words.counts > 0, expected_counts.argmax(axis=1), len(model.languages)
    )
    top_lang_probs = marginals[np.arange(len(doc_idx)), top_lang[doc_idx]]
    weighted_counts = np.bincount(doc_idx, top_lang_probs * familiarity, len(texts))
    score = np.minimum(weighted_counts / np.maximum(words.counts, 1), 1).round(4)

    labels = marginals.argmax(axis=1)
    starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
    spans = pa.StructArray.from_arrays(
        [
            languages.take(labels[starts]),
            positions[starts],
            np.diff(starts, append=len(labels)),
        ],
        ["lang", "first_word", "n_words"],
    )
    offsets = np.searchsorted(doc_idx[starts], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.StructArray.from_arrays(
        [languages.take(top_lang), score, pa.ListArray.from_arrays(offsets, spans)],
        ["lang_pred", "score", "spans"],
    )
