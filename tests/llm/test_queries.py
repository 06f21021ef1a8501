"""Validate the text queries on the sample tables against SQL, labels and Python references."""

import html
import re

import numpy as np
import pandas as pd
import pytest

from sparseatoms.llm import queries, queries_sql
from tests.llm.plain import (
    expected_base_findings,
    measures,
    get_tokenizer_path,
    brute_force_neighbours,
    count_tokens_unchunked,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.losses import losing_executors


@pytest.fixture
def beside_input(spark, sample_tables):
    """Return a helper that runs a query and joins the result one-to-one with its input table."""

    def run_and_join(query, table="documents"):
        input_pdf = pd.read_parquet(f"{sample_tables}/{table}.parquet")
        result_pdf = query(spark, sample_tables).toPandas()
        assert len(result_pdf) == len(input_pdf)
        return input_pdf.merge(result_pdf, validate="one_to_one")

    return run_and_join


@pytest.mark.parametrize(
    "query",
    [
        queries.ngram_jaccard_join,
        queries.warc_round_trip,
        queries.vector_codes,
        queries.source_divergence,
    ],
)
def test_query_matches_sql_under_executor_loss(spark, sample_tables, query):
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), sample_tables)
    with losing_executors(spark):
        assert_same_rows(query(spark, sample_tables), expected)


def test_html_extraction(beside_input):
    for page in beside_input(queries.html_extraction, "pages").itertuples():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert page.text == "\n\n".join(filter(None, blocks))


def test_language_id(beside_input):
    held_out = beside_input(queries.language_id).query("held_out")
    assert (
        len(held_out) > 40 and (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
    )


def test_license_scan(beside_input):
    for doc in beside_input(queries.license_scan).itertuples():
        expected = expected_base_findings(doc.text)
        assert (doc.n_words, doc.base_labels) == (
            expected["n_words"],
            expected["base_labels"],
        )


def test_quality_rules(beside_input, sample_tables):
    docs = beside_input(queries.quality_rules)
    assert all(
        measures(doc["text"]).items() <= doc.items() for doc in docs.to_dict("records")
    )
    labelled = docs.merge(pd.read_parquet(f"{sample_tables}/labels.parquet")).query(
        "not base_failed"
    )
    assert (labelled["kept"] == labelled["quality"]).mean() > 0.97


def test_benchmark_decontamination(beside_input, sample_tables):
    benchmark = pd.read_parquet(f"{sample_tables}/benchmark.parquet")
    items = [" ".join(text.split()) for text in benchmark["text"]]
    for doc in beside_input(queries.benchmark_decontamination).itertuples():
        text = " ".join(doc.text.split())
        assert doc.contaminated == any(item in text for item in items)


def test_source_mixing(beside_input):
    docs = beside_input(queries.source_mixing)
    sources = docs.groupby("source").agg({"target": "first", "taken": "sum"})
    assert all(abs(sources["taken"] - sources["target"]) <= 0.5)
    assert sources["target"].sum() == pytest.approx(
        docs["text"].str.split().str.len().sum()
    )
    assert all(docs["taken"] <= 3 * docs["size"])


def test_token_counts(beside_input):
    docs = beside_input(queries.token_counts)
    expected = count_tokens_unchunked(
        get_tokenizer_path(queries.TOKENIZER_FILE), docs["text"].tolist()
    )
    assert docs["n_tokens"].tolist() == expected


def test_embedding_neighbours_recall_under_executor_loss(spark, sample_tables):
    embeddings_pdf = pd.read_parquet(f"{sample_tables}/embeddings.parquet").sort_values(
        "vec_id"
    )
    assert embeddings_pdf["vec_id"].tolist() == list(range(len(embeddings_pdf)))
    neighbours = brute_force_neighbours(
        np.stack(embeddings_pdf["embedding"]), range(0, len(embeddings_pdf), 20), 20
    )
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in neighbours}
    with losing_executors(spark):
        actual = (
            queries.embedding_neighbours(spark, sample_tables).drop("rank").collect()
        )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)
