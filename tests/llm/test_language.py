import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from sparseatoms.llm.language import (
    crf,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from sparseatoms.llm.language.crf import Posterior
from sparseatoms.llm.language.model import LanguageModel, tokenize_words
from sparseatoms.llm.words import HASH_MULTIPLIER
from sparseatoms.plans.arrow import report_table
from tests.llm.support import (
    SYLLABLES,
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled texts in three synthetic languages, one of them underrepresented."""
    langs = ["aa"] * 400 + ["bb"] * 100 + ["cc"] * 5
    rows = [(make_prose(k, 40, lang), lang) for k, lang in enumerate(langs)]
    return report_table(
        spark, [*rows, (None, "aa"), ("kako", None), ("123", "digits")], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=120)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1])
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=7)
    transition_positions = [1, 3, 4, 5]

    def count_features(labelling):
        one_hot = np.eye(3)[list(labelling)]
        return one_hot, sum(
            np.outer(one_hot[i - 1], one_hot[i]) for i in transition_positions
        )

    one_hot, transition_counts = map(
        np.array, zip(*map(count_features, product(range(3), repeat=7)), strict=True)
    )
    weights = np.exp(
        (one_hot * scores).sum(axis=(1, 2))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )
    posterior = Posterior(scores, transitions, lengths)
    assert posterior.marginals == pytest.approx(np.average(one_hot, 0, weights))
    expected = np.average(transition_counts, 0, weights) - count_features(labels)[1]
    assert posterior.gradients(labels)[1] == pytest.approx(expected)


@pytest.mark.parametrize("stretch", [1, 7, 512])
@pytest.mark.parametrize(
    "evidence", [3, 0.01, 0], ids=["clear", "faint", "only at the ends"]
)
def test_chunked_posterior_matches_unchunked(monkeypatch, stretch, evidence):
    rng = np.random.default_rng(0)
    lengths = np.array([1_300, 0, 1, 512, 513, 14])
    scores = evidence * rng.normal(size=(lengths.sum(), 3))
    scores[[0, 1_299]] = [9, 0, 0], [0, 4, 0]
    transitions = 9 * np.eye(3) + rng.normal(size=(3, 3))
    labels = rng.integers(3, size=len(scores))
    monkeypatch.setattr(crf, "STRETCH", len(scores))
    unchunked = Posterior(scores, transitions, lengths)
    monkeypatch.setattr(crf, "STRETCH", stretch)
    chunked = Posterior(scores, transitions, lengths)
    np.testing.assert_allclose(chunked.marginals, unchunked.marginals, rtol=1e-10)
    np.testing.assert_allclose(
        chunked.gradients(labels)[1], unchunked.gradients(labels)[1], atol=1e-8
    )


def test_identifies_language_of_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 30
    texts = [
        make_prose(f"new {k}", 3 + k, lang).upper() for k, lang in enumerate(langs)
    ]
    rows = collect_sorted(identify_languages(documents(spark, texts), model))
    assert model.languages == list(SYLLABLES)
    assert [row["lang_pred"] for row in rows] == langs and min(
        row["score"] for row in rows
    ) > 0.8


def test_detects_language_spans_and_scores_full_text(spark, model):
    text = " ".join(
        [
            make_prose(1, 3_000, "aa"),
            make_prose(2, 6_000, "bb"),
            make_prose(3, 1_000, "cc"),
        ]
    )
    (row,) = collect_sorted(identify_languages(documents(spark, [text]), model))
    spans = [tuple(span.values()) for span in row["spans"]]
    assert spans == [("aa", 0, 3_000), ("bb", 3_000, 6_000), ("cc", 9_000, 1_000)]
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.6, abs=0.01))
    assert np.array_equal(model.transitions.argmax(axis=1), range(3))


def test_rejects_texts_without_letters_or_dominant_language(spark, model):
    mixed = " ".join(make_prose(1, 30, lang) for lang in SYLLABLES)
    docs = documents(spark, [None, "", "12 + 3 € \u0301", mixed, make_prose(1, 30)])
    predictions = [
        (row["lang_pred"], row["score"])
        for row in collect_sorted(identify_languages(docs, model))
    ]
    assert predictions[:3] == [("und", 0)] * 3
    assert [row["doc_id"] for row in collect_sorted(keep_identified(docs, model))] == [
        4
    ]


def reference_word_scores(model: LanguageModel, word: str) -> np.ndarray:
    """Compute a word's per-language scores by looking up each hashed feature individually."""
    data = word.encode()
    hashes = tokenize_words(pa.array([word])).hashes()
    word_features = [int(hashes[0]), int(model.lexicon.find(hashes)[0])]
    word_features += [
        int.from_bytes(affix, "little")
        for n in (1, 2, 3, 4)
        for affix in (data[:n], data[-n:])
    ]
    features = [(kind, value, 1) for kind, value in enumerate(word_features)]
    for kind, n in enumerate((2, 4), len(word_features)):
        ngrams = (int.from_bytes(data[i : i + n], "little") for i in range(len(data)))
        features += [(kind, ngram, len(data) ** -0.5) for ngram in ngrams]
    n_buckets = len(model.weights)
    return sum(
        weight
        * model.weights[
            (value + (kind << 40)) * int(HASH_MULTIPLIER) % 2**64 * n_buckets >> 64
        ]
        for kind, value, weight in features
    )


def test_predictions_match_brute_force_marginals(spark, model):
    texts = ["ka ber ни", "tomi Lich ge ko", "rima", "schka miung лако na su"]
    for text, row in zip(
        texts, collect_sorted(identify_languages(documents(spark, texts), model))
    ):
        tokens = text.lower().split()
        scores = [reference_word_scores(model, word) for word in tokens]
        marginals = np.zeros((len(tokens), 3))
        for labels in product(range(3), repeat=len(tokens)):
            total = sum(
                word_scores[label] for word_scores, label in zip(scores, labels)
            )
            total += model.transitions[labels[:-1], labels[1:]].sum()
            marginals[range(len(tokens)), labels] += np.exp(float(total))
        marginals /= marginals[0].sum()
        byte_bigrams = [pairwise(word.encode() + b"\0") for word in tokens]
        coverage = [
            np.mean([model.is_learned[a + 256 * b] for a, b in pairs])
            for pairs in byte_bigrams
        ]
        best_label = marginals.sum(axis=0).argmax()
        assert row["lang_pred"] == model.languages[best_label]
        assert row["score"] == pytest.approx(
            np.mean(marginals[:, best_label] * coverage), abs=1e-3
        )


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    row = identify_languages(
        documents(spark, [make_prose(1, 9, "cc")]), uniform_model
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3, abs=1e-3))


def test_unknown_scripts_score_low_despite_mislabelled_example(spark):
    foreign = [
        "Η γλώσσα αυτή είναι άγνωστη στο μοντέλο.",
        "هذه لغة لا يعرفها النموذج",
        "这种语言很陌生。",
    ]
    texts = [make_prose(k, 40) for k in range(200)]
    model = LanguageModel.fit(
        [*texts, foreign[0], make_prose(0, 400, "bb")], ["aa"] * 201 + ["bb"]
    )
    docs = documents(
        spark, [*foreign, make_prose(1, 30, "cc"), f"{make_prose(1, 30)} {foreign[0]}"]
    )
    *unknown_scores, mixed_score = (
        row["score"] for row in collect_sorted(identify_languages(docs, model))
    )
    assert max(unknown_scores) < 0.1 and mixed_score == pytest.approx(30 / 37, abs=0.02)
    assert [row["doc_id"] for row in collect_sorted(keep_identified(docs, model))] == [
        4
    ]


def test_model_scales_to_hundreds_of_languages(spark):
    def make_text(lang: int, seed: int) -> str:
        vocabulary = words(f"language {lang}", 6, "bb")
        return " ".join(random.Random(seed).choices(vocabulary, k=8))

    examples = [
        (make_text(lang, seed), f"l{lang}") for lang in range(300) for seed in range(5)
    ]
    model = fit_language_model(report_table(spark, examples, LABELLED_SCHEMA))
    rows = collect_sorted(
        identify_languages(
            documents(spark, [make_text(k, 9) for k in range(300)]), model
        )
    )
    assert len(model.languages) == 300 and model.weights.nbytes <= 32 << 20
    assert np.mean([row["lang_pred"] == f"l{row['doc_id']}" for row in rows]) > 0.97


def test_long_text_is_not_truncated(spark, model):
    text = f"{make_prose(1, 90_000, 'aa')} {make_prose(2, 110_000, 'bb')}"
    row = identify_languages(documents(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.55, abs=0.01))


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(
        with_conflicting_columns(labelled.repartition(3), "count"), sample_size=120
    )
    assert np.array_equal(refitted.weights, model.weights)


def test_handles_edge_case_inputs(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [make_prose(1, 9, "bb")]), "lang", "lang_pred", "score"
    )
    rows = collect_sorted(identify_languages(docs.union(docs), model))
    assert [(row["lang"], row["lang_pred"]) for row in rows] == [("other", "bb")] * 2
    assert identify_languages(documents(spark, []), model).isEmpty()
    for examples, expected in [([], "und"), ([("one text", "xx")], "xx")]:
        small_model = fit_language_model(report_table(spark, examples, LABELLED_SCHEMA))
        assert identify_languages(docs, small_model).first().lang_pred == expected
