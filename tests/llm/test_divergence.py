import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sparseatoms.llm.divergence import (
    AuditSettings,
    IndexLimits,
    audit,
    audit_sources,
    runs,
    term_frequencies,
)
from sparseatoms.plans.arrow import report_table
from tests.llm.support import make_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCASTS

DOCUMENTS_SCHEMA = "lang string, source string, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TINY_INDEX_LIMITS = IndexLimits(block_bytes=3_000, page_postings=5, fan_in=4)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def corpus() -> list[tuple]:
    """Generate synthetic documents skewed toward one source. Some groups have no frequent terms."""
    rng = random.Random(0)
    tokens = [
        *"a b A ab Ab abc É é 😀 ｚ x\xa0y z1z it's \x00 _ 7".split(" "),
        *"cdefghijklm",
    ]
    rows = [
        (
            rng.choice(["en", "en", "de", None, "", "a\0b"]),
            rng.choice(["web"] * 6 + ["books", "Wiki", "😀", "ｚ", None, ""]),
            " ".join(
                rng.choices(tokens, range(len(tokens), 0, -1), k=rng.randrange(25))
            ),
        )
        for _ in range(300)
    ]
    rows += [
        ("en", "numbers", "1 2 3"),
        ("en", "nothing", None),
        ("en", "web", "a b " * 100_000),
    ]
    rows += [
        ("rare", "one", "a b"),
        ("rare", "two", "a"),
        *[("alone", "only", "a b")] * 12,
    ]
    return rows + rows[:20]


def brute_force_audit(rows: list[tuple], min_docs: int = 10):
    """Compute reference probabilities and divergences over all terms that meet min_docs."""
    docs_by_lang = defaultdict(list)
    for lang, source, text in rows:
        docs_by_lang[lang or ""].append((source or "", extract_terms(text)))
    for lang, docs in docs_by_lang.items():
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        vocab = [term for term, n in doc_freqs.items() if n >= min_docs]
        counts = defaultdict(Counter)
        for source, terms in docs:
            counts[source].update(terms)
            counts[None].update(terms)
        smoothed_totals = {
            group: sum(term_counts[term] + 2 for term in vocab)
            for group, term_counts in counts.items()
        }
        p = {
            g: {t: 1 + 10**9 * (counts[g][t] + 2) // smoothed_totals[g] for t in vocab}
            for g in counts
        }
        q, sources = p[None], counts.keys() - {None}
        for source in sources:
            source_probs = p[source]
            pair_scores = {
                other: sum(divergence_term(source_probs[t], p[other][t]) for t in vocab)
                for other in sources
            }
            del pair_scores[source]
            terms = {
                t: divergence_term(source_probs[t], q[t])
                for t in vocab
                if counts[source][t] and source_probs[t] > q[t]
            }
            yield from ((lang, source, "pair", *row) for row in ranked(pair_scores))
            yield from ((lang, source, "term", *row) for row in ranked(terms)[:10])


def divergence_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def ranked(scores: dict[str, int]) -> list[tuple]:
    sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [(item, scores[item], rank) for rank, item in enumerate(sorted_items, 1)]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["small", "large"])
def test_audit_matches_brute_force(spark, configure, settings):
    configure(settings)
    docs = with_conflicting_columns(
        report_table(spark, corpus(), DOCUMENTS_SCHEMA),
        "term",
        "count",
        "value",
        "rank",
    )
    assert_same_rows(audit_sources(docs), brute_force_audit(corpus()))


@pytest.mark.parametrize("tile_sources", [1, 6])
def test_tiled_audit_matches_brute_force(spark, tile_sources):
    rows = corpus() + [
        ("en", f"site {k % 40}", f"a b {make_prose(k, 30)}") for k in range(200)
    ]
    limits = IndexLimits(tile_sources=tile_sources)
    actual = audit_sources(report_table(spark, rows, DOCUMENTS_SCHEMA), limits=limits)
    assert_same_rows(actual, brute_force_audit(rows))


def test_term_shared_by_all_sources_is_split_into_bounded_tiles(spark):
    postings = spark.range(3_000).selectExpr(
        "'en' lang", "'the' term", "string(id) source", "2 p", "1 p0", "3000 n_sources"
    )
    pair_count_expr = (
        "size(users) * if(low = high, (size(users) - 1) / 2, size(others))"
    )
    tiles = audit._tiles(postings, 100)
    max_tile_size, total_pairs = tiles.selectExpr(
        "max(size(users) + size(others))", f"sum({pair_count_expr})"
    ).first()
    assert max_tile_size < 300 and total_pairs == 3_000 * 2_999 / 2


def test_term_frequencies_match_reference_after_multiple_spills_and_merges(spark):
    counts = Counter()
    doc_freqs = Counter()
    lang_counts = Counter()
    lang_doc_freqs = Counter()
    for lang, source, text in corpus():
        for term, n in Counter([*extract_terms(text), ""]).items():
            term_key = lang or "", term
            counts[*term_key, source or ""] += n
            doc_freqs[*term_key, source or ""] += 1
            lang_counts[term_key] += n
            lang_doc_freqs[term_key] += 1
    n_sources = Counter(key[:2] for key in counts)
    expected = [
        (*key, counts[key], doc_freqs[key], lang_counts[key[:2]], n_sources[key[:2]])
        for key in counts
        if lang_doc_freqs[key[:2]] >= 3 or not key[1]
    ]
    assert_same_rows(
        term_frequencies(
            report_table(spark, corpus(), DOCUMENTS_SCHEMA), 3, TINY_INDEX_LIMITS
        ),
        expected,
    )


def test_merge_reads_ahead_at_most_one_page_per_run():
    pages = []
    for seed in range(6):
        block = runs.PostingsBlock()
        block.add(
            pa.record_batch(
                {"lang": ["aa"], "source": ["web"], "text": [make_prose(seed, 900)]}
            )
        )
        pages += runs.paginate_run(block.sorted_run(), 10)
    pages.sort(key=lambda page: page["key"][0].as_py())
    n_read, keys = 0, []

    def read_pages():
        nonlocal n_read
        for n_read, page in enumerate(pages, 1):
            yield runs.deserialize_page(runs.serialize_page(page))

    for merged in runs.merge_runs(read_pages(), 25):
        keys += merged["key"].to_pylist()
        assert (
            sum(page["key"][-1].as_py() > keys[-1] for page in pages[:n_read]) <= 6 + 1
        )
    assert keys == sorted({key for page in pages for key in page["key"].to_pylist()})


def test_share_is_exact_when_product_exceeds_64_bits(spark):
    count = 7 * 10**12 + 1
    n_tokens = 3 * 10**13
    n_terms = 10**9 + 7
    share_expr = AuditSettings().share(str(count), str(n_tokens))
    (actual,) = spark.sql(
        f"SELECT {share_expr} FROM (SELECT {n_terms}L AS n_terms)"
    ).first()
    assert actual == 1 + 10**9 * (count + 2) // (n_tokens + 2 * n_terms)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(report_table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
