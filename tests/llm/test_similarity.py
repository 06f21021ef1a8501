import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from sparseatoms.llm.similarity import (
    Similarity,
    candidates,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    segments,
)
from sparseatoms.llm.similarity.components import connected_components
from sparseatoms.plans.arrow import report_table
from sparseatoms.plans.lineage import checkpoint_with_size
from tests.llm.support import (
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCASTS


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(
        r"\S+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), re.ASCII
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: list, similarity: Similarity
) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def reference_component_labels(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_clusters() -> list[str]:
    """Generate texts of varying length with edited variants above and below the threshold."""
    rng, texts = random.Random(0), []
    for size in (1, 4, 5, 8, 9, 13, 20, 31, 47, 72, 105, 160, 240, 700):
        cluster = [words(size, size)]
        for variant in range(14):
            tokens = list(rng.choice(cluster))
            for _ in range(rng.randrange(2 + size // 45)):
                tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
            delta = rng.randrange(-size // 5, size // 5 + 2)
            cluster.append(
                (tokens + words((size, variant), delta))[: max(len(tokens) + delta, 1)]
            )
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


EDGE_CASE_TEXTS = [None, None, "", " \n", "a b", "A\tB ", "a b", "É", "é", "a\xa0b"]
EDGE_CASE_TEXTS += ["la " * 9, "la " * 90]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(2, 50), Similarity(1, 100)]
)
def test_exact_candidates_include_all_similar_pairs(spark, similarity):
    texts = make_near_duplicate_clusters() + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    sketches = checkpoint_with_size(segments.compute_sketches(docs, similarity))
    singletons_df = docs.selectExpr("*", "doc_id AS standing", "true AS probes")
    candidates_df = candidates.find_exact_candidates(
        singletons_df, sketches, similarity
    )
    pairs = {row[:2] for row in candidates_df.collect()}
    expected = brute_force_similar_pairs(texts, similarity)
    assert expected and expected <= pairs and len(pairs) < 2 * len(expected)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["small", "large"])
def test_components_match_brute_force(spark, configure, settings):
    configure(settings)
    long_text = make_prose(0, 40_000)
    texts = [
        *make_near_duplicate_clusters(),
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        f"{long_text[:99]} {make_prose(1, 40_000)}",
    ]
    labels = reference_component_labels(
        len(texts), brute_force_similar_pairs(texts, Similarity())
    )
    expected = [(k, len(shingles(text, 5)), labels[k]) for k, text in enumerate(texts)]
    assert_same_rows(jaccard_components(documents(spark, texts)), expected)


def test_links_and_link_counts_match_brute_force(spark):
    texts = [
        *make_near_duplicate_clusters(),
        *make_near_duplicate_clusters()[:40] * 2,
        *EDGE_CASE_TEXTS,
    ]
    sets = [shingles(text, 5) for text in texts]
    links = brute_force_similar_pairs(texts, Similarity())
    canonical_ids = [
        texts.index(text) if sets[k] else k for k, text in enumerate(texts)
    ]
    result = jaccard_links(
        with_conflicting_columns(documents(spark, texts), "jaccard", "representative")
    )

    assert_same_rows(
        result.members,
        [(k, len(shingle_set), canonical_ids[k]) for k, shingle_set in enumerate(sets)],
    )
    canonical_pairs = [
        (i, j) for i, j in links if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    scored = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in canonical_pairs
    ]
    assert_same_rows(result.pairs, scored)

    labels = reference_component_labels(len(texts), links)
    n_links = Counter(doc_id for link in links for doc_id in link)
    expected = [
        (k, len(shingle_set), labels[k], n_links[k])
        for k, shingle_set in enumerate(sets)
    ]
    assert_same_rows(result.per_document(), expected)


def test_empty_table_has_no_links(spark):
    result = jaccard_links(documents(spark, []))
    assert result.pairs.isEmpty() and result.per_document().isEmpty()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    original, similarity = words(0, 150), Similarity()
    edits = enumerate([*range(150)] * 4)
    texts = [
        " ".join([*original[:pos], f"own{k}", *original[pos + 1 :]]) for k, pos in edits
    ]
    docs = documents(spark, texts)
    sketches = checkpoint_with_size(segments.compute_sketches(docs, similarity))
    zero_novelty_df = docs.withColumn("novelty", lit(0.0))
    hub_candidates_df = candidates.find_hub_candidates(
        zero_novelty_df, sketches, similarity
    )
    pairs = [row[:2] for row in hub_candidates_df.collect()]
    assert len(pairs) <= 2 * len(texts) and not any(
        reference_component_labels(len(texts), pairs)
    )
    assert candidates.find_ambiguous_texts(
        docs.withColumn("standing", lit(1)), similarity
    ).isEmpty()


@pytest.fixture
def all_that_meet(monkeypatch):
    """Return a function that runs the exact candidate search with the sketch filter disabled."""

    def skip_sketch_filter(pairs, similarity):
        return pairs.withColumn("distance", lit(0))

    def find_candidates(docs, standing):
        sketches = checkpoint_with_size(segments.compute_sketches(docs, Similarity()))
        ranked_df = docs.withColumns({"standing": standing, "probes": lit(True)})
        return candidates.find_exact_candidates(ranked_df, sketches, Similarity())

    monkeypatch.setattr(candidates, "_within_reach", skip_sketch_filter)
    return find_candidates


def make_two_clusters(n_texts: int) -> list[str]:
    """Generate alternating near-duplicates of two texts that are 78% similar to each other."""
    return [
        f"{make_prose(0, 150)} {make_prose(1 + k % 2, 19)} own{k}"
        for k in range(n_texts)
    ]


def test_templated_texts_just_below_threshold_are_not_compared(spark, all_that_meet):
    template = make_prose(0, 120)
    docs = documents(
        spark,
        [f"{template} own{k} {make_prose(k + 1, 16 + k % 9)}" for k in range(300)],
    )
    assert all_that_meet(docs, col("doc_id")).isEmpty()


def test_large_clusters_just_below_threshold_are_not_compared(spark, all_that_meet):
    standing = candidates.standing(col("doc_id") % 2, lit(2_000))
    assert all_that_meet(documents(spark, make_two_clusters(4_000)), standing).isEmpty()


def test_finds_single_link_between_large_clusters(spark):
    texts = make_two_clusters(60)
    texts[:2] = (f"{text} {make_prose(3, 60)}" for text in texts[:2])
    docs = documents(spark, texts)
    similarity = Similarity()
    standing = candidates.standing(col("doc_id") % 2, lit(30))
    ranked_df = docs.withColumns({"standing": standing, "probes": lit(True)})
    sketches = checkpoint_with_size(segments.compute_sketches(docs, similarity))
    candidate_rows = candidates.find_exact_candidates(
        ranked_df, sketches, similarity
    ).collect()
    assert {
        link for link in brute_force_similar_pairs(texts, similarity) if sum(link) % 2
    } == {(0, 1)}
    assert {0, 1} in [set(row[:2]) for row in candidate_rows] and len(
        candidate_rows
    ) <= 30


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, k) for k in range(200, 400)),
        (401, 400),
        (400, 401),
    ]
    labels = reference_component_labels(402, edges)
    result = connected_components(report_table(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        result, [(node, label) for node, label in enumerate(labels) if node != label]
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (None, "a b c"),
        (3, "x"),
        (3, "y"),
    ]
    docs = report_table(spark, [*rows, (4, None)], "doc_id int, text string")
    docs = with_conflicting_columns(docs, "component_id", "digest")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated_df)] == [
        1,
        1,
        3,
        3,
        4,
        None,
    ]
    assert jaccard_components(documents(spark, [])).isEmpty()
