import math

import numpy as np
import pytest

from sparseatoms.llm.neighbours import (
    IndexSettings,
    add_vectors,
    build_index,
    load_index,
    nearest_neighbours,
    save_index,
    search_index,
    tune_ratio,
)
from sparseatoms.llm.neighbours.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from sparseatoms.llm.neighbours.index import select_lists
from sparseatoms.llm.neighbours.scoring import TopKRanker, Vectors
from sparseatoms.llm.neighbours.search import TILE_VALUES
from sparseatoms.plans.arrow import report_table
from tests.llm.plain import brute_force_neighbours
from tests.llm.support import EMBEDDINGS_SCHEMA, embeddings, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCASTS


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def made_up(kind: str, n: int = 6_000) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n, 24))
    if kind == "clustered":
        return unit(
            rng.normal(size=(60, 24))[(60 * rng.random(n) ** 2).astype(int)]
            + 0.4 * noise
        )
    norms = rng.lognormal(0, 0.5, (n, 1)) if kind == "uneven lengths" else 1
    return (unit(noise) * norms).astype(np.float32)


@pytest.mark.parametrize("kind", ["clustered", "spread evenly", "uneven lengths"])
def test_recall_against_brute_force(spark, kind):
    vectors = made_up(kind)
    df = embeddings(spark, vectors.tolist())
    queries = df.where("vec_id % 10 = 0")
    index = build_index(df, IndexSettings(list_size=32, sample_values=24 * 3_000))
    tuning = tune_ratio(index, queries, 10)
    actual = search_index(index, queries, 10, tuning.ratio).collect()

    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(vectors, range(0, 6_000, 10), 10)
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) / len(expected) > 0.95
    assert tuning.recall == pytest.approx(len(hits) / len(expected), abs=0.02)
    assert all(row.score == expected[row.query_id, row.vec_id] for row in hits)
    assert index.postings.count() == len(vectors) < index.list_lengths.sum()
    if kind == "clustered":
        list_ids = select_lists(index.graph, vectors[:100], 10, tuning.ratio)[1]
        assert index.list_lengths[list_ids].sum() / 100 < 0.1 * len(vectors)


@pytest.mark.parametrize("k", [1, 7, 400])
@pytest.mark.parametrize("n_ids", [3, 300, 10**6], ids=lambda n_ids: f"{n_ids} ids")
@pytest.mark.parametrize("noise", [0, 1e-15, 1], ids=["ties", "near ties", "no ties"])
def test_top_k_ranker_matches_full_sort(k, n_ids, noise):
    rng = np.random.default_rng(k)
    matrix = rng.integers(-1, 2, (900, 3)) + noise * rng.normal(size=(900, 3))
    candidates = Vectors(rng.integers(n_ids, size=900), matrix)
    queries = Vectors(np.arange(9), matrix[:9])
    ranker = TopKRanker(queries, candidates, k)
    for candidate_indices in np.array_split(rng.permutation(np.arange(2_000) % 900), 7):
        for query_indices in np.array_split(rng.permutation(9), 2):
            ranker.compare(query_indices, candidate_indices)

    expected = []
    for query_id, query in enumerate(queries.matrix):
        scores = (matrix * query).cumsum(axis=1)[:, -1]
        max_scores = dict(
            sorted(zip(candidates.ids.tolist(), scores.tolist(), strict=True))
        )
        ranked_ids = sorted(
            max_scores.keys() - {query_id},
            key=lambda vec_id: (-max_scores[vec_id], vec_id),
        )
        expected += [
            (query_id, vec_id, max_scores[vec_id]) for vec_id in ranked_ids[:k]
        ]
    assert list(zip(*ranker.table().to_pydict().values(), strict=True)) == expected


def test_exhaustive_search_is_exact_with_small_tiles_and_many_ties(spark, configure):
    configure(NO_BROADCASTS | {TILE_VALUES: 400})
    vectors = (
        np.random.default_rng(0).integers(-1, 3, (600, 5)).astype(np.float32) + 0.25
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors.tolist())
    index = build_index(df, IndexSettings(max_neighbours=7, max_lists=3))
    actual = search_index(index, df.where("vec_id % 5 = 0"), 7, math.inf)
    assert_same_rows(actual, brute_force_neighbours(vectors, range(0, 600, 5), 7))
    assert index.postings.where("vec_id % 3 = 0").count() <= 8
    with pytest.raises(ValueError, match="k <= 7"):
        search_index(index, df, 8, 1.1)


def test_vectors_added_to_reloaded_index_are_searchable(spark, tmp_path):
    vectors = made_up("clustered", 1_500)
    vectors[1_000::7] *= 1.2
    df = embeddings(spark, [*vectors.tolist(), None, [1.0]])
    path = str(tmp_path)
    original = build_index(df.where("vec_id < 1000"), IndexSettings(list_size=16))
    with pytest.raises(FileNotFoundError, match="no complete index"):
        load_index(spark, path)
    save_index(original, path)
    loaded = load_index(spark, path)
    np.testing.assert_equal(vars(loaded.graph), vars(original.graph))

    updated = add_vectors(loaded, df.where("vec_id >= 1000"))
    assert updated.graph.sizes.sum() == updated.postings.count() == len(vectors)
    queries = df.where("vec_id % 10 = 0")
    expected = list(brute_force_neighbours(vectors, range(0, 1_500, 10), 10))
    assert_same_rows(search_index(updated, queries, 10, math.inf), expected)
    actual = search_index(
        updated, queries, 10, tune_ratio(updated, queries, 10).ratio
    ).collect()
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) / len(expected) > 0.95


def test_empty_index_can_be_saved_but_rejects_new_vectors(spark, tmp_path):
    save_index(build_index(embeddings(spark, [])), str(tmp_path))
    with pytest.raises(ValueError, match="cannot grow"):
        add_vectors(load_index(spark, str(tmp_path)), embeddings(spark, [[1.0]]))


def test_posting_lists_are_balanced_for_skewed_clusters():
    points = made_up("clustered", 20_000)
    centroids = fit_balanced_centroids(points, 200, np.random.default_rng(0))
    sizes = np.bincount((points @ centroids.T).argmax(axis=1))
    assert 180 <= len(centroids) <= 200 and sizes.max() < 3 * sizes.mean()


def test_replicates_only_boundary_points_and_skips_redundant_centroids():
    def make_unit_vectors(*degrees):
        return np.column_stack(
            [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]
        )

    nearest, is_assigned = assign_posting_lists(
        make_unit_vectors(5, 29), make_unit_vectors(0, 60, 61, 180), 3, 1.2
    )
    assert [row[mask].tolist() for row, mask in zip(nearest, is_assigned)] == [
        [0],
        [0, 1],
    ]


@pytest.mark.parametrize("kind", ["clustered", "spread evenly"])
def test_graph_search_finds_centroids_within_ratio_without_full_scan(monkeypatch, kind):
    points = made_up(kind, 4_100)
    centroids, queries = points[100:], points[:100]
    graph = CentroidGraph.of(centroids, np.full(4_000, 10))
    compute_distances = CentroidGraph._distances
    pair_counts = []

    def spy_distances(self, queries, pairs):
        pair_counts.append(len(pairs))
        return compute_distances(self, queries, pairs)

    monkeypatch.setattr(CentroidGraph, "_distances", spy_distances)
    distances = np.linalg.norm(queries[:, None] - centroids, axis=2)
    within_ratio = distances <= 1.1 * np.sort(distances)[:, 2:3]
    hits = within_ratio[graph.select(queries, 30, 1.1)]
    assert hits.sum() > 0.9 * within_ratio.sum() and hits.mean() > 0.9
    assert sum(pair_counts) < 0.25 * distances.size


def test_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0],
        [9.0, None],
        [np.nan, 9.0],
        [np.inf, 9.0],
    ]
    rows = [(10, [1.0, 0.0]), (11, [2.0, 1.0]), (11, [2.0, 1.0]), (12, [-1.0, 0.0])]
    rows += [
        (13, [2.0, 5.0]),
        (13, [-3.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors),
    ]
    df = with_conflicting_columns(
        report_table(spark, rows, EMBEDDINGS_SCHEMA), "lists", "score", "query_id"
    )
    actual = nearest_neighbours(df, df.where("vec_id IS NULL OR vec_id < 12"))
    expected = [(10, 1, 11, 2.0), (10, 2, 13, 2.0), (10, 3, 12, -1.0)]
    assert_same_rows(
        actual, [*expected, (11, 1, 13, 9.0), (11, 2, 10, 2.0), (11, 3, 12, -2.0)]
    )
    assert nearest_neighbours(df, df.where("false")).isEmpty()
    assert nearest_neighbours(embeddings(spark, []), df).isEmpty()
