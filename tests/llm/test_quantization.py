import hashlib

import numpy as np
import pytest

from sparseatoms.llm.quantization import CodeSettings, compress_vectors, encode_vectors
from sparseatoms.llm.quantization.bounds import BOUND_STEPS, CodebookHistory
from sparseatoms.plans.arrow import report_table
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    embeddings,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import MANY_PARTITIONS


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - entries).sum(axis=2)


def reference_kmeans(
    points: np.ndarray, n_centroids: int, n_iterations: int
) -> list[np.ndarray]:
    """Run brute-force k-means and return the codebook at each iteration."""
    history = [points[:n_centroids]]
    for _ in range(n_iterations):
        nearest = squared_distances(points, history[-1]).argmin(axis=1)
        centroids = history[-1].copy()
        for entry in set(nearest):
            centroids[entry] = points[nearest == entry].sum(axis=0) // np.sum(
                nearest == entry
            )
        history.append(centroids)
    return history


def reference_quantize(vectors: np.ndarray, settings: CodeSettings):
    scaled = np.floor(vectors.astype(float) * settings.scale).astype(int)
    subvectors = np.hsplit(scaled, settings.n_parts)
    codebooks = [
        reference_kmeans(points, settings.n_entries, settings.n_rounds)[-1]
        for points in subvectors
    ]
    sq_distances = np.array(list(map(squared_distances, subvectors, codebooks)))
    codes = [bytes(code.tolist()) for code in sq_distances.argmin(axis=2).T]
    return codes, sq_distances.min(axis=2).sum(axis=0).tolist(), np.array(codebooks)


@pytest.mark.parametrize(
    ("settings", "spread"),
    [
        (CodeSettings(), 0.2),
        (CodeSettings(n_parts=8, n_entries=11, n_rounds=5, group_size=3), 0.006),
        (CodeSettings(n_parts=1, n_entries=256, n_rounds=0), 5_000),
        (CodeSettings(n_rounds=1), 800_000),
    ],
    ids=["usual", "full of ties", "fewer vectors than entries", "beyond exact doubles"],
)
def test_codes_match_brute_force(spark, configure, settings, spread):
    configure(MANY_PARTITIONS)
    vectors = np.random.default_rng(0).normal(0, spread, (200, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    codes, errors, codebooks = reference_quantize(vectors, settings)
    compressed = compress_vectors(
        embeddings(spark, vectors.tolist()).repartition(3), settings
    )
    assert_same_rows(compressed.codes, zip(range(200), codes, errors, strict=True))
    serialized = ",".join(str(value) for value in codebooks.ravel().tolist())
    assert compressed.digest() == hashlib.sha256(serialized.encode()).hexdigest()


def test_encodes_new_vectors_with_existing_codebooks(spark):
    rng = np.random.default_rng(0)
    codebooks = rng.integers(-3, 3, (2, 9, 3))
    vectors = rng.normal(size=(50, 6)).astype(np.float32)
    subvectors = np.hsplit(np.floor(vectors * 2).astype(int), 2)
    sq_distances = np.array(list(map(squared_distances, subvectors, codebooks)))
    codes = [bytes(code.tolist()) for code in sq_distances.argmin(axis=2).T]
    df = embeddings(spark, [*vectors.tolist(), None, [np.nan] * 6, *[[1.0] * 4] * 60])
    expected = zip(
        range(50), codes, sq_distances.min(axis=2).sum(axis=0).tolist(), strict=True
    )
    assert_same_rows(encode_vectors(df, codebooks, scale=2), expected)
    assert encode_vectors(embeddings(spark, []), codebooks, scale=2).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_bounds_hold_and_assignments_are_exact_under_centroid_drift(seed):
    rng = np.random.default_rng(seed)
    group_size = 1 + seed % 5
    points = rng.integers(-20, 20, (300, 2))
    history = [rng.integers(-20, 20, (9, 2))]
    state = CodebookHistory(np.array(history), group_size).assign(points)
    for _ in range(12):
        history.append(
            history[-1] + rng.integers(-4, 5, (9, 2)) * (rng.random((9, 1)) < 0.3)
        )
        CodebookHistory(np.array(history), group_size).reassign(points, state)
        assert np.array_equal(
            state.entry, squared_distances(points, history[-1]).argmin(axis=1)
        )

        distance_history = BOUND_STEPS * np.sqrt(
            [squared_distances(points, codebook) for codebook in history]
        )
        point_indices = np.arange(len(points))
        assert np.all(
            distance_history[state.upper_round, point_indices, state.entry]
            <= state.upper
        )
        for entry in range(9):
            bound_round, bound = (
                values[:, entry // group_size]
                for values in (state.lower_round, state.lower)
            )
            assert np.all(
                (distance_history[bound_round, point_indices, entry] >= bound)
                | (state.entry == entry)
            )


def test_oscillating_centroids_do_not_trigger_rescan():
    points = np.array([[0, 0], [100, 0]])
    codebook = np.array([[1, 0], [99, 0]])
    history = [codebook]
    state = CodebookHistory(np.array(history), 1).assign(points)
    for step in range(1, 30):
        history.append(codebook + [0, 20 * (step % 2)])
        CodebookHistory(np.array(history), 1).reassign(points, state)
    assert not state.upper_round.any() and not state.lower_round.any()


def test_later_iterations_rescan_few_groups():
    points = np.random.default_rng(0).normal(0, 32, (4_000, 4)).astype(int)
    history = np.array(reference_kmeans(points, 64, 10))
    state = CodebookHistory(history[:1], 16).assign(points)
    for step in range(1, 11):
        CodebookHistory(history[: step + 1], 16).reassign(points, state)
    assert np.mean(state.lower_round == 10) < 0.25


def test_decoded_vectors_approximate_originals(spark):
    vectors = np.random.default_rng(1).normal(size=(40, 16))
    compressed = compress_vectors(embeddings(spark, vectors.tolist()))
    rows = collect_sorted(
        compressed.codes.withColumn("decoded", compressed.decoded()), "vec_id"
    )
    assert np.array([row["decoded"] for row in rows]) == pytest.approx(
        vectors, abs=0.51 / 256
    )


def test_handles_edge_case_inputs(spark):
    invalid_vectors = [None, [], [1.0], [1.0, None], [np.nan, 1.0], [1.0, -np.inf]]
    rows = [
        (None, [9.0, 9.0]),
        (8, [0.0, 0.0]),
        *[(7, [2.0, -0.5])] * 2,
        (7, [1.0, 1.0]),
    ]
    vectors = report_table(
        spark, [*rows, *enumerate(invalid_vectors)], EMBEDDINGS_SCHEMA
    )
    settings = CodeSettings(n_parts=2, n_entries=2, n_rounds=0, scale=1)
    compressed = compress_vectors(
        with_conflicting_columns(vectors, "code", "row", "entry"), settings
    )
    assert compressed.codebooks.tolist() == [[[1], [2]], [[1], [-1]]]
    assert compressed.codes.columns == [
        "vec_id",
        "row",
        "entry",
        "odd.name",
        "code",
        "error",
    ]
    expected = [
        (None, b"\1\0", 113),
        (8, b"\0\0", 2),
        *[(7, b"\1\1", 0)] * 2,
        (7, b"\0\0", 0),
    ]
    assert_same_rows(compressed.codes.select("vec_id", "code", "error"), expected)
    trained = compress_vectors(
        with_conflicting_columns(vectors, "row"), CodeSettings(n_parts=2)
    )
    assert trained.codes.where("error = 0 AND `odd.name` = 'other'").count() == len(
        rows
    )
    for empty_input in ([], [None]):
        assert compress_vectors(embeddings(spark, empty_input)).codes.isEmpty()


@pytest.mark.parametrize(
    ("vector", "message"), [([1.0] * 17, "equal parts"), ([1e30] * 16, "smaller scale")]
)
def test_rejects_vectors_that_cannot_be_encoded_exactly(spark, vector, message):
    with pytest.raises(ValueError, match=message):
        compress_vectors(embeddings(spark, [vector]))
