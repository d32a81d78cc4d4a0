"""Test near-duplicate search with the pivot index against a brute-force reference."""

import numpy as np
import pytest

from fleetlake.llm import jobs
from fleetlake.llm.embeddings import find_near_duplicate_vectors
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.corpus import reference_components, with_clashing_columns

pytestmark = pytest.mark.usefixtures("side_by_side")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosines(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    noise = rng.normal(size=vectors.shape)
    return cosines * vectors + np.sqrt(1 - cosines**2) * normalize_vectors(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def vector_table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def collect_links(spark, vectors: np.ndarray, **options) -> dict:
    result = find_near_duplicate_vectors(
        vector_table(spark, enumerate(vectors.tolist())), **options
    )
    return collect_by_key(result, "vec_id", "n_links", "component_id", "kept")


def brute_force_links(vectors: np.ndarray) -> dict:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        i: (adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in components.items()
    }


@pytest.mark.parametrize("dimension", [16, 64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension):
    rng = np.random.default_rng(dimension)
    originals = normalize_vectors(rng.normal(size=(2_000, dimension)))
    vectors = np.vstack(
        [
            originals,
            vectors_at_cosines(originals[:1_000], 0.9501, rng),
            vectors_at_cosines(originals[1_000:], 0.9499, rng),
        ]
    )
    actual = collect_links(spark, vectors)
    expected = brute_force_links(vectors)
    assert all(actual[i][0] <= expected[i][0] for i in expected)
    assert sum(links for links, _, _ in actual.values()) >= 0.95 * sum(
        links for links, _, _ in expected.values()
    )


@pytest.mark.parametrize(
    ("band_rows", "max_list_rows"), [(1_024, 8_192), (64, 8_192), (100, 20), (100, 0)]
)
def test_skewed_input_matches_brute_force_for_any_list_partitioning(
    spark, band_rows, max_list_rows
):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(300, 32)))
    near_duplicates = vectors_at_cosines(
        np.repeat(originals[:1], 200, axis=0), rng.uniform(0.993, 1, (200, 1)), rng
    )
    chain = [originals[1:2]]
    for _ in range(30):
        chain.append(vectors_at_cosines(chain[-1], 0.995, rng))
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                near_duplicates,
                *chain[::6],
                *[originals[2:4]] * 20,
                5 * originals[4:5],
            ]
        )
    )
    assert collect_links(
        spark, vectors, band_rows=band_rows, max_list_rows=max_list_rows
    ) == brute_force_links(vectors)


def test_counts_links_within_dense_clusters_and_to_border_points(spark):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(2, 16)))
    clusters = vectors_at_cosines(np.repeat(centroids, 15_000, axis=0), 0.9995, rng)
    border_points = vectors_at_cosines(
        np.repeat(centroids[:1], 20, axis=0),
        np.repeat([[0.98], [0.93]], 10, axis=0),
        rng,
    )
    vectors = np.vstack([clusters, border_points])
    border_links = vectors @ border_points.T >= 0.95
    actual = collect_links(spark, vectors)
    assert [actual[i][:2] for i in range(30_000)] == [
        (14_999 + border_links[i].sum(), i // 15_000 * 15_000) for i in range(30_000)
    ]


def test_handles_edge_case_rows(spark):
    nan = float("nan")
    inf = float("inf")
    long_vector = [1.0] * 20_000
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [3.0, 4.0])] * 2,
        (None, [3e300, 4e300]),
        (21, [3e-300, 4e-300]),
    ]
    rows += [
        (22, [3.0, 4.0, 0.0]),
        (23, long_vector),
        (24, [2.0, *long_vector[1:]]),
        (None, [-1.0, 0.0]),
    ]
    expected = [(i, 0, i, True) for i in (*range(12), 22)] + [(None, 0, None, False)]
    expected += [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    expected += [(23, 1, 23, True), (24, 1, 23, False)]
    assert_same_rows(
        collect_rows(
            find_near_duplicate_vectors(
                with_clashing_columns(vector_table(spark, rows))
            )
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    assert collect_links(spark, np.array([[3.0, 4.0], [4.0, 3.0]]), threshold=0.96) == {
        0: (1, 0, True),
        1: (1, 0, False),
    }


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(vector_table(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_dir):
    vectors = collect_by_key(
        jobs.read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    actual = collect_by_key(
        jobs.embedding_duplicates(spark, medium_dir),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert actual == brute_force_links(
        np.array([vectors[i] for i in range(len(vectors))])
    )
