"""Tests for binary-code cosine estimates and embedding deduplication against brute force."""

from collections import Counter

import numpy as np
import pytest

from rentlens.llm.binary_codes import Codes, random_rotation, l2_normalize
from rentlens.llm.cliques import assign_clique, find_centres
from rentlens.llm.embedding_dedup import near_duplicate_vectors, required_hash_tables
from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    count_shuffled_rows,
)

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<float>"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def assert_matches_brute_force(
    spark, rng: np.random.Generator, vectors: list, **options
) -> None:
    vectors = np.array(vectors, np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 10 == 3
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    pairs = np.argwhere(np.triu(is_similar & (labels[:, None] == labels), 1))
    edges = [(ids[i], ids[j]) for i, j in pairs]
    degree = Counter(np.ravel(edges).tolist())
    component = reference_components(ids, edges)
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(ids, labels.astype(int), vectors.tolist(), strict=True),
    )
    result_df = near_duplicate_vectors(df, **options)
    assert_same_rows(
        result_df, [(n, degree[n], component[n], component[n] == n) for n in ids]
    )


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    # An axis-aligned vector is the worst case for sign quantization without a rotation.
    pair = np.array(
        [
            np.eye(24)[0],
            make_vector_at_cosine(np.random.default_rng(0), np.eye(24)[0], cosine),
        ]
    )
    errors = []
    for seed in range(300):
        rotation = random_rotation(24, seed)
        codes = Codes.of_arrow(Codes.encode(pair, rotation).to_arrow())
        errors.append(
            ((codes.estimates(rotation) - cosine) / codes.error_bounds(cosine, 1))[0, 1]
        )
    assert abs(np.mean(errors)) < 0.2
    assert 0.8 < np.std(errors) < 1.15
    assert np.abs(errors).max() < 4


def test_error_bounds_prune_pairs_well_below_threshold():
    rng = np.random.default_rng(1)
    rotation = random_rotation(64, 0)
    centre = rng.standard_normal(64)
    codes = Codes.encode(
        np.array([make_vector_at_cosine(rng, centre, 0.85) for _ in range(200)]),
        rotation,
    )
    is_candidate = codes.estimates(rotation) + codes.error_bounds(0.98, 5) >= 0.98
    assert (is_candidate == np.eye(200)).all()


def test_more_cell_bits_require_more_hash_tables():
    table_counts = [
        required_hash_tables(0.98, 256, cell_bits, 1e-4) for cell_bits in (0, 1, 10, 24)
    ]
    assert (
        table_counts[0] == 1 < table_counts[1] < table_counts[2] < table_counts[3] < 100
    )


def test_duplicates_match_brute_force_across_cells_and_blocks(large):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((200, 16)))
    for cosine in (0.97, 0.9799, 0.9801, 0.99):
        vectors += [
            3 * make_vector_at_cosine(rng, vector, cosine) for vector in vectors[:20]
        ]
    vectors += [make_vector_at_cosine(rng, vectors[30], 0.99) for _ in range(120)] + [
        vectors[30]
    ] * 40
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.995))
    assert_matches_brute_force(large, rng, vectors, cell_vectors=24)


def test_duplicates_match_brute_force_within_around_and_between_cliques(large):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((100, 16)))
    for centre in (
        vectors[0],
        make_vector_at_cosine(rng, vectors[0], 0.981),
        vectors[1],
    ):
        vectors += [make_vector_at_cosine(rng, centre, 0.999) for _ in range(250)]
        vectors += [vectors[-1]] * 5
        vectors += [
            make_vector_at_cosine(rng, centre, cosine)
            for cosine in np.linspace(0.97, 0.997, 30)
        ]
    assert_matches_brute_force(large, rng, vectors, cell_vectors=24, miss_rate=1e-8)


def test_shuffle_scales_linearly_for_dense_cluster(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(16)

    def count_shuffled_rows_per_vector(size: int) -> float:
        cluster = [
            (n, 1, make_vector_at_cosine(rng, centre, 0.9999).tolist())
            for n in range(size)
        ]

        def run_dedup():
            result_df = near_duplicate_vectors(
                make_df(spark, EMBEDDINGS_SCHEMA, cluster), cell_vectors=32
            )
            assert_same_rows(result_df, [(n, size - 1, 0, n == 0) for n in range(size)])

        return count_shuffled_rows(spark, run_dedup) / size

    assert count_shuffled_rows_per_vector(2000) < 1.5 * count_shuffled_rows_per_vector(
        500
    )


def test_only_vectors_near_largest_cluster_centres_are_assigned_cliques(spark):
    angles = (
        [(0, 0.0)] * 20
        + [(0, 0.3)]
        + [(1, 1.0)] * 30
        + [(2, 2.0)] * 12
        + [(3, 3.0)] * 5
    )
    angles += [(4, angle) for angle in np.linspace(3.3, 6, 40)]
    rows = [(0, label, [np.cos(angle), np.sin(angle)]) for label, angle in angles]
    rows = make_df(spark, EMBEDDINGS_SCHEMA, [*rows, (0, 5, [1.0, 0.0, 0.0])])
    centres = find_centres(rows, ["label"], 0.98, crowd=10, limit=2)
    clique_counts = Counter(
        collect_sorted_rows(rows.select("label", assign_clique(centres, 0.98)))
    )
    assert {key: n for key, n in clique_counts.items() if key[1] is not None} == {
        (1, 0): 30,
        (0, 1): 20,
    }


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    singletons = [(1, vector) for vector in invalid_vectors] + [(None, [1.0, 2.0])] * 2
    singletons += [(2, [1.0, 2.0]), (1, [1.0, 2.0, 0.0]), (1, [-1.0, -2.0])]
    duplicates = [(50, 1, [1.0, 2.0])] * 2 + [
        (51, 1, [1e38, 2e38]),
        (None, 1, [1.0, 2.0]),
    ]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, *row) for n, row in enumerate(singletons)] + duplicates,
    )
    expected = [(n, 0, n, True) for n in range(len(singletons))]
    expected += [(50, 2, 50, True), (50, 2, 50, True), (51, 2, 50, False)]
    assert_same_rows(near_duplicate_vectors(with_conflicting_columns(df)), expected)
