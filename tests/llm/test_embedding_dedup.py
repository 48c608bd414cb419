import numpy as np
import pytest

from funnelhouse.llm.embedding_dedup import embedding_groups
from funnelhouse.llm.quantisation import fit_quantiser, fit_rotation
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import find_connected_components
from tests.support import make_df, rows_of

SCHEMA = "vec_id long, embedding array<float>"
# Scales for synthetic 768-dimensional embeddings whose variance decays as a power law.
POWER_LAW_SCALES = np.arange(1, 769) ** -0.5


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng, noise_scale=1):
    noise = rng.normal(size=vectors.shape) * noise_scale
    noise = normalize(noise - vectors * (noise * vectors).sum(1, keepdims=True))
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def brute_force_adjacency(vectors):
    unit_vectors = normalize(vectors.astype(np.float32).astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def collect_embedding_groups(spark, vectors, **options):
    return rows_of(
        embedding_groups(make_df(spark, SCHEMA, enumerate(vectors.tolist())), **options)
    )


def test_fitted_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 16)) * np.linspace(0.2, 2, 16)
    rotation = fit_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert (
        np.abs(points @ rotation).sum() > 1.03 * np.abs(points @ random_rotation).sum()
    )


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    vectors = np.random.default_rng(0).normal(0.5, 1, size=(1_000, 32))
    quantiser = fit_quantiser(list(vectors), segment_bits=8, cosine=0.9, recall=0.99)
    bit_means = np.unpackbits(
        quantiser.encode(list(vectors)).astype(np.uint8), axis=1
    ).mean(0)
    assert np.abs(bit_means - 0.5).mean() < 0.12


@pytest.mark.parametrize("lean", [0, 1], ids=["isotropic", "in_a_cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, lean):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(lean, 1, size=(1_500, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.89, 0.91, 1_500), rng)]
    )
    expected = brute_force_adjacency(vectors).sum(1)
    actual = np.array(
        [row[1] for row in collect_embedding_groups(spark, vectors, sample_size=500)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


@pytest.mark.parametrize("segment_bits", [14, 17, 21])
def test_held_out_high_dimensional_neighbours_share_a_segment(segment_bits):
    rng = np.random.default_rng(3)
    train, held_out = normalize(
        rng.normal(size=(8_192, 768)) * POWER_LAW_SCALES
    ).reshape(2, -1, 768)
    quantiser = fit_quantiser(list(train), segment_bits, cosine=0.9, recall=0.99)
    for noise_scale in (POWER_LAW_SCALES, POWER_LAW_SCALES[::-1], 1):
        neighbours = rotate_vectors(
            held_out, np.full(len(held_out), 0.9), rng, noise_scale
        )
        assert (quantiser.encode(held_out) == quantiser.encode(neighbours)).any(
            1
        ).mean() >= 0.98


def test_recall_of_high_dimensional_vectors_at_threshold(spark):
    rng = np.random.default_rng(4)
    originals = normalize(rng.normal(size=(1_000, 768)) * POWER_LAW_SCALES)
    cosines = np.repeat([0.900001, 0.899999], [800, 200])
    vectors = np.vstack(
        [originals, rotate_vectors(originals, cosines, rng, POWER_LAW_SCALES)]
    )
    expected = brute_force_adjacency(vectors).sum(1)
    actual = np.array(
        [row[1] for row in collect_embedding_groups(spark, vectors, sample_size=300)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_cluster_of_near_and_exact_duplicates_is_counted_exactly_across_tiles(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(200, 32)))
    cluster = rotate_vectors(originals[[0] * 90], np.full(90, 0.995), rng)
    vectors = rng.permutation(np.vstack([originals, cluster, cluster[[0] * 30]]))
    adjacency = brute_force_adjacency(vectors)
    root_by_node = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), root, root == n)
        for n, root in sorted(root_by_node.items())
    ]
    assert collect_embedding_groups(spark, vectors, tile_side=32) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1, 0]),
        (2, [3e37, 1e37]),
        (3, [1e-30, 7e-31]),
        (4, [1, 0, 0]),
        (5, [2, 0, 0.1]),
        (6, [-1, 0]),
        (6, [-1, 0]),
        (None, [1, 0]),
    ]
    expected = [
        (None, 0, None, False),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *[(6, 1, 6, True)] * 2,
        *((n, 0, n, True) for n in range(100, 112)),
    ]
    assert (
        rows_of(
            embedding_groups(with_conflicting_columns(make_df(spark, SCHEMA, rows)))
        )
        == expected
    )


@pytest.mark.parametrize("count", [0, 1])
def test_handles_fewer_than_two_vectors(spark, count):
    assert (
        collect_embedding_groups(spark, np.ones((count, 1)))
        == [(0, 0, 0, True)] * count
    )
